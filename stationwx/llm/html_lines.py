"""Strip HTML markup to one line per text block, in a single pass and without building a DOM tree.

*Boilerplate* is the content around an article: menus, adverts, notices, reader comments. Some tags
are always boilerplate. A class name or a form only flags an element as *suspect*, since sites also
wrap a whole page in ``<form>`` or ``<div class="content-sidebar-wrap">``. Suspect elements that
contain the headline and most of the text are kept as content wrappers.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Matches comments, raw text elements, tags, and declarations. Any of them may be truncated.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING_SUFFIXES = (" /", '"/', "'/")

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _LAYOUT_TAGS.union(
    _HEADING_TAGS,
    "address blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "hr html li menu ol p pre summary table td th tr ul".split(),
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Words in a class, id or role that indicate an element is not part of the article.
_HEADER_WORDS = frozenset("banner header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply respond searchform share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# A modifier class such as "has-sidebar" describes an element's surroundings, not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]+header")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+|reader|readers'|user) )?(?:comments?|replies)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class DomContext(NamedTuple):
    """Summary of the elements enclosing a text node.

    Attributes:
        layout: Layout ID, shared by text inside layout elements with the same tags and names.
        outer: The ``layout`` ID of the parent layout element.
        marked: Whether semantic markup identifies the text as main content or an article.
        suspect: ID of the innermost enclosing suspect element, or 0 if there is none.
    """

    layout: int = 0
    outer: int = 0
    marked: int = UNMARKED
    suspect: int = 0
    furniture: bool = False
    link: bool = False


class Line(NamedTuple):
    """A text block, weighted by its length excluding links and link separators."""

    text: str = ""
    weight: int = 0
    place: DomContext = DomContext()
    is_headline: bool = False


class _Element(NamedTuple):
    name: str
    place: DomContext
    first_line: int


def strip_markup(source: str, min_text_weight: int) -> list[Line]:
    """Return candidate article lines, limited to semantically marked content if the page has any.

    Args:
        min_text_weight: Minimum text weight needed to override the markup's classification.
    """
    page = _ParsedPage(source)
    wrapper_ids = _find_content_wrappers(page, min_text_weight)
    lines = [line for line in page.lines if line.place.suspect in wrapper_ids]
    if _are_teasers(lines, min_text_weight):
        lines = [line for line in lines if line.place.marked < IN_ARTICLE]
    body_level = max(
        (line.place.marked for line in lines if line.weight), default=UNMARKED
    )
    h1_level = min(body_level, IN_MAIN)
    return [
        line
        for line in lines
        if line.place.marked >= (h1_level if line.is_headline else body_level)
    ]


def _find_content_wrappers(page: _ParsedPage, min_text_weight: int) -> set[int]:
    """Return 0, plus the suspect IDs around a headline if they outweigh all non-suspect text."""
    weights = [0] * len(page.outer_suspects)
    for line in page.lines:
        weights[line.place.suspect] += line.weight
    outside_weight, weights[0] = weights[0], 0
    for suspect_id, parent_id in enumerate(page.outer_suspects):
        weights[suspect_id] += weights[parent_id]
    headline_suspects = [line.place.suspect for line in page.lines if line.is_headline]
    suspect_id = max(headline_suspects, key=weights.__getitem__, default=0)
    wrapper_ids = {0}
    if 0 not in headline_suspects and weights[suspect_id] >= max(
        outside_weight + 1, min_text_weight
    ):
        while suspect_id:
            wrapper_ids.add(suspect_id)
            suspect_id = page.outer_suspects[suspect_id]
    return wrapper_ids


def _are_teasers(lines: list[Line], min_text_weight: int) -> bool:
    """Return whether the articles lack the page headline and weigh less than the text beside it."""
    headline_contexts = [line.place for line in lines if line.is_headline]
    if any(ctx.marked == IN_ARTICLE for ctx in headline_contexts):
        return False
    headline_layouts = {ctx.layout for ctx in headline_contexts}
    article_weight = 0
    nearby_weight = 0
    for _, weight, ctx, is_headline in lines:
        if ctx.marked == IN_ARTICLE:
            article_weight += weight
        elif not is_headline and headline_layouts & {ctx.layout, ctx.outer}:
            nearby_weight += weight
    return nearby_weight >= max(article_weight + 1, min_text_weight)


class _ParsedPage:
    """The result of parsing an HTML page in a single pass.

    Attributes:
        lines: All text blocks except known boilerplate.
        outer_suspects: The enclosing suspect ID for each suspect element.
    """

    def __init__(self, source: str):
        self.lines, self.outer_suspects = [], [0]
        self._open = [_Element("", DomContext(), 0)]
        self._depth = Counter()
        self._layouts = {}
        self._parts, self._linked = [], 0

        position = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_line()
            if closing_slash:
                self._close(tag)
            elif (
                tag
                and tag not in _VOID_TAGS
                and not f" {attributes}".endswith(_SELF_CLOSING_SUFFIXES)
            ):
                self._begin(tag, attributes)
        self._add_text(source[position:])
        self._end_line()

    def _add_text(self, text: str) -> None:
        ctx = self._open[-1].place
        if ctx.furniture:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._parts.append(text)
        # Inside an <article>, only links in list items count as navigation.
        if ctx.link and (ctx.marked < IN_ARTICLE or self._depth["li"]):
            self._linked += len(text) + 3

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).lstrip("\ufeff").split()):
            tag, ctx, _ = self._open[-1]
            is_headline = self._depth["h1"] > 0
            starts_section = (
                tag in _HEADING_TAGS
                and self._open[-2].first_line == len(self.lines) > 0
            )
            if (
                starts_section
                and not is_headline
                and _BOILERPLATE_HEADING.fullmatch(text)
            ):
                self._relocate(-2, furniture=True)
            else:
                self.lines.append(
                    Line(text, max(len(text) - self._linked, 0), ctx, is_headline)
                )
        self._parts, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == tag:
            self._close(tag)
        if tag == "h1" and self._open[-1].name == "td":
            # A table containing the headline is a layout table: its cells are the page's columns.
            column_layout = self._layout("td", len(self.lines))
            self._relocate(-1, layout=column_layout, outer=column_layout)
        ctx = self._open[-1].place
        if tag in _LAYOUT_TAGS or (
            not ctx.furniture and (attributes or tag in _BOILERPLATE_TAGS)
        ):
            ctx = self._within(ctx, tag, attributes)
        self._open.append(_Element(tag, ctx, len(self.lines)))
        self._depth[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._depth[self._open.pop().name] -= 1

    def _relocate(self, stack_index: int, **changes) -> None:
        element = self._open[stack_index]
        self._open[stack_index] = element._replace(
            place=element.place._replace(**changes)
        )

    def _layout(self, *layout_key) -> int:
        return self._layouts.setdefault(layout_key, len(self._layouts) + 1)

    def _within(self, ctx: DomContext, tag: str, attributes: str) -> DomContext:
        attr_map = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if tag == "main" or attr_map.get("role") == "main":
            if ctx.marked == IN_ARTICLE:
                return ctx
            return DomContext(self._layout(ctx.layout, "main"), ctx.layout, IN_MAIN)
        if tag == "a":
            ctx = ctx._replace(link="href" in attr_map)

        # Ignore a heading's id, which is just a slug of its text.
        keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
        names = _CAMEL_CASE_BOUNDARY.sub(
            "-", " ".join(attr_map.get(key, "") for key in keys)
        ).lower()
        words = set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", names)))
        # In a code block, a class such as "comment" is only for syntax highlighting.
        if tag in ("html", "body") or self._depth["pre"] or self._depth["code"]:
            words, attr_map = set(), {}
        if (
            tag in _BOILERPLATE_TAGS
            or attr_map.get("role") == "search"
            or _is_hidden(attr_map)
        ):
            return ctx._replace(furniture=True)

        # A nested <article> is a comment on the enclosing article.
        is_comment = tag == "article" and ctx.marked == IN_ARTICLE
        if words & _BOILERPLATE_WORDS or tag == "form" or is_comment:
            if tag not in _LAYOUT_TAGS:
                return ctx._replace(furniture=True)
            self.outer_suspects.append(ctx.suspect)
            ctx = ctx._replace(suspect=len(self.outer_suspects) - 1)
        if tag == "header" or (words & _HEADER_WORDS and tag != "article"):
            # Keep the article's own header, since it contains the headline.
            is_article_header = (
                ctx.marked and "banner" not in words
            ) or _ARTICLE_HEADER.search(names)
            return ctx if is_article_header else ctx._replace(furniture=True)

        # Everything inside an <article> shares one layout ID, regardless of nested wrappers.
        if tag not in _LAYOUT_TAGS or ctx.marked == IN_ARTICLE:
            return ctx
        if tag == "article":
            ctx = ctx._replace(marked=IN_ARTICLE)
        # Sections that differ only in their anchor ids share a layout ID.
        layout_name = attr_map.get("class", "") if tag == "section" else names
        return ctx._replace(
            layout=self._layout(ctx.layout, tag, layout_name), outer=ctx.layout
        )


def _is_hidden(attr_map: dict[str, str]) -> bool:
    return (
        "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attr_map.get("style", "")) is not None
    )
