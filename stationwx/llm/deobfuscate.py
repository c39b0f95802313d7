"""Normalize obfuscated identifiers while tracking character offsets into the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from os.path import commonprefix
from urllib.parse import unquote

# Map Cyrillic, Greek and punctuation homoglyphs to their ASCII equivalents.
_HOMOGLYPHS = {
    **dict(
        zip("аеіјорѕсухԁһАВЕІЈКМНОРЅСТХ", "aeijopscyxdhABEIJKMHOPSCTX", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−。｡", "-----..", strict=True)),
}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(d) for names in _DIGIT_NAMES for d, name in enumerate(names.split())
}
_DIGIT_BY_NAME["oh"] = "0"
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_LETTER_DIGITS = str.maketrans("OoIl", "0011")

_DIGIT_NAME = f"(?:{'|'.join(sorted(_DIGIT_BY_NAME, key=len, reverse=True))})"
_SPELLED_DIGIT = re.compile(rf"(?:(double|triple) )?({_DIGIT_NAME})")
_NUMBER_PART = rf"(?:(?:double |triple )?{_DIGIT_NAME}++|[0-9]++)\b"
_NUMBER_DOT = " (?:dot|point|punkt|punto) "
_NUMBER_SEPARATOR = rf"(?:{_NUMBER_DOT}|[ ,.()-]{{1,3}})"
_DIGIT_NAME_NEXT_TO_NUMBER = re.compile(
    rf"^{_DIGIT_NAME}\W+[0-9]{{4}}|[0-9]{{4}}\W+{_DIGIT_NAME}$"
)
_MIN_PHONE_DIGITS = 9

# Words for "." and "@" in the same languages. "Point" is too common to match on its own.
_OPENS = r" {0,3}[\[({<*] ?"
_CLOSES = r" ?[\])}>*] {0,3}"
_DOT_WORD = "(?:dot|punkt|punto)"
_AT_WORD = "(?:ät|arobase|arroba)"
_DOT = rf"(?:{_OPENS}(?:{_DOT_WORD}|point|\.){_CLOSES}| {{1,3}}{_DOT_WORD} {{1,3}}|_dot_|-dot-)"
_AT = rf"(?:{_OPENS}(?:at|{_AT_WORD}|@){_CLOSES}| {{1,3}}(?:{_AT_WORD}|@) {{1,3}})"
_LOOSE_DOT = r" (?:\.|point) "
_DOMAIN_LABEL = "[A-Za-z0-9-]{1,63}"

_UNUSUAL_CHAR = r"[^\x00-\x7f¡-¬®-ſ]"
_ACCENTED = "[À-ÖØ-öø-ſ]"
_ESCAPE = (
    r"&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:commat|period|plus);|%(?:40|2[BbEe])"
)
_SPACED_OUT = r"(?:[A-Za-z0-9@.+_-] ){7}[A-Za-z0-9@.+_-]"


@dataclass(frozen=True)
class _Transducer:
    """Rewrites each match of a pattern.

    Attributes:
        cue: Prefilter regex that matches every text this transducer changes. It runs on Arrow's
            regex engine, so it must not use lookarounds.
    """

    pattern: re.Pattern
    rewrite: Callable[[str], str]
    cue: str

    def apply(self, text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        """Return the rewritten text and the new and old spans of each length-changing edit."""
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(text):
            old, new = match[0], self.rewrite(match[0])
            parts += text[cursor : match.start()], new
            cursor = match.end()
            if len(new) != len(old):
                # Trim the common prefix and suffix to keep spans tight when mapped to the source.
                prefix_len = len(commonprefix([old, new]))
                suffix_len = len(
                    commonprefix([old[prefix_len:][::-1], new[prefix_len:][::-1]])
                )
                start = match.start() + prefix_len
                end = match.end() - suffix_len
                prev_shift = shift
                shift += len(new) - len(old)
                edits.append((start + prev_shift, end + shift, start, end))
        return "".join([*parts, text[cursor:]]), edits


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _strip_accents(word: str) -> str:
    return "".join(unicodedata.normalize("NFD", letter)[0] for letter in word)


def _replace_digit_homoglyphs(run: str) -> str:
    """Replace O/o with 0 and I/l with 1 when digits outnumber those letters."""
    # Exclude ordinary words, such as "lo", that follow the last digit.
    end = f"{run} ".index(" ", len(run.rstrip("OoIl ().-")))
    n_digits = sum(map(str.isdigit, run))
    n_letters = sum(map(str.isalpha, run[:end]))
    return (
        run[:end].translate(_LETTER_DIGITS) + run[end:] if n_digits > n_letters else run
    )


def _normalize_spelled_digits(run: str) -> str:
    """Convert digit words to numerals. A single word is converted only within a long number."""
    cleaned = re.sub(_NUMBER_DOT, ".", run.lower()).replace("plus ", "+")
    number, n_spelled = _SPELLED_DIGIT.subn(
        lambda match: _DIGIT_BY_NAME[match[2]] * _REPEAT_COUNTS.get(match[1], 1),
        cleaned,
    )
    if n_spelled < 2:
        is_long = sum(map(str.isdigit, number)) >= _MIN_PHONE_DIGITS
        return (
            number
            if is_long and not _DIGIT_NAME_NEXT_TO_NUMBER.search(cleaned)
            else run
        )
    number = re.sub(", |[ -]", "", number)
    # Treat a long spelled-out number as a phone number unless it is sequential or repetitive.
    is_trivial = (
        number in "01234567890" or number in "9876543210" or len(set(number)) < 3
    )
    is_phone = n_spelled >= _MIN_PHONE_DIGITS and number.isdigit() and not is_trivial
    return f"+{number}" if is_phone else number


def _make_transducer(
    pattern: str, rewrite: Callable[[str], str], prefilter: str | None = None
) -> _Transducer:
    return _Transducer(re.compile(pattern), rewrite, prefilter or pattern)


_TRANSDUCERS = (
    _make_transducer(_ESCAPE, lambda escape: unquote(unescape(escape))),
    _make_transducer(_UNUSUAL_CHAR, _normalize_character),
    _make_transducer(
        rf"\b{_SPACED_OUT}(?: [A-Za-z0-9@.+_-])*\b",
        lambda run: run.replace(" ", ""),
        _SPACED_OUT,
    ),
    # A bare "at" is common in prose, so this rule requires an obfuscated dot after it.
    _make_transducer(
        rf"(?i:{_AT}|(?:\s{{1,3}}|[_-])at(?:\s{{1,3}}|[_-])(?=[a-z0-9.-]{{1,253}}?{_DOT}[a-z]))",
        lambda _: "@",
        f"(?i:{_AT}|{_DOT})",
    ),
    # Also rewrite "at" before a domain if it is uppercase or follows a username-like token.
    _make_transducer(
        rf"(?:(?<=[a-z0-9]) AT |(?<![\w.])[A-Za-z]++[0-9._][\w.]*+(?<!\.) at )"
        rf"(?=(?!www\.){_DOMAIN_LABEL}\.[a-z]{{2}})",
        lambda matched: f"{matched[: -len(' at ')]}@",
        rf" (?:AT|at) {_DOMAIN_LABEL}\.[a-z]",
    ),
    _make_transducer(rf"(?i:(?<=\w){_DOT}(?=\w))", lambda _: ".", f"(?i:{_DOT})"),
    _make_transducer(
        rf"@{_DOMAIN_LABEL}(?:{_LOOSE_DOT}[a-z]{{2,63}})+|\b[0-9]{{1,3}}(?:{_LOOSE_DOT}[0-9]{{1,3}}){{3}}",
        lambda run: re.sub(_LOOSE_DOT, ".", run),
        rf"(?:@{_DOMAIN_LABEL}|[0-9]){_LOOSE_DOT}",
    ),
    _make_transducer(
        r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
        _strip_accents,
        rf"{_ACCENTED}[^ ]*@|@[^ ]*{_ACCENTED}",
    ),
    _make_transducer(
        r"\b[0-9][0-9OoIl]*+\b(?:[ ().-]{1,2}(?:[0-9OoIl]{2,}+|[0-9]|(?<=\.)[OoIl])\b)*+",
        _replace_digit_homoglyphs,
        r"[0-9][ ().-]{0,2}[OoIl]",
    ),
    _make_transducer(
        rf"(?i:\+?\b(?:plus )?{_NUMBER_PART}(?:{_NUMBER_SEPARATOR}{_NUMBER_PART})*+)",
        _normalize_spelled_digits,
        rf"(?i:plus [0-9]|[0-9]{_NUMBER_DOT}[0-9]|{_DIGIT_NAME}{_NUMBER_SEPARATOR}[0-9]"
        rf"|(?:{_DIGIT_NAME}|[0-9]){_NUMBER_SEPARATOR}?(?:double |triple )?{_DIGIT_NAME})",
    ),
)

OBFUSCATION_PREFILTER = "|".join(transducer.cue for transducer in _TRANSDUCERS)


class DeobfuscatedText:
    """Text with escapes, homoglyphs, spacing and spelled-out digits, "@" and "." normalized."""

    def __init__(self, source: str):
        self.text, self._passes = source, []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the source text."""
        for edits in reversed(self._passes):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end


def _origin(edits: list[tuple[int, int, int, int]], position: int) -> tuple[int, int]:
    idx = bisect_right(edits, position, key=lambda edit: edit[0])
    _, new_end, old_start, old_end = edits[idx - 1] if idx else (0, 0, 0, 0)
    if position < new_end:
        return old_start, old_end
    return old_end + position - new_end, old_end + position - new_end + 1
