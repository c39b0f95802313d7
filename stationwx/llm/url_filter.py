"""Allow or block URLs by the longest matching rule.

Rules are stored in a trie that is traversed by host labels from right to left, and by path segments
from each matching domain. Lookup cost therefore depends on URL length, not on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    struct,
    translate,
)

from stationwx.llm.tasks import (
    add_computed_columns,
    cache_per_worker,
    unused_column_name,
    decode_strings,
    text_or_empty,
)
from stationwx.sources.sinks import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in "/"
        ):
            raise ValueError(f"Not a valid rule: {self}")


class RuleTrie:
    """A trie with integer node IDs. Each edge is a host label or a slash-prefixed path segment."""

    def __init__(self, rules: Iterable[Rule]):
        self._edges: dict[tuple[int, str], int] = {}
        # A rule's last path segment only has to be a prefix of the corresponding URL segment.
        self._endings: dict[tuple[int, str], tuple[int, bool, str]] = {}
        self._ending_lengths: dict[int, set[int]] = {}
        for rule in rules:
            host = rule.host.translate(_LOWER)
            *segments, last_segment = _split_path(rule.path)
            node = 0
            for edge in [*reversed(host.split(".")), *segments]:
                node = self._edges.setdefault((node, edge), len(self._edges) + 1)
            priority = len(host + rule.path), rule.verdict == BLOCK, host + rule.path
            self._endings[node, last_segment] = max(
                priority, self._endings.get((node, last_segment), priority)
            )
            self._ending_lengths.setdefault(node, set()).add(len(last_segment))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the text and verdict of the highest-priority matching rule, or ``(None, None)``."""
        best = max(self._fitting(host, _split_path(path)), default=None)
        return (best[2], BLOCK if best[1] else ALLOW) if best else (None, None)

    def _fitting(
        self, host: str, segments: list[str]
    ) -> Iterator[tuple[int, bool, str]]:
        domain_node = 0
        for label in reversed(host.split(".")):
            if (domain_node := self._edges.get((domain_node, label))) is None:
                return
            node = domain_node
            for segment in segments:
                for length in self._ending_lengths.get(node, ()):
                    if priority := self._endings.get((node, segment[:length])):
                        yield priority
                if (node := self._edges.get((node, segment))) is None:
                    break


def _split_path(path: str) -> list[str]:
    return [f"/{segment}" for segment in path.split("/")[1:]] or [""]


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    url: str = "url",
    rules_per_trie: int = 250_000,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` or null, and the ``verdict``.

    The longest rule (host plus path) takes precedence. Ties go to a blocking rule, then to the
    lexicographically last one. The host is everything between the first ``://`` and the path,
    lowercased. A URL that is null or has no ``://`` gets an empty host and path. URLs are never
    truncated. Duplicate rows are preserved, existing columns with the output names are replaced,
    and empty input produces empty output.

    Args:
        default: The verdict when no rule matches.
        rules_per_trie: Maximum number of rules per broadcast. A longer list is applied in several
            passes, with the same result.
    """
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    rule_batches = batched(rules, rules_per_trie)
    result = _apply_trie(
        pages.withColumns({"host": lowercase_host, "path": path}),
        next(rule_batches, ()),
    )

    priority = struct(F.length("rule").alias("size"), "verdict", "rule")
    best_col = unused_column_name(pages, "best")
    for batch in rule_batches:
        result = _apply_trie(
            materialize_as_parquet(result.withColumn(best_col, priority), "urls"), batch
        )
        best_match = greatest(col(best_col), priority)
        result = result.withColumns(
            {name: best_match[name] for name in ("rule", "verdict")}
        ).drop(best_col)
    return result.withColumn("verdict", coalesce("verdict", lit(default)))


def _apply_trie(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    get_trie = cache_per_worker(pages.sparkSession, RuleTrie, rules)

    def match_rules(addresses: pa.Array) -> list:
        encoded = addresses.dictionary_encode()
        match = get_trie().match
        parts = (
            address.partition("/") for address in decode_strings(encoded.dictionary)
        )
        matches = [match(host, slash + rest) for host, slash, rest in parts]
        return [
            pa.array(column, pa.string()).take(encoded.indices)
            for column in zip(*matches)
        ]

    return add_computed_columns(
        pages, concat("host", "path"), match_rules, "rule string, verdict string"
    )
