"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text, and again on the output of
:mod:`stationwx.llm.deobfuscate`. Matches in the deobfuscated text are mapped to source offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationwx.functions.quoting import ident
from stationwx.llm.deobfuscate import OBFUSCATION_PREFILTER, DeobfuscatedText
from stationwx.llm.tasks import (
    add_computed_columns,
    unused_column_name,
    decode_strings,
    text_or_empty,
)
from stationwx.operators.columns import derive

PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int, bool]

_SPANS_SCHEMA = (
    "pii array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)

# Match emails outwards from the @ to avoid slow scans over long runs of letters.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]++")
_DIGIT_RUN = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start`` and ``end`` (in code points) of each match.

    Spans are sorted in :data:`PII_KINDS` order, then by start. ``disguised`` flags spans found only
    after deobfuscation. A plain span may overlap an obfuscated span or one of another kind. Null or
    empty texts have no spans, and texts are never truncated. Duplicate rows are processed
    independently, an existing ``pii`` column is replaced, and empty input produces empty output.
    """

    def detect_identifiers(texts: pa.Array) -> list:
        return [[spans for _, spans in scan_texts(texts)]]

    return add_computed_columns(
        docs, text_or_empty(text), detect_identifiers, _SPANS_SCHEMA
    )


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the tag of the earliest span, or the longest on a tie.
    Null texts stay null, and all rows and other columns are preserved.
    """

    def mask_identifiers(texts: pa.Array) -> list:
        return [
            [
                _redact_spans(source, spans) if spans else None
                for source, spans in scan_texts(texts)
            ]
        ]

    masked_col = unused_column_name(docs, "masked")
    masked_df = add_computed_columns(
        docs, text_or_empty(text), mask_identifiers, f"{masked_col} string"
    )
    return derive(masked_df, {text: f"coalesce({masked_col}, {ident(text)})"}).drop(
        masked_col
    )


def scan_texts(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its PII spans. Vectorized prefilters let most texts skip detection."""
    obfuscation_mask = pc.match_substring_regex(
        texts, OBFUSCATION_PREFILTER
    ).to_pylist()
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for source, maybe_obfuscated, is_candidate in zip(
        decode_strings(texts), obfuscation_mask, candidate_mask
    ):
        obfuscated_by_span = dict.fromkeys(
            _detect_spans(source) if is_candidate else (), False
        )
        if maybe_obfuscated:
            deobfuscated = DeobfuscatedText(source)
            for kind, start, end in _detect_spans(deobfuscated.text):
                obfuscated_by_span.setdefault(
                    (kind, *deobfuscated.source_span(start, end)), True
                )
        sorted_spans = sorted(
            obfuscated_by_span, key=lambda span: (PII_KINDS.index(span[0]), span)
        )
        yield source, [(*span, obfuscated_by_span[span]) for span in sorted_spans]


def _detect_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    reversed_text = text[::-1] if "@" in text else ""
    last_email_end = 0
    for domain in _DOMAIN.finditer(text):
        if mailbox := _MAILBOX.match(
            reversed_text, len(text) - domain.start(), len(text) - last_email_end
        ):
            last_email_end = domain.end()
            yield "email", len(text) - mailbox.end(), last_email_end
    for match in _DIGIT_RUN.finditer(text):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
