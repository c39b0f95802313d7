"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationwx.llm.deobfuscate import OBFUSCATION_PREFILTER, DeobfuscatedText
from stationwx.llm.pii import find_pii, redact_pii, scan_texts
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(numbers):
        doubled = [2 * n - 9 * (n > 4) for n in numbers[-2::-2]]
        return (sum(numbers[::-2]) + sum(doubled)) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda x: 13 <= len(digits(x)) <= 19 and passes_luhn(digits(x)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def spans(text: str) -> list:
    return next(scan_texts(pa.array([text])))[1]


def joined_text_strategy(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=25).map("".join)


@settings(max_examples=1000, deadline=None)
@given(
    joined_text_strategy(
        *"@..+- (aé01", "x.y", "255", "256", "1.2", "0007", "4111 1111 1111 1111", "５"
    )
)
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [span[:3] for span in spans(text) if not span[3]] == reference_pii_spans(
        text
    )


@settings(max_examples=1000, deadline=None)
@given(
    joined_text_strategy(
        *"  -_[]()1x@.о\u200bﬁ", "at", "DOT", " dot ", "one", "Fünf", "plus "
    )
)
def test_prefilter_catches_unicode_and_spelled_out_obfuscation(text):
    if not pc.match_substring_regex(pa.array([text]), OBFUSCATION_PREFILTER)[0].as_py():
        assert DeobfuscatedText(text).text == text


@settings(max_examples=3000, deadline=None)
@given(
    joined_text_strategy(
        *"  .@+*1Olöx",
        *(
            " at ",
            " AT ",
            " . ",
            " point ",
            "x.org",
            "a b ",
            "%40",
            "5550123",
            "double ",
            "oh",
        ),
    )
)
def test_prefilter_catches_escapes_spacing_and_digit_lookalikes(text):
    if not pc.match_substring_regex(pa.array([text]), OBFUSCATION_PREFILTER)[0].as_py():
        assert DeobfuscatedText(text).text == text
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans(text))


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo dot doe AT mail dot example DOT org"),
        ("email", "jo(at)example.org"),
        ("email", "jo@example[.]org"),
        ("email", "jо\u200bhn＠ехample.org"),
        ("email", "ﬁona@example.org"),
        ("email", "jo AT example.org"),
        ("email", "jo.doe at example.org"),
        ("email", "jo&#64;example&period;org"),
        ("email", "jo%40example.org"),
        ("email", "jo (at) mail . example . org"),
        ("email", "j o @ e x a m p l e . o r g"),
        ("email", "jo  at  example  dot  org"),
        ("email", "jo*at*example*dot*org"),
        ("email", "jo arroba example punto org"),
        ("email", "jo (ät) example (punkt) org"),
        ("email", "jo arobase example point org"),
        ("email", "jöhn@example.org"),
        ("ip", "192 . 0 . 2 . 17"),
        ("ip", "1\ufe0f\u20e392.O.2.17"),
        ("ip", "one nine two point zero point two point one"),
        ("card", "four 111 1111 1111 1111"),
        ("card", "fouroneoneone 1111 1111 1111"),
        ("card", "4111 llll 1111 1I11"),
        ("phone", "+one 555 010 0123"),
        ("phone", "plus 1 555 010 0123"),
        ("phone", "+1 555 O1O O123"),
        ("phone", "+1 triple five oh one double oh one two three"),
        ("phone", "five five five zero one zero zero one two three"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ 1111 1111 111𝟏"),
        ("card", "four one one one 1111 1111 1111"),
        ("phone", "plus one five five five, zero one zero, zero one two three"),
        ("phone", "+49 drei null 5550 1234"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, written):
    text = f"ﬂy 🙂 see \u200b {written} today"
    start = text.index(written)
    assert (kind, start, start + len(written), True) in spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "one or two dots at noon",
        "un 4111111111111112",
        "v1.2.3 at 10.30",
        "we are at this point in time",
        "get setup.exe at www.example.org",
        "one two three four five six seven eight nine",
        "oh oh oh oh oh oh oh oh oh oh",
        "a b c d e f g h i j, up 140% at 12 o'clock",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert spans(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "+1 (555) 010-0123 un jour",
        "+1 555 010 0123 lol",
        "zero 4111 1111 1111 1111",
        "un 198.51.100.142",
        "198.51.100.142 un",
        "198.51.100.142. Il",
    ],
)
def test_unobfuscated_number_span_excludes_adjacent_words(text):
    assert [span[:3] for span in spans(text)] == reference_pii_spans(text) != []


def test_scan_completes_on_long_repetitive_input():
    assert (
        spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1 " + "one " * 50_000 + "Ж")
        == []
    )


@pytest.mark.parametrize(
    "unit", ["a ", "a.", "é", "1O ", "un", " at ", "@a . ", "a1_", " "]
)
def test_scans_repeated_partial_obfuscations_within_time_limit(unit):
    start_time = time.process_time()
    spans(unit * 50_000 + "Ж")
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c",
        "a@b.c",
        "+1 4111 1111 1111 11 or jo (at) example.org, 10.0.0.1.",
    ]
    docs = documents(spark, texts, PII="old", masked="mine", results="mine")
    detected = find_pii(docs)
    assert detected.columns == ["doc_id", "text", "masked", "results", "pii"]
    assert list(map(len, collect_by_doc_id(detected, "pii"))) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1, 3]
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    assert collect_by_doc_id(redacted, "text") == [
        *EDGE_CASE_TEXTS,
        "<EMAIL>",
        "<EMAIL>",
        "<PHONE> or <EMAIL>, <IP>.",
    ]


def test_overlapping_spans_merge_into_one_tag(spark):
    redacted = redact_pii(documents(spark, ["to jоhn@10.0.0.1 now"]))
    assert collect_by_doc_id(redacted, "text") == ["to <EMAIL> now"]
