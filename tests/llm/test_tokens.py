"""Check encoding, prefix counts and token files against full-text encoding by the tokenizers library."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from stationwx.llm.dac import TokenFile, optimal_chunk_widths, serialize_token_file
from stationwx.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from stationwx.llm.ragged import RaggedArray
from stationwx.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    tokens_in_prefix,
)
from stationwx.llm.token_store import read_token_store, lookup_tokens, write_token_store
from stationwx.llm.tokenizing import (
    Encoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.compare import collect_records
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, reference_token_ids, table

EDGE_CASE_FRAGMENTS = [
    *"    \n\n\t\r.,'!<|>-=1Aaés\x1c\x85  \u3000\u0301İΣЖ日🙂",
    *("'re", "'ll", "the", "tion", "aaa", "ÉTÉ", "<|endoftext|>", "<|startoftext|>"),
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(read_tokenizer_json(resolve_tokenizer_path(name)), memo_bytes=20_000)


@cache
def counter() -> PrefixCounter:
    return PrefixCounter(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=500, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=6))
@example(["a\n\n<|endoftext|>", "\n\n", "."])
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    ids = encoder(name).encode(pa.array(texts), 7)
    assert ids.to_lists().to_pylist() == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_european_script_encoding_matches_reference_tokenizer(name):
    text = "".join(f" {chr(code)}a{chr(code)}" for code in range(0x500))
    assert encoder(name).encode(pa.array([text]), 7)[0].tolist() == [
        *reference_token_ids(name, text),
        7,
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "one, two.\nthree"
    expected = [*Tokenizer.from_str(tokenizer_json).encode(text).ids, 7]
    assert Encoder(tokenizer_json).encode(pa.array([text]), 7)[0].tolist() == expected


@settings(max_examples=500, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
@example(["\n\n.", "a\xa0 b"])
def test_prefix_counts_match_reference_tokenizer(texts):
    for text, counts in zip(texts, counter().tables(pa.array(texts)), strict=True):
        prefixes = [text[:end] for end in range(len(text) + 1)]
        assert counts.tolist() == [
            len(reference_token_ids(BYTE_TOKENIZER, prefix)) for prefix in prefixes
        ]


def test_stored_prefix_counts_support_token_budget_queries(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, n_tokens="old")
    counted = count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), budget=5, keep_prefixes=True
    )
    counts_col = col("prefix_tokens")
    derived_columns = {
        "fit": longest_prefix(counts_col, 5),
        "ten": tokens_in_prefix(counts_col, 10),
    }
    rows = collect_records(counted.withColumns(derived_columns))
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        text = row["text"] or ""
        expected_counts = [
            len(reference_token_ids(BYTE_TOKENIZER, text[:end]))
            for end in range(len(text[:99]) + 1)
        ]
        assert row["n_tokens"] == len(reference_token_ids(BYTE_TOKENIZER, text))
        assert (
            row["fit"]
            == row["fit_chars"]
            == max(end for end, n in enumerate(expected_counts) if n <= 5)
        )
        assert row["ten"] == expected_counts[:11][-1]


def test_prefix_counts_require_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("count", [1, 511, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [0, 4, 16, 32])
def test_token_file_supports_random_access(count, bits):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    encoded_docs = RaggedArray(ids.astype("<u4"), np.array([0, 1, count]))
    token_file = TokenFile(
        b"".join(serialize_token_file(pa.array([None, 5]), encoded_docs))
    )
    positions = rng.permutation(count)
    assert token_file.keys.to_pylist() == [None, 5]
    assert token_file.ids_at(positions).tolist() == ids[positions].tolist()
    assert token_file.documents().values.tolist() == ids.tolist()
    with pytest.raises(IndexError):
        token_file.ids_at([count])


def test_single_token_lookup_reads_small_fraction_of_file():
    rng, count = np.random.default_rng(0), 1 << 22
    ids = rng.integers(0, 2**16, count) >> rng.integers(0, 17, count)
    data = b"".join(
        serialize_token_file(
            pa.array([1]), RaggedArray(ids.astype("<u4"), np.array([0, count]))
        )
    )
    for position in (0, count - 1, *rng.integers(0, count, 50)):
        token_file = TokenFile(data)
        assert token_file.ids_at([position]).tolist() == [ids[position]]
        assert token_file.pages.fetched_bytes < len(data) / 15
    assert np.array_equal(token_file.documents().values, ids)
    assert token_file.pages.fetched_bytes == len(data)


def test_rejects_truncated_token_file():
    encoded_docs = RaggedArray(np.arange(900, dtype="<u4"), np.array([0, 900]))
    data = b"".join(serialize_token_file(pa.array([1]), encoded_docs))
    for size in (0, 3, 40, len(data) - 9):
        with pytest.raises(ValueError):
            TokenFile(data[:size])


def test_chunk_widths_adapt_to_token_id_distribution():
    assert optimal_chunk_widths(
        np.array([3] * 1000 + [300] * 100 + [70_000], "<u4")
    ) == [4, 8, 8]
    assert optimal_chunk_widths(np.array([40_000] * 1000, "<u4")) == [16]


def test_token_store_round_trips_edge_case_rows_in_key_order(spark, tmp_path):
    rows = [(None, "no key"), *enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice")]
    docs = table(spark, rows[::-1], "doc_id long, text string").withColumn(
        "key", lit("other")
    )
    store_dir = str(tmp_path / "a store")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert (
        write_token_store(docs, store_dir, tokenizer_path, 1, file_tokens=20).count()
        > 3
    )
    # Simulate a partial file left by a failed task.
    (tmp_path / "a store" / "tokens-000000-0000-unfinished.dac").write_bytes(b"TOK")

    expected = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    stored = sorted(
        collect_records(read_token_store(spark, store_dir)),
        key=lambda row: row["start"],
    )
    assert [
        (r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in stored
    ] == expected

    corpus = [token for _, ids in expected for token in ids]
    result = lookup_tokens(
        spark.range(-1, len(corpus) + 1).toDF("position"), store_dir
    ).toArrow()
    assert result.sort_by("position")["token_id"].to_pylist() == [None, *corpus, None]
    with pytest.raises(FileExistsError):
        write_token_store(docs, store_dir, tokenizer_path, 1)
