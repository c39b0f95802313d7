"""Check each built-in query on the sample tables against a SQL or Python reference."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from stationwx.llm import queries
from stationwx.llm.tables import SCHEMAS
from stationwx.llm.tasks import arrow_schema
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.llm.made_up import reference_token_ids
from tests.llm.test_packing import validate_sequence_lengths
from tests.llm.test_pii import reference_pii_spans

WITH_SQL = [
    "url_verdicts",
    "near_duplicate_groups",
    "benchmark_overlap",
    "nearest_vectors",
]
QUERIES_WITHOUT_SQL = [
    *("page_texts", "personal_data", "packed_pieces"),
    *("token_file_contents", "document_token_counts", "toxicity_scores"),
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    return {name: pq.read_table(f"{folder}/{name}.parquet") for name in SCHEMAS}


@pytest.fixture(scope="module")
def texts(tables):
    return {
        row["doc_id"]: row["text"]
        for row in tables["documents"].sort_by("doc_id").to_pylist()
    }


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, folder, tables, name):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), **tables)
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


@pytest.mark.parametrize("name", WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_schema(schema).empty_table(), tmp_path / f"{table_name}.parquet"
        )
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []


def test_page_texts_match_article_content(spark, folder, tables):
    def build_expected_row(page):
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            html.unescape(block).split()
            for block in re.split("</?(?:h1|p|b|br)>", article_html)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        queries.page_texts(spark, folder),
        map(build_expected_row, tables["pages"].to_pylist()),
    )


def test_personal_data_matches_reference_patterns(spark, folder, texts):
    def build_expected_row(doc_id):
        spans = reference_pii_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        return {
            "doc_id": doc_id,
            **{
                f"n_{kind}": kinds.count(kind)
                for kind in ("email", "ip", "card", "phone")
            },
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
            "n_disguised": 0,
        }

    assert_same_rows(
        queries.personal_data(spark, folder), map(build_expected_row, texts)
    )


def test_packed_pieces_hold_every_token_in_nearly_full_sequences(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = [*reference_token_ids(queries.BYTE_TOKENIZER, text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            piece_fields = {"piece": piece, "start": start, "length": end - start}
            expected.append(
                {"doc_id": doc_id, **piece_fields, "ids_crc32": crc(ids[start:end])}
            )
    packed = queries.packed_pieces(spark, folder)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert np.mean(validate_sequence_lengths(packed, 1024)) > 0.98 * 1024


def test_token_files_hold_every_document_in_order(spark, folder, texts):
    encoded_docs = [
        [*reference_token_ids(queries.WORD_TOKENIZER, text), 1]
        for text in texts.values()
    ]
    expected = [
        {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": crc(ids)}
        for doc_id, ids, start in zip(
            texts, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]
    assert_same_rows(queries.token_file_contents(spark, folder), expected)


def test_token_counts_match_reference_tokenizer(spark, folder, texts):
    counts = {
        doc_id: len(reference_token_ids(queries.BYTE_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_tokens": n,
            "over_limit": n > 1024,
        }
        for doc_id, n in counts.items()
    ]
    assert_same_rows(
        queries.document_token_counts(spark, folder).drop("fit_chars"), expected
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    scores = {
        row["doc_id"]: row
        for row in collect_records(queries.toxicity_scores(spark, folder))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        row["predicted"] == (0.5 <= row["score"] <= 1) for row in scores.values()
    )
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    flagged_labels = [
        row["toxic"] for row in held_out if scores[row["doc_id"]]["predicted"]
    ]
    assert np.mean(flagged_labels) > 0.95
    assert sum(flagged_labels) > 0.85 * sum(row["toxic"] for row in held_out)
