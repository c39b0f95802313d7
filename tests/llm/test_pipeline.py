"""Tests for the corpus pipeline. All data is synthetic, including the email address and placeholder insults."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stationwx.llm.queries import BYTE_TOKENIZER
from stationwx.llm.tables import SCHEMAS, read_table
from tests.compare import collect_records
from tests.llm.made_up import reference_token_ids, generate_words, table
from tests.llm.test_packing import validate_sequence_lengths

BENCHMARK_TEXT = " ".join(generate_words(1000, 20))
TEXTS = {
    n: " ".join(generate_words(n, 60) + ["grubs", "maggots"] * (n % 4 == 0))
    for n in range(200)
}
TEXTS |= {
    201: f"{TEXTS[1]} again",
    202: f"{BENCHMARK_TEXT} {TEXTS[2]}",
    203: "write to jo [at] example [dot] org",
    205: None,
    206: "",
    207: "so long " * 20_000,
    None: "no key",
}
TOXIC_DOC_IDS = set(range(0, 200, 4))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in TEXTS.items()
    ]
    rows_by_table = {
        "documents": [*docs, docs[3]],
        "labels": [(n, None, int(n in TOXIC_DOC_IDS)) for n in range(150)],
        "benchmark": [(0, BENCHMARK_TEXT)],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in rows_by_table.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    token_ids = {}
    for piece in sorted(collect_records(packed), key=lambda row: row["piece"]):
        token_ids.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    expected = {
        doc_id: text
        for doc_id, text in TEXTS.items()
        if doc_id not in {*TOXIC_DOC_IDS, 201, 202}
    }
    expected[203] = "write to <EMAIL>"
    assert token_ids == {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        for doc_id, text in expected.items()
    }
    assert len(validate_sequence_lengths(packed, 1024)) < len(expected)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", TOXIC_DOC_IDS),
        ("near_dedup", {201}),
        ("decontamination", {202}),
        ("pii", set()),
    ],
)
def test_stage_drops_only_targeted_documents_and_ignores_extra_columns(
    spark, folder, name, dropped
):
    docs = read_table(spark, folder, "documents")
    extra_columns = {
        column: lit("other")
        for column in ("toxicity", "kept", "contaminated", "original")
    }
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs.withColumns(extra_columns), folder
    )
    assert result.dtypes == docs.dtypes
    rows = collect_records(result)
    assert {row["doc_id"] for row in rows} == set(TEXTS) - dropped
    assert all(row["n_chars"] == len(row["text"]) for row in rows if row["text"])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    empty_docs = read_table(spark, folder, "documents").where("doc_id < 0")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_docs, folder).collect() == []
