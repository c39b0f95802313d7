"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last return the ``documents`` schema and drop any extra columns. Null values
pass through, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from stationwx.llm.decontaminate import find_contamination
from stationwx.llm.near_dedup import drop_near_duplicates
from stationwx.llm.packing import chunk_documents, pack_pieces
from stationwx.llm.pii import redact_pii
from stationwx.llm.queries import (
    BYTE_END_ID,
    BYTE_TOKENIZER,
    CONTEXT_TOKENS,
    HELD_OUT,
    TOXIC_FROM,
)
from stationwx.llm.tables import read_table
from stationwx.llm.tokenizing import resolve_tokenizer_path
from stationwx.llm.toxicity import score_toxicity, train_toxicity
from stationwx.sources.sinks import materialize_as_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Duplicate rows get the same result. Rows with null or empty text are kept, and all rows are
    kept if no document is labelled.
    """
    docs = docs.select(COLUMNS)
    labels = read_table(spark, sf_dir, "labels")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, labels.where(f"NOT ({HELD_OUT})"))
    )
    return scored_df.where(
        f"toxicity < {TOXIC_FROM} OR coalesce(text, '') = ''"
    ).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Exact duplicate rows collapse to one. Documents with no words or a null id are never treated
    as duplicates.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with ``benchmark`` passages.

    Rows with null or empty text are kept. Duplicate rows get the same result.
    """
    flagged_df = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` where the text changed.

    No rows are dropped, and null text stays null.
    """
    redacted_df = redact_pii(docs.select(*COLUMNS, col("text").alias("original")))
    n_chars = expr("if(text != original, length(text), n_chars)")
    return redacted_df.withColumn("n_chars", n_chars).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a training sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end token id.
    """
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID, CONTEXT_TOKENS
    )
    return pack_pieces(chunks, CONTEXT_TOKENS).pieces.withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
