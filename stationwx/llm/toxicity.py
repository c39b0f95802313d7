"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its distinct words and their byte prefixes, which let the model generalize across
forms of a word. Spark counts terms in the training examples and selects those most informative of
the label. The model is fitted on these terms, and then scores each text without truncation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from stationwx.functions.quoting import ident
from stationwx.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from stationwx.llm.ragged import RaggedArray
from stationwx.llm.tasks import (
    Batches,
    add_computed_columns,
    broadcast_value,
    slice_by_bytes,
    text_or_empty,
)
from stationwx.llm.words import SPLIT_ON_PUNCTUATION, HashIndex, Words
from stationwx.sources.workspace import materialize_with_counts

_STEM_BYTES = (4, 5, 6, 7)
_COUNTING_SLICE_BYTES = 4 << 20
_TERM_ID_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable factorization machine and its term hashes, ordered by term ID."""

    terms: HashIndex
    machine: FactorizationMachine


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 8192,
    training: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1, using only their text as features.

    Null labels and keys are ignored, as are other columns. Null text is treated as empty. Examples
    are deduplicated by text and label. If there are no examples, every text scores 0.25.

    Args:
        max_examples: Maximum number of labelled keys to train on, sampled by lowest hash.
        max_terms: Maximum vocabulary size; at most 65,536.
    """
    if max_terms > np.iinfo(_TERM_ID_DTYPE).max + 1:
        raise ValueError("Terms are numbered with 16 bits")
    texts = docs.select(col(ident(key)).alias("key"), text_or_empty(text).alias("text"))
    labelled = labels.selectExpr(
        f"{ident(key)} AS key", f"CAST({ident(label)} AS INT) AS label"
    )
    labelled = (
        labelled.where("label IN (0, 1)")
        .distinct()
        .join(texts.select("key").distinct(), "key")
    )
    sample = labelled.orderBy(xxhash64("key"), "label").limit(max_examples)
    examples, counts = materialize_with_counts(
        texts.join(broadcast(sample), "key").select("text", "label").distinct(),
        {"ones": "count_if(label = 1)", "zeros": "count_if(label = 0)"},
    )
    terms = HashIndex(
        _select_informative_terms(examples, counts["ones"], counts["zeros"], max_terms)
    )
    get_terms = broadcast_value(docs.sparkSession, terms)

    def encode_terms(batch: pa.Array) -> list:
        return [_lookup_term_ids(batch, get_terms()).to_binary()]

    rows = (
        add_computed_columns(examples, col("text"), encode_terms, "terms binary")
        .drop("text")
        .toArrow()
    )
    rows = rows.sort_by([("terms", "ascending"), ("label", "ascending")])
    term_ids = RaggedArray.from_binary(rows["terms"], _TERM_ID_DTYPE)
    targets = rows["label"].to_numpy()
    return ToxicityModel(
        terms, fit_factorization_machine(term_ids, targets, len(terms.keys), training)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the predicted probability from 0 to 1 that the text is toxic.

    Null or empty text scores the same as text with no known terms. Texts are never truncated, and
    identical texts get identical scores. An existing ``toxicity`` column is replaced, and empty
    input produces empty output.
    """
    get_model = broadcast_value(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> list:
        return [
            get_model().machine.probabilities(
                _lookup_term_ids(texts, get_model().terms)
            )
        ]

    return add_computed_columns(
        docs, text_or_empty(text), score_texts, "toxicity double"
    )


def _hash_terms(texts: pa.Array) -> RaggedArray:
    words = Words.of(texts, SPLIT_ON_PUNCTUATION)
    hash_arrays = [words.hashes(), *map(words.stem_hashes, _STEM_BYTES)]
    by_word = np.stack([hashes.values for hashes in hash_arrays], axis=1)
    return RaggedArray(by_word.ravel(), words.offsets * len(hash_arrays))


def _lookup_term_ids(texts: pa.Array, terms: HashIndex) -> RaggedArray:
    hashes = _hash_terms(texts)
    positions, term_ids = terms.find(hashes.values)
    offsets = np.searchsorted(positions, hashes.offsets)
    return RaggedArray(term_ids.astype(_TERM_ID_DTYPE), offsets).distinct()


def _select_informative_terms(
    examples: DataFrame, positives: int, negatives: int, max_terms: int
) -> np.ndarray:
    """Select the top terms by mutual information with the label, among those in two or more examples."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _COUNTING_SLICE_BYTES):
                for label in (0, 1):
                    texts = batch["text"][rows].filter(
                        batch["label"][rows].to_numpy() == label
                    )
                    terms, counts = np.unique_counts(
                        _hash_terms(texts).distinct().values
                    )
                    columns = [
                        terms.view(np.int64),
                        counts * label,
                        counts * (1 - label),
                    ]
                    yield pa.record_batch(columns, ["term", "ones", "zeros"])

    def entropy(*class_counts: str) -> str:
        total = " + ".join(class_counts)
        return " + ".join(
            f"if({n} > 0, ({n}) * ln(({total}) / ({n})), 0)" for n in class_counts
        )

    partial_counts = examples.mapInArrow(
        count_terms, "term long, ones long, zeros long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
    )
    conditional_entropy = f"{entropy('ones', 'zeros')} + {entropy(f'{positives} - ones', f'{negatives} - zeros')}"
    top_terms = (
        totals.where("ones + zeros > 1")
        .orderBy(expr(conditional_entropy), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
