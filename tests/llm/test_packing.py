from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stationwx.llm.packing import (
    assemble_sequences,
    best_fit,
    chunk_documents,
    lower_bound,
    pack_pieces,
)
from stationwx.llm.queries import BYTE_TOKENIZER
from stationwx.llm.tokenizing import resolve_tokenizer_path
from tests.compare import collect_records
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, reference_token_ids, table


def validate_sequence_lengths(packed, capacity: int) -> list[int]:
    """Assert that pieces are contiguous and within capacity, and return each sequence's token count."""
    sequence_lengths = Counter()
    for piece in sorted(
        collect_records(packed), key=lambda row: (row["offset"], row["length"])
    ):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def min_sequence_count(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 25))
def test_lower_bound_never_exceeds_optimum(data, capacity):
    lengths = data.draw(st.lists(st.integers(0, capacity), min_size=1, max_size=8))
    assert lower_bound(np.array(lengths), capacity) <= min_sequence_count(
        lengths, capacity
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([70] * 10 + [35] * 4), 100) == 12


def test_best_fit_minimizes_remaining_capacity():
    assert best_fit(np.array([7, 5, 4, 1, 3]), 10) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces = table(spark, [(rng.randint(18, 60),) for _ in range(2000)], "length int")
    baseline, exchanged = (
        pack_pieces(pieces, 100, 100, exchanges) for exchanges in (0, 3)
    )
    first_pass = collect_records(baseline.certificates)
    assert len(validate_sequence_lengths(baseline.pieces, 100)) == sum(
        row["sequences"] for row in first_pass
    )
    assert any(row["sequences"] > row["lower_bound"] for row in first_pass)
    assert all(
        row["sequences"] >= row["lower_bound"]
        for row in collect_records(exchanged.certificates)
    )
    assert len(validate_sequence_lengths(exchanged.pieces, 100)) < len(
        validate_sequence_lengths(baseline.pieces, 100)
    )
    assert exchanged.pieces.count() == 2000


def test_provably_optimal_partitions_are_not_repacked(spark):
    packing = pack_pieces(
        table(spark, [(34,)] * 300, "length int"), 100, partition_size=50
    )
    assert {row["exchange"] for row in collect_records(packing.certificates)} == {0}


def test_pieces_with_invalid_length_get_null_sequence_id(spark):
    rows = [(length, "mine", "old") for length in (None, -1, 11, 10, 0, 5, 5)]
    packed = pack_pieces(
        table(spark, rows, "length int, row string, offset string"), 10
    ).pieces
    assert packed.columns == ["length", "row", "sequence_id", "offset"]
    assert {row.length for row in packed.where("sequence_id IS NULL").collect()} == {
        None,
        -1,
        11,
    }
    assert validate_sequence_lengths(packed.where("offset IS NOT NULL"), 10) == [10, 10]


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, length="old").union(
        documents(spark, [None], length="old")
    )
    docs = docs.union(spark.sql("SELECT NULL, 'no key', NULL"))
    packed = pack_pieces(
        chunk_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), 2, 16), 16
    ).pieces
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_records(assemble_sequences(packed))
    }
    restored = {}
    for piece in sorted(collect_records(packed), key=lambda row: row["piece"]):
        assert piece["piece"] == 0 or piece["length"] == 16
        ids = sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        restored.setdefault(piece["doc_id"], []).extend(ids)
    texts = {**dict(enumerate(EDGE_CASE_TEXTS)), None: "no key"}
    expected = {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        for doc_id, text in texts.items()
    }
    assert restored == expected | {0: [2, 2]}
