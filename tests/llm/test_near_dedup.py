from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationwx.llm.hamming import MultiIndex, hamming_join
from stationwx.llm.near_dedup import drop_near_duplicates, find_near_duplicates, minhash
from stationwx.llm.words import SPLIT_ON_WHITESPACE, Words, shingles
from tests.compare import assert_same_rows
from tests.conftest import settings as session_settings
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_words, table


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def hashed_shingle_sets(texts: list[str], width: int):
    return shingles(
        Words.of(pa.array(texts), SPLIT_ON_WHITESPACE).hashes(), width
    ).distinct()


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = words.copy()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.random()}"
    return words


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aAÉ \t\x00\xa0", max_size=30), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = hashed_shingle_sets(texts, width)
    for a, b in [(0, 0), *combinations(range(len(texts)), 2)]:
        common = shingle_set(texts[a], width) & shingle_set(texts[b], width)
        assert len(np.intersect1d(hashed[a], hashed[b])) == len(common)


def test_signature_distances_are_binomial_at_the_threshold():
    unions = ([f"{n}-{i}" for i in range(100)] for n in range(2000))
    pairs = [(words[:90], words[10:]) for words in unions]
    signatures = minhash(
        hashed_shingle_sets([" ".join(words) for pair in pairs for words in pair], 1),
        100,
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(20, abs=0.4)
    assert distances.std() == pytest.approx(4, abs=0.3)
    assert distances.max() <= MultiIndex().radius


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(3, 4, 0), MultiIndex(3, 5, 2)]
)
def test_signatures_with_evenly_spread_mismatches_share_a_key(index):
    rng = np.random.default_rng(0)
    for closest_chunk in range(index.chunks):
        mismatches = np.zeros((index.chunks, index.chunk_size), np.uint16)
        for chunk, row in enumerate(mismatches):
            row[
                rng.permutation(index.chunk_size)[
                    : index.errors + (chunk != closest_chunk)
                ]
            ] = 1
        assert mismatches.sum() == index.radius
        keys = index.keys(np.stack([mismatches.ravel(), 0 * mismatches.ravel()]))
        assert (keys[0] == keys[1]).any()


def test_hamming_join_connects_all_pairs_within_radius(spark, crowded):
    index = MultiIndex(2, 4, 1)
    signatures = np.random.default_rng(0).integers(0, 6, (300, 8)).astype("<u2")
    df = table(
        spark, list(enumerate(map(bytes, signatures))), "id long, signature binary"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = hamming_join(df, index, block_bytes=32).links.collect()
    expected_edges = np.argwhere(
        (signatures[:, None] != signatures).sum(axis=2) <= index.radius
    )
    assert 20 < len(set(label_connected_components(300, expected_edges))) < 250
    assert label_connected_components(300, edges) == label_connected_components(
        300, expected_edges
    )


@pytest.mark.parametrize("block_bytes", [6000, 1 << 20])
def test_groups_match_brute_force_jaccard(spark, block_bytes):
    rng = random.Random(0)
    base = generate_words(0, 150)
    variants = [apply_random_edits(base, rng.randint(0, 6), rng) for _ in range(150)]
    chain = [generate_words(1, 100)]
    for _ in range(20):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    borderline = generate_words(2, 54)
    partial_overlaps = [base[:70] + generate_words(n, 40) for n in range(3, 9)]
    word_lists = [
        *variants,
        *chain,
        borderline,
        borderline[:44],
        borderline[11:],
        *partial_overlaps,
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, "WORD\n", "so long " * 9]
    rng.shuffle(texts)

    shingle_sets = [shingle_set(text, 5) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": label,
            "kept": doc_id == label,
        }
        for doc_id, label in enumerate(
            label_connected_components(len(shingle_sets), edges)
        )
    ]
    docs = documents(spark, texts, id="other", group="other", kept="other")
    assert_same_rows(find_near_duplicates(docs, block_bytes=block_bytes), expected)


def test_keeps_one_row_per_group_with_broadcast_disabled(spark, crowded):
    text = " ".join(generate_words(0, 80))
    expected = [
        (1, text, "a"),
        (3, "twice", "b"),
        (4, None, "c"),
        (5, None, None),
        (None, text, "d"),
    ]
    duplicates = [
        (2, f"{text} more", "e"),
        (2, f"{text} more", "e"),
        (3, "twice", "b"),
        (3, "why", "f"),
    ]
    docs = table(
        spark, [*duplicates, *expected], "doc_id long, text string, other string"
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, deduplicated), key=str) == sorted(expected, key=str)
