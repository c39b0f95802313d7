from __future__ import annotations

import random
import re

import pytest

from stationwx.llm.decontaminate import find_contamination
from tests.compare import collect_records
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text: str | None, items: list, window: int) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("window", "index_bytes"), [(13, 1 << 20), (6, 300), (2, 1 << 20)]
)
def test_overlap_matches_brute_force_search(spark, window, index_bytes):
    rng = random.Random(window)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "_\n"]) for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(4, 20))) for item_id in range(12)]
    items += [
        (20, "WORD"),
        (21, "so long"),
        (22, None),
        (23, "?!"),
        (None, "sure"),
        (3, "a " * 15),
    ]
    items += [(24, items[0][1]), items[1]]
    texts = [
        random_text(rng.randint(0, 60)) + rng.choice(items[:12])[1][4:]
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, "so", "long", "a " * 12, "a " * 40]
    docs = documents(spark, texts, n_words="old", digest="mine")
    result = find_contamination(
        docs, table(spark, items, ITEM_SCHEMA), window, index_bytes=index_bytes
    )
    rows = sorted(
        collect_records(result.where("digest = 'mine'")), key=lambda row: row["doc_id"]
    )
    assert [(row["n_words"], row["hit_words"], row["item_ids"]) for row in rows] == [
        brute_force_overlap(text, items, window) for text in texts
    ]


def test_flags_contamination_at_five_percent_overlap(spark):
    item_words = generate_words(0, 30)
    word_lists = [
        item_words[:13] + generate_words(1, 247),
        item_words[:13] + generate_words(1, 248),
        item_words[:12],
        [],
    ]
    docs = documents(spark, map(" ".join, word_lists))
    benchmark = table(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    assert collect_by_doc_id(find_contamination(docs, benchmark), "contaminated") == [
        True,
        False,
        False,
        False,
    ]
    assert (
        collect_by_doc_id(find_contamination(docs, benchmark.limit(0)), "contaminated")
        == [False] * 4
    )
