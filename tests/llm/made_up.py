"""Small synthetic tables and texts for the corpus tests."""

from __future__ import annotations

import random
from functools import cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stationwx.llm.tokenizing import resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "word",
    "word",
    "They're  sure,\n\nit's  3.50   or\r\nWE'LL see... a.b,c",
    "Ünïcödé ΟΔΟΣ İstanbul Привет 日本語のテキスト 🙂 é \u0301x   y z",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>x <|endof",
    "nul\x00byte \x1cfield \x85next",
    "x" * 3000,
    "so long " * 20_000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with very few duplicates."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def documents(spark, texts, **extra_columns) -> DataFrame:
    """Create a DataFrame of texts with a zero-based ``doc_id`` and any constant string columns."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_columns)]
    )
    rows = [
        (doc_id, text, *extra_columns.values()) for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, schema)


def table(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def collect_by_doc_id(df: DataFrame, name: str) -> list:
    """Collect a column's values, sorted by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
