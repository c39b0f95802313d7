"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes how its last word is encoded, so prefix counts cannot be derived from the
tokens of the full text. However, a token sequence is a valid BPE encoding if and only if every
adjacent pair is the encoding of its own bytes (Berglund and van der Merwe, 2023). Exactly one token
can therefore end a given prefix and form a valid pair with the last token of the preceding text,
which gives ``count[end] = count[start] + 1``.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, lit, size, transform, when

from stationwx.llm.ragged import RaggedArray
from stationwx.llm.tasks import add_computed_columns, cache_per_worker, text_or_empty
from stationwx.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    FragmentCache,
    to_byte_symbols,
    is_byte_level_bpe,
    is_plain_word,
    load_tokenizer,
    read_tokenizer_json,
)

_PAIR_CACHE_SIZE = 1 << 18


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budget: int = 1024,
    keep_prefixes: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``fit_chars``, the length of the longest prefix within ``budget`` tokens.

    Null or empty texts have zero tokens. Texts are never truncated, and duplicate rows are counted
    independently. A special token's string counts as a single token. Existing columns with the
    output names are replaced, and empty input produces empty output.

    Args:
        tokenizer_path: Path to the JSON file of a byte-level BPE tokenizer.
        keep_prefixes: Also add ``prefix_tokens``, where entry ``i`` is the token count of the first
            ``i`` characters. Once it is stored, :func:`tokens_in_prefix` and :func:`longest_prefix`
            can query any other length or budget without a tokenizer.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    config = json.loads(tokenizer_json)
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not is_byte_level_bpe(config) or any(
        map(config["model"].get, unsupported_options)
    ):
        raise ValueError("Prefix counts need a plain byte-level BPE tokenizer")
    if budget < 0:
        raise ValueError("The budget cannot be negative")
    get_counter = cache_per_worker(docs.sparkSession, PrefixCounter, tokenizer_json)

    def count_prefixes(texts: pa.Array) -> list:
        tables = get_counter().tables(texts)
        totals = [table[-1] for table in tables]
        fit_chars = [
            len(table) - 1 - np.argmax(table[::-1] <= budget) for table in tables
        ]
        return [totals, fit_chars, tables] if keep_prefixes else [totals, fit_chars]

    schema = (
        "n_tokens long, fit_chars long" + ", prefix_tokens array<int>" * keep_prefixes
    )
    return add_computed_columns(
        docs, text_or_empty(text), count_prefixes, schema, ENCODING_SLICE_BYTES
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1).cast("int"))


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens.

    Prefix counts are not monotonic: completing a word can reduce the count.
    """
    return array_max(
        transform(prefix_tokens, lambda count, index: when(count <= budget, index))
    )


class PrefixCounter:
    """Builds tables of prefix token counts from cached per-fragment results."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._vocabulary = {token: token for token in self._tokenizer.get_vocab(False)}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._memo = FragmentCache(np.int16)
        tokenize = self._tokenizer.model.tokenize

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            tokens = [token.value for token in tokenize(left + right)]
            return tokens == ([left, right] if left else [right])

        self._may_follow = is_valid_pair

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        deltas = self._memo.apply(self._steps, texts)
        return [
            np.cumulative_sum(deltas[row], dtype=np.int32, include_initial=True)
            for row in range(len(deltas))
        ]

    def _steps(self, fragments: list[str]) -> RaggedArray:
        """Return the token count delta at each character of each fragment."""
        tables = RaggedArray.from_rows(
            list(map(self._fragment_table, fragments)), np.int32
        )
        deltas = np.delete(np.diff(tables.values, prepend=0), tables.offsets[:-1])
        return RaggedArray(
            deltas.astype(np.int16), tables.offsets - np.arange(len(tables) + 1)
        )

    def _fragment_table(self, text: str) -> list[int]:
        """Return a fragment's prefix counts, treating incomplete special tokens as ordinary text."""
        if not self._special.search(text):
            return self._ordinary_table(text)
        table, start = [0], 0
        for match in self._special.finditer(text):
            partial_counts = self._ordinary_table(text[start : match.end() - 1])
            table += [table[start] + count for count in partial_counts[1:]]
            table.append(table[match.start()] + 1)
            start = match.end()
        return table + [
            table[start] + count for count in self._ordinary_table(text[start:])[1:]
        ]

    def _ordinary_table(self, text: str) -> list[int]:
        table, base_count = [0], 0
        prev_start = prev_base_count = 0
        for word, (start, end) in self._split(text):
            counts = self._word_table(word, base_count)
            if len(word) == end - start:
                table += counts[1:]
            else:
                table += [
                    counts[offset]
                    for offset in accumulate(len(c.encode()) for c in text[start:end])
                ]
            # A prefix is pre-tokenized differently from the full text in two cases: it ends at
            # the end of a whitespace run, or inside a contraction such as 're.
            if start and text[start - 1 : start + 1].isspace():
                table[start + 1] = prev_base_count + self._count(
                    text[prev_start : start + 1]
                )
            elif end - start == 3 and text[start] == "'":
                table[start + 2] = base_count + self._count(text[start : start + 2])
            prev_start = start
            prev_base_count = base_count
            base_count = counts[-1]
        return table

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """Pre-tokenize text into byte-level words, each paired with its character span."""
        if is_plain_word(text):
            return [(to_byte_symbols(text), (0, len(text)))]
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def _count(self, text: str) -> int:
        return sum(self._word_table(word, 0)[-1] for word, _ in self._split(text))

    def _word_table(self, word: str, base_count: int) -> list[int]:
        """Return the token count of each byte prefix of a word, offset by ``base_count``."""
        lookup_token = self._vocabulary.get
        is_valid_pair = self._may_follow
        last_tokens, counts = [""], [base_count]
        for end in range(1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = lookup_token(word[start:end])
                if token and is_valid_pair(last_tokens[start], token):
                    break
            else:
                raise ValueError("The tokenizer lacks a token for some byte")
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts
