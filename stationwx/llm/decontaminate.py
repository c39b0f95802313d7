"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., 2008).

A *window* is a sequence of consecutive words in a benchmark item, represented as a set of
three-word shingles. A document that contains the window must contain all of its shingles. With
shingles ordered by ascending corpus frequency, the join prefix is therefore a single token: the
window's rarest shingle. Boilerplate shared with many documents is never used as a join key unless
the window contains nothing else. Each match determines a candidate start position. Candidates are
pruned by length and position filters, then verified by exact string comparison.

The corpus is scanned twice, once to count shingles and once to join. Its text is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    sha2,
    size,
    struct,
)

from stationwx.functions.quoting import ident
from stationwx.llm.ragged import RaggedArray, concat_ranges, split_by_size
from stationwx.llm.tasks import (
    Batches,
    add_computed_columns,
    broadcast_value,
    slice_by_bytes,
    unused_column_name,
    text_or_empty,
)
from stationwx.llm.words import (
    SPLIT_ON_PUNCTUATION,
    HashIndex,
    Words,
    hash_ngrams,
    shingles,
)
from stationwx.sources.sinks import materialize_as_parquet

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1 << 16
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    text_col: str = "text",
    item_key_col: str = "item_id",
    item_text_col: str = "text",
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its benchmark overlap, ignoring ASCII case and punctuation.

    Adds ``n_words``; ``hit_words``, the positions of the words covered by any matching window;
    ``item_ids``, the distinct keys of the matching items as sorted strings; and ``contaminated``,
    true if there is a match and at least ``percent`` percent of the words are covered.

    Null or empty text in a document or item counts as zero words. Items with a null key still
    match but are omitted from ``item_ids``, and items that share a passage are all listed. Text is
    never truncated. Duplicate rows are evaluated independently, existing columns with the output
    names are overwritten, and either DataFrame may be empty.

    Args:
        window: Window size in words. A shorter item forms a single window.
        index_bytes: Limits the broadcast size. A benchmark with more text is joined in shards of
            roughly this size, with the same result.
    """
    items = benchmark.select(
        col(ident(item_key_col)).cast("string").alias("item_id"),
        text_or_empty(item_text_col).alias("text"),
    )
    total_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 32), 1)").first()[
        0
    ]
    n_shards = -(-total_bytes // index_bytes)
    shards = [
        items.where(f"pmod(xxhash64(item_id, text), {n_shards}) = {n}")
        for n in range(n_shards)
    ]
    if n_shards == 1:
        annotated = _join_windows(docs, text_col, items, window)
    else:
        annotated = _join_sharded_windows(docs, text_col, shards, window)
    hit_count = size("hit_words").cast("long")
    contaminated = (hit_count > 0) & (100 * hit_count >= percent * col("n_words"))
    item_ids = array_sort(array_compact(array_distinct("item_ids")))
    return annotated.withColumns({"item_ids": item_ids, "contaminated": contaminated})


def _join_windows(
    docs: DataFrame, text_col: str, items: DataFrame, window: int
) -> DataFrame:
    windows = _BenchmarkWindows(items.toArrow(), window)
    get_join = broadcast_value(
        docs.sparkSession,
        _PrefixJoin(windows, _count_shingles(docs, text_col, windows)),
    )

    def match_windows(texts: pa.Array) -> list:
        return get_join().hits(texts)

    return add_computed_columns(
        docs, text_or_empty(text_col), match_windows, _HITS_SCHEMA
    )


def _join_sharded_windows(
    docs: DataFrame, text_col: str, shards: list[DataFrame], window: int
) -> DataFrame:
    """Match documents against each benchmark shard and merge the results.

    Hits are sparse, so those of every shard but the first are materialized, keyed by text digest,
    and joined onto the first shard's result.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    digest_col = unused_column_name(docs, "digest")
    prior_hits_col = unused_column_name(docs, "earlier")
    shard_hits = []
    for shard in shards[1:]:
        hits = _join_windows(texts, "text", shard, window).where("size(hit_words) > 0")
        hits = hits.select(sha2("text", 256).alias(digest_col), "hit_words", "item_ids")
        shard_hits.append(materialize_as_parquet(hits.distinct(), "hits"))
    hits_agg = collect_list(struct("hit_words", "item_ids")).alias(prior_hits_col)
    hits_by_digest = (
        reduce(DataFrame.union, shard_hits).groupBy(digest_col).agg(hits_agg)
    )

    annotated = _join_windows(docs, text_col, shards[0], window)
    annotated = annotated.withColumn(
        digest_col, sha2(text_or_empty(text_col), 256)
    ).join(hits_by_digest, digest_col, "left")
    merged_cols = {
        name: array_sort(
            array_union(name, coalesce(flatten(f"{prior_hits_col}.{name}"), name))
        )
        for name in ("hit_words", "item_ids")
    }
    return annotated.withColumns(merged_cols).drop(digest_col, prior_hits_col)


def _count_shingles(
    docs: DataFrame, text_col: str, windows: _BenchmarkWindows
) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across the corpus."""
    get_windows = broadcast_value(docs.sparkSession, windows)

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(len(get_windows().tokens.keys), np.int64)
        for texts in (batch["text"] for batch in batches):
            for rows in slice_by_bytes(texts):
                hashes = Words.of(texts[rows], SPLIT_ON_PUNCTUATION).hashes()
                np.add.at(
                    counts,
                    _find_shingle_occurrences(
                        hashes, get_windows().widths, get_windows().tokens
                    )[1],
                    1,
                )
        seen = np.flatnonzero(counts)
        yield pa.record_batch([seen, counts[seen]], ["token", "count"])

    partial = docs.select(text_or_empty(text_col).alias("text"))
    partial = partial.mapInArrow(count_shingles, "token long, count long")
    totals = partial.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(len(windows.tokens.keys), np.int64)
    counts[totals["token"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _find_shingle_occurrences(
    word_hashes: RaggedArray, widths: list[int], index: HashIndex
) -> np.ndarray:
    """Return the start position and index entry of each occurrence of an indexed shingle."""
    matches = [index.find(hash_ngrams(word_hashes.values, width)) for width in widths]
    return np.concatenate([np.empty((2, 0), np.int64), *matches], axis=1)


class _BenchmarkWindows:
    """Deduplicated sliding windows over benchmark items.

    Attributes:
        starts, lengths: Each window's offset and length in ``words``.
        items: For each window, the indices into ``item_ids`` of the items that contain it.
        tokens: Index of all shingles. A window of fewer than three words is a single shingle.
    """

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = Words.of(items["text"], SPLIT_ON_PUNCTUATION)
        self.hashes = self.words.hashes()
        all_windows = shingles(self.hashes, window)
        distinct, first_idx, inverse = np.unique(
            all_windows.values, return_index=True, return_inverse=True
        )
        item_idx = all_windows.owners()
        order = np.argsort(inverse)
        self.starts = concat_ranges(self.hashes.offsets[:-1], all_windows.lengths)[
            first_idx
        ]
        self.lengths = np.minimum(self.hashes.lengths, window)[item_idx[first_idx]]
        self.items = RaggedArray.from_owners(
            item_idx[order], inverse[order], len(distinct)
        )
        self.widths = np.unique(np.minimum(self.lengths, _SHINGLE_WORDS)).tolist()
        self.tokens = HashIndex(
            shingles(self.hashes, min(window, _SHINGLE_WORDS)).values
        )

    def shingles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each offset, the windows with a shingle at that offset, and the shingle hashes."""
        for width in self.widths:
            ngram_hashes = hash_ngrams(self.hashes.values, width)
            rows = np.flatnonzero(np.minimum(self.lengths, _SHINGLE_WORDS) == width)
            for offset in range(self.lengths[rows].max() - width + 1):
                rows = rows[self.lengths[rows] >= offset + width]
                yield offset, rows, ngram_hashes[self.starts[rows] + offset]


class _PrefixJoin:
    """Build side of the join: an inverted index of benchmark windows keyed by rarest shingle."""

    def __init__(self, windows: _BenchmarkWindows, counts: np.ndarray):
        self._windows = windows
        n_windows = len(windows.starts)
        min_freq = np.full(n_windows, np.iinfo(np.int64).max)
        rarest = np.zeros(n_windows, np.uint64)
        self._prefix_offsets = np.zeros(n_windows, np.int64)
        for offset, rows, tokens in windows.shingles():
            freq = counts[np.searchsorted(windows.tokens.keys, tokens)]
            is_rarer = freq < min_freq[rows]
            min_freq[rows[is_rarer]], rarest[rows[is_rarer]] = (
                freq[is_rarer],
                tokens[is_rarer],
            )
            self._prefix_offsets[rows[is_rarer]] = offset
        self._prefixes = HashIndex(rarest)
        order = np.argsort(rarest)
        prefix_idx = np.searchsorted(self._prefixes.keys, rarest[order])
        self._listed = RaggedArray.from_owners(
            order, prefix_idx, len(self._prefixes.keys)
        )

    def hits(self, texts: pa.Array) -> list:
        """Return the word count, matched word positions and matching item IDs for each text."""
        words = Words.of(texts, SPLIT_ON_PUNCTUATION)
        hashes, windows = words.hashes(), self._windows
        is_hit = np.zeros(len(hashes.values), bool)
        pairs = np.empty((0, 2), np.int64)
        for doc, start, window in self._contained(words, hashes):
            is_hit[concat_ranges(start, windows.lengths[window])] = True
            pairs = np.unique(
                np.concatenate([pairs, np.stack([doc, window], axis=1)]), axis=0
            )

        hit_positions = np.flatnonzero(is_hit)
        doc = hashes.owners_at(hit_positions)
        hit_words = RaggedArray.from_owners(
            hit_positions - hashes.offsets[doc], doc, len(hashes)
        )
        windows_by_doc = RaggedArray.from_owners(pairs[:, 1], pairs[:, 0], len(hashes))
        item_ids = [()] * len(windows_by_doc)
        for row in np.flatnonzero(windows_by_doc.lengths):
            items = np.unique(windows.items.take(windows_by_doc[row]).values)
            item_ids[row] = windows.item_ids.take(items).to_pylist()
        return [hashes.lengths, hit_words.to_lists(), item_ids]

    def _contained(self, words: Words, hashes: RaggedArray) -> Iterator[np.ndarray]:
        """Yield the document, start position and window of each match, in bounded batches."""
        windows = self._windows
        positions, prefixes = _find_shingle_occurrences(
            hashes, windows.widths, self._prefixes
        )
        for batch in split_by_size(
            self._listed.lengths[prefixes], _CANDIDATE_BATCH_SIZE
        ):
            postings = self._listed.take(prefixes[batch])
            position = np.repeat(positions[batch], postings.lengths)
            window = postings.values
            doc = hashes.owners_at(position)
            start = position - self._prefix_offsets[window]
            max_offset = hashes.lengths[doc] - windows.lengths[window]
            offset = start - hashes.offsets[doc]
            long_enough = max_offset >= 0
            in_bounds = (offset >= 0) & (offset <= max_offset)
            candidates = np.stack([doc, start, window])[:, long_enough & in_bounds]
            yield candidates[:, self._are_equal(words, *candidates[1:])]

    def _are_equal(
        self, words: Words, start: np.ndarray, window: np.ndarray
    ) -> np.ndarray:
        """Verify candidates word by word, skipping each one after its first mismatch."""
        windows = self._windows
        is_equal = np.ones(len(start), bool)
        lengths = windows.lengths[window]
        for offset in range(lengths.max(initial=0)):
            rows = np.flatnonzero(is_equal & (lengths > offset))
            expected = windows.words.spelled(windows.starts[window[rows]] + offset)
            is_equal[rows] = pc.equal(words.spelled(start[rows] + offset), expected)
        return is_equal
