"""Tokenize text with a ``tokenizers`` file, caching results to avoid re-encoding repeated words.

Texts are split into *fragments* at boundaries that no token can span. Each distinct fragment is
encoded once per worker, and a text's token ids are the concatenated ids of its fragments.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationwx.llm.ragged import RaggedArray
from stationwx.llm.tasks import slice_by_bytes, decode_strings

ID_DTYPE = np.dtype("<u4")

# Each slice of text requires a full cache scan, so use larger slices to amortize the cost.
ENCODING_SLICE_BYTES = 4 << 20

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 16 << 10

# Pre-tokenizer pattern and normalizers used by the lowercasing BPE tokenizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# UTF-8 lead bytes of whitespace characters, keyed by encoded length.
_SPACE_LEAD_BYTES = {1: bytes(range(0x21)), 2: b"\xc2", 3: b"\xe1\xe2\xe3"}
_SPACE_LENGTH = np.array(
    [
        sum(n for n, lead_bytes in _SPACE_LEAD_BYTES.items() if byte in lead_bytes)
        for byte in range(256)
    ],
    np.uint8,
)
_IS_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])

# Latin and Cyrillic words unaffected by pre-tokenization or any normalization except lowercasing.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+")

# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON for broadcast, so executors do not need access to the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_word(fragment: str) -> bool:
    """Return whether a fragment can be passed directly to the BPE model, which is 3x faster."""
    return _PLAIN_WORD.fullmatch(fragment) is not None


def to_byte_symbols(word: str) -> str:
    """Convert a word to the alphabet of a byte-level vocabulary."""
    return word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)


def is_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE with no normalizer and the standard regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        _is_plain_bpe(config)
        and config["normalizer"] is None
        and _is_byte_level_step(pre_tokenizer)
        and pre_tokenizer.get("use_regex", True)
    )


def _is_word_bpe(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        _is_plain_bpe(config)
        and steps[:-1] == [_WORD_SPLIT]
        and _is_byte_level_step(steps[-1])
        and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
    )


def _is_byte_level_step(step: dict) -> bool:
    return step.get("type") == "ByteLevel" and not step["add_prefix_space"]


def _is_plain_bpe(config: dict) -> bool:
    """Return whether the model is deterministic BPE and all added tokens are supported.

    Added tokens must not contain a fragment boundary or depend on the surrounding text.
    """
    has_unsupported_tokens = any(
        any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or _cuts(np.frombuffer(f"a{token['content']}a".encode(), np.uint8)).any()
        for token in config["added_tokens"]
    )
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and not has_unsupported_tokens
    )


def _cuts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of fragment boundaries.

    Boundaries occur where whitespace begins, after a single newline, and between a letter and a
    period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    for length in _SPACE_LEAD_BYTES:
        space_offsets = space_offsets[
            _SPACE_LENGTH[data.take(space_offsets - length, mode="clip")] != length
        ]
    newline_offsets = space_offsets[data[space_offsets] == ord("\n")]
    is_boundary[newline_offsets + 1] = _SPACE_LENGTH[data[newline_offsets + 1]] == 0
    is_boundary[space_offsets] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] |= _IS_LETTER[data[before_punctuation]]
    return is_boundary


class FragmentCache:
    """Applies a function to text fragments and stores the results in a size-bounded cache."""

    def __init__(self, dtype, capacity: int = _CACHE_BYTES):
        self._dtype, self._capacity = dtype, capacity
        self._fragments = self._results = pa.array([], pa.large_binary())

    def apply(
        self, batch_fn: Callable[[list[str]], RaggedArray], texts: pa.Array
    ) -> RaggedArray:
        """Return the concatenated ``batch_fn`` results for the fragments of each text."""
        text_bytes = RaggedArray.from_binary(texts)
        is_boundary = _cuts(text_bytes.values)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = (
            RaggedArray(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        results = self._look_up(batch_fn, fragments.dictionary).take(fragments.indices)
        combined = RaggedArray.from_binary(results, self._dtype)
        # Arrow would otherwise retain memory from old copies of the cache, at least twice its size.
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            combined.values,
            combined.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
        )

    def _look_up(
        self, batch_fn: Callable[[list[str]], RaggedArray], unique_fragments: pa.Array
    ) -> pa.Array:
        matches = pc.index_in(self._fragments, value_set=unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._fragments) + np.arange(
            len(miss_indices)
        )

        uncached = unique_fragments.take(miss_indices)
        computed = [
            batch_fn(decode_strings(uncached[rows])).to_binary()
            for rows in slice_by_bytes(uncached, _BYTES_PER_CALL)
        ]
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        self._results = pa.concat_arrays([self._results, *computed])
        results = self._results.take(cache_indices)
        if self._fragments.nbytes + self._results.nbytes > self._capacity:
            self._fragments, self._results = unique_fragments, results
        return results


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Falls back to encoding whole texts if splitting is not known to be safe for the tokenizer.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = _CACHE_BYTES):
        config = json.loads(tokenizer_json)
        self._drops_spaces = _is_word_bpe(config)
        self._may_cut = self._drops_spaces or is_byte_level_bpe(config)
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        self._memo = FragmentCache(ID_DTYPE, memo_bytes)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self._may_cut:
            ids = self._memo.apply(self._encode_fragments, texts)
        else:
            ids = RaggedArray.from_rows(
                [self._text_ids(text) for text in decode_strings(texts)], ID_DTYPE
            )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids) + 1))

    def _encode_fragments(self, fragments: list[str]) -> RaggedArray:
        rows = [
            self._word_ids(f) if is_plain_word(f) else self._text_ids(f)
            for f in fragments
        ]
        return RaggedArray.from_rows(rows, ID_DTYPE)

    def _word_ids(self, word: str) -> list[int]:
        normalized = word.lstrip().lower() if self._drops_spaces else word
        return [token.id for token in self._merge(to_byte_symbols(normalized))]

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
