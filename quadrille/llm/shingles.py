"""Convert texts to sets of hashed word shingles, ordered by ascending corpus frequency."""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    unpack,
    sliding_word_view,
)
from quadrille.llm.corpus import ROW_KEY_TYPE
from quadrille.llm.corpus_counts import map_with_counts

_SCHEMA = f"row_key {ROW_KEY_TYPE}, size bigint, digest binary, tokens array<bigint>, counts array<int>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingle hashes in one flat array, with per-text offsets."""

    fingerprints: np.ndarray
    offsets: np.ndarray


def build_ordered_shingle_sets(
    docs: DataFrame, n_words: int, min_percent: int, overlap: int
) -> DataFrame:
    """Return each text's ``row_key`` and shingle set ``size``, plus prefix filter columns for candidates.

    A set is a candidate if at least ``min_percent`` of its shingles also occur elsewhere. Candidates have a
    ``digest``, their shared shingles as ``tokens`` (rarest first), and the corpus ``counts`` of the shingles
    in their prefix. The prefix holds the rarest shingles, ``overlap`` of which any similar set must share.
    """
    order_fn = partial(_order_by_rarity, min_percent=min_percent, overlap=overlap)
    return map_with_counts(
        docs, partial(shingle_sets, n_words=n_words), order_fn, _SCHEMA
    )


def shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Hash every n-gram of ``n_words`` words. A shorter text with at least one word yields one shingle."""
    word_hashes, word_offsets = _hash_words(*unpack(texts))
    word_counts = np.diff(word_offsets)
    # Zero-pad each text to complete short shingles and keep shingles from crossing text boundaries.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], n_words), np.uint64(0))
    ngram_hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
    for shift in range(n_words):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER + padded[shift : shift + len(ngram_hashes)]
        )
    sizes = np.maximum(word_counts - n_words + 1, word_counts > 0)
    hashes = splitmix64(
        ngram_hashes[
            concat_ranges(word_offsets[:-1] + n_words * np.arange(len(sizes)), sizes)
        ]
    )

    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return ShingleSets(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and hash each word. Only A to Z are lowercased."""
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    lowercase_view = sliding_word_view(np.frombuffer(data.tobytes().lower(), np.uint8))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = lowercase_view[positions] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64(chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)

    # A word's hash is the sum of its 8-byte chunk hashes, each mixed with its distance from the word's end.
    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    positions = starts[word_indices] + 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes, word_indices, hash_chunks(positions, ends[word_indices] - positions)
    )
    return hashes, np.searchsorted(starts, offsets)


def _order_by_rarity(
    batch: pa.RecordBatch,
    sets: ShingleSets,
    counts: np.ndarray,
    min_percent: int,
    overlap: int,
) -> pa.RecordBatch:
    sizes = np.diff(sets.offsets)
    n_shared = np.diff(lengths_to_offsets(counts > 1)[sets.offsets])
    min_shared = -(-sizes * min_percent // 100)
    digests, tokens, prefix_counts = ([None] * len(sizes) for _ in range(3))
    for i in np.flatnonzero((n_shared >= min_shared) & (sizes > 0)):
        doc_slice = slice(*sets.offsets[i : i + 2])
        shared_indices = np.argsort(counts[doc_slice], kind="stable")[-n_shared[i] :]
        digests[i] = hashlib.blake2b(
            sets.fingerprints[doc_slice], digest_size=16
        ).digest()
        tokens[i] = sets.fingerprints[doc_slice][shared_indices].view(np.int64)
        prefix_indices = shared_indices[: n_shared[i] - min_shared[i] + overlap]
        prefix_counts[i] = counts[doc_slice][prefix_indices].astype(np.int32)
    return pa.record_batch(
        {
            "row_key": batch["row_key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
            "counts": pa.array(prefix_counts, pa.list_(pa.int32())),
        }
    )
