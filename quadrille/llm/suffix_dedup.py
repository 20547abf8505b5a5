"""Exact substring deduplication using a distributed sparse suffix array.

1. Each text window selects one suffix near its start based only on content (a minimizer), so equal
   windows select the same suffix. Consecutive windows usually share a minimizer and are shuffled
   together as one piece. Suffixes with a unique prefix cannot match and are filtered out first.
2. Sampled splitters range-partition the suffixes by prefix. Each bucket is sorted with multikey
   quicksort, and adjacent entries are compared byte for byte.
3. A very common passage spans many buckets. Pieces that may match across a bucket boundary are
   reversed and sorted again, which separates them by the text preceding the passage. The few
   windows that touch a boundary in both directions are compared directly.

Hashes only select the candidates to sort; every removal is verified by comparing the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from quadrille.llm.batches import (
    lengths_to_offsets,
    pack,
    splitmix64,
    unpack,
    sliding_word_view,
)
from quadrille.llm.corpus import (
    ROW_KEY_TYPE,
    restore_columns,
    row_key,
    stash_columns,
    stored,
    get_partition_count,
    text_or_empty,
)
from quadrille.llm.corpus_counts import map_with_counts
from quadrille.llm.spans import get_remaining_parts, add_removed_spans
from quadrille.llm.splitters import Splitters, to_big_endian
from quadrille.llm.suffix_sort import compare_windows
from quadrille.operators.stacking import union_all
from quadrille.tuning import IntSetting

# Target size of the pieces that a task sorts in memory at once.
BUCKET_BYTES = IntSetting("spark.quadrille.llm.suffixBucketBytes", 16 << 20)

_MAX_BUCKETS = 10_000
_WINDOW_BATCH_SIZE = 1 << 15
# The first window of ``content`` starts at offset ``origin`` in its text, and each subsequent window
# is shifted by ``direction`` (1 or -1). ``start, end`` is a confirmed duplicate span. Either group of
# fields may be null.
_PIECE_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, fingerprint int, origin int, direction int, content binary, pivot int, "
    "start int, end int"
)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Adds ``removed``, the maximal removed spans as ``start, end`` UTF-8 byte offsets, and ``kept``, the
    remaining bytes (a span may split a character). All occurrences are removed, including overlapping
    ones and those within the same text. Substrings never cross document boundaries.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Each row is a
    separate document regardless of its id, so duplicate rows are handled like any other repeat.
    Existing ``removed`` and ``kept`` columns are overwritten. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    split_fn = partial(_split_into_pieces, length=min_bytes)
    select_fn = partial(_select_shared_pieces, length=min_bytes)
    step_dfs = [stored(map_with_counts(docs, split_fn, select_fn, _PIECE_SCHEMA))]
    for _ in ("forwards", "backwards"):
        step_dfs.append(
            stored(
                _find_repeats_within_buckets(
                    step_dfs[-1].filter("content IS NOT NULL"), min_bytes
                )
            )
        )
    step_dfs.append(
        _find_repeats_across_buckets(
            step_dfs[-1].filter("content IS NOT NULL"), min_bytes
        )
    )
    spans = union_all(
        step_df.select("row_key", "start", "end").filter("start IS NOT NULL")
        for step_df in step_dfs
    )

    df = add_removed_spans(
        stash_columns(docs, row_key(), text_or_empty().cast("binary").alias("content")),
        spans,
    )
    parts = get_remaining_parts(
        col("content"), col("removed"), F.length("content"), substring
    )
    remaining_bytes = array_join(parts.cast("array<string>"), "").cast("binary")
    return restore_columns(
        df.withColumn("kept", remaining_bytes), docs, "removed", "kept"
    )


def _find_repeats_within_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Return the duplicate spans in each bucket, plus reversed pieces that may match in other buckets."""

    def add_sort_key(df: DataFrame) -> DataFrame:
        suffix = expr(f"rpad(substring(content, pivot + 1), {length})")
        salt = to_big_endian(xxhash64("row_key", "origin", spark_partition_id()))
        return df.withColumn("sort_key", concat(suffix, salt))

    spark = pieces.sparkSession
    n_pieces = pieces.count()
    bucket_bytes = BUCKET_BYTES.get(spark)
    n_bytes = 2 * length * n_pieces
    n_buckets = min(get_partition_count(spark, n_bytes, bucket_bytes), _MAX_BUCKETS)
    splitters = Splitters.sample(
        pieces, add_sort_key, width=length + 8, n_rows=n_pieces, n_buckets=n_buckets
    )
    boundaries = splitters.keys

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        return _compare_bucket(
            bucket, length, boundaries[max(bucket_id - 1, 0) : bucket_id + 1]
        )

    # Equal windows have equal fingerprints, so an oversized bucket can be split by fingerprint.
    sub_bucket = pmod(
        "fingerprint", lit(max(1, math.ceil(n_bytes / n_buckets / bucket_bytes)))
    )
    return (
        splitters.partition(add_sort_key(pieces))
        .groupBy("bucket", sub_bucket)
        .applyInArrow(sort_bucket, _PIECE_SCHEMA)
    )


def _find_repeats_across_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Find duplicates by grouping on full windows. Groups are small as each bucket forwards few copies."""
    windows = pieces.withColumn(
        "skip", explode(sequence(lit(0), F.length("content") - length))
    )
    location = struct("row_key", expr("origin + direction * skip AS start"))
    return (
        windows.groupBy(substring("content", col("skip") + 1, length))
        .agg(collect_list(location).alias("places"))
        .filter(F.size("places") > 1)
        .select(inline("places"))
        .withColumn("end", col("start") + length)
    )


class _TextPieces(NamedTuple):
    """The pieces of a batch of texts, with positions given as offsets into the concatenated bytes."""

    starts: np.ndarray
    n_windows: np.ndarray
    suffixes: np.ndarray
    fingerprints: np.ndarray


def _split_into_pieces(texts: pa.Array, length: int) -> _TextPieces:
    data, offsets = unpack(texts)
    words = sliding_word_view(data)
    # At least a third of each window lies within its suffix, so fingerprint a prefix of that length.
    prefix_len = max(1, length // 3)
    change_points, minimizers = _find_minimizers(
        words, len(data) - length + 1, length - prefix_len + 1, prefix_len
    )

    window_start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    split_points = np.unique(
        np.concatenate([change_points, offsets, window_start_limits])
    )
    in_bounds = (
        split_points[:-1]
        < window_start_limits[
            np.searchsorted(offsets, split_points[:-1], side="right") - 1
        ]
    )
    starts = split_points[:-1][in_bounds]
    suffixes = minimizers[np.searchsorted(change_points, starts, side="right") - 1]
    fingerprints = np.zeros(len(starts), np.uint64)
    for offset in range(0, prefix_len, 8):
        fingerprints = splitmix64(
            fingerprints
            ^ _mask_prefix_bytes(words[suffixes + offset], prefix_len - offset)
        )
    return _TextPieces(starts, np.diff(split_points)[in_bounds], suffixes, fingerprints)


def _find_minimizers(
    words: np.ndarray, n_windows: int, n_candidates: int, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each window's minimizer: the leftmost lowest hash among its first ``n_candidates`` positions.

    Returns the window indices at which the minimizer changes, and the new minimizer position at each.
    """
    results = [np.empty((2, 0), np.int64)]
    prev_minimizer = -1
    indices = np.arange(_WINDOW_BATCH_SIZE + n_candidates, dtype=np.uint64)
    index_mask = np.uint64(0xFFFFFFFF)
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        ngrams = _mask_prefix_bytes(
            words[
                start : min(start + _WINDOW_BATCH_SIZE, n_windows) + n_candidates - 1
            ],
            n_bytes,
        )
        min_hashes = (~ngrams * np.uint64(0x9E3779B97F4A7C15) & ~index_mask) | indices[
            : len(ngrams)
        ]
        n_covered = 1
        while shift := min(n_covered, n_candidates - n_covered):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            n_covered = n_covered + shift
        minimizers = (min_hashes & index_mask).view(np.int64) + start
        change_points = np.flatnonzero(np.diff(minimizers, prepend=prev_minimizer) != 0)
        results.append(np.stack([change_points + start, minimizers[change_points]]))
        prev_minimizer = minimizers[-1]
    return tuple(np.concatenate(results, axis=1))


def _mask_prefix_bytes(words: np.ndarray, n_bytes: int) -> np.ndarray:
    return words if n_bytes >= 8 else words & np.uint64((1 << 8 * n_bytes) - 1)


def _select_shared_pieces(
    batch: pa.RecordBatch, cuts: _TextPieces, counts: np.ndarray, length: int
) -> pa.RecordBatch:
    data, offsets = unpack(batch["text"])
    cuts = _TextPieces(*[values[counts > 1] for values in cuts])
    ends = cuts.starts + cuts.n_windows + length - 1
    # Periodic text yields runs of identical pieces. Only the first is sorted; it represents the run.
    first_in_run = np.flatnonzero(~_flag_consecutive_duplicates(data, cuts, ends))
    last_in_run = np.append(first_in_run, len(ends))[1:] - 1
    starts = cuts.starts[first_in_run]
    sizes = (ends - cuts.starts)[first_in_run]
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(row_indices),
            "fingerprint": _to_int32_array(cuts.fingerprints[first_in_run] >> 33),
            "origin": _to_int32_array(starts - offsets[row_indices]),
            "direction": _to_int32_array(np.ones_like(starts)),
            "content": _extract_byte_ranges(data, starts, sizes),
            "pivot": _to_int32_array(cuts.suffixes[first_in_run] - starts),
            "start": _to_int32_array(
                starts - offsets[row_indices], where=last_in_run > first_in_run
            ),
            "end": _to_int32_array(
                ends[last_in_run] - offsets[row_indices],
                where=last_in_run > first_in_run,
            ),
        }
    )


def _flag_consecutive_duplicates(
    data: np.ndarray, cuts: _TextPieces, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the pieces that immediately follow a piece with identical bytes."""
    is_duplicate = np.zeros(len(ends), bool)
    is_duplicate[1:] = (np.diff(cuts.starts) == cuts.n_windows[1:]) & (
        cuts.starts[1:] < ends[:-1]
    )
    is_duplicate[1:] &= (np.diff(cuts.n_windows) == 0) & (
        np.diff(cuts.fingerprints) == 0
    )
    for run_start, run_end in np.flatnonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    ).reshape(-1, 2):
        low = cuts.starts[run_start]
        high = ends[run_end - 1]
        period = cuts.n_windows[run_start]
        mismatches = low + np.flatnonzero(
            data[low:high] != data[low - period : high - period]
        )
        n_before_start, n_before_end = (
            mismatches.searchsorted(bounds[run_start:run_end])
            for bounds in (cuts.starts, ends)
        )
        is_duplicate[run_start:run_end] = n_before_start == n_before_end
    return is_duplicate


def _compare_bucket(
    bucket: pa.Table, length: int, boundaries: Sequence[bytes]
) -> pa.Table:
    data, offsets = unpack(bucket["content"])
    origins, directions, pivots = (
        bucket[name].to_numpy() for name in ("origin", "direction", "pivot")
    )
    repeated, unresolved = compare_windows(data, offsets, pivots, length, boundaries)
    has_repeat = repeated.last >= 0
    is_forwarded = unresolved.last >= 0
    repeat_bounds = origins + directions * np.stack(repeated)
    stops = np.where(is_forwarded, unresolved.last + length, 0)
    sizes = np.where(is_forwarded, stops - unresolved.first, 0)
    reversed_content = _extract_byte_ranges(
        data[::-1], len(data) - offsets[:-1] - stops, sizes
    )
    columns = {
        "row_key": bucket["row_key"],
        "fingerprint": bucket["fingerprint"],
        "origin": _to_int32_array(
            origins + directions * unresolved.last, where=is_forwarded
        ),
        "direction": _to_int32_array(-directions, where=is_forwarded),
        "content": reversed_content.take(
            _to_int32_array(np.arange(len(sizes)), where=is_forwarded)
        ),
        "pivot": _to_int32_array(stops - pivots, where=is_forwarded),
        "start": _to_int32_array(repeat_bounds.min(axis=0), where=has_repeat),
        "end": _to_int32_array(repeat_bounds.max(axis=0) + length, where=has_repeat),
    }
    return pa.table(columns).filter(has_repeat | is_forwarded)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    parts = [
        data[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
        if size
    ]
    return pack(np.concatenate([data[:0], *parts]), lengths_to_offsets(sizes))


def _to_int32_array(values: np.ndarray, where: np.ndarray | None = None) -> pa.Array:
    return pa.array(values.astype(np.int32), mask=None if where is None else ~where)
