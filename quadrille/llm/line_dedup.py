"""Remove blocks of lines that a document shares with an earlier document.

The result is equivalent to aligning each document with every earlier one using patience diff, but few
of those pairs are generated. Every block above the size threshold is covered by seeds: short runs of lines
that meet the threshold themselves. A document is first aligned with the first document containing each of
its seeds. Any seed that remains is tried against the other earlier documents containing it, until it is
removed or there are no more candidates.

Alignment only shuffles line hashes. Long documents are aligned in overlapping chunks (the ``stretch``
column), so that a widely quoted passage doesn't pull its entire source document into every pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quadrille.llm.batches import lengths_to_offsets
from quadrille.llm.corpus import (
    ROW_KEY_TYPE,
    restore_columns,
    row_key,
    stash_columns,
    stored,
)
from quadrille.llm.patience import AlignmentIndex, find_common_blocks
from quadrille.llm.spans import get_remaining_parts, add_removed_spans
from quadrille.operators.skew import LookupTable, join_lookups, find_hot_keys

CHUNK_LINES = 256
# Overlap on each side of a chunk, so a block that crosses a chunk boundary still meets the size threshold.
_OVERLAP_LINES = 64
# Number of chunks containing a seed that a task indexes at a time. Does not affect the result.
SLICE_HOLDERS = 2048

_CHUNK_KEY_TYPE = f"struct<row_key: {ROW_KEY_TYPE}, index: int>"
_SEED_SCHEMA = f"stretch {_CHUNK_KEY_TYPE}, seed bigint, start int, end int"
_BLOCK_SCHEMA = f"stretch {_CHUNK_KEY_TYPE}, source_id bigint, start int, end int"


def remove_shared_blocks(docs: DataFrame, *, min_block_bytes: int = 50) -> DataFrame:
    """Remove each aligned block of at least ``min_block_bytes`` from the document with the larger id.

    The threshold does not depend on how many documents contain a block, so a licence notice of that length
    is removed too. Lines are trimmed before comparison; blank lines are only removed inside a block.

    Replaces ``text``, and adds ``n_lines`` (before removal), ``removed`` (zero-based line ranges as
    ``start, end``) and ``copied_from``: the ids of the documents that first contain a seed and matched
    a block, plus the earliest matching document for each removed line outside those blocks.

    A null text stays null and has no lines; an empty text has one. Null ids sort first, ties on id
    are broken by a hash of the text, and rows with the same id and text count as a single document.
    Existing columns with the added names are replaced, and empty input gives empty output.
    """
    chunks = LookupTable.unbounded(stored(_split_into_chunks(_hash_lines(docs))))
    shared_seeds = stored(_find_shared_seeds(chunks.rows, min_block_bytes))
    first_blocks = stored(_align_with_first_docs(shared_seeds, chunks, min_block_bytes))
    other_blocks = stored(
        _align_with_other_docs(shared_seeds, first_blocks, chunks, min_block_bytes)
    )
    blocks = first_blocks.unionByName(other_blocks).withColumn(
        "row_key", col("stretch.row_key")
    )

    source_ids = sort_array(collect_set("source_id")).alias("copied_from")
    remaining_parts = get_remaining_parts(
        col("lines"), col("removed"), F.size("lines"), F.slice
    )
    rows = (
        add_removed_spans(stash_columns(docs, row_key(), "text"), blocks, source_ids)
        .withColumn("lines", split("text", "\n"))
        .withColumns(
            {
                "text": array_join(flatten(remaining_parts), "\n"),
                "n_lines": coalesce(array_size("lines"), lit(0)),
                "copied_from": coalesce("copied_from", array()),
            }
        )
    )
    return restore_columns(rows, docs, "text", "n_lines", "removed", "copied_from")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the non-blank lines of each distinct row, fingerprinted by two hashes and their byte size."""

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        size = octet_length(line)
        fields = {
            "hash": xxhash64(line),
            "check": F.hash(line),
            "size": size,
            "number": line_number,
        }
        return when(
            size > 0, struct(*[value.alias(name) for name, value in fields.items()])
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    lines = array_compact(transform(trimmed, fingerprint_line))
    return (
        docs.filter("text IS NOT NULL")
        .select(row_key(), lines.alias("lines"))
        .distinct()
    )


def _build_chunk_key(index: Column) -> Column:
    return struct("row_key", index.cast("int").alias("index")).alias("stretch")


def _split_into_chunks(hashed_docs: DataFrame) -> DataFrame:
    def slice_with_overlap(index: Column) -> Column:
        start = greatest(index * CHUNK_LINES - _OVERLAP_LINES, lit(0))
        return F.slice("lines", start + 1, CHUNK_LINES + 2 * _OVERLAP_LINES)

    chunk_indices = sequence(lit(0), (F.size("lines") / CHUNK_LINES).cast("int"))
    chunks = hashed_docs.select(
        "row_key", posexplode(transform(chunk_indices, slice_with_overlap))
    )
    return chunks.select(_build_chunk_key(col("pos")), col("col").alias("lines"))


def _find_shared_seeds(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Return every occurrence of a ``seed`` shared by documents, with its ``count`` and ``first`` chunk."""
    seeds = stored(
        chunks.mapInArrow(partial(_generate_seeds, min_bytes=min_bytes), _SEED_SCHEMA)
    )
    # Most seeds are unique, and counting them is much cheaper than sorting their chunk keys.
    repeated_seeds = stored(seeds.groupBy("seed").count().filter("count > 1"))
    hot_keys = find_hot_keys(repeated_seeds, ["seed"], "count")
    occurrences = stored(
        LookupTable.unbounded(repeated_seeds).attach_to(seeds, ["seed"], hot=hot_keys)
    )
    shared_seeds = stored(
        occurrences.groupBy("seed")
        .agg(F.min("stretch").alias("first"), F.max("stretch.row_key").alias("last"))
        .filter("first.row_key < last")
        .drop("last")
    )
    return LookupTable.unbounded(shared_seeds).attach_to(
        occurrences, ["seed"], hot=hot_keys
    )


def _align_with_first_docs(
    shared_seeds: DataFrame, chunks: LookupTable, min_bytes: int
) -> DataFrame:
    pairs = stored(
        shared_seeds.filter("first.row_key < stretch.row_key")
        .select("first", "stretch")
        .distinct()
    )
    first_chunks = chunks.renamed({"stretch": "first", "lines": "first_lines"})
    pairs_with_lines = join_lookups(pairs, {"first": first_chunks, "stretch": chunks})
    return pairs_with_lines.mapInArrow(
        partial(_find_aligned_blocks, min_bytes=min_bytes), _BLOCK_SCHEMA
    )


def _find_unaligned_lines(shared_seeds: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect the line numbers not covered by ``blocks`` into ``missed``, per chunk and seed."""

    def is_unaligned(line_number: Column) -> Column:
        is_covered = exists(
            "spans",
            lambda span: (span["start"] <= line_number) & (line_number < span["end"]),
        )
        return ~coalesce(is_covered, lit(False))

    spans = blocks.groupBy("stretch").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return (
        shared_seeds.filter("first.row_key < stretch.row_key")
        .join(spans, "stretch", "left")
        .withColumn(
            "number", explode(F.filter(sequence("start", col("end") - 1), is_unaligned))
        )
        .groupBy("stretch", "seed", "count")
        .agg(collect_set("number").alias("missed"))
    )


def _align_with_other_docs(
    shared_seeds: DataFrame,
    first_blocks: DataFrame,
    chunks: LookupTable,
    min_bytes: int,
) -> DataFrame:
    """Return each duplicated line outside ``first_blocks``, with the earliest document it aligns with.

    Chunks containing a frequent seed are hashed into slices; one with unaligned lines probes every slice.
    """
    unaligned = stored(_find_unaligned_lines(shared_seeds, first_blocks))
    pending_seeds = unaligned.select("seed", "count").distinct()
    hot_keys = find_hot_keys(pending_seeds, ["seed"], "count")
    occurrences = LookupTable.unbounded(pending_seeds.select("seed")).attach_to(
        shared_seeds, ["seed"], "left_semi", hot_keys
    )
    n_slices = ceil(col("count") / SLICE_HOLDERS)
    own_slice = pmod(xxhash64("stretch"), n_slices)
    target_slices = when(
        F.size("missed") > 0, sequence(lit(0), n_slices - 1)
    ).otherwise(array(own_slice))
    return (
        occurrences.select("stretch", "seed", "count")
        .unionByName(unaligned, allowMissingColumns=True)
        .repartition("stretch")
        .groupBy("stretch", "seed", "count")
        .agg(flatten(collect_list("missed")).alias("missed"))
        .join(chunks.rows, "stretch")
        .withColumn("slice", explode(target_slices))
        .withColumn("at_home", col("slice") == own_slice)
        .repartition("seed", "slice")
        .sortWithinPartitions("seed", "slice", "stretch")
        .mapInArrow(
            partial(_search_unaligned_lines, min_bytes=min_bytes), _BLOCK_SCHEMA
        )
        .groupBy("stretch", "start", "end")
        # Wrap the id in a struct so that min() sorts a null id first instead of ignoring it.
        .agg(F.min(struct("source_id"))["source_id"].alias("source_id"))
    )


class _HashedLines(NamedTuple):
    contents: list[tuple[int, int, int]]
    sizes: list[int]
    numbers: list[int]

    def blocks_in(
        self, source: list[tuple[int, int, int]], min_bytes: int
    ) -> Iterator[range]:
        """Yield the line range of each block of at least ``min_bytes`` that aligns with ``source``."""
        for block in find_common_blocks(source, self.contents):
            if sum(self.sizes[block.start : block.stop]) >= min_bytes:
                yield range(self.numbers[block[0]], self.numbers[block[-1]] + 1)


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Hash the shortest runs of at least ``min_bytes`` that start or end at each line.

    Two adjacent lines of that size also form a seed, to cover the blank lines between them. So does a whole
    chunk, which matches duplicates directly to their original. A hash collision only adds a pair to align.
    """
    for batch in batches:
        hashes, _, sizes, line_numbers = _fields(batch["lines"])
        lengths = pc.list_value_length(batch["lines"]).to_numpy()
        row_offsets = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets(sizes)
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(sizes))
        forward_ends = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes)
        backward_starts = (
            np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, "right") - 1
        )
        starts = np.concatenate(
            [
                positions,
                np.clip(backward_starts, 0, positions),
                row_offsets[:-1][lengths > 0],
            ]
        )
        ends = np.concatenate(
            [
                np.maximum(forward_ends, positions + 2),
                positions + 1,
                row_offsets[1:][lengths > 0],
            ]
        )
        in_bounds = ends <= row_offsets[row_indices[starts] + 1]
        starts, ends = np.divmod(
            np.unique((starts * len(byte_offsets) + ends)[in_bounds]), len(byte_offsets)
        )
        long_enough = byte_offsets[ends] - byte_offsets[starts] >= min_bytes
        starts = starts[long_enough]
        ends = ends[long_enough]
        # Weight each line's hash by its position in the run to make the seed order-sensitive.
        hash_sums = lengths_to_offsets(hashes)
        weighted_sums = lengths_to_offsets(hashes * positions)
        yield pa.record_batch(
            {
                "stretch": batch["stretch"].take(row_indices[starts]),
                "seed": weighted_sums[ends]
                - weighted_sums[starts]
                - (starts - 1) * (hash_sums[ends] - hash_sums[starts]),
                "start": line_numbers[starts],
                "end": line_numbers[ends - 1] + 1,
            }
        )


def _find_aligned_blocks(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source_ids = pc.struct_field(batch["first"], ["row_key", "doc_id"]).to_pylist()
        chunk_pairs = zip(
            _unpack_lines(batch["first_lines"]),
            _unpack_lines(batch["lines"]),
            strict=True,
        )
        matches = [
            (row, source_ids[row], block)
            for row, (source, target) in enumerate(chunk_pairs)
            for block in target.blocks_in(source.contents, min_bytes)
        ]
        yield _build_block_batch(batch, matches)


def _search_unaligned_lines(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Match unaligned lines in each slice in document order, so that only earlier documents are indexed."""
    current_slice = current_key = None
    for batch in batches:
        matches = []
        columns = [
            batch[name].to_pylist() for name in ("seed", "slice", "missed", "at_home")
        ]
        keys = batch["stretch"].field("row_key").to_pylist()
        rows = zip(*columns, keys, _unpack_lines(batch["lines"]), strict=True)
        for row, (seed, slice_id, unaligned, is_own_slice, key, lines) in enumerate(
            rows
        ):
            if (seed, slice_id) != current_slice:
                current_slice, index, source_ids, pending_chunks = (
                    (seed, slice_id),
                    AlignmentIndex(),
                    [],
                    [],
                )
            if key != current_key:
                for contents in pending_chunks:
                    index.add(contents)
                    source_ids.append(current_key["doc_id"])
                current_key, pending_chunks = key, []
            if unaligned and source_ids:
                matches += [
                    (row, source_ids[source_idx], range(line_number, line_number + 1))
                    for line_number, source_idx in _find_earliest_matches(
                        index, lines, unaligned, min_bytes
                    )
                ]
            if is_own_slice:
                pending_chunks.append(lines.contents)
        yield _build_block_batch(batch, matches)


def _find_earliest_matches(
    index: AlignmentIndex, lines: _HashedLines, unaligned: list[int], min_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield each ``unaligned`` line number that a block covers, with the index of its earliest source."""
    candidate_masks = index.candidates(lines.contents)
    # A blank line is only removed together with the next non-blank line.
    pending_masks = {
        line_number: candidate_masks[bisect_left(lines.numbers, line_number)]
        for line_number in unaligned
    }
    tried_mask = 0
    while untried_mask := reduce(or_, pending_masks.values(), 0) & ~tried_mask:
        source_idx = (untried_mask & -untried_mask).bit_length() - 1
        tried_mask |= 1 << source_idx
        for block in lines.blocks_in(index.sequences[source_idx], min_bytes):
            for line_number in pending_masks.keys() & block:
                del pending_masks[line_number]
                yield line_number, source_idx


def _build_block_batch(
    batch: pa.RecordBatch, matches: list[tuple[int, int | None, range]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "stretch": batch["stretch"].take(
                pa.array([row for row, _, _ in matches], pa.int32())
            ),
            "source_id": pa.array(
                [source_id for _, source_id, _ in matches], pa.int64()
            ),
            "start": pa.array([block.start for _, _, block in matches], pa.int32()),
            "end": pa.array([block.stop for _, _, block in matches], pa.int32()),
        }
    )


def _fields(column: pa.ListArray) -> list[np.ndarray]:
    return [field.to_numpy() for field in pc.list_flatten(column).flatten()]


def _unpack_lines(column: pa.ListArray) -> Iterator[_HashedLines]:
    fields = _fields(column)
    for start, end in pairwise(
        lengths_to_offsets(pc.list_value_length(column).to_numpy())
    ):
        hashes, checksums, sizes, line_numbers = (
            field[start:end].tolist() for field in fields
        )
        yield _HashedLines(
            list(zip(hashes, checksums, sizes, strict=True)), sizes, line_numbers
        )
