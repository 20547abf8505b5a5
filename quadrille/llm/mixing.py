"""Interleave sources at target weights using proportionate-fair scheduling on DataFrames.

Each source's documents are shuffled and split into blocks. For weight ``w``, block ``k`` (zero-based)
is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned to
the released block with the earliest deadline, so after any number of slots each source is less
than one block away from its target (Baruah et al., "Proportionate progress", 1996).

Weights are integer shares, so the schedule is periodic, with a period equal to the sum of the shares.
One period is precomputed as a small timetable, from which each document's slot is derived arithmetically.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from quadrille.llm.corpus import (
    restore_columns,
    row_key,
    stash_columns,
    stored,
    get_partition_count,
)
from quadrille.llm.timetable import MAX_TURNS, Timetable
from quadrille.operators.ordering import with_running_totals
from quadrille.tuning import MAX_PARTITION_ROWS

_ADDED_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


def compute_temperature_shares(
    docs: DataFrame,
    exponent: float = 0.5,
    resolution: int = 1000,
    tolerance: float = 0.05,
) -> DataFrame:
    """``source, share``: whole numbers in proportion to each size to the ``exponent``.

    An exponent of 1 keeps the natural mix, 0 makes it even. Rounding moves no weight by more than
    ``tolerance`` times itself. There are about ``resolution`` shares if that is exact enough; else
    they are scaled to the smallest source. If no such shares fit a timetable, it raises ``ValueError``.
    """
    source_sizes = stored(docs.groupBy("source").agg(count("*").alias("n_docs")))
    # Safe to collect: n documents yield fewer than sqrt(2n) distinct sizes, for any number of sources.
    histogram = sorted(source_sizes.groupBy("n_docs").count().collect())
    n_docs, n_sources = np.array(histogram, np.int64).reshape(-1, 2).T
    shares = (
        _round_shares(n_docs ** float(exponent), n_sources, resolution, tolerance)
        if histogram
        else []
    )
    shares_by_size = pa.table({"n_docs": n_docs, "share": np.array(shares, np.int32)})
    return source_sizes.join(
        broadcast(docs.sparkSession.createDataFrame(shares_by_size)), "n_docs"
    ).drop("n_docs")


def schedule_sources(
    docs: DataFrame,
    shares: DataFrame,
    *,
    block_size: int = 4,
    epochs: int = 1,
    shortfall: float = 0.02,
    min_used: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream weighted by ``shares`` (``source, share``).

    Adds ``weight``, ``epoch``, ``block`` (of ``block_size`` documents), the block's ``release``, ``deadline``
    and ``slot``, and the document's ``position`` and ``selected`` flag. The mix ends, and ``selected``
    becomes false, once the sources that have exhausted their ``epochs`` account for more than
    ``shortfall`` of the weight, but not before it is ``min_used`` times as long as the input. These
    thresholds prevent tiny sources from ending the whole mix early: their later slots stay empty. Each
    document appears once, plus once for each additional epoch in which it is selected.

    Any number of sources is supported. Deadline ties are broken by smaller share, then by name, and
    null is treated as a regular source. A source without a positive share is never selected and has
    null in the other added columns. Shares of missing sources are ignored and duplicate shares are summed.
    Each row counts as one document regardless of its id and text, and identical rows are consecutive. Input
    columns with the same names as added columns are overwritten. Empty input returns no rows.
    """
    if block_size < 1 or epochs < 1 or not 0 <= shortfall < 1 or not 0 <= min_used <= 1:
        raise ValueError(
            "block_size and epochs must be positive, and both allowances fractions"
        )
    shuffled_docs = _assign_shuffled_parts(docs, seed)
    part_sizes = stored(
        shuffled_docs.groupBy("source", "part").agg(count("*").alias("part_size"))
    )
    weighted_sources = stored(_get_weighted_sources(part_sizes, shares))
    timetable = Timetable.of(weighted_sources)
    sources = stored(_assign_queues(weighted_sources))
    period = timetable.period
    exhaustion_slots = _find_exhaustion_slots(sources, timetable, block_size, epochs)
    exhaustion_slots = exhaustion_slots.filter(
        (col("dry_weight") > shortfall) & (col("used") >= min_used)
    )
    end_slot = exhaustion_slots.agg(F.min("slot")).first()[0] or 0

    blocks = (
        _rank_within_source(shuffled_docs, part_sizes.join(sources, "source", "left"))
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("rank", expr("rank + epoch * n_docs"))
        .withColumn("block", expr(f"rank DIV {block_size}"))
    )
    scheduled = timetable.with_slots(blocks).withColumns(
        {
            "weight": try_divide("share", lit(period)),
            "release": expr(f"block * {period} DIV share"),
            "deadline": expr(f"((block + 1) * {period} + share - 1) DIV share"),
            "position": expr(f"slot * {block_size} + rank % {block_size}"),
            "selected": coalesce(col("slot") < end_slot, lit(False)),
        }
    )
    return restore_columns(
        scheduled.filter("selected OR epoch = 0"), docs, *_ADDED_COLUMNS
    )


def mix_sources(docs: DataFrame, shares: DataFrame, **options) -> DataFrame:
    """Return the documents selected by :func:`schedule_sources`, unchanged and sorted by position."""
    scheduled = schedule_sources(
        stash_columns(docs, "doc_id", "text", "source"), shares, **options
    )
    return restore_columns(scheduled.filter("selected").orderBy("position"), docs)


def _round_shares(
    raw_weights: np.ndarray, n_sources: np.ndarray, resolution: int, tolerance: float
) -> np.ndarray:
    """Return the first rounding that fits a timetable and keeps every weight within ``tolerance``."""
    weights = raw_weights / (raw_weights @ n_sources)
    for shares in _generate_roundings(weights, resolution, tolerance):
        max_relative_error = np.abs(shares / (shares @ n_sources) / weights - 1).max()
        if max_relative_error <= tolerance and np.unique(shares).sum() <= MAX_TURNS:
            return shares
    raise ValueError(
        f"found no shares within {MAX_TURNS} turns that keep each weight to a tolerance of {tolerance}; "
        "lower the exponent or raise the tolerance"
    )


def _generate_roundings(
    weights: np.ndarray, resolution: int, tolerance: float
) -> Iterator[np.ndarray]:
    """Yield candidate shares: first at ``resolution``, then scaled so the smallest is 1, 2, and so on."""
    yield np.maximum(np.floor(weights * resolution + 0.5), 1)
    ratios = weights / weights.min()
    scales = range(1, int(MAX_TURNS / ratios.max()) + 1)
    for scale in scales:
        yield np.rint(ratios * scale)
    # Sources with equal shares are scheduled together, so quantizing close weights shrinks the timetable.
    if tolerance > 0:
        step = 1 + tolerance
        quantized_ratios = step ** np.rint(np.log(ratios) / np.log(step))
        for scale in scales:
            yield np.rint(quantized_ratios * scale)


def _assign_shuffled_parts(docs: DataFrame, seed: int) -> DataFrame:
    """Add a hash sort key whose leading bits split each source into balanced, contiguous parts."""
    n_bits = (
        4 * get_partition_count(docs.sparkSession, docs.count(), MAX_PARTITION_ROWS)
    ).bit_length()
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name")).alias("source")
    hashed_docs = stash_columns(
        docs, source_key, xxhash64(lit(seed), row_key()).alias("lot")
    )
    return hashed_docs.withColumn("part", shiftright("lot", 64 - n_bits))


def _rank_within_source(docs: DataFrame, part_sizes: DataFrame) -> DataFrame:
    source_window = Window.partitionBy("source").orderBy("part")
    part_offsets = part_sizes.withColumn(
        "base", F.sum("part_size").over(source_window) - col("part_size")
    )
    rank_in_part = (
        row_number().over(Window.partitionBy("source", "part").orderBy("lot")) - 1
    )
    ranked = docs.withColumn("rank", rank_in_part).join(
        part_offsets, ["source", "part"]
    )
    return ranked.withColumn("rank", col("base") + col("rank"))


def _get_weighted_sources(part_sizes: DataFrame, shares: DataFrame) -> DataFrame:
    """Return ``source, n_docs, share`` for each source that has documents and a positive share."""
    source_key = struct(col("source").cast("string").alias("name")).alias("source")
    source_shares = (
        shares.filter("share > 0")
        .groupBy(source_key)
        .agg(F.sum("share").alias("share"))
    )
    if dict(source_shares.dtypes)["share"] != "bigint":
        raise ValueError("shares must be whole numbers, such as parts per thousand")
    source_sizes = part_sizes.groupBy("source").agg(F.sum("part_size").alias("n_docs"))
    return source_sizes.join(source_shares, "source")


def _assign_queues(sources: DataFrame) -> DataFrame:
    """Group sources by share, adding a zero-based ``member`` index and the group size ``n_members``."""
    indexed_sources = with_running_totals(
        sources, ["share"], ["source"], {"member": lit(1)}, inclusive=False
    )
    # Safe to broadcast: the timetable bounds the sum of distinct shares, so there are a few hundred at most.
    queue_sizes = broadcast(sources.groupBy("share").agg(count("*").alias("n_members")))
    return indexed_sources.join(queue_sizes, "share")


def _find_exhaustion_slots(
    sources: DataFrame, timetable: Timetable, block_size: int, epochs: int
) -> DataFrame:
    """Find the first ``slot`` that each source cannot fill.

    Also adds the total weight of exhausted sources (``dry_weight``) and the length of the mix
    relative to the input (``used``) at that slot.
    """
    first_missing_block = expr(
        f"(n_docs * {epochs} + {block_size - 1}) DIV {block_size}"
    )
    exhaustion_slots = stored(
        timetable.with_slots(sources.withColumn("block", first_missing_block))
    )
    running_totals = {"dry_shares": col("share"), "dry_docs": col("n_docs")}
    n_used = col("dry_docs") * epochs + col("slot") * block_size * (
        1 - col("dry_weight")
    )
    return (
        with_running_totals(exhaustion_slots, [], ["slot"], running_totals)
        .withColumn("dry_weight", col("dry_shares") / timetable.period)
        .withColumn("used", n_used / sources.agg(F.sum("n_docs")).scalar())
    )
