"""Skew-tolerant window operations: row numbers, running totals, lag and top-k per group.

A plain window sorts each group in a single task. Here a hot key's rows, or a whole table when there
are no keys, are first range-partitioned into slices. The window is evaluated on each slice
independently, and the results are adjusted with values carried over from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from quadrille.operators.skew import SLICE_COLUMN, HotKeys, find_hot_keys
from quadrille.tuning import get_num_partitions
from quadrille.workspace import checkpoint, materialize

Order = Sequence[str | Column]
_ScanFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so a large group
    costs no more than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    totals: Mapping[str, Column],
    *,
    inclusive: bool = True,
    ties: bool = False,
) -> DataFrame:
    """Add a per-group cumulative sum column for each name and expression in ``totals``.

    ``inclusive`` includes the current row. Set ``ties`` if many rows may be equal in ``order``;
    ties are then broken arbitrarily.
    """

    def add_totals(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _running_window(partition_cols, order, inclusive)
        sums = {
            name: _coalesce_zero(F.sum(value).over(window))
            for name, value in totals.items()
        }
        return input_df.withColumns(sums)

    df = materialize(df)
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return add_totals(df, keys)

    slices = _RangeSlices(df, hot_keys, order, ties)
    carry_cols = {name: f"_carried_{name}" for name in totals}
    preceding_slices = _running_window(keys, [SLICE_COLUMN], inclusive=False)
    carry_df = (
        slices.grouped()
        .agg(*[F.sum(value).alias(carry_cols[name]) for name, value in totals.items()])
        .withColumns(
            {name: F.sum(name).over(preceding_slices) for name in carry_cols.values()}
        )
    )
    return (
        slices.scanned(add_totals, carry_df)
        .withColumns(
            {name: col(name) + _coalesce_zero(col(carry_cols[name])) for name in totals}
        )
        .drop(*carry_cols.values())
        .unionByName(add_totals(df.filter(~hot_keys.matches), keys))
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    *,
    ties: bool = False,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_totals(df, keys, order, {output_col: lit(1)}, ties=ties)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the value of ``input_col`` from the group's preceding row, in ascending ``order``."""
    # Wrap the value in a struct to distinguish a null value from a missing row.
    wrapped = struct(col(input_col).alias("value"))

    def add_lag(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return input_df.withColumn(
            output_col,
            lag(wrapped).over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )

    df = materialize(df)
    hot_keys = find_hot_keys(df, keys)
    lagged_df = add_lag(df.filter(~hot_keys.matches) if hot_keys else df, keys)
    if hot_keys:
        slices = _RangeSlices(df, hot_keys, order, ties=True)
        carry_df = (
            slices.grouped()
            .agg(max_by(wrapped, struct(*order)).alias("_last"))
            .withColumn(
                "_last",
                lag("_last").over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN)),
            )
        )
        hot_df = slices.scanned(add_lag, carry_df).withColumn(
            output_col, coalesce(output_col, "_last")
        )
        lagged_df = lagged_df.unionByName(hot_df.drop("_last"))
    return lagged_df.withColumn(output_col, col(output_col)["value"])


class _RangeSlices:
    """The rows of the hot keys, range-partitioned into slices of roughly equal size."""

    def __init__(self, df: DataFrame, hot: HotKeys, order: Order, ties: bool) -> None:
        hot_df = df.filter(hot.matches)
        if ties:
            hot_df = checkpoint(
                hot_df.withColumn("_tie", monotonically_increasing_id())
            )
            order = [*order, "_tie"]
        self._groups = [*hot.keys, SLICE_COLUMN]
        self._count = get_num_partitions(df.sparkSession, hot.n_rows)
        partitioned_df = hot_df.repartitionByRange(self._count, *hot.keys, *order)
        # Range bounds are sampled, so checkpoint to give grouped() and scanned() the same slices.
        self._rows = checkpoint(
            partitioned_df.select(*df.columns, spark_partition_id().alias(SLICE_COLUMN))
        )

    def grouped(self) -> GroupedData:
        return self._rows.groupBy(*self._groups)

    def scanned(self, scan_fn: _ScanFn, carry_df: DataFrame) -> DataFrame:
        """Apply ``scan_fn`` to each slice in its own task, then join the slice's row of ``carry_df``."""
        scanned_df = scan_fn(
            self._rows.repartitionById(self._count, SLICE_COLUMN), self._groups
        )
        aliases = {key: f"_carry_{key}" for key in self._groups}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        # Safe to broadcast: at most one row per hot key plus one per partition, and both are capped.
        carry_df = broadcast(carry_df.withColumnsRenamed(aliases))
        return scanned_df.join(carry_df, join_condition, "left").drop(
            SLICE_COLUMN, *aliases.values()
        )


def _running_window(keys: Sequence[str], order: Order, inclusive: bool) -> WindowSpec:
    frame_end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))
