"""Replay a table in arrival order to backfill an incremental job or a stream."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from quadrille import filesystem
from quadrille.functions.times import DAY_MICROS
from quadrille.workspace import create_output_folder

REPLAY_BATCHES = 3


def batches(
    df: DataFrame,
    order_col: str,
    n_batches: int = REPLAY_BATCHES,
    *,
    whole_days: bool = False,
) -> list[DataFrame]:
    """Split ``df`` into similarly sized, consecutive ranges of a timestamp or numeric column.

    Each batch is a range filter, so its scan can skip the other ranges. Rows with the same value
    (or the same UTC day, with ``whole_days``) stay in one batch. Nulls go in the first batch.
    """
    batch_filters, _ = _build_batch_filters(
        df, order_col, n_batches, DAY_MICROS if whole_days else 1
    )
    return [df.filter(batch_filter) for batch_filter in batch_filters]


class ReplayFeed:
    """Delivers a table's :func:`batches` one at a time as Parquet files under :attr:`inbox`."""

    def __init__(
        self, df: DataFrame, order_col: str, n_batches: int = REPLAY_BATCHES
    ) -> None:
        self.spark = df.sparkSession
        self.n_batches = n_batches
        feed_dir = create_output_folder(self.spark, "feed", keep=False)
        self.inbox = f"{feed_dir}/inbox"
        self._waiting = f"{feed_dir}/waiting"
        filesystem.create_directory(self.spark, self.inbox)
        batch_filters, self.n_rows = _build_batch_filters(df, order_col, n_batches)
        batch_id = coalesce(*map(when, batch_filters, range(n_batches)))
        df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            self._waiting
        )

    def deliver(self, batch_id: int) -> None:
        """Move a batch's directory into the inbox so that all of its files appear at once."""
        batch_dir = f"{self._waiting}/batch={batch_id}"
        if filesystem.exists(self.spark, batch_dir):
            filesystem.rename(
                self.spark, batch_dir, f"{self.inbox}/delivery-{batch_id}"
            )


def _build_batch_filters(
    df: DataFrame, order_col: str, n_batches: int, unit: int = 1
) -> tuple[list[Column], int]:
    """Return one filter per batch, with boundaries at multiples of ``unit``, and the total row count."""
    column = col(order_col)
    is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
    numeric_value = unix_micros(column) if is_timestamp else column
    probabilities = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles, n_rows = df.agg(
        percentile_approx(numeric_value, probabilities, 100), count("*")
    ).first()
    boundaries = [
        lit((q // unit + 1) * unit) for q in (quantiles or [0] * n_batches)[:-1]
    ]
    before_boundary = [
        column.isNull() | (column < (timestamp_micros(b) if is_timestamp else b))
        for b in boundaries
    ]
    condition_pairs = pairwise([lit(False), *before_boundary, lit(True)])
    return [
        ~before_start & before_end for before_start, before_end in condition_pairs
    ], n_rows
