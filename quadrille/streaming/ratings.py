"""Streaming jobs for ratings: exactly-once ingestion and weekly top-k rankings."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    now,
    sequence,
    struct,
    uuid,
    when,
)

from quadrille.functions.times import to_epoch_day, epoch_day_to_timestamp, is_late
from quadrille.operators.ordering import top_k_per_group
from quadrille.operators.recommend.ratings import RATING_COLUMNS, is_usable, usable
from quadrille.sources.stored import MergeStrategy, merge_by_latest, merge_by_sum
from quadrille.sources.tables import SCHEMAS
from quadrille.streaming.base import FileStream
from quadrille.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)


class IngestStream(FileStream):
    """Deduplicates ratings into ``events`` and maintains each item's count and mean in ``totals``.

    Duplicates can arrive arbitrarily late, so there is no watermark and every event stays in state.
    Deduplication uses an aggregation rather than ``dropDuplicates`` so that bursts of duplicates are
    combined before the shuffle. All invalid rows go to ``quarantine``.
    """

    source_table = "ratings"
    stateful = True
    output_mode = "update"

    def __init__(self, spark: SparkSession, input_dir: str, folder: str) -> None:
        super().__init__(spark, input_dir, folder)
        self.events = self._table("events", SCHEMAS[self.source_table])
        self.quarantine = self._table("quarantine", SCHEMAS[self.source_table])
        self.totals = self._table(
            "totals",
            "item_id bigint, n_events bigint, mean_rating double, last_rated_at timestamp",
            MergeStrategy(["item_id"], self._pooled),
        )

    def rows(self) -> DataFrame:
        # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
        ratings = super().rows().withColumn("rating", col("rating") + 0.0)
        ratings = ratings.withColumns(
            {"unusable": when(~is_usable(), uuid()), "batch": now()}
        )
        return ratings.groupBy(*RATING_COLUMNS, "rated_at", "unusable").agg(
            F.min("received_at").alias("received_at"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = usable(batch_df).filter("is_new")
        self.quarantine.add(batch_df.filter(~is_usable()), batch_id)
        self.events.add(new_events, batch_id)
        partial_aggregates = new_events.selectExpr(
            "item_id",
            "1 AS n_events",
            "rating AS mean_rating",
            "rated_at AS last_rated_at",
        )
        self.totals.add(partial_aggregates, batch_id)

    @staticmethod
    def _pooled(df: DataFrame) -> DataFrame:
        return df.groupBy("item_id").agg(
            F.sum("n_events").alias("n_events"),
            expr("sum(n_events * mean_rating) / sum(n_events)").alias("mean_rating"),
            F.max("last_rated_at").alias("last_rated_at"),
        )


class TrendingStream(FileStream):
    """Ranks the ``k`` most-rated items in sliding windows of ``days`` days, one per midnight UTC.

    Each rating is aggregated once, into its daily total. Only the windows that overlap a batch's date
    range are then recomputed from those totals. Ratings delayed by more than ``allowed_lateness`` are
    counted as late and excluded from the rankings.
    """

    source_table = "ratings"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        days: int = 7,
        k: int = 10,
        allowed_lateness: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, input_dir, folder)
        self.days = days
        self.k = k
        self.allowance = allowed_lateness
        self.daily = self._table(
            "daily",
            "day int, item_id bigint, n_ratings bigint, stars double, n_late bigint",
            merge_by_sum(["day", "item_id"]),
        )
        self.chart_table = self._table(
            "charts",
            "window_start timestamp, batch bigint, "
            "entries array<struct<place int, item_id bigint, n_ratings bigint, mean_rating double>>",
            merge_by_latest(["window_start"], "batch"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        late = is_late("rated_at", "received_at", self.allowance)
        counted_day = when(col("n_ratings") > 0, col("day"))
        daily_totals, metrics = checkpoint_with_metrics(
            usable(batch_df)
            .dropna(subset="rated_at")
            .groupBy(to_epoch_day("rated_at").alias("day"), "item_id")
            .agg(
                count_if(~late).alias("n_ratings"),
                F.sum(when(~late, col("rating"))).alias("stars"),
                count_if(late).alias("n_late"),
            ),
            first_day=F.min(counted_day),
            last_day=F.max(counted_day),
            n_late=F.sum("n_late"),
        )
        log.info(
            "batch %d: %d ratings came too late to be charted",
            batch_id,
            metrics["n_late"] or 0,
        )
        self.daily.add(daily_totals, batch_id)
        if metrics["first_day"] is not None:
            rankings = self._rebuild(
                metrics["first_day"] - self.days + 1, metrics["last_day"]
            )
            self.chart_table.add(rankings.withColumn("batch", lit(batch_id)), batch_id)

    def charts(self) -> DataFrame:
        """Return the rankings, with one row per ``window_start`` and ``place``."""
        return self.chart_table.read().select("window_start", inline("entries"))

    def n_late(self) -> int:
        """Return the number of late ratings received so far."""
        return self.daily.read().agg(F.sum("n_late")).first()[0] or 0

    def _rebuild(self, first_start: int, last_start: int) -> DataFrame:
        day = col("day")
        window_totals = (
            self.daily.read()
            .filter(
                day.between(first_start, last_start + self.days - 1)
                & (col("n_ratings") > 0)
            )
            .withColumn("start", explode(sequence(day - self.days + 1, day)))
            .filter(col("start").between(first_start, last_start))
            .groupBy(
                epoch_day_to_timestamp(col("start")).alias("window_start"), "item_id"
            )
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                (F.sum("stars") / F.sum("n_ratings")).alias("mean_rating"),
            )
        )
        entry = struct("place", "item_id", "n_ratings", "mean_rating")
        return (
            top_k_per_group(
                window_totals, ["window_start"], [desc("n_ratings"), "item_id"], self.k
            )
            .groupBy("window_start")
            .agg(collect_list(entry).alias("entries"))
        )
