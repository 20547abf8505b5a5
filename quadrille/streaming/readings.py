"""Streaming jobs for server readings: alerts, windowed aggregates, online learning and feedback."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    make_interval,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
    window,
)

from quadrille import filesystem
from quadrille.functions.times import is_late, to_utc_date
from quadrille.operators.anomaly import bivariate
from quadrille.operators.anomaly.bivariate import BivariateGaussian
from quadrille.operators.anomaly.thresholds import compute_confusion_counts, density
from quadrille.operators.ordering import with_running_totals
from quadrille.operators.skew import join_lookup
from quadrille.operators.stacking import union_with_source
from quadrille.sources.stored import MergeStrategy, merge_by_sum
from quadrille.sources.tables import SCHEMAS
from quadrille.streaming.base import FileStream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Detector:
    """An anomaly model and the density threshold below which a reading is flagged."""

    model: BivariateGaussian
    epsilon: float

    def judge(self, readings: DataFrame) -> DataFrame:
        """Return the readings that can be scored, with ``log_density`` and ``flagged`` added."""
        return self.model.score(readings).withColumn(
            "flagged", density() < self.epsilon
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_json(
            spark, path, self.model.describe() | {"epsilon": self.epsilon}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Detector:
        """Load a saved detector, or the ``report.json`` of the bivariate detection job."""
        params = filesystem.read_json(spark, path)
        return cls(BivariateGaussian.from_description(params), params["epsilon"])


class AlertStream(FileStream):
    """Appends readings flagged by a saved detector to ``alerts``, including late readings."""

    source_table = "server_readings"

    def __init__(
        self, spark: SparkSession, input_dir: str, folder: str, detector_path: str
    ) -> None:
        super().__init__(spark, input_dir, folder)
        self.detector = Detector.load(spark, detector_path)
        self.alerts = self._table(
            "alerts",
            "reading_id bigint, host string, taken_at timestamp, log_density double, epsilon double",
        )
        self.quarantine = self._table("quarantine", SCHEMAS[self.source_table])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(batch_df.filter(~bivariate.is_finite_point()), batch_id)
        flagged_df = self.detector.judge(batch_df).filter("flagged")
        self.alerts.add(
            flagged_df.withColumn("epsilon", lit(self.detector.epsilon)), batch_id
        )


class PeriodSummaryStream(FileStream):
    """Aggregates readings per host in tumbling event-time windows. Late readings go to ``late``.

    Lateness is evaluated per reading rather than with a watermark, because one host with a fast clock
    would make every other host's readings look late. Each batch merges its partial aggregates into
    ``periods``, so the query is stateless and open windows can be read at any time.
    """

    source_table = "server_readings"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        window_duration: str = "6 hours",
        allowed_lateness: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, input_dir, folder)
        self.period = window_duration
        self.allowance = allowed_lateness
        self.periods = self._table(
            "periods",
            "host string, window_start timestamp, n bigint, mean_latency double, "
            "max_latency double, mean_throughput double, min_throughput double",
            MergeStrategy(["host", "window_start"], self._pooled),
        )
        self.late = self._table("late", SCHEMAS[self.source_table])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = bivariate.filter_finite_points(batch_df).dropna(
            subset=["host", "taken_at"]
        )
        late = is_late("taken_at", "received_at", self.allowance)
        self.late.add(readings.filter(late), batch_id)
        partial_aggregates = readings.filter(~late).select(
            "host",
            window("taken_at", self.period)["start"].alias("window_start"),
            lit(1).alias("n"),
            *[col("latency").alias(f"{stat}_latency") for stat in ("mean", "max")],
            *[
                col("throughput").alias(f"{stat}_throughput")
                for stat in ("mean", "min")
            ],
        )
        self.periods.add(partial_aggregates, batch_id)

    @staticmethod
    def _pooled(df: DataFrame) -> DataFrame:
        def weighted_mean(name: str) -> Column:
            return (F.sum(col("n") * col(name)) / F.sum("n")).alias(name)

        return df.groupBy("host", "window_start").agg(
            F.sum("n").alias("n"),
            weighted_mean("mean_latency"),
            F.max("max_latency").alias("max_latency"),
            weighted_mean("mean_throughput"),
            F.min("min_throughput").alias("min_throughput"),
        )


class OnlineLearningStream(FileStream):
    """Scores each reading against all earlier readings from its host, then updates the host's model.

    ``models`` stores six sufficient statistics per host, computed on deviations from its first
    reading. They are additive, so a batch is scored with running totals. This avoids the skew of a
    per-key state function, which would send all of a busy host's readings to one task. Files must
    arrive in ``received_at`` order.
    """

    source_table = "server_readings"

    _ORDER = ("received_at", "reading_id")
    _SUMS = {
        "n": "1L",
        "x": "dx",
        "y": "dy",
        "xx": "dx * dx",
        "yy": "dy * dy",
        "xy": "dx * dy",
    }

    def __init__(self, spark: SparkSession, input_dir: str, folder: str) -> None:
        super().__init__(spark, input_dir, folder)
        self.scores = self._table(
            "scores", "reading_id bigint, n_history bigint, distance2 double"
        )
        self.models = self._table(
            "models",
            "host string, origin_x double, origin_y double, sum_n bigint, sum_x double, "
            "sum_y double, sum_xx double, sum_yy double, sum_xy double",
            merge_by_sum(["host", "origin_x", "origin_y"]),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = bivariate.filter_finite_points(batch_df).dropna(subset="host")
        readings = readings.select("host", *self._ORDER, *bivariate.METRICS)
        deviations = join_lookup(
            readings, self._models_before(readings), ["host"]
        ).selectExpr("*", "latency - origin_x AS dx", "throughput - origin_y AS dy")
        terms = {name: expr(term) for name, term in self._SUMS.items()}
        # Commit scores first: they can't be recomputed once the models include this batch.
        self.scores.add(self._score(deviations, terms), batch_id)
        increments = [term.alias(f"sum_{name}") for name, term in terms.items()]
        self.models.add(
            deviations.select("host", "origin_x", "origin_y", *increments), batch_id
        )

    def _models_before(self, readings: DataFrame) -> DataFrame:
        """Return each host's stored model. New hosts get zero sums and their first reading as origin."""
        first_reading = F.min(struct(*self._ORDER, *bivariate.METRICS)).alias("first")
        return (
            readings.groupBy("host")
            .agg(first_reading)
            .join(self.models.read(), "host", "left")
            .withColumn("origin_x", coalesce("origin_x", "first.latency"))
            .withColumn("origin_y", coalesce("origin_y", "first.throughput"))
            .drop("first")
            .fillna(0)
        )

    def _score(self, deviations: DataFrame, terms: dict[str, Column]) -> DataFrame:
        n, x, y, xx, yy, xy = map(col, terms)
        running_stats = (
            with_running_totals(
                deviations, ["host"], self._ORDER, terms, inclusive=False
            )
            .withColumns({name: col(name) + col(f"sum_{name}") for name in terms})
            .withColumns({"mean_x": try_divide(x, n), "mean_y": try_divide(y, n)})
            .withColumns(
                {
                    "var_x": try_divide(xx - x * col("mean_x"), n - 1),
                    "var_y": try_divide(yy - y * col("mean_y"), n - 1),
                    "covariance": try_divide(xy - x * col("mean_y"), n - 1),
                }
            )
        )
        squared_distance = bivariate.score_columns(col("dx"), col("dy"))["distance2"]
        return bivariate.with_correlation(running_stats).select(
            "reading_id",
            n.alias("n_history"),
            when(bivariate.is_reliable_baseline(), squared_distance).alias("distance2"),
        )


class FeedbackStream(FileStream):
    """Joins readings to the labels that follow within ``max_label_delay``, and writes ``matches``.

    Each input must arrive in event-time order, to within ``watermark_delay``. The watermarks let the
    stream-stream join evict a reading from state once no label can match it. Rows that arrive behind
    the watermark can no longer be matched, so they are written to ``late`` and counted.
    """

    source_table = "server_readings"
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        detector_path: str,
        label_input_dir: str,
        max_label_delay: timedelta = timedelta(hours=48),
        watermark_delay: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, input_dir, folder)
        self.detector = Detector.load(spark, detector_path)
        self.label_inbox = label_input_dir
        self.patience = max_label_delay
        self.disorder = watermark_delay
        schema = "reading_id bigint, received_at timestamp, flagged boolean, label int, labelled_at timestamp"
        self.matches = self._table("matches", schema)
        self.late = self._table("late", f"kind string, {schema}")

    def rows(self) -> DataFrame:
        """Union the matches with all readings and labels, so that late rows can be detected."""
        delay = f"{self._disorder_millis} milliseconds"
        readings = self.detector.judge(super().rows()).select(
            "reading_id", "received_at", "flagged"
        )
        labels = self._arriving(self.label_inbox, "reading_labels")
        labels = labels.filter(col("label").isin(0, 1) & col("labelled_at").isNotNull())
        # Express the interval in seconds so daylight saving transitions don't change its length.
        deadline = col("received_at") + make_interval(
            secs=lit(self.patience.total_seconds())
        )
        within_deadline = col("labelled_at").between(col("received_at"), deadline)
        matches = readings.withWatermark("received_at", delay).join(
            labels.withColumnRenamed("reading_id", "labelled_id").withWatermark(
                "labelled_at", delay
            ),
            (col("reading_id") == col("labelled_id")) & within_deadline,
        )
        return union_with_source(
            {
                "match": matches.drop("labelled_id"),
                "reading": readings,
                "label": labels,
            },
            "kind",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._set_aside_late(batch_df.filter("kind <> 'match'"), batch_id)
        self.matches.add(batch_df.filter("kind = 'match'"), batch_id)

    def n_late(self) -> int:
        """Return the number of readings and labels that arrived too late to be matched."""
        return (self.late.note() or {}).get("n_late", 0)

    @property
    def _disorder_millis(self) -> int:
        return self.disorder // timedelta(milliseconds=1)

    def _set_aside_late(self, events: DataFrame, batch_id: int) -> None:
        """Store late rows. Mirrors the join watermark: set by the slower input, used two batches later."""
        state = self.late.note() or {
            "n_late": 0,
            "reading": 0,
            "label": 0,
            "watermarks": [0, 0],
        }
        event_time_ms = unix_millis(coalesce("received_at", "labelled_at"))
        late = coalesce("received_at", "labelled_at") <= timestamp_millis(
            lit(state["watermarks"][0])
        )
        max_event_times = [
            F.max(when(col("kind") == kind, event_time_ms)).alias(kind)
            for kind in ("reading", "label")
        ]
        stats = events.agg(count_if(late).alias("n_late"), *max_event_times).first()
        new_state = {
            kind: max(state[kind], stats[kind] or 0) for kind in ("reading", "label")
        }
        new_state["watermarks"] = [
            state["watermarks"][1],
            max(min(new_state.values()) - self._disorder_millis, 0),
        ]
        self.late.add(
            events.filter(late),
            batch_id,
            new_state | {"n_late": state["n_late"] + stats.n_late},
        )
        if stats.n_late:
            log.warning(
                "%d readings and labels came too late; see %s",
                stats.n_late,
                self.late.path,
            )

    def daily_confusion(self) -> DataFrame:
        """Return the ``tp``, ``fp``, ``fn`` and ``tn`` counts per UTC ``received_day``."""
        matches = self.matches.read().withColumn(
            "received_day", to_utc_date("received_at")
        )
        return compute_confusion_counts(matches, col("flagged"), ["received_day"])
