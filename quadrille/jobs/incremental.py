"""Tables that are updated incrementally, one batch at a time, without rereading earlier input.

All merges are idempotent and order-independent, so batches can be replayed or arrive out of order.
An interrupted merge leaves the previous contents readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from quadrille.functions.times import to_utc_date
from quadrille.operators.anomaly import moments
from quadrille.operators.graph.links import get_latest_crawls
from quadrille.operators.recommend.ratings import is_usable
from quadrille.operators.skew import LookupTable
from quadrille.operators.stacking import union_with_source
from quadrille.operators.words import count_words
from quadrille.sources.stored import BatchId, MergeStrategy, StoredTable, merge_by_sum
from quadrille.sources.tables import SCHEMAS
from quadrille.workspace import checkpoint_with_metrics


class CurrentRatings:
    """The latest rating for each user and item, with ties broken by the highest rating."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "user_id bigint, item_id bigint, rating double, rated_at timestamp, "
            "first_received_at timestamp"
        )
        merge_strategy = MergeStrategy(["user_id", "item_id"], self._latest_per_pair)
        self.table = StoredTable(spark, f"{path}/ratings", schema, merge_strategy)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", SCHEMAS["ratings"])

    def merge(self, ratings: DataFrame, batch_id: BatchId) -> None:
        """Upsert valid rows and quarantine the rest."""
        self.quarantine.add(ratings.filter(~is_usable()), batch_id)
        valid_df = ratings.filter(is_usable()).withColumnRenamed(
            "received_at", "first_received_at"
        )
        self.table.add(valid_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _latest_per_pair(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("user_id", "item_id").agg(
            F.max(struct("rated_at", "rating")).alias("latest"),
            F.min("first_received_at").alias("first_received_at"),
        )
        return latest_df.select(
            "user_id",
            "item_id",
            "latest.rating",
            "latest.rated_at",
            "first_received_at",
        )


class LinkSnapshot:
    """A snapshot of the link graph built from each page's latest crawl.

    A crawl with no links is stored as a tombstone row with a null ``dst``, so that it still
    supersedes an older crawl that arrives late.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "src string, dst string, n_links bigint, crawled_at timestamp"
        self.table = StoredTable(
            spark, path, schema, MergeStrategy(["src"], self._newest_per_page)
        )

    def merge(self, crawls: DataFrame, batch_id: BatchId = None) -> None:
        """Merge complete crawls; rows sharing a ``src`` and ``crawled_at`` must be in one batch."""
        links = crawls.groupBy("src", "dst", "crawled_at").agg(
            count("*").alias("n_links")
        )
        self.table.add(links, batch_id)

    def read(self) -> DataFrame:
        links = self.table.read().filter(col("dst").isNotNull())
        return links.select("src", "dst", "n_links", "crawled_at")

    @staticmethod
    def _newest_per_page(df: DataFrame) -> DataFrame:
        return get_latest_crawls(df).distinct()


class IncrementalWordCounts:
    """Running word counts over incoming files, processing each file name exactly once.

    Processed file names are stored in the same table as the counts, so both are committed
    atomically and always stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "kind string, name string, n bigint, n_files bigint"
        self.table = StoredTable(spark, path, schema, merge_by_sum(["kind", "name"]))

    def merge(self, lines: DataFrame) -> int:
        """Count words in the ``text`` of complete, unprocessed files; return the number of new files."""
        incoming_files = lines.select("file_name").distinct()
        new_files = LookupTable.of(
            incoming_files.join(self.files(), "file_name", "left_anti")
        )
        if new_files.n_rows:
            counts = (
                count_words(
                    new_files.attach_to(lines, ["file_name"], "left_semi"), "file_name"
                )
                .groupBy(col("word").alias("name"))
                .agg(F.sum("n").alias("n"), count("*").alias("n_files"))
            )
            self.table.add(
                union_with_source(
                    {"word": counts, "file": new_files.rows.toDF("name")}, "kind"
                )
            )
        return new_files.n_rows

    def files(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col("kind") == "file")
            .selectExpr("name AS file_name")
        )

    def read(self) -> DataFrame:
        word_counts = self.table.read().filter(col("kind") == "word")
        return word_counts.selectExpr("name AS word", "n", "n_files")


class MissingBatchIdError(ValueError):
    """Raised when a batch id is needed to distinguish a day's new rows from a modified replay."""


class DailyGaussians:
    """A cumulative multivariate Gaussian with one model version per arrival date.

    Each batch is aggregated once into per-day moments and a checksum of its readings. Model
    versions are pooled from these aggregates, so the raw readings never need to be reread.
    """

    def __init__(self, spark: SparkSession, path: str, width: int) -> None:
        schema = (
            "model_day date, i int, j int, n bigint, mean_i double, covariance double"
        )
        self.days = StoredTable(
            spark, f"{path}/days", f"{schema}, mean_j double, digest decimal(38)"
        )
        self.versions = StoredTable(spark, f"{path}/versions", schema)
        self.width = width

    def merge(self, readings: DataFrame, batch_id: BatchId = None) -> None:
        """Merge readings by the UTC date of ``received_at``; replaying a day or batch is a no-op.

        Additional readings for an existing day are pooled with it. They require a ``batch_id``;
        without one, :class:`MissingBatchIdError` is raised.
        """
        valid_df = moments.filter_finite_vectors(readings, self.width)
        dated_df = valid_df.withColumn("model_day", to_utc_date("received_at"))
        new_digests, metrics = checkpoint_with_metrics(
            self._not_replayed(dated_df),
            n=count("*"),
            held_day=F.min(when(col("is_held"), col("model_day"))),
        )
        if batch_id is None and metrics["held_day"]:
            raise MissingBatchIdError(
                f"other readings of {metrics['held_day']} are held; name this batch to add to them"
            )
        if metrics["n"]:
            daily_moments = moments.explode_matrix_entries(
                moments.compute_group_moments(dated_df, self.width, ["model_day"]),
                ["model_day"],
            )
            entries = daily_moments.filter(col("i") >= col("j")).join(
                new_digests.drop("n"), "model_day"
            )
            self.days.add(entries, batch_id, note=(self.days.note() or 0) + 1)
        # The append count serves as the batch id, so this also recovers a merge interrupted just above.
        self.versions.replace(
            moments.accumulate_entries(self.days.read(), "model_day"),
            self.days.note() or 0,
        )

    def _not_replayed(self, dated_df: DataFrame) -> DataFrame:
        """Return days whose count and checksum match neither an earlier batch nor the day's total."""
        digest = F.sum(xxhash64("received_at", "features").cast("decimal(28)")).alias(
            "digest"
        )
        incoming = dated_df.groupBy("model_day").agg(count("*").alias("n"), digest)
        stored = self.days.read().filter("i = 0").select(*incoming.columns)
        totals = stored.groupBy("model_day").agg(
            F.sum("n").alias("n"), F.sum("digest").alias("digest")
        )
        existing_days = totals.select("model_day", lit(True).alias("is_held"))
        new_digests = incoming.join(stored.union(totals), incoming.columns, "left_anti")
        return new_digests.join(existing_days, "model_day", "left")

    def read(self) -> DataFrame:
        """Return each version's lower covariance triangle, one row per ``model_day``, ``i`` and ``j``."""
        return self.versions.read()
