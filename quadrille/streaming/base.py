"""Base class for streaming jobs: a file source, a checkpoint and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrille.sources.replay import ReplayFeed
from quadrille.sources.stored import MergeStrategy, StoredTable
from quadrille.sources.tables import SCHEMAS
from quadrille.tuning import get_num_partitions, settings
from quadrille.workspace import checkpoint, scratch_scope

# Defaults that the session config can override. RocksDB keeps large state off the executor heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class FileStream(ABC):
    """Streams new files from ``input_dir`` and stores its output and checkpoint in ``folder``.

    On restart, Spark reruns the unfinished micro-batch with the same batch ID. Each output table
    skips batch IDs it has already committed, so no row is lost or counted twice.
    """

    # Name of the table that defines the input schema.
    source_table: ClassVar[str]
    # Whether `rows` uses a stateful operator.
    stateful: ClassVar[bool] = False
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, input_dir: str, folder: str) -> None:
        self.spark = spark
        self.inbox = input_dir
        self.folder = folder

    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`process`."""
        return self._arriving(self.inbox, self.source_table)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's results. Must be idempotent, even after a partial failure."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.rows()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._consume)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        defaults = {
            k: v
            for k, v in STREAM_SETTINGS.items()
            if self.spark.conf.get(k, None) is None
        }
        with settings(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def replay(self, *feeds: ReplayFeed) -> None:
        """Replay ``feeds`` into the input directories, processing one micro-batch at a time."""
        n_partitions = get_num_partitions(
            self.spark, sum(feed.n_rows for feed in feeds)
        )
        with settings(self.spark, {"spark.sql.shuffle.partitions": n_partitions}):
            query = self.start()
        try:
            for batch_index in range(max(feed.n_batches for feed in feeds)):
                for feed in feeds:
                    feed.deliver(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()

    def _consume(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits its state, so do it exactly once, even if every sink skips it.
        with scratch_scope(self.spark):
            self.process(checkpoint(batch_df) if self.stateful else batch_df, batch_id)

    def _arriving(self, input_dir: str, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        # By default, Spark ignores files that are more than a week older than the newest one.
        return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            input_dir
        )

    def _table(
        self, name: str, schema: str, merge_strategy: MergeStrategy | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, merge_strategy)
