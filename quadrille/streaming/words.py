"""Streaming word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quadrille.operators.words import tokenize
from quadrille.sources.stored import MergeStrategy
from quadrille.streaming.base import FileStream


class WordCountStream(FileStream):
    """Maintains each word's running count and first and last event times in ``counts``.

    There is no watermark, because late lines must always be counted. Each batch upserts only the
    words it changed.
    """

    source_table = "corpus_lines"
    stateful = True
    output_mode = "update"

    def __init__(self, spark: SparkSession, input_dir: str, folder: str) -> None:
        super().__init__(spark, input_dir, folder)
        schema = (
            "word string, n bigint, first_seen_at timestamp, last_seen_at timestamp"
        )
        self.counts = self._table(
            "counts", schema, MergeStrategy(["word"], self._latest_totals)
        )

    def rows(self) -> DataFrame:
        return (
            tokenize(super().rows(), "written_at")
            .groupBy("word")
            .agg(
                count("*").alias("n"),
                F.min("written_at").alias("first_seen_at"),
                F.max("written_at").alias("last_seen_at"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_df, batch_id)

    @staticmethod
    def _latest_totals(df: DataFrame) -> DataFrame:
        # Each aggregate is monotonic, so its min or max is also its latest value.
        return df.groupBy("word").agg(
            F.max("n").alias("n"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
