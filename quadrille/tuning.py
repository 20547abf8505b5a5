"""Size thresholds that select physical execution strategies, and helpers that apply them.

Every threshold is a Spark setting, so it can be overridden per cluster with ``--conf``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MAX_PARTITIONS = 50_000
MAX_PARTITION_ROWS = 4_000_000


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table. Larger tables are shuffled.
BROADCAST_BYTES = IntSetting("spark.quadrille.broadcastBytes", 32 << 20)
# Keys with more rows than this are treated as skewed and split across tasks in joins and ordered scans.
HOT_KEY_ROWS = IntSetting("spark.quadrille.hotKeyRows", 50_000)
# Minimum number of rows that justifies the overhead of a separate task.
MIN_PARTITION_ROWS = IntSetting("spark.quadrille.minPartitionRows", 25_000)
# Number of vectors per side of a tile in a top-k search.
TILE_VECTORS = IntSetting("spark.quadrille.tileVectors", 32_768)
# Number of co-occurrences counted per tile of an item-item matrix product.
TILE_PAIRS = IntSetting("spark.quadrille.tilePairs", 32_000_000)
# Number of ratings a Python worker processes at once. A user's ratings stay in the same block.
BLOCK_RATINGS = IntSetting("spark.quadrille.blockRatings", 300_000)
# Number of distinct edges per packed graph block.
BLOCK_LINKS = IntSetting("spark.quadrille.blockLinks", 1_000_000)
# Bytes of text processed per task when building a word index.
INDEX_BYTES = IntSetting("spark.quadrille.indexBytes", 4 << 20)


def get_num_partitions(spark: SparkSession, n_rows: int, share: float = 1.0) -> int:
    """Return a partition count that uses a ``share`` of the cluster and fits in task memory."""
    cores = math.ceil(share * spark.sparkContext.defaultParallelism)
    max_useful = math.ceil(n_rows / MIN_PARTITION_ROWS.get(spark))
    min_required = math.ceil(n_rows / MAX_PARTITION_ROWS)
    return min(max(2, min_required, min(max_useful, cores)), MAX_PARTITIONS)


def get_num_user_blocks(spark: SparkSession, n_ratings: int) -> int:
    """Return a user block count that uses the whole cluster and fits in Python worker memory."""
    return max(
        get_num_partitions(spark, n_ratings),
        math.ceil(n_ratings / BLOCK_RATINGS.get(spark)),
    )


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings for actions run inside the block, and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
