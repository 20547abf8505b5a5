"""Range partitioning with explicit boundaries, so that a row's bucket is a regular column.

Unlike ``repartitionByRange``, this lets window and grouped functions run per bucket without a
second shuffle, produces the same buckets in every job, and samples only fixed-width keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    lpad,
    struct,
    substring,
    unhex,
    when,
)

SAMPLES_PER_BUCKET = 64
MAX_SAMPLE_BYTES = 64 << 20


@dataclass(frozen=True)
class Splitters:
    """Sorted, fixed-width binary keys. Each key is the inclusive lower bound of a bucket."""

    keys: Sequence[bytes]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        add_sort_key: Callable[[DataFrame], DataFrame],
        *,
        width: int,
        n_rows: int,
        n_buckets: int,
    ) -> Splitters:
        """Estimate quantiles of ``sort_key``, which ``add_sort_key`` adds to the sampled rows only."""
        sample_size = min(n_buckets * SAMPLES_PER_BUCKET, MAX_SAMPLE_BYTES // width)
        sampled_df = add_sort_key(
            df.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)
        )
        keys = sorted(
            bytes(row.sort_key) for row in sampled_df.select("sort_key").collect()
        )
        return cls(
            sorted(
                {keys[i * len(keys) // n_buckets] for i in range(1, n_buckets) if keys}
            )
        )

    @property
    def n_buckets(self) -> int:
        return len(self.keys) + 1

    def bucket(self, key: Column) -> Column:
        """Return the bucket index (the number of splitters <= ``key``) using binary search."""
        if not self.keys:
            return when(key.isNotNull(), 0).otherwise(-1)
        width = len(self.keys[0])
        packed_keys = lit(b"".join(self.keys))
        steps = array(
            *[lit(1 << bit) for bit in reversed(range(len(self.keys).bit_length()))]
        )

        def advance_search(acc: Column, step: Column) -> Column:
            probe = acc["found"] + step
            should_advance = (probe <= len(self.keys)) & (
                substring(packed_keys, (probe - 1) * width + 1, width) <= acc["key"]
            )
            return acc.withField(
                "found", when(should_advance, probe).otherwise(acc["found"])
            )

        # Store the key in the accumulator so it is evaluated once instead of at every step.
        return aggregate(
            steps, struct(key.alias("key"), lit(0).alias("found")), advance_search
        )["found"]

    def partition(self, keyed_df: DataFrame) -> DataFrame:
        """Replace ``sort_key`` with ``bucket`` and repartition into one partition per bucket."""
        bucketed_df = keyed_df.withColumn("bucket", self.bucket(col("sort_key"))).drop(
            "sort_key"
        )
        return bucketed_df.repartitionById(self.n_buckets, "bucket")


def to_big_endian(number: Column) -> Column:
    """Encode a bigint as eight big-endian bytes, preserving the sort order of non-negative values."""
    return unhex(lpad(F.hex(number), 16, "0"))
