"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from quadrille.functions.numeric import bucket
from quadrille.tuning import BROADCAST_BYTES, HOT_KEY_ROWS
from quadrille.workspace import materialize, materialize_with_metrics

SLICE_COLUMN = "_slice"

# Only the most frequent keys are tracked. Any other key holds less than 1/MAX_HOT_KEYS of the table,
# which is a normal load for one task.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 4_096


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the key columns. ``slices`` maps each key hash to its number of salt buckets.

    Falsy if there are no hot keys. A non-hot key whose hash collides with a hot key is also salted,
    which does not affect results.
    """

    keys: Sequence[str]
    slices: Mapping[int, int] = field(default_factory=dict)
    n_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def n_slices(self) -> int:
        """The number of salt buckets for the most frequent key."""
        return max(self.slices.values(), default=1)

    @property
    def matches(self) -> Column:
        return self._among(self.slices)

    def scatter(self, df: DataFrame, *hash_cols: str | Column) -> DataFrame:
        """Add a salt column that spreads each hot key's rows across its buckets; other rows get salt 0."""
        return df.withColumn(
            SLICE_COLUMN,
            when(self.matches, bucket(self._own_slices(), *hash_cols)).otherwise(0),
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt value, to match the salted side of a join."""
        max_salt = when(self.matches, self._own_slices() - 1).otherwise(0)
        return df.withColumn(SLICE_COLUMN, explode(sequence(lit(0), max_salt)))

    def _among(self, key_hashes: Iterable[int]) -> Column:
        in_list = ", ".join(f"{key_hash}L" for key_hash in key_hashes)
        return expr(f"{_key_hash_sql(self.keys)} IN ({in_list})")

    def _own_slices(self) -> Column:
        # Round bucket counts up to powers of two to limit the expression to about a dozen branches.
        max_buckets = self.n_slices
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.slices.items():
            hashes_by_count[min(1 << (count - 1).bit_length(), max_buckets)].append(
                key_hash
            )
        return coalesce(
            *[
                when(self._among(hashes), count)
                for count, hashes in hashes_by_count.items()
            ]
        )


def _key_hash_sql(keys: Sequence[str]) -> str:
    # Cast to string so that int and bigint join keys hash to the same value.
    columns = ", ".join(f"CAST(`{key}` AS STRING)" for key in keys)
    return f"xxhash64({columns})" if keys else "0L"


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> HotKeys:
    """Find keys whose row count exceeds the threshold. ``weight_col`` holds pre-aggregated row counts."""
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    top_keys = (
        df.groupBy(*keys)
        .agg(F.sum(weight_col or lit(1)).alias("_n"))
        .filter(col("_n") > threshold)
        .selectExpr(f"{_key_hash_sql(keys)} AS fingerprint", "_n AS n")
        .orderBy(desc("n"), "fingerprint")
        .take(MAX_HOT_KEYS)
    )
    salt_counts = {
        row.fingerprint: min(math.ceil(row.n / threshold), MAX_SLICES)
        for row in reversed(top_keys)
    }
    return HotKeys(keys, salt_counts, n_rows=sum(row.n for row in top_keys))


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per key, materialised and sized once for joining to large fact tables."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        row_bytes = sum(
            _estimate_size_bytes(col(column.name), column.dataType)
            for column in df.schema
        )
        materialized_df, metrics = materialize_with_metrics(
            df, n_rows=F.count("*"), n_bytes=F.sum(row_bytes)
        )
        return cls(materialized_df, metrics["n_rows"], metrics["n_bytes"] or 0)

    @classmethod
    def unbounded(cls, df: DataFrame) -> LookupTable:
        """Wrap a table known to grow with the data. It skips size estimation and always uses a shuffle join."""
        return cls(df, sys.maxsize, sys.maxsize)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.get(self.rows.sparkSession)

    def renamed(self, column_mapping: Mapping[str, str]) -> LookupTable:
        return replace(self, rows=self.rows.withColumnsRenamed(dict(column_mapping)))

    def attach_to(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join to ``fact_df`` by broadcast if this table is small, otherwise by a shuffle that salts hot keys.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Unless ``hot`` is given, the shuffle
        join takes an extra pass to find hot keys, first materialising ``fact_df`` if it is costly to compute.
        """
        if self.is_small:
            return fact_df.join(broadcast(self.rows), list(keys), how)
        if hot is None:
            fact_df = materialize(fact_df)
            hot = find_hot_keys(fact_df, keys)
        if not hot:
            return fact_df.join(self.rows, list(keys), how)
        # Include the partition id in the salt so that exact duplicate rows are also spread out.
        salted_df = hot.scatter(fact_df, spark_partition_id(), *fact_df.columns)
        return salted_df.join(
            hot.replicate(self.rows), [*keys, SLICE_COLUMN], how
        ).drop(SLICE_COLUMN)

    def attach_around(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        shuffle: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Join and ``shuffle`` ``fact_df``. A small table is joined last to avoid shuffling its columns."""
        if self.is_small:
            return self.attach_to(shuffle(fact_df), keys)
        return shuffle(self.attach_to(fact_df, keys))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        payload_size = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_size = sum(
            _estimate_size_bytes(value[child.name], child.dataType)
            for child in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_size = word_size * array_size(value)
    elif isinstance(data_type, ArrayType):
        payload_size = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    else:
        return word_size
    return word_size + coalesce(payload_size, lit(0))


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of unknown size, with one row per key, to a possibly skewed fact table."""
    return LookupTable.of(lookup_df).attach_to(fact_df, keys, how)


def join_lookups(
    fact_df: DataFrame,
    lookups: Mapping[str, LookupTable],
    how: str = "inner",
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Join each lookup table on its key column, without recomputing any of the joins."""
    hot = dict(hot or {})
    if unprofiled_keys := [
        key for key, lookup in lookups.items() if not lookup.is_small and key not in hot
    ]:
        fact_df = materialize(fact_df)
        hot |= {key: find_hot_keys(fact_df, [key]) for key in unprofiled_keys}
    for key, lookup in lookups.items():
        fact_df = lookup.attach_to(fact_df, [key], how, hot.get(key))
    return fact_df
