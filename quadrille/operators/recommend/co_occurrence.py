"""Item co-occurrence and similarity, computed by a tiled sparse matrix product instead of a self-join.

Users are hashed into shards, and each shard's items into stripes. A task multiplies two stripes of
one shard (a tile) and emits arrays of counts per item, so per-user item pairs are never shuffled.
Popular items are spread over all shards, and shards with very active users get more stripes, which
keeps tasks within their pair budget without dropping any user or item. The product is symmetric, so
only the upper triangle is computed and then mirrored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sqrt,
)

from quadrille.functions.arrays import find_matching_indices
from quadrille.functions.numeric import bucket
from quadrille.operators.graph.links import explode_endpoints
from quadrille.operators.ordering import top_k_per_group
from quadrille.operators.skew import LookupTable, join_lookups
from quadrille.tuning import MAX_PARTITIONS, TILE_PAIRS, get_num_user_blocks
from quadrille.workspace import checkpoint_with_metrics

_COUNTS_SCHEMA = "item_id bigint, partners array<bigint>, counts array<smallint>"
_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int16()),
    }
)
# Target number of item pairs to expand in memory at once.
_CHUNK_PAIRS = 1_000_000
# Each like adds at most one to any count, so this limit keeps a chunk's counts within a smallint.
_MAX_LIKES_PER_CHUNK = np.iinfo(np.int16).max


def find_similar_items(
    likes: DataFrame, k: int = 10, min_co_occurrences: int = 2
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by the cosine ``similarity`` of their user sets."""
    likes = likes.select(*[col(name).cast("bigint") for name in ("user_id", "item_id")])
    baskets = _Baskets.of(likes)
    liked_items = baskets.rows.select(explode("items").alias("item_id"))
    item_counts = LookupTable.of(
        liked_items.groupBy("item_id").agg(count("*").alias("n_own"))
    )
    other_counts = item_counts.renamed({"item_id": "other_item_id", "n_own": "n_other"})

    pairs = _count_unordered_pairs(
        baskets, get_num_user_blocks(likes.sparkSession, baskets.n_likes)
    )
    pair_stats = join_lookups(
        pairs.filter(col("n_both") >= min_co_occurrences),
        {"item_id": item_counts, "other_item_id": other_counts},
    )
    similarity = col("n_both") / sqrt(col("n_own").cast("double") * col("n_other"))
    scored = _symmetrize_pairs(
        pair_stats.withColumn("similarity", similarity), "n_both", "similarity"
    )
    # Round so that similarities differing only by floating-point error tie and are ordered by id.
    scored = scored.withColumn("rounded", floor(col("similarity") * 1e9 + 0.5))
    return top_k_per_group(
        scored, ["item_id"], [desc("rounded"), "other_item_id"], k
    ).select("item_id", "place", "other_item_id", "n_both", "similarity")


def count_co_occurrences(likes: DataFrame, n_shards: int) -> DataFrame:
    """Count the distinct users who like each item pair, as ``item_id, other_item_id, n_both``."""
    return _symmetrize_pairs(
        _count_unordered_pairs(_Baskets.of(likes), n_shards), "n_both"
    )


@dataclass(frozen=True)
class _Baskets:
    """The distinct ``items`` of each ``user_id``, and the narrowest type that fits every item id.

    Items are deduplicated before the shuffle, so a basket is bounded by the catalogue size no matter
    how many rows the user has.
    """

    rows: DataFrame
    n_likes: int
    id_type: str

    @classmethod
    def of(cls, likes: DataFrame) -> _Baskets:
        df, metrics = checkpoint_with_metrics(
            likes.groupBy("user_id").agg(collect_set("item_id").alias("items")),
            n_likes=F.sum(size("items")),
            lowest=F.min(array_min("items")),
            highest=F.max(array_max("items")),
        )
        return cls(
            df,
            metrics["n_likes"] or 0,
            _narrowest_integer_type(metrics["lowest"] or 0, metrics["highest"] or 0),
        )


def _narrowest_integer_type(lowest: int, highest: int) -> str:
    for type_name, bound in (("smallint", 2**15), ("int", 2**31)):
        if -bound <= lowest and highest < bound:
            return type_name
    return "bigint"


def _symmetrize_pairs(pairs: DataFrame, *value_cols: str) -> DataFrame:
    item, other_item, *values = map(col, ("item_id", "other_item_id", *value_cols))
    return explode_endpoints(
        pairs, [item, other_item, *values], [other_item, item, *values]
    )


def _count_unordered_pairs(baskets: _Baskets, n_shards: int) -> DataFrame:
    """Compute the upper triangle of :func:`count_co_occurrences` (``item_id < other_item_id``)."""
    pairs_per_tile = TILE_PAIRS.get(baskets.rows.sparkSession)
    # Skip single-item baskets, which produce no pairs.
    sharded = baskets.rows.filter(size("items") > 1).withColumn(
        "shard", bucket(n_shards, "user_id")
    )
    n_stripes = ceil(sqrt(F.sum(F.pow(size("items"), 2)) / pairs_per_tile)).cast("int")
    shards, metrics = checkpoint_with_metrics(
        sharded.groupBy("shard").agg(n_stripes.alias("n")),
        tiles=F.sum(expr("bigint(n) * (n + 1) DIV 2")),
    )
    # Use more partitions than tiles to reduce the chance of two tiles hashing to the same task.
    partitions = min(4 * (metrics["tiles"] or 1), MAX_PARTITIONS)
    partial_counts = (
        sharded.join(
            broadcast(shards), "shard"
        )  # One row per shard, at most MAX_PARTITIONS.
        .select("shard", "n", "user_id", explode("items").alias("item_id"))
        .withColumn("stripe", bucket(col("n"), "item_id"))
        .withColumn("other", explode(sequence(lit(0), col("n") - 1)))
        .withColumns(
            {"row": least("stripe", "other"), "column": greatest("stripe", "other")}
        )
        .drop("n", "other")
        .repartition(partitions, "shard", "row", "column")
        .groupBy("shard", "row", "column")
        .applyInArrow(_iter_tile_counts, _COUNTS_SCHEMA)
    )
    return (
        # Downcast the ids in `partners`, which account for most of the shuffled bytes.
        partial_counts.withColumn(
            "partners", col("partners").cast(f"array<{baskets.id_type}>")
        )
        .repartition(min(n_shards, MAX_PARTITIONS), "item_id")
        .select("item_id", inline(arrays_zip("partners", "counts")))
        .groupBy("item_id", col("partners").cast("bigint").alias("other_item_id"))
        .agg(F.sum("counts").alias("n_both"))
    )


def _iter_tile_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a tile's counts chunk by chunk, so that a worker never holds them all in memory."""
    yield from _multiply(pa.Table.from_batches(batches))


def _multiply(tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences between the items of the tile's two stripes, keyed by the smaller item id."""
    users = tile["user_id"].to_numpy()
    stripe = tile["stripe"].to_numpy()
    item_ids, items = np.unique(tile["item_id"].to_numpy(), return_inverse=True)
    row_stripe = tile["row"][0].as_py()
    col_stripe = tile["column"][0].as_py()
    left = np.flatnonzero(stripe == row_stripe)
    right = np.flatnonzero(stripe == col_stripe)
    left = left[np.argsort(items[left])]
    right = right[np.argsort(users[right])]
    right_users = users[right]
    right_items = items[right]

    n_matches = np.searchsorted(right_users, users[left], "right")
    n_matches -= np.searchsorted(right_users, users[left], "left")
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(n_matches) // _CHUNK_PAIRS)) + 1
    chunk_starts = np.union1d(
        chunk_starts, np.arange(_MAX_LIKES_PER_CHUNK, len(left), _MAX_LIKES_PER_CHUNK)
    )
    for chunk in np.split(left, chunk_starts):
        left_idx, right_idx = find_matching_indices(right_users, users[chunk])
        item_a = items[chunk][left_idx]
        item_b = right_items[right_idx]
        pair_keys = np.minimum(item_a, item_b) * len(item_ids) + np.maximum(
            item_a, item_b
        )
        # On a diagonal tile every pair appears in both orders, so keep only one.
        pair_keys, counts = np.unique(
            pair_keys[item_a < item_b] if row_stripe == col_stripe else pair_keys,
            return_counts=True,
        )
        rows, columns = np.divmod(pair_keys, len(item_ids))
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        offsets = np.append(row_starts, len(rows)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, v)
            for v in (item_ids[columns], counts.astype("i2"))
        ]
        yield pa.record_batch(
            [item_ids[rows[row_starts]], *list_arrays], schema=_COUNTS_ARROW_SCHEMA
        )
