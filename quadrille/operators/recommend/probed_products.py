"""Approximate top-k dot product search using an inverted file (IVF) index.

The ``n`` candidates are grouped by k-means into about ``2 * sqrt(n)`` clusters, and each query is
routed only to the clusters it probes. The number of probes is calibrated by running an exact search
on a sample of queries and measuring how many ranked clusters it takes to cover the true results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.functions.arrays import apply_arrow_udf, to_lists, to_matrix
from quadrille.functions.numeric import bucket
from quadrille.operators.ordering import top_k_per_group
from quadrille.operators.recommend.top_products import (
    TOP_K_SCHEMA,
    prepare_and_count_vectors,
    top_products,
)
from quadrille.tuning import MAX_PARTITIONS, TILE_VECTORS
from quadrille.workspace import checkpoint, checkpoint_with_metrics

# Maximum sample sizes: candidates for fitting k-means, and queries for calibrating the probe count.
KMEANS_SAMPLE_SIZE = 100_000
CALIBRATION_QUERIES = 500
MAX_CLUSTERS = 4_096

_KMEANS_ITERATIONS = 12
_SCORES_PER_CHUNK = 1 << 20


def approx_top_k_dot_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    decimals: int | None = None,
) -> DataFrame:
    """Approximate :func:`top_products` at roughly the given ``recall``. Returned scores are exact."""
    query_df, n_queries = prepare_and_count_vectors(queries, "query")
    candidate_df, n_candidates = prepare_and_count_vectors(candidates, "candidate")
    if not n_queries or not n_candidates:
        return top_products(queries, candidates, k)
    clusters = Clusters.fit(candidate_df, n_candidates)
    candidate_df = checkpoint(
        candidate_df.withColumn("cluster", _map_vectors(clusters.nearest, "int"))
    )
    n_probes = _estimate_num_probes(query_df, candidate_df, clusters, k, recall)
    probes = _map_vectors(
        lambda vectors: to_lists(clusters.most_promising(vectors, n_probes)),
        "array<int>",
    )

    # Assign clusters round-robin to shards of bounded size (the "shelf" column), and replicate each
    # query to the shards that hold its probed clusters.
    side = TILE_VECTORS.get(queries.sparkSession)
    n_shards = math.ceil(n_candidates / side)
    shards = explode(
        array_distinct(transform("probes", lambda cluster: cluster % n_shards))
    )
    query_df = checkpoint(query_df.withColumn("probes", probes)).withColumn(
        "shelf", shards
    )
    candidate_df = candidate_df.withColumn("shelf", col("cluster") % n_shards)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, decimals)

    tile_top_k = _build_tiles(query_df, candidate_df, side).groupBy(
        "shelf", "row", "column"
    )
    tile_top_k = tile_top_k.applyInArrow(search, from_arrow_schema(TOP_K_SCHEMA))
    if n_shards == 1:
        return tile_top_k
    return top_k_per_group(tile_top_k, ["query"], [desc("score"), "candidate"], k)


@dataclass(frozen=True, eq=False)
class Clusters:
    """Non-empty k-means clusters: centroids (``centres``) and per-axis RMS deviations (``spreads``)."""

    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame, n_candidates: int) -> Clusters:
        sample = _sample_vectors(
            candidates, "candidate", n_candidates, KMEANS_SAMPLE_SIZE
        ).toArrow()
        points = _factors_to_matrix(sample["factors"])
        n_clusters = min(
            math.ceil(2 * math.sqrt(n_candidates)), MAX_CLUSTERS, len(points)
        )
        clusters = cls(points[:n_clusters], np.zeros(n_clusters))
        for _ in range(_KMEANS_ITERATIONS):
            _, labels, sizes = np.unique(
                clusters.nearest(points), return_inverse=True, return_counts=True
            )
            centroids = np.stack(
                [np.bincount(labels, coords) / sizes for coords in points.T], axis=1
            )
            variances = (
                np.bincount(labels, ((points - centroids[labels]) ** 2).mean(axis=1))
                / sizes
            )
            clusters = cls(centroids, np.sqrt(variances))
        non_empty = np.unique(clusters.nearest(points))
        return cls(clusters.centres[non_empty], clusters.spreads[non_empty])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        half_sq_norms = (self.centres**2).sum(axis=1) / 2
        chunks = _split_into_chunks(vectors, len(self.centres))
        labels = [
            (chunk @ self.centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks
        ]
        return np.concatenate(labels).astype(np.int32)

    def most_promising(self, queries: np.ndarray, n: int) -> np.ndarray:
        """Return each query's top ``n`` clusters by centroid score plus two standard deviations."""
        rankings = []
        for chunk in _split_into_chunks(queries, len(self.centres)):
            scores = chunk @ self.centres.T + 2 * np.outer(
                np.linalg.norm(chunk, axis=1), self.spreads
            )
            rankings.append(np.argsort(-scores, axis=1)[:, :n].astype(np.int32))
        return np.concatenate(rankings)


def _sample_vectors(vectors: DataFrame, key: str, n_rows: int, size: int) -> DataFrame:
    downsampled = vectors.where(bucket(max(1, n_rows // (2 * size)), key) == 0)
    return downsampled.orderBy(xxhash64(key)).limit(size)


def _estimate_num_probes(
    query_df: DataFrame,
    candidate_df: DataFrame,
    clusters: Clusters,
    k: int,
    recall: float,
) -> int:
    sample_df = checkpoint(
        _sample_vectors(query_df, "query", query_df.count(), CALIBRATION_QUERIES)
    )
    exact_df = top_products(
        sample_df.toDF("id", "factors"),
        candidate_df.withColumnRenamed("candidate", "id"),
        k,
    )
    ground_truth = (
        exact_df.join(candidate_df.drop("factors"), "candidate")
        .join(sample_df, "query")
        .toArrow()
    )
    rankings = clusters.most_promising(
        _factors_to_matrix(ground_truth["factors"]), len(clusters.centres)
    )
    probes_needed = (rankings == ground_truth["cluster"].to_numpy()[:, None]).argmax(
        axis=1
    ) + 1
    # No cluster is empty, so k probes are always enough to fill the top k.
    return max(k, math.ceil(np.quantile(probes_needed, recall)))


def _build_tiles(query_df: DataFrame, candidate_df: DataFrame, side: int) -> DataFrame:
    """Split each shard's queries and candidates into blocks based on their counts, and pair all blocks."""
    n_blocks = ceil(count("*") / side).cast("int")
    query_groups = query_df.groupBy("shelf")
    candidate_groups = candidate_df.groupBy("shelf")
    grid_shapes, metrics = checkpoint_with_metrics(
        query_groups.agg(n_blocks.alias("n_rows")).join(
            candidate_groups.agg(n_blocks.alias("n_columns")), "shelf"
        ),
        n_tiles=F.sum(col("n_rows").cast("bigint") * col("n_columns")),
    )

    def assign_tiles(
        vectors: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        replicas = explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1)).alias(
            replica_axis
        )
        joined = vectors.join(
            broadcast(grid_shapes), "shelf"
        )  # One row per shard, at most MAX_CLUSTERS.
        return joined.select(
            *vectors.columns,
            bucket(col(f"n_{hash_axis}s"), key).alias(hash_axis),
            replicas,
        )

    tiles = assign_tiles(query_df, "query", "row", "column").unionByName(
        assign_tiles(candidate_df, "candidate", "column", "row"),
        allowMissingColumns=True,
    )
    return tiles.repartition(
        min(4 * metrics["n_tiles"], MAX_PARTITIONS), "shelf", "row", "column"
    )


def _search_tile(tile: pa.Table, k: int, decimals: int | None) -> pa.Table:
    query_table = tile.filter(pc.is_valid(tile["query"]))
    candidate_table = tile.filter(pc.is_null(tile["query"])).sort_by("cluster")
    queries = _factors_to_matrix(query_table["factors"])
    candidates = _factors_to_matrix(candidate_table["factors"])
    candidate_ids = candidate_table["candidate"].to_numpy()
    probes = pc.list_flatten(query_table["probes"]).to_numpy()
    probe_order = np.argsort(probes)
    query_idx = probe_order // (len(probes) // len(queries))
    probes = probes[probe_order]

    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)
    clusters = np.unique(
        candidate_table["cluster"], return_index=True, return_counts=True
    )
    for cluster, start, size in zip(*clusters, strict=True):
        members = slice(start, start + size)
        for rows in _split_into_chunks(
            query_idx[slice(*np.searchsorted(probes, [cluster, cluster + 1]))], size
        ):
            scores = _scores(queries[rows], candidates[members], decimals)
            merged_ids = np.hstack(
                [best_ids[rows], np.broadcast_to(candidate_ids[members], scores.shape)]
            )
            scores = np.hstack([best_scores[rows], scores])
            top_idx = np.lexsort((merged_ids, -scores))[:, :k]
            best_scores[rows], best_ids[rows] = (
                np.take_along_axis(x, top_idx, 1) for x in (scores, merged_ids)
            )

    rows, top_idx = np.nonzero(best_scores > -np.inf)
    arrays = [
        query_table["query"].take(rows),
        top_idx + 1,
        best_ids[rows, top_idx],
        best_scores[rows, top_idx] + 0.0,
    ]
    return pa.table(arrays, schema=TOP_K_SCHEMA)


def _scores(
    queries: np.ndarray, candidates: np.ndarray, decimals: int | None
) -> np.ndarray:
    scores = np.einsum("ik,jk->ij", queries, candidates)
    return scores if decimals is None else scores.round(decimals)


def _map_vectors(
    func: Callable[[np.ndarray], np.ndarray | pa.Array], return_type: str
) -> Column:
    return apply_arrow_udf(
        lambda factors: pa.array(func(_factors_to_matrix(factors))),
        "factors",
        return_type,
    )


def _factors_to_matrix(factors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(factors, len(factors[0]))


def _split_into_chunks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) * n_columns // _SCORES_PER_CHUNK)
