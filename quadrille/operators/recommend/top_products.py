"""Top-k maximum inner product search: find the highest-scoring candidates for each query vector.

Both inputs are hash-partitioned into blocks of bounded size, and each task processes one pair of
blocks (a tile), so either side can be large. Candidates that fit in a single block are broadcast
instead. Each task emits at most ``k`` rows per query.

Most dot products are pruned: a dot product cannot exceed the product of the two norms, so once a
query has ``k`` high scores, low-norm candidates can be skipped (Teflioudi, Gemulla and Mykytiuk,
"LEMP: fast retrieval of large entries in a matrix product", 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.functions.arrays import find_matching_indices, to_matrix
from quadrille.functions.numeric import bucket
from quadrille.operators.ordering import top_k_per_group
from quadrille.tuning import MAX_PARTITIONS, TILE_VECTORS
from quadrille.workspace import materialize_with_metrics

# Number of highest-norm candidates that every query scores to get a lower bound on its k-th score.
_PROBE_CANDIDATES = 128
# Number of scores computed per chunk, sized to fit in the CPU cache.
_SCORES_PER_CHUNK = 1 << 18
# Candidate groups per top-k position; enough that two top-k results rarely fall in the same group.
_GROUPS_PER_RANK = 16
# Minimum number of dot products that justifies a separate task.
_MIN_TILE_PRODUCTS = 4_000_000
# Target maximum number of excluded pairs per tile.
_MAX_TILE_EXCLUSIONS = 1_000_000

TOP_K_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "place": pa.int32(),
        "candidate": pa.int64(),
        "score": pa.float64(),
    }
)


def top_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
    reach: float = 1.0,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query, place, candidate, score`` rows.

    Candidates are ranked by descending dot product, with ties broken by candidate id. Both inputs
    must have a unique bigint ``id`` and ``factors``. ``exclude`` lists ``query, candidate`` pairs to
    skip. If ``decimals`` is set, scores are rounded to that many decimal places before ranking.

    The result is exact by default. A ``reach`` below 1 prunes more aggressively, but a pruned
    candidate may then score up to ``1 / reach`` times as much as the last result returned.
    """
    spark = queries.sparkSession
    search = _Search(k, decimals, reach)
    candidates, n_candidates = prepare_and_count_vectors(candidates, "candidate")
    if exclude is None and n_candidates <= TILE_VECTORS.get(spark):
        return _search_broadcast_candidates(queries, candidates.toArrow(), search)

    queries, n_queries = prepare_and_count_vectors(queries, "query")
    metrics = {"n_pairs": 0}
    if exclude is not None:
        pairs = exclude.select(
            *[col(name).cast("bigint") for name in ("query", "candidate")]
        )
        exclude, metrics = materialize_with_metrics(pairs.dropna(), n_pairs=count("*"))
    n_rows, n_columns = _choose_grid_shape(
        spark, n_queries, n_candidates, metrics["n_pairs"]
    )

    row = bucket(n_rows, "query")
    column = bucket(n_columns, "candidate")
    all_rows = explode(sequence(lit(0), lit(n_rows - 1)))
    all_columns = explode(sequence(lit(0), lit(n_columns - 1)))
    tiles = queries.select(
        "*", row.alias("row"), all_columns.alias("column")
    ).unionByName(
        candidates.select("*", all_rows.alias("row"), column.alias("column")),
        allowMissingColumns=True,
    )
    if exclude is not None:
        # Use empty arrays, not nulls: converting a run of null lists to an Arrow batch takes quadratic time.
        empty_factors = array().cast(tiles.schema["factors"].dataType)
        pairs = exclude.distinct().withColumns(
            {"factors": empty_factors, "row": row, "column": column}
        )
        tiles = tiles.unionByName(pairs, allowMissingColumns=True)

    # Tiles are cheap to shuffle but expensive to compute, so partition them round-robin, not by size.
    n_partitions = min(n_rows * n_columns, MAX_PARTITIONS)
    partition_id = (
        col("row").cast("bigint") * n_columns + col("column")
    ) % n_partitions
    tile_top_k = (
        tiles.withColumn("task", partition_id.cast("int"))
        .repartitionById(n_partitions, "task")
        .groupBy("task", "row", "column")
        .applyInArrow(lambda tile: search.run(tile), from_arrow_schema(TOP_K_SCHEMA))
    )
    if n_columns == 1:
        return tile_top_k
    return top_k_per_group(tile_top_k, ["query"], [desc("score"), "candidate"], k)


def prepare_and_count_vectors(
    vectors: DataFrame, id_alias: str
) -> tuple[DataFrame, int]:
    """Materialize ``id, factors`` with ``id`` renamed to ``id_alias``, and return it with its row count."""
    renamed = vectors.select(col("id").cast("bigint").alias(id_alias), "factors")
    df, metrics = materialize_with_metrics(renamed, n=count("*"))
    return df, metrics["n"]


def _search_broadcast_candidates(
    queries: DataFrame, candidates: pa.Table, search: _Search
) -> DataFrame:
    """Send a single block of candidates to every task and search each query batch without a shuffle."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.concat_tables(
                [pa.table(batch), candidates], promote_options="permissive"
            )
            yield from search.run(table).combine_chunks().to_batches()

    query_df = queries.select(col("id").cast("bigint").alias("query"), "factors")
    return query_df.mapInArrow(search_batches, from_arrow_schema(TOP_K_SCHEMA))


def _choose_grid_shape(
    spark: SparkSession, n_queries: int, n_candidates: int, n_excluded: int
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks.

    Uses as many as memory requires, and splits the larger side further if cores would be idle.
    """
    block_size = TILE_VECTORS.get(spark)
    n_rows, n_columns = (
        max(1, math.ceil(n / block_size)) for n in (n_queries, n_candidates)
    )
    min_tiles = max(n_rows * n_columns, math.ceil(n_excluded / _MAX_TILE_EXCLUSIONS))
    max_useful_tasks = n_queries * n_candidates // _MIN_TILE_PRODUCTS
    parallelism = max(1, min(max_useful_tasks, spark.sparkContext.defaultParallelism))
    n_tiles = math.ceil(min_tiles / parallelism) * parallelism
    if n_queries >= n_candidates:
        return n_tiles // n_columns, n_columns
    return n_rows, n_tiles // n_rows


class _Tile:
    """One task's queries, candidates (sorted by descending norm) and excluded pairs."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, excluded: pa.Table
    ) -> None:
        n_factors = len(queries["factors"][0])
        self.query_ids = queries["query"].to_numpy()
        self.queries = to_matrix(queries["factors"], n_factors)
        self.query_lengths = np.linalg.norm(self.queries, axis=1)

        ids = candidates["candidate"].to_numpy()
        vectors = to_matrix(candidates["factors"], n_factors)
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]

        columns = pc.index_in(excluded["candidate"], pa.array(self.ids))
        excluded_cells = pa.table(
            {"query": excluded["query"], "column": columns}
        ).drop_null()
        self.barred_queries, self.barred_columns = map(
            np.asarray, excluded_cells.sort_by("query").columns
        )

    def slabs(
        self, rows: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of query indices with their scores against the ``depth`` highest-norm candidates."""
        for chunk in np.array_split(
            rows, min(len(rows), 1 + len(rows) * depth // _SCORES_PER_CHUNK)
        ):
            scores = self.queries[chunk] @ self.vectors[:depth].T
            query_idx, exclusion_idx = find_matching_indices(
                self.barred_queries, self.query_ids[chunk]
            )
            columns = self.barred_columns[exclusion_idx]
            scores[query_idx[columns < depth], columns[columns < depth]] = -np.inf
            yield chunk, scores


@dataclass(frozen=True)
class _Search:
    k: int
    decimals: int | None
    reach: float

    def run(self, table: pa.Table) -> pa.Table:
        queries = table.filter(pc.is_null(table["candidate"]))
        candidates = table.filter(pc.is_null(table["query"]))
        if not len(queries) or not len(candidates):
            return TOP_K_SCHEMA.empty_table()
        tile = _Tile(
            queries, candidates, table.select(["query", "candidate"]).drop_null()
        )

        # Candidates that could tie with the k-th score after rounding must not be pruned.
        tolerance = 1e-12 * tile.query_lengths * tile.lengths[0]
        if self.decimals is not None:
            tolerance += 10.0**-self.decimals
        depths = self._depths(tile, tolerance)
        return pa.concat_tables(
            self._leaders(tile, chunk, scores, tolerance[chunk])
            for depth in np.unique(depths)
            for chunk, scores in tile.slabs(np.flatnonzero(depths == depth), depth)
        )

    def _kth(self, scores: np.ndarray) -> np.ndarray:
        if scores.shape[1] < self.k:
            return np.full(len(scores), -np.inf)
        return np.partition(scores, -self.k, axis=1)[:, -self.k]

    def _at_most_kth(self, scores: np.ndarray) -> np.ndarray:
        """Return a close lower bound on :meth:`_kth`: the k-th largest maximum of disjoint column groups."""
        n_groups = _GROUPS_PER_RANK * self.k
        if not 0 < 2 * n_groups <= scores.shape[1]:
            return self._kth(scores)
        truncated = scores[:, : scores.shape[1] // n_groups * n_groups]
        return self._kth(truncated.reshape(len(scores), -1, n_groups).max(axis=1))

    def _depths(self, tile: _Tile, tolerance: np.ndarray) -> np.ndarray:
        """Return how many highest-norm candidates each query must score, in multiples of the probe size."""
        probe_chunks = tile.slabs(np.arange(len(tile.queries)), _PROBE_CANDIDATES)
        threshold = (
            np.concatenate([self._kth(scores) for _, scores in probe_chunks])
            - tolerance
        )
        scale = self.reach * tile.query_lengths
        min_norm = np.divide(
            threshold, scale, out=np.zeros(len(scale)), where=threshold > 0
        )
        n_required = np.searchsorted(-tile.lengths, -min_norm, side="right")
        return np.minimum(
            (n_required // _PROBE_CANDIDATES + 1) * _PROBE_CANDIDATES, len(tile.ids)
        )

    def _leaders(
        self, tile: _Tile, chunk: np.ndarray, scores: np.ndarray, tolerance: np.ndarray
    ) -> pa.Table:
        cutoff = np.maximum(
            self._at_most_kth(scores) - tolerance, np.finfo(np.float64).min
        )
        rows, columns = np.divmod(
            np.flatnonzero(scores >= cutoff[:, None]), scores.shape[1]
        )
        # BLAS may round identical vectors differently, so rescore with einsum to let ties break by id.
        exact_scores = np.einsum(
            "ij,ij->i", tile.queries[chunk[rows]], tile.vectors[columns]
        )
        if self.decimals is not None:
            exact_scores = exact_scores.round(self.decimals)
        order = np.lexsort((tile.ids[columns], -exact_scores, rows))
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        top_idx = order[ranks <= self.k]
        ranks = ranks[ranks <= self.k]
        arrays = [
            tile.query_ids[chunk[rows[top_idx]]],
            ranks,
            tile.ids[columns[top_idx]],
            exact_scores[top_idx] + 0.0,
        ]
        return pa.table(arrays, schema=TOP_K_SCHEMA)
