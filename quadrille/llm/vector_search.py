"""Exact top-k search by inner product, pruned by vector norms and partial sums.

Candidates are range-partitioned into bands by descending norm. Every query searches the highest-norm
band first, and its k-th best score there determines which other bands can be pruned, since an inner
product never exceeds the product of the norms. Within a tile, vectors are projected onto the corpus's
singular vectors so that the leading components account for most of each product. Cauchy-Schwarz
bounds the remainder, and exact integer products are computed only for pairs whose upper bound reaches
the k-th best score (Li et al., "FEXIPRO: fast and exact inner product retrieval in recommender
systems", 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    log1p,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from quadrille.llm.corpus import stored
from quadrille.llm.splitters import Splitters, to_big_endian
from quadrille.operators.ordering import top_k_per_group
from quadrille.tuning import MAX_PARTITIONS, TILE_VECTORS

# Fraction of the corpus's energy (sum of squared singular values) covered by the leading components.
LEADING_ENERGY_RATIO = 0.8

_TILE_COMPONENTS = 1 << 21
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
# Bounds are padded by this fraction of the product of the norms, far more than any rounding error.
_BOUND_TOLERANCE = 1e-9
_QUERY_KEYS = ["query_id", "query_hash"]
_MATCH_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, *, exclude_self: bool = True
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Ties
    are broken by the smaller id, and ``exclude_self`` skips candidates with the query's id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Scores are clamped to the 64-bit integer range. Queries are deduplicated, but
    duplicate candidates can appear more than once. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    candidates = stored(_add_norm(candidates))
    queries = stored(
        _add_norm(queries)
        .withColumnRenamed("vec_id", "query_id")
        .withColumn("query_hash", xxhash64("vector"))
        .distinct()
    )
    n_candidates, width = candidates.agg(F.count("*"), F.max(size("vector"))).first()
    width = max(width or 0, 1)
    tile_size = max(1, min(TILE_VECTORS.get(spark), _TILE_COMPONENTS // width))
    n_blocks = max(1, math.ceil(queries.count() / tile_size))
    n_tiles = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_candidates / tile_size)
    )
    n_bands = min(n_tiles, MAX_PARTITIONS)
    n_parts = math.ceil(n_tiles / n_bands)
    bands = Splitters.sample(
        candidates, _add_norm_sort_key, width=16, n_rows=n_candidates, n_buckets=n_bands
    )
    basis = _compute_leading_basis(candidates, width)

    def explode_range(name: str, count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1))).alias(name)

    banded_df = _add_norm_sort_key(candidates).select(
        "vec_id",
        "vector",
        bands.bucket(col("sort_key")).alias("band"),
        pmod(F.hash("sort_key"), lit(n_parts)).alias("part"),
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, basis, k, exclude_self)

    def search(query_df: DataFrame, candidate_df: DataFrame, n_tasks: int) -> DataFrame:
        tile_keys, n_tasks = ["band", "part", "block"], min(n_tasks, MAX_PARTITIONS)
        block = pmod(F.hash(*_QUERY_KEYS), lit(n_blocks)).alias("block")
        left = query_df.select(
            *_QUERY_KEYS,
            "vector",
            "to_beat",
            "band",
            block,
            explode_range("part", n_parts),
        )
        right = candidate_df.select("*", explode_range("block", n_blocks))
        grouped = [
            df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
            for df in (left, right)
        ]
        return grouped[0].cogroup(grouped[1]).applyInArrow(search_tile, _MATCH_SCHEMA)

    seed_queries = queries.withColumns({"to_beat": lit(-math.inf), "band": lit(0)})
    seed_matches = stored(
        _top_k_matches(
            search(seed_queries, banded_df.filter("band = 0"), n_blocks * n_parts), k
        )
    )
    remaining_matches = search(
        _replicate_to_remaining_bands(queries, seed_matches, bands, k),
        banded_df.filter("band > 0"),
        n_blocks * n_tiles,
    )
    ranked_df = _top_k_matches(
        seed_matches.drop("place").unionByName(remaining_matches), k
    )
    return ranked_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _add_norm(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    is_complete = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(is_complete).withColumn("length", sqrt(squared_norm))


def _build_norm_sort_key(length: Column, salt: Column) -> Column:
    """Build a key that sorts by descending norm. The salt lets equal norms span several bands."""
    return concat(
        to_big_endian((1 << 40) - floor(log1p(length) * (1 << 24))), to_big_endian(salt)
    )


def _add_norm_sort_key(candidates: DataFrame) -> DataFrame:
    salt = xxhash64("vec_id", "_metadata.file_name", "_metadata.row_index")
    return candidates.withColumn("sort_key", _build_norm_sort_key(col("length"), salt))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, _QUERY_KEYS, [desc("score"), "vec_id"], k)


def _replicate_to_remaining_bands(
    queries: DataFrame, seed_matches: DataFrame, bands: Splitters, k: int
) -> DataFrame:
    """Replicate each query to every later band with norms large enough to reach its k-th best score."""
    kth_scores = seed_matches.filter(col("place") == k).select(*_QUERY_KEYS, "score")
    to_beat = coalesce(col("score").cast("double"), lit(-math.inf))
    min_norm = when(
        to_beat > 0, to_beat / col("length") * (1 - _BOUND_TOLERANCE)
    ).otherwise(0.0)
    last_band = bands.bucket(_build_norm_sort_key(min_norm, lit(-1).cast("bigint")))
    return (
        queries.join(kth_scores, _QUERY_KEYS, "left")
        .withColumns({"to_beat": to_beat, "band": explode(sequence(lit(0), last_band))})
        .filter("band > 0")
    )


def _compute_leading_basis(candidates: DataFrame, width: int) -> np.ndarray:
    """Compute the candidates' leading right singular vectors from their Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = _to_vector_matrix(batch["vector"], width).astype(np.float64)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    basis, energy, _ = np.linalg.svd(gram.reshape(width, width), hermitian=True)
    return basis[
        :, : np.searchsorted(np.cumsum(energy), LEADING_ENERGY_RATIO * energy.sum()) + 1
    ]


def _to_vector_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    # Truncating is safe: query components beyond the widest candidate would be multiplied by zero.
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    is_present = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_present] = pc.list_flatten(vectors).to_numpy()
    return matrix


class _TileVectors:
    """The query or candidate vectors of a tile, sorted by descending norm.

    The inner product of two ``bounding`` rows is an upper bound on the exact inner product.
    """

    def __init__(self, rows: pa.Table, id_column: str, basis: np.ndarray) -> None:
        matrix = _to_vector_matrix(rows["vector"], len(basis))
        norms = np.linalg.norm(matrix.astype(np.float64), axis=1)
        order = np.argsort(-norms, kind="stable")
        self.rows = rows.drop_columns("vector").take(order)
        self.ids = self.rows[id_column].to_numpy()
        self.exact = matrix[order]
        self.lengths = norms[order]
        projected = self.exact @ basis
        residual_norms = np.linalg.norm(self.exact - projected @ basis.T, axis=1)
        self.bounding = np.column_stack(
            [projected, residual_norms, math.sqrt(_BOUND_TOLERANCE) * self.lengths]
        )


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    basis: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    queries = _TileVectors(query_table, "query_id", basis)
    candidates = _TileVectors(candidate_table, "vec_id", basis)
    to_beat = queries.rows["to_beat"].to_numpy().copy()
    query_batches = np.array_split(
        np.arange(len(to_beat)), len(to_beat) // _QUERY_BATCH_SIZE + 1
    )
    matches = [
        _scan(queries, batch, to_beat, candidates, k, exclude_self)
        for batch in query_batches
    ]
    rows, ids, scores = np.concatenate(matches, axis=1)
    return pa.table(
        {name: queries.rows[name].take(rows) for name in _QUERY_KEYS}
        | {"vec_id": ids, "score": scores}
    )


def _scan(
    queries: _TileVectors,
    active_rows: np.ndarray,
    to_beat: np.ndarray,
    candidates: _TileVectors,
    k: int,
    exclude_self: bool,
) -> np.ndarray:
    """Scan the candidates in growing batches and return the top matches as query row, id and score."""
    top_k, start = np.empty((3, 0), np.int64), 0
    while start < len(candidates.ids):
        norm_bounds = (
            queries.lengths[active_rows]
            * candidates.lengths[start]
            * (1 + _BOUND_TOLERANCE)
        )
        if not len(active_rows := active_rows[norm_bounds >= to_beat[active_rows]]):
            break
        end = start + min(start + 2 * k, _CANDIDATE_BATCH_SIZE)
        upper_bounds = queries.bounding[active_rows] @ candidates.bounding[start:end].T
        rows, columns = np.nonzero(upper_bounds >= to_beat[active_rows, None])
        rows = active_rows[rows]
        columns = columns + start
        start = end
        if exclude_self:
            ids_differ = queries.ids[rows] != candidates.ids[columns]
            rows = rows[ids_differ]
            columns = columns[ids_differ]
        scores = _exact_products(queries, rows, candidates, columns)

        top_k = np.concatenate([top_k, [rows, candidates.ids[columns], scores]], axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        kth_matches = top_k[:, (ranks == k) & (top_k[2] > np.iinfo(np.int64).min)]
        to_beat[kth_matches[0]] = np.maximum(to_beat[kth_matches[0]], kth_matches[2])
        top_k = top_k[:, ranks <= k]
    return top_k[:, top_k[2] >= to_beat[top_k[0]]]


def _exact_products(
    queries: _TileVectors,
    rows: np.ndarray,
    candidates: _TileVectors,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    limits = np.iinfo(np.int64)
    batch_size = max(1, _TILE_COMPONENTS // queries.exact.shape[1])
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.exact[rows[pairs]], candidates.exact[columns[pairs]]
        )
    for pair in np.flatnonzero(
        queries.lengths[rows] * candidates.lengths[columns] > 2.0**62
    ):
        unclamped_score = (
            queries.exact[rows[pair]].astype(object) @ candidates.exact[columns[pair]]
        )
        scores[pair] = min(max(unclamped_score, limits.min), limits.max)
    return scores
