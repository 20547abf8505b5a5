"""Alternating least squares (ALS) that never shuffles user factors between iterations.

Ratings are shuffled once into blocks partitioned by user. In each iteration, every task receives the
broadcast item factors, solves for its own users, and aggregates their contributions to each item's
normal equations. Only these partial sums are shuffled, so shuffle volume scales with the number of
items and cores, not with the number of users or ratings. A popular item's ratings are spread across
all blocks, which avoids item skew.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quadrille.functions.arrays import solve_definite, to_lists, to_matrix
from quadrille.operators.skew import HotKeys
from quadrille.operators.stacking import union_all
from quadrille.tuning import (
    BLOCK_RATINGS,
    BROADCAST_BYTES,
    MAX_PARTITIONS,
    MIN_PARTITION_ROWS,
)
from quadrille.workspace import write_scratch_table

FACTOR_SCHEMA = "id bigint, factors array<float>"

# Number of equations and ratings processed at a time, sized to fit the CPU cache.
_EQUATIONS_PER_BATCH = 1_500
_RATINGS_PER_CHUNK = 4_096
# Dual-form systems (fewer ratings than factors) are small enough to process this many batches at once.
_SHORT_BATCHES = 6

# Slots of the rated items and their factor vectors.
_ItemArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrialConfig:
    """Hyperparameters for one model. ``start`` is the index of its initial factor table."""

    rank: int
    reg_param: float
    start: int


def fits_in_task_memory(spark: SparkSession, n_items: int, rank: int) -> bool:
    """Return whether the normal equations of all items fit in a single task's memory."""
    return 8 * n_items * _packed_equation_size(rank) <= BROADCAST_BYTES.get(spark)


def run_als(
    ratings: DataFrame,
    starts: Sequence[DataFrame],
    trials: Sequence[TrialConfig],
    *,
    n_ratings: int,
    n_items: int,
    iterations: int,
    implicit: bool,
    hot_users: HotKeys,
) -> list[tuple[DataFrame, DataFrame]]:
    """Train all trials together and return each one's factors, keyed by ``user_id`` and ``item_slot``.

    ``ratings`` must also have a ``user_slot`` that increases with the user id, and each table in
    ``starts`` must hold the initial ``id, factors`` for exactly those slots. Each iteration solves for
    the items and then the users, updating all trials in a single pass.
    """
    spark = ratings.sparkSession
    max_useful_tasks = math.ceil(n_ratings / MIN_PARTITION_ROWS.get(spark))
    n_tasks = min(max_useful_tasks, spark.sparkContext.defaultParallelism)
    n_blocks = n_tasks * math.ceil(n_ratings / n_tasks / BLOCK_RATINGS.get(spark))
    blocks_df = _stored_blocks(
        _compute_equation_terms(ratings, implicit, hot_users), starts, n_blocks
    )
    steps = _AlsSteps(trials, n_items, n_tasks, implicit)

    # Both consumers share this RDD, so the blocks are shuffled only once.
    partitioned_rdd = (
        blocks_df.repartitionById(n_tasks, col("block") % n_tasks)
        .select("ratings", "starts")
        .rdd
    )
    items = steps.solve_items(partitioned_rdd)
    blocks = partitioned_rdd.map(lambda row: row[:1]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for _ in range(iterations - 1):
            items = steps.iterate(blocks, items)
    finally:
        blocks.unpersist()

    def build_factor_tables(
        trial: TrialConfig, item_factors: _ItemArrays
    ) -> tuple[DataFrame, DataFrame]:
        def compute_user_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in (value for batch in batches for value in batch["ratings"]):
                block = _RatingBlock.unpack(packed.as_py())
                yield _to_factor_batch(
                    block.users.ids, steps.solve_users(block, trial, item_factors)
                )

        item_table = pa.table(_to_factor_batch(*item_factors))
        return (
            blocks_df.select("ratings").mapInArrow(compute_user_factors, FACTOR_SCHEMA),
            spark.createDataFrame(item_table, FACTOR_SCHEMA),
        )

    return list(map(build_factor_tables, trials, items))


def _compute_equation_terms(
    ratings: DataFrame, implicit: bool, hot_users: HotKeys
) -> DataFrame:
    """Compute each rating's matrix ``weight``, right-hand-side ``target`` and regularisation count ``n``."""
    rating = col("rating").cast("float").cast("double")
    terms = {"weight": lit(1.0), "target": rating, "n": lit(1)}
    if implicit:
        preference = (rating > 0).cast("int")
        terms = {
            "weight": F.abs(rating),
            "target": preference * (1 + rating),
            "n": preference,
        }
    keys = ["user_slot", "user_id", "item_slot"]
    terms_df = ratings.withColumns(terms).select(*keys, *terms)
    if not hot_users:
        return terms_df
    # Pre-aggregate duplicate ratings so that even the most active user has at most one row per item.
    aggregated_df = terms_df.filter(hot_users.matches).groupBy(*keys).sum(*terms)
    return terms_df.filter(~hot_users.matches).union(aggregated_df)


def _stored_blocks(
    terms: DataFrame, starts: Sequence[DataFrame], n_blocks: int
) -> DataFrame:
    """Write one row per ``block`` with its serialised ``ratings`` and initial user factors (``starts``)."""
    n_starts = len(starts)

    def serialize_block(
        key: tuple, block_terms: pa.Table, factors: pa.Table
    ) -> pa.Table:
        block = _RatingBlock.of(block_terms)
        positions = np.argsort(np.argsort(block.users.ids))
        by_start = [
            factors.filter(pc.field("start") == i).sort_by("id")["factors"]
            for i in range(n_starts)
        ]
        matrices = [
            to_matrix(vectors, len(vectors[0]))[positions].astype(np.float32)
            for vectors in by_start
        ]
        packed = {"ratings": [block.pack()], "starts": [pickle.dumps(matrices)]}
        return pa.table({"block": pa.array(key), **packed})

    def partition_by_block(df: DataFrame, slot_col: str, *keep_cols: str) -> DataFrame:
        keyed_df = df.select((col(slot_col) % n_blocks).alias("block"), *keep_cols)
        return keyed_df.repartitionById(min(n_blocks, MAX_PARTITIONS), "block")

    initial_factors_df = union_all(
        [df.withColumn("start", lit(i)) for i, df in enumerate(starts)]
    )
    return write_scratch_table(
        partition_by_block(
            terms, "user_slot", "user_id", "item_slot", "weight", "target", "n"
        )
        .groupBy("block")
        .cogroup(partition_by_block(initial_factors_df, "id", "*").groupBy("block"))
        .applyInArrow(serialize_block, "block int, ratings binary, starts binary")
    )


@dataclass(frozen=True)
class _GroupedRatings:
    """A block's ratings grouped by user or by item. Groups of similar size share a padded matrix."""

    ids: np.ndarray
    counts: np.ndarray
    batches: list[list[tuple]]

    @classmethod
    def of(
        cls, group_ids: np.ndarray, partners: np.ndarray, terms: pa.Table
    ) -> _GroupedRatings:
        row_order = np.lexsort((terms["target"].to_numpy(), partners, group_ids))
        ids, offsets, sizes = np.unique(
            group_ids[row_order], return_index=True, return_counts=True
        )
        size_order = np.argsort(sizes, kind="stable")
        counts = np.add.reduceat(terms["n"].to_numpy()[row_order], offsets)
        offsets, sizes = offsets[size_order], sizes[size_order]
        # ``partners`` indexes the other side's factors. Position 0 and partner 0 are reserved for padding.
        partners, weights, targets = (
            _downcast_lossless(np.append(0, np.asarray(values)[row_order]))
            for values in (partners + 1, terms["weight"], terms["target"])
        )

        def iter_chunks(batch: np.ndarray) -> Iterator[tuple]:
            size_classes = (8 * np.log2(sizes[batch])).astype(int)
            for size_bucket in np.split(
                batch, np.flatnonzero(np.diff(size_classes)) + 1
            ):
                columns = np.arange(sizes[size_bucket[-1]])
                for chunk in _split_into_chunks(
                    size_bucket, max(1, _RATINGS_PER_CHUNK // len(columns))
                ):
                    indices = (offsets[chunk, None] + columns + 1) * (
                        columns < sizes[chunk, None]
                    )
                    is_unweighted = np.array_equal(weights[indices], indices > 0)
                    yield partners[indices], (
                        None if is_unweighted else weights[indices]
                    ), targets[indices]

        batches = [
            list(iter_chunks(batch))
            for batch in _split_into_chunks(np.arange(len(ids)), _EQUATIONS_PER_BATCH)
        ]
        return cls(ids[size_order], counts[size_order], batches)

    def n_short(self, rank: int) -> int:
        """Count the leading batches in which every group is unweighted and has fewer than ``rank`` ratings."""

        def can_use_dual_form(batch: list[tuple]) -> bool:
            return all(
                partners.shape[1] < rank and weights is None
                for partners, weights, _ in batch
            )

        return len(list(takewhile(can_use_dual_form, self.batches)))

    def short_solutions(
        self, fixed_factors: np.ndarray, reg_param: float, n_batches: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Solve the first ``n_batches`` in dual form, with one unknown per rating instead of per factor.

        With the fixed factors as rows of ``Y``, ``(Y'Y + p I)^-1 Y'r`` equals ``Y'(YY' + p I)^-1 r``.
        """
        padded = np.zeros((fixed_factors.shape[1], len(fixed_factors) + 1))
        offset = 0
        padded[:, 1:] = fixed_factors.T
        for batches in _split_into_chunks(self.batches[:n_batches], _SHORT_BATCHES):
            for width, chunks in groupby(
                chain(*batches), lambda chunk: chunk[0].shape[1]
            ):
                partners, _, targets = zip(*chunks, strict=True)
                vectors = padded.take(np.concatenate(partners).T, axis=1)
                rows = slice(offset, offset + vectors.shape[2])
                systems = np.empty((width + 1, width, vectors.shape[2]))
                for i in range(width):
                    np.einsum(
                        "kn,kjn->jn",
                        vectors[:, i],
                        vectors[:, : i + 1],
                        out=systems[i, : i + 1],
                    )
                systems[width] = np.concatenate(targets).T
                dual_coefs = solve_definite(
                    systems.transpose(2, 0, 1), reg_param * self.counts[rows]
                )
                yield rows, np.einsum("kjn,jn->kn", vectors, dual_coefs.T).T
                offset = rows.stop

    def equations(
        self, fixed_factors: np.ndarray, skip_batches: int = 0
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a slice of :attr:`ids` and its normal equations for each batch after ``skip_batches``.

        Each matrix holds its right-hand side as the last row.
        """
        rank = fixed_factors.shape[1]
        offset = sum(
            len(chunk[0]) for batch in self.batches[:skip_batches] for chunk in batch
        )
        padded = np.zeros((len(fixed_factors) + 1, rank + 1))
        padded[1:, :rank] = fixed_factors
        for batch in self.batches[skip_batches:]:
            systems = np.empty((sum(len(chunk[0]) for chunk in batch), rank + 1, rank))
            n = 0
            for partners, weights, targets in batch:
                vectors = padded.take(partners, axis=0)
                weighted = vectors if weights is None else vectors * weights[..., None]
                weighted[..., rank] = targets
                np.matmul(
                    weighted.mT, vectors[..., :rank], out=systems[n : n + len(partners)]
                )
                n += len(partners)
            yield slice(offset, offset + n), systems
            offset += n


@dataclass(frozen=True)
class _RatingBlock:
    users: _GroupedRatings
    items: _GroupedRatings

    @classmethod
    def of(cls, terms: pa.Table) -> _RatingBlock:
        user_ids = terms["user_id"].to_numpy()
        item_slots = terms["item_slot"].to_numpy()
        users = _GroupedRatings.of(user_ids, item_slots, terms)
        user_indices = np.argsort(users.ids)[
            np.unique(user_ids, return_inverse=True)[1]
        ]
        return cls(users, _GroupedRatings.of(item_slots, user_indices, terms))

    def pack(self) -> bytes:
        """Serialise only the arrays, since executors may not be able to import these classes."""
        return pickle.dumps([vars(self.users), vars(self.items)])

    @classmethod
    def unpack(cls, packed: bytes) -> _RatingBlock:
        return cls(*(_GroupedRatings(**fields) for fields in pickle.loads(packed)))


@dataclass(frozen=True)
class _AlsSteps:
    """The user and item update steps of an ALS iteration. Sums use float64 and factors use float32."""

    trials: Sequence[TrialConfig]
    n_items: int
    n_tasks: int
    implicit: bool

    def iterate(self, blocks: RDD, items: list[_ItemArrays]) -> list[_ItemArrays]:
        broadcast_items = blocks.context.broadcast(items)

        def attach_user_factors(
            row: tuple[bytes],
        ) -> tuple[_RatingBlock, Iterable[np.ndarray]]:
            block = _RatingBlock.unpack(*row)
            models = zip(self.trials, broadcast_items.value, strict=True)
            return block, (self.solve_users(block, *model) for model in models)

        try:
            return self._items_for(blocks.map(attach_user_factors))
        finally:
            broadcast_items.destroy()

    def solve_users(
        self, block: _RatingBlock, trial: TrialConfig, items: _ItemArrays
    ) -> np.ndarray:
        item_factors = np.zeros((self.n_items, trial.rank))
        item_factors[items[0]] = items[1]
        user_factors = np.empty((len(block.users.ids), trial.rank), np.float32)
        gram = self._gram(item_factors)
        n_dual_batches = (
            block.users.n_short(trial.rank)
            if trial.reg_param > 0 and not self.implicit
            else 0
        )
        for rows, solutions in block.users.short_solutions(
            item_factors, trial.reg_param, n_dual_batches
        ):
            user_factors[rows] = solutions
        for rows, systems in block.users.equations(item_factors, n_dual_batches):
            user_factors[rows] = self._solve(
                trial, systems, block.users.counts[rows], gram
            )
        return user_factors

    def solve_items(self, initial_blocks: RDD) -> list[_ItemArrays]:
        """Compute the first iteration's item factors from blocks paired with their initial user factors."""

        def attach_user_factors(
            row: tuple[bytes, bytes],
        ) -> tuple[_RatingBlock, Iterable[np.ndarray]]:
            initial_factors = pickle.loads(row[1])
            return _RatingBlock.unpack(row[0]), [
                initial_factors[trial.start] for trial in self.trials
            ]

        return self._items_for(initial_blocks.map(attach_user_factors))

    def _items_for(self, blocks_with_users: RDD) -> list[_ItemArrays]:
        sums = blocks_with_users.mapPartitions(self._item_sums)
        if self.n_tasks > 1:
            sums = sums.reduceByKey(
                lambda a, b: (a[0] + b[0], a[1] + b[1]), self.n_tasks, sum
            )
        solutions = sums.map(self._solve_stripe).collectAsMap()
        return [
            tuple(
                map(
                    np.concatenate,
                    zip(
                        *(solutions[trial_idx, shard] for shard in range(self.n_tasks))
                    ),
                )
            )
            for trial_idx in range(len(self.trials))
        ]

    def _item_sums(self, blocks_with_users: Iterable[tuple]) -> Iterator[tuple]:
        """Yield partial sums of the item normal equations, keyed by trial and item shard.

        Each item's row holds its lower triangle, regularisation count and number of contributing blocks.
        """
        sums = [
            np.zeros((self.n_items, _packed_equation_size(trial.rank)))
            for trial in self.trials
        ]
        grams = [0.0] * len(sums)
        for block, solutions in blocks_with_users:
            for trial_idx, user_factors in enumerate(solutions):
                grams[trial_idx] += self._gram(user_factors)
                lower_indices = np.flatnonzero(
                    _lower_triangle_mask(user_factors.shape[1])
                )
                for rows, systems in block.items.equations(user_factors):
                    triangles = systems.reshape(len(systems), -1).take(
                        lower_indices, axis=1
                    )
                    columns = triangles, block.items.counts[rows], np.ones(len(systems))
                    sums[trial_idx][block.items.ids[rows]] += np.column_stack(columns)
        for trial_idx, shard in np.ndindex(len(sums), self.n_tasks):
            yield (trial_idx, shard), (
                sums[trial_idx][shard :: self.n_tasks],
                grams[trial_idx],
            )

    def _solve_stripe(self, entry: tuple) -> tuple:
        (trial_idx, shard), (sums, gram) = entry
        trial = self.trials[trial_idx]
        rated_indices = np.flatnonzero(sums[:, -1])
        systems = np.zeros((len(rated_indices), trial.rank + 1, trial.rank))
        systems[:, _lower_triangle_mask(trial.rank)] = sums[rated_indices, :-2]
        factors = self._solve(trial, systems, sums[rated_indices, -2], gram).astype(
            np.float32
        )
        return (trial_idx, shard), (shard + self.n_tasks * rated_indices, factors)

    def _gram(self, factors: np.ndarray) -> np.ndarray | float:
        """Return the Gram matrix that covers all pairs, rated or not, or 0 for explicit feedback."""
        return np.matmul(factors.T, factors, dtype=np.float64) if self.implicit else 0.0

    def _solve(
        self,
        trial: TrialConfig,
        systems: np.ndarray,
        counts: np.ndarray,
        gram: np.ndarray | float,
    ) -> np.ndarray:
        if self.implicit:
            systems[:, :-1] += gram
        return solve_definite(systems, trial.reg_param * counts)


def _lower_triangle_mask(rank: int) -> np.ndarray:
    return np.tri(rank + 1, rank, dtype=bool)


def _packed_equation_size(rank: int) -> int:
    return rank * (rank + 3) // 2 + 2


def _split_into_chunks(values: np.ndarray | list, size: int) -> list:
    return [values[offset : offset + size] for offset in range(0, len(values), size)]


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to a smaller dtype if it represents every value exactly."""
    if values.dtype.kind == "i":
        return values.astype(np.min_scalar_type(values.max()))
    with np.errstate(over="ignore", invalid="ignore"):
        candidates = (
            values.astype(dtype) for dtype in (np.int8, np.float16, np.float32)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _to_factor_batch(ids: np.ndarray, factors: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": ids.astype(np.int64), "factors": to_lists(factors)})
