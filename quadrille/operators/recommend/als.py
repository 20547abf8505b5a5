"""Train factor models with alternating least squares (ALS), using MLlib's seeded initialisation.

MLlib needs 32-bit ids, so :class:`AlsTrainer` maps users and items to dense indices in id order.
MLlib also shuffles every user's factors in every iteration, so its solver is only used when the item
factors are too large to send to each user block (:mod:`.user_blocks`). Both give the same model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from quadrille.operators.ordering import with_row_number
from quadrille.operators.recommend import user_blocks
from quadrille.operators.recommend.factors import FactorModel, predict_each
from quadrille.operators.recommend.ratings import RATING_COLUMNS, SEED, usable
from quadrille.operators.recommend.user_blocks import FACTOR_SCHEMA, TrialConfig
from quadrille.operators.skew import HotKeys, LookupTable, join_lookups, find_hot_keys
from quadrille.sources.tables import create_report_table
from quadrille.tuning import HOT_KEY_ROWS, get_num_partitions
from quadrille.workspace import (
    checkpoint_with_metrics,
    materialize,
    run_concurrently,
    write_scratch_table,
)

# Capped because every MLlib task keeps a buffer for each (user block, item block) pair.
MAX_BLOCKS = 500
_BLOCKS_PER_CORE = 4
_MAX_INDEX_SIZE = 2**31 - 1


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``reg_param`` is scaled by each user's or item's number of ratings."""

    rank: int = 10
    reg_param: float = 0.1
    iterations: int = 100
    implicit: bool = False
    seed: int = SEED


DEFAULT_SETTINGS = AlsSettings()


def train(ratings: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS) -> FactorModel:
    """Fit one model; rows without a user, an item or a finite rating are ignored."""
    return AlsTrainer(ratings.select(*RATING_COLUMNS)).fit(settings)


def get_num_blocks(spark: SparkSession, n_ratings: int, n_concurrent: int = 1) -> int:
    """Return the number of MLlib user and item blocks for one of ``n_concurrent`` concurrent fits."""
    n_partitions = get_num_partitions(spark, n_ratings, share=1 / n_concurrent)
    return min(
        n_partitions,
        _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism,
        MAX_BLOCKS,
    )


class AlsTrainer:
    """Fits ALS models on subsets of a table's valid ratings, which are encoded and counted only once."""

    def __init__(self, ratings: DataFrame) -> None:
        self.spark = ratings.sparkSession
        valid_df = materialize(usable(ratings))
        indexers = run_concurrently(
            self.spark, lambda side: _IdIndexer(valid_df, side), ["user", "item"]
        )
        self._users, self._items = indexers
        self._hot = {indexer.key: indexer.hot for indexer in indexers}
        lookups = {indexer.key: indexer.index for indexer in indexers}
        self._encoded = write_scratch_table(
            join_lookups(valid_df, lookups, hot=self._hot)
        )
        self.ratings = self._encoded.select(*ratings.columns)

    def fit(
        self, settings: AlsSettings = DEFAULT_SETTINGS, where: Column | None = None
    ) -> FactorModel:
        """Train on the ratings that satisfy ``where``; only their users and items get factors."""
        return self.fit_many([(settings, where)])[0]

    def fit_many(
        self, trials: Sequence[tuple[AlsSettings, Column | None]]
    ) -> list[FactorModel]:
        """Fit one model per ``(settings, where)`` trial, running the trials concurrently.

        Trials with the same condition object (by identity) also share their passes over the ratings.
        """
        conditions = [lit(True) if where is None else where for _, where in trials]
        row_counts = self._encoded.agg(*map(count_if, conditions)).first()
        trial_groups: dict[tuple, list[int]] = {}
        for index, (settings, where) in enumerate(trials):
            trial_groups.setdefault(
                (id(where), settings.iterations, settings.implicit), []
            ).append(index)

        def fit_group(indices: list[int]) -> list[FactorModel]:
            grid = [trials[index][0] for index in indices]
            n_ratings = row_counts[indices[0]]
            if not n_ratings:
                empty_factors = create_report_table(self.spark, [], FACTOR_SCHEMA)
                return [
                    FactorModel(empty_factors, empty_factors, settings.rank)
                    for settings in grid
                ]
            train_df = self._encoded.filter(conditions[indices[0]])
            n_blocks = get_num_blocks(self.spark, n_ratings, len(trials))
            max_rank = max(settings.rank for settings in grid)
            if grid[0].iterations > 0 and user_blocks.fits_in_task_memory(
                self.spark, self._items.count, max_rank
            ):
                return self._fit_in_user_blocks(train_df, n_ratings, grid, n_blocks)
            return run_concurrently(
                self.spark,
                lambda settings: self._fit(train_df, settings, n_blocks),
                grid,
            )

        group_models = run_concurrently(
            self.spark, fit_group, list(trial_groups.values())
        )
        models = dict(
            zip(chain(*trial_groups.values()), chain(*group_models), strict=True)
        )
        return [models[index] for index in range(len(trials))]

    def predict(self, model: FactorModel, where: Column | None = None) -> DataFrame:
        """Run :meth:`FactorModel.predict` on the matching :attr:`ratings`, reusing their hot keys."""
        return model.predict(
            self.ratings if where is None else self.ratings.filter(where), self._hot
        )

    def predict_each(self, models: Sequence[FactorModel]) -> DataFrame:
        """Run :func:`predict_each` on all :attr:`ratings`, with models trained on the same subset."""
        return predict_each(models, self.ratings, self._hot)

    def _fit(
        self, train_df: DataFrame, settings: AlsSettings, n_blocks: int
    ) -> FactorModel:
        als_model = _build_estimator(settings, n_blocks).fit(train_df)
        user_factors = write_scratch_table(self._users.decode(als_model.userFactors))
        item_factors = write_scratch_table(self._items.decode(als_model.itemFactors))
        return FactorModel(user_factors, item_factors, settings.rank)

    def _fit_in_user_blocks(
        self,
        train_df: DataFrame,
        n_ratings: int,
        grid: Sequence[AlsSettings],
        n_blocks: int,
    ) -> list[FactorModel]:
        if not all(settings.reg_param >= 0 for settings in grid):
            raise ValueError("the regularisation cannot be negative")
        init_params = list(
            dict.fromkeys((settings.rank, settings.seed) for settings in grid)
        )
        factor_pairs = user_blocks.run_als(
            train_df,
            _init_user_factors(train_df, init_params, n_blocks),
            [
                TrialConfig(
                    trial.rank,
                    trial.reg_param,
                    init_params.index((trial.rank, trial.seed)),
                )
                for trial in grid
            ],
            n_ratings=n_ratings,
            n_items=self._items.count,
            iterations=grid[0].iterations,
            implicit=grid[0].implicit,
            hot_users=self._users.hot,
        )
        return [
            FactorModel(
                write_scratch_table(users),
                write_scratch_table(self._items.decode(items)),
                settings.rank,
            )
            for settings, (users, items) in zip(grid, factor_pairs, strict=True)
        ]


def _build_estimator(settings: AlsSettings, n_blocks: int) -> ALS:
    return ALS(
        rank=settings.rank,
        regParam=settings.reg_param,
        maxIter=settings.iterations,
        implicitPrefs=settings.implicit,
        seed=settings.seed,
        userCol="user_slot",
        itemCol="item_slot",
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    )


def _init_user_factors(
    train_df: DataFrame, init_params: Sequence[tuple[int, int]], n_blocks: int
) -> list[DataFrame]:
    """Return MLlib's initial user factors for each ``(rank, seed)`` pair.

    They depend on the set of users, not their ratings, so one placeholder rating per user is enough.
    """
    users = train_df.select("user_slot").distinct()
    users = write_scratch_table(
        users.selectExpr("*", f"user_slot % {n_blocks} AS item_slot", "1F AS rating")
    )
    estimators = (
        _build_estimator(AlsSettings(rank, iterations=0, seed=seed), n_blocks)
        for rank, seed in init_params
    )
    models = (
        estimator.setFinalStorageLevel("NONE").fit(users) for estimator in estimators
    )
    return [model.userFactors.toDF("id", "factors") for model in models]


class _IdIndexer:
    """Maps user or item ids to consecutive 0-based 32-bit indices, in id order."""

    def __init__(self, ratings: DataFrame, side: str) -> None:
        self.key = f"{side}_id"
        self._slot = f"{side}_slot"
        id_counts, metrics = checkpoint_with_metrics(
            ratings.groupBy(self.key).count(), n_ids=count("*"), heaviest=F.max("count")
        )
        if metrics["n_ids"] > _MAX_INDEX_SIZE:
            raise ValueError(
                f"{metrics['n_ids']} {side}s are more than MLlib's ALS can number"
            )
        self.count, self.hot = metrics["n_ids"], HotKeys([self.key])
        if (metrics["heaviest"] or 0) > HOT_KEY_ROWS.get(ratings.sparkSession):
            self.hot = find_hot_keys(id_counts, [self.key], "count")
        numbered = with_row_number(id_counts.select(self.key), [], [self.key], "number")
        self.index = LookupTable.of(
            numbered.selectExpr(self.key, f"int(number - 1) AS {self._slot}")
        )

    def decode(self, factors: DataFrame) -> DataFrame:
        """Map the indices in ``factors`` back to the original ids."""
        joined = factors.toDF(self._slot, "factors").join(self.index.rows, self._slot)
        return joined.select(col(self.key).cast("bigint").alias("id"), "factors")
