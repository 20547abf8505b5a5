from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from quadrille.functions.arrays import solve_definite
from quadrille.operators.recommend import als, user_blocks
from quadrille.operators.recommend.als import AlsSettings, AlsTrainer
from quadrille.operators.skew import HotKeys
from quadrille.tuning import BLOCK_RATINGS, HOT_KEY_ROWS, MIN_PARTITION_ROWS, settings
from tests.support import assert_same_rows, measure_shuffle_bytes

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=4)


def test_multi_block_trials_match_mllib_with_duplicates_and_hot_user(spark):
    rng = np.random.default_rng(0)
    columns = (
        rng.integers(-30, 60, 900).clip(0),
        rng.integers(0, 25, 900),
        rng.integers(-1, 6, 900),
    )
    rows = [
        (int(user), int(item), int(rating) / 1.1)
        for user, item, rating in zip(*columns, strict=True)
    ]
    ratings_df = spark.createDataFrame(rows, "user bigint, item bigint, rating double")
    train_filter = (col("user_id") != 7) & (col("item_id") != 3)
    grid = [
        FAST_ALS_SETTINGS,
        replace(FAST_ALS_SETTINGS, rank=2, reg_param=1.0, seed=5),
        replace(FAST_ALS_SETTINGS, implicit=True),
    ]
    with settings(
        spark,
        {BLOCK_RATINGS.key: 100, HOT_KEY_ROWS.key: 100, MIN_PARTITION_ROWS.key: 300},
    ):
        trainer = AlsTrainer(ratings_df.toDF("user_id", "item_id", "rating"))
        models = trainer.fit_many([(trial, train_filter) for trial in grid])
        train_df = ratings_df.filter("user != 7 AND item != 3")
        n_blocks = als.get_num_blocks(spark, train_df.count(), len(grid))
    for trial, model in zip(grid, models, strict=True):
        mllib_als = ALS(
            rank=trial.rank, maxIter=4, regParam=trial.reg_param, seed=trial.seed
        )
        mllib_model = (
            mllib_als.setImplicitPrefs(trial.implicit)
            .setNumBlocks(n_blocks)
            .fit(train_df)
        )
        assert_same_rows(model.users, mllib_model.userFactors, absolute=1e-5)
        assert_same_rows(model.items, mllib_model.itemFactors, absolute=1e-5)


def test_additional_iterations_do_not_shuffle_user_factors(spark):
    n_users = 10_000
    ratings_df = spark.range(3 * n_users, numPartitions=2).selectExpr(
        "id DIV 3 AS user_id",
        "pmod(hash(id), 20) AS item_id",
        "double(pmod(hash(-id), 5)) AS rating",
    )
    trainer = AlsTrainer(ratings_df)
    shuffle_bytes = []
    for iterations in (2, 6):
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark, trainer.fit, replace(FAST_ALS_SETTINGS, iterations=iterations)
            )
        )
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < 4 * n_users


def test_batched_solver_matches_numpy_solve():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(9, 2, 4))
    rhs = rng.normal(size=(9, 1, 4))
    penalties = rng.random(9)
    expected = np.linalg.solve(
        factors.mT @ factors + penalties[:, None, None] * np.eye(4), rhs.mT
    )
    actual = solve_definite(np.hstack([factors.mT @ factors, rhs]), penalties)
    assert actual == pytest.approx(expected[..., 0])
    with pytest.raises(np.linalg.LinAlgError, match="regularisation"):
        solve_definite(np.zeros((1, 5, 4)), np.zeros(1))


def make_block(users, items, ratings):
    terms = {
        "user_id": users,
        "item_slot": items,
        "weight": np.ones(len(ratings)),
        "target": ratings,
    }
    return user_blocks._RatingBlock.of(
        pa.table({**terms, "n": np.ones(len(ratings), int)})
    )


def test_reduced_systems_for_users_with_few_ratings_match_full_solution(monkeypatch):
    rng = np.random.default_rng(2)
    rank = 10
    shapes = []
    users = np.repeat(np.arange(4_000), np.resize([1, 1, 2, 2, 3, 5, 9, 30], 4_000))
    items = rng.integers(0, 20, len(users))
    ratings = rng.integers(1, 6, len(users)) / 1.1
    item_factors = rng.normal(size=(20, rank))
    trial = user_blocks.TrialConfig(rank, 0.1, 0)

    def solve_and_record_shape(systems, penalties):
        shapes.append(systems.shape)
        return solve_definite(systems, penalties)

    monkeypatch.setattr(user_blocks, "solve_definite", solve_and_record_shape)
    block = make_block(users, items, ratings)
    steps = user_blocks._AlsSteps([trial], 20, 1, implicit=False)
    user_factors = steps.solve_users(block, trial, (np.arange(20), item_factors))
    assert sum(n for n, _, dim in shapes if dim < rank) == 3_000
    for user, vector in zip(block.users.ids, user_factors, strict=True):
        rated_factors = item_factors[items[users == user]]
        matrix = rated_factors.T @ rated_factors + 0.1 * len(rated_factors) * np.eye(
            rank
        )
        expected = np.linalg.solve(matrix, rated_factors.T @ ratings[users == user])
        assert vector == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    ("unit", "n_bytes"), [(1.0, 1), (0.5, 2), (70_001.0, 4), (0.1, 8)]
)
def test_blocks_store_ratings_in_smallest_lossless_dtype(unit, n_bytes):
    ratings = unit * np.arange(-2, 6)
    block = make_block(np.arange(8), np.arange(8), ratings)
    for side in (block.users, block.items):
        [[(_, _, targets)]] = side.batches
        assert (
            targets.ravel().tolist() == ratings.tolist() and targets.itemsize == n_bytes
        )


def test_packed_blocks_are_shuffled_only_once(spark, monkeypatch):
    ratings_df = spark.range(40_000, numPartitions=2).selectExpr(
        "int(id % 200) AS user_slot",
        "id % 200 AS user_id",
        "pmod(hash(id), 20) AS item_slot",
        "hash(-id) / 1e9 AS rating",
    )
    initial_factors = [
        spark.range(200).selectExpr(
            "int(id) AS id", "array(1F, float(id / 200)) AS factors"
        )
    ]
    no_hot_users = HotKeys(["user_id"])
    store_blocks = user_blocks._stored_blocks
    blocks_df = store_blocks(
        user_blocks._compute_equation_terms(ratings_df, False, no_hot_users),
        initial_factors,
        2,
    )
    monkeypatch.setattr(
        user_blocks,
        "_stored_blocks",
        lambda terms, dfs, n_blocks: (
            blocks_df if dfs is initial_factors else store_blocks(terms, dfs, n_blocks)
        ),
    )
    options = {"n_ratings": 40_000, "n_items": 20, "iterations": 2, "implicit": False}

    def train():
        trials = [user_blocks.TrialConfig(2, 0.1, 0)]
        user_blocks.run_als(
            ratings_df, initial_factors, trials, hot_users=no_hot_users, **options
        )

    n_bytes = blocks_df.agg(F.sum(length("ratings"))).first()[0]
    assert 0 < measure_shuffle_bytes(spark, train) < 1.2 * n_bytes
