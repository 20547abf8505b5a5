import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import lit, reverse

from quadrille.jobs.recommender import recommend_from_files
from quadrille.jobs.serving import UserFactors, evaluate, publish_recommendations
from quadrille.operators.recommend import als, ratings
from quadrille.operators.recommend.als import AlsSettings, train
from quadrille.operators.recommend.baselines import recommend_popular_items
from quadrille.operators.recommend.evaluation import (
    with_constant_baseline,
    compute_rating_errors,
)
from quadrille.operators.recommend.factors import FactorModel, predict_each
from quadrille.operators.recommend.selection import tune
from quadrille.plans.inputs import read_usable_ratings
from quadrille.sources.tables import read_table
from quadrille.tuning import BROADCAST_BYTES, settings
from tests import brute_force
from tests.support import (
    as_dict,
    assert_same_rows,
    checkpointed_plans,
    get_data_dir,
    make_timestamp,
    get_physical_plan,
    measure_shuffle_bytes,
    write_text_file,
)

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=8)


def create_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


@pytest.fixture
def model(spark):
    users = [(1, [1.0, 0.0]), (2, [0.0, 2.0])]
    items = [(10, [3.0, 1.0]), (11, [2.0, 2.0]), (12, [9.0, 9.0])]
    factor_dfs = (
        spark.createDataFrame(rows, "id long, factors array<double>")
        for rows in (users, items)
    )
    return FactorModel(*factor_dfs, rank=2)


def test_error_metrics_match_hand_computed_values(spark):
    rows = [(4.0, 3.0), (2.0, 4.0), (5.0, None)]
    errors_df = compute_rating_errors(
        spark.createDataFrame(rows, "rating double, prediction double")
    )
    rmse = math.sqrt(5 / 2)
    baseline_rmse = math.sqrt(6 / 3)
    expected = (
        3,
        2,
        rmse,
        math.sqrt(5 / 3),
        baseline_rmse,
        100 * (baseline_rmse - rmse) / baseline_rmse,
    )
    assert_same_rows(with_constant_baseline(errors_df, lit(3.0)), [expected])


def test_split_respects_fractions_and_seed(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "id % 97 AS user_id", "id AS item_id", "1D AS rating"
    )
    split_sizes = as_dict(ratings.split(ratings_df).groupBy("set_name").count())
    assert split_sizes == pytest.approx(
        {"train": 12_000, "validation": 4_000, "test": 4_000}, rel=0.05
    )
    assert (
        not ratings.split(ratings_df, seed=1)
        .exceptAll(ratings.split(ratings_df, seed=2))
        .isEmpty()
    )
    train_only_df = ratings.split(ratings_df, shares={"train": 1.0, "test": 0.0})
    assert as_dict(train_only_df.groupBy("set_name").count()) == {"train": 20_000}


def test_saved_model_predicts_known_pairs_and_returns_null_for_cold_start(
    spark, model, tmp_path, any_limits
):
    rows = [(1, 10, 4.0), (1, 10, 4.0), (2, 11, 4.0), (3, 10, 2.0), (1, 99, 2.0)]
    saved_model = model.save(str(tmp_path / "model"))
    expected = [
        (*row, p) for row, p in zip(rows, [3.0, 3.0, 4.0, None, None], strict=True)
    ]
    assert_same_rows(saved_model.predict(create_ratings_df(spark, rows)), expected)
    errors_df = evaluate(
        saved_model, create_ratings_df(spark, rows).withColumn("set_name", lit("test"))
    )
    assert_same_rows(
        errors_df, [("test", 5, 3, math.sqrt(2 / 3), math.sqrt(2 / 5), None, None)]
    )


def test_predict_each_matches_individual_model_predictions(spark, model, any_limits):
    ratings_df = create_ratings_df(
        spark, [(1, 10, 4.0)] * 20 + [(2, 11, 4.0), (None, 10, 2.0), (1, 99, 2.0)]
    )
    reversed_model = FactorModel(
        model.users.withColumn("factors", reverse("factors")), model.items, rank=2
    )
    expected = [
        (*row[:3], index, row.prediction)
        for index, factor_model in enumerate([model, reversed_model])
        for row in factor_model.predict(ratings_df).collect()
    ]
    assert_same_rows(predict_each([model, reversed_model], ratings_df), expected)


def test_published_recommendations_flag_or_exclude_rated_items(spark, model, tmp_path):
    ratings_df = create_ratings_df(spark, [(1, 10, 5.0), (1, 10, 4.0)])
    movies_df = spark.createDataFrame(
        [(10, "Ten"), (11, None)], "item_id bigint, title string"
    )
    flagged_df = publish_recommendations(
        model, ratings_df, movies_df, str(tmp_path), k=1, exclude_seen=False
    )
    assert_same_rows(
        flagged_df, [(1, 1, 10, "Ten", 3.0, True), (2, 1, 11, None, 4.0, False)]
    )
    unseen_df = publish_recommendations(
        model, ratings_df, movies_df, str(tmp_path), k=1
    )
    assert_same_rows(unseen_df, [(1, 1, 11, None, 2.0), (2, 1, 11, None, 4.0)])


def test_refresh_upserts_only_active_users(spark, model, tmp_path):
    rows = [
        (1, 10, 5.0, -9),
        (2, 10, 1.0, -9),
        (2, 11, 4.0, 0),
        (3, 11, 2.0, 1),
        (3, 99, 5.0, 1),
    ]
    ratings_df = spark.createDataFrame(
        [(*row[:3], make_timestamp(days=row[3])) for row in rows],
        "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    )
    user_factors = UserFactors(spark, str(tmp_path))
    user_factors.reset(model)
    refreshed_df = user_factors.refresh(model, ratings_df, since=lit(make_timestamp()))
    assert as_dict(refreshed_df.select("id", "n_ratings")) == {2: 2, 3: 1}
    expected = {
        1: [1.0, 0.0],
        2: brute_force.solve_ridge(
            np.array([[3, 1], [2, 2]]), np.array([1, 4])
        ).tolist(),
        3: brute_force.solve_ridge(np.array([[2, 2]]), np.array([2])).tolist(),
    }
    assert_same_rows(user_factors.read(), expected.items())


def test_training_is_deterministic_and_preserves_64_bit_ids(
    spark, odd_folder, any_limits
):
    raw_df = read_table(spark, odd_folder, "ratings")
    clean_df = read_usable_ratings(spark, odd_folder)
    raw_model, clean_model = (
        train(df, FAST_ALS_SETTINGS) for df in (raw_df, clean_df.repartition(5))
    )
    assert set(as_dict(raw_model.users)) == set(
        brute_force.usable_ratings(odd_folder).user_id
    )
    assert {2, 2 + 2**32, -4} <= set(as_dict(raw_model.items))
    assert_same_rows(raw_model.users, clean_model.users, absolute=1e-4)


def test_training_on_skewed_ratings_matches_mllib(spark, any_limits):
    rng = np.random.default_rng(0)
    # Item 0 has a third of the ratings. An order-preserving mapping to 64-bit IDs must not change the factors.
    pairs = [
        (user, item)
        for user in range(120)
        for item in (0, 1 + user % 20, int(rng.integers(1, 21)))
    ]
    rows = [(user, item, float(rng.integers(1, 6))) for user, item in pairs]
    trained_model = train(
        create_ratings_df(
            spark, [(user << 33, item - 7, rating) for user, item, rating in rows]
        ),
        FAST_ALS_SETTINGS,
    )

    num_blocks = als.get_num_blocks(spark, len(rows))
    mllib_als = ALS(
        rank=3,
        maxIter=8,
        regParam=0.1,
        seed=FAST_ALS_SETTINGS.seed,
        userCol="user_id",
        itemCol="item_id",
    )
    mllib_model = mllib_als.setNumBlocks(num_blocks).fit(create_ratings_df(spark, rows))
    assert_same_rows(
        trained_model.users.selectExpr("id >> 33", "factors"),
        mllib_model.userFactors,
        absolute=1e-5,
    )
    assert_same_rows(
        trained_model.items.selectExpr("id + 7", "factors"),
        mllib_model.itemFactors,
        absolute=1e-5,
    )


def test_tuning_partitions_ratings_once_for_all_reg_params(spark, monkeypatch):
    fit_calls = []
    original_fit = als.AlsTrainer._fit_in_user_blocks

    def fit_spy(trainer, df, size, grid, blocks):
        if trainer.spark is spark:
            fit_calls.append([als_settings.reg_param for als_settings in grid])
        return original_fit(trainer, df, size, grid, blocks)

    monkeypatch.setattr(als.AlsTrainer, "_fit_in_user_blocks", fit_spy)
    ratings_df = spark.range(300).selectExpr(
        "id % 23 AS user_id", "id % 17 AS item_id", "id % 5D AS rating"
    )
    tune(ratings.split(ratings_df), [0.1, 1.0, 5.0], AlsSettings(rank=2, iterations=2))
    assert fit_calls == [[0.1, 1.0, 5.0]]


def test_tuning_additional_reg_params_does_not_reshuffle_ratings(spark):
    n_ratings = 40_000
    split_df = spark.range(n_ratings, numPartitions=2).selectExpr(
        "id % 500 AS user_id",
        "id % 17 AS item_id",
        "hash(id) / 1e9 AS rating",
        "'train' AS set_name",
    )
    # The item normal equations fit within this broadcast limit, but the user factors do not.
    with settings(
        spark, {BROADCAST_BYTES.key: 2_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        one_param_bytes, three_params_bytes = (
            measure_shuffle_bytes(
                spark, tune, split_df, reg_params, AlsSettings(rank=2, iterations=1)
            )
            for reg_params in ([0.1], [0.1, 1.0, 5.0])
        )
    assert 0 < three_params_bytes - one_param_bytes < 4 * n_ratings


def test_recommender_job_splits_ratings_only_once(spark, tmp_path, monkeypatch):
    plans = []

    def tune_spy(split_df, *args):
        if split_df.sparkSession is spark:
            plans.append(get_physical_plan(split_df))
        return tune(split_df, *args)

    monkeypatch.setattr("quadrille.jobs.recommender.tune", tune_spy)
    # The ratings and the title are synthetic.
    recommend_from_files(
        spark,
        write_text_file(
            tmp_path / "ratings", [f"{user}::1::3::0" for user in range(1, 9)]
        ),
        write_text_file(tmp_path / "personal", ["0::1::5::0"]),
        write_text_file(tmp_path / "movies", ["1::Film 1::saga"]),
        str(tmp_path / "tuning.log"),
        reg_params=[0.1],
        settings=AlsSettings(rank=1, iterations=1),
    )
    assert len(plans) == 1 and "md5" not in plans[0]


@pytest.mark.parametrize(("cores", "blocks"), [(8, 32), (4_000, als.MAX_BLOCKS)])
def test_num_blocks_stays_within_mllib_limit_for_trillion_ratings(cores, blocks):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(defaultParallelism=cores), conf={}
    )
    assert als.get_num_blocks(fake_spark, 10**12) == blocks <= 500


def test_prediction_does_not_checkpoint_stored_factors_or_ratings(
    spark, model, tmp_path, any_limits
):
    saved_model = model.save(str(tmp_path / "model"))
    ratings_df = read_usable_ratings(spark, get_data_dir("sf0.001"))
    with checkpointed_plans() as plans:
        assert saved_model.predict(ratings_df).count() == ratings_df.count()
        assert saved_model.top_items(1).count() == 2
    assert not plans


def test_popularity_recommendations_exclude_rated_items(spark, any_limits):
    ratings_df = create_ratings_df(
        spark, [(user, item, 1.0) for user in range(1, 6) for item in range(user)] * 2
    )
    users_df = spark.createDataFrame([(1,), (4,), (5,), (9,)], "user_id bigint")
    expected = [
        (1, 1, 1, 4.0),
        (1, 2, 2, 3.0),
        (4, 1, 4, 1.0),
        (9, 1, 0, 5.0),
        (9, 2, 1, 4.0),
    ]
    assert_same_rows(recommend_popular_items(ratings_df, users_df, 2), expected)


def test_implicit_factors_solve_weighted_least_squares_over_all_items(
    spark, odd_folder, any_limits
):
    feedback_df = ratings.to_implicit_feedback(read_usable_ratings(spark, odd_folder))
    trained_model = train(feedback_df, AlsSettings(rank=3, iterations=2, implicit=True))
    items = as_dict(trained_model.items)
    observed = {row[:2]: row.rating for row in feedback_df.collect()}
    item_matrix = np.array(list(items.values()))
    for user, vector in as_dict(trained_model.users).items():
        user_feedback = np.array([observed.get((user, item), 0) for item in items])
        weighted = item_matrix.T * (1 + user_feedback)
        penalty = 0.1 * np.count_nonzero(user_feedback) * np.eye(3)
        expected = np.linalg.solve(
            weighted @ item_matrix + penalty, weighted @ (user_feedback > 0)
        )
        assert vector == pytest.approx(expected, abs=1e-4)


def test_recommender_job_overwrites_log_and_returns_personal_ratings(spark, tmp_path):
    # Synthetic ratings in which every user prefers items with higher IDs; item 1 has no title.
    bulk_ratings = [
        f"{user}::{item}::{item}::0" for user in range(1, 30) for item in range(1, 6)
    ]
    log_path = tmp_path / "tuning.log"
    log_path.write_text("an earlier run\n" * 9)
    result = recommend_from_files(
        spark,
        write_text_file(tmp_path / "ratings", bulk_ratings),
        write_text_file(tmp_path / "personal", ["0::5::5::0", "0::1::2::0"]),
        write_text_file(
            tmp_path / "movies",
            [f"{item}::Film {item}::saga" for item in (2, 3, 4, 5, 6)],
        ),
        str(log_path),
        exclude_seen=True,
        reg_params=[1.0, 0.01],
        settings=AlsSettings(rank=1, iterations=8),
    )
    assert as_dict(result.top.select("place", "title")) == {
        1: "Film 4",
        2: "Film 3",
        3: "Film 2",
    }
    assert as_dict(result.own_ratings.select("title", "rating")) == {
        "Film 5": 5,
        None: 2,
    }
    assert result.report["best_reg"] == 0.01 and result.report["gain_pct"] > 50
    header, *rows = log_path.read_text().splitlines()
    assert header == "lambda, training error, validation error"
    assert [(row.split()[0], len(row.split())) for row in rows] == [
        ("1.0", 3),
        ("0.01", 3),
    ]
