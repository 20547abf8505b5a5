"""Validate the model training queries against their saved factors and held-out ratings."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from quadrille.plans import factor_models as queries
from quadrille.plans import loads, loads_sql
from tests.brute_force import (
    solve_ridge,
    compute_top_k,
    usable_ratings,
    with_split_hash,
)
from tests.query_runs import LARGER_SAMPLE, ODD, SAMPLE, parametrize_query
from tests.support import as_dict, assert_same_rows, read_pandas, run_sql


def load_saved_factors(outcome):
    """Load the user and item factors of the model saved by the query."""
    return [
        as_dict(pq.read_table(outcome.stored_file(side))) for side in ("users", "items")
    ]


def pairs(ratings):
    return list(zip(ratings.user_id, ratings.item_id, strict=True))


def filter_scorable_rows(ratings, train):
    return ratings[
        ratings.user_id.isin(train.user_id) & ratings.item_id.isin(train.item_id)
    ]


def root_mean_square(values):
    return float(np.sqrt(np.mean(np.square(values))))


@parametrize_query(loads.recommender_job, LARGER_SAMPLE)
def test_recommender_job(outcome):
    users, items = load_saved_factors(outcome)
    titles = (
        run_sql(outcome.folder, loads_sql.LATEST_TITLES)
        .to_pandas()
        .set_index("item_id")
        .title
    )
    top_k = compute_top_k(
        {0: users[0]}, {i: v for i, v in items.items() if i in titles}, 10
    )
    assert_same_rows(
        outcome.rows.select(["place", "item_id", "title", "score"]),
        [(rank, item, titles[item], score) for _, rank, item, score in top_k],
    )
    row = outcome.rows.to_pandas().iloc[0]
    assert row.best_reg == 0.1 and row.gain_pct > 10

    ratings = with_split_hash(
        run_sql(outcome.folder, loads_sql.TYPED_COLON_RATINGS).to_pandas()
    )
    train = ratings[(ratings.feed == "personal") | (ratings.draw < 0.6)]
    test = ratings[(ratings.feed == "bulk") & (ratings.draw >= 0.8)]
    scored = filter_scorable_rows(test, train)
    rmse = root_mean_square(
        scored.rating - [np.dot(users[u], items[i]) for u, i in pairs(scored)]
    )
    baseline_rmse = root_mean_square(test.rating - train.rating.mean())
    expected = (rmse, baseline_rmse, 100 * (1 - rmse / baseline_rmse))
    assert (row.test_rmse, row.baseline_rmse, row.gain_pct) == pytest.approx(expected)


@parametrize_query(queries.als_factors, LARGER_SAMPLE)
def test_user_factors_match_ridge_solution(outcome):
    ratings = usable_ratings(outcome.folder)
    rows = list(outcome.rows.to_pandas().itertuples(index=False))
    users, items = (
        {r.id: r for r in rows if r.side == side} for side in ("user", "item")
    )
    for rows_by_id, id_col in ((users, "user_id"), (items, "item_id")):
        assert {i: row.n_ratings for i, row in rows_by_id.items()} == ratings[
            id_col
        ].value_counts().to_dict()
    residuals = []
    for user, user_ratings in ratings.groupby("user_id"):
        item_matrix = np.array([items[item].factors for item in user_ratings.item_id])
        assert users[user].factors == pytest.approx(
            solve_ridge(item_matrix, user_ratings.rating.to_numpy()), abs=1e-4
        )
        residuals += list(item_matrix @ users[user].factors - user_ratings.rating)
    assert root_mean_square(residuals) < 0.6 * ratings.rating.std()


@parametrize_query(queries.als_tuning_log, LARGER_SAMPLE)
def test_tuning_log(outcome):
    ratings = usable_ratings(outcome.folder)
    train = pd.concat(
        [
            ratings[ratings.draw < 0.6],
            usable_ratings(outcome.folder, "personal_ratings"),
        ]
    )
    validation = ratings[ratings.draw.between(0.6, 0.8)]
    scored = filter_scorable_rows(validation, train)
    log = outcome.rows.to_pandas().set_index("reg_param")
    assert (
        list(log.index) == [0.1, 1, 5, 10, 20]
        and list(log.is_best) == [True] + [False] * 4
    )
    counts = log[["n_train", "n_validation", "n_scored"]].to_numpy()
    assert (counts == [len(train), len(validation), len(scored)]).all()
    for rmse, subset in ((log.train_rmse, train), (log.validation_rmse, scored)):
        assert rmse[0.1] < rmse[1.0] < rmse[5.0]
        assert list(rmse.loc[5:]) == pytest.approx(
            [root_mean_square(subset.rating)] * 3, rel=0.02
        )
    saved_log = np.loadtxt(outcome.stored_file("tuning.log"), skiprows=1)
    assert (
        saved_log == log[["train_rmse", "validation_rmse"]].reset_index().to_numpy()
    ).all()


@parametrize_query(queries.als_test_predictions, LARGER_SAMPLE)
def test_held_out_predictions(outcome):
    ratings = usable_ratings(outcome.folder)
    train = ratings[ratings.draw < 0.6]
    test = ratings[ratings.draw >= 0.8]
    users, items = load_saved_factors(outcome)
    assert set(users) == set(train.user_id) and set(items) == set(train.item_id)
    expected = test[["user_id", "item_id", "rating"]].assign(
        is_cold=~test.index.isin(filter_scorable_rows(test, train).index),
        prediction=[
            np.dot(users.get(u, np.nan), items.get(i, np.nan)).sum()
            for u, i in pairs(test)
        ],
    )
    assert_same_rows(outcome.rows, expected)
    scored = expected.dropna()
    baseline_rmse = root_mean_square(scored.rating - train.rating.mean())
    assert root_mean_square(scored.rating - scored.prediction) < 0.9 * baseline_rmse


@parametrize_query(queries.als_top_ten_unseen, ODD)
def test_top_ten_unseen_recommendations(outcome):
    users, items = load_saved_factors(outcome)
    movies = read_pandas(outcome.folder, "movies").sort_values("entry_id")
    titles = dict(zip(movies.item_id, movies.title, strict=True))
    catalogue_items = {item: vector for item, vector in items.items() if item in titles}
    top_k = compute_top_k(
        users, catalogue_items, 10, pairs(usable_ratings(outcome.folder))
    )
    assert_same_rows(
        outcome.rows, [(u, rank, i, titles[i], score) for u, rank, i, score in top_k]
    )


@parametrize_query(queries.recommendation_reasons, ODD)
def test_recommendation_reasons(outcome):
    (users, items), ratings = load_saved_factors(outcome), usable_ratings(
        outcome.folder
    )
    catalogue_ids = set(read_pandas(outcome.folder, "movies").item_id)
    expected = []
    for user, rank, item, _ in compute_top_k(
        users, {i: items[i] for i in items if i in catalogue_ids}, 10, pairs(ratings)
    ):
        user_ratings = ratings[ratings.user_id == user]
        item_matrix = np.array([items[i] for i in user_ratings.item_id])
        weights = np.linalg.solve(
            item_matrix.T @ item_matrix + 0.1 * len(user_ratings) * np.eye(10),
            items[item],
        )
        contributions = (
            (user_ratings.rating * (item_matrix * weights).sum(axis=1))
            .groupby(user_ratings.item_id)
            .sum()
        )
        expected.append(
            (
                user,
                rank,
                item,
                contributions.sum(),
                contributions.idxmax(),
                contributions.max(),
            )
        )
    assert_same_rows(outcome.rows, expected)


@parametrize_query(queries.als_movie_audience, ODD)
def test_top_users_per_movie(outcome):
    users, items = load_saved_factors(outcome)
    seen_pairs = [(item, user) for user, item in pairs(usable_ratings(outcome.folder))]
    assert_same_rows(outcome.rows, compute_top_k(items, users, 10, seen_pairs))


@parametrize_query(queries.als_similar_movies, ODD)
def test_similar_movies(outcome):
    _, items = load_saved_factors(outcome)
    counts = usable_ratings(outcome.folder).item_id.value_counts().to_dict()
    unit_vectors = {
        i: np.divide(v, np.linalg.norm(v)) for i, v in items.items() if counts[i] >= 10
    }
    neighbours = compute_top_k(
        unit_vectors, unit_vectors, 10, [(item, item) for item in unit_vectors]
    )
    expected = [
        (i, rank, counts[i], items[i], neighbour, cosine)
        for i, rank, neighbour, cosine in neighbours
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_query(queries.als_implicit_top_ten, LARGER_SAMPLE)
def test_implicit_recommendations_favour_popular_items(outcome):
    result = outcome.rows.to_pandas()
    ratings = usable_ratings(outcome.folder)
    observed = ratings[ratings.rating > 0].drop_duplicates(["user_id", "item_id"])
    assert_same_rows(
        result, compute_top_k(*load_saved_factors(outcome), 10, pairs(observed))
    )
    users_per_item = observed.item_id.value_counts()
    assert users_per_item[result.item_id].mean() > 2 * users_per_item.mean()


@parametrize_query(queries.als_ranking_quality, ODD)
def test_ranking_quality(outcome):
    ratings = usable_ratings(outcome.folder)
    train = ratings[ratings.draw < 0.8]
    test = ratings[ratings.draw >= 0.8]
    positives = test[(test.rating >= 4) & test.user_id.isin(train.user_id)]
    relevant = positives.groupby("user_id").item_id.agg(set).to_dict()
    popularity = {i: [n] for i, n in train.groupby("item_id").user_id.nunique().items()}
    factors_by_method = {
        "model": load_saved_factors(outcome),
        "popular": (dict.fromkeys(relevant, [1]), popularity),
    }
    expected = []
    for method, (users, items) in factors_by_method.items():
        top_k = compute_top_k(
            {user: users[user] for user in relevant}, items, 10, pairs(train)
        )
        hits = [
            len(relevant[user]) for user, _, item, _ in top_k if item in relevant[user]
        ]
        n_users = len(relevant)
        expected.append(
            (
                method,
                n_users,
                len(hits) / 10 / n_users,
                sum(1 / size for size in hits) / n_users,
            )
        )
    assert_same_rows(outcome.rows, expected)


@parametrize_query(queries.als_cross_validation, SAMPLE)
def test_cross_validation(outcome):
    ratings = usable_ratings(outcome.folder)
    folds = np.floor(3 * ratings.draw)
    result = outcome.rows.to_pandas()
    assert (
        len(result.drop_duplicates(["n_factors", "reg_param", "fold"]))
        == len(result)
        == 12
    )
    for row in result.itertuples():
        held_out = ratings[folds == row.fold]
        train = ratings[folds != row.fold]
        assert (row.n_rows, row.n_scored) == (
            len(held_out),
            len(filter_scorable_rows(held_out, train)),
        )
    mean_rmse = result.groupby(["n_factors", "reg_param"]).rmse.transform("mean")
    assert list(result.mean_rmse) == pytest.approx(list(mean_rmse))
    assert list(result.is_best) == list(mean_rmse == mean_rmse.min())
    best = result[result.is_best].iloc[0]
    assert best.reg_param == 0.1 and best.mean_rmse < 0.95 * ratings.rating.std()


@parametrize_query(queries.als_time_backtest, LARGER_SAMPLE)
def test_backtest(outcome):
    ratings = usable_ratings(outcome.folder)
    rows = list(outcome.rows.to_pandas().itertuples(index=False))
    assert [row.month_start for row in rows] == [
        date(2025, month, 1) for month in (4, 5, 6)
    ]
    for row in rows:
        month = ratings.received_at.dt.month
        train = ratings[month < row.month_start.month]
        test = ratings[month == row.month_start.month]
        scored = filter_scorable_rows(test, train)
        assert (row.n_train, row.n_test, row.n_scored) == (
            len(train),
            len(test),
            len(scored),
        )
        baseline_rmse = root_mean_square(scored.rating - train.rating.mean())
        assert row.rmse < row.baseline_rmse == pytest.approx(baseline_rmse)


@parametrize_query(queries.live_recommendation_stream, SAMPLE)
def test_stream_recommends_unseen_movies_to_every_user(outcome):
    ratings = usable_ratings(outcome.folder)
    recommendations = outcome.rows.to_pandas()
    ranks_by_user = recommendations.groupby("user_id").place.agg(sorted).to_dict()
    assert ranks_by_user == dict.fromkeys(ratings.user_id, list(range(1, 11)))
    assert not set(pairs(recommendations)) & set(pairs(ratings))
    assert (
        ratings.groupby("item_id").rating.mean()[recommendations.item_id].mean()
        > ratings.rating.mean() + 0.3
    )
