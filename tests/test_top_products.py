from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from quadrille.operators.recommend import co_occurrence, probed_products
from quadrille.operators.recommend.co_occurrence import count_co_occurrences
from quadrille.operators.recommend.probed_products import approx_top_k_dot_products
from quadrille.operators.recommend.top_products import _Search, top_products
from quadrille.plans.ratings import co_rated_movies
from quadrille.tuning import BLOCK_RATINGS, TILE_VECTORS, get_num_partitions, settings
from tests.brute_force import compute_top_k
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_tuples,
    measure_shuffle_bytes,
)


def table(spark, vectors):
    rows = [(key, [float(x) for x in vector]) for key, vector in vectors.items()]
    return spark.createDataFrame(rows, "id bigint, factors array<double>")


def generate_random_vectors(seed, n, dim=4):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, dim)) * rng.exponential(size=(n, 1))
    return {(key - 5) * 2**33: vector for key, vector in enumerate(vectors)}


def test_top_k_matches_brute_force(spark, any_limits):
    queries, candidates = generate_random_vectors(0, 90), generate_random_vectors(
        1, 500
    )
    queries[1] = np.zeros(4)
    candidates |= {2: np.zeros(4), 3: candidates[0] * 50, 4: candidates[0] * 50}
    first, second, *others = queries
    excluded = [(first, key) for key in candidates]
    excluded += [(second, key) for key in list(candidates)[3:]] * 2
    excluded += [(key, 3) for key in others[::2]] + [
        (77, 3),
        (1, 77),
        (None, 3),
        (1, None),
    ]
    result = top_products(
        table(spark, queries),
        table(spark, candidates),
        10,
        exclude=spark.createDataFrame(excluded, "query bigint, candidate bigint"),
    )
    assert_same_rows(result, compute_top_k(queries, candidates, 10, excluded))
    assert "Join" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_rounded_score_ties_are_broken_by_id(spark, any_limits):
    queries = generate_random_vectors(2, 30)
    candidates = generate_random_vectors(3, 400)
    result = top_products(
        table(spark, queries), table(spark, candidates), 5, decimals=0
    )
    assert_same_rows(result, compute_top_k(queries, candidates, 5, decimals=0))


def test_low_norm_candidates_rank_first_when_all_scores_are_negative(spark):
    candidates = {n: [n] for n in range(1, 400)}
    result = top_products(table(spark, {0: [-1]}), table(spark, candidates), 2)
    assert_same_rows(result, [(0, 1, 1, -1.0), (0, 2, 2, -2.0)])


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(0, 3), (3, 0), (3, 2)])
def test_returns_all_pairs_when_fewer_than_k_candidates(spark, n_queries, n_candidates):
    input_dfs = (
        table(spark, generate_random_vectors(4, n)) for n in (n_queries, n_candidates)
    )
    assert top_products(*input_dfs, 10).count() == n_queries * n_candidates


def test_reduced_reach_respects_approximation_bound(spark):
    queries, candidates = generate_random_vectors(5, 60, 10), generate_random_vectors(
        6, 3000, 10
    )
    candidates = {key: v / np.linalg.norm(v) ** 0.8 for key, v in candidates.items()}
    exact = compute_top_k(queries, candidates, 10)
    approx = to_tuples(
        top_products(table(spark, queries), table(spark, candidates), 10, reach=0.5)
    )
    returned_pairs = {(query, candidate) for query, _, candidate, _ in approx}
    kth_scores = {query: score for query, rank, _, score in approx if rank == 10}
    missed = [row for row in exact if (row[0], row[2]) not in returned_pairs]
    assert missed and len(approx) == len(exact)
    assert all(score <= kth_scores[query] / 0.5 for query, _, _, score in missed)


@pytest.mark.parametrize("n_shards", [1, 3])
def test_co_occurrence_counts_with_hot_user(spark, tight, n_shards):
    rng = np.random.default_rng(7)
    baskets = [list(range(50))] + [
        [0, *(1 + rng.choice(49, n % 6, False))] for n in range(40)
    ]
    likes = [
        (user, int(item)) for user, basket in enumerate(baskets) for item in basket
    ]
    expected = Counter(
        pair for basket in baskets for pair in permutations(map(int, basket), 2)
    )
    counts_df = count_co_occurrences(
        spark.createDataFrame(likes, "user_id long, item_id long"), n_shards
    )
    assert_same_rows(counts_df, [(*pair, n) for pair, n in expected.items()])


def test_each_co_occurrence_tile_is_multiplied_once(spark, tight, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)
    multiply = co_occurrence._multiply
    monkeypatch.setattr(
        co_occurrence, "_multiply", lambda tile: n_calls.add(1) or multiply(tile)
    )
    likes_df = spark.range(300).selectExpr("id % 23 AS user_id", "id % 17 AS item_id")
    count_co_occurrences(likes_df, get_num_partitions(spark, 300)).collect()
    n_tiles = n_calls.value
    assert len(co_occurrence.find_similar_items(likes_df).collect()) == 170
    assert n_calls.value == 2 * n_tiles > 0


def test_co_occurrence_tile_and_output_chunk_sizes_are_bounded(spark, monkeypatch):
    multiply = co_occurrence._multiply

    def multiply_with_size_check(tile):
        for counts in multiply(tile):
            if len(tile) > 400 or len(counts["counts"].flatten()) > 200:
                raise MemoryError(f"a tile of {len(tile)} likes holds too much")
            yield counts

    likes_df = spark.range(2_000).selectExpr(
        "id DIV 5 AS user_id", "id % 101 AS item_id"
    )
    expected = co_occurrence.find_similar_items(likes_df).collect()
    monkeypatch.setattr(co_occurrence, "_multiply", multiply_with_size_check)
    monkeypatch.setattr(co_occurrence, "_CHUNK_PAIRS", 200)
    with settings(spark, {BLOCK_RATINGS.key: 200}):
        assert_same_rows(co_occurrence.find_similar_items(likes_df), expected)


def test_find_similar_items_shuffle_bytes_per_like_are_bounded(spark):
    n_likes = 60_000
    likes_df = spark.range(n_likes, numPartitions=4).selectExpr(
        "id % 5000 AS user_id", "pmod(xxhash64(id), 1000) AS item_id"
    )
    n_bytes = measure_shuffle_bytes(
        spark, lambda: co_occurrence.find_similar_items(likes_df).collect()
    )
    assert 0 < n_bytes < 40 * n_likes


@pytest.mark.parametrize("bound", [2**15, 2**31])
@pytest.mark.parametrize(("below", "above"), [(0, 0), (1, 0), (0, 1)])
def test_item_ids_at_integer_type_boundaries_do_not_overflow(
    spark, bound, below, above
):
    items = [-bound - below, -bound + 1, bound - 1 + above]
    likes = [(user, item) for user in (1, 2**40) for item in items]
    counts_df = count_co_occurrences(
        spark.createDataFrame(likes, "user_id long, item_id long"), 2
    )
    assert {dtype for _, dtype in counts_df.dtypes} == {"bigint"}
    assert_same_rows(counts_df, [(*pair, 2) for pair in permutations(items, 2)])


def test_single_tile_counts_do_not_overflow_smallint(spark):
    likes_df = spark.range(140_000).selectExpr(
        "id DIV 2 AS user_id", "id % 2 AS item_id"
    )
    assert_same_rows(
        count_co_occurrences(likes_df, 1), [(0, 1, 70_000), (1, 0, 70_000)]
    )


def test_similarity_counts_single_item_users_but_ignores_duplicates_and_nulls(
    spark, tmp_path
):
    co_rated_rows = [(user, item, 5.0) for user in (1, 2) for item in (10, 20)]
    single_item_rows = [(user, 10, 4.0) for user in range(3, 9)]
    invalid_rows = [
        (None, 10, 5.0),
        (None, 20, 5.0),
        (3, None, 5.0),
        (3, 20, None),
        (4, 20, float("nan")),
    ]
    df = spark.createDataFrame(
        2 * (co_rated_rows + single_item_rows + invalid_rows),
        "user_id long, item_id long, rating double",
    )
    df.write.parquet(f"{tmp_path}/ratings.parquet")
    assert_same_rows(
        co_rated_movies(spark, str(tmp_path)),
        [(10, 1, 20, 2, 0.5), (20, 1, 10, 2, 0.5)],
    )
    assert not co_occurrence.find_similar_items(df.filter("user_id > 4")).collect()


def test_small_catalogue_search_avoids_shuffle_and_matches_tiled_search(spark):
    input_dfs = table(spark, generate_random_vectors(8, 200)), table(
        spark, generate_random_vectors(9, 300)
    )
    map_side_df = top_products(*input_dfs, 10)
    with settings(spark, {TILE_VECTORS.key: 64}):
        tiled_df = top_products(*input_dfs, 10)
    assert "Exchange" not in get_physical_plan(
        map_side_df
    ) and "Exchange" in get_physical_plan(tiled_df)
    assert sorted(to_tuples(map_side_df)) == sorted(to_tuples(tiled_df))


@pytest.mark.parametrize("tile_vectors", [TILE_VECTORS.default, 900])
def test_approx_top_k_has_high_recall_scoring_under_ten_percent_of_pairs(
    spark, monkeypatch, tile_vectors
):
    n_scored = spark.sparkContext.accumulator(0)
    score_fn = probed_products._scores
    monkeypatch.setattr(
        probed_products,
        "_scores",
        lambda a, b, d: n_scored.add(len(a) * len(b)) or score_fn(a, b, d),
    )
    # All vectors have unit norm, so an exact search has to score every pair.
    queries, candidates = (
        {
            key: vector / np.linalg.norm(vector)
            for key, vector in generate_random_vectors(seed, n, 10).items()
        }
        for seed, n in ((10, 1500), (11, 12_000))
    )
    input_dfs = table(spark, queries), table(spark, candidates)
    with settings(spark, {TILE_VECTORS.key: tile_vectors}):
        approx = sorted(to_tuples(approx_top_k_dot_products(*input_dfs, 10)))
    kth_scores = {
        query: score
        for query, rank, _, score in to_tuples(top_products(*input_dfs, 10))
        if rank == 10
    }

    assert [row[:2] for row in approx] == [
        (query, rank) for query in sorted(queries) for rank in range(1, 11)
    ]
    assert [row[3] for row in approx] == pytest.approx(
        [queries[q] @ candidates[c] for q, _, c, _ in approx]
    )
    assert (
        np.mean([score >= kth_scores[query] - 1e-12 for query, _, _, score in approx])
        > 0.93
    )
    assert 0 < n_scored.value < 0.1 * len(queries) * len(candidates)


def test_top_k_is_exact_while_ranking_under_ten_percent_of_scores():
    ranked_sizes = []

    class CountingSearch(_Search):
        def _kth(self, scores):
            ranked_sizes.append(scores.size)
            return super()._kth(scores)

    # All candidates have unit norm, so every pair is scored.
    queries = generate_random_vectors(12, 20)
    candidates = {
        key: v / np.linalg.norm(v)
        for key, v in generate_random_vectors(13, 3_333).items()
    }
    first, second, *_ = queries
    excluded = [(first, key) for key in list(candidates)[4:]]
    excluded += [(second, key) for key in list(candidates)[::2]]
    rows = [(key, None, list(vector)) for key, vector in queries.items()]
    rows += [(None, key, list(vector)) for key, vector in candidates.items()]
    rows += [(*pair, None) for pair in excluded]
    tile = pa.table(
        list(map(list, zip(*rows, strict=True))),
        names=["query", "candidate", "factors"],
    )
    actual = sorted(
        tuple(row.values())
        for row in CountingSearch(10, None, 1.0).run(tile).to_pylist()
    )
    expected = sorted(compute_top_k(queries, candidates, 10, set(excluded)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert sum(ranked_sizes) < 0.1 * len(queries) * len(candidates)


def test_excluded_pairs_do_not_add_null_vectors_to_tiles(spark, monkeypatch):
    class NullRejectingSearch(_Search):
        def run(self, rows):
            if rows["factors"].null_count:
                raise ValueError("null lists are slow to convert")
            return super().run(rows)

    monkeypatch.setattr(
        "quadrille.operators.recommend.top_products._Search", NullRejectingSearch
    )
    queries = generate_random_vectors(14, 10)
    candidates = generate_random_vectors(15, 20)
    excluded = [
        (query, candidate) for query in queries for candidate in list(candidates)[::3]
    ]
    excluded_df = spark.createDataFrame(excluded, "query bigint, candidate bigint")
    result = top_products(
        table(spark, queries), table(spark, candidates), 3, exclude=excluded_df
    )
    assert_same_rows(result, compute_top_k(queries, candidates, 3, excluded))
