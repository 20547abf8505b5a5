import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from quadrille.llm import vector_search
from quadrille.llm.vector_search import quantize, top_inner_products
from tests.support import assert_same_rows


def table(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    return vectors.withColumns(
        {name: lit("mine") for name in ("score", "length", "band", "query_id")}
    )


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        return [
            (i, tuple(vector))
            for i, vector in rows
            if None not in (i, vector) and None not in vector
        ]

    def clamped_inner_product(left, right):
        return min(
            max(sum(x * y for x, y in zip(left, right, strict=False)), -(2**63)),
            2**63 - 1,
        )

    def rank_candidates(query_id, query):
        return sorted(
            (-clamped_inner_product(query, vector), i)
            for i, vector in filter_valid(candidates)
            if i != query_id
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in set(filter_valid(queries))
        for rank, (negated_score, vec_id) in enumerate(
            rank_candidates(query_id, query)[:k], 1
        )
    ]


def generate_skewed_vectors(n):
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(n, 16)) * 0.7 ** np.arange(16) * rng.lognormal(4, 1, (n, 1))
    ).astype(int)


@pytest.mark.parametrize("kind", ["uneven", "tied"])
def test_search_matches_brute_force(spark, any_limits, kind):
    tied_vectors = np.random.default_rng(1).integers(-1, 2, (600, 4))
    vectors = tied_vectors if kind == "tied" else generate_skewed_vectors(600)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result = top_inner_products(table(spark, rows[::7]), table(spark, rows), 5)
    assert_same_rows(result, brute_force_top_k(rows[::7], rows, 5))


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_vectors(spark, k):
    rows = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, None),
        (3, [1, None]),
        (None, [9, 9]),
        (4, []),
        (5, [0, 0]),
    ]
    rows += [
        (6, [-2]),
        (6, [1, 1, 7]),
        (7, [2**62, 2**62]),
        (8, [-(2**62), 5]),
        (9, [2**40, -(2**40) + 1]),
    ]
    assert_same_rows(
        top_inner_products(table(spark, rows), table(spark, rows), k),
        brute_force_top_k(rows, rows, k),
    )


def test_empty_input_returns_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 3).count()
        == top_inner_products(empty_df, non_empty_df, 3).count()
        == 0
    )


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    product_counts = []
    original_exact_products = vector_search._exact_products

    def spy_exact_products(queries, rows, candidates, columns):
        product_counts.append(len(rows))
        return original_exact_products(queries, rows, candidates, columns)

    monkeypatch.setattr(vector_search, "_exact_products", spy_exact_products)
    vectors = generate_skewed_vectors(5000)
    ids = np.arange(len(vectors))
    query_columns = {
        "query_id": ids,
        "query_hash": ids,
        "vector": vectors.tolist(),
        "to_beat": [-math.inf] * len(ids),
    }
    candidate_table = pa.table({"vec_id": ids, "vector": vectors.tolist()})
    vector_search._search_tile(
        pa.table(query_columns)[:100], candidate_table, np.eye(16)[:, :4], 5, True
    )
    assert sum(product_counts) < 0.02 * 100 * len(vectors)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None],),
        (None,),
        ([],),
    ]
    vectors = spark.createDataFrame(rows, "x array<float>").select(
        quantize(col("x"), 256)
    )
    assert [row[0] for row in vectors.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]
