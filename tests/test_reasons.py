from quadrille.operators.recommend.factors import FactorModel, build_normal_equations
from quadrille.operators.recommend.reasons import with_explanations
from tests.support import assert_same_rows, measure_shuffle_bytes


def test_explanations_sum_duplicate_ratings_and_break_ties_by_lowest_item_id(
    spark, any_limits
):
    rows = [
        (1, 11, 5.0),
        *[(1, 12, 1.0)] * 19,
        (2, 12, 3.0),
        (2, 11, 3.0),
        (2, 99, 5.0),
    ]
    ratings = spark.createDataFrame(
        rows, "user_id bigint, item_id bigint, rating double"
    )
    item_factors = spark.range(11, 14).selectExpr("id", "array(1D) AS factors")
    user_factors = (
        build_normal_equations(ratings, "user_id", item_factors, 1, 0.1)
        .solutions()
        .drop("n_ratings")
    )
    model = FactorModel(user_factors, item_factors, 1)
    expected = [(1, 1, 13, 24 / 22, 12, 19 / 22), (2, 1, 13, 6 / 2.2, 11, 3 / 2.2)]
    assert_same_rows(
        with_explanations(model.top_items(seen=ratings), ratings, model, 0.1), expected
    )


def test_normal_equations_shuffle_ratings_instead_of_expanded_terms(spark):
    n_ratings = 8_000
    ratings = spark.range(n_ratings, numPartitions=4).selectExpr(
        "id % 2000 AS user_id", "id AS item_id", "4D AS rating"
    )
    item_factors = spark.range(n_ratings).selectExpr(
        "id", "transform(sequence(1, 10), i -> sin(id * i)) AS factors"
    )

    def solve():
        assert (
            len(
                build_normal_equations(ratings, "user_id", item_factors, 10, 0.1)
                .solutions()
                .toArrow()
            )
            == 2_000
        )

    assert 0 < measure_shuffle_bytes(spark, solve) < 40 * n_ratings
