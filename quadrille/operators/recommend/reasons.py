"""Explain recommendations in terms of the user's own ratings.

A user's vector is linear in their ratings, so each score is a sum with one term per rating (Hu,
Koren and Volinsky, "Collaborative filtering for implicit feedback datasets", 2008, section 5).
Ratings and recommendations are co-partitioned by user, so those terms are never shuffled or sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.functions.arrays import to_matrix
from quadrille.functions.numeric import bucket
from quadrille.operators.recommend.factors import DEFAULT_TOP_K, FactorModel
from quadrille.operators.skew import LookupTable, find_hot_keys
from quadrille.tuning import MAX_PARTITIONS, get_num_user_blocks
from quadrille.workspace import materialize_with_metrics

_RECOMMENDATION_FIELDS = {
    "user_id": pa.int64(),
    "place": pa.int32(),
    "item_id": pa.int64(),
    "score": pa.float64(),
}
_EXPLANATION_SCHEMA = pa.schema(
    _RECOMMENDATION_FIELDS
    | {"reason_item_id": pa.int64(), "contribution": pa.float64()}
)


def with_explanations(
    recommendations: DataFrame, ratings: DataFrame, model: FactorModel, reg_param: float
) -> DataFrame:
    """Add the rated item that contributes most to each recommendation's score, and its ``contribution``.

    The model's user factors must be the least-squares solutions for ``ratings`` and ``reg_param``.
    Duplicate ratings of an item are summed, and ties are broken by the smallest ``reason_item_id``.
    """
    ratings_df, metrics = materialize_with_metrics(
        ratings.selectExpr("user_id", "item_id", "double(rating) AS stars", "1L AS n"),
        n=count("*"),
    )
    if hot_keys := find_hot_keys(ratings_df, ["user_id"]):
        pre_aggregated = (
            ratings_df.where(hot_keys.matches)
            .groupBy("user_id", "item_id")
            .sum("stars", "n")
        )
        ratings_df = ratings_df.where(~hot_keys.matches).union(pre_aggregated)
    n_blocks = get_num_user_blocks(
        recommendations.sparkSession, metrics["n"] + DEFAULT_TOP_K * model.users.count()
    )
    rank = model.rank

    def partition_by_user(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn("block", bucket(n_blocks, "user_id"))
        return bucketed.repartitionById(min(n_blocks, MAX_PARTITIONS), "block")

    return (
        LookupTable.of(model.items.selectExpr("id AS item_id", "factors"))
        .attach_around(
            recommendations.unionByName(ratings_df, allowMissingColumns=True),
            ["item_id"],
            partition_by_user,
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: _explain_block(block, rank, reg_param),
            from_arrow_schema(_EXPLANATION_SCHEMA),
        )
    )


def _explain_block(block: pa.Table, rank: int, reg_param: float) -> pa.Table:
    ratings = block.filter(pc.is_null(block["place"]))
    has_ratings = pc.is_in(block["user_id"], ratings["user_id"].unique())
    recommendations = block.filter(pc.and_(pc.is_valid(block["place"]), has_ratings))
    if not len(recommendations):
        return _EXPLANATION_SCHEMA.empty_table()

    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("user_id", "item_id", "stars")]
    )
    users, items = ratings["user_id"].to_numpy(), ratings["item_id"].to_numpy()
    pair_offsets = np.flatnonzero(
        np.append(True, (users[1:] != users[:-1]) | (items[1:] != items[:-1]))
    )
    rating_sums, counts = (
        np.add.reduceat(ratings[name].to_numpy(), pair_offsets)
        for name in ("stars", "n")
    )
    items, vectors = (
        items[pair_offsets],
        to_matrix(ratings["factors"], rank)[pair_offsets],
    )
    users, user_offsets, pair_to_user = np.unique(
        users[pair_offsets], return_index=True, return_inverse=True
    )

    gram_rows = [
        np.add.reduceat(vectors * (counts * factor)[:, None], user_offsets)
        for factor in vectors.T
    ]
    penalties = reg_param * np.add.reduceat(counts, user_offsets)
    inverses = np.linalg.inv(
        np.stack(gram_rows, axis=1) + penalties[:, None, None] * np.eye(rank)
    )

    def explain_position(position: int) -> pa.Table:
        entries = recommendations.filter(pc.equal(recommendations["place"], position))
        user_idx = np.searchsorted(users, entries["user_id"])
        weights = np.zeros((len(users), rank))
        weights[user_idx] = np.einsum(
            "nij,nj->ni", inverses[user_idx], to_matrix(entries["factors"], rank)
        )
        contributions = rating_sums * np.einsum(
            "ni,ni->n", weights[pair_to_user], vectors
        )
        max_idx = np.flatnonzero(
            contributions
            == np.maximum.reduceat(contributions, user_offsets)[pair_to_user]
        )
        best_idx = max_idx[np.searchsorted(max_idx, user_offsets[user_idx])]
        reasons = items[best_idx], contributions[best_idx]
        return pa.table(
            [*(entries[name] for name in _RECOMMENDATION_FIELDS), *reasons],
            schema=_EXPLANATION_SCHEMA,
        )

    return pa.concat_tables(map(explain_position, np.unique(recommendations["place"])))
