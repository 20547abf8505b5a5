"""Baselines for evaluating factor models: item popularity, and global mean plus user and item biases."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from quadrille.operators.ordering import top_k_per_group, with_row_number
from quadrille.operators.propagation import PartitionedGraph
from quadrille.operators.recommend.ratings import RATING_COLUMNS
from quadrille.operators.skew import LookupTable, join_lookups, find_hot_keys
from quadrille.tuning import get_num_partitions
from quadrille.workspace import checkpoint, checkpoint_with_metrics

_ITERATIONS_PER_CHECKPOINT = 3


def recommend_popular_items(ratings: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Recommend to each ``user_id`` in ``users`` the ``k`` unrated items with the most distinct raters.

    All users share one popularity ranking; a user who rated ``n`` items only needs its top ``n + k``.
    """
    rated = checkpoint(ratings.select("user_id", "item_id").distinct())
    popularity = rated.groupBy("item_id").agg(count("*").cast("double").alias("score"))
    ranking = LookupTable.of(
        with_row_number(popularity, [], [desc("score"), "item_id"], "position")
    )
    n_candidates = least(coalesce("count", lit(0)) + k, lit(max(ranking.n_rows, 1)))
    unrated = (
        users.select("user_id")
        .distinct()
        .join(rated.groupBy("user_id").count(), "user_id", "left")
        .select("user_id", explode(sequence(lit(1), n_candidates)).alias("position"))
        .join(
            ranking.attach_to(rated, ["item_id"]), ["user_id", "position"], "left_anti"
        )
    )
    recommendations = ranking.attach_to(
        top_k_per_group(unrated, ["user_id"], ["position"], k), ["position"]
    )
    return recommendations.select("user_id", "place", "item_id", "score")


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean`` rating, plus a bias (``offset``) for each user and item ``id``."""

    mean: Column
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, iterations: int = 10, shrinkage: float = 5
    ) -> BiasModel:
        """Fit the biases by alternately setting each item's and each user's to its mean residual.

        ``shrinkage`` is added to each rating count, pulling biases with few ratings towards zero.
        """
        ratings, metrics = checkpoint_with_metrics(
            ratings.select(*RATING_COLUMNS), n=count("*"), mean=avg("rating")
        )
        mean = lit(metrics["mean"]).cast("double")
        partitions = get_num_partitions(ratings.sparkSession, metrics["n"])
        centred = ratings.withColumn("excess", col("rating") - mean)
        item_side = _BiasSide.of(centred, "item_id", "user_id", shrinkage, partitions)
        user_side = _BiasSide.of(centred, "user_id", "item_id", shrinkage, partitions)

        user_biases = user_side.totals.select("id", lit(0.0).alias("offset"))
        item_biases = item_side.totals.select("id", lit(0.0).alias("offset"))
        with closing(item_side.incoming), closing(
            user_side.incoming
        ), item_side.incoming.layout():
            for iteration in range(1, iterations + 1):
                item_biases = item_side.offsets(user_biases)
                if (
                    iteration % _ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    item_biases = checkpoint(item_biases)
                user_biases = user_side.offsets(item_biases)
            return cls(mean, checkpoint(user_biases), item_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to every row; unknown users and items have zero bias."""
        bias_lookups = {
            f"{side}_id": LookupTable.of(biases.toDF(f"{side}_id", f"{side}_offset"))
            for side, biases in (("user", self.users), ("item", self.items))
        }
        prediction = (
            self.mean + expr("nvl(user_offset, 0)") + expr("nvl(item_offset, 0)")
        )
        return join_lookups(pairs, bias_lookups, "left").select(
            *pairs.columns, prediction.alias("prediction")
        )


@dataclass(frozen=True)
class _BiasSide:
    """Precomputed totals for users or items, and the graph used to sum the other side's biases."""

    totals: DataFrame
    incoming: PartitionedGraph

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        id_col: str,
        other_id_col: str,
        shrinkage: float,
        partitions: int,
    ) -> _BiasSide:
        edges = ratings.selectExpr(
            f"{other_id_col} AS src", f"{id_col} AS dst", "1 AS weight"
        )
        incoming = PartitionedGraph.lay_out(
            edges, find_hot_keys(edges, ["src"]), partitions
        )
        totals = ratings.groupBy(col(id_col).alias("id")).agg(
            F.sum("excess").alias("excess"), (count("*") + shrinkage).alias("evidence")
        )
        with incoming.layout():
            return cls(checkpoint(totals), incoming)

    def offsets(self, other_biases: DataFrame) -> DataFrame:
        bias_sums = self.incoming.send(other_biases.toDF("src", "value"))
        return self.totals.join(bias_sums, "id").selectExpr(
            "id", "(excess - inflow) / evidence AS offset"
        )
