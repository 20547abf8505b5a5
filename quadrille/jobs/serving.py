"""Serving jobs for a stored factor model: evaluate, publish recommendations and refresh users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from quadrille.operators.recommend.als import DEFAULT_SETTINGS
from quadrille.operators.recommend.catalogue import with_titles
from quadrille.operators.recommend.evaluation import compute_errors_by_split
from quadrille.operators.recommend.factors import (
    DEFAULT_TOP_K,
    FactorModel,
    build_normal_equations,
)
from quadrille.operators.recommend.ratings import RATING_COLUMNS
from quadrille.operators.skew import join_lookup
from quadrille.sources.stored import StoredTable, merge_by_latest


def evaluate(model: FactorModel, splits: DataFrame) -> DataFrame:
    """Return the model's error metrics per split, and its gain over the training-mean baseline."""
    return compute_errors_by_split(model.predict(splits)).drop("train_mean")


def publish_recommendations(
    model: FactorModel,
    ratings: DataFrame,
    catalogue: DataFrame,
    path: str,
    *,
    k: int = DEFAULT_TOP_K,
    exclude_seen: bool = True,
    decimals: int | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with each user's top ``k`` catalogue items, and return it.

    Readers see the old recommendations until the new ones are committed. If ``exclude_seen`` is
    false, rated items are also candidates and are flagged as ``already_rated``.
    """
    seen = ratings if exclude_seen else None
    recommendations = model.restricted(items=catalogue).top_items(
        k, seen=seen, decimals=decimals
    )
    schema = "user_id bigint, place int, item_id bigint, title string, score double"
    if not exclude_seen:
        rated = ratings.select(
            "user_id", "item_id", lit(True).alias("already_rated")
        ).distinct()
        recommendations = recommendations.join(
            rated, ["user_id", "item_id"], "left"
        ).fillna(False, ["already_rated"])
        schema += ", already_rated boolean"
    table = StoredTable(ratings.sparkSession, path, schema)
    table.replace(with_titles(recommendations, catalogue))
    return table.read()


class UserFactors:
    """A table of user factors that is updated incrementally between full training runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "id bigint, n_ratings bigint, factors array<double>, version bigint"
        self.table = StoredTable(
            spark, path, schema, merge_by_latest(["id"], "version")
        )

    def reset(self, model: FactorModel) -> None:
        """Overwrite the table with the user factors of a newly trained model."""
        user_factors = model.users.withColumns(
            {"n_ratings": lit(None), "version": lit(0)}
        )
        self.table.replace(user_factors, note=0)

    def refresh(
        self,
        model: FactorModel,
        ratings: DataFrame,
        since: Column,
        reg_param: float = DEFAULT_SETTINGS.reg_param,
    ) -> DataFrame:
        """Upsert factors for users with a rating at or after ``since``, and return those rows.

        New users are included. Each user's factors are solved from their full rating history, with
        the model's item factors held fixed.
        """
        active_users = (
            ratings.filter(col("rated_at") >= since).select("user_id").distinct()
        )
        histories = join_lookup(
            ratings.select(*RATING_COLUMNS), active_users, ["user_id"], "left_semi"
        )
        new_factors = build_normal_equations(
            histories, "user_id", model.items, model.rank, reg_param
        ).solutions()
        version = (self.table.note() or 0) + 1
        self.table.add(new_factors.withColumn("version", lit(version)), note=version)
        return (
            self.table.last_written().filter(col("version") == version).drop("version")
        )

    def read(self) -> DataFrame:
        return self.table.read().select("id", "factors")


def explode_user_factors(user_factors: DataFrame) -> DataFrame:
    """Explode factor vectors into one row per user and 1-based ``component``."""
    return user_factors.select("*", posexplode("factors")).selectExpr(
        "id AS user_id", "pos + 1 AS component", "col AS factor", "n_ratings"
    )
