"""Incrementally update ALS factors and per-user top-k recommendations from a ratings stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    struct,
)

from quadrille.operators.ordering import top_k_per_group
from quadrille.operators.recommend.als import DEFAULT_SETTINGS, AlsSettings, train
from quadrille.operators.recommend.factors import (
    DEFAULT_TOP_K,
    FactorModel,
    build_normal_equations,
)
from quadrille.operators.recommend.ratings import is_usable, usable
from quadrille.operators.skew import LookupTable
from quadrille.operators.stacking import union_with_source
from quadrille.sources.stored import merge_by_latest
from quadrille.sources.tables import SCHEMAS
from quadrille.streaming.base import FileStream
from quadrille.workspace import checkpoint


class RecommendationStream(FileStream):
    """Maintains each user's top ``k`` unrated items under the stored factors, after every batch.

    The model is retrained on all ratings every ``retrain_every`` batches. Other batches fold in only
    their new items and active users, holding the remaining factors fixed. Active users get recomputed
    recommendations, while inactive users are scored only against the new items. Items outside
    ``catalogue`` are never recommended.
    """

    source_table = "ratings"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        catalogue: DataFrame | None = None,
        retrain_every: int = 24,
        k: int = DEFAULT_TOP_K,
        settings: AlsSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, input_dir, folder)
        self.catalogue = catalogue
        self.retrain_every = retrain_every
        self.k = k
        self.settings = settings
        self.ratings = self._table(
            "ratings", "user_id bigint, item_id bigint, rating double"
        )
        self.quarantine = self._table("quarantine", SCHEMAS[self.source_table])
        # User and item factors share a table so that they are committed atomically.
        self.factors = self._table(
            "factors",
            "side string, id bigint, factors array<float>, batch bigint",
            merge_by_latest(["side", "id"], "batch"),
        )
        self.list_table = self._table(
            "lists",
            "user_id bigint, entries array<struct<place int, item_id bigint, score double>>, "
            "batch bigint",
            merge_by_latest(["user_id"], "batch"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(batch_df.filter(~is_usable()), batch_id)
        self.ratings.add(usable(batch_df), batch_id)
        should_retrain = batch_id % self.retrain_every == 0 or self.lists().isEmpty()
        if should_retrain:
            self._retrain(batch_id)
        else:
            self._fold_in(usable(batch_df), batch_id)

    def model(self) -> FactorModel:
        """Return the current model, with the ``batch`` that last updated each factor vector."""
        factors = self.factors.read()
        users, items = (
            factors.filter(col("side") == s).drop("side") for s in ("user", "item")
        )
        return FactorModel(users, items, self.settings.rank)

    def lists(self) -> DataFrame:
        """Return the current recommendations as ``user_id, place, item_id, score`` rows."""
        return self.list_table.read().select("user_id", inline("entries"))

    def _retrain(self, batch_id: int) -> None:
        all_ratings = self.ratings.read()
        if not self.factors.holds(batch_id):
            trained = train(all_ratings, self.settings)
            self.factors.replace(
                _union_factors_with_batch_id(trained.users, trained.items, batch_id),
                batch_id,
            )
        model = self.model().restricted(items=self.catalogue)
        all_users = model.users.selectExpr("id AS user_id")
        recs = model.top_items(self.k, seen=all_ratings)
        self.list_table.replace(
            _group_recommendations_by_user(recs, all_users, batch_id), batch_id
        )

    def _fold_in(self, new_ratings: DataFrame, batch_id: int) -> None:
        active_users = LookupTable.of(new_ratings.select("user_id").distinct())
        user_history = checkpoint(
            active_users.attach_to(self.ratings.read(), ["user_id"], "left_semi")
        )
        if not self.factors.holds(batch_id):
            self.factors.add(
                _union_factors_with_batch_id(
                    *self._solve(new_ratings, user_history), batch_id
                ),
                batch_id,
            )

        model = self.model().restricted(items=self.catalogue)
        recs = model.restricted(users=active_users.rows).top_items(
            self.k, seen=user_history
        )
        updates = _group_recommendations_by_user(recs, active_users.rows, batch_id)
        new_items = LookupTable.of(model.items.filter(col("batch") == batch_id))
        if new_items.n_rows:
            inactive_user_model = FactorModel(
                model.users.filter(col("batch") < batch_id), new_items.rows, model.rank
            )
            updates = updates.unionByName(
                self._admit(inactive_user_model.top_items(self.k), batch_id)
            )
        self.list_table.add(updates, batch_id)

    def _solve(
        self, new_ratings: DataFrame, user_history: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return factor vectors for the active users and the new items.

        When solving for a new item, users who have no factors yet are given the mean user vector.
        """
        model, settings = self.model(), self.settings

        def solve_factors(
            ratings: DataFrame, id_col: str, fixed_factors: DataFrame
        ) -> DataFrame:
            solutions = build_normal_equations(
                ratings,
                id_col,
                fixed_factors,
                model.rank,
                settings.reg_param,
                implicit=settings.implicit,
            ).solutions()
            return checkpoint(
                solutions.select("id", col("factors").cast("array<float>"))
            )

        known_items = model.items.select("id", "factors")
        new_item_ratings = checkpoint(
            LookupTable.of(known_items.selectExpr("id AS item_id")).attach_to(
                new_ratings, ["item_id"], "left_anti"
            )
        )
        mean_factors = model.users.agg(
            *[avg(col("factors")[i]) for i in range(model.rank)]
        ).first()
        user_factors = (
            new_item_ratings.selectExpr("user_id AS id")
            .distinct()
            .join(model.users, "id", "full" if settings.implicit else "left")
            .select("id", coalesce("factors", lit(list(mean_factors))).alias("factors"))
        )
        new_items = solve_factors(new_item_ratings, "item_id", user_factors)
        return (
            solve_factors(user_history, "user_id", known_items.union(new_items)),
            new_items,
        )

    def _admit(self, new_item_recs: DataFrame, batch_id: int) -> DataFrame:
        """Merge new items into the stored top-k lists, and return only the lists that changed."""
        candidates = union_with_source(
            {"stored": self.lists(), "new": new_item_recs}, "origin"
        ).drop("place")
        top_k_df = top_k_per_group(
            candidates, ["user_id"], [desc("score"), "item_id"], self.k
        )
        return (
            top_k_df.groupBy("user_id")
            .agg(_collect_entries(), bool_or(col("origin") == "new").alias("changed"))
            .filter("changed")
            .select("user_id", "entries", lit(batch_id).alias("batch"))
        )


def _collect_entries() -> Column:
    return collect_list(struct("place", "item_id", "score")).alias("entries")


def _union_factors_with_batch_id(
    users: DataFrame, items: DataFrame, batch_id: int
) -> DataFrame:
    return union_with_source({"user": users, "item": items}, "side").withColumn(
        "batch", lit(batch_id)
    )


def _group_recommendations_by_user(
    recs: DataFrame, users: DataFrame, batch_id: int
) -> DataFrame:
    """Return one row per user, even with no entries, so an upsert replaces the whole previous list."""
    grouped_df = users.join(
        recs.groupBy("user_id").agg(_collect_entries()), "user_id", "left"
    )
    return grouped_df.withColumn("batch", lit(batch_id))
