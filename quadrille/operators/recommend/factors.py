"""Matrix factorization models stored as two DataFrames, with prediction and top-k recommendation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    nvl,
    sequence,
    sqrt,
    transform,
    try_divide,
)

from quadrille import filesystem
from quadrille.functions.arrays import to_lists, to_matrix
from quadrille.functions.numeric import dot
from quadrille.operators.recommend.probed_products import approx_top_k_dot_products
from quadrille.operators.recommend.top_products import top_products
from quadrille.operators.skew import (
    HotKeys,
    LookupTable,
    join_lookup,
    join_lookups,
    find_hot_keys,
)
from quadrille.tuning import MAX_PARTITIONS, get_num_user_blocks
from quadrille.workspace import materialize_with_metrics, run_concurrently

DEFAULT_TOP_K = 10


@dataclass(frozen=True)
class FactorModel:
    """A matrix factorization model.

    ``users`` and ``items`` each have a unique ``id`` and ``factors`` of length ``rank``.
    A prediction is the unclipped dot product of a user vector and an item vector.
    """

    users: DataFrame
    items: DataFrame
    rank: int

    def save(self, path: str) -> FactorModel:
        """Write the model to a new directory and return the model reloaded from it."""
        spark = self.users.sparkSession
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")
        # Write the metadata last so that a partially saved model cannot be loaded.
        schemas = {
            "users": self.users.schema.toDDL(),
            "items": self.items.schema.toDDL(),
        }
        filesystem.write_json(
            spark, f"{path}/model.json", {"rank": self.rank, **schemas}
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        metadata = filesystem.read_json(spark, f"{path}/model.json")
        users, items = (
            spark.read.schema(metadata[side]).parquet(f"{path}/{side}")
            for side in ("users", "items")
        )
        return cls(users, items, metadata["rank"])

    def restricted(
        self, *, users: DataFrame | None = None, items: DataFrame | None = None
    ) -> FactorModel:
        """Return the model filtered to the given ``user_id`` and ``item_id`` values."""

        def filter_by_ids(
            vectors: DataFrame, ids_df: DataFrame | None, key: str
        ) -> DataFrame:
            if ids_df is None:
                return vectors
            return vectors.join(
                ids_df.select(col(key).alias("id")).distinct(), "id", "left_semi"
            )

        return FactorModel(
            filter_by_ids(self.users, users, "user_id"),
            filter_by_ids(self.items, items, "item_id"),
            self.rank,
        )

    def with_known_user(self, df: DataFrame) -> DataFrame:
        """Keep only the rows whose ``user_id`` has a factor vector."""
        return join_lookup(
            df, self.users.selectExpr("id AS user_id"), ["user_id"], "left_semi"
        )

    @cached_property
    def _lookups(self) -> dict[str, LookupTable]:
        return {
            f"{side}_id": LookupTable.of(
                vectors.selectExpr(f"id AS {side}_id", f"factors AS {side}_factors")
            )
            for side, vectors in (("user", self.users), ("item", self.items))
        }

    def predict(
        self, pairs: DataFrame, hot_keys: Mapping[str, HotKeys] | None = None
    ) -> DataFrame:
        """Add a ``prediction`` column, which is null where the user or item has no factor vector.

        Pass precomputed ``hot_keys`` for ``user_id`` and ``item_id`` to skip hot key detection.
        """
        joined = join_lookups(pairs, self._lookups, "left", hot_keys)
        prediction = dot(col("user_factors"), col("item_factors"), self.rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def top_items(
        self,
        k: int = DEFAULT_TOP_K,
        *,
        seen: DataFrame | None = None,
        **search_options: Any,
    ) -> DataFrame:
        """Return the top ``k`` items per user, excluding the ``user_id, item_id`` pairs in ``seen``.

        ``search_options`` accepts the precision options of :func:`top_products`.
        """
        return _search_top_k(
            self.users, "user_id", self.items, "item_id", k, seen, search_options
        )

    def nearly_top_items(
        self, k: int = DEFAULT_TOP_K, **search_options: Any
    ) -> DataFrame:
        """Approximate :meth:`top_items` at lower cost by scoring only the top-ranked item clusters.

        Returned scores are exact. ``search_options`` is passed to :func:`approx_top_k_dot_products`.
        """
        top_k_df = approx_top_k_dot_products(
            self.users, self.items, k, **search_options
        )
        return top_k_df.toDF("user_id", "place", "item_id", "score")

    def top_users(
        self,
        k: int = DEFAULT_TOP_K,
        *,
        seen: DataFrame | None = None,
        **search_options: Any,
    ) -> DataFrame:
        """Return the top ``k`` users per item. See :meth:`top_items` for the options."""
        return _search_top_k(
            self.items, "item_id", self.users, "user_id", k, seen, search_options
        )

    def similar_items(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each item's ``k`` nearest neighbours by cosine ``similarity`` (0 for a zero vector)."""
        norm = sqrt(dot(col("factors"), col("factors"), self.rank))
        unit_vector = transform(
            "factors", lambda x: nvl(try_divide(x, "length"), lit(0.0))
        )
        normalized = self.items.withColumn("length", norm).select(
            "id", unit_vector.alias("factors")
        )
        self_pairs = self.items.selectExpr("id AS query", "id AS candidate")
        nearest = top_products(normalized, normalized, k, exclude=self_pairs)
        return nearest.toDF("item_id", "place", "other_item_id", "similarity")


def predict_each(
    models: Sequence[FactorModel],
    pairs: DataFrame,
    hot_keys: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Run :meth:`FactorModel.predict` for several models with the same rank, users and items.

    The pairs are joined only once, then exploded to one row per model. The ``model`` column holds
    the index into ``models``.
    """
    model_lookups = run_concurrently(
        pairs.sparkSession, lambda model: model._lookups, models
    )

    def merge_lookups(side: str) -> LookupTable:
        key = f"{side}_id"
        factor_cols = [f"factors_{i}" for i in range(len(models))]
        side_lookups = [lookups[key] for lookups in model_lookups]
        dfs = (
            lookup.rows.toDF(key, name)
            for lookup, name in zip(side_lookups, factor_cols, strict=True)
        )
        wide_df = reduce(lambda left, right: left.join(right, key), dfs)
        merged_df = wide_df.select(key, array(*factor_cols).alias(f"{side}_factors"))
        return LookupTable(
            merged_df,
            side_lookups[0].n_rows,
            sum(lookup.n_bytes for lookup in side_lookups),
        )

    sides = ("user", "item")
    exploded = (
        join_lookups(
            pairs,
            {f"{side}_id": merge_lookups(side) for side in sides},
            "left",
            hot_keys,
        )
        .withColumn("model", explode(sequence(lit(0), lit(len(models) - 1))))
        .withColumns(
            {f"{side}_factors": get(f"{side}_factors", "model") for side in sides}
        )
    )
    prediction = dot(col("user_factors"), col("item_factors"), models[0].rank)
    return exploded.select(*pairs.columns, "model", prediction.alias("prediction"))


def _search_top_k(
    queries: DataFrame,
    query_key: str,
    candidates: DataFrame,
    candidate_key: str,
    k: int,
    seen: DataFrame | None,
    search_options: dict[str, Any],
) -> DataFrame:
    if seen is not None:
        seen = seen.select(query_key, candidate_key).toDF("query", "candidate")
    top_k_df = top_products(queries, candidates, k, exclude=seen, **search_options)
    return top_k_df.toDF(query_key, "place", candidate_key, "score")


@dataclass(frozen=True)
class NormalEquations:
    """One small linear system per ``id``, as a row of ``n_ratings``, ``triangle`` and ``targets``."""

    rows: DataFrame
    solver: Callable[[str, str, str], Column]

    def solve_for(self, rhs_col: str) -> Column:
        """Solve each row's system using the column ``rhs_col`` as the right-hand side."""
        return self.solver("n_ratings", "triangle", rhs_col)

    def solutions(self) -> DataFrame:
        """Return ``id``, ``n_ratings`` and the least-squares ``factors``."""
        return self.rows.select(
            "id", "n_ratings", self.solve_for("targets").alias("factors")
        )


def build_normal_equations(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    rank: int,
    reg_param: float,
    *,
    implicit: bool = False,
) -> NormalEquations:
    """Build the normal equations per ``key`` (``user_id`` or ``item_id``), with the other side fixed.

    The L2 penalty is ``reg_param`` times ``n_ratings``, and ratings with no match in
    ``fixed_factors`` are ignored. The equations are summed with a standard aggregation, so each user
    or item reduces to one small row however many ratings it has. A rating is much smaller than its
    expanded terms, so only hot keys are pre-aggregated before the shuffle.

    With ``implicit``, a positive rating ``r`` has target 1 and weight ``1 + r``, and every unrated
    pair has target 0 and weight 1.
    """
    join_key = {"user_id": "item_id", "item_id": "user_id"}[key]
    fixed_factors = fixed_factors.selectExpr(
        f"id AS {join_key}", *[f"double(factors[{i}]) AS x{i}" for i in range(rank)]
    )
    tril = np.tril_indices(rank)
    products = [f"x{i} * x{j}" for i, j in zip(*tril, strict=True)]
    weight, target = ("rating", "(1 + rating)") if implicit else ("1", "rating")
    global_gram = 0.0
    if implicit:
        sums = fixed_factors.selectExpr(
            *[f"coalesce(sum({product}), 0)" for product in products]
        ).first()
        global_gram = np.array(sums)

    def solve(n_ratings: pa.Array, triangles: pa.Array, targets: pa.Array) -> pa.Array:
        systems = np.empty((len(n_ratings), rank, rank))
        entries = to_matrix(triangles, len(products)) + global_gram
        systems[:, tril[0], tril[1]] = systems[:, tril[1], tril[0]] = entries
        systems += reg_param * n_ratings.to_numpy()[:, None, None] * np.eye(rank)
        return to_lists(
            np.linalg.solve(systems, to_matrix(targets, rank)[..., None])[..., 0]
        )

    def build_sums_sql(terms: list[str]) -> str:
        return "array(" + ", ".join(f"sum({term})" for term in terms) + ")"

    def aggregate_terms(df: DataFrame) -> DataFrame:
        return df.groupBy(col(key).alias("id")).agg(
            count("*").alias("n_ratings"),
            expr(
                build_sums_sql([f"{weight} * {product}" for product in products])
            ).alias("triangle"),
            expr(build_sums_sql([f"{target} * x{i}" for i in range(rank)])).alias(
                "targets"
            ),
        )

    ratings, metrics = materialize_with_metrics(
        ratings.select(key, join_key, "rating"), n=count("*")
    )
    n_partitions = min(
        get_num_user_blocks(ratings.sparkSession, metrics["n"]), MAX_PARTITIONS
    )
    lookup = LookupTable.of(fixed_factors)
    hot_keys = find_hot_keys(ratings, [key])
    non_hot_df = ratings.filter(~hot_keys.matches) if hot_keys else ratings
    joined = lookup.attach_around(
        non_hot_df, [join_key], lambda df: df.repartition(n_partitions, key)
    )
    equations = aggregate_terms(joined)
    if hot_keys:
        equations = equations.union(
            aggregate_terms(
                lookup.attach_to(ratings.filter(hot_keys.matches), [join_key])
            )
        )
    return NormalEquations(equations, arrow_udf(solve, "array<double>"))
