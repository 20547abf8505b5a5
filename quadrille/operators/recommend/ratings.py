"""Cleaning, splitting and summary statistics for ``user_id, item_id, rating`` DataFrames."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    lit,
    md5,
    when,
)

from quadrille.functions.numeric import is_finite, root_mean_square
from quadrille.operators.ordering import with_previous_value, with_row_number
from quadrille.operators.skew import join_lookup

RATING_COLUMNS = ("user_id", "item_id", "rating")
SEED = 42
# Fraction of user-item pairs assigned to each split.
SPLIT_FRACTIONS = {"train": 0.6, "validation": 0.2, "test": 0.2}
# Minimum rating that counts as a like.
LIKE_THRESHOLD = 4.0


def is_usable() -> Column:
    return col("user_id").isNotNull() & col("item_id").isNotNull() & is_finite("rating")


def usable(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and item ids and a finite rating. Does not deduplicate."""
    return ratings.filter(is_usable())


def _with_hash_bucket(
    ratings: DataFrame,
    output_col: str,
    labels: Sequence[Any],
    upper_bounds: Sequence[float],
    seed: int,
) -> DataFrame:
    """Assign each pair the first label whose upper bound exceeds its hash, or else the last label.

    The hash is the first 32 bits of an MD5 digest, scaled to [0, 1). It depends only on the seed and
    the pair, not on row order or partitioning, and is reproducible in any engine.
    """
    # Fixed-width hex strings sort in numeric order, so the digest can be compared without parsing.
    hex_bounds = [
        f"{math.ceil(bound * 2**32):08x}" if bound < 1 else "g"
        for bound in upper_bounds
    ]
    conditions = [col(output_col) < hex_bound for hex_bound in hex_bounds]
    label = coalesce(*map(when, conditions, labels), lit(labels[-1]))
    digest = md5(concat_ws(":", lit(seed), "user_id", "item_id"))
    return ratings.withColumn(output_col, digest).withColumn(output_col, label)


def with_folds(ratings: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign each user-item pair a ``fold`` from 0 to ``n_folds - 1``."""
    upper_bounds = [fold / n_folds for fold in range(1, n_folds)]
    return _with_hash_bucket(
        ratings.select(*RATING_COLUMNS), "fold", range(n_folds), upper_bounds, seed
    )


def split(
    ratings: DataFrame,
    personal_ratings: DataFrame | None = None,
    seed: int = SEED,
    shares: Mapping[str, float] = SPLIT_FRACTIONS,
) -> DataFrame:
    """Assign each user-item pair to a split (``set_name``); ``personal_ratings`` always go to ``train``."""
    df = ratings.select(*RATING_COLUMNS, lit(False).alias("is_personal"))
    split_df = _with_hash_bucket(
        df, "set_name", list(shares), list(accumulate(shares.values()))[:-1], seed
    )
    if personal_ratings is None:
        return split_df
    return split_df.union(
        personal_ratings.select(*RATING_COLUMNS, lit(True), lit("train"))
    )


def in_split(name: str) -> Column:
    return col("set_name") == name


def to_implicit_feedback(ratings: DataFrame) -> DataFrame:
    """Convert to implicit feedback by keeping the highest positive rating per user-item pair."""
    positive = ratings.filter(col("rating") > 0)
    return positive.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))


def with_recency_rank(ratings: DataFrame) -> DataFrame:
    """Rank each user's ratings in a ``place`` column, newest first and null timestamps last."""
    newest_first = [desc_nulls_last("rated_at"), "item_id", "rating"]
    return with_row_number(ratings, ["user_id"], newest_first, "place", ties=True)


def build_item_transitions(ratings: DataFrame) -> DataFrame:
    """Return a ``src, dst`` edge each time a user rates two different items consecutively."""
    timestamped = ratings.filter(col("rated_at").isNotNull()).select(
        "user_id", "rated_at", "item_id"
    )
    transitions = with_previous_value(
        timestamped, ["user_id"], ["rated_at", "item_id"], "item_id", "src"
    )
    return transitions.select("src", col("item_id").alias("dst")).filter(
        col("src") != col("dst")
    )


def compute_user_residual_stats(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean and RMS of each user's residuals (rating minus item mean)."""
    ratings = ratings.select(*RATING_COLUMNS)
    item_means = ratings.groupBy("item_id").agg(avg("rating").alias("item_mean"))
    residual = col("rating") - col("item_mean")
    return (
        join_lookup(ratings, item_means, ["item_id"])
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            avg(residual).alias("mean_residual"),
            root_mean_square(residual).alias("rms_residual"),
        )
    )
