"""Item catalogue operations: deduplication, title lookups and top items per genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    max_by,
    split,
    struct,
)

from quadrille.operators.ordering import top_k_per_group
from quadrille.operators.skew import join_lookup


def get_latest_entries(
    entries: DataFrame,
    order: Sequence[str] = ("entry_id",),
    keep: Sequence[str] = ("title",),
) -> DataFrame:
    """Deduplicate by ``item_id``, returning the latest entry's ``keep`` columns and ``n_entries``."""
    latest_entry = max_by(struct(*keep), struct(*order))
    return (
        entries.filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(latest_entry.alias("entry"), count("*").alias("n_entries"))
        .select("item_id", "entry.*", "n_entries")
    )


def with_titles(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join ``title`` from the output of :func:`get_latest_entries`; null for unmatched items."""
    return join_lookup(df, catalogue.select("item_id", "title"), ["item_id"], "left")


def top_items_per_genre(
    ratings: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` items in each genre by number of distinct raters."""
    item_stats = ratings.groupBy("item_id").agg(
        count_distinct("user_id").alias("n_users"), avg("rating").alias("mean_rating")
    )
    genres = array_distinct(array_remove(split("genres", r"\|"), ""))
    item_genres = catalogue.join(item_stats, "item_id").withColumn(
        "genre", explode(genres)
    )
    return top_k_per_group(
        item_genres, ["genre"], [desc("n_users"), "item_id"], k
    ).select("genre", "place", "item_id", "title", "n_users", "mean_rating")
