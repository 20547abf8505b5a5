"""Merge and remove half-open byte or line ranges within a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from quadrille.operators.skew import LookupTable


def add_removed_spans(
    df: DataFrame, spans: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``removed``: each ``row_key``'s spans merged into sorted, maximal ``start, end`` intervals."""
    starts, ends = col("starts"), col("ends")
    # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    intervals = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    merged_spans = (
        spans.groupBy("row_key")
        .agg(collect_set(struct("start", "end")).alias("spans"), *aggregates)
        .withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        .withColumn("removed", intervals)
        .drop("spans", "starts", "ends")
    )
    joined = LookupTable.unbounded(merged_spans).attach_to(df, ["row_key"], "left")
    return joined.withColumn("removed", coalesce("removed", array()))


def sum_span_lengths(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def get_remaining_parts(
    content: Column, removed: Column, size: Column, slice_fn: Callable[..., Column]
) -> Column:
    """Return the parts of ``content`` outside ``removed``. ``slice_fn`` is ``F.substring`` or ``F.slice``."""
    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], size)

    def extract_parts(value: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: slice_fn(value, start + 1, end - start)
        )

    # Bind the content to a lambda argument so it is evaluated once instead of once per part.
    return transform(array(content), extract_parts)[0]
