"""Parsers and writers for the line-based input and output formats.

Each ``parse_*`` function takes a DataFrame with a ``line`` column and adds typed columns and a
rejection ``reason``, which is null for valid lines. No lines are dropped here; see
:mod:`quadrille.sources.quarantine` for how malformed lines are handled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    format_string,
    get,
    lit,
    mode,
    nullif,
    regexp_extract,
    replace,
    size,
    transform,
    trim,
    when,
)

from quadrille.functions import text
from quadrille.functions.numeric import is_finite, is_finite_vector
from quadrille.sources.text import write_lines

# Field separators for measurement files, rating and catalogue files, and adjacency lists.
COMMA = ","
DOUBLE_COLON = "::"
LINK_SEPARATORS = ":,"

# Format string for one line of word count output.
WORD_COUNT_FORMAT = "(%s,%d)"


def parse_features(lines: DataFrame, width: int | Column) -> DataFrame:
    """Parse ``x1,x2,...`` into ``features``, requiring exactly ``width`` finite decimals."""
    return _parse_delimited(
        lines,
        COMMA,
        {"features": text.parse_decimal_array(col("fields"))},
        count_fits=size("fields") == width,
        numbers_fit=is_finite_vector("features", width),
    )


def infer_width(lines: DataFrame) -> int:
    """Return the most common comma-separated field count of non-empty lines, or 0 if there are none."""
    widths_df = lines.filter(col("line") != "").select(
        size(text.fields(col("line"), COMMA)).alias("width")
    )
    return widths_df.agg(mode("width", deterministic=True)).first()[0] or 0


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse a single integer per line into ``label``."""
    return _parse_delimited(
        lines,
        COMMA,
        {"label": text.parse_integer(_get_field(0))},
        count_fits=size("fields") == 1,
        numbers_fit=col("label").isNotNull(),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user::item::rating::epoch_seconds``.

    An invalid timestamp yields a null ``rated_at`` without marking the line as malformed.
    """
    columns = {
        "user_id": text.parse_integer(_get_field(0)),
        "item_id": text.parse_integer(_get_field(1)),
        "rating": text.parse_decimal(_get_field(2)),
        "rated_at": text.parse_epoch_seconds(_get_field(3)),
    }
    return _parse_delimited(
        lines,
        DOUBLE_COLON,
        columns,
        count_fits=size("fields") == 4,
        numbers_fit=_is_valid_rating(),
    )


def parse_comma_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user,item,rating``, ignoring surrounding spaces and extra fields."""
    columns = {
        "user_id": text.parse_integer(trim(_get_field(0))),
        "item_id": text.parse_integer(trim(_get_field(1))),
        "rating": text.parse_decimal(_get_field(2)),
    }
    return _parse_delimited(
        lines,
        COMMA,
        columns,
        count_fits=size("fields") >= 3,
        numbers_fit=_is_valid_rating(),
    )


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Parse ``id::title::genres`` into ``item_id`` and a verbatim ``title``, ignoring other fields."""
    return _parse_delimited(
        lines,
        DOUBLE_COLON,
        {"item_id": text.parse_integer(_get_field(0)), "title": _get_field(1)},
        count_fits=size("fields") >= 2,
        numbers_fit=col("item_id").isNotNull(),
    )


def parse_adjacency(lines: DataFrame, *, tidy: bool = False) -> DataFrame:
    """Parse ``source: link, link`` into ``src`` and trimmed ``links``, splitting on colons and commas.

    By default the source is not trimmed and the empty string is a valid node name. With
    ``tidy``, the source is trimmed and must be non-empty, and empty links are dropped.
    """
    source = _get_field(0)
    links = transform(F.slice("fields", 2, size("fields")), text.strip_name)
    if tidy:
        source = nullif(text.strip_name(source), lit(""))
        links = array_remove(links, "")
    return (
        lines.withColumn("fields", text.fields(col("line"), LINK_SEPARATORS))
        .withColumns({"src": source, "links": links})
        .withColumn("reason", when(col("src").isNull(), "no_source"))
        .drop("fields")
    )


def write_word_counts(counts_df: DataFrame, path: str) -> None:
    """Write ``word`` and ``n`` to a new directory as unordered ``(word,count)`` lines."""
    write_lines(counts_df.select(format_string(WORD_COUNT_FORMAT, "word", "n")), path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read word counts written by :func:`write_word_counts`."""
    pattern = r"(?s)\A\((.*),([0-9]+)\)\z"
    return spark.read.text(path).select(
        regexp_extract("value", pattern, 1).alias("word"),
        regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def _parse_delimited(
    lines: DataFrame,
    separator: str,
    columns: Mapping[str, Column],
    *,
    count_fits: Column,
    numbers_fit: Column,
) -> DataFrame:
    line = col("line")
    reason = (
        when(line.isNull() | (line == ""), "blank")
        .when(~count_fits, "field_count")
        .when(~numbers_fit, "bad_number")
    )
    # Lines never contain a newline, so it can safely replace a separator of any length.
    return (
        lines.withColumn("fields", replace(line, lit(separator), lit("\n")))
        .withColumn("fields", text.fields(col("fields"), "\n"))
        .withColumns(dict(columns))
        .withColumn("reason", reason)
        .drop("fields")
    )


def _get_field(index: int) -> Column:
    return get("fields", index)


def _is_valid_rating() -> Column:
    return col("user_id").isNotNull() & col("item_id").isNotNull() & is_finite("rating")
