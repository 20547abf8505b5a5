"""Load text files as typed DataFrames. Each file is read and parsed once, even if reused."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from quadrille.operators.graph.links import build_edge_table
from quadrille.operators.recommend.catalogue import get_latest_entries
from quadrille.operators.recommend.ratings import RATING_COLUMNS
from quadrille.operators.stacking import union_with_source, union_all
from quadrille.sources import formats
from quadrille.sources.quarantine import LENIENT, QuarantinePolicy
from quadrille.sources.text import POSITION_COLUMNS, read_lines
from quadrille.workspace import (
    checkpoint_with_metrics,
    write_scratch_table,
    write_table,
)

log = logging.getLogger(__name__)


def load_adjacency(
    spark: SparkSession,
    path: str,
    quarantine: QuarantinePolicy = LENIENT,
    *,
    tidy: bool = False,
) -> DataFrame:
    """Load an adjacency list as one ``src, links`` row per line."""
    parsed = formats.parse_adjacency(read_lines(spark, path), tidy=tidy)
    return quarantine.screen(parsed).select("src", "links")


def load_edges(
    spark: SparkSession, path: str, quarantine: QuarantinePolicy = LENIENT
) -> DataFrame:
    """Load adjacency lists as a cleaned edge table, merging lines with the same source."""
    return build_edge_table(load_adjacency(spark, path, quarantine, tidy=True))


def load_measurements(
    spark: SparkSession,
    feature_files: Mapping[str, tuple[str, int]],
    label_files: Mapping[str, str] | None = None,
    quarantine: QuarantinePolicy = LENIENT,
) -> dict[str, DataFrame]:
    """Load feature files, given as ``name: (path, width)``, and label files in a single job.

    Returns one DataFrame per name, with ``row_id`` and either ``features`` or ``label``. ``row_id``
    is the zero-based line number, counting malformed lines.
    """
    parsed = {
        name: formats.parse_features(read_lines(spark, path), width)
        for name, (path, width) in feature_files.items()
    }
    for name, path in (label_files or {}).items():
        parsed[name] = formats.parse_labels(read_lines(spark, path))
    valid_df = quarantine.screen(
        union_with_source(parsed, "input"), number_by=["input"]
    )
    return {
        name: valid_df.filter(col("input") == name).select(
            "row_id", "features" if name in feature_files else "label"
        )
        for name in parsed
    }


def load_features(
    spark: SparkSession,
    path: str,
    quarantine: QuarantinePolicy = LENIENT,
    *,
    width: int | None = None,
) -> DataFrame:
    """Load a feature file as ``row_id, features``. ``width`` defaults to the most common field count."""
    width = width or formats.infer_width(read_lines(spark, path))
    return load_measurements(spark, {"points": (path, width)}, quarantine=quarantine)[
        "points"
    ]


def load_labels(
    spark: SparkSession, path: str, quarantine: QuarantinePolicy = LENIENT
) -> DataFrame:
    """Load a label file as ``row_id, label``."""
    return load_measurements(spark, {}, {"labels": path}, quarantine)["labels"]


@dataclass(frozen=True)
class LabelJoinResult:
    """Points joined to labels by line number, with the count of unmatched rows on each side."""

    pairs: DataFrame
    n_unlabelled_points: int
    n_unused_labels: int


def join_labels(points: DataFrame, labels: DataFrame) -> LabelJoinResult:
    """Join points and labels on ``row_id``."""
    joined_df, unmatched_counts = checkpoint_with_metrics(
        points.join(labels, "row_id", "full"),
        n_unlabelled_points=count_if(col("label").isNull()),
        n_unused_labels=count_if(col("features").isNull()),
    )
    log.info(
        "%(n_unlabelled_points)d points and %(n_unused_labels)d labels have no partner",
        unmatched_counts,
    )
    return LabelJoinResult(
        joined_df.dropna(subset=["features", "label"]), **unmatched_counts
    )


def load_rating_feeds(
    spark: SparkSession,
    paths: Mapping[str, str],
    quarantine: QuarantinePolicy = LENIENT,
) -> DataFrame:
    """Load ``user::item::rating::time`` files, given as ``feed: path``, into one DataFrame."""
    parsed = {
        feed: formats.parse_ratings(read_lines(spark, path))
        for feed, path in paths.items()
    }
    return quarantine.screen(union_with_source(parsed, "feed")).select(
        "feed", *RATING_COLUMNS, "rated_at"
    )


def load_ratings(
    spark: SparkSession, path: str, quarantine: QuarantinePolicy = LENIENT
) -> DataFrame:
    """Load a ``user::item::rating::time`` file."""
    return load_rating_feeds(spark, {"ratings": path}, quarantine).drop("feed")


def load_comma_ratings(
    spark: SparkSession, path: str, quarantine: QuarantinePolicy = LENIENT
) -> DataFrame:
    """Load a ``user,item,rating`` file as a sparse rating matrix."""
    parsed = formats.parse_comma_ratings(read_lines(spark, path))
    return quarantine.screen(parsed).select(*RATING_COLUMNS)


def load_catalogue(
    spark: SparkSession, path: str, quarantine: QuarantinePolicy = LENIENT
) -> DataFrame:
    """Load an ``id::title::genres`` file, returning each item's last ``title`` and its ``n_lines``."""
    entries = quarantine.screen(formats.parse_catalogue(read_lines(spark, path)))
    return get_latest_entries(entries, POSITION_COLUMNS).withColumnRenamed(
        "n_entries", "n_lines"
    )


@dataclass(frozen=True)
class ValidationResult:
    """The persisted rejected lines and the per-file ``n_accepted`` and ``n_rejected`` counts."""

    rejected: DataFrame
    tally: DataFrame


def validate(
    parsed_dfs: Sequence[DataFrame], id_columns: Sequence[str], output_path: str
) -> ValidationResult:
    """Report every line that would fail a job in strict mode, without running the job.

    Each DataFrame must come from a parser in :mod:`quadrille.sources.formats` and have a ``file`` column.
    """
    rejected_line = when(col("reason").isNotNull(), col("line")).alias("line")
    results = [
        df.select("file", *id_columns, rejected_line, "reason") for df in parsed_dfs
    ]
    results = write_scratch_table(union_all(results))
    counts_by_file = results.groupBy("file").agg(
        count_if(col("reason").isNull()).alias("n_accepted"),
        count("reason").alias("n_rejected"),
    )
    return ValidationResult(
        write_table(
            results.filter(col("reason").isNotNull()), f"{output_path}/quarantine"
        ),
        write_table(counts_by_file, f"{output_path}/tally"),
    )
