"""Read and write text files as DataFrames with one row per line."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from quadrille import filesystem
from quadrille.operators.skew import join_lookup
from quadrille.tuning import MAX_PARTITIONS, settings
from quadrille.workspace import create_output_folder

# Sort key that orders lines by file name, then by position within the file.
POSITION_COLUMNS = ("file", "split_start", "scan_order")

_BYTE_ORDER_MARK = "\ufeff"
_ROWS_PER_PARTITION_ID = 1 << 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, directory or glob into one row per ``line``, with :data:`POSITION_COLUMNS`."""
    return spark.read.text(path).select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_order"),
    )


def with_line_numbers(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``row_id`` in file order within each ``keys`` group, without a full sort.

    Only one summary row per file split is sorted. A line's number is its offset within its split plus
    the line counts of the preceding splits. ``lines`` must be the complete, materialized output of
    :func:`read_lines`, because two scans of the same files may split them differently.
    """
    split_keys = [*keys, "file", "split_start"]
    split_window = Window.partitionBy(*keys).orderBy("file", "split_start")
    lines_before = F.sum("n").over(split_window) - col("n")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n"), F.min("scan_order").alias("first"))
        .select(*split_keys, (lines_before - col("first")).alias("shift"))
    )
    joined_df = join_lookup(lines, split_offsets, split_keys)
    return joined_df.withColumn("row_id", col("scan_order") + col("shift")).drop(
        "shift"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text to a staging directory, then rename it to ``path``."""
    spark = lines.sparkSession
    filesystem.require_absent(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_unfinished-{name}-{uuid.uuid4().hex}")
    lines.write.text(staging_path)
    filesystem.rename(spark, staging_path, path)


def restore_text_files(archive_df: DataFrame, *, ordered: bool = False) -> str:
    """Write archived lines back to text files in a temporary directory, and return its path.

    A null ``line`` is written as an empty line. With ``ordered``, the output is sorted by ``line_id``.
    """
    if ordered:
        archive_df = archive_df.select("line_id", "line").orderBy("line_id")
    line = coalesce("line", lit(""))
    # Readers strip a BOM at the start of a file, so prepend a second one when it is part of the data.
    is_first_line = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID == 0
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    path = (
        f"{create_output_folder(archive_df.sparkSession, 'restored', keep=False)}/lines"
    )
    # Files are read in name order, which matches write order only if part numbers have equal width.
    n_files = min(
        int(archive_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_PARTITIONS,
    )
    write_conf = {
        "spark.sql.shuffle.partitions": n_files,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_files,
        "spark.sql.files.maxRecordsPerFile": 0,
    }
    with settings(archive_df.sparkSession, write_conf):
        archive_df.select(escaped_line).write.text(path)
    return path
