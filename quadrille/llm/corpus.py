"""The document schema, row key and helpers shared by all corpus operators.

A document table has ``doc_id``, ``text`` and any other columns. Ids may be null or duplicated, so
results identify a row by its ``row_key``, a composite of the id and a hash of the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from quadrille.operators.ordering import top_k_per_group
from quadrille.tuning import MAX_PARTITIONS, settings
from quadrille.workspace import write_scratch_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{folder}/documents.parquet")


def row_key() -> Column:
    """Build the composite key of id and text hash. It sorts by id, with nulls first."""
    # Match the nullability of a stored key, so that joining to one needs no extra shuffle.
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE).alias("row_key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


@dataclass(frozen=True)
class CorpusSize:
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusSize:
        """Count rows and estimate bytes, adding a per-row overhead so that empty texts count too."""
        row_bytes = octet_length(text_or_empty()).cast("bigint") + 32
        n_rows, n_bytes = docs.agg(count("*"), F.sum(row_bytes)).first()
        return cls(n_rows, n_bytes or 0)


def get_partition_count(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return the shuffle partition count, increased if a task would exceed ``size_per_task``.

    The result is capped at ``MAX_PARTITIONS``.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(shuffle_partitions, math.ceil(total_size / size_per_task)), MAX_PARTITIONS
    )


def stored(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a scratch table, and clean up its upstream shuffle files."""
    with settings(
        frame.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return write_scratch_table(frame)


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Alias the input columns by position to avoid name collisions, and append ``working_cols``."""
    escaped_names = [name.replace("`", "``") for name in docs.columns]
    return docs.select(
        *[col(f"`{name}`").alias(f"_{i}") for i, name in enumerate(escaped_names)],
        *working_cols,
    )


def restore_columns(frame: DataFrame, docs: DataFrame, *added_cols: str) -> DataFrame:
    """Undo :func:`stash_columns` and append ``added_cols``, replacing columns of the same name."""
    original_cols = [
        col(f"_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    ]
    return frame.select(*original_cols, *added_cols)


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys_df``.

    Rows with the same key are deduplicated deterministically by a hash of their non-text columns.
    """
    non_text_cols = [
        f"_{i}" for i, name in enumerate(docs.columns) if name.lower() != "text"
    ]
    keyed_df = stash_columns(docs, row_key()).withColumn(
        "rest", xxhash64(to_json(struct(*non_text_cols)))
    )
    deduped_df = top_k_per_group(keyed_df, ["row_key"], ["rest"], 1)
    return restore_columns(
        deduped_df.join(keys_df.select("row_key"), "row_key", "left_semi"), docs
    )
