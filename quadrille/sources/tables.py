"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "corpus_lines": "line_id bigint, file_name string, text string, written_at timestamp",
    "documents": "doc_id bigint, text string",
    "link_lines": "line_id bigint, line string",
    "page_links": "src string, dst string, crawled_at timestamp",
    "metric_lines": "line_id bigint, dataset string, file_kind string, line string",
    "server_readings": (
        "reading_id bigint, host string, taken_at timestamp, received_at timestamp, "
        "set_name string, latency double, throughput double, features array<double>"
    ),
    "reading_labels": "reading_id bigint, label int, labelled_at timestamp",
    "embeddings": "vec_id bigint, embedding array<float>",
    "rating_lines": "line_id bigint, feed string, line string",
    "movie_lines": "line_id bigint, line string",
    "ratings": (
        "user_id bigint, item_id bigint, rating double, rated_at timestamp, received_at timestamp"
    ),
    "personal_ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "movies": "entry_id bigint, item_id bigint, title string, genres string",
}

# Vector dimensions of a server reading, an embedding and a record in each metrics dataset.
READING_WIDTH = 11
EMBEDDING_WIDTH = 64
DATASET_WIDTHS = {"bivariate": 2, "multivariate": READING_WIDTH}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def create_report_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as metrics for each trained model."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
