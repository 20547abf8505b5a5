"""Sort-based exact deduplication, using only DataFrame operations.

Sampled splitters range-partition the normalised bytes, Spark's external sort makes equal texts
adjacent, and each row is compared in full with the previous one. The sort key ends with a salt, so
a large duplicate group spreads over as many buckets as it needs. A second pass compares only the
first and last text of each bucket to merge groups that span bucket boundaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    length,
    lit,
    lower,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from quadrille.llm.corpus import (
    CorpusSize,
    select_rows_by_key,
    row_key,
    stored,
    get_partition_count,
    text_or_empty,
)
from quadrille.llm.splitters import Splitters, to_big_endian
from quadrille.tuning import IntSetting

# Characters ignored by default when comparing texts.
WHITESPACE = " \t\n\x0b\x0c\r"
# Target bytes of text sorted by each task.
BUCKET_BYTES = IntSetting("spark.quadrille.llm.sortBucketBytes", 256 << 20)

_PREFIX_BYTES = 24
_KEY_BYTES = _PREFIX_BYTES + 32 + 8


def find_exact_duplicates(docs: DataFrame, ignore: str = WHITESPACE) -> DataFrame:
    """Group texts that are identical after removing the characters in ``ignore``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the normalised text) and ``row_key``. Each group keeps the row with the most code points,
    with ties broken by the smallest id.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort last in the tie-break. Fully duplicated rows all count towards ``group_size``, and exactly
    one row per group is ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    size = CorpusSize.of(docs)
    splitters = Splitters.sample(
        docs,
        lambda df: _add_sort_key(df, ignore),
        width=_KEY_BYTES,
        n_rows=size.n_rows,
        n_buckets=get_partition_count(spark, size.n_bytes, BUCKET_BYTES.get(spark)),
    )
    runs = stored(
        _number_runs_within_buckets(splitters.partition(_add_sort_key(docs, ignore)))
    )
    # Safe to broadcast: each bucket has at most two boundary runs, and the bucket count is capped.
    joined = runs.join(
        broadcast(_merge_runs_across_buckets(runs)), ["bucket", "run"], "left"
    )
    canonical = coalesce("group_best", "run_best")
    return joined.select(
        "row_key.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("opens_run") & (canonical["bucket"] == col("bucket"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, ignore: str = WHITESPACE) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks ``kept``, with all their columns."""
    return select_rows_by_key(docs, find_exact_duplicates(docs, ignore).filter("kept"))


def _normalize_text(text: Column, ignore: str) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), ignore, text).cast(
        "binary"
    )


def _add_sort_key(docs: DataFrame, ignore: str) -> DataFrame:
    """Add a sort key of prefix, digest and salt. The digest separates texts that share a prefix."""
    normalized_df = docs.select(
        row_key(),
        length(text_or_empty()).alias("length"),
        _normalize_text(text_or_empty(), ignore).alias("content"),
    ).withColumns(
        {
            "leading": expr(f"rpad(content, {_PREFIX_BYTES})"),
            "digest": unhex(sha2("content", 256)),
        }
    )
    salt = to_big_endian(xxhash64("row_key", spark_partition_id()))
    return normalized_df.withColumn("sort_key", concat("leading", "digest", salt))


def _number_runs_within_buckets(bucketed: DataFrame) -> DataFrame:
    """Number each bucket's runs of equal content, keeping content only for its first and last row."""
    precedence = struct(
        (-col("length")).alias("shortness"),
        col("row_key.doc_id").isNull().alias("unnamed"),
        "row_key.doc_id",
        "row_key.text_hash",
        "bucket",
    )
    bucket_window = Window.partitionBy("bucket").orderBy(
        "leading", "digest", "content", "precedence"
    )
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("bucket", "run")
    is_boundary = (
        lag("bucket").over(bucket_window).isNull()
        | lead("bucket").over(bucket_window).isNull()
    )
    return (
        bucketed.withColumn("precedence", precedence)
        .withColumns(
            {
                "opens_run": ~col("content").eqNullSafe(
                    lag("content").over(bucket_window)
                ),
                "boundary_content": when(is_boundary, col("content")),
            }
        )
        .withColumn("run", count_if("opens_run").over(cumulative_window))
        .select(
            *["row_key", "digest", "bucket", "run", "opens_run", "boundary_content"],
            count("*").over(run_window).alias("run_size"),
            F.min("precedence").over(run_window).alias("run_best"),
        )
    )


def _merge_runs_across_buckets(runs: DataFrame) -> DataFrame:
    boundary_runs = runs.filter(col("boundary_content").isNotNull()).dropDuplicates(
        ["bucket", "run"]
    )
    groups = boundary_runs.groupBy("boundary_content").agg(
        F.sum("run_size").alias("group_size"),
        F.min("run_best").alias("group_best"),
        collect_list(struct("bucket", "run")).alias("runs"),
    )
    return groups.select(inline("runs"), "group_size", "group_best")
