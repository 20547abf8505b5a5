"""Exact and approximate word counts over a DataFrame with a ``text`` column.

Words are compared by code point, so matching is case-sensitive and nothing is normalised. Counts
are partially aggregated within each task before the shuffle, so common words do not cause skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    spark_partition_id,
    struct,
    when,
)

from quadrille.functions import text
from quadrille.functions.numeric import bucket
from quadrille.operators.ordering import top_k_per_group, with_running_totals
from quadrille.tuning import INDEX_BYTES, MAX_PARTITIONS
from quadrille.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_metrics,
)

# 2^13 registers give distinct counts a standard error of about 1.2% in 4 KB.
SKETCH_BITS = 13
# A frequent-items sketch that tracks m items has a maximum error of this factor times total / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 128


def tokenize(df: DataFrame, *keep_cols: str, keep_empty: bool = False) -> DataFrame:
    """Explode ``text`` into one row per ``word`` occurrence, retaining ``keep_cols``.

    With ``keep_empty``, the text is first split into lines, and the empty tokens before and between
    each line's delimiters count as the word ``''``. An empty text is treated as one empty line.
    """
    text_col = col("text")
    if not keep_empty:
        return df.select(*keep_cols, explode(text.words(text_col)).alias("word"))
    has_line_breaks = text_col.contains("\n") | text_col.contains("\r")
    lines = when(has_line_breaks, text.lines(text_col)).otherwise(array(text_col))
    word = explode(text.fields(col("_line"), text.WORD_DELIMITERS)).alias("word")
    return df.select(*keep_cols, explode(lines).alias("_line")).select(*keep_cols, word)


def count_words(df: DataFrame, *keys: str, keep_empty: bool = False) -> DataFrame:
    """Count the occurrences ``n`` of each word, grouped by ``keys`` if given."""
    tokens_df = tokenize(df, *keys, keep_empty=keep_empty)
    return tokens_df.groupBy(*keys, "word").agg(count("*").alias("n"))


def build_inverted_index(documents_df: DataFrame) -> DataFrame:
    """Return the count ``n`` and sorted, zero-based ``line_numbers`` for each ``word`` and ``doc_id``.

    Tokenisation matches :func:`tokenize` with ``keep_empty``, except that an empty document has no lines.
    """
    spark = documents_df.sparkSession
    documents_df, metrics = materialize_with_metrics(
        documents_df.select("doc_id", "text"), n=F.sum(octet_length("text"))
    )
    # Tokens take far more memory than the raw text, so limit each block to what a task can group in memory.
    min_blocks = math.ceil((metrics["n"] or 0) / INDEX_BYTES.get(spark))
    n_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    # Shuffle before tokenising, since the raw text is several times smaller than its index entries.
    return (
        documents_df.withColumn("block", bucket(n_blocks, "doc_id"))
        .repartitionById(min(n_blocks, MAX_PARTITIONS), "block")
        .select(
            "block",
            "doc_id",
            posexplode(text.lines(col("text"))).alias("number", "line"),
        )
        .withColumn("words", text.fields(col("line"), text.WORD_DELIMITERS))
        .drop("line")
        .groupBy("block")
        .applyInArrow(
            _index_block,
            f"word string, doc_id {id_type}, n bigint, line_numbers array<int>",
        )
    )


def _index_block(lines: pa.Table) -> pa.Table:
    """Index one block using dictionary-encoded words. Grouping them as Spark rows would sort twice and spill."""
    words = pc.list_flatten(lines["words"]).combine_chunks().dictionary_encode()
    doc_ids = lines["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    row_indices = pc.list_parent_indices(lines["words"]).to_numpy()
    pair_keys = (
        words.indices.to_numpy().astype(np.int64) * len(lines)
        + doc_ids.indices.to_numpy()[row_indices]
    )
    line_numbers = lines["number"].to_numpy()[row_indices]
    order = np.lexsort((line_numbers, pair_keys))
    pair_keys = pair_keys[order]
    line_numbers = line_numbers[order]

    is_new_entry = np.diff(pair_keys, prepend=-1) != 0
    is_new_line = is_new_entry | (np.diff(line_numbers, prepend=-1) != 0)
    word_codes, doc_codes = np.divmod(pair_keys[is_new_entry], len(lines))
    offsets = np.flatnonzero(np.append(is_new_entry[is_new_line], True)).astype(
        np.int32
    )
    return pa.table(
        {
            "word": words.dictionary.take(word_codes),
            "doc_id": doc_ids.dictionary.take(doc_codes),
            "n": np.diff(np.flatnonzero(np.append(is_new_entry, True))),
            "line_numbers": pa.ListArray.from_arrays(
                offsets, line_numbers[is_new_line]
            ),
        }
    )


def count_words_and_documents(documents_df: DataFrame) -> DataFrame:
    """Return each word's total count ``n`` and document frequency ``n_docs``, one document per input row.

    Each document emits both its words and its distinct words, so a single shuffle by word produces
    both counts without shuffling (document, word) pairs.
    """
    all_and_distinct_words = array("words", array_distinct("words"))
    return (
        documents_df.select(text.words(col("text")).alias("words"))
        .select(posexplode(all_and_distinct_words).alias("is_distinct", "words"))
        .select("is_distinct", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.sum(1 - col("is_distinct")).alias("n"),
            F.sum("is_distinct").alias("n_docs"),
        )
    )


def get_top_words(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per ``key``, with their share of the group's word count."""
    counts_df = checkpoint(count_words(df, key))
    totals_df = counts_df.groupBy(key).agg(F.sum("n").alias("total"))
    top_words_df = top_k_per_group(counts_df, [key], [desc("n"), "word"], k)
    share = (col("n") / col("total")).alias("share")
    return top_words_df.join(totals_df, key).select(key, "place", "word", "n", share)


def rank_by_frequency(counts_df: DataFrame) -> DataFrame:
    """Rank words by frequency, adding each word's rank (``place``) and cumulative share (``coverage``)."""
    counts_df, metrics = checkpoint_with_metrics(counts_df, total=F.sum("n"))
    ranked_df = with_running_totals(
        counts_df, [], [desc("n"), "word"], {"place": lit(1), "covered": col("n")}
    )
    coverage = col("covered") / lit(metrics["total"])
    return ranked_df.select("word", "n", "place", coverage.alias("coverage"))


def build_adjacent_word_links(df: DataFrame) -> DataFrame:
    """Build edges in both directions between adjacent words, with the bigram count as ``weight``."""
    n_bigrams = greatest(size("words") - 1, lit(0))
    bigrams = arrays_zip(
        F.slice("words", 1, n_bigrams).alias("first"),
        F.slice("words", 2, n_bigrams).alias("second"),
    )
    bidirectional_edges = array(
        struct(col("first").alias("src"), col("second").alias("dst")),
        struct(col("second").alias("src"), col("first").alias("dst")),
    )
    bigram_counts_df = (
        df.select(text.words(col("text")).alias("words"))
        .select(inline(bigrams))
        .groupBy("first", "second")
        .agg(count("*").alias("weight"))
    )
    return checkpoint(bigram_counts_df).select(inline(bidirectional_edges), "weight")


def build_vocabulary_sketches(df: DataFrame, key: str) -> DataFrame:
    """Compute the exact word count ``n_words`` and a HyperLogLog ``sketch`` of the words per ``key``."""
    return (
        tokenize(df, key)
        .groupBy(key)
        .agg(
            count("*").alias("n_words"),
            hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_size(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by ``keys`` into a total ``n_words`` and an approximate ``n_distinct``."""
    return sketches_df.groupBy(*keys).agg(
        coalesce(F.sum("n_words"), lit(0)).alias("n_words"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    )


def frequent_words(df: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the words that make up at least ``share`` of the text, in one pass with bounded memory.

    The error in ``n_estimate`` is at most ``n_total * share / 4``, so no word below ``share / 2`` is
    reported. Sketches are merged in two stages to keep each merge small.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (share / 4))
    max_results = math.ceil(2 / share)
    sketches_df = (
        tokenize(
            df.withColumn("group", spark_partition_id() % _SKETCH_MERGE_GROUPS), "group"
        )
        .groupBy("group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
        )
    )
    # The constant grouping key is required: without it, Spark fails on a partition that holds no sketch.
    merged_df = sketches_df.groupBy(lit("corpus")).agg(
        F.sum("n").alias("n_total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged_df.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")), "n_total"
        )
        .toDF("word", "n_estimate", "n_total")
        .filter(col("n_estimate") >= 0.75 * share * col("n_total"))
    )
