"""Queries over the text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quadrille.jobs.word_count import count_words_in_files
from quadrille.operators import words
from quadrille.operators.graph.page_rank import page_rank
from quadrille.operators.stacking import union_with_source
from quadrille.sources.replay import ReplayFeed
from quadrille.sources.tables import read_table
from quadrille.sources.text import restore_text_files
from quadrille.streaming.words import WordCountStream
from quadrille.tuning import settings
from quadrille.workspace import create_output_folder, write_table

# Number of per-file sketches a task holds in memory before falling back to sort-based aggregation.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 8_192
}


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the word count job on the corpus as text files and return its output."""
    lines_df = (
        read_table(spark, folder, "corpus_lines").selectExpr("text AS line").dropna()
    )
    return count_words_in_files(
        spark,
        restore_text_files(lines_df),
        f"{create_output_folder(spark, 'word-count')}/counts",
    )


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's total count and document frequency."""
    return words.count_words_and_documents(read_table(spark, folder, "documents"))


def document_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write an inverted index that maps each word to its documents and line numbers."""
    index_df = words.build_inverted_index(read_table(spark, folder, "documents"))
    return write_table(index_df, f"{create_output_folder(spark, 'word-index')}/index")


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent words in each file, with their relative frequencies."""
    return words.get_top_words(_read_corpus(spark, folder), "file_name")


def word_frequency_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative coverage of the corpus."""
    return words.rank_by_frequency(words.count_words(_read_corpus(spark, folder)))


def keyword_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's centrality by running PageRank on the word adjacency graph."""
    ranks_df = page_rank(
        words.build_adjacent_word_links(_read_corpus(spark, folder)),
        keep_all_nodes=True,
    )
    return ranks_df.selectExpr(
        "name AS word", "n_outgoing AS n_links", "rank AS word_rank"
    )


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct word counts per file and overall from stored, mergeable sketches."""
    with settings(spark, _SKETCH_AGG_SETTINGS):
        sketches_df = write_table(
            words.build_vocabulary_sketches(_read_corpus(spark, folder), "file_name"),
            f"{create_output_folder(spark, 'vocabulary')}/sketches",
        )
    overall_df = words.estimate_vocabulary_size(sketches_df).withColumn(
        "file_name", lit("")
    )
    return union_with_source(
        {
            "file": words.estimate_vocabulary_size(sketches_df, "file_name"),
            "corpus": overall_df,
        },
        "scope",
    )


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, using bounded memory."""
    return words.frequent_words(_read_corpus(spark, folder), share=0.001)


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the corpus through the streaming word count and return the final counts."""
    feed = ReplayFeed(read_table(spark, folder, "corpus_lines"), "line_id")
    stream = WordCountStream(
        spark, feed.inbox, create_output_folder(spark, "word-stream")
    )
    stream.replay(feed)
    return stream.counts.read()


def _read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")
