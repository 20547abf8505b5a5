"""Count the words in text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille import filesystem
from quadrille.operators.words import count_words
from quadrille.sources.formats import read_word_counts, write_word_counts


def count_words_in_files(
    spark: SparkSession, input_path: str, output_path: str, *, keep_empty: bool = True
) -> DataFrame:
    """Write ``(word,count)`` lines to a new folder, and return the counts read back from it.

    Fails if ``output_path`` exists. The folder only appears once the write is complete. With
    ``keep_empty``, empty tokens between consecutive delimiters are counted as the word ``''``.
    """
    filesystem.require_absent(spark, output_path)
    lines = spark.read.text(input_path).toDF("text")
    write_word_counts(count_words(lines, keep_empty=keep_empty), output_path)
    return read_word_counts(spark, output_path)
