"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return documents with the input schema. Each result is written to shared storage before the next
stage starts, so losing an executor never forces more than one stage to be recomputed.
If ``spark.quadrille.outputDir`` is set, results are written there and reruns skip completed stages.

Every stage processes the full text, accepts extra columns with any name, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.llm.exact_dedup import drop_exact_duplicates
from quadrille.llm.jaccard_join import drop_near_duplicates
from quadrille.llm.language_id import LanguageModel, filter_by_language
from quadrille.llm.mixing import mix_sources, compute_temperature_shares
from quadrille.llm.queries import build_packing_report
from quadrille.llm.stages import run_stages
from quadrille.workspace import get_or_create_output_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the labelled languages.

    Filtering depends only on the text, so duplicates get the same result. A null ``lang`` only
    excludes a row from training. If no row is labelled, every text containing a letter is kept.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null texts are treated as empty, null ids sort last in ties, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping each cluster's smallest id.

    Rows with no words or a null id never match and are retained; identical rows are kept once.
    """
    return drop_near_duplicates(docs, n_words=5, min_percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until they are exhausted.

    Null is treated as a separate source. Every row counts as a document, regardless of id or text.
    """
    return mix_sources(docs, compute_temperature_shares(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into 4,096-token sequences and return one row per segment.

    A null or empty text yields only the end token. Every row is packed, regardless of its id.
    """
    return build_packing_report(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    return run_stages(
        spark, STAGES, sf_dir, get_or_create_output_folder(spark, "corpus-pipeline")
    )
