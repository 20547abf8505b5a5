"""Queries that run each corpus operator on a full table in a data folder, with production settings.

The operators return texts, spans, sequences and files. These queries reduce them to a few columns
per document, such as counts and digests, that are cheap to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from quadrille.llm.corpus import read_documents, text_or_empty
from quadrille.llm.exact_dedup import find_exact_duplicates
from quadrille.llm.jaccard_join import find_similar_groups
from quadrille.llm.language_id import LanguageModel, identify_languages
from quadrille.llm.line_dedup import remove_shared_blocks
from quadrille.llm.markov import RandomnessModel, generate_labeled_samples
from quadrille.llm.mixing import schedule_sources, compute_temperature_shares
from quadrille.llm.packing import pack_sequences, explode_pieces
from quadrille.llm.spans import sum_span_lengths
from quadrille.llm.suffix_dedup import remove_repeated_substrings
from quadrille.llm.token_files import read_token_files, write_token_files
from quadrille.llm.tokenizing import Encoding
from quadrille.llm.vector_search import quantize, top_inner_products
from quadrille.sources.tables import read_table
from quadrille.workspace import create_output_folder

EOS_TOKEN_ID = 2


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's offset, token count and checksum."""
    output_dir = f"{create_output_folder(spark, 'tokens', keep=False)}/dataset"
    write_token_files(
        read_documents(spark, sf_dir),
        output_dir,
        Encoding.load("byte_bpe_50k.json", EOS_TOKEN_ID),
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return one row per piece."""
    return build_packing_report(read_documents(spark, sf_dir))


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece's location and a checksum of its packed token ids."""
    pieces = explode_pieces(
        pack_sequences(
            docs, Encoding.load("word_bpe_49k.json", EOS_TOKEN_ID), length=4096
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return removal counts and a digest per document."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    docs = read_documents(spark, sf_dir).withColumn("n_bytes", n_bytes)
    return remove_repeated_substrings(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by quantized inner product, excluding itself."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, sf_dir).withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return find_similar_groups(
        read_documents(spark, sf_dir), n_words=3, min_percent=90
    ).drop("row_key")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents and report those documents' ids."""
    return remove_shared_blocks(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_lines",
        sum_span_lengths("removed").alias("n_removed"),
        "copied_from",
        "text",
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights sources by the square root of their size."""
    docs = read_documents(spark, sf_dir).select("doc_id", "source", "text")
    return schedule_sources(docs, compute_temperature_shares(docs)).drop(
        "text", "epoch"
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and flag the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, sf_dir)).drop("row_key")
