"""Language identification with a byte-level convolutional network.

The network is trained on a bounded, stratified sample of labelled excerpts drawn by Spark. Its
weights, a few kilobytes, are serialized with the tasks. Each task splits its texts into fixed-length
windows, classifies them in batches and averages the predictions per document, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from quadrille import filesystem
from quadrille.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    unpack,
)
from quadrille.llm.byte_network import ByteConvNet
from quadrille.llm.corpus import restore_columns, stash_columns, text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_LANGUAGES = 2_000

_EXCERPT_BYTES = 1024
_TRAINING_BATCH_SIZE = 96
_SLICE_BYTES = 1 << 20
# Pad each window with spaces so the filters can detect word boundaries at its start and end.
_MARGIN = 2
# Lowercase ASCII letters, and map all other ASCII bytes except "'" to spaces.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z'\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each class. Both are absent if there was no training data."""

    languages: Sequence[str]
    network: ByteConvNet | None

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        *,
        max_documents: int = 8_000,
        steps: int = 500,
        filters_per_width: int = 16,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang`` only, using one excerpt each from up to ``max_documents`` rows.

        Rows with a null language or no letters are skipped, and duplicate rows count once. For more
        than a dozen languages, increase ``max_documents``, ``steps`` and ``filters_per_width``.
        """
        sample = _sample_excerpts(labelled_docs, max_documents, seed)
        if not sample.num_rows:
            return cls((), None)
        languages = sorted(set(sample["lang"].to_pylist()))
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        rng = np.random.default_rng(seed)
        network = ByteConvNet.untrained(len(languages), filters_per_width, rng)
        network.train(
            _generate_training_batches(*unpack(sample["excerpt"]), labels, rng), steps
        )
        return cls(languages, network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file, so it can be applied to unlabelled corpora later."""
        filesystem.require_absent(spark, path)
        weights = (
            [values.tolist() for values in self.network.weights] if self.network else []
        )
        filesystem.write_json(
            spark, path, {"languages": list(self.languages), "weights": weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        saved = filesystem.read_json(spark, path)
        weights = [np.array(values, np.float32) for values in saved["weights"]]
        return cls(saved["languages"], ByteConvNet(*weights) if weights else None)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its letter-weighted mean probability over the whole text.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model is untrained.
    Ties are broken alphabetically by language. Each row is classified independently, using only its
    text. Existing columns with these two names are replaced; empty input gives empty output.
    """
    languages = model.languages
    network = model.network

    @arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.concat_arrays(
            [_predict_languages(batch["text"], languages, network) for batch in batches]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    predictions = stash_columns(
        docs, predict_udf.asNondeterministic()(text_or_empty()).alias("verdict")
    )
    return restore_columns(
        predictions.select("*", "verdict.*"), docs, "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in one of ``languages`` (default: any).

    An untrained model cannot classify, so it only drops texts without letters.
    """
    if model.network is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(stash_columns(docs, "text"), model)
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return restore_columns(
        predictions.filter(
            is_allowed & (col("score") >= min_score) & (col("score") > 0)
        ),
        docs,
    )


def _sample_excerpts(
    labelled_docs: DataFrame, max_documents: int, seed: int
) -> pa.Table:
    """Return a sample of ``lang, excerpt`` rows, stratified by language and selected by text hash."""
    rows = labelled_docs.select(col("lang").cast("string"), "text")
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("lot", pmod(xxhash64(lit(seed), "text"), lit(1 << 62)))
    lang_counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    quota = max_documents / max(len(lang_counts), 1)
    rates = create_map(
        *[lit(value) for lang, n in lang_counts for value in (lang, quota / max(n, 1))]
    )
    text_bytes = col("text").cast("binary")
    start = pmod("lot", greatest(length(text_bytes) - _EXCERPT_BYTES + 1, lit(1))).cast(
        "int"
    )
    candidates = rows.select(
        (col("lot") / (1 << 62) / rates.cast("map<string, double>")[col("lang")]).alias(
            "draw"
        ),
        "lang",
        substring(text_bytes, start + 1, _EXCERPT_BYTES).alias("excerpt"),
    )
    return (
        candidates.filter("draw < 1")
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_documents)
        .toArrow()
    )


def _generate_training_batches(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, oversampling rare languages and truncating about half."""
    sample_weights = np.bincount(labels)[labels] ** -0.5
    views = _build_window_views(data)
    while True:
        indices = rng.choice(
            len(labels), _TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        excerpt_lengths = offsets[indices + 1] - offsets[indices]
        target_lengths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, len(indices)), WINDOW_BYTES
        )
        lengths = np.minimum(excerpt_lengths, target_lengths)
        starts = offsets[indices] + rng.integers(0, excerpt_lengths - lengths + 1)
        yield _extract_windows(views, starts, lengths), labels[indices]


def _build_window_views(data: np.ndarray) -> np.ndarray:
    return sliding_window_view(
        np.pad(_BYTE_NORMALIZATION_TABLE[data], (0, WINDOW_BYTES)), WINDOW_BYTES
    )


def _extract_windows(
    views: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one space-padded row of bytes per start offset."""
    windows = np.full((len(starts), WINDOW_BYTES + 2 * _MARGIN), ord(" "), np.uint8)
    mask = np.arange(WINDOW_BYTES) < lengths[:, None]
    np.copyto(windows[:, _MARGIN:-_MARGIN], views[starts], where=mask)
    return windows


def _predict_languages(
    texts: pa.Array, languages: Sequence[str], network: ByteConvNet | None
) -> pa.StructArray:
    votes = np.zeros((len(texts), len(languages) + 1))
    if network is not None:
        data, offsets = unpack(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(0, n_windows)
        windows = _extract_windows(
            _build_window_views(data), starts, offsets[text_indices + 1] - starts
        )
        # Weight each window by its letter count, so numeric tables and separator lines have no effect.
        n_letters = (windows >= ord("a")).sum(axis=1)
        np.add.at(
            votes[:, 1:],
            text_indices,
            network.probabilities(windows) * n_letters[:, None],
        )
        votes *= pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)[
            :, None
        ]

    predictions = pa.array([UNDETERMINED, *languages]).take(votes.argmax(axis=1))
    scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores)], ["lang_pred", "score"]
    )
