"""Look up the corpus-wide count of each fingerprint in each document.

A join with one row per fingerprint would shuffle several times the size of the corpus. Instead,
documents are hash-partitioned into blocks once. Each block sends every counter task one packed
array of its distinct fingerprints, four bytes each, and receives their totals in the same order.
A fingerprint that occurs in every document is still one entry per block, so there are no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.llm.batches import split_batches_by_bytes, pack, unpack
from quadrille.llm.corpus import CorpusSize, row_key, get_partition_count, text_or_empty
from quadrille.tuning import IntSetting

# Counts saturate at this value. Hash collisions can cause overcounting, but never undercounting.
MAX_COUNT = 65_535
# Target bytes of text that a task holds in memory at once.
BLOCK_BYTES = IntSetting("spark.quadrille.llm.blockBytes", 12 << 20)

_SLICE_BYTES = 1 << 19


class TextFingerprints(Protocol):
    fingerprints: np.ndarray


Described = TypeVar("Described", bound=TextFingerprints)


def map_with_counts(
    docs: DataFrame,
    extract_features: Callable[[pa.Array], Described],
    map_batch: Callable[[pa.RecordBatch, Described, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Map batches of ``row_key, text`` (as bytes) to rows of ``schema``, using corpus-wide counts.

    ``extract_features`` returns an object with the texts' uniformly distributed 64-bit
    ``fingerprints``. ``map_batch`` receives the batch, that object and the corpus-wide count of
    each fingerprint in it.
    """
    spark = docs.sparkSession
    n_bytes = CorpusSize.of(docs).n_bytes
    n_tasks = get_partition_count(spark, n_bytes, BLOCK_BYTES.get(spark))
    n_blocks = max(n_tasks, math.ceil(n_bytes / BLOCK_BYTES.get(spark)))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(n_tasks, id_col).groupBy(id_col)

    def fingerprint_block(
        block: pa.Table,
    ) -> tuple[list[pa.RecordBatch], list[Described], np.ndarray]:
        batches = list(split_batches_by_bytes(block.to_batches(), "text", _SLICE_BYTES))
        batch_features = [extract_features(batch["text"]) for batch in batches]
        cells = [
            _assign_counter_cells(features.fingerprints, n_blocks)
            for features in batch_features
        ]
        return batches, batch_features, np.concatenate(cells)

    def request_counts(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0].as_py(), fingerprint_block(block)[2]
        )

    def apply_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        batches, batch_features, cells = fingerprint_block(block)
        totals, _ = unpack(responses.sort_by("counter")["counts"], np.uint16)
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        if len(totals) != len(unique_cells):
            raise RuntimeError(
                "the documents changed between two passes; store them first"
            )
        counts = np.split(
            totals[inverse],
            np.cumsum([len(features.fingerprints) for features in batch_features]),
        )
        return pa.Table.from_batches(
            list(map(map_batch, batches, batch_features, counts))
        ).cast(arrow_schema)

    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    block_id = pmod(F.hash("row_key", spark_partition_id()), lit(n_blocks))
    blocks = repartition_and_group(texts.withColumn("block", block_id), "block")
    requests = blocks.applyInArrow(
        request_counts, "counter int, block int, cells binary, counts binary"
    )
    responses = repartition_and_group(requests, "counter").applyInArrow(
        _build_count_responses, "counter int, block int, counts binary"
    )
    return blocks.cogroup(repartition_and_group(responses, "block")).applyInArrow(
        apply_counts, schema
    )


def _assign_counter_cells(fingerprints: np.ndarray, n_counters: int) -> np.ndarray:
    """Replace the upper 32 bits of each fingerprint with the id of its counter task."""
    low_mask = np.uint64(0xFFFFFFFF)
    return ((fingerprints >> 32) * np.uint64(n_counters) & ~low_mask) | (
        fingerprints & low_mask
    )


def _build_count_requests(block_id: int, cells: np.ndarray) -> pa.Table:
    unique_cells, counts = np.unique(cells, return_counts=True)
    counter_ids = (unique_cells >> 32).astype(np.int32)
    offsets = np.flatnonzero(np.diff(counter_ids, prepend=-1, append=-2))
    return pa.table(
        {
            "counter": counter_ids[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id, np.int32),
            "cells": pack(unique_cells.astype(np.uint32), offsets),
            "counts": pack(np.minimum(counts, MAX_COUNT).astype(np.uint16), offsets),
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    cells, offsets = unpack(requests["cells"], np.uint32)
    _, inverse = np.unique(cells, return_inverse=True)
    totals = np.bincount(inverse, unpack(requests["counts"], np.uint16)[0])
    counts = pack(np.minimum(totals, MAX_COUNT).astype(np.uint16)[inverse], offsets)
    return requests.select(["counter", "block"]).append_column("counts", counts)
