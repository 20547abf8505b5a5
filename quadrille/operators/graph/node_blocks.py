"""Block-partitioned, array-backed link graph for ranking algorithms that run many iterations.

Nodes are hash-partitioned into blocks, which exchange rank through *channels* (slots in a message
array). All edges from one block to one target node share a channel, so their contributions are summed
map-side before the shuffle. A hub's edges are stored with their targets instead, and share one channel
per block. Sender and receiver keep their channels in the same order, so an iteration shuffles only
numeric arrays and needs no join or aggregation by node id.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, pmod, when

from quadrille.operators.graph.link_graph import LinkGraph
from quadrille.tuning import BLOCK_LINKS, MAX_PARTITIONS
from quadrille.workspace import write_scratch_table


@dataclass(frozen=True)
class BlockVector:
    """A distributed vector of node values, stored as one array per block under a unique ``label``."""

    arrays: RDD
    label: str


@dataclass(frozen=True)
class NodeBlocks:
    """Graph blocks cached on the executors until :meth:`close`.

    Lost blocks are recomputed from the materialized edges. Every RDD here holds
    ``(block, (label, value))`` records and is partitioned by block.
    """

    spark: SparkSession
    blocks: RDD
    partitions: int

    @classmethod
    def lay_out(cls, graph: LinkGraph, initial_rank: Column) -> NodeBlocks:
        """Partition a graph into blocks, evaluating ``initial_rank`` on each of its nodes."""
        weight = nvl(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
        edges = write_scratch_table(graph.edges.groupBy("src", "dst").agg(weight))
        spark = edges.sparkSession
        num_partitions = graph.partitions
        num_blocks = num_partitions * max(
            1, math.ceil(edges.count() / num_partitions / BLOCK_LINKS.get(spark))
        )
        is_from_hub = graph.hubs.matches if graph.hubs else lit(False)

        def get_block_id(node_col: str) -> Column:
            return pmod(node_col, lit(num_blocks)).cast("int")

        def build_matrix_entries(
            local_col: str, remote_col: str, stores_edges: Column
        ) -> DataFrame:
            columns = [
                get_block_id(local_col).alias("block"),
                lit(local_col == "src").alias("sends"),
                get_block_id(remote_col).alias("peer"),
                is_from_hub.alias("from_hub"),
                when(is_from_hub, col("src")).otherwise(col("dst")).alias("channel"),
                col(local_col).alias("node"),
            ]
            passthrough_entries = (
                edges.filter(~stores_edges).select(*columns, lit(1.0)).distinct()
            )
            return (
                edges.filter(stores_edges)
                .select(*columns, "weight")
                .union(passthrough_entries)
            )

        def repartition_by_block(df: DataFrame) -> DataFrame:
            return df.repartitionById(min(num_blocks, MAX_PARTITIONS), "block")

        nodes = graph.nodes.select(
            get_block_id("id"),
            "id",
            col("n_outgoing").cast("double"),
            initial_rank.cast("double"),
        ).toDF("block", "id", "divisor", "start")
        links = build_matrix_entries("src", "dst", ~is_from_hub).union(
            build_matrix_entries("dst", "src", is_from_hub)
        )
        serialized_blocks = (
            repartition_by_block(nodes)
            .groupBy("block")
            .cogroup(repartition_by_block(links).groupBy("block"))
            .applyInArrow(_serialize_block, "block int, packed binary")
        )
        blocks = serialized_blocks.rdd.map(
            lambda row: (row[0], ("packed", row[1]))
        ).partitionBy(num_partitions)
        return cls(spark, blocks.persist(StorageLevel.MEMORY_AND_DISK), num_partitions)

    def close(self) -> None:
        self.blocks.unpersist()

    def vector(self, value: float | None = None) -> BlockVector:
        """Return a vector filled with ``value``, or the initial ranks if it is None."""
        if value is None:
            return self._vector(self._gather(), lambda block_data: block_data["start"])
        return self._vector(
            self._gather(), lambda block_data: np.full(len(block_data["id"]), value)
        )

    def advance(
        self, ranks: BlockVector, iterations: int, base_rank: float, damping: float
    ) -> BlockVector:
        """Run ``iterations`` (at least 1) rank updates. The first action checkpoints the result."""
        label = ranks.label

        def compute_next_ranks(block_data: dict) -> np.ndarray:
            incoming = block_data["incoming"]
            contributions = np.concatenate(
                [np.empty(0), *(block_data[peer] for peer in incoming["peers"])]
            )
            return base_rank + damping * _sparse_matvec(
                incoming, contributions, len(block_data["id"])
            )

        messages = self._gather(ranks.arrays).flatMap(
            lambda block: _emit_messages(*block, block[1][label])
        )
        for _ in range(iterations):
            blocks_with_messages = self._gather(messages.partitionBy(self.partitions))
            messages = blocks_with_messages.flatMap(
                lambda block: _emit_messages(*block, compute_next_ranks(block[1]))
            )
        updated_ranks = self._vector(blocks_with_messages, compute_next_ranks)
        updated_ranks.arrays.checkpoint()
        return updated_ranks

    def summarise(self, summary_fn: Callable[..., Any], *vectors: BlockVector) -> list:
        """Apply ``summary_fn`` to each block's arrays from ``vectors`` and collect the results."""
        labels = [vector.label for vector in vectors]
        blocks = self._gather(*[vector.arrays for vector in vectors]).values()
        return blocks.map(
            lambda block_data: summary_fn(*[block_data[label] for label in labels])
        ).collect()

    def rows(self, ranks: BlockVector) -> DataFrame:
        """Convert a vector to a DataFrame of ``id, rank``."""
        label = ranks.label
        blocks = self._gather(ranks.arrays).values()
        pairs = blocks.flatMap(
            lambda block_data: zip(
                block_data["id"].tolist(), block_data[label].tolist()
            )
        )
        return self.spark.createDataFrame(
            pairs, "id bigint, rank double", verifySchema=False
        )

    def _vector(
        self, blocks: RDD, values_fn: Callable[[dict], np.ndarray]
    ) -> BlockVector:
        label = uuid.uuid4().hex
        arrays = blocks.map(lambda block: (block[0], (label, values_fn(block[1]))))
        return BlockVector(arrays.partitionBy(self.partitions), label)

    def _gather(self, *rdds: RDD) -> RDD:
        """Combine each block with its values by label. Co-partitioned inputs need no shuffle."""
        combined_rdd = reduce(lambda left, right: left.union(right), rdds, self.blocks)
        return combined_rdd.partitionBy(self.partitions).mapPartitions(
            _deserialize_blocks
        )


def _serialize_block(key: tuple, nodes: pa.Table, links: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("id")
    block_data = {
        name: nodes[name].fill_null(0).to_numpy() for name in ("id", "divisor", "start")
    }
    for name, is_outgoing in (("outgoing", True), ("incoming", False)):
        block_data[name] = _build_sparse_matrix(
            links.filter(pc.field("sends") == is_outgoing),
            block_data["id"],
            is_outgoing,
        )
    return pa.table({"block": pa.array(key), "packed": [pickle.dumps(block_data)]})


def _build_sparse_matrix(
    entries: pa.Table, node_ids: np.ndarray, is_outgoing: bool
) -> dict[str, Any]:
    """Build a block's node-to-channel weight matrix (or the reverse) and per-peer channel offsets."""
    channel_keys = ["peer", "from_hub", "channel"]
    entries = entries.sort_by([(name, "ascending") for name in [*channel_keys, "node"]])
    is_channel_start = np.ones(len(entries), bool)
    key_arrays = [entries[name].to_numpy() for name in channel_keys]
    is_channel_start[1:] = np.any(
        [values[1:] != values[:-1] for values in key_arrays], axis=0
    )
    channel_indices = np.cumsum(is_channel_start, dtype=np.int32) - 1
    node_indices = np.searchsorted(node_ids, entries["node"].to_numpy()).astype(
        np.int32
    )
    peers, peer_offsets = np.unique(key_arrays[0][is_channel_start], return_index=True)
    weights = entries["weight"].to_numpy()
    return {
        "sources": node_indices if is_outgoing else channel_indices,
        "targets": channel_indices if is_outgoing else node_indices,
        "weights": 1.0 if (weights == 1).all() else weights,
        "peers": peers.tolist(),
        "firsts": peer_offsets,
    }


def _deserialize_blocks(entries: Iterable[tuple]) -> Iterator[tuple[int, dict]]:
    blocks = defaultdict(dict)
    for block_id, (label, value) in entries:
        blocks[block_id][label] = value
    for block_id, block_data in blocks.items():
        yield block_id, pickle.loads(block_data.pop("packed")) | block_data


def _sparse_matvec(
    matrix: dict[str, Any], values: np.ndarray, length: int = 0
) -> np.ndarray:
    return np.bincount(
        matrix["targets"], matrix["weights"] * values.take(matrix["sources"]), length
    )


def _emit_messages(
    block_id: int, block_data: dict, ranks: np.ndarray
) -> Iterator[tuple]:
    outgoing = block_data["outgoing"]
    out_degrees = block_data["divisor"]
    contributions = np.divide(
        ranks, out_degrees, out=np.zeros(len(ranks)), where=out_degrees != 0
    )
    messages = np.split(_sparse_matvec(outgoing, contributions), outgoing["firsts"])[1:]
    for peer, message in zip(outgoing["peers"], messages, strict=True):
        yield peer, (block_id, message)
