"""Iterative message passing over weighted edges, used by PageRank and the rating bias model.

The edges are partitioned by source once and never shuffled again. Each step joins them with one
co-partitioned value per node and shuffles only the partial sums, combined map-side per destination.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, closing
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quadrille.operators.skew import SLICE_COLUMN, HotKeys, find_hot_keys
from quadrille.tuning import settings
from quadrille.workspace import checkpoint


def fixed_partitioning(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Temporarily configure Spark so checkpoints keep their partitioning and shuffles match it."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            # Every step has the same plan: reuse its generated code and skip constraint inference.
            "spark.sql.codegen.useIdInClassName": False,
            "spark.sql.constraintPropagation.enabled": False,
        },
    )


@dataclass(frozen=True)
class PartitionedGraph:
    """Edges (``src, dst, weight``) partitioned for repeated joins. Run actions under :meth:`layout`.

    Executors cache the edges until :meth:`close` and reload lost partitions from the checkpoint.
    """

    edges: DataFrame
    hubs: HotKeys
    partitions: int

    @classmethod
    def lay_out(
        cls, edges: DataFrame, hubs: HotKeys, partitions: int
    ) -> PartitionedGraph:
        """Merge parallel edges and partition by ``src``, salting the hot keys in ``hubs``."""
        weight = F.sum("weight").cast("double").alias("weight")
        if hubs:
            # Merge first: a hub's edges may all be duplicates, which salting on dst cannot split.
            merged = edges.groupBy("src", "dst").agg(weight)
            partitioned = hubs.scatter(merged, "dst").repartition(
                partitions, "src", SLICE_COLUMN
            )
        else:
            partitioned = (
                edges.repartition(partitions, "src").groupBy("src", "dst").agg(weight)
            )
        with fixed_partitioning(edges.sparkSession, partitions):
            return cls(checkpoint(partitioned).persist(), hubs, partitions)

    def turned(self, hubs: HotKeys) -> PartitionedGraph:
        """Return a new graph with reversed edges, salting the original destinations in ``hubs``."""
        edges = self.edges.selectExpr("dst AS src", "src AS dst", "weight")
        return self._holding(edges, replace(hubs, keys=["src"]))

    def narrow_to(self, nodes: DataFrame) -> PartitionedGraph:
        """Close this graph and return a new one with only the edges whose ``src`` is in ``nodes``."""
        join_keys, hubs = ["src"], self.hubs
        if hubs:
            nodes = hubs.replicate(nodes)
            join_keys = ["src", SLICE_COLUMN]
        edges = self.edges.join(
            nodes.hint("shuffle_hash"), join_keys, "left_semi"
        ).drop(SLICE_COLUMN)
        with closing(self), self.layout():
            return self._holding(edges, find_hot_keys(edges, ["src"]) if hubs else hubs)

    def _holding(self, merged_edges: DataFrame, hubs: HotKeys) -> PartitionedGraph:
        if hubs:
            partitioned = hubs.scatter(merged_edges, "dst").repartition(
                self.partitions, "src", SLICE_COLUMN
            )
        else:
            partitioned = merged_edges.repartition(self.partitions, "src")
        with self.layout():
            return PartitionedGraph(
                checkpoint(partitioned).persist(), hubs, self.partitions
            )

    def close(self) -> None:
        self.edges.unpersist()

    def layout(self) -> AbstractContextManager[None]:
        return fixed_partitioning(self.edges.sparkSession, self.partitions)

    def send(
        self,
        values: DataFrame,
        agg_expr: str = "sum(weight * value)",
        along: str | None = None,
    ) -> DataFrame:
        """Send ``src, value`` rows along the edges and aggregate with ``agg_expr`` into ``id, inflow``.

        ``along`` is an optional SQL filter on the edges joined with their source's row in ``values``.
        """
        join_keys = ["src"]
        if self.hubs:
            values = self.hubs.replicate(values)
            join_keys = ["src", SLICE_COLUMN]
        messages = self.edges.join(values.hint("shuffle_hash"), join_keys)
        return (
            (messages.filter(along) if along else messages)
            .groupBy(expr("dst AS id"))
            .agg(expr(f"{agg_expr} AS inflow"))
            .hint("shuffle_hash")
        )
