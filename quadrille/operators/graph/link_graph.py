"""Link graph for iterative algorithms, with node names (often long URLs) hashed to 64-bit ids."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from quadrille.operators.graph.links import explode_endpoints
from quadrille.operators.propagation import fixed_partitioning
from quadrille.operators.skew import HotKeys, find_hot_keys
from quadrille.tuning import HOT_KEY_ROWS, get_num_partitions
from quadrille.workspace import checkpoint_with_metrics

# Colliding names are inlined in query plans. With 64-bit ids, this limit allows about a trillion nodes.
MAX_HASH_COLLISIONS = 30_000


@dataclass(frozen=True)
class NodeIds:
    """Hash-based node ids, which avoid joining the edges to a name-to-id lookup table.

    ``retries`` maps each name whose hash collided to the number of times it was rehashed. With
    64 bits, expect a few hundred such names in a graph of a hundred billion nodes.
    """

    bits: int = 64
    retries: Mapping[object, int] = field(default_factory=dict)

    def of(self, column: str) -> Column:
        name, salt = col(column), lit(0)
        for retry_count in set(self.retries.values()):
            names = [
                colliding_name
                for colliding_name, n in self.retries.items()
                if n == retry_count
            ]
            salt = when(name.isin(names), retry_count).otherwise(salt)
        return shiftright(xxhash64(name, salt), 64 - self.bits)


@dataclass(frozen=True)
class LinkGraph:
    """A directed graph keyed by hashed node ids.

    ``nodes`` has ``id``, ``name``, and the weighted degrees ``n_incoming`` and ``n_outgoing``.
    ``edges`` holds the links between ids, and ``hubs`` the sources with too many edges for one task.
    """

    nodes: DataFrame
    edges: DataFrame
    hubs: HotKeys
    partitions: int

    @classmethod
    def from_links(cls, links: DataFrame, *, id_bits: int = 64) -> LinkGraph:
        """Build a graph from ``src, dst`` rows with an optional ``weight``.

        Names may be of any atomic type. A row with one null endpoint adds a node but no edge. The
        input is read twice, so checkpoint it first if it is expensive to compute.
        """
        spark = links.sparkSession
        is_link = col("src").isNotNull() & col("dst").isNotNull()
        weight = col("weight") if "weight" in links.columns else lit(1)
        links = links.select(
            "src", "dst", when(is_link, weight).otherwise(0).alias("weight")
        )

        node_stats, metrics = checkpoint_with_metrics(
            _aggregate_nodes(links), n_rows=F.sum("n_rows"), widest=F.max("n_rows")
        )
        num_partitions = get_num_partitions(spark, metrics["n_rows"] or 0)
        nodes, node_ids = _assign_ids(
            node_stats.drop("n_rows"), NodeIds(id_bits), num_partitions
        )

        hubs = HotKeys(["src"])
        if (metrics["widest"] or 0) > HOT_KEY_ROWS.get(spark):
            hubs = find_hot_keys(
                node_stats.withColumn("src", node_ids.of("name")), ["src"], "n_rows"
            )
        edges = links.filter(is_link).withColumns(
            {"src": node_ids.of("src"), "dst": node_ids.of("dst")}
        )
        return cls(nodes, edges, hubs, num_partitions)


def _aggregate_nodes(links: DataFrame) -> DataFrame:
    endpoints = explode_endpoints(
        links,
        [col("src").alias("name"), col("weight"), lit(1).alias("is_source")],
        [col("dst"), col("weight"), lit(0)],
    )
    return (
        endpoints.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.sum(col("weight") * (1 - col("is_source"))).alias("n_incoming"),
            F.sum(col("weight") * col("is_source")).alias("n_outgoing"),
            F.sum("is_source").alias("n_rows"),
        )
    )


def _assign_ids(
    node_stats: DataFrame, node_ids: NodeIds, num_partitions: int
) -> tuple[DataFrame, NodeIds]:
    """Assign ids and partition the nodes by id, rehashing colliding names until all are unique."""
    while True:
        partitioned_nodes = (
            node_stats.withColumn("id", node_ids.of("name"))
            .repartition(num_partitions, "id")
            .withColumn(
                "claim", row_number().over(Window.partitionBy("id").orderBy("name"))
            )
        )
        with fixed_partitioning(node_stats.sparkSession, num_partitions):
            nodes, metrics = checkpoint_with_metrics(
                partitioned_nodes, clashes=count_if(col("claim") > 1)
            )
        if not metrics["clashes"]:
            return nodes.drop("claim"), node_ids
        if len(node_ids.retries) + metrics["clashes"] > MAX_HASH_COLLISIONS:
            raise ValueError(
                f"{metrics['clashes']} names share their {node_ids.bits}-bit id with another"
            )
        colliding_names = Counter(
            row["name"] for row in nodes.filter(col("claim") > 1).collect()
        )
        node_ids = NodeIds(node_ids.bits, Counter(node_ids.retries) + colliding_names)
