"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its own partition of the edges. Each node then
takes as its representative the lowest-hash node it reaches in any partition, and the edges are
rewritten between representatives. Each iteration removes at least a constant fraction of the nodes
regardless of topology, so even a long chain needs only logarithmically many iterations, each over a
smaller table (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from quadrille.functions.numeric import bucket
from quadrille.operators.graph.link_graph import LinkGraph
from quadrille.operators.skew import LookupTable, join_lookup, join_lookups
from quadrille.tuning import get_num_partitions
from quadrille.workspace import checkpoint, write_scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """Return each node's ``name``, its ``component`` (minimum name) and the component's ``size``."""
    graph = LinkGraph.from_links(links)
    members = checkpoint(
        _remap_representatives(
            graph.nodes.select("name", col("id").alias("head")),
            _find_representatives(graph.edges),
        )
    )
    components = members.groupBy("head").agg(
        F.min("name").alias("component"), count("*").alias("size")
    )
    return join_lookup(members, components, ["head"]).drop("head")


def connected_components_by_id(links: DataFrame) -> DataFrame:
    """Return each ``id`` and its ``component`` (minimum id) for bigint ``src, dst`` links.

    Only nodes linked to another node are included.
    """
    members = checkpoint(_find_representatives(links))
    components = members.groupBy("head").agg(F.min("id").alias("component"))
    return join_lookup(members, components, ["head"]).drop("head")


def _find_representatives(links: DataFrame) -> DataFrame:
    """Map each ``id`` to ``head``, an arbitrary member that represents its whole component."""
    mappings: list[LookupTable] = []
    edges = _materialize_distinct_edges(links, "src", "dst")
    while n_edges := edges.count():
        mappings.append(
            LookupTable.of(_choose_representatives(edges, n_edges, seed=len(mappings)))
        )
        edges = _contract_edges(edges, mappings[-1])

    # Later mappings are much smaller than earlier ones, so compose them in reverse order.
    members = mappings.pop().rows if mappings else edges.toDF("id", "head")
    while mappings:
        members = _remap_representatives(mappings.pop().rows, members)
    return members


def _choose_representatives(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    num_partitions = get_num_partitions(edges.sparkSession, n_edges)
    hash_cols = {
        f"{endpoint}_lot": xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    bucketed_edges = edges.withColumn(
        "share", bucket(num_partitions, lit(seed), "src", "dst")
    )
    local_representatives = (
        bucketed_edges.repartitionById(num_partitions, "share")
        .withColumns(hash_cols)
        .groupBy("share")
        .applyInArrow(_run_union_find, "id bigint, head bigint, lot bigint")
    )
    # Each bucket emits a node at most once, so this shuffle has no hot key.
    return (
        local_representatives.repartition(num_partitions, "id")
        .groupBy("id")
        .agg(min_by("head", "lot").alias("head"))
    )


def _run_union_find(edges: pa.Table) -> pa.Table:
    """Run union-find on one partition, alternating union by lowest hash with path compression."""
    ids, hashes = (
        np.concatenate([edges[f"src{suffix}"], edges[f"dst{suffix}"]])
        for suffix in ("", "_lot")
    )
    # Hashing a single bigint is one-to-one, so a hash uniquely identifies its node.
    hashes, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(hashes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.table(
        {
            "id": ids[first_indices],
            "head": ids[first_indices][parents],
            "lot": hashes[parents],
        }
    )


def _contract_edges(edges: DataFrame, mapping: LookupTable) -> DataFrame:
    lookups = {
        endpoint: mapping.renamed({"id": endpoint, "head": f"{endpoint}_head"})
        for endpoint in ("src", "dst")
    }
    return _materialize_distinct_edges(
        join_lookups(edges, lookups), "src_head", "dst_head"
    )


def _materialize_distinct_edges(edges: DataFrame, *endpoint_cols: str) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and write the result to a scratch table."""
    canonical_edges = edges.select(
        least(*endpoint_cols).alias("src"), greatest(*endpoint_cols).alias("dst")
    )
    # A checkpoint would preserve Spark's size estimates, and each iteration would cube them.
    return write_scratch_table(
        canonical_edges.filter(col("src") < col("dst")).distinct()
    )


def _remap_representatives(
    earlier_mapping: DataFrame, later_mapping: DataFrame
) -> DataFrame:
    """Replace each ``head`` with its representative from a later iteration, if it has one."""
    updates = later_mapping.select(col("id").alias("head"), col("head").alias("moved"))
    joined_df = join_lookup(earlier_mapping, updates, ["head"], "left")
    return joined_df.withColumn("head", coalesce("moved", "head")).drop("moved")
