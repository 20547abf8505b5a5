"""Strongly connected components (SCCs) and rank sinks, the components with no outgoing edges.

Every node with both incoming and outgoing edges gets a random label, and the minimum label is
propagated forward and backward. Where the two results match, the node is in the same SCC as that
label's original node. An edge whose endpoints have different results cannot lie on a cycle, so it is
dropped, and the remaining graph is processed again with new labels (Yan et al., "Pregel algorithms
for graph connectivity problems with performance guarantees", 2014). Each pass takes as many
supersteps as the longest shortest path has edges.

The pivot, the node with the largest product of in-degree and out-degree, gets the lowest possible
label. In a link graph that label quickly reaches most nodes. Those nodes have then converged, so
later supersteps skip them and their edges.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack, closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from quadrille.operators.graph.link_graph import LinkGraph
from quadrille.operators.graph.links import explode_endpoints
from quadrille.operators.propagation import PartitionedGraph, fixed_partitioning
from quadrille.operators.skew import (
    HotKeys,
    LookupTable,
    join_lookup,
    join_lookups,
    find_hot_keys,
)
from quadrille.operators.stacking import union_all
from quadrille.sources.tables import create_report_table
from quadrille.tuning import HOT_KEY_ROWS, get_num_partitions
from quadrille.workspace import (
    checkpoint_with_metrics,
    materialize_with_metrics,
    run_concurrently,
    write_scratch_table,
)

_STEPS_PER_CHECKPOINT = 6
_MIN_LABEL_EXPR = "struct(min(value) AS value, min(value) < min(value) FILTER (WHERE src = dst) AS is_new)"
_PIVOT_LABEL = -(2**63)
_MAY_BE_ON_CYCLE = "n_incoming > 0 AND n_outgoing > 0"
_DEGREE_COLUMNS = {"src": "n_outgoing", "dst": "n_incoming"}


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return each node's ``name`` with its SCC's minimum name (``component``) and ``size``.

    ``n_links_in`` and ``n_links_out`` count the links entering and leaving the SCC. ``is_trap`` marks
    a rank sink: an SCC with internal links but no outgoing ones, which retains all incoming rank.
    """
    graph = LinkGraph.from_links(links.drop("weight"))
    singleton_key = struct(lit(-1).alias("pass"), col("id").alias("lot"))
    nodes = graph.nodes.filter("n_incoming + n_outgoing > 0").join(
        _groups(graph), "id", "left"
    )
    members = write_scratch_table(
        nodes.withColumn("group", coalesce("group", singleton_key)).drop("id")
    )

    # Links crossing the component boundary are the members' total degree minus the internal links.
    n_internal = coalesce(F.sum("n_inside"), lit(0))
    n_in = F.sum("n_incoming") - n_internal
    n_out = F.sum("n_outgoing") - n_internal
    components = members.groupBy("group").agg(
        F.min("name").alias("component"),
        count("*").alias("size"),
        n_in.alias("n_links_in"),
        n_out.alias("n_links_out"),
        ((n_internal > 0) & (n_out == 0)).alias("is_trap"),
    )
    return join_lookup(members.select("name", "group"), components, ["group"]).drop(
        "group"
    )


def _groups(graph: LinkGraph) -> DataFrame:
    """Return ``id``, SCC key ``group`` and in-SCC in-degree ``n_inside`` for each node on a cycle."""
    spark = graph.edges.sparkSession
    results = [
        create_report_table(
            spark,
            [],
            "id bigint, group struct<pass: int, lot: bigint>, n_inside bigint",
        )
    ]
    nodes, edges = graph.nodes.drop("name"), graph.edges
    pivot_score = when(
        expr(_MAY_BE_ON_CYCLE), expr("struct(double(n_incoming) * n_outgoing, id)")
    )
    while True:
        nodes, metrics = materialize_with_metrics(
            nodes,
            n_edges=F.sum("n_outgoing"),
            busiest=max_by("id", pivot_score),
            **{
                f"widest_{endpoint}": F.max(degree)
                for endpoint, degree in _DEGREE_COLUMNS.items()
            },
        )
        if metrics["busiest"] is None:
            return union_all(results)
        hubs = {
            endpoint: _find_hubs(nodes, endpoint, metrics[f"widest_{endpoint}"])
            for endpoint in _DEGREE_COLUMNS
        }
        initial_labels = _assign_random_labels(
            nodes, metrics["busiest"], seed=len(results)
        )
        labels, edges = _compute_min_labels(
            edges,
            initial_labels,
            hubs,
            get_num_partitions(spark, metrics["n_edges"], share=0.5),
        )
        same_label_edges = write_scratch_table(
            _filter_same_label_edges(edges, labels, hubs)
        )

        component_key = struct(lit(len(results)).alias("pass"), "lot")
        resolved_nodes = same_label_edges.filter("src IS NULL").select(
            "dst", component_key, "weight"
        )
        results.append(resolved_nodes.toDF("id", "group", "n_inside"))
        edges = same_label_edges.filter("src IS NOT NULL").drop("lot")
        nodes = _count_degrees(edges)


def _find_hubs(nodes: DataFrame, endpoint: str, max_degree: int) -> HotKeys:
    """Find the hot keys of ``endpoint``: nodes with too many edges for one task."""
    if max_degree <= HOT_KEY_ROWS.get(nodes.sparkSession):
        return HotKeys([endpoint])
    return find_hot_keys(
        nodes.withColumnRenamed("id", endpoint), [endpoint], _DEGREE_COLUMNS[endpoint]
    )


def _assign_random_labels(nodes: DataFrame, pivot_id: int, seed: int) -> DataFrame:
    """Give each ``src`` that may lie on a cycle a unique ``value``; the pivot gets the lowest."""
    # Hashing a single bigint and XOR with a constant are both one-to-one.
    xor_mask = xxhash64(lit(seed), lit(pivot_id).cast("bigint")).bitwiseXOR(
        _PIVOT_LABEL
    )
    label = xxhash64(lit(seed), "id").bitwiseXOR(xor_mask)
    return (
        nodes.filter(_MAY_BE_ON_CYCLE)
        .select("id", label, lit(True))
        .toDF("src", "value", "is_new")
    )


def _compute_min_labels(
    edges: DataFrame,
    initial_labels: DataFrame,
    hubs: Mapping[str, HotKeys],
    num_partitions: int,
) -> tuple[LookupTable, DataFrame]:
    """Compute the minimum label ``upstream`` and ``downstream`` of each ``id``, including its own.

    Also return the edges, since they were already aggregated and materialized for propagation.
    """
    spark = edges.sparkSession
    # A zero-weight self-loop lets each node retain its current label between supersteps.
    edges_with_loops = edges.unionByName(
        initial_labels.selectExpr("src", "src AS dst", "0 AS weight")
    )
    partitioned_labels = initial_labels.repartition(num_partitions, "src")
    with (
        fixed_partitioning(spark, num_partitions),
        closing(
            PartitionedGraph.lay_out(edges_with_loops, hubs["src"], num_partitions)
        ) as forward_graph,
        closing(forward_graph.turned(hubs["dst"])) as reverse_graph,
    ):
        upstream, downstream = run_concurrently(
            spark,
            lambda graph: _propagate_min_labels(graph, partitioned_labels),
            [forward_graph, reverse_graph],
        )
        labels = upstream.toDF("id", "upstream").join(
            downstream.toDF("id", "downstream"), "id"
        )
        return LookupTable.of(labels), forward_graph.edges.filter("weight > 0").select(
            "src", "dst", "weight"
        )


def _propagate_min_labels(graph: PartitionedGraph, labels: DataFrame) -> DataFrame:
    """Propagate labels to convergence and return the minimum ``value`` reaching each ``src``."""
    is_converged = (col("value") == _PIVOT_LABEL) & ~col("is_new")
    converged_dfs: list[DataFrame] = []
    with ExitStack() as stack:
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                # Neighbours have already received any label that did not decrease in the last step.
                messages = graph.send(
                    labels, _MIN_LABEL_EXPR, along="is_new OR src = dst"
                )
                # Drop inactive nodes, which receive no self-loop message.
                labels = messages.selectExpr("id AS src", "inflow.*").filter(
                    "is_new IS NOT NULL"
                )
            labels, metrics = checkpoint_with_metrics(
                labels,
                n_all=count("*"),
                n_new=count_if("is_new"),
                n_final=count_if(is_converged),
            )
            if not metrics["n_new"]:
                return union_all([*converged_dfs, labels]).drop("is_new")
            if 2 * metrics["n_final"] > metrics["n_all"]:
                converged_dfs.append(labels.filter(is_converged))
                labels = labels.filter(~is_converged)
                graph = stack.enter_context(closing(graph.narrow_to(labels)))


def _filter_same_label_edges(
    edges: DataFrame, labels: LookupTable, hubs: Mapping[str, HotKeys]
) -> DataFrame:
    """Return ``src, dst, lot, weight`` for the edges whose endpoints have matching labels.

    Edges inside a resolved SCC only need to be counted, so they are aggregated under a null ``src``.
    """
    matching_edges = join_lookups(
        edges, _build_endpoint_lookups(labels), hot=hubs
    ).filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
    unresolved_src = when(col("dst_upstream") != col("dst_downstream"), col("src"))
    return matching_edges.groupBy(
        unresolved_src.alias("src"), "dst", col("dst_upstream").alias("lot")
    ).agg(F.sum("weight").cast("bigint").alias("weight"))


def _count_degrees(edges: DataFrame) -> DataFrame:
    endpoints = explode_endpoints(
        edges,
        [col("src").alias("id"), lit(True).alias("starts")],
        [col("dst"), lit(False)],
    )
    return endpoints.groupBy("id").agg(
        count_if(~col("starts")).alias("n_incoming"),
        count_if("starts").alias("n_outgoing"),
    )


def _build_endpoint_lookups(nodes: LookupTable) -> dict[str, LookupTable]:
    columns = nodes.rows.columns
    return {
        endpoint: nodes.renamed(
            {
                name: endpoint if name == "id" else f"{endpoint}_{name}"
                for name in columns
            }
        )
        for endpoint in ("src", "dst")
    }
