from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from quadrille.jobs.page_rank import (
    ResumablePageRank,
    rank_pages_from_files,
    refresh_ranks,
)
from quadrille.operators.graph.components import connected_components
from quadrille.operators.graph.cycles import strongly_connected_components
from quadrille.operators.graph.link_graph import LinkGraph
from quadrille.operators.graph.page_rank import run_to_convergence, page_rank
from quadrille.operators.propagation import PartitionedGraph
from quadrille.plans import links as queries
from tests.brute_force import solve_exact_ranks
from tests.query_runs import ODD, parametrize_query
from tests.support import (
    as_dict,
    assert_same_rows,
    get_physical_plan,
    read_pandas,
    write_text_file,
)

FOUR_PAGE_EDGES = ["ab", "ba", "bc", "ca", "cd", "da"]


def create_links_df(spark, pairs):
    return spark.createDataFrame(
        [tuple(pair) for pair in pairs], "src string, dst string"
    )


def ranks(df):
    return as_dict(df.select("name", "rank"))


@pytest.mark.parametrize(
    ("iterations", "expected"),
    [
        (0, [1, 1, 1, 1]),
        (1, [1.85, 1, 0.575, 0.575]),
        (2, [1.308125, 1.7225, 0.575, 0.394375]),
    ],
)
def test_first_iterations_match_hand_computed_ranks(spark, iterations, expected):
    result = ranks(page_rank(create_links_df(spark, FOUR_PAGE_EDGES), iterations))
    assert [result[page] for page in "abcd"] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("iterations", "expected"), [(1, {"b": 1, "c": 1}), (2, {"c": 1}), (3, {})]
)
def test_chain_drops_one_node_per_iteration(spark, iterations, expected):
    assert (
        ranks(page_rank(create_links_df(spark, ["ab", "bc"]), iterations)) == expected
    )


def test_chain_converges_when_all_nodes_are_kept(spark):
    result = ranks(
        page_rank(create_links_df(spark, ["ab", "bc"]), 3, keep_all_nodes=True)
    )
    assert result == {
        "a": 0.15,
        "b": pytest.approx(0.2775),
        "c": pytest.approx(0.385875),
    }


@pytest.mark.parametrize(
    ("tidy", "expected"),
    [
        (False, {"b": 0.15 + 0.85 * 4 / 3, "c": 0.15 + 0.85 * 8 / 3, "d": 1.0}),
        (
            True,
            {"b": 0.15 + 0.85 * 2 / 5, "c": 0.15 + 0.85 * 2 / 5, "d": 0.15 + 0.85 / 5},
        ),
    ],
)
def test_handles_source_repeated_on_multiple_lines(spark, tmp_path, tidy, expected):
    path = write_text_file(tmp_path / "pages.txt", ["a: b, b, c", "a: c", " a: d"])
    assert as_dict(rank_pages_from_files(spark, path, 1, tidy=tidy)) == pytest.approx(
        expected
    )


def test_raises_on_invalid_arguments_and_non_convergence(spark):
    links = create_links_df(spark, FOUR_PAGE_EDGES)
    with pytest.raises(ValueError, match="iterations"):
        page_rank(links, -1)
    with pytest.raises(ValueError, match="damping"):
        page_rank(links, damping=1.0)
    with pytest.raises(RuntimeError, match="did not settle"):
        run_to_convergence(links, 1e-12, max_iterations=10)


def test_node_ids_are_unique_despite_hash_collisions(spark):
    cycle_edges = [(f"n{n}", f"n{(n + 1) % 40}") for n in range(40)]
    graph = LinkGraph.from_links(create_links_df(spark, cycle_edges), id_bits=8)
    names = as_dict(graph.nodes.select("id", "name"))
    assert sorted(
        (names[e.src], names[e.dst]) for e in graph.edges.collect()
    ) == sorted(cycle_edges)


def test_hub_edges_are_spread_across_partitions(spark, tight):
    graph = LinkGraph.from_links(
        create_links_df(spark, [("hub", f"n{n}") for n in range(400)])
    )
    partitioned_graph = PartitionedGraph.lay_out(graph.edges, graph.hubs, partitions=8)
    partition_sizes = partitioned_graph.edges.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 400 / 3
    partitioned_graph.close()


def test_propagation_step_shuffles_only_partial_sums(spark):
    graph = LinkGraph.from_links(create_links_df(spark, FOUR_PAGE_EDGES))
    partitioned_graph = PartitionedGraph.lay_out(
        graph.edges, graph.hubs, graph.partitions
    )
    with partitioned_graph.layout():
        plan = get_physical_plan(
            partitioned_graph.send(graph.nodes.selectExpr("id AS src", "1D AS value"))
        )
    partitioned_graph.close()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(dst" in plan


def test_page_rank_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    page_rank(create_links_df(spark, FOUR_PAGE_EDGES), 1).collect()
    assert spark.conf.getAll == original_conf


@parametrize_query(queries.page_rank_converged)
def test_converged_ranks_match_exact_ranks_within_tolerance(outcome):
    exact_ranks = solve_exact_ranks(read_pandas(outcome.folder, "page_links"))
    result = as_dict(outcome.rows)
    assert result == pytest.approx(
        (exact_ranks / exact_ranks.sum()).to_dict(), rel=1e-3
    )
    assert sum(result.values()) == pytest.approx(1)


@parametrize_query(queries.page_rank_recrawl, ODD)
def test_recrawl_returns_ranks_for_old_and_new_snapshots(outcome):
    crawls = read_pandas(outcome.folder, "page_links").dropna(
        subset=["src", "crawled_at"]
    )
    snapshot_ranks = [
        solve_exact_ranks(
            rows[rows.crawled_at == rows.groupby("src").crawled_at.transform("max")]
        )
        for rows in (crawls[crawls.crawled_at < "2025-06-24T00:00Z"], crawls)
    ]
    expected = pd.concat(snapshot_ranks, axis=1, keys=["old", "new"]).reset_index()
    assert_same_rows(outcome.rows, expected, rel=1e-3)


def test_failed_refresh_preserves_stored_ranks(spark, tmp_path):
    links = create_links_df(spark, ["ab", "bc"])
    stored_ranks = as_dict(refresh_ranks(links, str(tmp_path)))
    with pytest.raises(Exception, match="lost"):
        refresh_ranks(links.withColumn("dst", raise_error(lit("lost"))), str(tmp_path))
    assert as_dict(ResumablePageRank(spark, str(tmp_path)).ranks()) == stored_ranks


@parametrize_query(queries.approx_top_pages)
def test_approx_top_pages_capture_most_of_exact_top_rank_mass(outcome):
    exact_ranks = solve_exact_ranks(read_pandas(outcome.folder, "page_links"))
    exact_ranks /= exact_ranks.sum()
    top_pages = outcome.rows.to_pandas().sort_values("place")
    assert list(top_pages.place) == list(range(1, min(100, len(exact_ranks)) + 1))
    assert top_pages.rank_estimate.is_monotonic_decreasing and top_pages.page.is_unique
    top_exact_ranks = exact_ranks[top_pages.page].to_numpy()
    assert top_exact_ranks.sum() >= 0.95 * exact_ranks.nlargest(100).sum()
    assert (
        np.abs(top_pages.rank_estimate - top_exact_ranks).sum()
        <= 0.1 * top_exact_ranks.sum()
    )


def test_resume_ignores_uncommitted_checkpoint(spark, tmp_path):
    links = create_links_df(spark, FOUR_PAGE_EDGES)
    ResumablePageRank(spark, str(tmp_path), save_every=2).run_until(links, 3)
    max((tmp_path / "_commits").glob("0*")).unlink()
    resumed = ResumablePageRank(spark, str(tmp_path))
    assert resumed.progress().count() == 3
    resumed.run_until(links, 5)
    assert [row.round_no for row in resumed.progress().collect()] == list(range(6))
    assert as_dict(resumed.ranks()) == pytest.approx(ranks(page_rank(links, 5)))


def test_each_long_chain_is_one_connected_component(spark):
    links = spark.range(600).where("id != 399").selectExpr("id + 1 AS src", "id AS dst")
    expected = [(n, 0, 400) if n < 400 else (n, 400, 201) for n in range(601)]
    assert_same_rows(connected_components(links), expected)


def brute_force_strong_components(links):
    """Compute the expected ``strongly_connected_components`` rows from the reachability matrix."""
    links = links.dropna(subset=["src", "dst"])
    codes, names = pd.factorize(pd.concat([links.src, links.dst]), sort=True)
    src, dst = np.split(codes, 2)
    reachability = np.eye(len(names), dtype=np.float32)
    reachability[src, dst] = 1
    for _ in range(len(names).bit_length()):
        reachability = np.sign(reachability @ reachability)
    scc_ids = (reachability * reachability.T).argmax(axis=1)
    rows = []
    for name, scc_id in zip(names, scc_ids, strict=True):
        src_in_scc = scc_ids[src] == scc_id
        dst_in_scc = scc_ids[dst] == scc_id
        n_in = (dst_in_scc & ~src_in_scc).sum()
        n_out = (src_in_scc & ~dst_in_scc).sum()
        rows.append(
            (
                name,
                names[scc_id],
                (scc_ids == scc_id).sum(),
                n_in,
                n_out,
                src_in_scc.any() and not n_out,
            )
        )
    return rows


def test_scc_groups_long_cycle_but_not_path_between_cycles(spark):
    cycle_edges = [(f"r{n}", f"r{(n + 1) % 30}") for n in range(30)]
    pairs = [*cycle_edges, ("r7", "p"), "pq", "qa", "ab", "ba", "ba", "ss", "qz"]
    links = create_links_df(spark, pairs)
    assert_same_rows(
        strongly_connected_components(links),
        brute_force_strong_components(links.toPandas()),
    )


def test_scc_stops_propagating_converged_labels(spark, monkeypatch):
    send_calls = []
    original_send = PartitionedGraph.send

    def spy_send(graph, *args, **kwargs):
        send_calls.append(graph.edges.sparkSession is spark)
        return original_send(graph, *args, **kwargs)

    monkeypatch.setattr(PartitionedGraph, "send", spy_send)
    links = create_links_df(spark, FOUR_PAGE_EDGES)
    assert_same_rows(
        strongly_connected_components(links),
        brute_force_strong_components(links.toPandas()),
    )
    assert sum(send_calls) == 2 * 6


def test_scc_scans_links_once_for_names_and_once_for_ids(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    links = create_links_df(spark, FOUR_PAGE_EDGES)
    components = strongly_connected_components(
        links.mapInArrow(count_rows, links.schema)
    )
    assert_same_rows(components, brute_force_strong_components(links.toPandas()))
    assert rows_read.value == 2 * len(FOUR_PAGE_EDGES)


def test_scc_skips_converged_core_while_traversing_long_path(
    spark, any_limits, monkeypatch
):
    edge_counts = []
    original_send = PartitionedGraph.send

    def spy_send(graph, *args, **kwargs):
        if graph.edges.sparkSession is spark:
            edge_counts.append(graph.edges.count())
        return original_send(graph, *args, **kwargs)

    monkeypatch.setattr(PartitionedGraph, "send", spy_send)
    core_edges = [
        pair for n in range(100) for pair in (("hub", f"n{n}"), (f"n{n}", "hub"))
    ]
    path_nodes = ["n1", *[f"d{n}" for n in range(14)], "n2"]
    links = create_links_df(spark, [*core_edges, *pairwise(path_nodes)])
    assert_same_rows(
        strongly_connected_components(links),
        brute_force_strong_components(links.toPandas()),
    )
    assert sum(n > len(core_edges) for n in edge_counts) == 2 * 6 < len(edge_counts)


def test_scc_counts_duplicates_and_self_loops_but_ignores_weights_and_null_endpoints(
    spark, any_limits
):
    rng = np.random.default_rng(3)
    random_edges = [
        (f"n{a}", f"n{a + rng.integers(-3, 4)}") for a in rng.integers(0, 40, 90)
    ]
    null_edges = [("lonely", None), (None, "n5"), (None, None)]
    loop_edges = [*["ss"] * 20, "ab", "bb", "bc", "cc", ("", "n7"), ("n7", "")]
    links = create_links_df(
        spark, [*random_edges, *random_edges[:30], *null_edges, *loop_edges]
    )
    components = strongly_connected_components(links.withColumn("weight", lit(0)))
    assert_same_rows(components, brute_force_strong_components(links.toPandas()))


@pytest.mark.parametrize("pairs", [[], [("a", None)], ["ab", "ab", "cb"], ["aa"]])
def test_scc_handles_graphs_without_multi_node_components(spark, pairs):
    links = create_links_df(spark, pairs)
    expected = (
        brute_force_strong_components(links.toPandas())
        if links.dropna().count()
        else []
    )
    assert_same_rows(strongly_connected_components(links), expected)


@parametrize_query(queries.rank_traps)
def test_rank_traps(outcome):
    assert_same_rows(
        outcome.rows,
        brute_force_strong_components(read_pandas(outcome.folder, "page_links")),
    )
