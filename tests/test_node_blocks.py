import numpy as np
import pytest

from quadrille.operators.graph.page_rank import page_rank, iterate_until
from quadrille.tuning import BLOCK_LINKS, settings
from tests.support import assert_same_rows, measure_shuffle_bytes


def after(iterations, links, **options):
    return iterate_until(
        links, lambda estimate: estimate.iterations == iterations, **options
    )


def test_block_iterations_match_join_iterations_on_skewed_graph(spark, any_limits):
    rng = np.random.default_rng(0)
    columns = (
        rng.integers(-20, 40, 150).clip(0),
        rng.integers(0, 50, 150),
        rng.integers(1, 4, 150),
    )
    rows = [
        (f"p{src}", f"p{dst}", int(weight))
        for src, dst, weight in zip(*columns, strict=True)
    ]
    rows += [
        ("p0", "p0", 1),
        ("alone", None, 1),
        ("mute", "p1", 0),
        ("p1", "unweighed", None),
    ]
    links = spark.createDataFrame(rows, "src string, dst string, weight int")
    initial_ranks = spark.createDataFrame(
        [("p0", 7.0), ("p1", None), ("gone", 2.0)], "name string, rank double"
    )
    with settings(spark, {BLOCK_LINKS.key: 4}):
        block_ranks = after(9, links, start=initial_ranks).ranks
    assert_same_rows(
        block_ranks, page_rank(links, 5, start=initial_ranks, keep_all_nodes=True)
    )


def test_additional_iterations_shuffle_partial_sums_without_node_ids(spark):
    n_pages = 4_000
    links = spark.range(10 * n_pages, numPartitions=2).selectExpr(
        f"id % {n_pages} AS src", f"pmod(xxhash64(id), {n_pages}) AS dst"
    )
    short_run_bytes, long_run_bytes = (
        measure_shuffle_bytes(spark, after, iterations, links) for iterations in (9, 19)
    )
    # Each of the two blocks emits at most one partial sum per page per iteration; including the node ID would take 16 bytes per sum.
    assert 0 < long_run_bytes - short_run_bytes < 10 * 2 * n_pages * 12
