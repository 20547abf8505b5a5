"""PageRank, run for a fixed number of iterations or until a guaranteed error bound is met.

Each iteration sets ``rank = (1 - damping) + damping * inflow``, where a node's inflow is the sum of
``rank / n_outgoing`` over its incoming links. Ranks are not normalised, and the rank of dangling
nodes (those without outgoing links) is not redistributed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, try_divide, when

from quadrille.operators.graph.link_graph import LinkGraph
from quadrille.operators.graph.node_blocks import NodeBlocks
from quadrille.operators.ordering import top_k_per_group
from quadrille.operators.propagation import PartitionedGraph
from quadrille.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

DAMPING = 0.85
ITERATIONS = 10
# Number of iterations that run as one Spark job between checkpoints.
ITERATIONS_PER_CHECK = 5


def _base_rank(damping: float) -> float:
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    return round(1 - damping, 15)


class PageRankRunner:
    """Runs PageRank iterations over a link table. Use it as a context manager.

    By default a node with no incoming contributions becomes unranked and stops contributing, which
    can cascade downstream. With ``keep_all_nodes`` it keeps its base rank of ``1 - damping``. If
    ``trusted``, a condition on ``name``, is given, only matching nodes have a base rank. If
    ``normalise`` is false, link weights are used as is rather than divided by ``n_outgoing``.

    A *state* is a checkpointed DataFrame with one row per node, whose ``rank`` is null if unranked.
    """

    def __init__(
        self,
        links: DataFrame,
        *,
        damping: float = DAMPING,
        keep_all_nodes: bool = False,
        trusted: Column | None = None,
        normalise: bool = True,
    ) -> None:
        base_rank = _base_rank(damping)
        graph = LinkGraph.from_links(links)
        self._nodes = graph.nodes
        self._network = PartitionedGraph.lay_out(
            graph.edges, graph.hubs, graph.partitions
        )
        self._trust = lit(1.0) if trusted is None else trusted.cast("double")
        self._base = self._trust * base_rank
        self._divisor = col("n_outgoing") if normalise else lit(1)
        self._keep_all_nodes = keep_all_nodes
        inflow = coalesce("inflow", lit(0.0)) if keep_all_nodes else col("inflow")
        self._next_rank = col("base") + damping * inflow

    def __enter__(self) -> PageRankRunner:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._network.close()

    def start(self, ranks: DataFrame | None = None) -> DataFrame:
        """Build the initial state from ``ranks`` (``name, rank``), or with rank 1 per active node."""
        if ranks is None:
            is_active = lit(self._keep_all_nodes) | (col("n_outgoing") > 0)
            return self._state(self._nodes, when(is_active, self._trust))
        rank = coalesce("rank", self._base) if self._keep_all_nodes else col("rank")
        return self._state(
            self._nodes.join(ranks.select("name", "rank"), "name", "left"), rank
        )

    def advance(
        self, state: DataFrame, iterations: int, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run ``iterations`` iterations as one job and return the new state and its metrics.

        ``metrics`` are aggregates over the updated ``rank`` and its starting value, ``before``.
        """
        nodes = state.withColumn("before", col("rank")).drop("rank")
        for _ in range(iterations):
            contributions = state.selectExpr(
                "id AS src", "try_divide(rank, divisor) AS value"
            )
            inflow = self._network.send(contributions)
            state = nodes.join(inflow, "id", "left").withColumn("rank", self._next_rank)
        with self._network.layout():
            return checkpoint_with_metrics(
                state.drop("inflow"), n_nodes=count("*"), **metrics
            )

    def ranks(self, state: DataFrame) -> DataFrame:
        """Return ``name``, ``n_incoming``, ``n_outgoing`` and ``rank`` for each ranked node."""
        ranked = state.filter(col("rank").isNotNull()).select("id", "rank")
        return self._nodes.join(ranked.hint("shuffle_hash"), "id").drop("id")

    def _state(self, nodes: DataFrame, rank: Column) -> DataFrame:
        state = nodes.select(
            "id",
            self._divisor.alias("divisor"),
            self._base.alias("base"),
            rank.cast("double").alias("rank"),
        )
        with self._network.layout():
            return checkpoint(state.repartition(self._network.partitions, "id"))


def page_rank(
    links: DataFrame,
    iterations: int = ITERATIONS,
    *,
    start: DataFrame | None = None,
    **options: Any,
) -> DataFrame:
    """Run PageRank on a link table for a fixed number of iterations.

    ``options`` are passed to :class:`PageRankRunner`; ``start`` overrides the initial ranks.
    """
    if iterations < 0:
        raise ValueError(f"the number of iterations cannot be {iterations}")
    with PageRankRunner(links, **options) as runner:
        state = runner.start(start)
        for completed in range(0, iterations, ITERATIONS_PER_CHECK):
            state, _ = runner.advance(
                state, min(ITERATIONS_PER_CHECK, iterations - completed)
            )
        return runner.ranks(state)


@dataclass(frozen=True)
class RankEstimate:
    """Approximate ranks, with guaranteed bounds on their error relative to the fixed point."""

    ranks: DataFrame
    iterations: int
    total_rank: float
    last_change: float
    relative_error: float
    total_error: float

    def probabilities(self) -> DataFrame:
        """Normalise ranks to sum to 1, equivalent to redistributing dangling nodes' rank uniformly."""
        return self.ranks.withColumn("rank", try_divide("rank", lit(self.total_rank)))

    def report(self) -> dict[str, float]:
        return {
            "iterations": self.iterations,
            "last_change": self.last_change,
            "relative_error": self.relative_error,
        }


def iterate_until(
    links: DataFrame,
    has_converged: Callable[[RankEstimate], bool],
    *,
    damping: float = DAMPING,
    start: DataFrame | None = None,
    max_iterations: int = 1_000,
) -> RankEstimate:
    """Update all ranks in batches of :data:`ITERATIONS_PER_CHECK` iterations until ``has_converged``.

    A batch is an affine map ``x -> floor + M x`` with ``M >= 0``, where ``floor`` is its result for
    all-zero ranks. If a batch changes no rank by more than ``e * floor``, summing over the remaining
    batches shows that every rank has a relative error of at most ``e``. Unlike a threshold on the
    total change, this bound holds for low-ranked and high-ranked nodes alike.
    """
    base_rank = _base_rank(damping)
    contraction = damping**ITERATIONS_PER_CHECK
    graph = LinkGraph.from_links(links)
    if start is None:
        blocks = NodeBlocks.lay_out(graph, lit(base_rank))
    else:
        initial_nodes = graph.nodes.join(start.select("name", "rank"), "name", "left")
        blocks = NodeBlocks.lay_out(
            replace(graph, nodes=initial_nodes), coalesce("rank", lit(base_rank))
        )
    with closing(blocks):
        floor = blocks.advance(
            blocks.vector(base_rank), ITERATIONS_PER_CHECK - 1, base_rank, damping
        )
        ranks = floor if start is None else blocks.vector()
        for iterations in range(
            2 * ITERATIONS_PER_CHECK - 1, max_iterations + 1, ITERATIONS_PER_CHECK
        ):
            prev_ranks, ranks = ranks, blocks.advance(
                ranks, ITERATIONS_PER_CHECK, base_rank, damping
            )
            block_stats = blocks.summarise(
                _compute_convergence_stats, ranks, prev_ranks, floor
            )
            totals, changes, errors = np.reshape(block_stats, (-1, 3)).T
            estimate = RankEstimate(
                graph.nodes.join(blocks.rows(ranks).hint("shuffle_hash"), "id").drop(
                    "id"
                ),
                iterations,
                total_rank=math.fsum(totals),
                last_change=math.fsum(changes),
                relative_error=float(errors.max(initial=0.0)),
                total_error=math.fsum(changes) * contraction / (1 - contraction),
            )
            log.info(
                "iteration %(iterations)d: ranks moved by %(last_change).3g",
                estimate.report(),
            )
            if has_converged(estimate):
                return estimate
    raise RuntimeError(f"the ranks did not settle within {max_iterations} iterations")


def _compute_convergence_stats(
    ranks: np.ndarray, before: np.ndarray, floor: np.ndarray
) -> tuple[float, float, float]:
    change = np.abs(ranks - before)
    return ranks.sum(), change.sum(), (change / floor).max()


def run_to_convergence(
    links: DataFrame, tolerance: float = 9e-4, **options: Any
) -> RankEstimate:
    """Iterate until every rank is within a relative ``tolerance`` of the fixed point.

    ``options`` are passed to :func:`iterate_until`.
    """
    return iterate_until(
        links, lambda estimate: estimate.relative_error <= tolerance, **options
    )


def get_top_k_nodes(
    links: DataFrame, k: int = 100, tolerance: float = 0.045
) -> DataFrame:
    """Return the top ``k`` nodes with normalised ranks, without requiring the rest to converge.

    Starting from zero, every rank approaches its limit from below. Iteration stops once the total
    error is at most ``tolerance`` times the combined rank of the top ``k`` nodes, or once every
    rank's relative error is within ``tolerance``.
    """

    def select_top_nodes(estimate: RankEstimate) -> DataFrame:
        return top_k_per_group(estimate.probabilities(), [], [desc("rank"), "name"], k)

    def has_converged(estimate: RankEstimate) -> bool:
        if estimate.relative_error <= tolerance:
            return True
        required_mass = estimate.total_error / estimate.total_rank / tolerance
        return (
            required_mass <= 1
            and required_mass
            <= select_top_nodes(estimate).agg(F.sum("rank")).first()[0]
        )

    return select_top_nodes(iterate_until(links, has_converged))
