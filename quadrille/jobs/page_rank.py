"""PageRank jobs: rank adjacency list files, run with checkpoints, and refresh a stored table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from quadrille import filesystem
from quadrille.jobs.loads import load_adjacency
from quadrille.operators.graph.links import adjacency_to_weighted_links
from quadrille.operators.graph.page_rank import (
    PageRankRunner,
    run_to_convergence,
    page_rank,
)
from quadrille.sources.quarantine import LENIENT, QuarantinePolicy
from quadrille.sources.stored import StoredTable
from quadrille.sources.tables import create_report_table
from quadrille.workspace import write_table

RANK_SCHEMA = "page string, page_rank double"
PROGRESS_SCHEMA = "round_no int, n_ranked bigint, total_rank double, top_rank double, total_change double"


def to_page_ranks(ranks: DataFrame) -> DataFrame:
    """Select ``name`` and ``rank`` as ``page`` and ``page_rank``."""
    return ranks.select(col("name").alias("page"), col("rank").alias("page_rank"))


def rank_pages_from_files(
    spark: SparkSession,
    input_path: str,
    iterations: int,
    output_path: str | None = None,
    *,
    quarantine: QuarantinePolicy = LENIENT,
    tidy: bool = False,
    keep_all_nodes: bool = False,
) -> DataFrame:
    """Run PageRank on ``source: link, link`` lines, and write the ranks if a path is given.

    By default each line is processed independently: it distributes its source's full rank, and a
    source starts with one unit of rank per line. With ``tidy``, names are cleaned and each source's
    lines are merged into one adjacency list first.
    """
    if output_path:
        filesystem.require_absent(spark, output_path)
    adjacency = load_adjacency(spark, input_path, quarantine, tidy=tidy)
    links = adjacency_to_weighted_links(adjacency)
    initial_ranks = None
    if tidy:
        links = links.drop("weight")
    if not keep_all_nodes:
        initial_ranks = (
            adjacency.groupBy("src")
            .agg(lit(1) if tidy else count("*"))
            .toDF("name", "rank")
        )
    ranks = to_page_ranks(
        page_rank(
            links,
            iterations,
            start=initial_ranks,
            normalise=tidy,
            keep_all_nodes=keep_all_nodes,
        )
    )
    return write_table(ranks, output_path) if output_path else ranks


class ResumablePageRank:
    """A checkpointed PageRank run over one link table that can be stopped and resumed.

    The ranks and the progress log are committed together, so a new run resumes from the last
    complete checkpoint and gives the same results as an uninterrupted run.
    """

    def __init__(self, spark: SparkSession, path: str, save_every: int = 10) -> None:
        self.saves = StoredTable(spark, path, RANK_SCHEMA)
        self.save_every = save_every

    def run_until(
        self, links: DataFrame, last_iteration: int, **runner_options: Any
    ) -> None:
        """Run through ``last_iteration``, passing ``runner_options`` to :class:`PageRankRunner`."""
        progress = self.saves.note() or []
        if len(progress) > last_iteration:
            return
        with PageRankRunner(links, **runner_options) as runner:
            state = runner.start(
                self.ranks().toDF("name", "rank") if progress else None
            )
            for iteration in range(len(progress), last_iteration + 1):
                state, metrics = _run_iteration_with_metrics(runner, state, iteration)
                progress.append(metrics)
                if iteration == last_iteration or (
                    iteration and iteration % self.save_every == 0
                ):
                    self.saves.replace(
                        to_page_ranks(runner.ranks(state)), note=progress
                    )

    def ranks(self) -> DataFrame:
        """Return the ranks from the last checkpoint."""
        return self.saves.read()

    def progress(self) -> DataFrame:
        """Return one row of metrics per iteration, up to the last checkpoint."""
        return create_report_table(
            self.saves.spark, self.saves.note() or [], PROGRESS_SCHEMA
        )


def _run_iteration_with_metrics(
    runner: PageRankRunner, state: DataFrame, iteration: int
) -> tuple[DataFrame, dict]:
    """Run one iteration and collect its metrics. Iteration 0 only measures the initial state."""
    metric_sql = {
        "n_ranked": "count(rank)",
        "total_rank": "nvl(sum(rank), 0)",
        "top_rank": "nvl(max(rank), 0)",
    }
    if iteration:
        metric_sql["total_change"] = "nvl(sum(abs(nvl(rank, 0) - nvl(before, 0))), 0)"
    metric_exprs = {name: expr(sql) for name, sql in metric_sql.items()}
    state, metrics = runner.advance(state, min(iteration, 1), **metric_exprs)
    return state, {"round_no": iteration, **metrics}


def refresh_ranks(links: DataFrame, path: str) -> DataFrame:
    """Run PageRank on ``links`` to convergence, replace the ranks at ``path``, and return them.

    The stored ranks serve as a warm start, and stay readable until the new ones are committed.
    """
    table = StoredTable(links.sparkSession, path, RANK_SCHEMA)
    initial_ranks = table.read().toDF("name", "rank") if table.note() else None
    estimate = run_to_convergence(links, start=initial_ranks)
    table.replace(to_page_ranks(estimate.ranks), note=estimate.report())
    return table.read()
