"""Queries over the crawled link graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, log, log1p

from quadrille import filesystem
from quadrille.functions.times import date_to_utc_timestamp
from quadrille.jobs.incremental import LinkSnapshot
from quadrille.jobs.page_rank import ResumablePageRank, to_page_ranks, refresh_ranks
from quadrille.operators.anomaly.fleet import flag_outliers
from quadrille.operators.graph import links
from quadrille.operators.graph.components import connected_components
from quadrille.operators.graph.cycles import strongly_connected_components
from quadrille.operators.graph.page_rank import (
    run_to_convergence,
    get_top_k_nodes,
    page_rank,
)
from quadrille.operators.ordering import top_k_per_group
from quadrille.sources.replay import batches
from quadrille.sources.tables import read_table
from quadrille.workspace import (
    checkpoint,
    get_or_create_output_folder,
    create_output_folder,
    write_scratch_table,
)

# First day of the recrawl week.
RECRAWL_START = date(2025, 6, 24)
# Squared Mahalanobis distance exceeded by 0.1% of points in a two-dimensional Gaussian.
OUTLIER_DISTANCE_SQ = 13.82


def page_rank_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten PageRank iterations, dropping pages that receive no contributions."""
    return to_page_ranks(page_rank(_read_links(spark, folder)))


def page_rank_all_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Run ten PageRank iterations over all pages, including those with no inbound links."""
    return to_page_ranks(page_rank(_read_links(spark, folder), keep_all_nodes=True))


def page_rank_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's stationary probability under the random surfer model, to within 0.1%."""
    estimate = run_to_convergence(_read_links(spark, folder))
    filesystem.write_json(
        spark,
        f"{create_output_folder(spark, 'convergence')}/report.json",
        estimate.report(),
    )
    return to_page_ranks(estimate.probabilities())


def page_rank_personalized(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank with home pages as the trusted seed set."""
    is_home_page = col("name").endswith("/")
    ranks = page_rank(
        _read_links(spark, folder), keep_all_nodes=True, trusted=is_home_page
    )
    return ranks.select("name", is_home_page, "rank").toDF(
        "page", "is_trusted", "page_rank"
    )


def page_rank_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the progress log of twenty iterations, split over two runs that share only saved state."""
    state_folder = get_or_create_output_folder(spark, "resumable-ranks")
    for last_iteration in (8, 20):
        ResumablePageRank(spark, state_folder).run_until(
            _read_links(spark, folder), last_iteration
        )
    return ResumablePageRank(spark, state_folder).progress()


def page_rank_recrawl(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's converged rank before and after the last week of recrawls."""
    crawls = read_table(spark, folder, "page_links")
    ranks_folder = get_or_create_output_folder(spark, "stored-ranks")
    old_ranks, new_ranks = (
        refresh_ranks(
            write_scratch_table(
                links.filter_complete_links(links.get_latest_crawls(df))
            ),
            ranks_folder,
        )
        for df in (
            crawls.filter(col("crawled_at") < date_to_utc_timestamp(RECRAWL_START)),
            crawls,
        )
    )
    return old_ranks.toDF("page", "old_rank").join(
        new_ranks.toDF("page", "new_rank"), "page", "full"
    )


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 pages with estimated ranks, stopping early once the top 100 are stable."""
    top_pages = get_top_k_nodes(_read_links(spark, folder), k=100)
    return top_pages.selectExpr("place", "name AS page", "rank AS rank_estimate")


def site_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute site-level PageRank from the links between sites."""
    ranks = page_rank(
        links.build_site_links(_read_links(spark, folder)), keep_all_nodes=True
    )
    return ranks.selectExpr(
        "name AS site", "n_incoming", "n_outgoing", "rank AS site_rank"
    )


def top_pages_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's top three pages with their share of the site's total rank."""
    pages = links.with_site(page_rank_all_nodes(spark, folder))
    # Round so that ranks differing only by summation order tie; ties are broken by page name.
    pages = checkpoint(pages.withColumn("rounded", F.round("page_rank", 6))).dropna(
        subset="site"
    )
    site_totals = pages.groupBy("site").agg(F.sum("page_rank").alias("total"))
    return (
        top_k_per_group(pages, ["site"], [desc("rounded"), "page"], 3)
        .join(site_totals, "site")
        .selectExpr("site", "place", "page", "page_rank", "page_rank / total AS share")
    )


def unusual_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Score pages and flag outliers by their rank and number of distinct linking pages."""
    links_by_target = _read_links(spark, folder).groupBy(col("dst").alias("page"))
    pages = (
        page_rank_all_nodes(spark, folder)
        .join(
            links_by_target.agg(count_distinct("src").alias("n_sources")),
            "page",
            "left",
        )
        .fillna(0, ["n_sources"])
    )
    scored = flag_outliers(
        pages, [log1p("n_sources"), log("page_rank")], OUTLIER_DISTANCE_SQ
    )
    return scored.select("page", "n_sources", "page_rank", "distance2", "is_unusual")


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's degrees, self-links and mutual links, showing hubs, dead ends and orphans."""
    return links.compute_degree_stats(_read_links(spark, folder))


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's weakly connected component; no rank flows between components."""
    components = connected_components(_read_links(spark, folder))
    return components.selectExpr("name AS page", "component", "size AS n_pages")


def rank_traps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    components = strongly_connected_components(_read_links(spark, folder))
    return components.withColumnsRenamed(
        {"name": "page", "component": "group_name", "size": "n_pages"}
    )


def link_snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch of crawls into the link snapshot and return the current links."""
    snapshot = LinkSnapshot(spark, create_output_folder(spark, "link-snapshot"))
    for batch_id, batch_df in enumerate(
        batches(read_table(spark, folder, "page_links"), "crawled_at")
    ):
        snapshot.merge(batch_df, batch_id)
    return snapshot.read()


def _read_links(spark: SparkSession, folder: str) -> DataFrame:
    return links.filter_complete_links(read_table(spark, folder, "page_links"))
