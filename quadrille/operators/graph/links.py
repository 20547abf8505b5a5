"""Link table transformations. A link is a ``src, dst`` row; duplicates and self-links count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    nullif,
    size,
    struct,
    try_divide,
    when,
)

from quadrille.functions.text import extract_host, normalize_host
from quadrille.operators.skew import join_lookup
from quadrille.workspace import checkpoint


def filter_complete_links(df: DataFrame) -> DataFrame:
    """Return the ``src, dst`` pairs where both endpoints are non-null."""
    return df.filter(col("src").isNotNull() & col("dst").isNotNull()).select(
        "src", "dst"
    )


def explode_endpoints(
    links: DataFrame, src_cols: list[Column], dst_cols: list[Column]
) -> DataFrame:
    """Emit one row per link endpoint in a single scan, using the column names of ``src_cols``."""
    names = links.select(*src_cols).columns
    dst_cols = [
        column.alias(name) for column, name in zip(dst_cols, names, strict=True)
    ]
    return links.select(inline(array(struct(*src_cols), struct(*dst_cols))))


def adjacency_to_weighted_links(adjacency: DataFrame) -> DataFrame:
    """Explode ``src, links`` rows into links whose weights sum to 1 per input row.

    A row without links yields a null ``dst``, which only records that the source node exists.
    """
    weight = try_divide(lit(1.0), size("links"))
    return adjacency.withColumn("weight", weight).select(
        "src", explode_outer("links").alias("dst"), "weight"
    )


def build_edge_table(adjacency: DataFrame) -> DataFrame:
    """Aggregate ``src, links`` rows into distinct edges with ``n_links``, ``out_degree``, ``share``."""
    degrees = adjacency.groupBy("src").agg(F.sum(size("links")).alias("out_degree"))
    edges = (
        adjacency.select("src", explode("links").alias("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("n_links"))
    )
    share = col("n_links") / col("out_degree")
    return join_lookup(edges, degrees, ["src"]).withColumn("share", share)


def with_site(pages: DataFrame) -> DataFrame:
    """Add the ``site`` of each ``page``, or null if the page name is not a URL."""
    return pages.withColumn("site", extract_host(col("page"))).withColumn(
        "site", normalize_host(col("site"))
    )


def build_site_links(links: DataFrame) -> DataFrame:
    """Aggregate links between URLs into weighted links between sites.

    Links within a site get a null ``dst``, which only records that the site exists.
    """
    src, dst = col("src"), col("dst")
    links_by_host = links.groupBy(
        extract_host(src).alias("src"), extract_host(dst).alias("dst")
    )
    return (
        checkpoint(links_by_host.agg(count("*").alias("weight")))
        .filter((src != "") & (dst != ""))
        .withColumns({"src": normalize_host(src), "dst": normalize_host(dst)})
        .withColumn("dst", nullif(dst, src))
    )


def get_latest_crawls(crawls: DataFrame) -> DataFrame:
    """Return the rows of each page's latest crawl, ignoring null ``src`` or ``crawled_at``."""
    valid_crawls = crawls.filter(col("src").isNotNull() & col("crawled_at").isNotNull())
    latest_timestamps = valid_crawls.groupBy("src").agg(
        F.max("crawled_at").alias("crawled_at")
    )
    return join_lookup(
        valid_crawls, latest_timestamps, ["src", "crawled_at"], "left_semi"
    )


def compute_degree_stats(links: DataFrame) -> DataFrame:
    """Compute each page's degrees and its counts of distinct neighbours, self-links and mutual links.

    Links are first counted per unordered pair of pages, which puts both directions in the same row
    and avoids a self-join.
    """
    src, dst = col("src"), col("dst")
    pair_counts = links.groupBy(
        least(src, dst).alias("low"), greatest(src, dst).alias("high")
    ).agg(count_if(src <= dst).alias("upward"), count_if(src >= dst).alias("downward"))
    low, high, n_low_to_high, n_high_to_low = map(col, pair_counts.columns)
    is_loop = low == high
    endpoints = explode_endpoints(
        pair_counts,
        [
            low.alias("page"),
            n_high_to_low.alias("n_in"),
            n_low_to_high.alias("n_out"),
            is_loop.alias("loop"),
        ],
        [when(~is_loop, high), n_low_to_high, n_high_to_low, is_loop],
    )
    n_in = col("n_in")
    n_out = col("n_out")
    loop_flag = col("loop")
    return (
        endpoints.filter(col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.sum(n_in).alias("in_degree"),
            F.sum(n_out).alias("out_degree"),
            count_if(n_in > 0).alias("n_sources"),
            count_if(n_out > 0).alias("n_targets"),
            F.sum(when(loop_flag, n_out).otherwise(0)).alias("n_self_links"),
            count_if(~loop_flag & (n_in > 0) & (n_out > 0)).alias("n_mutual"),
        )
    )
