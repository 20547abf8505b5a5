"""DuckDB reference SQL for the queries in :mod:`quadrille.plans.links`."""

from __future__ import annotations

_LINKS = "SELECT src, dst FROM page_links WHERE src IS NOT NULL AND dst IS NOT NULL"
_UNIFORM_SHARES = """
SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
FROM links GROUP BY src, dst
"""
_NODES = "SELECT src AS name FROM links UNION SELECT dst FROM links"


def all_node_ranks_sql(
    links_query: str, nodes_query: str = _NODES, trust: str = "1"
) -> str:
    """Build a query for ``name, rank, n_incoming, n_outgoing`` after ten iterations over all nodes."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({links_query}),
    shares AS MATERIALIZED ({_UNIFORM_SHARES}),
    nodes AS MATERIALIZED (SELECT name, ({trust})::DOUBLE AS trust FROM ({nodes_query})),
    walk(iteration, name, rank) AS (
        SELECT 0, name, trust FROM nodes
        UNION ALL
        SELECT iteration + 1, name, sum(part) FROM (
            SELECT iteration, name, 0.15 * trust AS part FROM walk JOIN nodes USING (name)
            UNION ALL
            SELECT iteration, dst, 0.85 * rank * share FROM walk JOIN shares ON name = src)
        WHERE iteration < 10 GROUP BY iteration, name)
    SELECT name, rank,
        (SELECT count(*) FROM links WHERE dst = name) AS n_incoming,
        (SELECT count(*) FROM links WHERE src = name) AS n_outgoing
    FROM walk WHERE iteration = 10
    """


def receiver_ranks_sql(
    shares_query: str, initial_ranks_query: str, iterations: int
) -> str:
    """Build a query for ``iteration, name, rank`` that drops nodes receiving no contributions."""
    return f"""
    WITH RECURSIVE shares AS MATERIALIZED ({shares_query}),
    walk(iteration, name, rank) AS (
        SELECT 0, name, rank::DOUBLE FROM ({initial_ranks_query}) AS start(name, rank)
        UNION ALL
        SELECT iteration + 1, dst, 0.15 + 0.85 * sum(rank * share)
        FROM walk JOIN shares ON name = src WHERE iteration < {iterations} GROUP BY iteration, dst)
    SELECT * FROM walk
    """


def _site_sql(url: str) -> str:
    return f"""translate(nullif(regexp_extract({url}, '://([^/]*)', 1), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


_SOURCES = "SELECT DISTINCT src, 1 FROM links"

RECEIVING_PAGE_RANKS = f"""
WITH links AS ({_LINKS})
SELECT name AS page, rank AS page_rank
FROM ({receiver_ranks_sql(_UNIFORM_SHARES, _SOURCES, 10)}) WHERE iteration = 10
"""

ALL_PAGE_RANKS = (
    f"SELECT name AS page, rank AS page_rank FROM ({all_node_ranks_sql(_LINKS)})"
)

HOME_PAGE_SEEDED_RANKS = f"""
SELECT name AS page, ends_with(name, '/') AS is_trusted, rank AS page_rank
FROM ({all_node_ranks_sql(_LINKS, trust="ends_with(name, '/')")})
"""

RANK_CONVERGENCE = f"""
WITH links AS ({_LINKS}),
ranks AS MATERIALIZED ({receiver_ranks_sql(_UNIFORM_SHARES, _SOURCES, 20)}),
moves AS (
    SELECT * FROM ranks
    FULL JOIN (SELECT iteration + 1 AS iteration, name, rank AS previous FROM ranks)
    USING (iteration, name))
SELECT iteration::INT AS round_no, count(rank) AS n_ranked, coalesce(sum(rank), 0) AS total_rank,
    coalesce(max(rank), 0) AS top_rank,
    if(iteration > 0, sum(abs(coalesce(rank, 0) - coalesce(previous, 0))), NULL) AS total_change
FROM range(21) AS iterations(iteration) LEFT JOIN moves USING (iteration) GROUP BY iteration
"""

_SITE_PAIRS = f"""
SELECT * FROM (SELECT {_site_sql("p.src")} AS src, {_site_sql("p.dst")} AS dst FROM page_links AS p)
WHERE src IS NOT NULL AND dst IS NOT NULL
"""
_SITE_LINKS = f"SELECT * FROM ({_SITE_PAIRS}) WHERE src <> dst"
_SITES = f"SELECT DISTINCT unnest([src, dst]) AS name FROM ({_SITE_PAIRS})"

SITE_RANKS = f"""
SELECT name AS site, n_incoming, n_outgoing, rank AS site_rank
FROM ({all_node_ranks_sql(_SITE_LINKS, _SITES)})
"""

TOP_PAGES_PER_SITE = f"""
SELECT site,
    row_number() OVER (PARTITION BY site ORDER BY round(page_rank, 6) DESC, page)::INT AS place,
    page, page_rank, page_rank / sum(page_rank) OVER (PARTITION BY site) AS share
FROM (SELECT *, {_site_sql("page")} AS site FROM ({ALL_PAGE_RANKS}))
WHERE site IS NOT NULL QUALIFY place <= 3
"""

PAGE_DISTANCES = f"""
WITH pages AS MATERIALIZED (
    SELECT page, (SELECT count(DISTINCT src) FROM page_links WHERE dst = page) AS n_sources,
        page_rank
    FROM ({ALL_PAGE_RANKS})),
traits AS (SELECT *, ln(1 + n_sources) AS x, ln(page_rank) AS y FROM pages),
standard AS (
    SELECT *, (x - avg(x) OVER ()) / stddev(x) OVER () AS a,
        (y - avg(y) OVER ()) / stddev(y) OVER () AS b, corr(x, y) OVER () AS r
    FROM traits)
SELECT page, n_sources, page_rank, (a * a + b * b - 2 * r * a * b) / (1 - r * r) AS distance2,
    distance2 > 13.82 AS is_unusual
FROM standard WHERE abs(r) < 1
"""

PAGE_DEGREES = f"""
WITH links AS ({_LINKS})
SELECT name AS page,
    (SELECT count(*) FROM links WHERE dst = name) AS in_degree,
    (SELECT count(*) FROM links WHERE src = name) AS out_degree,
    (SELECT count(DISTINCT src) FROM links WHERE dst = name) AS n_sources,
    (SELECT count(DISTINCT dst) FROM links WHERE src = name) AS n_targets,
    (SELECT count(*) FROM links WHERE src = name AND dst = name) AS n_self_links,
    (SELECT count(*) FROM (FROM links INTERSECT SELECT dst, src FROM links)
     WHERE src = name AND dst <> name) AS n_mutual
FROM ({_NODES})
"""

PAGE_COMPONENTS = f"""
WITH RECURSIVE links AS ({_LINKS}),
neighbours AS MATERIALIZED (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
lowest(page, component) USING KEY (page) AS (
    SELECT name, name FROM ({_NODES})
    UNION ALL
    SELECT dst, min(offered.component)
    FROM lowest AS offered JOIN neighbours ON offered.page = src
    JOIN recurring.lowest AS held ON held.page = dst
    WHERE offered.component < held.component GROUP BY dst)
SELECT page, component, count(*) OVER (PARTITION BY component) AS n_pages FROM lowest
"""

LATEST_CRAWL_LINKS = """
SELECT src, dst, count(*) AS n_links, crawled_at
FROM (FROM page_links WHERE src IS NOT NULL
      QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY src))
WHERE dst IS NOT NULL GROUP BY src, dst, crawled_at
"""
