"""DuckDB reference SQL for the queries in :mod:`quadrille.plans.loads`."""

from __future__ import annotations

from quadrille.plans.links_sql import all_node_ranks_sql, receiver_ranks_sql
from quadrille.plans.readings_sql import bivariate_densities_sql, threshold_sweep_sql


def _fields(table: str, separator: str) -> str:
    """Build a query that splits each line into the array ``f``, dropping trailing empty fields."""
    non_empty_indices = "list_transform(pieces, lambda piece, i: if(piece = '', 0, i))"
    return f"""
    SELECT *, if(line = '', [''], pieces[:list_max({non_empty_indices})]) AS f
    FROM (SELECT *, regexp_split_to_array(line, '{separator}') AS pieces FROM {table})
    """


def _is_integer(field: str) -> str:
    return f"regexp_full_match({field}, '[+-]?[0-9]{{1,18}}')"


def _is_decimal(field: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(regexp_full_match({field}, '{pattern}') AND isfinite(try_cast({field} AS DOUBLE)))"


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _validate_lines_sql(
    fields_query: str, row_filter: str, field_count_check: str, numeric_check: str
) -> str:
    return f"""
    SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'blank'
                   WHEN NOT ({field_count_check}) THEN 'field_count'
                   WHEN ({numeric_check}) IS NOT TRUE THEN 'bad_number' END AS reason
    FROM ({fields_query}) WHERE {row_filter}
    """


_METRIC_FIELDS = f"""
SELECT *, row_number() OVER (PARTITION BY dataset, file_kind ORDER BY line_id) - 1 AS row_id
FROM ({_fields("metric_lines", ",")}) WHERE dataset IN ('bivariate', 'multivariate')
"""
_FEATURE_LINES = _validate_lines_sql(
    _METRIC_FIELDS,
    "file_kind IN ('train', 'validation')",
    "len(f) = if(dataset = 'bivariate', 2, 11)",
    f"len(list_filter(f, lambda x: {_is_decimal('x')})) = len(f)",
)
_LABEL_LINES = _validate_lines_sql(
    _METRIC_FIELDS, "file_kind = 'labels'", "len(f) = 1", _is_integer("f[1]")
)
_COLON_RATING_LINES = _validate_lines_sql(
    _fields("rating_lines", "::"),
    "feed IN ('bulk', 'personal')",
    "len(f) = 4",
    " AND ".join([_is_integer("f[1]"), _is_integer("f[2]"), _is_decimal("f[3]")]),
)
_COMMA_RATING_LINES = _validate_lines_sql(
    _fields("rating_lines", ","),
    "feed = 'comma'",
    "len(f) >= 3",
    " AND ".join(
        [
            _is_integer("trim(f[1], ' ')"),
            _is_integer("trim(f[2], ' ')"),
            _is_decimal("f[3]"),
        ]
    ),
)
_CATALOGUE_LINES = _validate_lines_sql(
    _fields("movie_lines", "::"), "true", "len(f) >= 2", _is_integer("f[1]")
)

_ADJACENCY = f"""
SELECT f[1] AS src, list_transform(f[2:], lambda name: {_trim_sql("name")}) AS links
FROM ({_fields("link_lines", "[:,]")}) WHERE len(f) > 0
"""
_LINE_SHARES = (
    f"SELECT src, unnest(links) AS dst, 1 / len(links) AS share FROM ({_ADJACENCY})"
)
_LINES_PER_SOURCE = f"SELECT src, count(*) FROM ({_ADJACENCY}) GROUP BY src"

ADJACENCY_LINE_RANKS = f"""
SELECT name AS page, rank AS page_rank
FROM ({receiver_ranks_sql(_LINE_SHARES, _LINES_PER_SOURCE, 10)}) WHERE iteration = 10
"""

_CLEANED_LINES = f"""
FROM (SELECT {_trim_sql("src")} AS src, list_filter(links, lambda name: name <> '') AS links
      FROM ({_ADJACENCY}))
WHERE src <> ''
"""
_CLEANED_LINKS = f"SELECT src, unnest(links) AS dst FROM ({_CLEANED_LINES})"
_CLEANED_NODES = (
    f"SELECT DISTINCT unnest(list_append(links, src)) AS name FROM ({_CLEANED_LINES})"
)

CLEANED_LINE_RANKS = f"""
SELECT name AS page, rank AS page_rank FROM ({all_node_ranks_sql(_CLEANED_LINKS, _CLEANED_NODES)})
"""

EDGES_WITH_SHARES = f"""
SELECT *, n_links / out_degree AS share FROM (
    SELECT src, dst, count(*) AS n_links, sum(n_links) OVER (PARTITION BY src)::BIGINT AS out_degree
    FROM ({_CLEANED_LINKS}) GROUP BY src, dst)
"""

NUMBERED_FEATURES = f"""
SELECT dataset, file_kind, row_id, f::DOUBLE[] AS features
FROM ({_FEATURE_LINES}) WHERE reason IS NULL
"""

LABELLED_VALIDATION_POINTS = f"""
SELECT dataset, row_id, features, label FROM ({NUMBERED_FEATURES})
JOIN (SELECT dataset, row_id, f[1]::BIGINT AS label FROM ({_LABEL_LINES}) WHERE reason IS NULL)
USING (dataset, row_id) WHERE file_kind = 'validation'
"""

_BIVARIATE_POINTS = f"""
SELECT dataset, file_kind AS set_name, row_id, features[1] AS latency, features[2] AS throughput
FROM ({NUMBERED_FEATURES}) WHERE dataset = 'bivariate'
"""
_BIVARIATE_VALIDATION = f"""
SELECT 0 AS part, density, label
FROM scored LEFT JOIN ({LABELLED_VALIDATION_POINTS}) USING (dataset, row_id)
WHERE set_name = 'validation'
"""
_OUTLIERS = f"""
SELECT row_id, latency, throughput, log_density, epsilon, f1
FROM scored, ({threshold_sweep_sql(_BIVARIATE_VALIDATION)})
WHERE set_name = 'train' AND is_best AND density < epsilon
"""

BIVARIATE_TRAINING_OUTLIERS = f"""
WITH scored AS MATERIALIZED ({bivariate_densities_sql(_BIVARIATE_POINTS)}) {_OUTLIERS}
"""

SHARED_MEAN_TRAINING_OUTLIERS = f"""
WITH scored AS MATERIALIZED ({bivariate_densities_sql(_BIVARIATE_POINTS, "mx")}) {_OUTLIERS}
"""

TYPED_COLON_RATINGS = f"""
SELECT feed, f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, f[3]::DOUBLE AS rating,
    CASE WHEN regexp_full_match(f[4], '[0-9]{{1,10}}') THEN to_timestamp(f[4]::BIGINT) END
        AS rated_at
FROM ({_COLON_RATING_LINES}) WHERE reason IS NULL
"""

TYPED_COMMA_RATINGS = f"""
SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS item_id, f[3]::DOUBLE AS rating
FROM ({_COMMA_RATING_LINES}) WHERE reason IS NULL
"""

LATEST_TITLES = f"""
SELECT f[1]::BIGINT AS item_id, arg_max(f[2], line_id) AS title, count(*) AS n_lines
FROM ({_CATALOGUE_LINES}) WHERE reason IS NULL GROUP BY item_id
"""

MALFORMED_LINES = f"""
SELECT * FROM (
    SELECT 'metric_lines' AS source_table, line_id, reason FROM ({_FEATURE_LINES})
    UNION ALL SELECT 'metric_lines', line_id, reason FROM ({_LABEL_LINES})
    UNION ALL SELECT 'rating_lines', line_id, reason FROM ({_COLON_RATING_LINES})
    UNION ALL SELECT 'rating_lines', line_id, reason FROM ({_COMMA_RATING_LINES})
    UNION ALL SELECT 'movie_lines', line_id, reason FROM ({_CATALOGUE_LINES}))
WHERE reason IS NOT NULL
"""
