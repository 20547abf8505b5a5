"""DuckDB reference SQL for the queries in :mod:`quadrille.plans.ratings`."""

from __future__ import annotations

from quadrille.plans.links_sql import all_node_ranks_sql

_IS_USABLE = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
_PERSONAL_RATINGS = f"SELECT * FROM personal_ratings WHERE {_IS_USABLE}"

USABLE_RATINGS = f"SELECT * FROM ratings WHERE {_IS_USABLE}"

CATALOGUE = """
SELECT item_id, title, genres FROM movies WHERE item_id IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY item_id)
"""

SPLITS = f"""
SELECT user_id, item_id, rating, false AS is_personal,
    CASE WHEN draw < 0.6 THEN 'train' WHEN draw < 0.8 THEN 'validation' ELSE 'test' END AS set_name
FROM (SELECT *, ('0x' || md5('42:' || user_id || ':' || item_id)[:8])::BIGINT / 2 ** 32 AS draw
      FROM ({USABLE_RATINGS}))
"""

SPLITS_WITH_PERSONAL = f"""
{SPLITS} UNION ALL SELECT user_id, item_id, rating, true, 'train' FROM ({_PERSONAL_RATINGS})
"""

MEAN_BASELINE_ERRORS = f"""
SELECT set_name, count(*) AS n_rows, train_mean, sqrt(avg((rating - train_mean) ** 2)) AS rmse
FROM (SELECT *, avg(rating) FILTER (set_name = 'train') OVER () AS train_mean
      FROM ({SPLITS_WITH_PERSONAL}))
GROUP BY set_name, train_mean
"""

_BIAS_ITERATION_CTES = ",".join(f"""
    items_{iteration + 1} AS MATERIALIZED (
        SELECT item_id, sum(excess - user_offset) / (count(*) + 5) AS item_offset
        FROM train JOIN users_{iteration} USING (user_id) GROUP BY item_id),
    users_{iteration + 1} AS MATERIALIZED (
        SELECT user_id, sum(excess - item_offset) / (count(*) + 5) AS user_offset
        FROM train JOIN items_{iteration + 1} USING (item_id) GROUP BY user_id)
    """ for iteration in range(10))

BIAS_BASELINE_ERRORS = f"""
WITH sets AS MATERIALIZED (
    SELECT *, rating - avg(rating) FILTER (set_name = 'train') OVER () AS excess FROM ({SPLITS})),
train AS MATERIALIZED (FROM sets WHERE set_name = 'train'),
users_0 AS (SELECT DISTINCT user_id, 0 AS user_offset FROM train),
{_BIAS_ITERATION_CTES}
SELECT set_name, count(*) AS n_rows,
    sqrt(avg((excess - coalesce(user_offset, 0) - coalesce(item_offset, 0)) ** 2)) AS rmse,
    sqrt(avg(excess ** 2)) AS mean_rmse
FROM sets LEFT JOIN users_10 USING (user_id) LEFT JOIN items_10 USING (item_id)
WHERE excess IS NOT NULL GROUP BY set_name
"""

HISTORIES_WITH_TITLES = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id, rating)
        AS place,
    item_id, rating, rated_at, title
FROM ({USABLE_RATINGS} UNION ALL BY NAME {_PERSONAL_RATINGS}) LEFT JOIN ({CATALOGUE}) USING (item_id)
"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n_users DESC, item_id)::INT AS place,
    item_id, title, n_users, mean_rating
FROM (SELECT DISTINCT item_id, title, unnest(string_split(genres, '|')) AS genre FROM ({CATALOGUE}))
JOIN (SELECT item_id, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
      FROM ({USABLE_RATINGS}) GROUP BY item_id) USING (item_id)
WHERE genre <> '' QUALIFY place <= 10
"""

SIMILAR_MOVIES = f"""
WITH likes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_fans
    FROM (SELECT DISTINCT user_id, item_id FROM ({USABLE_RATINGS}) WHERE rating >= 4)),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_both,
        n_both / sqrt(a.n_fans * b.n_fans) AS similarity
    FROM likes AS a JOIN likes AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.n_fans, b.n_fans HAVING n_both >= 2)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_item_id)::INT
        AS place,
    other_item_id, n_both, similarity
FROM pairs QUALIFY place <= 10
"""

_TRANSITIONS = f"""
SELECT lag(item_id) OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS src, item_id AS dst
FROM ({USABLE_RATINGS}) WHERE rated_at IS NOT NULL QUALIFY src <> dst
"""

MOVIE_RANKS = f"""
SELECT name AS item_id, title, n_incoming, rank AS movie_rank
FROM ({all_node_ranks_sql(_TRANSITIONS)}) LEFT JOIN ({CATALOGUE}) AS c ON c.item_id = name
"""

RATER_DISTANCES = f"""
WITH traits AS (
    SELECT user_id, count(*) AS n_ratings, ln(n_ratings) AS x, avg(residual) AS y,
        sqrt(avg(residual ** 2)) AS z
    FROM (SELECT user_id, rating - avg(rating) OVER (PARTITION BY item_id) AS residual
          FROM ({USABLE_RATINGS}))
    GROUP BY user_id HAVING n_ratings >= 5),
apart_from_x AS (
    SELECT *, y - x * regr_slope(y, x) OVER () AS v, z - x * regr_slope(z, x) OVER () AS rest
    FROM traits),
uncorrelated AS (SELECT *, rest - v * regr_slope(rest, v) OVER () AS w FROM apart_from_x),
scored AS (
    SELECT user_id, n_ratings,
        (x - avg(x) OVER ()) ** 2 / var_samp(x) OVER ()
            + (v - avg(v) OVER ()) ** 2 / var_samp(v) OVER ()
            + (w - avg(w) OVER ()) ** 2 / var_samp(w) OVER () AS distance2,
        var_samp(x) OVER () * var_samp(v) OVER () * var_samp(w) OVER () AS determinant
    FROM uncorrelated)
SELECT user_id, n_ratings, distance2,
    -(3 * ln(2 * pi()) + ln(determinant) + distance2) / 2 AS log_density,
    distance2 > 16.27 AS is_unusual
FROM scored WHERE determinant > 0 AND isfinite(determinant)
"""

CURRENT_RATINGS = f"""
SELECT user_id, item_id, rating, rated_at,
    min(received_at) OVER (PARTITION BY user_id, item_id) AS first_received_at
FROM ({USABLE_RATINGS})
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

EVENT_TOTALS = f"""
SELECT item_id, count(*) AS n_events, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ({USABLE_RATINGS})) GROUP BY item_id
"""

SEVEN_DAY_TOP_ITEMS = f"""
WITH periods AS (
    SELECT to_timestamp((floor(epoch(rated_at) / 86400) - days_back) * 86400) AS window_start,
        item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM ({USABLE_RATINGS}), range(7) AS week(days_back)
    WHERE received_at <= rated_at + INTERVAL 24 HOURS GROUP BY window_start, item_id)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, item_id)::INT AS place,
    item_id, title, n_ratings, mean_rating
FROM periods LEFT JOIN ({CATALOGUE}) USING (item_id) QUALIFY place <= 10
"""
