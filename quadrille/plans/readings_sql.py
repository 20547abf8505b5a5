"""DuckDB SQL reference implementations of the queries in :mod:`quadrille.plans.readings`.

Queries that require an eigendecomposition are omitted.
"""

from __future__ import annotations

_POINTS = (
    "SELECT * FROM server_readings WHERE isfinite(latency) AND isfinite(throughput)"
)
_VECTORS = """
SELECT * FROM server_readings
WHERE len(features) = 11 AND len(list_filter(features, lambda x: isfinite(x))) = 11
"""
_CONFUSION_COUNTS = """
count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
count(*) FILTER (NOT flagged AND label = 1) AS fn, count(*) FILTER (NOT flagged AND label = 0) AS tn
"""
_CLASSIFICATION_METRICS = """
tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
"""
_IS_VALID_FIT = "n >= 10 AND sx > 0 AND sy > 0 AND abs(r) <= 0.9999"


def _fit(over_clause: str = "") -> str:
    return f"""
    count(*) {over_clause} AS n, avg(latency) {over_clause} AS mx, avg(throughput) {over_clause} AS my,
    if(min(latency) {over_clause} = max(latency) {over_clause}, 0, stddev(latency) {over_clause}) AS sx,
    if(min(throughput) {over_clause} = max(throughput) {over_clause}, 0, stddev(throughput) {over_clause}) AS sy,
    corr(latency, throughput) {over_clause} AS r
    """


def _squared_distance_sql(throughput_mean_col: str = "my") -> str:
    z_latency = "((latency - mx) / sx)"
    z_throughput = f"((throughput - {throughput_mean_col}) / sy)"
    return f"({z_latency} ** 2 + {z_throughput} ** 2 - 2 * r * {z_latency} * {z_throughput}) / (1 - r * r)"


def _log_density_sql(throughput_mean_col: str = "my") -> str:
    return f"-{_squared_distance_sql(throughput_mean_col)} / 2 - ln(2 * pi() * sx * sy * sqrt(1 - r * r))"


def bivariate_densities_sql(points_sql: str, throughput_mean_col: str = "my") -> str:
    """Build a query that adds each point's density under a Gaussian fitted to the ``train`` set."""
    return f"""
    SELECT *, {_log_density_sql(throughput_mean_col)} AS log_density, exp(log_density) AS density
    FROM ({points_sql}), (SELECT {_fit()} FROM ({points_sql}) WHERE set_name = 'train')
    WHERE sx > 0 AND sy > 0 AND abs(r) < 1
    """


def threshold_sweep_sql(scored_sql: str) -> str:
    """Build a query that evaluates every candidate threshold on ``density, label`` rows per ``part``."""
    return f"""
    WITH judged AS MATERIALIZED ({scored_sql}),
    candidates AS (
        SELECT part, step::INT AS step,
            if(step = 1000, high, low + step * ((high - low) / 1000)) AS epsilon
        FROM (SELECT part, min(density) AS low, max(density) AS high FROM judged GROUP BY part),
            range(1001) AS steps(step)),
    counts AS (
        SELECT part, step, epsilon, {_CONFUSION_COUNTS}
        FROM (SELECT *, density < epsilon AS flagged FROM candidates JOIN judged USING (part))
        GROUP BY part, step, epsilon)
    SELECT * EXCLUDE tn, {_CLASSIFICATION_METRICS},
        tp > 0 AND row_number() OVER (PARTITION BY part ORDER BY f1 DESC, step) = 1 AS is_best
    FROM counts
    """


_SCORED = bivariate_densities_sql(_POINTS)
_VALIDATION = f"""
SELECT reading_id, host, density, label
FROM ({_SCORED}) LEFT JOIN reading_labels USING (reading_id) WHERE set_name = 'validation'
"""

FEATURE_SUMMARIES = f"""
SELECT set_name, feature::INT AS feature, count(*) AS n, avg(x) AS mean, var_samp(x) AS variance,
    min(x) AS min_value, max(x) AS max_value
FROM (SELECT set_name, unnest(range(11)) AS feature, unnest(features) AS x FROM ({_VECTORS}))
GROUP BY set_name, feature
"""

_FEATURE_PAIRS = f"""
SELECT set_name, (received_at AT TIME ZONE 'UTC')::DATE AS received_day, i::INT AS i, j::INT AS j,
    features[i + 1] AS x, features[j + 1] AS y
FROM ({_VECTORS}), range(11) AS a(i), range(11) AS b(j)
"""

TRAINING_COVARIANCES = f"""
SELECT i, j, count(*) AS n, covar_samp(x, y) AS covariance,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM ({_FEATURE_PAIRS}) WHERE set_name = 'train' GROUP BY i, j HAVING n > 1
"""

CUMULATIVE_DAILY_COVARIANCES = f"""
WITH pairs AS (FROM ({_FEATURE_PAIRS}) WHERE i >= j)
SELECT model_day, i, j, count(*) AS n, avg(x) AS mean_i, covar_samp(x, y) AS covariance
FROM (SELECT DISTINCT received_day AS model_day FROM pairs) JOIN pairs ON received_day <= model_day
GROUP BY model_day, i, j
"""

FITS_BY_HOST = f"""
SELECT host, n, mx AS mean_latency, my AS mean_throughput, if(n > 1, sx * sx, NULL) AS var_latency,
    if(n > 1, sy * sy, NULL) AS var_throughput, if(sx > 0 AND sy > 0, r, NULL) AS rho
FROM (SELECT host, {_fit()} FROM ({_POINTS})
      WHERE set_name = 'train' AND host IS NOT NULL GROUP BY host)
"""

LOG_DENSITIES = f"""
SELECT reading_id, log_density, {_log_density_sql("mx")} AS log_density_shared_mean FROM ({_SCORED})
"""

METRICS_BY_THRESHOLD = f"""
SELECT * EXCLUDE part FROM ({threshold_sweep_sql(f"SELECT 0 AS part, * FROM ({_VALIDATION})")})
"""

CONFUSION_BY_HOST = f"""
SELECT *, {_CLASSIFICATION_METRICS} FROM (
    SELECT host, {_CONFUSION_COUNTS} FROM (SELECT *, density < 0.0001 AS flagged FROM ({_VALIDATION}))
    WHERE host IS NOT NULL AND label IN (0, 1) GROUP BY host)
"""

_TRAINING_FOLDS = "FROM folded JOIN range(5) AS parts(part) ON part <> fold"

CROSS_VALIDATED_THRESHOLDS = f"""
WITH folded AS (SELECT *, (reading_id % 5 + 5) % 5 AS fold FROM ({_VALIDATION})),
tuned AS (
    SELECT fold, coalesce(epsilon, 0) AS epsilon, coalesce(f1, 0) AS tuning_f1
    FROM range(5) AS folds(fold)
    LEFT JOIN ({threshold_sweep_sql(_TRAINING_FOLDS)}) ON part = fold AND is_best),
counts AS (
    SELECT fold::INT AS fold, epsilon, tuning_f1, {_CONFUSION_COUNTS}
    FROM (SELECT *, density < epsilon AS flagged FROM tuned LEFT JOIN folded USING (fold))
    GROUP BY fold, epsilon, tuning_f1)
SELECT fold, epsilon, tuning_f1, tp, fp, fn, f1 FROM (SELECT *, {_CLASSIFICATION_METRICS} FROM counts)
"""

FLAGGED_READING_RUNS = f"""
WITH timeline AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY taken_at, reading_id) AS place
    FROM ({_SCORED}) WHERE host IS NOT NULL AND taken_at IS NOT NULL)
SELECT arg_min(reading_id, place) AS first_reading_id, host, min(taken_at) AS started_at,
    max(taken_at) AS ended_at, count(*) AS n_readings, min(log_density) AS min_log_density
FROM (SELECT *, place - row_number() OVER (PARTITION BY host ORDER BY place) AS run
      FROM timeline WHERE density < 0.0001)
GROUP BY host, run
"""

DENSITIES_AGAINST_PREVIOUS_WEEK = f"""
SELECT reading_id, n AS n_baseline, CASE WHEN {_IS_VALID_FIT} THEN {_log_density_sql()} END AS log_density
FROM (SELECT *, {_fit("OVER week")} FROM ({_POINTS})
      WHERE host IS NOT NULL AND taken_at IS NOT NULL
      WINDOW week AS (PARTITION BY host ORDER BY floor(epoch(taken_at) / 86400)
                      RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING))
"""

DISTANCES_FROM_HOST_HISTORY = f"""
SELECT reading_id, n AS n_history, CASE WHEN {_IS_VALID_FIT} THEN {_squared_distance_sql()} END AS distance2
FROM (SELECT *, {_fit("OVER history")} FROM ({_POINTS}) WHERE host IS NOT NULL
      WINDOW history AS (PARTITION BY host ORDER BY received_at, reading_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

LIVE_ALERTS = f"""
SELECT reading_id, host, taken_at, log_density, epsilon
FROM ({_SCORED}), ({METRICS_BY_THRESHOLD})
WHERE set_name = 'live' AND is_best AND density < epsilon
"""

SIX_HOUR_SUMMARIES = f"""
SELECT host, to_timestamp(floor(epoch(taken_at) / 21600) * 21600) AS window_start, count(*) AS n,
    avg(latency) AS mean_latency, max(latency) AS max_latency,
    avg(throughput) AS mean_throughput, min(throughput) AS min_throughput
FROM ({_POINTS}) WHERE host IS NOT NULL AND received_at <= taken_at + INTERVAL 1 HOUR
GROUP BY host, window_start
"""

CONFUSION_BY_DAY = f"""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, {_CONFUSION_COUNTS}
FROM (SELECT *, density < 0.0001 AS flagged FROM ({_SCORED})) JOIN reading_labels USING (reading_id)
WHERE label IN (0, 1) AND labelled_at BETWEEN received_at AND received_at + INTERVAL 48 HOURS
GROUP BY received_day
"""

DRIFT_BY_HOST = f"""
WITH cells AS MATERIALIZED (
    SELECT set_name, host, unnest(range(11))::INT AS feature, unnest(features) AS value
    FROM ({_VECTORS})),
live AS (SELECT * FROM cells WHERE set_name = 'live' AND host IS NOT NULL),
pooled AS (
    FROM live UNION ALL
    SELECT set_name, hosts.host, feature, value
    FROM cells, (SELECT DISTINCT host FROM live) AS hosts WHERE set_name = 'train'),
counted AS (
    SELECT host, feature,
        count(*) FILTER (set_name = 'train') OVER whole AS n_train,
        count(*) FILTER (set_name = 'live') OVER whole AS n_live,
        count(*) FILTER (set_name = 'train') OVER (whole ORDER BY value) AS train_so_far,
        count(*) FILTER (set_name = 'live') OVER (whole ORDER BY value) AS live_so_far
    FROM pooled WINDOW whole AS (PARTITION BY host, feature))
SELECT host, feature, n_train, n_live,
    max(abs(train_so_far / n_train - live_so_far / n_live)) AS distance,
    distance > 1.63 * sqrt(1 / n_train + 1 / n_live) AS has_drifted
FROM counted WHERE n_train > 0 GROUP BY host, feature, n_train, n_live
"""
