"""Compare every query that can be expressed in SQL against its reference SQL run in DuckDB."""

import pytest

from quadrille.plans import (
    links,
    links_sql,
    loads,
    loads_sql,
    ratings,
    ratings_sql,
    readings,
    readings_sql,
    words,
    words_sql,
)
from tests.query_runs import ODD, SAMPLE, Run
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    links.link_snapshot_upsert: links_sql.LATEST_CRAWL_LINKS,
    links.page_rank_edges: links_sql.RECEIVING_PAGE_RANKS,
    links.page_rank_all_nodes: links_sql.ALL_PAGE_RANKS,
    links.page_rank_personalized: links_sql.HOME_PAGE_SEEDED_RANKS,
    links.page_rank_resume: links_sql.RANK_CONVERGENCE,
    links.site_rank: links_sql.SITE_RANKS,
    links.top_pages_per_site: links_sql.TOP_PAGES_PER_SITE,
    links.unusual_pages: links_sql.PAGE_DISTANCES,
    links.link_degrees: links_sql.PAGE_DEGREES,
    links.link_components: links_sql.PAGE_COMPONENTS,
    loads.page_rank_job: loads_sql.ADJACENCY_LINE_RANKS,
    loads.bivariate_anomaly_job: loads_sql.BIVARIATE_TRAINING_OUTLIERS,
    loads.tidy_page_rank_job: loads_sql.CLEANED_LINE_RANKS,
    loads.shared_mean_anomaly_job: loads_sql.SHARED_MEAN_TRAINING_OUTLIERS,
    loads.comma_ratings_load: loads_sql.TYPED_COMMA_RATINGS,
    loads.link_lines_load: loads_sql.EDGES_WITH_SHARES,
    loads.feature_lines_load: loads_sql.NUMBERED_FEATURES,
    loads.validation_label_pairs: loads_sql.LABELLED_VALIDATION_POINTS,
    loads.rating_lines_load: loads_sql.TYPED_COLON_RATINGS,
    loads.catalogue_load: loads_sql.LATEST_TITLES,
    loads.malformed_lines_report: loads_sql.MALFORMED_LINES,
    ratings.ratings_upsert: ratings_sql.CURRENT_RATINGS,
    ratings.ratings_split: ratings_sql.SPLITS_WITH_PERSONAL,
    ratings.mean_baseline_error: ratings_sql.MEAN_BASELINE_ERRORS,
    ratings.bias_baseline_error: ratings_sql.BIAS_BASELINE_ERRORS,
    ratings.rating_history_titled: ratings_sql.HISTORIES_WITH_TITLES,
    ratings.most_rated_movies: ratings_sql.TOP_MOVIES_PER_GENRE,
    ratings.co_rated_movies: ratings_sql.SIMILAR_MOVIES,
    ratings.movie_page_rank: ratings_sql.MOVIE_RANKS,
    ratings.unusual_raters: ratings_sql.RATER_DISTANCES,
    ratings.rating_ingest_stream: ratings_sql.EVENT_TOTALS,
    ratings.trending_movies_stream: ratings_sql.SEVEN_DAY_TOP_ITEMS,
    readings.gaussian_model_merge: readings_sql.CUMULATIVE_DAILY_COVARIANCES,
    readings.feature_stats: readings_sql.FEATURE_SUMMARIES,
    readings.feature_covariance: readings_sql.TRAINING_COVARIANCES,
    readings.bivariate_fit_per_host: readings_sql.FITS_BY_HOST,
    readings.bivariate_scores: readings_sql.LOG_DENSITIES,
    readings.threshold_curve: readings_sql.METRICS_BY_THRESHOLD,
    readings.confusion_by_host: readings_sql.CONFUSION_BY_HOST,
    readings.threshold_cross_validation: readings_sql.CROSS_VALIDATED_THRESHOLDS,
    readings.host_drift_report: readings_sql.DRIFT_BY_HOST,
    readings.anomaly_episodes: readings_sql.FLAGGED_READING_RUNS,
    readings.rolling_baseline_scores: readings_sql.DENSITIES_AGAINST_PREVIOUS_WEEK,
    readings.anomaly_alert_stream: readings_sql.LIVE_ALERTS,
    readings.host_window_stats_stream: readings_sql.SIX_HOUR_SUMMARIES,
    readings.running_host_model_stream: readings_sql.DISTANCES_FROM_HOST_HISTORY,
    readings.label_feedback_stream: readings_sql.CONFUSION_BY_DAY,
    words.word_count_job: words_sql.TOKEN_COUNTS,
    words.document_word_count: words_sql.WORD_DOCUMENT_COUNTS,
    words.document_word_index: words_sql.INVERTED_INDEX,
    words.top_words_per_file: words_sql.TOP_WORDS_PER_FILE,
    words.word_frequency_ranks: words_sql.VOCABULARY_BY_FREQUENCY,
    words.keyword_rank: words_sql.WORD_RANKS,
    words.word_count_stream: words_sql.WORD_COUNTS_WITH_TIMESTAMPS,
}
RUNS = [Run(query, dataset) for query in REFERENCE_SQL for dataset in (SAMPLE, ODD)]


@pytest.mark.parametrize("outcome", RUNS, indirect=True, ids=str)
def test_query_matches_reference_sql(outcome):
    assert_matches_sql(outcome.rows, outcome.folder, REFERENCE_SQL[outcome.query])
