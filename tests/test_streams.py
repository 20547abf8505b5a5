"""Interrupt each stream mid-batch, restart it, and compare its output with the batch result."""

import pytest

from quadrille.operators.anomaly.bivariate import BivariateGaussian
from quadrille.operators.recommend.als import AlsSettings
from quadrille.plans import ratings_sql, readings_sql, words_sql
from quadrille.plans.inputs import read_movie_catalogue
from quadrille.sources.replay import ReplayFeed
from quadrille.sources.tables import read_table
from quadrille.streaming import readings
from quadrille.streaming.ratings import IngestStream, TrendingStream
from quadrille.streaming.recommendations import RecommendationStream
from quadrille.streaming.words import WordCountStream
from quadrille.tuning import settings
from quadrille.workspace import CHECKPOINT_SETTING
from tests.brute_force import compute_top_k, usable_ratings
from tests.odd_tables import write_rows
from tests.support import (
    as_dict,
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    run_sql,
    stop_before_commit,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def feed_of(spark, odd_folder):
    return lambda table, order_by="received_at": ReplayFeed(
        read_table(spark, odd_folder, table), order_by
    )


@pytest.fixture
def detector_at(spark, odd_folder, tmp_path):
    def save_detector(epsilon):
        train_df = read_table(spark, odd_folder, "server_readings").filter(
            "set_name = 'train'"
        )
        path = str(tmp_path / "detector.json")
        readings.Detector(BivariateGaussian.fit(train_df), epsilon).save(spark, path)
        return path

    return save_detector


def run_with_restart(stream, last_table, *feeds):
    """Process three batches in separate runs, failing the second once before its final commit."""
    for batch_id in range(3):
        for feed in feeds:
            feed.deliver(batch_id)
        if batch_id == 1:
            with stop_before_commit(last_table):
                stream.catch_up()
        stream.catch_up()


def count_rows(folder, table, condition):
    return run_sql(folder, f"SELECT count(*) FROM {table} WHERE {condition}")[0][
        0
    ].as_py()


def test_word_counts(spark, odd_folder, tmp_path, feed_of):
    feed = feed_of("corpus_lines", "line_id")
    stream = WordCountStream(spark, feed.inbox, str(tmp_path))
    run_with_restart(stream, stream.counts, feed)
    assert_matches_sql(
        stream.counts.read(), odd_folder, words_sql.WORD_COUNTS_WITH_TIMESTAMPS
    )


def test_alerts(spark, odd_folder, tmp_path, feed_of, detector_at):
    feed = feed_of("server_readings")
    stream = readings.AlertStream(spark, feed.inbox, str(tmp_path), detector_at(1e-3))
    run_with_restart(stream, stream.alerts, feed)
    alerts_sql = f"SELECT reading_id FROM ({readings_sql.LOG_DENSITIES}) WHERE exp(log_density) < 1e-3"
    assert_matches_sql(
        stream.alerts.read().select("reading_id"), odd_folder, alerts_sql
    )
    is_invalid = "isfinite(latency + throughput) IS NOT TRUE"
    assert (
        stream.quarantine.read().count()
        == count_rows(odd_folder, "server_readings", is_invalid)
        > 0
    )


def test_period_summaries(spark, odd_folder, tmp_path, feed_of):
    feed = feed_of("server_readings")
    stream = readings.PeriodSummaryStream(spark, feed.inbox, str(tmp_path))
    run_with_restart(stream, stream.periods, feed)
    assert_matches_sql(
        stream.periods.read(), odd_folder, readings_sql.SIX_HOUR_SUMMARIES
    )
    is_late = "host IS NOT NULL AND isfinite(latency) AND received_at > taken_at + INTERVAL 1 HOUR"
    assert (
        stream.late.read().count()
        == count_rows(odd_folder, "server_readings", is_late)
        > 0
    )


def test_online_learning(spark, odd_folder, tmp_path, feed_of):
    feed = feed_of("server_readings")
    stream = readings.OnlineLearningStream(spark, feed.inbox, str(tmp_path))
    run_with_restart(stream, stream.models, feed)
    assert_matches_sql(
        stream.scores.read(), odd_folder, readings_sql.DISTANCES_FROM_HOST_HISTORY
    )


def test_label_feedback(spark, odd_folder, tmp_path, feed_of, detector_at):
    feed = feed_of("server_readings")
    label_feed = feed_of("reading_labels", "labelled_at")
    detector_path = detector_at(1e-4)
    stream = readings.FeedbackStream(
        spark, feed.inbox, str(tmp_path), detector_path, label_feed.inbox
    )
    run_with_restart(stream, stream.matches, feed, label_feed)
    assert_matches_sql(
        stream.daily_confusion(), odd_folder, readings_sql.CONFUSION_BY_DAY
    )


def test_label_feedback_evicts_old_readings_from_state(
    spark, tmp_path, feed_of, detector_at
):
    feed = feed_of("server_readings")
    label_feed = feed_of("reading_labels", "labelled_at")
    detector_path = detector_at(1e-4)
    query = readings.FeedbackStream(
        spark, feed.inbox, str(tmp_path), detector_path, label_feed.inbox
    ).start()
    for batch_id in range(3):
        label_feed.deliver(batch_id)
        feed.deliver(batch_id)
        query.processAllAvailable()
    query.stop()
    last_progress = [
        progress for progress in query.recentProgress if progress.stateOperators
    ][-1]
    assert last_progress.stateOperators[0].numRowsTotal < 0.75 * feed.n_rows


def test_label_feedback_stores_and_counts_late_rows(spark, tmp_path, detector_at):
    input_dirs = {
        name: tmp_path / name for name in ("server_readings", "reading_labels")
    }
    for input_dir in input_dirs.values():
        input_dir.mkdir()
    input_dir, label_dir = map(str, input_dirs.values())
    stream = readings.FeedbackStream(
        spark, input_dir, str(tmp_path / "stream"), detector_at(1e-4), label_dir
    )

    # Each reading_id is also the day offset of received_at and labelled_at. Some rows arrive weeks late.
    for batch_id, (reading_days, label_days) in enumerate(
        [([1, 2, 10], [10]), ([20], [20, 2]), ([30, 3], [30, 1, 15])]
    ):
        rows = {
            "server_readings": [
                (day, "h", None, make_timestamp(days=day), "live", 1.0, 1.0, None)
                for day in reading_days
            ],
            "reading_labels": [
                (day, 1, make_timestamp(days=day)) for day in label_days
            ],
        }
        for table, input_dir in input_dirs.items():
            write_rows(input_dir / f"{batch_id}.parquet", table, rows[table])
        query = stream.start(availableNow=True)
        query.awaitTermination()

    assert sorted(row.reading_id for row in stream.matches.read().collect()) == [
        2,
        10,
        20,
        30,
    ]
    assert_same_rows(
        stream.late.read().select("kind", "reading_id"), [("reading", 3), ("label", 1)]
    )
    assert (
        stream.n_late()
        == query.lastProgress.stateOperators[0].numRowsDroppedByWatermark
        == 2
    )


def test_repeated_retraining_cleans_up_scratch_tables(
    spark, odd_folder, tmp_path, feed_of
):
    session = spark.newSession()
    checkpoint_dir = tmp_path / "shared"
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_SETTING, str(checkpoint_dir))
    feed = feed_of("ratings")
    fast_settings = AlsSettings(rank=2, iterations=1)
    stream = RecommendationStream(
        session,
        feed.inbox,
        str(tmp_path / "stream"),
        retrain_every=1,
        settings=fast_settings,
    )
    for batch_id in range(3):
        feed.deliver(batch_id)
        stream.catch_up()
        assert stream.factors.holds(batch_id) and not list(checkpoint_dir.iterdir())
    assert stream.lists().count() > 0


def test_rating_ingest(spark, odd_folder, tmp_path, feed_of):
    feed = feed_of("ratings")
    stream = IngestStream(spark, feed.inbox, str(tmp_path))
    run_with_restart(stream, stream.totals, feed)
    assert_matches_sql(stream.totals.read(), odd_folder, ratings_sql.EVENT_TOTALS)
    events_sql = f"SELECT DISTINCT user_id, item_id, rating, rated_at FROM ({ratings_sql.USABLE_RATINGS})"
    assert_matches_sql(stream.events.read().drop("received_at"), odd_folder, events_sql)
    assert stream.quarantine.read().count() == feed.n_rows - len(
        usable_ratings(odd_folder)
    )


def test_trending_items(spark, odd_folder, tmp_path, feed_of):
    feed = feed_of("ratings")
    stream = TrendingStream(spark, feed.inbox, str(tmp_path))
    run_with_restart(stream, stream.chart_table, feed)
    top_items_sql = f"SELECT * EXCLUDE title FROM ({ratings_sql.SEVEN_DAY_TOP_ITEMS})"
    assert_matches_sql(stream.charts(), odd_folder, top_items_sql)
    is_late = "received_at > rated_at + INTERVAL 24 HOURS"
    assert (
        stream.n_late()
        == count_rows(odd_folder, f"({ratings_sql.USABLE_RATINGS})", is_late)
        > 0
    )


def test_recommendations_match_exact_top_k_for_stored_factors(
    spark, odd_folder, tmp_path, feed_of
):
    feed = feed_of("ratings")
    movies_df = read_movie_catalogue(spark, odd_folder)
    fast_settings = AlsSettings(rank=3, iterations=5)
    stream = RecommendationStream(
        spark, feed.inbox, str(tmp_path), movies_df, k=4, settings=fast_settings
    )
    run_with_restart(stream, stream.list_table, feed)

    ratings = usable_ratings(odd_folder)
    model = stream.model()
    assert {row.batch for row in model.items.collect()} == {0, 1, 2}
    users, items = (
        as_dict(df.select("id", "factors")) for df in (model.users, model.items)
    )
    assert set(users) == set(ratings.user_id) and set(items) == set(ratings.item_id)
    candidates = {
        row.item_id: items[row.item_id]
        for row in movies_df.collect()
        if row.item_id in items
    }
    rated_pairs = zip(ratings.user_id, ratings.item_id, strict=True)
    assert_same_rows(stream.lists(), compute_top_k(users, candidates, 4, rated_pairs))
