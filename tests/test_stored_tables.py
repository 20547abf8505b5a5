from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from quadrille.jobs.incremental import (
    CurrentRatings,
    DailyGaussians,
    LinkSnapshot,
    MissingBatchIdError,
    IncrementalWordCounts,
)
from quadrille.sources.replay import batches
from quadrille.sources.stored import StoredTable, merge_by_sum
from quadrille.sources.tables import SCHEMAS
from tests.support import (
    as_dict,
    assert_same_rows,
    make_timestamp,
    get_physical_plan,
    stop_before_commit,
)


def counts(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, n bigint")


@pytest.fixture
def totals(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), "key string, n bigint", merge_by_sum(["key"]), 2
    )


def get_input_dirs(table):
    return {Path(file).parent.name for file in table.read().inputFiles()}


def test_upserts_survive_compaction_and_replays(spark, totals):
    assert as_dict(totals.read()) == {}
    totals.add(counts(spark, a=1), 0)
    snapshot_df = totals.read()
    for batch_id in (1, 2, 0, 3, 2):
        totals.add(counts(spark, a=1, b=batch_id), batch_id)
    assert as_dict(totals.read()) == {"a": 4, "b": 6}
    assert as_dict(snapshot_df) == {"a": 1}
    active_dirs = get_input_dirs(totals)
    stale_dirs = {Path(path).name for path in totals.superseded()}
    assert len(active_dirs) == len(stale_dirs) == 2 and not active_dirs & stale_dirs


def test_small_upserts_do_not_rewrite_large_table(spark, totals):
    totals.add(spark.range(20_000).selectExpr("string(id) AS key", "1 AS n"))
    base_dirs = get_input_dirs(totals)
    for _ in range(6):
        totals.add(counts(spark, a=1))
    assert base_dirs < get_input_dirs(totals) and len(get_input_dirs(totals)) <= 3
    assert totals.read().agg(F.sum("n")).first()[0] == 20_006


def test_read_after_small_upsert_shuffles_only_upserted_keys(spark, totals):
    totals.add(spark.range(20_000).selectExpr("string(nullif(id, 0)) AS key", "1 AS n"))
    totals.add(spark.createDataFrame([("7", 5), (None, 2), ("new", 1)], totals.schema))
    unchanged_plan = get_physical_plan(totals.read()).split("HashAggregate")[0]
    assert (
        "LeftAnti" in unchanged_plan
        and "FileScan" in unchanged_plan
        and "hashpartitioning" not in unchanged_plan
    )
    assert as_dict(totals.read()) == dict.fromkeys(map(str, range(1, 20_000)), 1) | {
        "7": 6,
        None: 3,
        "new": 1,
    }


def test_append_only_table_is_compacted(spark, tmp_path):
    events = StoredTable(spark, str(tmp_path), "key string, n bigint", max_parts=3)
    for batch_id in [*range(7), 0]:
        events.add(counts(spark, a=batch_id).coalesce(1), batch_id, note=batch_id)
    assert_same_rows(events.read(), [("a", batch_id) for batch_id in range(7)])
    assert len(get_input_dirs(events)) <= 3 and as_dict(events.last_written()) == {
        "a": events.note()
    }


def test_failed_write_leaves_table_unchanged(spark, totals):
    totals.add(counts(spark, a=1), 0, note="first")
    failing_df = counts(spark, a=1).withColumn(
        "n", raise_error(lit("lost")).cast("bigint")
    )
    with pytest.raises(Exception, match="lost"):
        totals.replace(failing_df, 1, note="second")
    assert (as_dict(totals.read()), totals.note(), totals.holds(1)) == (
        {"a": 1},
        "first",
        False,
    )
    totals.replace(counts(spark, b=2), 1)
    assert as_dict(totals.read()) == {"b": 2}


def test_rejects_path_traversal_in_batch_id(spark, totals):
    with pytest.raises(ValueError, match="batch id"):
        totals.add(counts(spark, a=1), "../elsewhere")


def test_replayed_batches_are_ordered_and_complete(spark):
    df = spark.range(90).selectExpr("nullif(id DIV 4, 9) AS t")
    times = [[row.t for row in batch_df.collect()] for batch_df in batches(df, "t")]
    assert sum(map(len, times)) == 90 and times[0].count(None) == 4
    assert max(filter(None, times[0])) < min(times[1]) and max(times[1]) < min(times[2])


def test_replayed_batches_can_align_to_day_boundaries(spark):
    hourly_rows = [(hour // 24, make_timestamp(hours=hour)) for hour in range(170)]
    df = spark.createDataFrame(hourly_rows, "day int, t timestamp")
    days = [
        {row.day for row in batch_df.collect()}
        for batch_df in batches(df, "t", whole_days=True)
    ]
    assert days == [{0, 1, 2}, {3, 4}, {5, 6, 7}]


def test_late_arriving_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    input_batches = [
        [
            (1, 1, 2.0, make_timestamp(days=5), make_timestamp(days=6)),
            (None, 1, 3.0, None, make_timestamp(days=6)),
        ],
        [
            (1, 1, 5.0, make_timestamp(days=1), make_timestamp(days=2)),
            (1, 1, 5.0, None, make_timestamp(days=9)),
        ],
        [(1, 1, 3.0, make_timestamp(days=5), make_timestamp(days=7))],
    ]
    ratings = CurrentRatings(spark, str(tmp_path))
    for batch_id in (0, 1, 2, 0):
        ratings.merge(
            spark.createDataFrame(input_batches[batch_id], SCHEMAS["ratings"]), batch_id
        )
    assert_same_rows(
        ratings.read(), [(1, 1, 3.0, make_timestamp(days=5), make_timestamp(days=2))]
    )
    assert ratings.quarantine.read().count() == 1


def test_empty_crawl_supersedes_late_arriving_older_crawl(spark, tmp_path):
    newer = [
        ("a", None, make_timestamp(days=3)),
        ("b", "x", make_timestamp(days=3)),
        ("b", "x", make_timestamp(days=3)),
    ]
    older = [
        ("a", "x", make_timestamp(days=1)),
        ("b", "y", make_timestamp(days=1)),
        ("c", "c", make_timestamp(days=1)),
    ]
    snapshot = LinkSnapshot(spark, str(tmp_path))
    for rows in (newer, older, newer):
        snapshot.merge(spark.createDataFrame(rows, SCHEMAS["page_links"]))
    expected = [
        ("b", "x", 2, make_timestamp(days=3)),
        ("c", "c", 1, make_timestamp(days=1)),
    ]
    assert_same_rows(snapshot.read(), expected)


def test_file_is_counted_exactly_once_despite_failure_and_redelivery(
    spark, tmp_path, any_limits
):
    def create_files_df(**texts):
        return spark.createDataFrame(
            list(texts.items()), "file_name string, text string"
        )

    word_counts = IncrementalWordCounts(spark, str(tmp_path))
    assert word_counts.merge(create_files_df(a="x x a", empty=None)) == 2
    with stop_before_commit(word_counts.table):
        word_counts.merge(create_files_df(b="x"))
    assert word_counts.merge(create_files_df(a="x x a", b="x")) == 1
    assert word_counts.merge(create_files_df(b="x", empty=None)) == 0
    assert_same_rows(word_counts.read(), [("x", 3, 2), ("a", 1, 1)])


def test_daily_gaussians_handle_duplicate_out_of_order_and_interrupted_merges(
    spark, tmp_path
):
    sample = np.random.default_rng(0).normal(size=(9, 2))
    days = [0, 1, 1, 1, 1, 4, 4, 4, 4]

    def create_readings_df(*selected_days):
        rows = [
            (make_timestamp(days=d), v)
            for d, v in zip(days, sample.tolist(), strict=True)
            if d in selected_days
        ]
        return spark.createDataFrame(
            rows, "received_at timestamp, features array<double>"
        )

    models = DailyGaussians(spark, str(tmp_path), width=2)
    models.merge(create_readings_df(0, 4))
    with stop_before_commit(models.versions):
        models.merge(create_readings_df(1, 4))
    models.merge(create_readings_df(1))
    result = models.read().filter("i = 1 AND j = 0").select("n", "mean_i", "covariance")
    expected = [(n, sample[:n, 1].mean(), np.cov(sample[:n].T)[1, 0]) for n in (5, 9)]
    assert_same_rows(result, [(1, sample[0, 1], None), *expected])


def test_daily_gaussians_merge_day_split_across_batches(spark, tmp_path):
    sample = np.random.default_rng(1).normal(size=(8, 2))
    schema = "received_at timestamp, features array<double>"
    first_df, second_df = (
        spark.createDataFrame([(make_timestamp(), v) for v in half.tolist()], schema)
        for half in np.split(sample, 2)
    )

    models = DailyGaussians(spark, str(tmp_path), width=2)
    models.merge(first_df)
    with pytest.raises(MissingBatchIdError, match="2025-06-01"):
        models.merge(second_df)
    for readings_df, batch_id in (
        (second_df, "rest"),
        (second_df, "again"),
        (first_df.union(second_df), None),
    ):
        models.merge(readings_df, batch_id)
    result = models.read().filter("i = 1 AND j = 0").select("n", "mean_i", "covariance")
    assert_same_rows(result, [(8, sample[:, 1].mean(), np.cov(sample.T)[1, 0])])
