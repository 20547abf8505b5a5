import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, repeat, spark_partition_id

from quadrille.operators import ordering
from quadrille.operators.skew import (
    SLICE_COLUMN,
    LookupTable,
    join_lookup,
    find_hot_keys,
)
from quadrille.tuning import BROADCAST_BYTES, settings
from tests.support import as_dict, assert_same_rows, get_physical_plan

KEYS = ["hot"] * 120 + [None] * 40 + ["warm"] * 13 + list("abcabcd")
ROWS = [(key, n, None if n % 7 == 0 else n % 5) for n, key in enumerate(KEYS)]


@pytest.fixture
def table(spark):
    shuffled = random.Random(1).sample(ROWS, len(ROWS))
    return spark.createDataFrame(shuffled, "key string, n int, value int")


def groups():
    return [
        list(rows)
        for _, rows in groupby(sorted(ROWS, key=lambda r: str(r[0])), lambda r: r[0])
    ]


def test_detects_and_salts_only_hot_keys(table, tight):
    hot_keys = find_hot_keys(table, ["key"])
    assert {row.key for row in table.filter(hot_keys.matches).collect()} == {
        "hot",
        None,
        "warm",
    }
    assert (hot_keys.n_rows, hot_keys.n_slices) == (173, 10)
    bucket_counts = hot_keys.scatter(table, "n").groupBy("key", SLICE_COLUMN).count()
    assert bucket_counts.agg(F.max("count")).first()[0] < 30
    replica_counts = (
        hot_keys.replicate(table.select("key").distinct()).groupBy("key").count()
    )
    assert as_dict(replica_counts) == {"hot": 10, None: 4, "warm": 2} | dict.fromkeys(
        "abcd", 1
    )


def test_expensive_skewed_input_is_computed_once_per_operator(spark, table, tight):
    n_rows = spark.sparkContext.accumulator(0)
    expensive_df = table.mapInArrow(
        lambda batches: (n_rows.add(len(b)) or b for b in batches), table.schema
    )
    ordering.with_row_number(expensive_df, ["key"], ["n"], "place").collect()
    join_lookup(expensive_df, table.select("key").distinct(), ["key"]).collect()
    assert n_rows.value == 2 * len(ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, table, any_limits, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("z", 3), (None, 4)], "key string, x int"
    )
    assert_same_rows(
        join_lookup(table, lookup_df, ["key"], how), table.join(lookup_df, "key", how)
    )


def test_salted_join_matches_int_and_bigint_keys(spark, tight):
    fact_df = spark.range(100).select(lit(5).alias("key"), "id")
    lookup_df = spark.createDataFrame([(5, "five")], "key bigint, name string")
    assert join_lookup(fact_df, lookup_df, ["key"]).count() == 100


def test_lookup_is_broadcast_only_when_size_is_below_threshold(spark, table):
    payload_df = spark.range(3).select(
        lit("hot").alias("key"), array(repeat(lit("x"), 999))
    )
    lookup = LookupTable.of(payload_df.toDF("key", "payload"))
    assert 3000 < lookup.n_bytes < 3200
    for threshold, expect_broadcast in ((4000, True), (2000, False)):
        conf = {
            BROADCAST_BYTES.key: threshold,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with settings(spark, conf):
            assert (
                "Broadcast" in get_physical_plan(lookup.attach_to(table, ["key"]))
            ) == expect_broadcast


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_totals(table, any_limits, inclusive):
    expected = []
    for rows in groups():
        rows = rows[::-1]
        totals = list(accumulate((row[2] or 0 for row in rows), initial=0))
        expected += [(*row, totals[n + inclusive]) for n, row in enumerate(rows)]
    totals = {"total": col("value")}
    result = ordering.with_running_totals(
        table, ["key"], [desc("n")], totals, inclusive=inclusive
    )
    assert_same_rows(result, expected)


def test_row_numbers_without_partition_keys(table, any_limits):
    numbered_df = ordering.with_row_number(table, [], ["n"], "place")
    assert_same_rows(numbered_df, [(*row, row[1] + 1) for row in ROWS])


def test_duplicate_rows_get_distinct_row_numbers_across_partitions(spark, tight):
    duplicates_df = spark.range(200).select(lit("hot").alias("key"), lit(1).alias("n"))
    numbered_df = ordering.with_row_number(
        duplicates_df, ["key"], ["n"], "place", ties=True
    )
    rows = numbered_df.select("place", spark_partition_id().alias("task")).collect()
    assert sorted(row.place for row in rows) == list(range(1, 201))
    assert len({row.task for row in rows}) > 1


def test_previous_values_cross_slice_boundaries(table, any_limits):
    expected = [
        (*row, rows[n - 1][2] if n else None)
        for rows in groups()
        for n, row in enumerate(rows)
    ]
    assert_same_rows(
        ordering.with_previous_value(table, ["key"], ["n"], "value", "before"), expected
    )


def test_top_k_per_group_applies_limit_before_shuffle(table):
    top_k_df = ordering.top_k_per_group(table, ["key"], ["n"], 2)
    assert_same_rows(
        top_k_df, [(*row, n) for rows in groups() for n, row in enumerate(rows[:2], 1)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
