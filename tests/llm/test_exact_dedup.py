import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quadrille.llm import exact_dedup
from quadrille.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from quadrille.llm.splitters import Splitters
from quadrille.tuning import settings
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan


def compute_expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]


def make_skewed_rows():
    rng = random.Random(0)
    texts = [
        "the same long beginning of a text " + generate_text(rng, 2) for _ in range(400)
    ]
    texts += [
        rng.choice(["hot text", "hot  text", "\x0bhottext\x0c", "hot text"])
        for _ in range(400)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_finds_duplicate_groups_spanning_multiple_buckets(spark):
    rows = make_skewed_rows() + make_edge_case_rows() + [(5000, "repeated row")] * 150
    with settings(spark, {"spark.sql.shuffle.partitions": 30}):
        assert_same_rows(
            find_exact_duplicates(documents(spark, rows)).drop("row_key"),
            compute_expected_duplicates(rows),
        )


def test_skewed_group_is_balanced_with_one_shuffle_and_no_python_udfs(
    spark, monkeypatch
):
    captured_dfs = []
    original_stored = exact_dedup.stored
    monkeypatch.setattr(
        exact_dedup, "stored", lambda df: captured_dfs.append(df) or original_stored(df)
    )
    find_exact_duplicates(documents(spark, make_skewed_rows()))
    plan = get_physical_plan(captured_dfs[0])
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert (
        captured_dfs[0].groupBy("bucket").count().agg(F.max("count")).first()[0]
        < 800 / 8 * 1.5
    )


def test_drop_duplicates_keeps_one_full_row_per_group_and_shuffles_text_once(
    spark, tight
):
    docs = documents(
        spark,
        [
            (3, "a b"),
            (2, "ab"),
            (4, "a\tb"),
            (7, "c"),
            (7, "c"),
            (None, "d"),
            (8, None),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    plan = get_physical_plan(deduped_df)
    assert deduped_df.columns == docs.columns
    assert (
        plan.count("Exchange hashpartitioning(row_key") == 2
        and "hashpartitioning(cast" not in plan
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, "a b"), (7, "c"), (None, "d"), (8, None)],
    )


def test_splitters_are_inclusive_lower_bounds_of_buckets(spark):
    keys = spark.createDataFrame(
        [(bytes([byte]),) for byte in (0, 5, 6, 127, 128, 200, 255)], "key binary"
    )
    buckets = keys.select(Splitters([b"\x05", b"\x80", b"\xff"]).bucket(col("key")))
    assert [row[0] for row in buckets.collect()] == [0, 1, 1, 1, 2, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
