from collections import Counter
from fractions import Fraction

import pytest

from quadrille.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_shares,
)
from quadrille.llm.timetable import MAX_TURNS, Timetable
from tests.llm.brute_force import assign_earliest_deadline_slots
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import as_dict


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(i, f"text {i}", source) for i, source in enumerate(sources)],
        "source string",
    )


def create_shares_df(spark, shares):
    return spark.createDataFrame(list(shares.items()), "source string, share int")


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 1, "b": 1},
        {"a": 37, "b": 11, None: 7, "d": 2, "e": 1},
        {"big": 12} | dict.fromkeys("stuvwxyz", 1),
    ],
)
def test_each_source_stays_within_one_block_of_target_share(spark, shares):
    docs = corpus(spark, {source: 9 * share + 3 for source, share in shares.items()})
    rows = schedule_sources(
        docs, create_shares_df(spark, shares), block_size=3, shortfall=0
    ).collect()
    mixed = sorted((row for row in rows if row.selected), key=lambda row: row.position)

    assert len({row.doc_id for row in rows}) == len(rows) == docs.count()
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert len(mixed) >= 9 * sum(shares.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    slot_counts = Counter()
    for n_slots, row in enumerate(mixed[::3], 1):
        slot_counts[row.source] += 1
        for source, share in shares.items():
            assert (
                abs(
                    slot_counts[source]
                    - Fraction(n_slots * share, sum(shares.values()))
                )
                < 1
            )


@pytest.mark.parametrize(
    "members", [{9: 1, 5: 2, 2: 1}, {7: 1, 3: 11, 2: 6, 1: 40}, {4: 30}]
)
def test_slots_match_brute_force_schedule(spark, any_limits, members):
    shares = {
        f"{share}-{i}": share
        for share, n_sources in members.items()
        for i in range(n_sources)
    }
    docs = corpus(spark, {source: 2 * share for source, share in shares.items()})
    rows = schedule_sources(
        docs, create_shares_df(spark, shares), block_size=1
    ).collect()
    assert {
        (row.source, row.block): row.slot for row in rows
    } == assign_earliest_deadline_slots(shares, 2)


def test_timetable_size_does_not_grow_with_source_count(spark):
    n_docs = 3 * MAX_TURNS
    docs = spark.range(n_docs).selectExpr(
        "id AS doc_id", "'' AS text", "if(id % 3 = 0, 'hot', string(id)) AS source"
    )
    shares = docs.selectExpr(
        "source", "if(source = 'hot', 100L, 1L) AS share"
    ).distinct()
    assert Timetable.of(shares).runs.count() <= 4 * 101
    schedule_counts = schedule_sources(docs, shares).selectExpr(
        "count(*)",
        "count(DISTINCT position)",
        "count_if(release <= slot AND slot < deadline)",
    )
    assert schedule_counts.first() == (n_docs, n_docs, n_docs)


def test_mix_is_independent_of_partitioning(spark):
    docs = corpus(spark, {"a": 300, "b": 40})
    shares = create_shares_df(spark, {"a": 2, "b": 1})
    mixed, repartitioned, reseeded = (
        mix_sources(df, shares, min_used=0, seed=seed).collect()
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert mixed == repartitioned != reseeded
    assert set(mixed) < set(docs.collect())
    assert (
        Counter(row.source for row in mixed[:120]) == {"a": 80, "b": 40}
        and len(mixed) <= 128
    )


def test_small_source_is_repeated_across_epochs(spark):
    docs = corpus(spark, {"a": 100, "b": 10})
    shares = create_shares_df(spark, {"a": 1, "b": 1})
    copy_counts = Counter(
        (row.source, row.doc_id)
        for row in mix_sources(docs, shares, block_size=1, epochs=3).collect()
    )
    assert Counter((source, n) for (source, _), n in copy_counts.items()) == {
        ("a", 1): 31,
        ("b", 3): 10,
    }


def test_tiny_source_does_not_truncate_mix(spark):
    docs = corpus(spark, {"a": 4000, "b": 1000, "tiny": 1})
    shares = compute_temperature_shares(docs)
    assert as_dict(shares) == {"a": 660, "b": 330, "tiny": 10}
    sizes = Counter(row.source for row in mix_sources(docs, shares).collect())
    assert sizes == {"a": pytest.approx(2000, abs=8), "b": 1000, "tiny": 1}


def test_long_tail_of_tiny_sources_does_not_truncate_mix(spark):
    docs = corpus(spark, {"a": 2000, "b": 2000} | {f"tail {n}": 1 for n in range(100)})
    assert mix_sources(docs, compute_temperature_shares(docs)).count() == 4100


def test_many_small_sources_do_not_flatten_weights(spark):
    docs = spark.range(3_000_000).selectExpr(
        "if(id < 1000000, 'hot', string(id % 10000)) AS source"
    )
    shares = as_dict(compute_temperature_shares(docs))
    assert shares.pop("hot") == 71 and Counter(shares.values()) == {1: 10_000}


@pytest.mark.parametrize("exponent", [0.5, 1])
def test_shares_approximate_weights_within_timetable_limit(spark, exponent):
    docs = spark.range(1, 401).selectExpr("id AS source", "explode(sequence(1, id))")
    shares = as_dict(compute_temperature_shares(docs, exponent))
    scale = sum(shares.values()) / sum(size**exponent for size in shares)
    assert shares == pytest.approx(
        {size: size**exponent * scale for size in range(1, 401)}, rel=0.05
    )
    assert sum(set(shares.values())) <= MAX_TURNS


def test_rejects_weights_exceeding_timetable_limit(spark):
    with pytest.raises(ValueError, match="tolerance"):
        compute_temperature_shares(corpus(spark, {"a": 1000, "b": 1}), exponent=2)


def test_handles_edge_case_rows_and_shares(spark):
    rows = [(*row, "a") for row in make_edge_case_rows()] + [
        (1, "x", "unlisted"),
        (2, "y", "zero"),
    ]
    shares = [("a", 1), ("a", 2), ("zero", 0), ("unlisted", None), ("absent", 5)]
    docs = documents(spark, rows, "source string")
    result = schedule_sources(
        docs, spark.createDataFrame(shares, "source string, share int")
    ).collect()
    assert sorted(row.position for row in result if row.selected) == list(
        range(len(make_edge_case_rows()))
    )
    assert {(row.source, row.weight, row.selected) for row in result} == {
        ("a", 1.0, True),
        ("unlisted", None, False),
        ("zero", None, False),
    }


@pytest.mark.parametrize(
    ("share", "complaint"), [(0.5, "whole numbers"), (10**6, "add up to")]
)
def test_rejects_invalid_shares(spark, share, complaint):
    with pytest.raises(ValueError, match=complaint):
        schedule_sources(
            corpus(spark, {"a": 1}),
            spark.createDataFrame([("a", share)], ["source", "share"]),
        )


def test_empty_input_returns_no_rows(spark):
    docs = corpus(spark, {})
    assert mix_sources(docs, compute_temperature_shares(docs)).count() == 0
