import random

import numpy as np
import pytest

from quadrille.llm import corpus_counts, suffix_dedup
from quadrille.llm.suffix_dedup import remove_repeated_substrings
from quadrille.llm.suffix_sort import multikey_argsort
from quadrille.tuning import settings
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, rows, length):
    result = remove_repeated_substrings(documents(spark, rows), length).collect()
    expected = find_repeated_spans([text for _, text in rows], length)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.text,
                [tuple(span) for span in row.removed],
                bytes(row.kept),
            )
            for row in result
        ],
        [
            (*row, *expected_fields)
            for row, expected_fields in zip(rows, expected, strict=True)
        ],
    )


def test_multikey_quicksort_orders_bytes():
    strings = np.random.default_rng(0).choice(
        np.array([0, 0, 0, 0, 1, 255], np.uint8), (3000, 24)
    )
    strings[::3] = strings[0]
    sorted_strings = [row.tobytes() for row in strings[multikey_argsort(strings)]]
    assert sorted_strings == sorted(row.tobytes() for row in strings)


@pytest.mark.parametrize("length", [1, 7, 16, 30])
def test_small_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("a\x00é", [12, 3, 1], k=rng.randint(0, 90))))
        for i in range(150)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        assert_matches_brute_force(spark, rows, length)


def test_length_threshold_boundaries_and_edge_case_rows(spark, any_limits):
    rng = random.Random(1)
    rows = make_edge_case_rows()
    for size in (398, 399, 400, 401, 650):
        passage = generate_text(rng, 200, "ka lo mi tu")[:size]
        for delimiter in "AB":
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, 90)}{delimiter}{passage}{delimiter}{generate_text(rng, 90)}",
                )
            )
    repeated_passage = generate_text(rng, 100)
    rows += [
        (100, f"{repeated_passage}|{generate_text(rng, 30)}|{repeated_passage}"),
        (101, "=" * 400),
        (102, "-" * 401),
    ]
    # These two match the repeated passage only if concatenated; matches must not span documents.
    rows += [(103, repeated_passage[:250]), (104, repeated_passage[250:500])]
    assert_matches_brute_force(spark, rows, 400)


def test_deduplicates_frequent_passage_across_many_buckets(spark):
    rng = random.Random(2)
    shared_passages = {
        size: generate_text(rng, 40, "ka lo mi tu")[:size] for size in (34, 38, 90)
    }
    rows = [
        (
            i,
            generate_text(rng, 6)
            + rng.choice(list(shared_passages.values()))
            + generate_text(rng, 6),
        )
        for i in range(400)
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]
    with settings(
        spark,
        {suffix_dedup.BUCKET_BYTES.key: 8_000, corpus_counts.BLOCK_BYTES.key: 6_000},
    ):
        assert_matches_brute_force(spark, rows, 40)


def test_oversized_buckets_are_sorted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_MAX_BUCKETS", 3)
    rng = random.Random(3)
    with settings(spark, {suffix_dedup.BUCKET_BYTES.key: 2_000}):
        assert_matches_brute_force(
            spark, [(i, generate_text(rng, 25, "ka lo")) for i in range(80)], 24
        )


def test_periodic_texts(spark):
    rng = random.Random(4)
    periods = ["=", "ab", "ha ha ho ", generate_text(rng, 5), generate_text(rng, 20)]
    rows = [
        (i, f"{generate_text(rng, 9)}{period * (3000 // len(period))}!{period * 3}")
        for i, period in enumerate(periods)
    ]
    assert_matches_brute_force(
        spark, [*rows, (10, "+" * 59 + "x" + "+" * 59), (11, "#" * 60)], 60
    )


def test_preserves_or_overwrites_columns_and_handles_empty_input(spark):
    [row] = remove_repeated_substrings(documents(spark, [(1, "short")])).collect()
    assert (row["start"], row["a.b"], row["kept"], row["removed"]) == (
        "mine",
        "mine",
        b"short",
        [],
    )
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
