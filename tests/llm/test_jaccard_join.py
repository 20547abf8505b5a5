import random

import pyarrow as pa
import pytest

from quadrille.llm import jaccard_join
from quadrille.llm.jaccard_join import (
    find_all_links,
    choose_size_boundary,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from quadrille.llm.shingles import shingle_sets
from quadrille.tuning import settings
from tests.llm.brute_force import (
    shingle_set,
    compute_similarity_components,
    compute_similarity_graph,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def mutate_text(rng, text):
    words = text.split()
    position = rng.randrange(len(words) + 1)
    words[position : position + rng.randint(0, 3)] = generate_text(
        rng, rng.randint(0, 2)
    ).split()
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate clusters of mutated texts of varying length, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for size in (1, 2, 4, 6, 9, 12, 16, 20, 25, 30, 36, 44, 55, 70, 90, 130):
        variants = [generate_text(rng, size)]
        for _ in range(rng.randint(4, 24)):
            variants.append(mutate_text(rng, rng.choice(variants)))
        texts += variants
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        "",
        " ",
        "A",
        "a\x0b",
        "a\x00",
        "É é",
        "a b",
        "a\tB\nc a b c",
        "a b c",
        "x" * 40 + " b c",
    ]
    texts += ["x" * 39 + "y b c", "ab c", "a bc", "b a", "a b c", "a b c d"]
    hashes, offsets = shingle_sets(pa.array(texts), 3)
    hashed = [
        set(hashes[start:end]) for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    unhashed = [shingle_set(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize(
    ("n_words", "percent", "boundary", "crowded"),
    [
        (3, 90, None, 8),
        (3, 80, 0, 1000),
        (2, 80, 1000, 1000),
        (1, 60, 20, 1000),
        (5, 80, 40, 3),
    ],
)
def test_groups_match_brute_force(spark, n_words, percent, boundary, crowded):
    rows = generate_near_duplicates(n_words)
    with settings(
        spark,
        {
            jaccard_join.LONG_POSTING_LIST_THRESHOLD.key: crowded,
            jaccard_join.POSTING_LIST_SLICE_SIZE.key: 4,
        },
    ):
        groups = find_similar_groups(
            documents(spark, rows), n_words, percent, boundary=boundary
        )
    assert_same_rows(
        groups.drop("row_key"), compute_similarity_components(rows, n_words, percent)
    )


def test_handles_edge_case_rows_and_pairs_exactly_at_threshold(spark, tight):
    words = [f"w{i}" for i in range(40)]
    rows = [
        (1, words[:12]),
        (2, words[:11]),
        (3, words[20:31]),
        (4, words[20:30]),
        (None, words[:12]),
    ]
    rows = (
        [(doc_id, " ".join(text)) for doc_id, text in rows]
        + make_edge_case_rows()
        + [(5, "X"), (6, "")]
    )
    groups = (
        find_similar_groups(documents(spark, rows), 3, 90).drop("row_key").collect()
    )
    assert_same_rows(groups, compute_similarity_components(rows, 3, 90))
    assert {(2, 9, 1), (4, 8, 4), (None, 10, None)} <= set(groups)


def test_similar_pairs_exclude_transitive_matches(spark):
    chain = [
        " ".join(f"w{i}" for i in range(start, start + 10))
        for start in (0, 1, 2, 2, 50)
    ]
    assert_same_rows(
        find_similar_pairs(documents(spark, list(enumerate(chain))), 1),
        [(0, 1), (1, 2), (2, 3)],
    )


@pytest.mark.parametrize(
    ("n_words", "percent", "boundary"), [(3, 80, None), (1, 70, 30)]
)
def test_links_and_counts_match_brute_force(spark, tight, n_words, percent, boundary):
    rows = generate_near_duplicates(n_words)
    # Add exact duplicates with new, null and existing IDs, and near duplicates that share one ID.
    rows += [(doc_id, text) for i, text in rows[:20] for doc_id in (1000 + i, None, i)]
    rows += [(2000, f"{text} more") for _, text in rows[:40]] + make_edge_case_rows()
    with settings(spark, {jaccard_join.POSTING_LIST_SLICE_SIZE.key: 4}):
        links = find_all_links(
            documents(spark, rows), n_words, percent, boundary=boundary
        )
    expected_members, expected_pairs = compute_similarity_graph(rows, n_words, percent)
    assert_same_rows(links.members.drop("row_key"), expected_members)
    assert_same_rows(links.pairs, expected_pairs)


def test_near_misses_are_not_compared_with_every_member_of_large_group(
    spark, monkeypatch
):
    pair_counts = []
    original_filter = jaccard_join._having_in_common

    def filter_spy(pairs, sets, needed):
        pair_counts.append(pairs.count())
        return original_filter(pairs, sets, needed)

    monkeypatch.setattr(jaccard_join, "_having_in_common", filter_spy)
    rng = random.Random(1)
    texts = [generate_text(rng, 150)]
    for _ in range(250):
        text = texts[0]
        for _ in range(rng.randint(1, 4)):
            text = mutate_text(rng, text)
        texts += [text, f"{text} more"]
    rows = list(enumerate(texts))
    groups = find_similar_groups(documents(spark, rows), 3, 90)
    assert_same_rows(groups.drop("row_key"), compute_similarity_components(rows, 3, 90))
    assert max(pair_counts) < 20 * len(rows)


def test_large_near_duplicate_group_requires_few_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard_join._PairVerifier.links

    def links_spy(verifier, candidates):
        candidate_counts.append(candidates.count())
        return original_links(verifier, candidates)

    monkeypatch.setattr(jaccard_join._PairVerifier, "links", links_spy)
    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    docs = documents(
        spark,
        [(i, mutate_text(rng, base_text)) for i in range(600)]
        + make_edge_case_rows()[:7],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(0,), (9001,), (9002,), (9003,), (None,), (None,), (9004,)],
    )
    assert sum(candidate_counts) < 10 * 600


def test_size_boundary_depends_on_estimated_costs(spark):
    def compute_boundary(*set_specs, share_tokens=False):
        """Return the boundary for ten unconnected sets per spec, sharing either all tokens or none."""
        rows = [
            (
                size,
                group,
                [
                    (token + (0 if share_tokens else 1000 * group),)
                    for token in range(n_open)
                ],
                scan_cost,
            )
            for size, n_open, scan_cost in set_specs
            for group in range(10)
        ]
        schema = "size bigint, group bigint, open array<struct<token: bigint>>, scan_cost bigint"
        return choose_size_boundary(spark.createDataFrame(rows, schema))

    assert compute_boundary((100, 20, 40), (1000, 200, 400)) == 0
    assert 100 < compute_boundary((100, 20, 5000), (1000, 200, 400)) <= 1000
    assert compute_boundary((100, 20, 5000), (1000, 200, 400), share_tokens=True) == 0
    assert compute_boundary((100, 20, 5000), (1000, 200, 10**6)) > 1000


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0
    assert [df.count() for df in find_all_links(documents(spark, []))] == [0, 0]
