import random
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.llm import line_dedup
from quadrille.llm.line_dedup import CHUNK_LINES, remove_shared_blocks
from quadrille.llm.patience import AlignmentIndex, align, find_common_blocks
from tests.llm.brute_force import get_deduplicated_lines
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def lines(seed, n_lines, n_words=14):
    rng = random.Random(seed)
    return [generate_text(rng, n_words) for _ in range(n_lines)]


def run_line_dedup(spark, texts, **options):
    docs = documents(spark, [(i, "\n".join(text)) for i, text in enumerate(texts)])
    rows = sorted(
        remove_shared_blocks(docs, **options).collect(), key=lambda row: row.doc_id
    )
    return [row.text.split("\n") for row in rows], [row.copied_from for row in rows]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 8)), st.lists(st.integers(0, 8)))
def test_alignment_matches_equal_items_in_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert len(align(left, left)) == len(left)


@settings(deadline=None, database=None)
@given(st.permutations(range(12)))
def test_alignment_of_distinct_items_is_longest_common_subsequence(shuffled):
    lis_lengths = []
    for item in shuffled:
        extendable_lengths = [
            n
            for n, previous in zip(lis_lengths, shuffled, strict=False)
            if previous < item
        ]
        lis_lengths.append(1 + max(extendable_lengths, default=0))
    assert len(align(range(12), shuffled)) == max(lis_lengths)


def test_unique_lines_anchor_adjacent_repeated_lines():
    assert align("x}f}y", "z}}}f}w") == [(1, 3), (2, 4), (3, 5)]
    assert find_common_blocks("abXcd", "YabcdZ") == [range(1, 3), range(3, 5)]


def test_removes_shared_blocks_from_later_document(spark, any_limits):
    first = lines(1, 6)
    second = lines(2, 6)
    unique = lines(3, 4)
    padded = [f"  {second[3]} \r", "", second[4]]
    third = [
        unique[0],
        *first[1:4],
        unique[1],
        "",
        *padded,
        "",
        unique[2],
        "Yes.",
        unique[3],
    ]
    texts, source_ids = run_line_dedup(spark, [[*first, "Yes."], second, third, second])
    assert texts == [
        [*first, "Yes."],
        second,
        [unique[0], unique[1], "", "", unique[2], "Yes.", unique[3]],
        [""],
    ]
    assert source_ids == [[], [], [0, 1], [1]]


def test_deduplicates_frequent_single_lines_and_multiline_blocks(spark):
    single_line, passage = lines(4, 1), lines(5, 5)
    unique = [lines(10 + i, 2) for i in range(60)]
    texts, _ = run_line_dedup(spark, [[a, *single_line, b] for a, b in unique])
    assert texts == [[unique[0][0], *single_line, unique[0][1]], *unique[1:]]
    texts, _ = run_line_dedup(spark, [[a, *passage, b] for a, b in unique])
    assert texts == [[unique[0][0], *passage, unique[0][1]], *unique[1:]]


def test_deduplicates_short_documents_regardless_of_duplicate_count(spark):
    duplicates = [[f"{n:x<75}", f"{n:y<74}"] for n in (50, 51, 5000) for _ in range(n)]
    first_indices = [duplicates.index(text) for text in duplicates]
    texts, source_ids = run_line_dedup(spark, duplicates)
    assert texts == [
        duplicates[i] if i == first else [""] for i, first in enumerate(first_indices)
    ]
    assert source_ids == [
        [] if i == first else [first] for i, first in enumerate(first_indices)
    ]


def test_blocks_unmatched_in_first_document_are_matched_against_next(spark):
    repeated = lines(20, 5)
    block_a = lines(21, 4)
    block_b = lines(22, 4)
    unique = [lines(30 + i, 2) for i in range(60)]
    quoting_docs = [
        ["a", *repeated, "b", *repeated, "c"],
        *[[x, *repeated, y] for x, y in unique],
    ]
    swapped_docs = [block_a + block_b, *[block_b + block_a] * 60]
    texts, source_ids = run_line_dedup(spark, quoting_docs + swapped_docs)
    assert texts == get_deduplicated_lines(quoting_docs + swapped_docs)
    assert texts[2:61] == unique[1:] and source_ids[2:61] == [[1]] * 59
    assert texts[63:] == [[""]] * 59 and source_ids[63:] == [[61, 62]] * 59


def test_result_matches_brute_force_regardless_of_slice_size(spark, tight, monkeypatch):
    rng = random.Random(9)
    pool = [*lines(23, 6), *lines(24, 6, n_words=4), "}", "", " "]
    texts = [rng.choices([*pool, f"own {i}"], k=rng.randint(1, 14)) for i in range(300)]
    baseline = run_line_dedup(spark, texts)
    assert baseline[0] == get_deduplicated_lines(texts)
    monkeypatch.setattr(line_dedup, "SLICE_HOLDERS", 16)
    assert run_line_dedup(spark, texts) == baseline


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(st.integers(0, 5))), st.lists(st.integers(0, 5)))
def test_index_has_no_false_negatives(left_sequences, right):
    index = AlignmentIndex()
    for left in left_sequences:
        index.add(left)
    candidates = index.candidates(right)
    assert all(
        candidates[j] >> n & 1
        for n, left in enumerate(left_sequences)
        for _, j in align(left, right)
    )


def test_index_prunes_candidates_that_cannot_disambiguate_repeated_lines():
    index = AlignmentIndex()
    for left in ("aPb", "cPdPe", "fPgyh"):
        index.add(left)
    assert index.candidates("xPyPz")[1] == 0b100


def test_short_lines_spanning_chunk_boundaries_form_one_block(spark):
    first_doc = lines(7, 4 * CHUNK_LINES)
    second_doc = lines(8, 2 * CHUNK_LINES)
    short_lines = list("abcdefghij")
    first_doc[3 * CHUNK_LINES - 4 : 3 * CHUNK_LINES - 4] = short_lines
    quoting_doc = [
        *second_doc[: CHUNK_LINES - 7],
        *short_lines,
        *second_doc[CHUNK_LINES - 7 :],
    ]
    assert run_line_dedup(spark, [first_doc, quoting_doc], min_block_bytes=10) == (
        [first_doc, second_doc],
        [[], [0]],
    )


def test_keeps_first_occurrence_of_every_line(spark):
    rng, pool = random.Random(6), lines(6, 80)
    texts = [
        [line for _ in range(3) for line in pool[rng.randrange(80) :][:5]]
        for _ in range(60)
    ]
    deduped_texts, _ = run_line_dedup(spark, texts)
    for line in {line for text in texts for line in text}:
        first_doc_index = next(i for i, text in enumerate(texts) if line in text)
        assert line in deduped_texts[first_doc_index]
    assert sum(map(len, deduped_texts)) < 0.3 * sum(map(len, texts))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    result = remove_shared_blocks(documents(spark, [*rows, (9007, dict(rows)[9006])]))
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "lines"),
        [*expected, (9007, "", 1500, "mine")],
    )
    assert remove_shared_blocks(documents(spark, [])).count() == 0
