import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from quadrille.llm.packing import pack_sequences, explode_pieces
from quadrille.llm.tokenizing import TOKEN, Encoding
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    encode_reference_tokens,
)

TOKENIZER_NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoding():
    return Encoding.load(TOKENIZER_NAME, end_id=2)


def create_docs_with_token_counts(spark, token_counts):
    """Create documents with the given token counts (including the end token), in order, in one partition."""
    return documents(
        spark, [(i, "a " * (n_tokens - 1)) for i, n_tokens in enumerate(token_counts)]
    ).coalesce(1)


def contents(sequences):
    return sorted(
        sorted(piece.length for piece in row.pieces) for row in sequences.collect()
    )


@pytest.mark.parametrize("open_windows", [1, 4])
def test_each_token_is_packed_exactly_once(spark, encoding, open_windows):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, rng.randint(0, 70))) for i in range(200)
    ] + make_edge_case_rows()
    sequences = pack_sequences(documents(spark, rows), encoding, 128, open_windows)

    expected = Counter(
        (doc_id, start, len(ids), np.array(ids[start : start + 128], TOKEN).tobytes())
        for doc_id, text in rows
        for ids in [encode_reference_tokens(TOKENIZER_NAME, text)]
        for start in range(0, len(ids), 128)
    )
    pieces = explode_pieces(sequences).collect()
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, bytes(p.ids)) for p in pieces)
        == expected
    )
    packed = sequences.collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    for row in packed:
        *offsets, total = accumulate([piece.length for piece in row.pieces], initial=0)
        assert [piece.offset for piece in row.pieces] == offsets
        assert total == row.n_tokens == len(row.ids) // TOKEN.itemsize <= 128


def test_assigns_document_to_best_fit_window(spark, encoding):
    assert contents(
        pack_sequences(
            create_docs_with_token_counts(spark, [5, 7, 3, 5]), encoding, 10, 2
        )
    ) == [[3, 7], [5, 5]]


def test_emits_fullest_window_when_document_does_not_fit(spark, encoding):
    # The 8-token window is emitted before the 2-token document that would fill it arrives.
    sequences = pack_sequences(
        create_docs_with_token_counts(spark, [6, 8, 7, 4, 2]), encoding, 10, 2
    )
    assert contents(sequences) == [[2, 7], [4, 6], [8]]


def test_merges_partial_windows_across_partitions(spark, encoding):
    docs = create_docs_with_token_counts(spark, [2, 3, 5, 4, 6]).repartition(30)
    assert contents(pack_sequences(docs, encoding, 10)) == [[2, 3, 5], [4, 6]]


def test_padding_overhead_is_below_one_percent(spark, encoding):
    token_counts = np.random.default_rng(2).lognormal(4, 1, 3000).astype(int) + 1
    n_sequences = pack_sequences(
        create_docs_with_token_counts(spark, token_counts.tolist()), encoding, 512
    ).count()
    assert token_counts.sum() / (512 * n_sequences) > 0.99


def test_empty_input_returns_no_sequences(spark, encoding):
    assert explode_pieces(pack_sequences(documents(spark, []), encoding)).count() == 0
