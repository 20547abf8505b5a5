import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.llm import tokenizing
from quadrille.llm.tokenizing import Encoder, Encoding
from tests.llm.corpora import (
    make_edge_case_rows,
    plain_tokenizer,
    encode_reference_tokens,
)

TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    *[" ", "  ", "\n", "\n\n", "\t", "\r", " ", "\u0085", " ", "　", "﻿"],
    *["a", "Word", "é", "é", "́", "ΟΔΟΣ", "İ", "漢", "😀", "×", "42"],
    *[",", ".", "...", "'s", "'", "!", "<|endoftext|>", "\x00", "\x01", "\x00 a\x01"],
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    return [
        tokens[start:end].tolist()
        for _, tokens, offsets in encoder.encode([batch[:2], batch[2:]])
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_per_word_encoding_matches_reference_tokenizer(spark, name):
    encoder = Encoding.load(name, end_id=2).encoder(spark)

    @settings(max_examples=40, deadline=None, database=None)
    @given(st.randoms(use_true_random=True))
    def check(rng):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
            for _ in range(400)
        ]
        assert encode_texts(encoder, texts) == [
            encode_reference_tokens(name, text) for text in texts
        ]

    check()


@pytest.mark.parametrize("by_word", [True, False])
def test_cache_eviction_does_not_change_token_ids(spark, monkeypatch, by_word):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 10)
    texts = [text or "" for _, text in reversed(make_edge_case_rows())]
    encoder = Encoding.load(TOKENIZER_NAMES[0], end_id=2, by_word=by_word).encoder(
        spark
    )
    assert encode_texts(encoder, texts) == [
        encode_reference_tokens(TOKENIZER_NAMES[0], text) for text in texts
    ]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    tokenizer_config = json.loads(plain_tokenizer(TOKENIZER_NAMES[0]).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="by_word=False"):
        Encoding.load("spaced.json", 2, str(tmp_path))
