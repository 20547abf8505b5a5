"""Tokenize text with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from quadrille.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    pack,
    unpack,
)
from quadrille.llm.corpus import text_or_empty

# Layout of token ids in binary columns: little-endian, unsigned, 32 bits.
TOKEN = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_MEMORY_BYTES = 48 << 20
# This string contains a split point, so it can never occur inside a fragment.
_SEPARATOR = "\x00 a\x01"
_PROBE_TEXT = "It's one,  two.\n\nThree 45 über\tfour... Five \n six"


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON definition and its end-of-document token id.

    ``by_word`` produces the same ids several times faster. It requires a tokenizer whose tokens
    neither span the start of a word nor merge a word with trailing punctuation, as is usual for BPE.
    """

    definition: str
    end_id: int
    by_word: bool = True

    @classmethod
    def load(
        cls, name: str, end_id: int, folder: str | None = None, *, by_word: bool = True
    ) -> Encoding:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
        encoding = cls(path.read_text(encoding="utf-8"), end_id, by_word)
        if by_word:
            tokenizer = _tokenizer(encoding.definition)
            expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
            if (
                _CachingWordEncoder(tokenizer)
                .encode(pa.array([_PROBE_TEXT]))[0]
                .tolist()
                != expected_ids
            ):
                raise ValueError(
                    f"tokens of {name} depend on neighbouring words; pass by_word=False"
                )
        return encoding

    def highest_id(self) -> int:
        return max(self.end_id, *_tokenizer(self.definition).get_vocab().values())

    def encoder(self, spark: SparkSession) -> Encoder:
        # Safe to broadcast: a vocabulary is a few megabytes regardless of corpus size.
        return Encoder(
            spark.sparkContext.broadcast({"definition": self.definition}),
            self.end_id,
            self.by_word,
        )


@dataclass(frozen=True)
class Encoder:
    """The executor-side counterpart of an :class:`Encoding`.

    Each Python worker holds one copy of ``shared`` for the whole job and stores its word cache there.
    """

    shared: Broadcast[dict]
    end_id: int
    by_word: bool

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode :func:`prepare_for_encoding` rows, yielding batches of ``(doc_ids, tokens, offsets)``."""
        worker_state = self.shared.value
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            if "method" not in worker_state:
                tokenizer = _tokenizer(worker_state["definition"])
                worker_state["method"] = (
                    _CachingWordEncoder(tokenizer)
                    if self.by_word
                    else _FullTextEncoder(tokenizer)
                )
            tokens, offsets = worker_state["method"].encode(batch["text"])
            terminated_tokens = np.insert(tokens, offsets[1:], self.end_id)
            yield batch["doc_id"], terminated_tokens, offsets + np.arange(len(offsets))
        # Python workers are reused and would otherwise hold their peak memory while other jobs run.
        pa.default_memory_pool().release_unused()


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )


def _tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _FullTextEncoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )


class _CachingWordEncoder:
    """Encodes texts fragment by fragment, caching the results up to a fixed memory limit."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        self._separator_id = tokenizer.token_to_id(_SEPARATOR)
        self._forget()

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.binary())
        self._tokens, self._offsets = np.empty(0, TOKEN), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._fragments.nbytes + self._tokens.nbytes > _MEMORY_BYTES:
            self._forget()
        data, text_offsets = unpack(texts)
        fragment_offsets = _find_fragment_offsets(data, text_offsets)
        fragments = pack(data, fragment_offsets).dictionary_encode()
        cache_indices = self._places(fragments.dictionary)
        distinct_tokens = pack(self._tokens, self._offsets).take(cache_indices)
        tokens, offsets = unpack(distinct_tokens.take(fragments.indices), TOKEN)
        return tokens, offsets[np.searchsorted(fragment_offsets, text_offsets)]

    def _places(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return each fragment's cache index, first encoding and caching any cache misses."""
        # Build the hash table on the smaller side.
        batch_indices = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        self._learn(distinct_fragments.take(misses))
        return cache_indices

    def _learn(self, fragments: pa.Array) -> None:
        texts = fragments.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids = []
        for start in range(0, len(texts), 128):
            joined = _SEPARATOR.join(texts[start : start + 128]) + _SEPARATOR
            ids += self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )[0].ids
        tokens = np.array(ids, TOKEN)
        is_separator = tokens == self._separator_id
        end_offsets = (
            len(self._tokens) + np.flatnonzero(is_separator) - np.arange(len(texts))
        )
        self._fragments = pa.concat_arrays([self._fragments, fragments])
        self._tokens = np.concatenate([self._tokens, tokens[~is_separator]])
        self._offsets = np.concatenate([self._offsets, end_offsets])


def _find_fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split before a space or newline that precedes a word, and before a comma or period after one."""
    is_letter = ((data | 32) - np.uint8(ord("a"))) < 26
    # No whitespace character starts with one of these UTF-8 bytes.
    is_word_start = is_letter | ((data >= 0xC3) & (data <= 0xE0)) | (data >= 0xE4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (
        ((data == ord(" ")) | (data == ord("\n")))[:-1]
        & is_word_start[1:]
        & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    return np.flatnonzero(is_boundary)
