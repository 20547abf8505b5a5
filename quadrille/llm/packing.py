"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition streams its documents through a fixed number of open windows (bins). A document goes
into the best-fitting window; if none has enough capacity, the fullest is emitted and a new one is
opened. Only the windows still open at the end are shuffled: they are grouped into buckets of
bounded size and merged by repacking their pieces, longest first (best-fit decreasing).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, substring, transform
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.functions.numeric import bucket
from quadrille.llm.corpus import stored
from quadrille.llm.tokenizing import TOKEN, Encoder, Encoding, prepare_for_encoding
from quadrille.tuning import settings

_PLACEMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PLACEMENT_FIELDS})),
        "left_open": pa.bool_(),
    }
)
# A sequence id holds the partition id in its high bits and a counter in this many low bits.
_COUNTER_BITS = 32
# Total capacity, in tokens, of the leftover windows merged by one task.
_TOKENS_PER_MERGE = 2 << 20


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


_Window = list[_Piece]


def pack_sequences(
    docs: DataFrame, encoding: Encoding, length: int = 4096, open_windows: int = 256
) -> DataFrame:
    """Tokenize each text in full and pack the token ids into sequences of at most ``length`` tokens.

    Returns ``sequence_id`` (unique, not consecutive), ``n_tokens``, ``ids`` (binary, unpadded, in the
    ``tokenizing.TOKEN`` format) and ``pieces``, which records the location of each piece. Only documents
    longer than ``length`` are split, into full sequences plus a remainder.

    A null or empty text encodes to just the EOS token. Each row is packed separately, even if its id is
    null or duplicated. Ties between equally full windows go to the one that reached that level first.
    Other columns are ignored, and empty input returns no sequences.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    encoder = encoding.encoder(docs.sparkSession)
    pack_fn = partial(
        _pack_partition, encoder=encoder, length=length, open_windows=open_windows
    )
    # Use zstd: half the bytes of most token ids are zero, which only an entropy coder can exploit.
    with settings(docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}):
        windows = stored(prepare_for_encoding(docs).mapInArrow(pack_fn, schema))

    def merge_bucket(table: pa.Table) -> pa.Table:
        return _merge_leftovers(table, length)

    leftovers = windows.where("left_open")
    n_buckets = max(1, math.ceil(leftovers.count() * length / _TOKENS_PER_MERGE))
    merged = leftovers.groupBy(bucket(n_buckets, "sequence_id")).applyInArrow(
        merge_bucket, schema
    )
    return windows.where("NOT left_open").unionByName(merged).drop("left_open")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``sequence_id, doc_id, start, length, doc_tokens, offset, ids``."""

    def add_token_ids(piece):
        start_byte = piece["offset"] * TOKEN.itemsize + 1
        n_bytes = piece["length"] * TOKEN.itemsize
        return piece.withField(
            "ids", substring("ids", start_byte.cast("int"), n_bytes.cast("int"))
        )

    return sequences.select("sequence_id", inline(transform("pieces", add_token_ids)))


class _OpenWindows:
    """A pool of at most ``limit`` open windows, sorted by remaining capacity."""

    def __init__(self, length: int, limit: int) -> None:
        self._length, self._limit = length, limit
        self._by_room: list[tuple[int, _Window]] = []

    def place(self, piece: _Piece) -> list[_Window]:
        """Add a piece to the best-fitting window and return the window closed as a result, if any."""
        best_index = bisect_left(self._by_room, piece.length, key=itemgetter(0))
        capacity, window = (
            self._by_room.pop(best_index)
            if best_index < len(self._by_room)
            else (self._length, [])
        )
        window.append(piece)
        if capacity == piece.length:
            return [window]
        closed = [self._by_room.pop(0)[1]] if len(self._by_room) == self._limit else []
        insort(self._by_room, (capacity - piece.length, window), key=itemgetter(0))
        return closed

    def leftovers(self) -> list[_Window]:
        return [window for _, window in self._by_room]


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int, open_windows: int
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
    windows = _OpenWindows(length, open_windows)
    for doc_ids, tokens, offsets in encoder.encode(batches):
        closed = []
        for doc_id, doc_start, doc_end in zip(
            doc_ids.to_pylist(), offsets[:-1], offsets[1:], strict=True
        ):
            document = tokens[doc_start:doc_end]
            for start in range(0, len(document), length):
                ids = document[start : start + length]
                closed += windows.place(
                    _Piece(doc_id, start, len(ids), len(document), ids.tobytes())
                )
        yield _to_record_batch(closed, sequence_ids, left_open=False)
    yield _to_record_batch(windows.leftovers(), sequence_ids, left_open=True)


def _merge_leftovers(leftovers: pa.Table, length: int) -> pa.Table:
    sequences = leftovers.sort_by("sequence_id").to_pylist()
    pieces = []
    for sequence in sequences:
        for doc_id, start, size, doc_tokens, offset in map(
            itemgetter(*_PLACEMENT_FIELDS), sequence["pieces"]
        ):
            ids = sequence["ids"][
                offset * TOKEN.itemsize : (offset + size) * TOKEN.itemsize
            ]
            pieces.append(_Piece(doc_id, start, size, doc_tokens, ids))
    windows = _OpenWindows(length, len(pieces))
    merged = [
        window
        for piece in sorted(pieces, key=lambda p: -p.length)
        for window in windows.place(piece)
    ]
    merged += windows.leftovers()
    if len(merged) >= len(sequences):
        return leftovers
    sequence_ids = (sequence["sequence_id"] for sequence in sequences)
    return pa.Table.from_batches(
        [_to_record_batch(merged, sequence_ids, left_open=False)]
    )


def _to_record_batch(
    windows: Sequence[_Window], sequence_ids: Iterator[int], left_open: bool
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(
        windows, islice(sequence_ids, len(windows)), strict=True
    ):
        placements, n_tokens = [], 0
        for piece in window:
            placements.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
            )
            n_tokens += piece.length
        values = (
            sequence_id,
            n_tokens,
            b"".join(piece.ids for piece in window),
            placements,
            left_open,
        )
        rows.append(dict(zip(_SEQUENCE_SCHEMA.names, values, strict=True)))
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
