"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a directory of shards, one per partition, in ascending ``doc_id`` order:

- ``NAME.tokens``: the concatenated token ids, as little-endian unsigned integers of 2 or 4 bytes.
- ``NAME.offsets``: each document's start offset, then the final end offset, as 64-bit integers.
- ``NAME.docs``: the document ids, as an Arrow file.
- ``manifest/``: a Parquet table with each shard's ``name``, sizes and ``token_bytes``, and its
  ``token_base`` and ``doc_base``, the prefix sums over the preceding shards.

Each task attempt writes under a unique name, and only successful attempts are recorded in the
manifest, which is written last. A lost executor therefore leaves at worst some orphaned files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from quadrille import filesystem
from quadrille.llm.batches import pack
from quadrille.llm.corpus import CorpusSize, stored, get_partition_count
from quadrille.llm.tokenizing import TOKEN, Encoder, Encoding, prepare_for_encoding
from quadrille.operators.ordering import with_running_totals
from quadrille.tuning import IntSetting
from quadrille.workspace import write_table

# Target size of the input text per shard.
SHARD_BYTES = IntSetting("spark.quadrille.llm.shardBytes", 512 << 20)

_OFFSET_DTYPE = np.dtype("<i8")
_DOC_ID_SCHEMA = pa.schema([("doc_id", pa.int64())])
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(docs: DataFrame, folder: str, encoding: Encoding) -> DataFrame:
    """Tokenize each document in full, write a new dataset to ``folder``, and return its manifest.

    All executors must be able to access ``folder`` through PyArrow: a shared mount, HDFS or an object
    store. Null or empty text is encoded as just the end-of-document id. Null document ids sort first,
    ties are broken by text hash, and duplicate rows are preserved. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    filesystem.create_directory(spark, folder)
    n_shards = get_partition_count(
        spark, CorpusSize.of(docs).n_bytes, SHARD_BYTES.get(spark)
    )
    write_fn = partial(
        _write_shard,
        folder=filesystem.qualify_path(spark, folder),
        encoder=encoding.encoder(spark),
        token_bytes=2 if encoding.highest_id() < 1 << 16 else 4,
    )
    shards = stored(
        prepare_for_encoding(docs)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(n_shards, "doc_id", "text_hash", "origin")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            write_fn,
            "shard int, name string, token_bytes int, n_docs bigint, n_tokens bigint",
        )
    )
    prefix_sum_cols = {"doc_base": col("n_docs"), "token_base": col("n_tokens")}
    manifest = with_running_totals(
        shards, [], ["shard"], prefix_sum_cols, inclusive=False
    )
    return write_table(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, dataset-wide ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column with the layout of :data:`quadrille.llm.tokenizing.TOKEN`.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.repartitionById(n_shards, "shard").mapInArrow(
        partial(_read_shards, folder=filesystem.qualify_path(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class Shard:
    """A shard reader, memory-mapped for local files. ``shard[i]`` returns a document's token ids."""

    def __init__(self, folder: str, name: str, token_bytes: int) -> None:
        arrow_fs, root = fs.FileSystem.from_uri(folder)
        open_file = (
            pa.memory_map
            if isinstance(arrow_fs, fs.LocalFileSystem)
            else arrow_fs.open_input_file
        )
        self._tokens = open_file(f"{root}/{name}.tokens")
        self._type = np.dtype(f"<u{token_bytes}")
        self.offsets = np.frombuffer(
            open_file(f"{root}/{name}.offsets").read_buffer(), _OFFSET_DTYPE
        )
        self.doc_ids = pa.ipc.open_file(open_file(f"{root}/{name}.docs")).read_all()[
            "doc_id"
        ]

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. The range may span multiple documents."""
        self._tokens.seek(int(start) * self._type.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer(int(end - start) * self._type.itemsize), self._type
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder, token_bytes: int
) -> Iterator[pa.RecordBatch]:
    encoded_batches = encoder.encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    task_context = TaskContext.get()
    name = f"shard-{task_context.partitionId():05d}-{task_context.taskAttemptId()}"
    arrow_fs, root = fs.FileSystem.from_uri(folder)
    n_docs = n_tokens = 0
    with (
        arrow_fs.open_output_stream(f"{root}/{name}.tokens") as token_file,
        arrow_fs.open_output_stream(f"{root}/{name}.offsets") as offset_file,
        arrow_fs.open_output_stream(f"{root}/{name}.docs") as doc_file,
        pa.ipc.new_file(doc_file, _DOC_ID_SCHEMA) as doc_writer,
    ):
        offset_file.write(np.zeros(1, _OFFSET_DTYPE))
        for doc_ids, tokens, offsets in chain([first_batch], encoded_batches):
            token_file.write(tokens.astype(f"<u{token_bytes}"))
            offset_file.write((offsets[1:] + n_tokens).astype(_OFFSET_DTYPE))
            doc_writer.write(pa.record_batch([doc_ids], _DOC_ID_SCHEMA))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(tokens)
    yield pa.record_batch(
        {
            "shard": pa.array([task_context.partitionId()], pa.int32()),
            "name": [name],
            "token_bytes": pa.array([token_bytes], pa.int32()),
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard(folder, entry["name"], entry["token_bytes"])
        batch_starts = np.flatnonzero(
            np.diff(shard.offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(shard)]):
            offsets = shard.offsets[start : end + 1]
            tokens = shard.tokens(offsets[0], offsets[-1]).astype(TOKEN)
            if len(tokens) != offsets[-1] - offsets[0]:
                raise OSError(
                    f"{folder}/{entry['name']}.tokens is shorter than its offsets say"
                )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:end].combine_chunks(),
                    "start": offsets[:-1] + entry["token_base"],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(tokens, offsets - offsets[0]),
                }
            )
