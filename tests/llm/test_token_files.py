import random
from itertools import accumulate

import numpy as np
import pytest

from quadrille.llm.token_files import Shard, read_token_files, write_token_files
from quadrille.llm.tokenizing import TOKEN, Encoding
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    encode_reference_tokens,
)
from tests.support import assert_same_rows

TOKENIZER_NAME = "byte_bpe_50k.json"


def test_documents_round_trip_in_id_order(spark, tmp_path, any_limits):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, i % 50)) for i in rng.sample(range(500), 120)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "with space")
    manifest = write_token_files(
        documents(spark, rows), output_dir, Encoding.load(TOKENIZER_NAME, 2)
    )
    loaded_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert manifest.count() > 1
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in loaded_rows],
        [
            (
                doc_id,
                np.array(
                    encode_reference_tokens(TOKENIZER_NAME, text), TOKEN
                ).tobytes(),
            )
            for doc_id, text in rows
        ],
    )
    assert [row.doc_id for row in loaded_rows] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in loaded_rows] == [
        0,
        *accumulate(row.n_tokens for row in loaded_rows[:-1]),
    ]


@pytest.mark.parametrize(("end_id", "layout"), [(2, "<u2"), (70_000, "<u4")])
def test_writes_flat_arrays_with_narrowest_dtype(spark, tmp_path, end_id, layout):
    output_dir = tmp_path / "dataset"
    docs = documents(spark, [(1, "one two"), (1, "one two")]).coalesce(1)
    [entry] = write_token_files(
        docs, str(output_dir), Encoding.load(TOKENIZER_NAME, end_id)
    ).collect()
    ids = [*encode_reference_tokens(TOKENIZER_NAME, "one two")[:-1], end_id]

    assert (
        np.memmap(output_dir / f"{entry.name}.tokens", layout, "r").tolist() == ids * 2
    )
    assert np.memmap(output_dir / f"{entry.name}.offsets", "<i8", "r").tolist() == [
        0,
        3,
        6,
    ]
    assert Shard(str(output_dir), entry.name, entry.token_bytes)[-1].tolist() == ids


def test_ignores_orphaned_files_and_detects_truncated_shard(spark, tmp_path):
    output_dir = tmp_path / "dataset"
    [entry] = write_token_files(
        documents(spark, [(1, "a b c")]),
        str(output_dir),
        Encoding.load(TOKENIZER_NAME, 2),
    ).collect()
    (output_dir / "shard-00000-999999.tokens").write_bytes(b"half a file")
    assert read_token_files(spark, str(output_dir)).count() == 1

    (output_dir / f"{entry.name}.tokens").write_bytes(b"\x01\x00")
    with pytest.raises(Exception, match="shorter than its offsets"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "dataset"),
        Encoding.load(TOKENIZER_NAME, 2),
    )
    assert write_token_files(*args).count() == 0
    assert read_token_files(spark, args[1]).count() == 0
    with pytest.raises(OSError, match="new folder"):
        write_token_files(*args)
