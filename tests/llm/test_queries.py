"""Test the named queries on the sample tables against SQL or plain Python reference implementations."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from quadrille.llm import __main__ as command_line
from quadrille.llm import queries, queries_sql
from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpora import encode_reference_tokens
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    read_pandas,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return read_pandas(folder, "documents").set_index("doc_id").sort_index()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.jaccard_join, queries_sql.SIMILAR_GROUPS_SQL),
        (queries.top_k_search, queries_sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["exact_dedup", "jaccard_join", "top_k_search"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)


def test_token_files(spark, folder, docs):
    encoded = [encode_reference_tokens("byte_bpe_50k.json", text) for text in docs.text]
    starts = accumulate(map(len, encoded), initial=0)
    expected = zip(
        docs.index, starts, map(len, encoded), map(checksum, encoded), strict=False
    )
    assert_same_rows(queries.token_files(spark, folder), expected)


def test_sequence_packing(spark, folder, docs):
    pieces = queries.sequence_packing(spark, folder).toPandas()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, text in docs.text.items()
        for ids in [encode_reference_tokens("word_bpe_49k.json", text)]
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows(pieces.drop(columns=["sequence_id", "offset"]), expected)
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.98 * 4096


def test_suffix_dedup(spark, folder, docs):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (removed_spans, kept_bytes) in zip(
            docs.text.items(), find_repeated_spans(docs.text, 400), strict=True
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, folder), expected)


def test_language_id(spark, folder, docs):
    predictions = queries.language_id(spark, folder).toPandas().join(docs, on="doc_id")
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in predictions.doc_id
    ]
    assert (
        len(predictions) == len(docs)
        and (predictions.lang_pred == predictions.lang)[predictions.held_out].mean()
        > 0.97
    )


def test_line_dedup(spark, folder, docs):
    result = (
        queries.line_dedup(spark, folder).toPandas().set_index("doc_id").sort_index()
    )
    assert (
        result.text[docs.text.duplicated() & (docs.n_chars > 250)].str.strip() == ""
    ).all()
    seen = set()
    for before, after in zip(docs.text, result.text, strict=True):
        lines = [line.strip() for line in before.split("\n")]
        assert set(lines) - seen <= {"", *(line.strip() for line in after.split("\n"))}
        seen.update(lines)


def test_source_mixing(spark, folder, docs):
    result = queries.source_mixing(spark, folder).toPandas()
    assert sorted(result.doc_id) == list(docs.index) and result.position.is_unique
    by_source = result[result.selected].groupby("source")
    n_slots = result.slot[result.selected].nunique()
    assert (
        by_source.slot.nunique() - by_source.weight.first() * n_slots
    ).abs().max() < 1


def test_cli_writes_result_and_rejects_existing_output(
    spark, folder, docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    args = ["exact_dedup", folder, str(tmp_path / "groups")]
    command_line.main(args)
    assert spark.read.parquet(args[-1]).count() == len(docs)
    with pytest.raises(FileExistsError):
        command_line.main(args)
