import random
from collections import Counter

import pytest

import corpus_pipeline
from quadrille.llm.corpus import DOCUMENT_SCHEMA, stored
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    encode_reference_tokens,
)

SYLLABLES = {"aa": "ka lo mi tu re sé na vo", "bb": "sch ung ber ein ach ist"}
METADATA_COLUMNS_DDL = "lang string, source string, n_chars bigint"


def run_all_stages(spark, docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stored(stage(spark, docs, "unused"))
        assert docs.dtypes == input_docs.dtypes or name == "sequence_packing"
        results[name] = docs.collect()
    return results


def test_each_stage_removes_only_expected_documents(spark):
    rng = random.Random(0)
    clean_texts = {
        i: generate_text(rng, 150, SYLLABLES["aa" if i % 2 else "bb"])
        for i in range(200)
    }
    dirty_texts = {
        200: "12345 ---",
        201: None,
        202: clean_texts[1].replace(" ", "", 3),
        203: f"{clean_texts[3]} and more",
    }
    rows = [
        (i, text, "aa" if i % 2 else "bb", "small" if i < 40 else "large", None)
        for i, text in (clean_texts | dirty_texts).items()
    ]
    results = run_all_stages(spark, documents(spark, rows, METADATA_COLUMNS_DDL))
    ids_by_stage = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert ids_by_stage["language_id"] == [*clean_texts, 202, 203]
    assert ids_by_stage["exact_dedup"] == [*clean_texts, 203]
    assert ids_by_stage["jaccard_join"] == [*clean_texts]
    sizes = Counter(row.source for row in results["source_mixing"])
    assert sizes == {"small": 40, "large": pytest.approx(80, abs=8)}
    assert {row.doc_id: row.length for row in results["sequence_packing"]} == {
        i: len(encode_reference_tokens("word_bpe_49k.json", clean_texts[i]))
        for i in ids_by_stage["source_mixing"]
    }


def test_non_blank_edge_case_rows_pass_through(spark):
    rows = [
        (*row, "aa" if i % 2 else None, None, None)
        for i, row in enumerate(make_edge_case_rows())
    ]
    results = run_all_stages(spark, documents(spark, rows, METADATA_COLUMNS_DDL))
    non_blank_rows = {row for row in make_edge_case_rows() if (row[1] or "").strip()}
    assert Counter(
        (row.doc_id, row.text) for row in results["source_mixing"]
    ) == Counter(non_blank_rows)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
