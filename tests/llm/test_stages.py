import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, repeat

from quadrille.llm.stages import run_stages


def test_resumes_after_last_completed_stage_unless_input_changed(spark, tmp_path):
    started_stages = []

    def make_stage(name, text_expr):
        def apply(spark, docs, folder):
            started_stages.append(name)
            return docs.withColumn("text", text_expr)

        return name, apply

    def add_document(doc_id, text):
        docs = spark.createDataFrame([(doc_id, text)], "doc_id bigint, text string")
        docs.write.parquet(f"{tmp_path}/documents.parquet", mode="append")

    def run(*stages):
        started_stages.clear()
        result = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/output")
        return sorted(row.text for row in result.collect()), started_stages

    upper = make_stage("upper", F.upper("text"))
    twice = make_stage("twice", repeat("text", 2))
    add_document(1, "a")
    with pytest.raises(Exception, match="stopped"):
        run(upper, make_stage("twice", raise_error(lit("stopped")).cast("string")))

    assert run(upper, twice) == (["AA"], ["twice"])
    assert run(upper, twice) == (["AA"], [])
    assert run(twice) == (["aa"], ["twice"])
    add_document(2, "b")
    assert run(upper, twice) == (["AA", "BB"], ["upper", "twice"])
