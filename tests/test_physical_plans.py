"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re
from contextlib import closing

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quadrille.operators.propagation import PartitionedGraph
from quadrille.operators.recommend.als import AlsSettings
from quadrille.operators.recommend.selection import tune
from quadrille.operators.skew import HotKeys
from quadrille.operators.words import build_inverted_index
from quadrille.plans import inputs, links, loads, ratings, readings, words
from quadrille.sources.tables import read_table
from quadrille.tuning import INDEX_BYTES, settings
from tests.support import checkpointed_plans, get_data_dir, get_physical_plan


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (words.document_word_count, {"text"}, 1),
        (words.approx_frequent_words, {"text"}, 2),
        (links.link_degrees, {"src", "dst"}, 2),
        (readings.feature_stats, {"set_name", "features"}, 1),
        (
            readings.bivariate_fit_per_host,
            {"host", "set_name", "latency", "throughput"},
            1,
        ),
        (readings.bivariate_scores, {"reading_id", "latency", "throughput"}, 0),
        (readings.multivariate_scores, {"reading_id", "features"}, 0),
        (ratings.mean_baseline_error, {"user_id", "item_id", "rating"}, 2),
    ],
)
def test_query_prunes_columns_and_avoids_extra_shuffles(
    spark, query, columns, shuffles
):
    plan = get_physical_plan(query(spark, get_data_dir("sf0.001")))
    scanned_columns = " ".join(re.findall(r"FileScan parquet \[(.*?)]", plan))
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns
    assert plan.count("Exchange") == shuffles
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)


def test_inverted_index_shuffles_documents_before_exploding_words(spark):
    plan = get_physical_plan(
        build_inverted_index(read_table(spark, get_data_dir("sf0.001"), "documents"))
    )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex(
        "Generate"
    )


def test_inverted_index_partition_size_stays_bounded_as_input_grows(spark):
    for n_documents in (400, 800):
        documents = spark.range(n_documents).selectExpr(
            "id AS doc_id", "repeat('word ', 20) AS text"
        )
        with settings(spark, {INDEX_BYTES.key: 1_000}):
            partition_sizes = (
                build_inverted_index(documents)
                .groupBy(spark_partition_id())
                .count()
                .toPandas()["count"]
            )
        assert partition_sizes.sum() == n_documents and partition_sizes.max() <= 25


def test_set_name_filter_is_pushed_down_to_scan(spark):
    plan = get_physical_plan(
        readings.feature_covariance(spark, get_data_dir("sf0.001"))
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(set_name,train\)", plan)


def test_propagation_shuffles_edges_once_then_only_partial_sums(spark):
    edges = spark.range(50).selectExpr("id % 7 AS src", "id % 5 AS dst", "1 AS weight")
    with checkpointed_plans() as plans, closing(
        PartitionedGraph.lay_out(edges, HotKeys(["src"]), 3)
    ) as graph:
        with graph.layout():
            values = edges.groupBy("src").agg(lit(1.0).alias("value")).checkpoint()
            step_plan = get_physical_plan(graph.send(values))
    assert plans[0].count("Exchange") == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", step_plan) == ["dst"]


def test_tuning_materializes_only_encoded_ratings(spark):
    with checkpointed_plans() as plans:
        tune(
            inputs.rating_sets(spark, get_data_dir("sf0.001")),
            [0.1, 1.0],
            AlsSettings(iterations=1),
        )
    assert not plans


@pytest.mark.parametrize(
    "job", [loads.bivariate_anomaly_job, loads.multivariate_anomaly_job]
)
def test_detection_job_scores_validation_points_once(spark, job):
    with checkpointed_plans() as plans:
        job(spark, get_data_dir("sf0.001"))
    assert sum("features" in plan for plan in plans) == 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
