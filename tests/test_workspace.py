from types import SimpleNamespace

import pytest

from quadrille import tuning, workspace
from tests.support import get_physical_plan


def stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    session = stub_session("yarn", "hdfs:///shared/")
    assert workspace.get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.folder == "hdfs:///shared/"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "k8s://cluster.example"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(stub_session(master))


def test_local_mode_reuses_default_checkpoint_dir():
    session = stub_session("local[2]")
    assert workspace.get_shared_folder(session) == workspace.get_shared_folder(session)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = workspace.write_scratch_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(workspace.CHECKPOINT_SETTING) in file for file in files
    )


def test_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": 3, tuning.HOT_KEY_ROWS.key: 1}
    with pytest.raises(KeyError), tuning.settings(spark, overrides):
        assert tuning.HOT_KEY_ROWS.get(spark) == 1
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_partition_count_scales_with_rows_beyond_core_count(spark):
    assert tuning.get_num_partitions(spark, 0) == 2
    assert (
        tuning.get_num_partitions(spark, 10**10) == 10**10 / tuning.MAX_PARTITION_ROWS
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    def create_scratch_tables(_):
        return workspace.write_scratch_table(spark.range(3)), workspace.checkpoint(
            spark.range(3)
        )

    unscoped_dfs = create_scratch_tables(None)
    with workspace.scratch_scope(spark):
        [scoped_dfs] = workspace.run_concurrently(spark, create_scratch_tables, [None])
        assert [df.count() for df in scoped_dfs] == [3, 3]
    assert [df.count() for df in unscoped_dfs] == [3, 3]
    for df in scoped_dfs:
        with pytest.raises(Exception, match="not exist|FileNotFound"):
            df.collect()


def test_materialize_stores_only_expensive_plans(spark):
    scan_df = (
        workspace.write_scratch_table(spark.range(9))
        .filter("id > 2")
        .selectExpr("id % 2 AS key")
    )
    materialized_df = workspace.materialize(scan_df.distinct())
    assert (
        workspace.materialize(scan_df) is scan_df
        and workspace.materialize(materialized_df) is materialized_df
    )
    assert "Exchange" not in get_physical_plan(materialized_df)
