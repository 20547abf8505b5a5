"""Durable storage for intermediate results.

Lineage is only truncated by writing to the shared folder set in ``spark.checkpoint.dir``, so losing
an executor requires recomputing at most the work done since the last checkpoint.
"""

from __future__ import annotations

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quadrille import filesystem

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Default root for models, logs and reports when a job has no explicit path. Each gets a named subfolder.
OUTPUT_SETTING = "spark.quadrille.outputDir"
MAX_CONCURRENT_JOBS = 12

# Logical plan nodes that require neither a shuffle nor a Python worker.
_NARROW_PLAN_NODES = {
    "LogicalRelation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the whole cluster"
            )
        folder = tempfile.mkdtemp(prefix="quadrille-")
        atexit.register(_remove_checkpoints, Path(folder))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _remove_checkpoints(own_folder: Path) -> None:
    # Delete only checkpoints: the folder may also hold models and quarantined lines at logged paths.
    for checkpoint_dir in own_folder.glob("*/rdd-*"):
        shutil.rmtree(checkpoint_dir, ignore_errors=True)


def create_output_folder(spark: SparkSession, label: str, *, keep: bool = True) -> str:
    """Create a new output folder. If ``keep`` is false, it is deleted when the application exits."""
    configured_path = _get_output_path(spark, label) if keep else None
    folder = configured_path or f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    filesystem.create_directory(spark, folder, remove_at_exit=not keep)
    if keep:
        log.info("%s is kept in %s", label, folder)
    return folder


def get_or_create_output_folder(spark: SparkSession, label: str) -> str:
    """Like :func:`create_output_folder`, but runs with the same output root reuse the same path."""
    return _get_output_path(spark, label) or create_output_folder(spark, label)


def _get_output_path(spark: SparkSession, label: str) -> str | None:
    root = spark.conf.get(OUTPUT_SETTING, None)
    return f"{root.rstrip('/')}/{label}" if root else None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables and checkpoints created inside the block when it exits."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_paths:
            filesystem.remove_owned_directory(spark, folder)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``df`` so the next action computes them without an extra pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *aliased_metrics), observation


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to durable storage and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (created_paths := _scoped_paths.get(None)) is not None:
        created_paths.append(
            _get_optimized_plan(checkpointed_df).rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return checkpoint(df), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for cheap repeated reads, unless it only scans stored data."""
    return df if _is_scan(_get_optimized_plan(df)) else checkpoint(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics over the rows."""
    if not _is_scan(_get_optimized_plan(df)):
        return checkpoint_with_metrics(df, **metrics)
    return (
        df,
        df.agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
        .asDict(),
    )


def _get_optimized_plan(df: DataFrame) -> Any:
    return df._jdf.queryExecution().optimizedPlan()


def _is_scan(plan: Any) -> bool:
    if plan.nodeName() == "LogicalRDD":
        return plan.rdd().isCheckpointed()
    if plan.nodeName() not in _NARROW_PLAN_NODES or not plan.deterministic():
        return False
    children = plan.children()
    return all(_is_scan(children.apply(index)) for index in range(children.size()))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. The ``partition_by`` columns move to the end."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`checkpoint`, but uses Parquet for pruning, filter pushdown and accurate size stats."""
    folder = create_output_folder(df.sparkSession, "scratch", keep=False)
    _scoped_paths.get([]).append(folder)
    return write_table(df, f"{folder}/rows", partition_by)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so one job's stage barriers don't idle the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
