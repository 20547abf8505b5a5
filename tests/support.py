"""Shared test helpers for data directories, DuckDB queries and table comparisons."""

from __future__ import annotations

import io
import math
import os
import threading
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from quadrille import filesystem, tuning
from quadrille.sources.stored import StoredTable
from quadrille.sources.tables import SCHEMAS

# Low thresholds that force small tables through the code paths for large and skewed data.
TIGHT_LIMITS = {
    tuning.BROADCAST_BYTES.key: 0,
    tuning.HOT_KEY_ROWS.key: 12,
    tuning.MIN_PARTITION_ROWS.key: 5,
    tuning.TILE_VECTORS.key: 64,
    tuning.TILE_PAIRS.key: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_pandas(folder: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas(
        integer_object_nulls=True
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if (path := Path(folder) / f"{table}.parquet").exists():
                conn.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def make_timestamp(**offset: float) -> datetime:
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(**offset)


def write_text_file(path: Path, lines: list[str]) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def measure_shuffle_bytes(spark, func, *args) -> int:
    """Return the total shuffle write bytes of the Spark jobs triggered by `func(*args)`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes() for stage_id in stage_ids
    )


@contextmanager
def checkpointed_plans():
    """Capture the physical plan of each DataFrame that this thread checkpoints inside the block."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        test_thread = threading.current_thread()
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            lambda df: (
                checkpoint_spy
                if threading.current_thread() is test_thread
                else original_checkpoint
            )(df),
        )
        yield plans


@contextmanager
def stop_before_commit(table: StoredTable):
    """Inject a failure between a stored table's data write and its commit, and expect the block to raise."""
    original_write_text = filesystem.write_text

    def fail_on_commit(spark, path, text):
        if path.startswith(f"{table.path}/_commits/"):
            raise OSError("simulated stop")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(filesystem, "write_text", fail_on_commit)
        yield


def as_dict(table: DataFrame | pa.Table) -> dict:
    """Convert a two-column table to a dict, asserting that its keys are unique."""
    rows = to_tuples(table)
    assert len({key for key, _ in rows}) == len(rows)
    return dict(rows)


def to_tuples(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        return [tuple(row.values()) for row in table.to_pylist()]
    return [tuple(row) for row in table]


def assert_same_rows(
    actual, expected, rel: float = 1e-8, absolute: float = 1e-11
) -> None:
    """Assert that two tables have the same rows in any order, within a floating-point tolerance."""
    left, right = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for actual_row, expected_row in zip(left, right, strict=True):
        assert _is_close(
            actual_row, expected_row, rel, absolute
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, sql: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    row = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    exact_values = [
        str(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, rel: float, absolute: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected, strict=True)
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel, absolute) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    return actual == expected
