"""Run the named queries concurrently, ahead of the tests that use their results.

On small tables, query time is dominated by the latency of short sequential stages, so concurrent
runs make the suite several times faster. Each run has its own session and output directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from quadrille.workspace import CHECKPOINT_SETTING
from tests.support import TIGHT_LIMITS

SAMPLE = "sf0.001"
LARGER_SAMPLE = "sf0.01"
ODD = "odd"
EMPTY = "empty"

Query = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Outcome:
    """A query's result rows, with its input directory (``folder``) and output directory (``stored``)."""

    query: Query
    rows: pa.Table
    folder: str
    stored: Path

    def stored_file(self, name: str) -> Path:
        (path,) = self.stored.rglob(name)
        return path


@dataclass(frozen=True)
class Run:
    """A query paired with an input dataset. The edge-case dataset (``ODD``) runs with ``TIGHT_LIMITS``."""

    query: Query
    tables: str

    def __str__(self) -> str:
        return f"{self.query.__name__}-{self.tables}"

    def execute(self, spark: SparkSession, folder: str, output_dir: Path) -> Outcome:
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
        session.conf.set(CHECKPOINT_SETTING, str(output_dir))
        for key, value in (TIGHT_LIMITS if self.tables == ODD else {}).items():
            session.conf.set(key, value)
        return Outcome(
            self.query, self.query(session, folder).toArrow(), folder, output_dir
        )


def parametrize_query(query: Query, *datasets: str):
    """Parametrize the ``outcome`` fixture with one run per dataset, defaulting to ``SAMPLE`` and ``ODD``."""
    runs = [Run(query, name) for name in datasets or (SAMPLE, ODD)]
    return pytest.mark.parametrize("outcome", runs, indirect=True, ids=str)
