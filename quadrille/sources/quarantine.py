"""Malformed input handling: quarantine the lines with a reason, or fail the job."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, now, when

from quadrille.sources.text import with_line_numbers
from quadrille.tuning import settings
from quadrille.workspace import (
    get_or_create_output_folder,
    observe_metrics,
    write_scratch_table,
)

log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised in strict mode when input lines cannot be parsed."""


@dataclass(frozen=True)
class QuarantinePolicy:
    """Policy for handling malformed lines.

    Malformed lines are appended to the Parquet table at ``path`` (by default a new table in the
    shared folder), which is only created if there are any. With ``strict``,
    :class:`MalformedInputError` is raised instead, before the job writes any output.
    """

    path: str | None = None
    strict: bool = False

    def screen(
        self, parsed_df: DataFrame, *, number_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Apply the policy and return the valid rows, reading and parsing the files only once.

        With ``number_by``, a ``row_id`` is assigned within each group of those columns before
        malformed rows are removed, so a malformed line never shifts subsequent row IDs.
        """
        is_bad = col("is_bad")
        flagged_df = parsed_df.withColumn("is_bad", col("reason").isNotNull())
        flagged_df = flagged_df.withColumn("line", when(is_bad, col("line")))
        flagged_df, observation = observe_metrics(
            flagged_df, n_lines=count("*"), n_bad=count("reason")
        )
        # Each task writes one input's valid and malformed lines; concurrent writers avoid a sort.
        with settings(
            parsed_df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 4}
        ):
            lines_df = write_scratch_table(
                flagged_df, partition_by=["is_bad", *(number_by or [])]
            )
        if number_by is not None:
            lines_df = with_line_numbers(lines_df, number_by)
        if observation.get["n_bad"]:
            self._reject(lines_df.filter(is_bad), **observation.get)
        return lines_df.filter(~is_bad).drop("line", "reason", "is_bad")

    def _reject(self, malformed_df: DataFrame, n_bad: int, n_lines: int) -> None:
        summary = f"{n_bad} of {n_lines} lines are malformed"
        if self.strict:
            example = malformed_df.first()
            raise MalformedInputError(
                f"{summary}, such as {example.line!r} in {example.file} ({example.reason})"
            )
        path = self.path or get_or_create_output_folder(
            malformed_df.sparkSession, "quarantine"
        )
        row_id = (
            col("row_id")
            if "row_id" in malformed_df.columns
            else lit(None).cast("bigint")
        )
        malformed_df.select(
            "file",
            row_id.alias("row_id"),
            "line",
            "reason",
            now().alias("quarantined_at"),
        ).write.mode("append").parquet(path)
        log.warning("%s; they were set aside in %s", summary, path)


LENIENT = QuarantinePolicy()
STRICT = QuarantinePolicy(strict=True)
