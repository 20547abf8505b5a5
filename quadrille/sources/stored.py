"""A Parquet table with atomic, idempotent batch commits.

Each commit writes a new part directory and then an empty commit marker of the same name. Readers
only load parts that have a marker, so partial writes are invisible, and a batch whose marker exists
is never applied twice. Nothing is renamed or deleted, which also suits object stores. Concurrent
writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, xxhash64
from pyspark.sql.types import StructType

from quadrille import filesystem
from quadrille.operators.skew import LookupTable
from quadrille.sources.tables import create_report_table

BatchId = int | str | None


class MergeStrategy(NamedTuple):
    """Merge logic for a keyed table. ``reduce`` must handle each ``keys`` group independently."""

    keys: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]


class _TablePart(NamedTuple):
    """The directory written by commit ``number``, covering commits ``first`` through ``number``."""

    number: int
    first: int
    batch: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> _TablePart:
        number, first_commit, batch_id, attempt_id = name.split(".")
        return cls(int(number), int(first_commit), batch_id, attempt_id)

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.first}.{self.batch}.{self.attempt}"


class StoredTable:
    """A table stored at ``path``. Writes are upserts with a ``merge_strategy``, appends without.

    The strategy must reduce any set of rows to one per key, regardless of how they were previously
    grouped. Upserts are merge-on-read: each writes only its own rows, and readers merge the affected
    keys. Once there are ``max_parts`` active parts, a write also compacts the most recent ones. A
    large old part is rewritten only when the parts after it add up to about the same size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_strategy: MergeStrategy | None = None,
        max_parts: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.combine = merge_strategy
        self.max_parts = max_parts
        self._known: list[_TablePart] = []

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        parts = self._current(self._parts())
        if not self.combine or len(parts) < 2:
            return self._scan(parts)
        base_size, *delta_sizes = self._sizes(parts)
        if base_size > 2 * sum(delta_sizes):
            # Hashes are compact and null-safe as join keys. A collision only merges an extra key.
            key_hash = xxhash64(*self.combine.keys).alias("_key_hash")
            base_df = self._scan(parts[:1]).select("*", key_hash)
            delta_df = self._scan(parts[1:])
            if (updated_keys := LookupTable.of(delta_df.select(key_hash))).is_small:
                stale_df, unchanged_df = (
                    updated_keys.attach_to(base_df, ["_key_hash"], how).drop(
                        "_key_hash"
                    )
                    for how in ("left_semi", "left_anti")
                )
                return unchanged_df.unionByName(
                    self.combine.reduce(stale_df.unionByName(delta_df))
                )
        return self.combine.reduce(self._scan(parts))

    def last_written(self) -> DataFrame:
        """Return the rows of the latest commit, including any parts compacted into it."""
        return self._scan(self._parts()[-1:])

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return batch_id is not None and any(
            part.batch == str(batch_id) for part in self._parts()
        )

    def note(self) -> Any:
        """Return the JSON metadata stored with the latest commit, if any."""
        parts = self._parts()
        path = f"{self._folder(parts[-1])}/_note.json" if parts else None
        if path is None or not filesystem.exists(self.spark, path):
            return None
        return filesystem.read_json(self.spark, path)

    def add(self, rows: DataFrame, batch_id: BatchId = None, note: Any = None) -> None:
        """Append or upsert rows, unless ``batch_id`` is already committed."""
        if self.holds(batch_id):
            return
        to_compact = self._due_for_folding()
        if self.combine:
            rows = self.combine.reduce(
                rows.unionByName(self._scan(to_compact)) if to_compact else rows
            )
        elif to_compact:
            # Compact in a separate commit so the latest part contains only the appended rows.
            self._commit(self._scan(to_compact), to_compact[0].first, None, self.note())
            to_compact = []
        self._commit(rows, to_compact[0].first if to_compact else None, batch_id, note)

    def replace(
        self, rows: DataFrame, batch_id: BatchId = None, note: Any = None
    ) -> None:
        """Atomically overwrite the table, unless ``batch_id`` is already committed."""
        if not self.holds(batch_id):
            self._commit(rows, 0, batch_id, note)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to remove."""
        parts = self._parts()
        return list(map(self._folder, sorted(set(parts) - set(self._current(parts)))))

    def _commit(
        self, rows: DataFrame, first_commit: int | None, batch_id: BatchId, note: Any
    ) -> None:
        label = "" if batch_id is None else str(batch_id)
        if batch_id is not None and not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"a batch id is made of letters, digits, '-' and '_', not {label!r}"
            )
        number = len(self._parts())
        part = _TablePart(
            number,
            number if first_commit is None else first_commit,
            label,
            uuid.uuid4().hex[:12],
        )
        self._conform(rows).write.parquet(self._folder(part))
        if note is not None:
            filesystem.write_json(self.spark, f"{self._folder(part)}/_note.json", note)
        filesystem.write_text(self.spark, f"{self.path}/_commits/{part.name}", "")
        self._known = [*self._known[:number], part]

    def _due_for_folding(self) -> list[_TablePart]:
        parts = self._current(self._parts())
        if len(parts) < self.max_parts:
            return []
        sizes = self._sizes(parts)
        eligible_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        return parts[min(eligible_indices, default=len(parts)) :]

    def _sizes(self, parts: list[_TablePart]) -> list[int]:
        return [filesystem.size(self.spark, self._folder(part)) for part in parts]

    def _parts(self) -> list[_TablePart]:
        # Commit markers are append-only, so the cached list is valid while the count is unchanged.
        commits_dir = f"{self.path}/_commits"
        if filesystem.count_entries(self.spark, commits_dir) != len(self._known):
            self._known = list(
                map(_TablePart.named, filesystem.list_names(self.spark, commits_dir))
            )
        return self._known

    @staticmethod
    def _current(parts: list[_TablePart]) -> list[_TablePart]:
        active_parts, end = [], len(parts)
        while end:
            active_parts.append(parts[end - 1])
            end = active_parts[-1].first
        return active_parts[::-1]

    def _folder(self, part: _TablePart) -> str:
        return f"{self.path}/{part.name}"

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _scan(self, parts: list[_TablePart]) -> DataFrame:
        if not parts:
            return create_report_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))


def merge_by_latest(keys: Sequence[str], version_col: str) -> MergeStrategy:
    """Return a merge strategy that keeps the row with the highest ``version_col`` for each key."""

    def keep_latest(rows: DataFrame) -> DataFrame:
        values = struct(*[name for name in rows.columns if name not in keys])
        latest_df = rows.groupBy(*keys).agg(max_by(values, version_col).alias("row"))
        return latest_df.select(*keys, "row.*")

    return MergeStrategy(keys, keep_latest)


def merge_by_sum(keys: Sequence[str]) -> MergeStrategy:
    """Return a merge strategy that sums every non-key column for each key."""

    def sum_by_key(rows: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(*totals)

    return MergeStrategy(keys, sum_by_key)
