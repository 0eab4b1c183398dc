"""Updatable Parquet tables backed by immutable files.

Every update writes a new part directory, which is committed by Spark's ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.filesystem import Folder

_PART_NAME = re.compile("([0-9]+)-([0-9]+)-[0-9a-f]+")
# Paths of the parts written by this run. Only these are eligible for deletion.
_WRITTEN_IN_THIS_RUN: set[str] = set()


class _Part(NamedTuple):
    """A directory containing the batches with IDs ``first`` through ``last``."""

    first: int
    last: int
    name: str


def _next_batch_id(parts: list[_Part]) -> int:
    return parts[-1].last + 1 if parts else 0


def _list_parts(table_dir: Folder) -> list[_Part]:
    matches = filter(None, map(_PART_NAME.fullmatch, table_dir.entry_names()))
    parts = [_Part(int(match[1]), int(match[2]), match[0]) for match in matches]
    return sorted(parts, key=lambda part: (part.first, -part.last, part.name))


def _list_current_parts(table_dir: Folder) -> list[_Part]:
    """Return the fewest committed parts that cover every batch exactly once, oldest first."""
    current: list[_Part] = []
    for part in _list_parts(table_dir):
        if (
            part.first >= _next_batch_id(current)
            and table_dir.child(f"{part.name}/_SUCCESS").exists()
        ):
            current.append(part)
    return current


def _write_part(table_dir: Folder, df: DataFrame, first: int, last: int) -> _Part:
    part = _Part(first, last, f"{first:010d}-{last:010d}-{uuid.uuid4().hex}")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(f"{table_dir.path}/{part.name}")
    _WRITTEN_IN_THIS_RUN.add(f"{table_dir.path}/{part.name}")
    return part


def list_superseded_parts(table_dir: Folder) -> list[str]:
    """Return the names of parts that readers skip because other parts cover their batches."""
    current = _list_current_parts(table_dir)
    inactive_parts = (part for part in _list_parts(table_dir) if part not in current)
    return [part.name for part in inactive_parts if part.last < _next_batch_id(current)]


class KeyedTable:
    """A merge-on-read table with one row per key, created on the first write.

    ``reducer`` must reduce rows of ``schema`` to one row per key, regardless of order. A merge
    writes only its own batch, so its cost does not grow with the table. Compaction is tiered: every
    ``fan_in`` batches form one part, every ``fan_in`` of those form a larger one, and so on.
    Each part is sorted by ``sorted_by`` so that reads filtered by key can skip most of its files.
    ``schema`` may be None when opening an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        reducer: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        sorted_by: Sequence[str] = (),
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._reduce = reducer
        self._fan_in = fan_in
        self._sorted_by = list(sorted_by)

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first write."""
        return self._read(_list_current_parts(self._folder))

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` as the next batch and return the stored batch."""
        return self.apply_batch(
            self._reduce(df), _next_batch_id(_list_current_parts(self._folder))
        )

    def apply_batch(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write ``changes`` (one row per key) as batch ``batch_id`` and return the stored batch.

        Replays are idempotent, even with an additive reducer: if a stream replays a batch after a
        restart, only one attempt is read.
        """
        parts = _list_current_parts(self._folder)
        if parts and parts[-1].last > batch_id:
            raise ValueError(f"{self._folder.path} is ahead of the stream's checkpoint")
        to_compact = [
            part
            for part in parts
            if self._combine_from(batch_id) <= part.first < batch_id
        ]
        if len(to_compact) > 1:
            self.expire()
            self._write(
                self._read(to_compact), to_compact[0].first, to_compact[-1].last
            )
        return self._read([self._write(changes, batch_id, batch_id)])

    def expire(self) -> None:
        """Delete superseded parts written by this run. Call only when no reader is using them.

        Parts from earlier runs are retained; :func:`list_superseded_parts` lists them.
        """
        for name in list_superseded_parts(self._folder):
            if f"{self._folder.path}/{name}" in _WRITTEN_IN_THIS_RUN:
                self._folder.remove_child(name)
                _WRITTEN_IN_THIS_RUN.remove(f"{self._folder.path}/{name}")

    def _combine_from(self, batch_id: int) -> int:
        """Return the first batch ID to compact when ``batch_id`` arrives."""
        span = 1
        while batch_id and batch_id % (span * self._fan_in) == 0:
            span *= self._fan_in
        return batch_id - span

    def _read(self, parts: list[_Part]) -> DataFrame:
        paths = [f"{self._folder.path}/{part.name}" for part in parts]
        df = self._spark.read.load(paths, "parquet", self._schema)
        return self._reduce(df) if len(parts) > 1 else df

    def _write(self, df: DataFrame, first: int, last: int) -> _Part:
        output_df = df.orderBy(*self._sorted_by) if self._sorted_by else df
        return _write_part(self._folder, output_df, first, last)


class DailyTable:
    """A table partitioned by ``pday``. Rewriting a day replaces only that partition."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write_day(self, df: DataFrame, pday: str) -> None:
        """Create or replace the ``pday`` partition with ``df``."""
        day_dir = self._folder.child(f"pday={pday}")
        _write_part(
            day_dir, df, first=0, last=_next_batch_id(_list_current_parts(day_dir))
        )

    def read_day(self, pday: str) -> DataFrame | None:
        """Return the latest version of the ``pday`` partition, or None if it was never written."""
        day_dir = self._folder.child(f"pday={pday}")
        parts = _list_current_parts(day_dir)
        return (
            self._spark.read.parquet(f"{day_dir.path}/{parts[0].name}")
            if parts
            else None
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        day_dirs = map(self._folder.child, self._folder.entry_names())
        paths = [
            f"{day.path}/{part.name}"
            for day in day_dirs
            for part in _list_current_parts(day)
        ]
        return self._spark.read.parquet(*paths)
