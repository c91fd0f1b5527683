"""Versioned Parquet tables that never overwrite or delete a file.

Each write goes to a new numbered directory, which is committed once Spark writes its ``_SUCCESS``
marker. A failed write therefore leaves the previous version readable, and a successful one does
not affect running queries. Expiring old versions is left to the storage's retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources import files
from tillstar.sources.tables import create_empty_df

_VERSION_NAME = re.compile(r"([0-9]{10})-[0-9a-f]{32}")


class _VersionedFolders:
    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.folder = path
        self.ddl = ddl

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield each committed version number and its path, newest first, one path per version."""
        previous_version = None
        for name in reversed(files.list_directory(self.spark, self.folder)):
            match = _VERSION_NAME.fullmatch(name)
            if not match or int(match[1]) == previous_version:
                continue
            if files.exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                previous_version = int(match[1])
                yield previous_version, f"{self.folder}/{name}"

    def _newest(self) -> tuple[int, str | None]:
        return next(self._newest_first(), (0, None))

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def _write(self, version: int, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.folder}/{version:010d}-{uuid4().hex}")


class VersionedTable(_VersionedFolders):
    """A table in which each version is a full snapshot."""

    def location(self) -> str | None:
        """Return the path of the latest version, or None if there is none."""
        return self._newest()[1]

    def read(self) -> DataFrame:
        location = self.location()
        return self._read(location) if location else self._read()

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new version. It may safely be derived from the current version."""
        self._write(self._newest()[0] + 1, df)


class AccumulatingTable(_VersionedFolders):
    """A table of aggregates that is updated incrementally by numbered batches.

    ``combine`` merges partial aggregates into one row per key. A batch normally writes only its
    own delta, so its cost does not grow with the table. Every ``compact_every``-th batch writes a
    compacted snapshot, so a read never merges more than that many versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int,
    ):
        super().__init__(spark, path, ddl)
        self._combine = combine
        self._compact_every = compact_every

    def _contributions(self, before: int | None = None) -> DataFrame:
        paths = []
        for version, path in self._newest_first():
            if before is None or version < before:
                paths.append(path)
                if version % self._compact_every == 0:
                    break
        return self._read(*paths)

    def read(self) -> DataFrame:
        return self._combine(self._contributions())

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Add one batch's partial aggregates. Retrying the same batch is idempotent."""
        if batch_id < self._newest()[0]:
            raise ValueError(
                f"{self.folder} was filled by a stream with another checkpoint"
            )
        if batch_id % self._compact_every == 0:
            df = df.unionByName(self._contributions(before=batch_id))
        self._write(batch_id, self._combine(df))
