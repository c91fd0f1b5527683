"""A single-writer lock based on marker files.

Each writer creates its own marker file and then lists the directory. If two writers overlap, the
later one always sees the earlier one's marker. No atomic operation is required, so the lock also
works on object stores.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tillstar.sources import files

_ABANDONED_SUFFIX = ".abandoned"
_TIE_BREAK_SECONDS = 1.0


class WarehouseBusy(RuntimeError):
    """Another job holds the writer lock, or was killed without releasing it."""


class WriterLock:
    def __init__(self, spark: SparkSession, lock_dir: str):
        self.spark = spark
        self.folder = lock_dir
        self._holder: int | None = None

    @property
    def is_held(self) -> bool:
        """Whether the calling thread holds the lock."""
        return self._holder == threading.get_ident()

    @contextmanager
    def hold(self) -> Iterator[None]:
        """Hold the lock for the duration of the ``with`` block, or raise ``WarehouseBusy``."""
        marker_name = f"{time.time_ns()}-{self.spark.sparkContext.applicationId}-{uuid4().hex[:8]}"
        files.add_file(self.spark, self.folder, marker_name, b"")
        try:
            self._wait_until_alone(marker_name)
            self._holder = threading.get_ident()
            try:
                yield
            finally:
                self._holder = None
        finally:
            file_system, marker_path = files.resolve_hadoop_path(
                self.spark, f"{self.folder}/{marker_name}"
            )
            file_system.delete(marker_path, False)

    def take_over(self) -> None:
        """Mark all current writers as abandoned. Only call this after their applications end."""
        for marker_name in self._writers():
            files.add_file(
                self.spark, self.folder, marker_name + _ABANDONED_SUFFIX, b""
            )

    def _writers(self) -> list[str]:
        names = [
            name
            for name in files.list_directory(self.spark, self.folder)
            if name[0].isdigit()
        ]
        return [
            n
            for n in names
            if not n.endswith(_ABANDONED_SUFFIX) and n + _ABANDONED_SUFFIX not in names
        ]

    def _wait_until_alone(self, marker_name: str) -> None:
        """Resolve lock contention: the later writer fails fast, the earlier one waits briefly."""
        deadline = time.monotonic() + _TIE_BREAK_SECONDS
        while other_markers := [
            name for name in self._writers() if name != marker_name
        ]:
            if other_markers[0] < marker_name or time.monotonic() > deadline:
                raise WarehouseBusy(
                    f"{self.folder}/{other_markers[0]} marks another writer. "
                    "If its application has ended, take over and run again."
                )
            time.sleep(0.05)
