"""Helpers for running this package in Python workers on size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.expressions import TEXT_OR_EMPTY
from tillstar.sources.files import add_file
from tillstar.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "tillstar-workers.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap Arrow batches at 4 MB unless already configured.

    Processing a batch uses about 20 times its size in memory. Batch size does not affect results.
    """
    if spark.conf.get(_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF, "4m")
    is_shipped = any(
        path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    )
    # If the package is not a directory, it was submitted as an archive the executors already have.
    if is_shipped or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    staging_dir = new_scratch_path(spark, "code")
    add_file(spark, staging_dir, _ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir}/{_ARCHIVE_NAME}")


def prepare_worker_input(docs_df: DataFrame) -> DataFrame:
    """Prepare the session's workers and select ``doc_id`` and a non-null ``text`` column."""
    prepare_workers(docs_df.sparkSession)
    return docs_df.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_OR_EMPTY} AS text"
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with the same integer ``key``."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, end in pairwise([0, *boundaries, len(keys)]):
                yield keys[start], batch[start:end]

    for _, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])
