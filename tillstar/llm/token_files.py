"""Storage of a corpus as one stream of token ids, in patched frame-of-reference (PFOR) blocks.

``<path>/segments`` holds the stream in order, one file per ``part``. Each row is a segment of whole
documents: their ids and lengths, and their tokens packed by ``patched_blocks``.
``<path>/parts`` holds each part's start offset in the stream, and is written last.

Segments are stored as uncompressed Parquet rows, so Spark's commit protocol applies on any file
system, and a failed or retried task cannot leave a partial or duplicate file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.llm.arrays import RaggedArray, lengths_to_offsets
from tillstar.llm.patched_blocks import pack, unpack
from tillstar.llm.tables import WIDE_ROW_OPTIONS
from tillstar.llm.text_encoder import TextEncoder
from tillstar.llm.workers import Batches, prepare_workers, prepare_worker_input
from tillstar.operators.relational import aggregate, broadcast_if_small

_SEGMENTS_SCHEMA = (
    "part INT, start_in_part BIGINT, n_tokens BIGINT,"
    " doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, blocks BINARY"
)
_PARTS_SCHEMA = "part INT, size BIGINT, part_start BIGINT"


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eod_id: int,
    percentile: float = 90,
) -> None:
    """Encode each text, append the end-of-document id, and write the stream to a new directory.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by text hash. A null
    or empty text produces only ``eod_id``, and long texts are not truncated. Duplicate rows are
    preserved, empty input gives an empty stream, and other columns are ignored.

    Texts are sorted before encoding because they are smaller than their token ids. The sort is the
    only shuffle of the corpus.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_segments(batches: Batches) -> Batches:
        offset = 0
        for batch in filter(len, batches):
            encoded = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], eod_id)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start_in_part": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [encoded.lengths + 1],
                    "blocks": [pack(ids, percentile)],
                }
            )
            offset += len(ids)

    texts = prepare_worker_input(docs).selectExpr("*", "xxhash64(text) AS text_hash")
    sorted_texts = texts.orderBy(texts["doc_id"].asc_nulls_last(), "text_hash")
    writer = sorted_texts.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write
    writer.options(compression="none", **WIDE_ROW_OPTIONS).parquet(f"{path}/segments")

    # The unpartitioned window is safe because its input has only one row per file.
    part_sizes = aggregate(
        _read_segments(spark, path), ["part"], "sum(n_tokens) AS size"
    )
    part_offsets = part_sizes.selectExpr(
        "*", "sum(size) OVER (ORDER BY part) - size AS part_start"
    )
    part_offsets.write.parquet(f"{path}/parts")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_segments_with_offsets(
    spark: SparkSession, path: str, in_parts: str = "true"
) -> DataFrame:
    """Read the segments of the consecutive parts matching ``in_parts``, with their global ``start``."""
    prepare_workers(spark)
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").filter(in_parts)
    num_parts, min_part, max_part = parts.selectExpr(
        "count(*)", "min(part)", "max(part)"
    ).first()
    return (
        _read_segments(spark, path)
        .filter(f"part BETWEEN {literal(min_part)} AND {literal(max_part)}")
        .join(broadcast_if_small(parts, num_parts), "part")
        .selectExpr("*", "part_start + start_in_part AS start")
    )


def read_documents(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream and ``token_ids``.

    The ids include the end-of-document id. They are returned as an array or, with ``as_bytes``, as
    packed little-endian 32-bit integers, which are much cheaper to transfer.
    """

    def decode_documents(batches: Batches) -> Batches:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*batch.columns, strict=True):
                ids = RaggedArray(
                    unpack(blocks.as_py()).view(np.int32),
                    lengths_to_offsets(lengths.values),
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + ids.bounds[:-1],
                        "token_ids": (
                            ids.to_uint32_bytes() if as_bytes else ids.to_lists()
                        ),
                    }
                )

    segments = _read_segments_with_offsets(spark, path).select(
        "start", "doc_ids", "lengths", "blocks"
    )
    ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    return segments.mapInArrow(
        decode_documents, f"doc_id BIGINT, start BIGINT, token_ids {ids_type}"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as chunks of ``token_ids`` with their ``start`` offsets.

    Only parts that overlap the range are read, and only overlapping blocks are decoded.
    """

    def decode_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for offset, blocks in zip(*batch.to_pydict().values(), strict=True):
                ids = unpack(blocks, max(start - offset, 0), stop - offset).view(
                    np.int32
                )
                yield pa.record_batch(
                    {"start": [max(start, offset)], "token_ids": [ids]}
                )

    def overlaps(start_col: str, size_col: str) -> str:
        return f"greatest({start_col}, {start:d}) < least({start_col} + {size_col}, {stop:d})"

    segments = _read_segments_with_offsets(
        spark, path, in_parts=overlaps("part_start", "size")
    )
    segments = segments.filter(overlaps("start", "n_tokens")).select("start", "blocks")
    return segments.mapInArrow(decode_chunks, "start BIGINT, token_ids ARRAY<INT>")
