"""Exact document frequencies of word shingles, for a corpus of any size.

Texts are grouped into blocks of a few megabytes. Each block pre-aggregates its shingle counts and
emits one packed row per shard of the hash space, so even a shingle that occurs in every text is
shuffled only once per block. Each shard sums the counts and returns the totals per block, but only
for shingles that occur in multiple texts. Most shingles are unique, so the output is small.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstar.llm.arrays import RaggedArray, lengths_to_offsets
from tillstar.llm.words import hash_words, build_shingles
from tillstar.llm.workers import Batches, group_batches_by_key
from tillstar.operators.relational import aggregate_scalar

_TEXT_BYTES_PER_SHARD = 8 << 20


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Add a unique ``text_no``, ``block`` and ``n_bytes``. Materialize the result before using it."""

    def add_block_columns(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            batch = batch.append_column(
                "block", pa.repeat(batch["text_no"][0], len(batch))
            )
            yield batch.append_column(
                "n_bytes", pc.binary_length(batch["text"]).cast(pa.int64())
            )

    numbered = texts.selectExpr("*", "monotonically_increasing_id() AS text_no")
    return numbered.mapInArrow(
        add_block_columns, f"{numbered.schema.toDDL()}, block BIGINT, n_bytes BIGINT"
    )


def term_frequencies(
    texts: pa.Array, shingle_size: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and their counts in that text."""
    word_hashes = hash_words(texts, with_symbols=True)
    per_text_counts = [
        np.unique(row, return_counts=True)
        for row in build_shingles(word_hashes, shingle_size)
    ]
    distinct_shingles, counts = zip(*per_text_counts, strict=True)
    return RaggedArray.of_rows(distinct_shingles), np.concatenate(counts)


def _count_shard_shingles(partial_counts: pa.Table) -> pa.Table:
    """Sum one shard's partial counts and return each block's shared shingles with corpus totals."""
    shingles = RaggedArray.of_lists(partial_counts["shingles"])
    _, shingle_ids = np.unique(shingles.values, return_inverse=True)
    totals = np.bincount(
        shingle_ids, RaggedArray.of_lists(partial_counts["counts"]).values
    )[shingle_ids]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, shingles.bounds)
    columns = {
        "block": partial_counts["block"],
        "shingles": RaggedArray(shingles.values[shared_indices], offsets).to_lists(),
        "counts": RaggedArray(
            totals[shared_indices].astype(np.int64), offsets
        ).to_lists(),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def find_shared_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return the ``shingles`` found in multiple texts and their ``counts``, per ``block`` and shard."""
    total_bytes = aggregate_scalar(texts, "coalesce(sum(n_bytes), 0)")
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(ceil(total_bytes / _TEXT_BYTES_PER_SHARD), 4 * parallelism)

    def count_block_shingles(batches: Batches) -> Batches:
        for block in group_batches_by_key(batches, "block"):
            distinct_shingles, _ = term_frequencies(block["text"], shingle_size)
            hashes, counts = np.unique(distinct_shingles.values, return_counts=True)
            # Shards range-partition the hash space, so the sorted hashes are already grouped by shard.
            shard_ids, sizes = np.unique(
                (hashes >> 32) * num_shards >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "block": pa.repeat(block["block"][0], len(shard_ids)),
                    "shingles": RaggedArray(
                        hashes, lengths_to_offsets(sizes)
                    ).to_lists(),
                    "counts": RaggedArray(
                        counts.astype(np.int32), lengths_to_offsets(sizes)
                    ).to_lists(),
                }
            )

    partial_counts = texts.select("block", "text").mapInArrow(
        count_block_shingles,
        "shard BIGINT, block BIGINT, shingles ARRAY<BIGINT>, counts ARRAY<INT>",
    )
    return partial_counts.groupBy("shard").applyInArrow(
        _count_shard_shingles,
        "block BIGINT, shingles ARRAY<BIGINT>, counts ARRAY<BIGINT>",
    )
