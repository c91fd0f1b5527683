"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every passage of every document is run as a query. Each
retrieved candidate is verified by the n-gram overlap of its question and answer with the text
around the passage. Documents are processed in their input partitions and are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillstar.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tillstar.llm.bm25 import Bm25Index, CollectionStats
from tillstar.llm.expressions import (
    TEXT_OR_EMPTY,
    let,
    regex_find_all,
    named_struct,
    unique_column_name,
    with_struct_fields,
)
from tillstar.llm.tables import materialize
from tillstar.llm.words import hash_words, hash_ngrams
from tillstar.llm.workers import prepare_workers
from tillstar.operators.relational import aggregate
from tillstar.sources.scratch import durable, new_scratch_path

# Items are indexed in evenly sized parts of at most this many words. Passages are twice as long and
# overlap by half, so a copied part is always fully contained in one passage.
PART_WORDS = 64

_METRIC_FIELDS = dict.fromkeys(
    ["score", "question_overlap", "answer_overlap"], pa.float64()
)
_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64()} | _METRIC_FIELDS))


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A passage must match at least ``min_score`` of the BM25 weight of one part of the item. An item
    word counts as matched if it is in an n-gram of ``run_words`` words that also occurs around the
    passage. At least ``min_words`` words must match, and they must cover at least ``min_overlap``
    of the question or of the answer.

    Each index shard holds about ``shard_words`` item words, at roughly 100 bytes per word. Larger
    benchmarks are searched in multiple passes, with the same result.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 4
    shard_words: int = 2_000_000

    def __post_init__(self):
        if self.min_score <= 0 or self.min_words < 1:
            raise ValueError("min_score and min_words must be positive")


def _count_matched_words(
    item_words: np.ndarray, context_words: np.ndarray, ngram_size: int
) -> int:
    """Count the item words covered by an n-gram that also occurs in the context."""
    n = min(ngram_size, len(item_words))
    if not n:
        return 0
    context_ngrams = set(hash_ngrams(context_words, n).tolist())
    match_mask = [
        ngram in context_ngrams for ngram in hash_ngrams(item_words, n).tolist()
    ]
    return np.count_nonzero(np.convolve(match_mask, np.ones(n)))


class _IndexShard:
    """A subset of the benchmark items and their BM25 index."""

    def __init__(
        self, items: pa.Table, stats: CollectionStats, config: ContaminationConfig
    ):
        self._test = config
        self._ids = items["item_id"].to_pylist()
        self._words = RaggedArray.of_lists(items["words"])
        self._question_sizes = items["question_size"].to_numpy()
        part_sizes = RaggedArray.of_lists(items["part_sizes"])
        self._item_of_part = part_sizes.owners
        parts = RaggedArray(self._words.values, lengths_to_offsets(part_sizes.values))
        self._index = Bm25Index(parts, stats, config.min_score)

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        n_passages = np.maximum((words.lengths - 1) // PART_WORDS, 1)
        doc_indices = np.repeat(np.arange(len(words)), n_passages)
        offsets = concat_ranges(0, n_passages) * PART_WORDS
        sizes = np.minimum(words.lengths[doc_indices] - offsets, 2 * PART_WORDS)
        term_ids = self._index.term_numbers(words.values)
        passages = RaggedArray(
            term_ids[concat_ranges(words.bounds[doc_indices] + offsets, sizes)],
            lengths_to_offsets(sizes),
        )

        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(words))]
        for passage_idx, part_idx, score in self._index.search(passages):
            doc_idx, item_idx = doc_indices[passage_idx], self._item_of_part[part_idx]
            if overlaps := self._verified(
                item_idx, words[doc_idx], offsets[passage_idx]
            ):
                best_matches[doc_idx][item_idx] = max(
                    best_matches[doc_idx].get(item_idx, ()), (score, *overlaps)
                )
        leaks = [
            [(self._ids[item_idx], *metrics) for item_idx, metrics in matches.items()]
            for matches in best_matches
        ]
        return pa.array(leaks, _LEAKS_TYPE)

    def _verified(
        self, item_idx: int, doc_words: np.ndarray, offset: int
    ) -> tuple[float, ...] | None:
        """Return the question and answer overlap around a passage, or None if it is not a leak."""
        item_words = self._words[item_idx]
        context_words = doc_words[
            max(offset - len(item_words), 0) : offset + 2 * PART_WORDS + len(item_words)
        ]
        fields = (
            item_words[: self._question_sizes[item_idx]],
            item_words[self._question_sizes[item_idx] :],
        )
        match_counts = [
            _count_matched_words(field, context_words, self._test.run_words)
            for field in fields
        ]
        overlaps = tuple(
            count / max(len(field), 1) for count, field in zip(match_counts, fields)
        )
        is_leak = (
            sum(match_counts) >= self._test.min_words
            and max(overlaps) >= self._test.min_overlap
        )
        return overlaps if is_leak else None


def _word_hashes(column: str) -> Column:
    @F.arrow_udf("ARRAY<BIGINT>")
    def word_hashes(texts: pa.Array) -> pa.Array:
        return hash_words(texts).to_lists()

    return word_hashes(F.make_valid_utf8(F.coalesce(column, F.lit("")))).alias(column)


def _hash_items(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Return ``item_id``, hashed ``words``, ``question_size``, ``cuts`` and ``part_sizes``."""
    items = items.selectExpr(
        "BIGINT(item_id) AS item_id", "question", "answer"
    ).distinct()
    n_parts = f"INT(ceil(size(words) / {PART_WORDS}))"
    part_offsets = (
        f"transform(sequence(0L, {n_parts}), n -> INT(n * size(words) DIV {n_parts}))"
    )
    part_sizes = "transform(slice(cuts, 2, size(cuts)), (cut, n) -> cut - cuts[n])"
    return (
        items.select("item_id", _word_hashes("question"), _word_hashes("answer"))
        .selectExpr(
            "item_id", "question || answer AS words", "size(question) AS question_size"
        )
        .where(f"size(words) >= {config.min_words}")
        .selectExpr("*", f"{part_offsets} AS cuts")
        .selectExpr("*", f"{part_sizes} AS part_sizes")
    )


def _build_index_shards(items: DataFrame, config: ContaminationConfig):
    """Yield index shards of bounded size that all score with benchmark-wide term statistics."""
    items = durable(_hash_items(items, config))
    n_parts, n_words = items.selectExpr(
        "sum(size(part_sizes))", "sum(size(words))"
    ).first()
    if not n_parts:
        return
    n_shards = ceil(n_words / config.shard_words)
    items = items.selectExpr(
        "*", f"pmod(xxhash64(item_id, words), {n_shards}) AS shard"
    )
    part_terms = (
        "transform(part_sizes, (m, n) -> array_distinct(slice(words, cuts[n] + 1, m)))"
    )
    postings = items.selectExpr("shard", f"explode(flatten({part_terms})) AS term")
    vocabulary = durable(
        aggregate(
            postings, ["term"], "count(*) AS frequency", "collect_set(shard) AS shards"
        )
    )
    for shard_id in range(n_shards):
        shard_items = items.where(f"shard = {shard_id}").toArrow()
        if len(shard_items):
            shard_terms = (
                vocabulary.where(F.array_contains("shards", shard_id))
                .drop("shards")
                .toArrow()
            )
            terms, frequencies = (
                column.to_numpy() for column in shard_terms.sort_by("term").columns
            )
            stats = CollectionStats(terms, frequencies, n_parts, n_words / n_parts)
            yield _IndexShard(shard_items, stats, config)


def _search_shard(docs: DataFrame, shard: _IndexShard) -> Column:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks(texts: pa.Array) -> pa.Array:
        return broadcast_shard.value.leaks_in(texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    return find_leaks.asNondeterministic()(F.expr(TEXT_OR_EMPTY))


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add an array of the benchmark ``items`` (item_id, question, answer) found in each document.

    Each entry has ``item_id`` and the best passage's ``score``, ``question_overlap`` and
    ``answer_overlap``; entries are sorted by id. Matching ignores case and punctuation. A null
    text, question or answer is treated as empty and has no overlap, and items shorter than
    ``config.min_words`` words are never flagged. Long texts and items are not truncated. Tied items
    are all listed, duplicate items are listed once, and ``item_id`` may be null. Duplicate
    documents are preserved, empty ``docs`` gives empty output, and empty ``items`` gives empty
    arrays. Other columns pass through, including nulls, but an existing column named by
    ``output_col`` is overwritten.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.withColumn(output_col, F.array().cast(from_arrow_type(_LEAKS_TYPE)))
    for shard_idx, shard in enumerate(_build_index_shards(items, config)):
        if shard_idx:
            # Materialise the previous pass so each worker holds only one index in memory at a time.
            docs = materialize(docs, new_scratch_path(docs.sparkSession, "searched"))
        docs = docs.withColumn(
            output_col, F.sort_array(F.concat(output_col, _search_shard(docs, shard)))
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``flag_contamination``, leaving the columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        flag_contamination(docs, items, config, leaks_col)
        .where(f"size({leaks_col}) = 0")
        .drop(leaks_col)
    )


def to_completion_items(items: DataFrame) -> DataFrame:
    """Split ``text`` into a ``question`` and an ``answer`` made of its last quarter of words."""
    words = regex_find_all("coalesce(text, '')", r"\S+")
    bindings = {"words": words, "cut": "INT(ceil(size(words) * 0.75))"}
    output_fields = {
        "question": "array_join(slice(words, 1, cut), ' ')",
        "answer": "array_join(slice(words, cut + 1, size(words)), ' ')",
    }
    return with_struct_fields(items, let(bindings, named_struct(output_fields)))
