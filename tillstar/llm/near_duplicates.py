"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts.
2. Weight shingles by their exact document frequencies across all distinct texts.
3. Split each text's weighted MinHash signature into LSH bands, each of which hashes to a bucket.
4. Link texts in the same bucket if their exact weighted Jaccard similarity meets the threshold.
5. Take the connected components of the links as the clusters.

Buckets are neither capped nor expanded into all pairs. Members are first compared with a single
pivot, which resolves a group of duplicates in linear time. Their distances from the pivot then
identify the members that could still link to another cluster. Those are compared in cells (groups
of bounded size), each of which emits only a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.arrays import RaggedArray, lookup_indices, concat_ranges
from tillstar.llm.expressions import TEXT_FINGERPRINT, TEXT_OR_EMPTY, unique_column_name
from tillstar.llm.shingle_counts import (
    assign_blocks,
    find_shared_shingles,
    term_frequencies,
)
from tillstar.llm.tables import TempWorkspace
from tillstar.llm.weighted_sampling import lsh_band_keys, weighted_minhash
from tillstar.llm.workers import Batches, prepare_workers, group_batches_by_key
from tillstar.operators.components import connected_components
from tillstar.operators.relational import (
    aggregate,
    aggregate_skew_safe,
    keep_first,
    with_columns,
)
from tillstar.sources.scratch import durable

# Prevents floating-point rounding in sums from changing the result of a threshold comparison.
_FLOAT_TOLERANCE = 1e-9

# Number of bins (rings) used to quantise distances from a pivot.
_RINGS = 64

# (probe label, target label, similarity)
_Comparison = tuple[int, int, float]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle's weight is its term frequency times its inverse document frequency (IDF), with IDF
    scaled from 1 down to ``idf_floor``. This down-weights boilerplate, while the floor stops small
    edits from dominating the weight of a heavily duplicated text. IDF only starts to fall at a
    document frequency of 3, so shingles shared by just one pair weigh as much as unique ones.

    Word comparison ignores case and punctuation, but a standalone symbol counts as a word.

    With the default bands, a pair exactly at the threshold shares a bucket with 99.995% probability.
    Each comparison task holds about ``cell_shingles`` shingles per side, regardless of bucket size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 25
    band_samples: int = 5
    cell_shingles: int = 250_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 1):
            raise ValueError("threshold must lie in (0, 1] and idf_floor in [0, 1]")

    @property
    def max_oddity(self) -> float:
        """Upper bound on the combined ``oddity`` of a near-duplicate pair.

        A text's ``oddity`` is the ratio of its unique shingle weight to its shared shingle weight.
        The similarity of two texts is at most ``1 / (1 + oddity_a + oddity_b)``.
        """
        return 1 / self.threshold - 1 + _FLOAT_TOLERANCE

    def idf(self, doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
        n_other_texts = np.maximum(doc_freqs - 1, 1)
        return 1 - (1 - self.idf_floor) * np.log(n_other_texts) / np.log(n_texts + 1)


_SKETCH_SCHEMA = pa.schema(
    {
        "text_no": pa.int64(),
        "total": pa.float64(),
        "oddity": pa.float64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float32()),
        "buckets": pa.list_(pa.int64()),
    }
)


def _build_sketches(
    texts: DataFrame, shared_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each text's LSH buckets and shared shingles, skipping texts too unique to match."""
    n_texts = texts.count()
    n_samples = config.bands * config.band_samples

    def sketch_block(block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        block_texts = block["text"].combine_chunks()
        shingles, term_freqs = term_frequencies(block_texts, config.shingle_words)
        shared_indices = lookup_indices(
            shingles.values, RaggedArray.of_lists(shingle_counts["shingles"]).values
        )
        doc_freqs = np.append(RaggedArray.of_lists(shingle_counts["counts"]).values, 1)
        weights = (term_freqs * config.idf(doc_freqs, n_texts)[shared_indices]).astype(
            np.float32
        )
        row_indices = shingles.owners
        totals = np.bincount(row_indices, weights, len(block))
        shared_totals = np.bincount(
            row_indices, weights * (shared_indices >= 0), len(block)
        )
        rows = []
        for row in np.flatnonzero(
            totals - shared_totals < config.max_oddity * shared_totals
        ):
            row_slice = slice(*shingles.bounds[row : row + 2])
            is_shared = shared_indices[row_slice] >= 0
            signature = weighted_minhash(shingles[row], weights[row_slice], n_samples)
            rows.append(
                {
                    "text_no": block["text_no"][row].as_py(),
                    "total": totals[row],
                    "oddity": totals[row] / shared_totals[row] - 1,
                    "size": is_shared.sum(),
                    "shingles": shingles[row][is_shared],
                    "weights": weights[row_slice][is_shared],
                    "buckets": lsh_band_keys(signature, config.bands),
                }
            )
        return pa.Table.from_pylist(rows, _SKETCH_SCHEMA)

    blocks = texts.select("block", "text_no", "text").groupBy("block")
    return blocks.cogroup(shared_shingles.groupBy("block")).applyInArrow(
        sketch_block, from_arrow_schema(_SKETCH_SCHEMA)
    )


class _ComparisonCell:
    """The probe and target texts assigned to one cell for comparison."""

    def __init__(self, rows: pa.RecordBatch):
        self.labels = rows["label"].to_numpy()
        self.oddities = rows["oddity"].to_numpy()
        self.is_probe = rows["is_probe"].to_numpy(zero_copy_only=False)
        self._totals = rows["total"].to_numpy()
        self._weights = RaggedArray.of_lists(rows["weights"])
        encoded = rows["shingles"].flatten().dictionary_encode()
        self._shingles = RaggedArray(encoded.indices.to_numpy(), self._weights.bounds)
        self._probe_weights = np.zeros(len(encoded.dictionary), np.float32)

    def jaccard(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the exact weighted Jaccard similarity between the probe row and each target row."""
        starts = self._shingles.bounds[targets]
        sizes = self._shingles.bounds[targets + 1] - starts
        indices = concat_ranges(starts, sizes)
        self._probe_weights[self._shingles[probe]] = self._weights[probe]
        target_weights = self._weights.values[indices]
        probe_weights = self._probe_weights
        min_weights = np.minimum(
            target_weights, probe_weights[self._shingles.values[indices]]
        )
        self._probe_weights[self._shingles[probe]] = 0
        intersection = np.add.reduceat(
            min_weights, np.cumsum(sizes) - sizes, dtype=float
        )
        return intersection / (
            self._totals[targets] + self._totals[probe] - intersection
        )

    def all_comparisons(self) -> Iterator[_Comparison]:
        targets = np.flatnonzero(~self.is_probe)
        for probe in np.flatnonzero(self.is_probe):
            scores = self.jaccard(probe, targets)
            yield from zip(repeat(self.labels[probe]), self.labels[targets], scores)

    def spanning_links(self, config: SimilarityConfig) -> Iterator[_Comparison]:
        """Yield links from each probe to targets in other clusters, merging clusters as they link."""
        labels = self.labels
        for probe in np.flatnonzero(self.is_probe):
            is_candidate = self.oddities + self.oddities[probe] < config.max_oddity
            targets = np.flatnonzero(
                ~self.is_probe & is_candidate & (labels != labels[probe])
            )
            scores = self.jaccard(probe, targets)
            is_link = scores > config.threshold - _FLOAT_TOLERANCE
            linked_labels, first_indices = np.unique(
                labels[targets[is_link]], return_index=True
            )
            yield from zip(
                repeat(labels[probe]), linked_labels, scores[is_link][first_indices]
            )
            labels = np.where(np.isin(labels, linked_labels), labels[probe], labels)


def _compare_cells(
    assignments: DataFrame,
    sketches: DataFrame,
    compare: Callable[[_ComparisonCell], Iterator[_Comparison]],
) -> DataFrame:
    """Apply ``compare`` to each cell in ``assignments`` (cell, text_no, label, is_probe)."""

    def compare_partition(batches: Batches) -> Batches:
        results = (
            row
            for cell in group_batches_by_key(batches, "cell")
            for row in compare(_ComparisonCell(cell))
        )
        while rows := list(islice(results, 10_000)):
            yield pa.record_batch(
                list(map(np.array, zip(*rows))), ["probe", "target", "jaccard"]
            )

    cells = assignments.join(sketches.drop("buckets", "size"), "text_no").repartition(
        "cell"
    )
    return cells.sortWithinPartitions("cell").mapInArrow(
        compare_partition, "probe BIGINT, target BIGINT, jaccard DOUBLE"
    )


def _get_bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each bucket's non-pivot members with its ``pivot``, the text with the lowest ``oddity``.

    Members that fail the ``max_oddity`` bound against the pivot are pruned, since they would also
    fail it against every other member.
    """
    members = sketches.selectExpr(
        "text_no", "oddity", "size", "explode(buckets) AS bucket"
    )
    buckets = aggregate_skew_safe(
        members,
        ["bucket"],
        "min(struct(oddity, text_no)) AS typical",
        "sum(size) AS bucket_size",
        "count(*) AS n_members",
    ).where("n_members > 1")
    return (
        members.join(buckets, "bucket")
        .where(
            f"text_no != typical.text_no AND oddity + typical.oddity < {config.max_oddity}"
        )
        .selectExpr(
            "bucket", "bucket_size", "text_no", "size", "typical.text_no AS pivot"
        )
    )


def _assign_pivot_cells(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each member to a cell with its pivot, deduplicating assignments across buckets."""
    # Round up to a power of two so that similarly sized buckets hash a member to the same cell.
    n_cells_expr = f"shiftleft(1L, INT(greatest(0, ceil(log2(bucket_size / {config.cell_shingles})))))"
    assignments = members.selectExpr(
        f"xxhash64(pivot, pmod(xxhash64(text_no), {n_cells_expr})) AS cell",
        "stack(2, pivot, true, text_no, false) AS (seated, is_probe)",
    )
    return assignments.distinct().selectExpr(
        "cell", "seated AS text_no", "seated AS label", "is_probe"
    )


def _unsettled(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep members at about the same distance from their pivot as a member of another cluster.

    Jaccard distance is a metric, so by the triangle inequality, texts whose pivot distances differ
    by more than ``1 - threshold`` cannot be linked. This avoids comparing two large clusters that
    collide in a bucket by chance.
    """
    max_ring_gap = int((1 - config.threshold + 3 * _FLOAT_TOLERANCE) * _RINGS) + 1
    ring_window = (
        Window.partitionBy("bucket")
        .orderBy("ring")
        .rangeBetween(-max_ring_gap, max_ring_gap)
    )
    rings = aggregate(
        members, ["bucket", "ring"], "min(label) AS low", "max(label) AS high"
    )
    is_mixed = F.min("low").over(ring_window) != F.max("high").over(ring_window)
    mixed_rings = rings.withColumn("is_mixed", is_mixed).where("is_mixed")
    return members.join(mixed_rings, ["bucket", "ring"], "left_semi")


def _assign_outlier_cells(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split each multi-cluster bucket into a grid of cells.

    Rows hold the probes (members outside the largest cluster) and columns hold the targets (all
    members).
    """
    cluster_sizes = aggregate(members, ["bucket", "label"], "sum(size) AS size")
    grids = aggregate_skew_safe(
        cluster_sizes,
        ["bucket"],
        "max(struct(size, label)).label AS main_label",
        f"ceil((sum(size) - max(size)) / {config.cell_shingles}) AS n_rows",
        f"ceil(sum(size) / {config.cell_shingles}) AS n_columns",
    ).where("n_rows > 0")

    def build_cells_expr(count: str, row: str, column: str, is_probe: str) -> str:
        cell_expr = (
            f"struct(xxhash64(bucket, {row}, {column}) AS cell, {is_probe} AS is_probe)"
        )
        return f"transform(sequence(0L, {count} - 1), other -> {cell_expr})"

    target_cells = build_cells_expr(
        "n_rows", "other", "pmod(xxhash64(text_no), n_columns)", "false"
    )
    probe_cells = build_cells_expr(
        "n_columns", "pmod(xxhash64(text_no), n_rows)", "other", "true"
    )
    return members.join(grids, "bucket").selectExpr(
        "text_no",
        "label",
        f"inline({target_cells} || IF(label = main_label, array(), {probe_cells}))",
    )


def _find_component_roots(
    sketches: DataFrame, config: SimilarityConfig, workspace: TempWorkspace
) -> DataFrame:
    """Return ``node`` and ``root`` for each text connected to a lower-numbered one by verified links."""
    members = workspace.keep(_get_bucket_members(sketches, config), "members")
    assignments = _assign_pivot_cells(members, config)
    pivot_scores = _compare_cells(
        assignments, sketches, _ComparisonCell.all_comparisons
    )
    pivot_scores = workspace.keep(
        pivot_scores.toDF("pivot", "text_no", "jaccard"), "with_pivots"
    )
    links = pivot_scores.where(F.col("jaccard") > config.threshold - _FLOAT_TOLERANCE)
    roots = connected_components(links.select("pivot", "text_no"))

    labeled = pivot_scores.join(
        roots, F.col("text_no") == F.col("node"), "left"
    ).selectExpr(
        "pivot",
        "text_no",
        "coalesce(root, text_no) AS label",
        f"INT(jaccard * {_RINGS}) AS ring",
    )
    members = workspace.keep(
        members.join(labeled, ["pivot", "text_no"]), "placed_members"
    )
    members = workspace.keep(_unsettled(members, config), "unsettled_members")
    assignments = _assign_outlier_cells(members, config)
    extra_links = _compare_cells(
        assignments, sketches, lambda cell: cell.spanning_links(config)
    )
    extra_links = workspace.keep(extra_links.select("probe", "target"), "more_links")
    return (
        roots
        if extra_links.isEmpty()
        else connected_components(roots.union(extra_links))
    )


def _cluster_distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``fingerprint``, ``class_id`` and ``leads`` (is cluster representative) per distinct text."""
    prepare_workers(docs.sparkSession)
    fingerprinted = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id",
        f"{TEXT_FINGERPRINT} AS fingerprint",
        f"{TEXT_OR_EMPTY} AS text",
    )
    with TempWorkspace(docs.sparkSession, "near-duplicates") as workspace:
        deduplicated = keep_first(fingerprinted, ["fingerprint"], "doc_id NULLS LAST")
        texts = workspace.keep(assign_blocks(deduplicated), "texts")
        shared_shingles = workspace.keep(
            find_shared_shingles(texts, config.shingle_words), "shared"
        )
        sketches = workspace.keep(
            _build_sketches(texts, shared_shingles, config), "sketches"
        )
        roots = _find_component_roots(sketches, config, workspace)
        members = texts.join(
            roots, F.col("text_no") == F.col("node"), "left"
        ).selectExpr("doc_id", "fingerprint", "coalesce(root, text_no) AS label")
        leader_expr = "min(struct(doc_id IS NULL, doc_id, fingerprint)) AS leader"
        return durable(
            members.join(
                aggregate_skew_safe(members, ["label"], leader_expr), "label"
            ).selectExpr(
                "fingerprint",
                "leader.doc_id AS class_id",
                "fingerprint = leader.fingerprint AS leads",
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its near-duplicate cluster.

    Null text is treated as empty. Text with no words matches only exact duplicates, text shorter
    than a shingle forms a single shingle, and long text is not truncated. Rows are clustered by
    text, so duplicate rows are preserved and ids may be null or non-unique; ``class_id`` is null
    only if every id in the cluster is null. Empty input returns an empty result. Other columns are
    ignored.
    """
    fingerprinted = docs.selectExpr("doc_id", f"{TEXT_FINGERPRINT} AS fingerprint")
    return fingerprinted.join(
        _cluster_distinct_texts(docs, config), "fingerprint"
    ).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from ``cluster_near_duplicates``, with its columns unchanged.

    The row with the lowest id is kept, nulls last. Ties are broken arbitrarily.
    """
    fingerprint_col = unique_column_name(docs, "fingerprint")
    row_number_col = unique_column_name(docs, "copy")
    duplicates = (
        _cluster_distinct_texts(docs, config).where("NOT leads").select("fingerprint")
    )
    window = Window.partitionBy(fingerprint_col).orderBy(F.asc_nulls_last("doc_id"))
    return (
        with_columns(docs, **{fingerprint_col: TEXT_FINGERPRINT})
        .withColumn(row_number_col, F.row_number().over(window))
        .where(f"{row_number_col} = 1")
        .join(duplicates.toDF(fingerprint_col), fingerprint_col, "left_anti")
        .drop(fingerprint_col, row_number_col)
    )
