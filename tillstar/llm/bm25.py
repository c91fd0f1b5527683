"""A BM25 inverted index that uses block-max WAND to find all entries reaching a score threshold.

Scores are normalized by each entry's total term weight, so a query containing all of an entry's
terms scores 1. The same threshold therefore works for both long and short entries.

Blocks are ranges of entry IDs shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013). This
allows block maxima to be summed for a whole batch of queries at once, and the WAND cursors
(Ding and Suel, 2011) visit only the blocks whose upper bound reaches the threshold.

Common terms have postings in nearly every block but little weight. As in MaxScore (Turtle and
Flood, 1995), each entry's most common terms are initially assumed to match, and are looked up only
in the candidate blocks selected by its rarer terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter

import numpy as np

from tillstar.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
)

K1, B = 1.2, 0.75

# Number of (query, block) upper bounds computed per batch.
_BOUNDS_PER_STEP = 1 << 15

# An entry's most common terms, up to a total weight of this fraction of the threshold, are not
# used to select candidate blocks.
_COMMON_TERM_FRACTION = 0.5

# Prevents floating-point error in long sums from wrongly pruning a block.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide statistics; an index may hold only a shard. ``terms`` is sorted ascending."""

    terms: np.ndarray
    frequencies: np.ndarray
    n_entries: int
    mean_length: float


@dataclass(slots=True)
class _PostingsCursor:
    """A cursor over one term's postings within one block."""

    entry: int
    position: int
    end: int
    bound: float


class Bm25Index:
    def __init__(
        self,
        entries: RaggedArray,
        statistics: CollectionStats,
        threshold: float,
        block_size: int = 4,
    ):
        """Index ``entries``, each a sequence of term hashes. ``threshold`` must be positive."""
        self._threshold = threshold
        self._terms = statistics.terms
        self._n_blocks = -(-len(entries) // block_size)

        posting_keys = self.term_numbers(entries.values) * len(entries) + entries.owners
        posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
        term_ids, self._entries = np.divmod(posting_keys, len(entries))
        doc_freqs = statistics.frequencies[term_ids]
        idf = np.log1p((statistics.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        norms = K1 * (
            1 - B + B * entries.lengths[self._entries] / statistics.mean_length
        )
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + norms)
        self._impacts = weights / np.bincount(self._entries, weights)[self._entries]

        # A run is the postings of one term in one block.
        run_keys = term_ids * self._n_blocks + self._entries // block_size
        run_keys, run_starts = np.unique(run_keys, return_index=True)
        self._run_terms, run_blocks = np.divmod(run_keys, self._n_blocks)
        self._run_bounds = np.append(run_starts, len(posting_keys))
        self._run_maxima = np.maximum.reduceat(self._impacts, run_starts)
        block_offsets = lengths_to_offsets(
            np.bincount(run_blocks, minlength=self._n_blocks)
        )
        self._runs_of_block = RaggedArray(
            np.argsort(run_blocks, kind="stable"), block_offsets
        )

        # A lead is a run restricted to its rare-term postings (MaxScore's essential terms).
        lead_maxima = np.maximum.reduceat(
            self._impacts * self._are_rare(doc_freqs), run_starts
        )
        leads = np.flatnonzero(lead_maxima)
        self._lead_blocks = run_blocks[leads]
        self._lead_maxima = lead_maxima[leads]
        self._term_leads = np.searchsorted(
            self._run_terms[leads], np.arange(len(self._terms) + 1)
        )

    def _are_rare(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return a mask of the postings that exceed their entry's common-term weight budget."""
        order = np.lexsort((-doc_freqs, self._entries))
        # Each entry's impacts sum to 1, so subtracting the count of prior entries resets the sum.
        _, n_prior_entries = np.unique(self._entries[order], return_inverse=True)
        cumulative_weight = np.empty(len(order))
        cumulative_weight[order] = np.cumsum(self._impacts[order]) - n_prior_entries
        return (
            cumulative_weight
            > _COMMON_TERM_FRACTION * self._threshold - _FLOAT_TOLERANCE
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to term IDs, using -1 for terms that are not in the index."""
        return lookup_indices(hashes, self._terms).astype(np.int64)

    def search(self, queries: RaggedArray) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for matches reaching the threshold. Queries hold term IDs."""
        is_known = queries.values >= 0
        keys = np.sort(queries.owners[is_known] << 32 | queries.values[is_known])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        query_ids = keys >> 32
        term_ids = keys & 0xFFFFFFFF

        batch_size = max(_BOUNDS_PER_STEP // self._n_blocks, 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(*np.searchsorted(query_ids, [start, start + batch_size]))
            for query_id, runs in self._live_blocks(
                query_ids[batch] - start, term_ids[batch]
            ):
                for entry, score in self._wand(runs):
                    yield start + query_id, entry, score

    def _led_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and blocks that can reach the threshold if all common terms match."""
        n_leads = self._term_leads[term_ids + 1] - self._term_leads[term_ids]
        leads = concat_ranges(self._term_leads[term_ids], n_leads)
        query_block_keys = (
            np.repeat(query_ids * self._n_blocks, n_leads) + self._lead_blocks[leads]
        )
        upper_bounds = np.bincount(query_block_keys, self._lead_maxima[leads])
        candidates = np.flatnonzero(
            upper_bounds >= (1 - _COMMON_TERM_FRACTION) * self._threshold
        )
        return np.divmod(candidates, self._n_blocks)

    def _live_blocks(self, query_ids: np.ndarray, term_ids: np.ndarray):
        """Yield (query, matching runs) for each block whose upper bound reaches the threshold."""
        candidate_queries, candidate_blocks = self._led_blocks(query_ids, term_ids)
        runs = self._runs_of_block.take(candidate_blocks)
        candidate_ids = runs.owners
        query_term_keys = (
            candidate_queries[candidate_ids] << 32 | self._run_terms[runs.values]
        )
        matched = np.flatnonzero(
            lookup_indices(query_term_keys, query_ids << 32 | term_ids) >= 0
        )
        runs = RaggedArray(runs.values[matched], np.searchsorted(matched, runs.bounds))
        upper_bounds = np.bincount(
            candidate_ids[matched], self._run_maxima[runs.values]
        )
        for candidate_id in np.flatnonzero(upper_bounds >= self._threshold):
            yield candidate_queries.item(candidate_id), runs[candidate_id]

    def _wand(self, runs: np.ndarray) -> Iterator[tuple[int, float]]:
        """Run WAND over one block, scoring only pivot entries.

        The pivot is the first entry at which the cursors' summed upper bounds reach the threshold.
        """
        threshold = self._threshold
        starts = self._run_bounds[runs]
        ends = self._run_bounds[runs + 1]
        columns = self._entries[starts], starts, ends, self._run_maxima[runs]
        cursors = list(map(_PostingsCursor, *(column.tolist() for column in columns)))
        while True:
            cursors.sort(key=attrgetter("entry"))
            bounds = accumulate(cursor.bound for cursor in cursors)
            pivot = next(
                (c.entry for c, bound in zip(cursors, bounds) if bound >= threshold),
                None,
            )
            if pivot is None:
                return
            if cursors[0].entry == pivot:
                score = self._impacts[
                    [c.position for c in cursors if c.entry == pivot]
                ].sum()
                if score >= threshold:
                    yield pivot, min(float(score), 1.0)
                pivot += 1
            cursors = [cursor for cursor in cursors if self._advance(cursor, pivot)]

    def _advance(self, cursor: _PostingsCursor, target_entry: int) -> bool:
        """Advance a cursor to or past ``target_entry``; return False if its run is exhausted."""
        while cursor.entry < target_entry:
            cursor.position += 1
            if cursor.position == cursor.end:
                return False
            cursor.entry = self._entries.item(cursor.position)
        return True
