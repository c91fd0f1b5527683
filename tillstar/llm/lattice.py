"""Segmentation lattices over a subword vocabulary, evaluated with the forward-backward algorithm.

Pieces are byte strings, each word starts with a space, and no piece crosses a word boundary. A
text's lattice is therefore the concatenation of its word lattices, and its probability is their
product. Likewise, a word splits into independent spans at every position that no piece crosses. The
recursions run in log space and are vectorised across spans, so even text without spaces needs few
iterations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillstar.llm.arrays import RaggedArray, lookup_indices


class PieceVocabulary:
    """Subword pieces and their probabilities, with byte fallback so any word can be segmented."""

    def __init__(self, weights: Mapping[bytes, float]):
        piece_weights = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        piece_weights = {
            bytes([byte]): min(piece_weights.values()) for byte in range(256)
        } | piece_weights
        self.pieces = list(piece_weights)
        self.probabilities = np.array(list(piece_weights.values())) / sum(
            piece_weights.values()
        )

        # Build a trie. ``edges[n]`` is the edge into node n, encoded as parent * 256 + byte.
        prefixes = sorted(
            {piece[:end] for piece in piece_weights for end in range(1, len(piece) + 1)}
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self.edges = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at_node = np.full(len(prefixes), -1, np.int32)
        self.piece_at_node[[nodes[piece] for piece in piece_weights]] = np.arange(
            len(piece_weights)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load pieces and scores from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE models only store negated integer ranks,
        which are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        weights: Counter[bytes] = Counter()
        for piece_id, score in zip(ids, scores, strict=True):
            weights[model.id_to_piece(piece_id).replace("▁", " ").encode()] += np.exp(
                score
            )
        return cls(weights)


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute ``log(sum(exp(terms)))`` per column. Each column needs at least one finite term."""
    column_max = terms.max(axis=0)
    return column_max + np.log(np.exp(terms - column_max).sum(axis=0))


class Lattice:
    """Segmentation lattices for a batch of one or more words."""

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        space, empty = pa.array([" ", ""], words.type)
        self._words = RaggedArray.of_bytes(
            pc.binary_join_element_wise(space, words, empty)
        )
        data = np.append(self._words.values, ord(" ")).astype(np.int64)

        # Row k holds the id of the (k + 1)-byte piece ending at each position, or -1 if none does.
        rows = []
        positions = np.arange(len(data) - 1)
        nodes = np.full(len(positions), -1)
        while len(positions):
            nodes = lookup_indices(
                nodes * 256 + data[positions], vocabulary.edges
            ).astype(np.int64)
            positions = positions[nodes >= 0] + 1
            nodes = nodes[nodes >= 0]
            rows.append(np.full(len(data), -1, np.int32))
            rows[-1][positions] = vocabulary.piece_at_node[nodes]
        self._pieces = np.array(rows[:-1])
        self._sizes = np.arange(1, len(self._pieces) + 1)[:, None]
        self._cuts = self._uncrossed_positions()

    def _uncrossed_positions(self) -> np.ndarray:
        """Return the span boundaries, i.e. the positions that no piece crosses."""
        is_crossed, is_piece_end = np.zeros((2, self._pieces.shape[1]), bool)
        for distance in range(len(self._pieces) - 1, 0, -1):
            is_piece_end |= self._pieces[distance] >= 0
            is_crossed[:-distance] |= is_piece_end[distance:]
        return np.flatnonzero(~is_crossed)

    def _steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each step, starting at 1, with the indices of spans longer than that many bytes."""
        lengths = np.diff(self._cuts)
        spans = np.arange(len(lengths))
        for step in range(1, lengths.max(initial=0)):
            spans = spans[lengths[spans] > step]
            yield step, spans

    def _forward(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward log probability at each position and the total for each span."""
        forward = np.zeros(self._pieces.shape[1])
        for step, spans in self._steps():
            positions = self._cuts[spans] + step
            sizes = self._sizes[:step]
            forward[positions] = _logsumexp(
                forward[positions - sizes] + weights[self._pieces[:step, positions]]
            )

        ends = self._cuts[1:]
        totals = np.full(len(ends), -np.inf)
        for size, pieces in enumerate(self._pieces, start=1):
            spans = np.flatnonzero(pieces[ends] >= 0)
            positions = ends[spans]
            path_log_probs = forward[positions - size] + weights[pieces[positions]]
            totals[spans] = np.logaddexp(totals[spans], path_log_probs)
        return forward, totals

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the backward log probability from each position to the end of its span."""
        backward = np.zeros(self._pieces.shape[1])
        for step, spans in self._steps():
            positions = self._cuts[spans + 1] - step
            sizes = self._sizes[:step]
            pieces = self._pieces[sizes - 1, positions + sizes]
            backward[positions] = _logsumexp(
                backward[positions + sizes] + weights[pieces]
            )
        return backward

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        _, totals = self._forward(np.append(log_probabilities, -np.inf))
        return np.bincount(self._words.owners[self._cuts[:-1]], totals)

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        weights = np.append(log_probabilities, -np.inf)
        (forward, totals), backward = self._forward(weights), self._backward(weights)
        total_at = np.repeat(totals, np.diff(self._cuts))
        count_at = word_counts[self._words.owners]
        piece_counts = np.zeros(len(log_probabilities))
        for size, pieces in enumerate(self._pieces, start=1):
            ends = np.flatnonzero(pieces >= 0)
            starts = ends - size
            path_log_probs = forward[starts] + weights[pieces[ends]] + backward[ends]
            posteriors = np.exp(path_log_probs - total_at[starts])
            piece_counts += np.bincount(
                pieces[ends], posteriors * count_at[starts], len(piece_counts)
            )
        return piece_counts
