"""Tokenize text into 64-bit word and shingle hashes for similarity comparison.

A word is a lowercased run of letters, marks and digits, so duplicate detection ignores case,
punctuation and whitespace.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def read_uint64_at(
    data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each offset as a little-endian integer.

    ``data`` must have eight readable bytes at every offset, regardless of ``sizes``.
    """
    windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    return windows[offsets] & _LOW_BYTE_MASKS[sizes]


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each run of True. The last value must be False."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T


def hash_words(texts: pa.Array, with_symbols: bool = False) -> RaggedArray:
    """Tokenize each text and return its words as signed 64-bit hashes.

    ``with_symbols`` also treats standalone runs of ASCII symbols as words, as in tables and code.
    """
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    )
    # Padding terminates each text's last word and keeps eight-byte reads within bounds.
    padding, separator = pa.array([" " * 8, ""], normalized.type)
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise(normalized, padding, separator)
    )
    data = padded.values
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    if with_symbols:
        is_blank = data <= ord(" ")
        starts, ends = _find_true_runs(~(in_word | is_blank))
        is_standalone = is_blank[starts - 1] & is_blank[ends]
        in_word[
            concat_ranges(starts[is_standalone], (ends - starts)[is_standalone])
        ] = True
    starts, ends = _find_true_runs(in_word)

    # A word's hash is the sum of its eight-byte chunks, each mixed with its index in the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_indices = concat_ranges(0, chunk_counts)
    offsets = np.repeat(starts, chunk_counts) + 8 * chunk_indices
    chunks = read_uint64_at(
        data, offsets, np.minimum(np.repeat(ends, chunk_counts) - offsets, 8)
    )
    prefix_sums = np.cumsum(mix64(chunks + chunk_indices.view(np.uint64) * _GOLDEN))
    hashes = np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))
    return RaggedArray(hashes.view(np.int64), np.searchsorted(starts, padded.bounds))


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` consecutive words."""
    ngram_count = max(len(words) - width + 1, 0)
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(width):
        hashes = hashes * _GOLDEN + words[offset : offset + ngram_count].view(np.uint64)
    return mix64(hashes).view(np.int64)


def build_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return the shingle hashes of each text.

    A text with fewer than ``width`` words is padded to one shingle. A text with no words has none.
    """
    lengths = words.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    shingle_counts = np.maximum(lengths + pad_lengths - width + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(lengths + pad_lengths)[:-1], shingle_counts
    )
    return RaggedArray(
        hash_ngrams(padded, width)[starts], lengths_to_offsets(shingle_counts)
    )
