"""A word-to-token-id cache, backed by flat arrays for vectorised batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import RaggedArray
from tillstar.llm.words import read_uint64_at, mix64


class _ByteStringPool:
    """A growable list of byte strings. Entry 0 is the empty string."""

    def __init__(self):
        self.count = 1
        self._data = np.zeros(0, np.uint8)
        self._bounds = np.zeros(2, np.int64)

    @property
    def size(self) -> int:
        return self._bounds[self.count] + 8 * self.count

    def extend(self, strings: RaggedArray) -> None:
        used_bytes = self._bounds[self.count]
        self._data = self._written(self._data, used_bytes, strings.values)
        self._bounds = self._written(
            self._bounds, self.count, strings.bounds + used_bytes
        )
        self.count += len(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        return (
            RaggedArray(self._data, self._bounds[: self.count + 1])
            .to_binary()
            .take(indices)
        )

    @staticmethod
    def _written(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
        if start + len(values) > len(buffer):
            buffer = np.pad(buffer, (0, start // 2 + len(values)))
        buffer[start : start + len(values)] = values
        return buffer


class TokenCache:
    """A cache of token ids by word, limited to about ``capacity`` bytes.

    Each word hashes to a single slot and is compared in full with the cached word, so a collision
    only causes a cache miss. When the cache is full, the newest entries are evicted, since frequent
    words tend to be seen early.
    """

    def __init__(self, capacity: int = 64 << 20):
        self._capacity = capacity
        self._slots = np.zeros(capacity // 8, np.int32)
        self._words = _ByteStringPool()
        self._ids = _ByteStringPool()

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return token ids for non-empty ``words``, passing deduplicated cache misses to ``encode``."""
        words = words.cast(pa.large_binary())
        slots = self._slots_of(RaggedArray.of_bytes(words))
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))

        new_words = words.take(misses).dictionary_encode()
        new_ids = encode(new_words.dictionary)
        entries[misses] = self._words.count + new_words.indices.to_numpy()
        self._words.extend(RaggedArray.of_bytes(new_words.dictionary))
        self._ids.extend(
            RaggedArray(
                new_ids.values.astype(np.int32).view(np.uint8), 4 * new_ids.bounds
            )
        )
        insertable = misses[self._slots[slots[misses]] == 0]
        self._slots[slots[insertable]] = entries[insertable]

        id_bytes = RaggedArray.of_bytes(self._ids.take(entries))
        self._make_room()
        return RaggedArray(id_bytes.values.view(np.int32), id_bytes.bounds >> 2)

    def _slots_of(self, words: RaggedArray) -> np.ndarray:
        """Hash each word to a slot using its first and last eight bytes."""
        data = np.pad(words.values, (0, 8))
        sizes = np.minimum(words.lengths, 8)
        prefixes = read_uint64_at(data, words.bounds[:-1], sizes)
        suffixes = read_uint64_at(data, words.bounds[1:] - sizes, sizes)
        return ((mix64(prefixes + 30 * suffixes) >> 32) * len(self._slots) >> 32).view(
            np.int64
        )

    def _make_room(self) -> None:
        while (
            self._words.size + self._ids.size > self._capacity and self._words.count > 1
        ):
            self._words.count = self._ids.count = self._words.count * 3 // 4
            self._slots[self._slots >= self._words.count] = 0
