"""Improved consistent weighted sampling (Ioffe, 2010) and LSH banding of its signatures.

Two weighted sets agree on a sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from tillstar.llm.words import mix64

_TABLE_BITS = 12
_ELEMENTS_PER_STEP = 1024


@cache
def _draw_variates(num_samples: int) -> tuple[np.ndarray, ...]:
    """Build seeded lookup tables for the variates r, ln c and beta, with one column per sample.

    Each table is indexed by a different bit range of the element's hash. This gives 2^36
    combinations for three lookups, where fresh draws would need five random numbers and three logs.
    """
    rng = np.random.RandomState(0)
    shape = (1 << _TABLE_BITS, num_samples)
    r = rng.gamma(2, 1, shape)
    c = rng.gamma(2, 1, shape)
    beta = rng.uniform(0, 1, shape)
    return tuple(table.astype(np.float32) for table in (r, np.log(c), beta))


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature of a set of 64-bit hashes.

    Each of the ``num_samples`` values is a hash of the sampled element and its quantized weight.
    """
    columns = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.int64)
    for start in range(0, len(elements), _ELEMENTS_PER_STEP):
        chunk = slice(start, start + _ELEMENTS_PER_STEP)
        r, log_c, beta = (
            table[(elements[chunk] >> table_index * _TABLE_BITS) % len(table)]
            for table_index, table in enumerate(_draw_variates(num_samples))
        )
        levels = np.floor(np.log(weights[chunk, None], dtype=np.float32) / r + beta)
        log_a = log_c - r * (levels - beta + 1)
        min_rows = log_a.argmin(axis=0)
        candidates = elements[chunk][min_rows] + levels[min_rows, columns].astype(
            np.int64
        )
        signature = np.where(
            log_a[min_rows, columns] < min_log_a, candidates, signature
        )
        min_log_a = np.minimum(min_log_a, log_a[min_rows, columns])
    return signature


def lsh_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per band. Signatures share a key if that whole band matches."""
    salts = mix64(np.arange(1, len(signature) + 1, dtype=np.uint64))
    return (
        mix64(signature.view(np.uint64) ^ salts)
        .reshape(num_bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )
