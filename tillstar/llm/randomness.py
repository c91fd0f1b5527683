"""Statistical tests for whether a string was drawn uniformly at random from an alphabet."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from math import erfc, exp, lgamma, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode secret keys, smallest first, each as a tuple of character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

_CHAR_VALUES = {
    name: {character: value for value, character in enumerate("".join(char_classes))}
    for name, char_classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    characters = set(token)
    return next(
        (name for name, values in _CHAR_VALUES.items() if characters <= values.keys()),
        None,
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at ``statistic``, computed by its finite series."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series = sum(exp(power * log(half) - half - lgamma(power + 1)) for power in powers)
    return min(series + (erfc(sqrt(half)) if dof % 2 else 0), 1.0)


def _two_sided_p_value(deviation: float, variance: float) -> float:
    return erfc(abs(deviation) / sqrt(2 * variance))


def symbol_uniformity(values: Sequence[int], size: int) -> float:
    """Return the chi-squared p-value for uniform symbol frequencies. Natural language is skewed."""
    sum_of_squares = sum(count * count for count in Counter(values).values())
    return chi_squared_tail(size * sum_of_squares / len(values) - len(values), size - 1)


def class_uniformity_p_value(token: str, char_classes: Sequence[str]) -> float:
    """Return the chi-squared p-value over character classes, which has power even on short tokens."""
    size = sum(map(len, char_classes))
    statistic = 0.0
    for char_class in char_classes:
        expected = len(token) * len(char_class) / size
        statistic += (
            sum(map(char_class.__contains__, token)) - expected
        ) ** 2 / expected
    return chi_squared_tail(statistic, len(char_classes) - 1)


def runs_test(values: Sequence[int], size: int) -> float:
    """Return the runs test p-value: symbols should switch alphabet halves with probability 1/2."""
    transitions = sum(a != b for a, b in pairwise(2 * value < size for value in values))
    num_pairs = len(values) - 1
    return _two_sided_p_value(transitions - num_pairs / 2, num_pairs / 4)


def serial_correlation(values: Sequence[int], size: int) -> float:
    """Return the p-value for zero lag-1 autocorrelation. Sequential values fail this test."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    sum_of_products = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return _two_sided_p_value(sum_of_products / variance, len(values) - 1)


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the four p-values by Fisher's method: roughly uniform for random tokens, else near 0."""
    values = [_CHAR_VALUES[encoding][character] for character in token]
    size = len(_CHAR_VALUES[encoding])
    p_values = [
        class_uniformity_p_value(token, ENCODINGS[encoding]),
        *(
            test(values, size)
            for test in (symbol_uniformity, runs_test, serial_correlation)
        ),
    ]
    return (
        chi_squared_tail(-2 * sum(map(log, p_values)), 2 * len(p_values))
        if all(p_values)
        else 0.0
    )
