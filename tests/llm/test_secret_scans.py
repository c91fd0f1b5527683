"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.building import values
from tillstar.llm import queries
from tillstar.llm.randomness import ENCODINGS, chi_squared_tail


def reference_secret_spans(text: str | None) -> list[tuple]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", "(?ai)" + assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [
            *detectors,
            ("hex", "[0-9a-f]+", 0, 24),
        ]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_chi_squared_tail_matches_five_percent_critical_values():
    critical_values = {1: 3.841, 2: 5.991, 8: 15.507, 15: 24.996, 63: 82.529}
    p_values = [
        chi_squared_tail(statistic, dof) for dof, statistic in critical_values.items()
    ]
    assert p_values == pytest.approx([0.05] * 5, abs=1e-4)
