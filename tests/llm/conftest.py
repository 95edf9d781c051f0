"""Row builders for the corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """Random made-up prose: `prose(n_words, vocabulary)`, repeatable within a test."""
    rng = random.Random(7)

    def write(n: int, vocabulary: int = 400) -> str:
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))

    return write
