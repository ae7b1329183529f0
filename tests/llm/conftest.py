"""Rows that the operator tests share; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghij") + rng.choice(["ol", "in", "ert", "é", "um"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Documents with copies, near copies, shared passages, runs, blanks and nulls."""
    rng = random.Random(3)
    passage, loop = _words(rng, 70), _words(rng, 3)
    rows = [(i, _words(rng, rng.randrange(1, 220))) for i in range(60)]
    rows += [(100 + i, f"{_words(rng, rng.randrange(0, 40))} {passage[:400 + i]}\n{_words(rng, 30)}") for i in range(12)]
    rows += [(200 + i, rows[i][1]) for i in range(0, 30, 3)]
    rows += [(300 + i, rows[i][1].replace("1", "2", 1)) for i in range(0, 30, 4)]
    rows += [(400, "same " * 130), (401, "x " + "same " * 90), (402, f"{loop} " * 60), (403, f"q {loop} " + f"{loop} " * 40)]
    rows += [(500, None), (501, ""), (502, " \t\n\x0b "), (503, "One"), (504, "one two"), (None, passage), (505, None)]
    return rows
