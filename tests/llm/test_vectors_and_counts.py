"""Vector codes against plain Lloyd rounds, and token counts against the library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavelake.llm import token_counts, vector_codes


def plain_codes(rows, rounds=6, parts=8, size=16):
    """Full comparisons in every round, in Python integers."""
    width = len(rows[0][1])
    kept = sorted((i, [int(np.floor(x * 4096)) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v))
    cut = lambda v: [v[p * width // parts:(p + 1) * width // parts] for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:size]] for p in range(parts)]
    for step in range(rounds + 1):
        codes = [[min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p])) for p, part in enumerate(cut(v))] for _, v in kept]
        if step < rounds:
            for p in range(parts):
                for k in range(len(books[p])):
                    own = [cut(v)[p] for (_, v), c in zip(kept, codes) if c[p][1] == k]
                    if own:
                        books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: ([k for _, k in c], sum(d for d, _ in c)) for (i, _), c in zip(kept, codes)}, books


@pytest.mark.parametrize("count", [0, 5, 300])
def test_codes_match_full_comparisons(spark, count):
    rng = np.random.default_rng(count)
    # made-up vectors with many ties
    rows = [(i, np.round(rng.normal(0, 1, 16) * (1 if i % 3 else 0.01), 2 if i % 2 else 0).tolist()) for i in range(count)]
    odd = [(1000, None), (1001, [None] * 16), (1002, [float("nan")] * 16), (1003, [float("inf")] + [0.0] * 15), (1005, []), (1006, [1e30] * 16)]
    odd += [(1004, [0.0] * 15)] if count else []
    table = spark.createDataFrame([(i, v, None if i % 5 == 0 else f"L{i % 3}", "x") for i, v in rows + odd], "vec_id long, embedding array<double>, label string, code string").repartition(3)
    coded, books = vector_codes.compress(table)
    got = {r["vec_id"]: r for r in vector_codes.with_label_error(coded).collect()}
    if not count:
        assert not got
        return
    want, entries = plain_codes(rows)
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == want and books.tolist() == entries
    for r in got.values():
        assert r["label_error"] == sum(x["error"] for x in got.values() if x["label"] == r["label"])


def test_settled_parts_meet_moved_entries_only():
    rng = np.random.default_rng(1)
    vectors, entries = rng.integers(-50, 50, (400, 4)), rng.integers(-50, 50, (16, 4))
    code, distance = np.zeros(400, np.int64), np.zeros(400, np.int64)
    assert vector_codes.reassign(vectors, code, distance, entries, np.ones(16, bool)) == 400 * 16
    moved = np.arange(16) == 3
    own = (code == 3).sum()
    entries[3] += 5
    assert vector_codes.reassign(vectors, code, distance, entries, moved) == own * 16 + (400 - own)
    full = ((vectors[:, None] - entries) ** 2).sum(2)
    assert (code == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_uneven_parts_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 9)], "vec_id long, embedding array<double>"))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
@pytest.mark.parametrize("part", [1 << 16, 7, 1])
def test_counts_match_the_library(spark, texts, monkeypatch, part):
    import sentencepiece

    monkeypatch.setattr(token_counts, "PART", part)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 3_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(2)
    marks = [" ", "  ", "\n", "▁", "é", "<s>", "</s>", "<unk>", "<0x0A>", "漢字", "😀", "the", "ing", ".", "\t", "x" * 30, " ", "á", "\x00"]
    rows = texts + [(1000 + i, "".join(rng.choices(marks, k=rng.randrange(40)))) for i in range(300)] + [(2000, "word " * 30_000), (2001, "漢字" * 20_000), (2002, " " * 5_000), (2003, "end ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("x")).repartition(3)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sorted((str(r["text"]), r["n_tokens"], r["n_bytes"]) for r in token_counts.count_tokens(table, path).collect())
    assert got == sorted((str(t), len(model.encode(t or "")), len((t or "").encode())) for _, t in rows)
