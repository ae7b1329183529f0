"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wavelake.llm import collocations


def plain(rows, least, top, longest=4):
    """The same report by counting all phrases of all rows."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                count[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(q) > len(phrase) and b >= least and 100 * b >= 80 * a and any(q[i:i + len(phrase)] == phrase for i in range(len(q))) for q, b in f.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, repeated passages, runs of one word, and blanks."""
    rng = random.Random(5)
    words = ["Sea", "wind", "été", "x", "İ", " nb", "of", "the", "a-b", "end"]
    passage = " ".join(rng.choices(words, k=300))
    out = []
    for i in range(160):
        text = " ".join(rng.choice(["new york city", "state of the art", rng.choice(words), rng.choice(words), "Über alles, "]) + rng.choice(["", "", "", ".", "\t", "\r\n", " ; "]) for _ in range(rng.randrange(60)))
        out.append((rng.choice(["en", "en", "de", None, "und", ""]), text + (passage if i % 7 == 0 else "")))
    out += [("en", "no " * 9000), ("en", None), (None, ""), ("en", " . ,\n"), ("fr", "seul"), ("fr", "new york " * 3)] + [out[0]] * 20
    return out


@pytest.mark.parametrize("longest_chunk", [4096, 5])
def test_collocations_match_a_full_count(spark, rows, monkeypatch, longest_chunk):
    monkeypatch.setattr(collocations, "LONGEST_CHUNK", longest_chunk)
    monkeypatch.setattr(collocations, "COUNTED", 20_000)
    docs = spark.createDataFrame([(lang, text, "z", 1) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=6, top=40).collect())
    assert got == plain(rows, 6, 40) and len(got) > 60


def test_chunks_hold_every_word_once_and_repeats_share_them(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    once, twice = (collocations.parse(d).groupBy().agg({"times": "count", "own": "sum"}).first() for d in (docs, docs.union(docs)))
    assert once == twice
    own = sum(r["own"] * r["times"] for r in collocations.parse(docs).collect())
    assert own == sum(len(re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", text or "")) for _, text in rows)


def test_the_bitmap_never_denies_a_frequent_phrase(spark, rows):
    chunks = collocations.parse(spark.createDataFrame(rows, "lang string, text string"))
    pairs = collocations.count(chunks, 2)
    bits = collocations._bitmap(pairs)
    spots = np.array([r["spot"] - 1 for r in pairs.collect()])
    assert (np.unpackbits(bits, bitorder="little")[spots] == 1).all() and np.bitwise_count(bits).sum() == len(np.unique(spots))


def test_no_rows_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
