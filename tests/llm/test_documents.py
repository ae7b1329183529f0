"""Document operators against plain versions of what they compute."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wavelake.llm import blocks, covering_simhash, decontamination, hash_ring, license_scan, ordinal_quality, recompression
from wavelake.llm.blocks import range_hashes
from wavelake.llm.components import components


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, some named like the operators' own."""
    rows = [(i, t, "x", 7, "y") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, key int, id string").repartition(5).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_a_scan_of_all_windows(docs, texts):
    first = {}
    split = {i: words_of(t) for i, t in texts if i is not None}
    for i, words in split.items():
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            first[window] = min(first.get(window, i), i)
    got = {r["doc_id"]: r for r in recompression.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    removed = 0
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < i:
                gone.update(range(at, at + 50))
        removed += len(gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone)), i
        assert got[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert removed > 1000 and got[None]["n_removed"] == 0


def test_long_words_that_look_alike_are_told_apart(spark):
    # made-up words: a sequence of a and b, and the same with both swapped, defeat polynomial hashes
    word = "".join("ab"[i.bit_count() & 1] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    shared = " ".join(f"w{i}" for i in range(49))
    docs = spark.createDataFrame([(1, f"{shared} {word}"), (2, f"{shared} {other}"), (3, f"{shared} {word}")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in recompression.remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 50}


def test_ranges_hash_alike_in_every_split(monkeypatch):
    rng = np.random.default_rng(6)
    values, start = rng.integers(0, 256, 4000), np.sort(rng.integers(0, 3900, 500))
    end = start + rng.integers(0, 100, 500)
    whole = range_hashes(values, start, end)
    monkeypatch.setattr(blocks, "RANGES", 7)
    assert (range_hashes(values, start, end) == whole).all() and len(range_hashes(values, start[:0], end[:0])) == 0
    names = {tuple(values[a:b]): h for a, b, h in zip(start, end, whole.tolist())}
    assert len(set(names.values())) == len(names)


def test_equal_windows_have_equal_anchors():
    rng = np.random.default_rng(0)
    for _ in range(40):
        window = rng.integers(0, rng.integers(2, 40), 50).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found = set()
        for _ in range(20):
            around = [rng.integers(0, 6, rng.integers(0, 90)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for _ in range(2)]
            names = recompression.mix(np.concatenate([around[0], window, around[1]]))
            found.add(int(recompression.anchors(names, np.zeros(1, np.int64), np.array([len(around[0])]), 50)[0]))
        assert len(found) == 1


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = {}
    for i, text in texts:
        words = words_of("".join(c.lower() if c < "\x80" else c for c in text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] is not group[b]:
                both = group[a] | group[b]
                for x in both:
                    group[x] = both
    got = {r["doc_id"]: r for r in covering_simhash.near_duplicates(docs).collect()}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == {i: min((x for x in g if x is not None), default=None) for i, g in group.items()}
    assert len({r["component_id"] for r in got.values()}) < len(got) - 15


@pytest.mark.parametrize("radius", [1, 3])
def test_masks_cover_every_choice_of_positions(radius):
    rng = np.random.default_rng(1)
    for seed in (0, 1):
        masks = covering_simhash.covering_masks(radius, seed)
        assert len(masks) == (2 << radius) - 1
        for _ in range(3000):
            flips = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
            assert any(not flips & m for m in masks)


def test_crowded_fingerprints_stay_connected(monkeypatch):
    monkeypatch.setattr(covering_simhash, "CROWD", 50)
    rng = np.random.default_rng(2)
    marks = np.unique(np.concatenate([np.full(200, rng.integers(1 << 62), np.uint64) ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)) for _ in range(4)]))
    parent = {int(m): int(m) for m in marks}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in covering_simhash._trees(marks, 3):
        for x, y in zip(a.tolist(), b.tolist()):
            assert (x ^ y).bit_count() <= 3
            parent[root(x)] = root(y)
    assert len({root(int(m)) for m in marks}) == 4


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 180)] + [(200, 200), (None, 3)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 180)}}


def test_licenses_match_a_word_scan(spark):
    rows = [(1, "The MIT License, see MIT\nlicense. apache-license"), (2, "mit licenses"), (3, None), (4, ""), (5, "GNU General Public License " * 3), (6, "general license"),
            (7, "Permission is hereby granted, free of charge, to any person who is obtaining a copy"), (8, "x " * 5000 + "MİT license é"), (9, "mit")]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("z"))).collect()}
    for i, text in rows:
        words = re.findall(license_scan.WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"], got[i]["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))), i
    assert got[7]["labels"] == "mit-notice" and 0.7 <= got[7]["score"] < 1 and got[1]["labels"] == "apache,mit"


def test_license_notices_need_their_words_in_order(spark):
    notice = "permission is hereby granted free of charge to any person obtaining a copy"
    apart = notice.split()
    rows = [(1, "free of charge " * 5), (2, "free of charge " * 400), (3, "to any person obtaining a copy free of charge permission is hereby granted"),
            (4, "free of charge " * 30 + notice), (5, "x " * 70 + " ".join([*apart[:4], "to", "you", *apart[4:9], "here", *apart[9:]])),
            (6, "permission is hereby granted free of charge"), (6, "x x x x x x charge to any person obtaining a copy")]
    got = {r["doc_id"]: (r["labels"], round(r["score"], 2)) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("", 0), 4: ("mit-notice", 1), 5: ("mit-notice", 0.83), 6: ("", 0)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""


def test_whole_licenses_get_their_own_label(spark):
    rows = [(1, MIT), (2, ISC), (3, BSD), (4, MIT[MIT.index("subject to"):]), (5, BSD[BSD.index("3."):].replace("products", "any products")),
            (6, "\n".join([MIT, "word " * 300, BSD])), (7, MIT[MIT.index("THE SOFTWARE IS"):])]
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "mit-notice", 2: "isc-notice", 3: "bsd-notice", 4: "mit-notice", 5: "bsd-notice", 6: "bsd-notice,mit-notice", 7: ""}


def test_every_notice_is_found_alone(spark):
    rows = list(enumerate(license_scan.NOTICES))
    got = {r["doc_id"]: (r["labels"].replace("apache,", ""), r["score"]) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (license_scan.NOTICES[text], 1) for i, text in rows}


def test_leaks_are_found_whole_and_nearly_whole(spark, texts):
    items = [(i, t) for i, t in texts if t and 12 < len(t.split()) < 60 and i is not None and i < 60] + [(900, None), (901, ""), (902, "Tiny item")]
    assert len(items) > 8
    docs = [(i, f"lead in words {t.upper() if t.isascii() else t} and some more") for i, t in items if i < 60]
    changed = next((i, t) for i, t in items if len(t.split()) > 45)
    docs += [(100, "so " * 40 + changed[1].rsplit(" ", 2)[0] + " other end"), (101, "a tiny, item!"), (102, None), (103, ""), (104, " ".join(changed[1].split()[::2]))]
    found = defaultdict(dict)
    for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect():
        found[r["doc_id"]][r["item_id"]] = (r["similarity"], r["first_word"], r["n_words"])
    for i, t in items:
        if i < 60:
            assert found[i][i][:2] == (1.0, 3)
    assert 0.8 <= found[100][changed[0]][0] < 1 and found[101] == {902: (1.0, 1, 2)} and not {102, 103, 104} & found.keys()


def test_documents_shorter_than_an_item_are_compared(spark):
    words = [f"w{i}" for i in range(59)]
    docs = [(1, " ".join(words[:-1])), (2, " ".join(words[3:-3])), (3, " ".join(words[:40])), (4, "w0 w1 w2"), (5, " ".join(words))]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    got = decontamination.find_leaks(table, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["similarity"], r["first_word"], r["n_words"]) for r in got} == {1: (54 / 55, 0, 58), 2: (49 / 55, 0, 53), 5: (1, 0, 59)}


def test_shards_differ_by_one_row_and_move_few(spark):
    rows = spark.range(5003).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("x")).union(spark.createDataFrame([(None, "a"), (None, "a"), (7, "a")], "doc_id long, slot string"))
    got = hash_ring.write_shards(rows, 16).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == 5006 and len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) == 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    before, after = ({r["doc_id"]: r["shard"] for r in hash_ring.assign_shards(rows, n, slack=0.25).collect()} for n in (16, 17))
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)
    assert hash_ring.assign_shards(rows.limit(0), 4).count() == 0


def test_grades_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    common, bad, poor = [f"w{i}" for i in range(300)], ["vile", "rotten", "foul"], ["***", "!!"]
    rows = []
    for i in range(900):
        grade = int(rng.integers(0, 3))
        text = [*rng.choice(common, 40), *(rng.choice(bad, 2) if grade == 0 else rng.choice(poor, 3) if grade == 1 else [])]
        rows.append((i, " ".join(rng.permutation(text)), grade))
    rows += [(None, "vile", 0), (1000, None, None), (1001, "", None), (3, "w1", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = ordinal_quality.train(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "grade"))
    got = ordinal_quality.rate(table.withColumn("tail", F.lit(1)), model).collect()
    assert len(got) == len(rows) and all(1 >= r["tail"][0] >= r["tail"][1] >= 0 for r in got)
    held = [r for r in got if r["doc_id"] and 600 <= r["doc_id"] < 900]
    assert np.mean([sum(p > 0.5 for p in r["tail"]) == r["grade"] for r in held]) > 0.9


def test_long_and_repeated_texts_leave_room_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(ordinal_quality, "SAMPLE_CHARS", 20_000)
    monkeypatch.setattr(ordinal_quality, "LONG", 1_000)
    seen = []
    monkeypatch.setattr(ordinal_quality, "fit", lambda rows, grade: seen.append((len(rows), set(grade.tolist()))))
    rows = [(0, "long " * 5_000), (1, "long " * 3_900)] + [(i, f"text {i}") for i in range(2, 100)] + [(5, "text 5")] * 3_000
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordinal_quality.train(docs, docs.select("doc_id", (F.col("doc_id") % 3).alias("grade")))
    assert seen == [(98, {0, 1, 2})]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert recompression.remove_repeats(none).count() == covering_simhash.near_duplicates(none).count() == license_scan.scan_licenses(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(none, items).count() == 0
    model = ordinal_quality.train(none, spark.createDataFrame([], "doc_id long, grade int"))
    assert ordinal_quality.rate(none, model).count() == 0
