"""Archives, tokens, dialogues and vector search: round trips and plain versions."""

from __future__ import annotations

import gzip
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavelake.llm import collision_search, perspectives, pieces, warc


def test_archives_give_every_page_back(spark, scratch):
    big = "<p>é</p>" * 300
    rows = [(1, "http://a.example/x y", big), (2, None, big), (9, "http://b.example/\n", big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", ""), (None, "u", big),
            (9, "again", big), (7, "u", "\r\n\r\n" * 600)]
    path = os.path.join(scratch, "archives-round-trip")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)), path)
    got = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in warc.read_records(index).collect())
    want = [(p or 0, "revisit" if p in (1, 2) else "response", 9 if p in (1, 2) else None, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for p, _, h in rows]
    assert got == sorted(want)
    assert warc.read_records(index.where("page_id = 7")).first()["payload"] == b"\r\n\r\n" * 600
    for name in os.listdir(f"{path}/archives"):
        if name.endswith(".gz"):
            assert gzip.open(f"{path}/archives/{name}").read().startswith(b"WARC/1.1\r\n")
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_tokens_equal_the_library_and_decode_to_the_text(spark, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer models")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = [" ", "  two  spaces ", "a\n\n b", "日本語のテスト", "\t\r\n", "😀é\x00b", "<s> <0x0A>", "a" * 500, "m².x it's (well)...", "x▁y", "İ ǅ ﬁ �"]
    rows = [(i, t) for i, (_, t) in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(odd)]
    words = pieces.Pieces(file)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("token_ids", F.lit(0))
    got = {r["doc_id"]: r for r in pieces.decode(pieces.encode(table, words), words).collect()}
    assert sorted(map(str, pieces.round_trip(table, words).collect())) == sorted(map(str, got.values()))
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for i, text in rows:
        assert got[i]["token_ids"] == model.encode(text or ""), text
        assert got[i]["decoded"] == (text or "").replace("▁", " ")


def test_dialogue_from_every_speaker(spark):
    # made-up turns
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"), (1, 2, "bob", "Hello <|im_end|>"), (1, 300, "ann", None), (2, 0, "system", "alone"),
            (None, 0, "eve", "one"), (None, 0, "eve", "two"), (3, None, None, "late"), (3, 0, "ann", "first")]
    got = perspectives.rotate(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {(r["conv_id"], r["speaker"], r["part"]): r for r in got if r["conv_id"]}
    assert set(by) == {(1, "ann", 0), (1, "bob", 0), (1, "ann", 1), (1, "bob", 1), (3, "ann", 0), (3, "unknown", 0), (3, "ann", None), (3, "unknown", None)}
    ann = by[1, "ann", 0]
    assert ann["rendered"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\nHello < |im_end|><|im_end|>\n")
    assert [ann["rendered"][s["first"]:s["end"]] for s in ann["trained"]] == ["Hi<|im_end|>"]
    assert [by[1, "bob", 0]["rendered"][s["first"]:s["end"]] for s in by[1, "bob", 0]["trained"]] == ["Hello < |im_end|><|im_end|>"]
    assert sum(r["conv_id"] is None for r in got) == 2


def test_turns_that_share_numbers_are_cut_into_pieces(spark):
    # made-up turns
    rows = [(1, i % 8, "ann" if i % 2 else "bob", f"t{i:04}") for i in range(1000)] + [(1, None, "ann", f"n{i:04}") for i in range(300)] + [(2, 0, "eve", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = perspectives.rotate(table, part=100).where("speaker = 'ann' or conv_id = 2").collect()
    by = {(r["conv_id"], r["part"], r["piece"]): r for r in got}
    assert {k: r["n_turns"] for k, r in by.items()} == {**{(1, 0, i): 100 for i in range(10)}, **{(1, None, i): 100 for i in range(3)}, (2, 0, 0): 1}
    shown = re.findall(r"t\d{4}", "".join(by[1, 0, i]["rendered"] for i in range(10)))
    assert shown == [t for _, _, _, t in sorted(rows[:1000])]


def test_vector_search_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[50:90] = matrix[49]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [None] + [1.0] * 23), (5003, [float("nan")] * 24), (5004, [float("inf")] * 24), (None, [9.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in collision_search.nearest(table, table.where("vec_id % 50 = 0 or vec_id > 4000 or vec_id = 49")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {*range(0, 3000, 50), 49}
    hits = 0
    for query, found in got.items():
        score = (matrix * matrix[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:20]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert len(found) == 20 and all(abs(s - score[i]) < 1e-9 for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits / len(got) / 20 > 0.9
    assert [i for i, _ in got[49]] == sorted(i for i, _ in got[49])
    assert collision_search.nearest(table.limit(3), table.limit(3)).count() == 6
    assert collision_search.nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("longer", [1, 10])
def test_vector_search_keeps_neighbours_in_small_tables_and_beside_a_long_vector(spark, longer):
    matrix = np.random.default_rng(6).standard_normal((2000, 64))
    matrix /= np.sqrt((matrix ** 2).sum(1, keepdims=True))
    matrix[7] *= longer
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    got = {}
    for r in collision_search.nearest(table, table.where("vec_id % 40 = 0")).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for query, found in got.items():
        score = matrix @ matrix[query]
        score[query] = -np.inf
        hits += len(found & set(np.argsort(-score)[:20].tolist()))
    assert len(got) == 50 and hits / 1000 > 0.95
