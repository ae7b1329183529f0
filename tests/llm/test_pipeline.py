"""The stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def root(spark, scratch):
    """Labels and benchmark items for the documents below."""
    folder = os.path.join(scratch, "corpus")
    labels = [(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(30))), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows], COLUMNS)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


def kept(stage, spark, rows, root):
    out = stage(spark, table(spark, rows), root)
    assert out.schema == table(spark, []).schema
    return {r["doc_id"]: r["text"] for r in out.collect()}


def test_poor_documents_go(spark, root):
    rows = [(i, prose(i) + (" vile rot" if i % 3 == 0 else "")) for i in range(400)]
    left = kept(corpus_pipeline.drop_poor, spark, rows, root)
    assert set(left) == {i for i, _ in rows if i % 3}


def test_one_of_each_group_of_copies_stays(spark, root):
    rows = [(5, prose(1, 300)), (3, prose(1, 300)), (9, prose(1, 300) + " more"), (4, prose(2)), (None, prose(1, 300)), (None, None)]
    assert set(kept(corpus_pipeline.drop_near_copies, spark, rows, root)) == {3, 4, None}


def test_repeated_passages_are_cut_and_other_texts_stay(spark, root):
    shared = prose(7, 55)
    rows = [(1, f"a  {shared}"), (2, f"b {shared}\nend"), (3, "  as it\twas "), (4, None), (None, shared)]
    assert kept(corpus_pipeline.cut_repeats, spark, rows, root) == {1: f"a  {shared}", 2: "b end", 3: "  as it\twas ", 4: None, None: shared}


def test_documents_with_benchmark_items_go(spark, root):
    rows = [(1, "so " + " ".join(f"item{i}" for i in range(30)) + " it is"), (2, prose(3)), (3, None), (4, "")]
    assert set(kept(corpus_pipeline.drop_leaks, spark, rows, root)) == {2, 3, 4}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_tokens_give_the_text_back(spark, root):
    got = {r["doc_id"]: r for r in corpus_pipeline.tokenize(spark, table(spark, [(1, prose(3)), (2, ""), (3, None), (4, "é  漢\n")]), root).collect()}
    assert all(r["restored"] for r in got.values()) and got[1]["token_ids"] and got[2]["token_ids"] == got[3]["token_ids"] == []


def test_every_stage_takes_an_empty_table(spark, root):
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert kept(stage, spark, [], root) == {}
