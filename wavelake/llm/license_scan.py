"""License notices found by diagonal voting over word pairs.

Every pair of neighbouring words of a text is joined with the places where it stands in
the notices.  Matches of one notice that lie on the same diagonal (place in the text minus
place in the notice) belong to one occurrence.  It may go on on a neighbouring diagonal,
which allows for words put in or left out, as long as the places in the notice rise with
those in the text.  An occurrence counts by the share of the notice's word pairs it holds,
each one once.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Passages of common licenses, by label: the notice put into source files, and parts of the full text.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-notice",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-notice",
    "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl-notice",
    "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
    "may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "means each individual or legal entity that creates contributes to the creation of or owns covered software": "mpl-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons": "cc-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc-notice",
    "altered source versions must be plainly marked as such and must not be misrepresented as being the original software": "zlib-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl-notice",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's word pairs that an occurrence must hold, and how far its diagonal may drift from one to the next.
SHARE, DRIFT = 0.7, 3
#: Longest occurrence, in lengths of its notice.
SPAN = 2


def _places(spark, texts: dict[str, str], exact: bool) -> list[tuple]:
    rows = []
    for text, label in texts.items():
        words = text.split()
        rows += [(f"{a} {b}", text, label, i, len(words) - 1, exact) for i, (a, b) in enumerate(zip(words, words[1:]))]
    return rows


def _in_order(matches: Column, pairs: Column) -> Column:
    """Most matches, given as sorted ``(place, at)``, that form one occurrence of a notice of ``pairs`` word pairs."""
    def follow(done, m):
        before = F.filter(done, lambda d: (d["place"] < m["place"]) & (d["at"] < m["at"]) & (m["place"] - d["first"] <= SPAN * pairs)
                          & (F.abs(m["place"] - m["at"] - d["place"] + d["at"]) <= DRIFT))
        alone = F.array(F.struct(F.lit(0).alias("held"), m["place"].alias("first")))
        best = F.array_max(F.concat(alone, F.transform(before, lambda d: F.struct(d["held"].alias("held"), d["first"].alias("first")))))
        return F.concat(done, F.transform(F.array(best), lambda b: F.struct(
            (b["held"] + 1).alias("held"), b["first"].alias("first"), m["place"].alias("place"), m["at"].alias("at"))))

    none = F.array().cast("array<struct<held:int,first:bigint,place:bigint,at:int>>")
    return F.array_max(F.aggregate(matches, none, follow)["held"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each id: words, phrase occurrences and license labels.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased.
    ``n_base`` counts the places where a phrase's words stand consecutively, ``first_word``
    and ``last_word`` are the first and last of them (words from 0, else null), and
    ``base_labels`` their labels.  ``labels`` adds those of notices found in part or whole;
    ``score`` is the largest share found of any phrase or notice (0 if none).  A null text
    has no words.  Rows that share an id, or have none, are taken together, but a notice
    must stand in one text.
    """
    spark = docs.sparkSession
    rows = _places(spark, PHRASES if phrases is None else phrases, True) + _places(spark, NOTICES if notices is None else notices, False)
    places = spark.createDataFrame([*rows, ("", "", "", -1, 0, True)], "pair string, notice string, label string, at int, pairs int, exact boolean")
    places = places.withColumn("hash", F.xxhash64("pair")).withColumnRenamed("pair", "same")

    words = F.regexp_extract_all(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    split = docs.select(F.col(id_column).alias("id"), words.alias("words"), F.xxhash64(F.col(text).cast("string")).alias("content"))
    follow = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.zip_with("words", follow, lambda a, b: F.concat(a, F.lit(" "), b))
    # the empty pair ahead of the others keeps texts without a match
    every = split.select("id", "content", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(F.array(F.lit("")), pairs)).alias("place", "pair"))
    votes = every.where("pair is not null").withColumn("hash", F.xxhash64("pair")).join(F.broadcast(places), "hash").where("pair = same")

    # the first match of a diagonal in the text is that of the whole occurrence if it is exact
    inexact = ~F.col("exact")
    diagonal = votes.groupBy("id", F.when(inexact, F.col("content")).alias("content"), "notice", "label", "pairs", "exact", (F.col("place") - 1 - F.col("at")).cast("long").alias("start")).agg(
        F.count("*").alias("held"), F.sum(F.when(F.col("notice") == "", F.col("n_words"))).alias("n_words"), F.collect_set(F.when(inexact, F.col("at"))).alias("ats"))
    # an occurrence drifts over fewer diagonals than a stretch has, so one of two overlapping pairs of stretches holds it whole
    stretch = F.floor(F.col("start") / ((SPAN + 1) * F.col("pairs")))
    matches = F.transform("ats", lambda at: F.struct((F.col("start") + at).alias("place"), at.alias("at")))
    merged = diagonal.withColumn("matches", matches).withColumn("group", F.explode(F.when(inexact, F.array(stretch - 1, stretch)).otherwise(F.array("start")))).groupBy(
        "id", "content", "notice", "label", "pairs", "exact", "group").agg(
        F.min("start").alias("start"), F.sum("held").alias("held"), F.sum("n_words").alias("n_words"), F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
    enough = F.size(F.array_distinct("matches.at")) >= SHARE * F.col("pairs")
    held = F.when(F.col("exact"), F.least("held", "pairs")).when(enough, _in_order(F.col("matches"), F.col("pairs"))).otherwise(0)
    found = merged.withColumn("share", F.when(F.col("notice") != "", held / F.col("pairs"))).withColumn(
        "whole", (F.col("notice") != "") & F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= SHARE))
    base = F.col("whole") & F.col("exact")
    joined = lambda test: F.array_join(F.array_sort(F.collect_set(F.when(test, F.col("label")))), ",")
    return found.groupBy("id").agg(
        F.sum("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("whole")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("whole"), F.col("share"))), F.lit(0.0)).alias("score")).withColumnRenamed("id", id_column)
