"""Phrases whose words stand together more often than apart, counted by prefix-free parsing.

Texts are cut into chunks where their own words say so, hence repeated passages give equal
chunks wherever they stand.  A chunk also holds the few words after its end that a phrase
begun in it can reach; it counts only phrases that begin before its end, so each occurrence
counts once.  Spark keeps every distinct chunk with its number of occurrences, and phrases
are counted inside distinct chunks, weighted by that number.

A phrase is never more frequent than a part of it.  Phrases are therefore counted by rising
length, and one whose shorter parts are too rare is not counted at all.  A bitmap of fixed
size tells which parts may be frequent; it never denies one that is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake.llm.blocks import LOWER, Block, blocks, mix, saved

#: Bytes that end a piece of text, and all that separate words.
MARKS = np.zeros(256, bool)
MARKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = MARKS.copy()
GAPS[[0x20, 0x09]] = True
#: Mean and largest number of words that begin in a chunk.
CHUNK, LONGEST_CHUNK = 32, 4096
#: Bytes of chunks that are counted at once.
COUNTED = 8 << 20
#: The bitmap of frequent phrases has 2 to this power bits.
FILTER_BITS = 26
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _pieces(block: Block, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each word that rises wherever a new piece of text begins."""
    marks = np.cumsum(MARKS[block.data], dtype=np.int32)[start]
    new = np.zeros(len(start), bool)
    new[first[:-1][first[:-1] < len(start)]] = True
    new[1:] |= marks[1:] != marks[:-1]
    return np.cumsum(new)


def parse(docs: DataFrame, longest: int = 4, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, chunk, own, times)``: the distinct chunks of all texts and how often each occurs.

    ``own`` is the number of words that begin in the chunk; up to ``longest - 1`` more follow.
    A-Z are lower-cased.  A null language is ``und``.
    """
    def cut(batches):
        for block in blocks(batches, text):
            start, end, first = block.words(GAPS)
            if not len(start):
                continue
            data = LOWER[block.data]
            piece = _pieces(block, start, first)
            # the first eight bytes of a word and of the next one decide whether a chunk begins
            eight = np.ndarray(len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
            name = eight[start] & _BYTES[np.minimum(end - start, 8)]
            begins = mix(name ^ np.r_[name[1:], np.uint64(0)] * _STEP) % np.uint64(CHUNK) == 0
            begins[first[:-1][first[:-1] < len(start)]] = True
            begin = np.flatnonzero(begins)
            parts = -(-np.diff(np.r_[begin, len(start)]) // LONGEST_CHUNK)
            begin = np.repeat(begin, parts) + LONGEST_CHUNK * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
            stop = np.r_[begin[1:], len(start)]
            last = np.minimum(stop + longest - 1, np.searchsorted(piece, piece[stop - 1], "right"))
            plain = data.tobytes()
            chunks = [plain[a:b] for a, b in zip(start[begin].tolist(), end[last - 1].tolist())]
            row = pa.array(np.searchsorted(first, begin, "right") - 1)
            names = block.batch.column(block.batch.schema.get_field_index(lang))
            yield pa.RecordBatch.from_arrays([names.take(row), pa.array(chunks, pa.binary()), pa.array(stop - begin, pa.int32())], ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias(lang), text)
    return texts.mapInArrow(cut, "lang string, chunk binary, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join small batches into ones of about ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, total = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _spots(tongue: np.ndarray, names: np.ndarray, size: int) -> np.ndarray:
    """Place in the bitmap of the phrase of ``size`` words that begins at each word."""
    n = max(len(names) - size + 1, 0)
    spot = tongue[:n]
    for k in range(size):
        spot = mix(spot * _STEP + names[k:n + k])
    return (spot >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def count(chunks: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, n, spot)``: occurrences of all phrases of ``size`` words.

    With ``frequent``, the bitmap of shorter phrases by one word, phrases with a part outside
    it are left out.
    """
    def run(batches):
        for block in blocks(_gathered(batches, COUNTED), "chunk", COUNTED):
            start, end, first = block.words(GAPS)
            n = len(start) - size + 1
            if n < 1:
                continue
            lang, _, own, times = block.batch.columns
            lang = lang.dictionary_encode()
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            piece = _pieces(block, start, first)
            fits = (np.arange(n) - first[row[:n]] < np.asarray(own)[row[:n]]) & (piece[:n] == piece[size - 1:])
            ends = np.r_[0, np.cumsum(end - start)]
            words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(block.data[~GAPS[block.data]])]).dictionary_encode()
            word, words = np.asarray(words.indices, np.int64), words.dictionary
            names = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))[word]
            tongue = np.asarray(lang.indices, np.int64)[row]
            seeds = np.array([xxhash.xxh64_intdigest(x) for x in lang.dictionary.to_pylist()], np.uint64)[tongue]
            if frequent is not None:
                spot = _spots(seeds, names, size - 1)
                known = frequent[spot >> 3] >> (spot & 7).astype(np.uint8) & 1 == 1
                fits &= known[:-1] & known[1:]
            at = np.flatnonzero(fits)
            if not len(at):
                continue
            # equal numbers for equal phrases, of words numbered exactly
            key, bound = tongue[at], len(lang.dictionary)
            for k in range(size):
                if bound * len(words) >= 1 << 62:
                    found, key = np.unique(key, return_inverse=True)
                    bound = len(found)
                key, bound = key * len(words) + word[at + k], bound * len(words)
            order = np.argsort(key)
            group = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
            total = np.add.reduceat(np.asarray(times)[row[at]][order], group)
            at = at[order[group]]
            phrase = pc.binary_join_element_wise(*(words.take(pa.array(word[at + k])) for k in range(size)), pa.scalar(b" ", pa.large_binary()))
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(tongue[at])), phrase.cast(pa.binary()), pa.array(total), pa.array(_spots(seeds, names, size)[at] + 1)],
                                             ["lang", "phrase", "n", "spot"])

    found = chunks.select("lang", "chunk", "own", "times").mapInArrow(run, "lang string, phrase binary, n long, spot long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min("spot").alias("spot"))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of all ``spot`` values, as bytes; of fixed size, however many phrases there are."""
    parts = phrases.groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()
    out = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for part in parts:
        out[4096 * (part["part"] - 1):4096 * part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return out


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` is the phrase's number of occurrences, at least ``least``; ``l`` and ``r`` are those of
    its two parts at the cut that gives the lowest ``score``, ``2000000 * a / (l + r)`` rounded
    down (the leftmost such cut); ``n`` is the number of words in the language.  A phrase is left
    out if a longer one of at least ``covered`` percent of its occurrences contains it.

    Phrases do not cross ``.,;:!?`` or line breaks.  Null and empty texts have no words, and a
    null language counts as ``und``.  Repeated rows count each time.
    """
    chunks = saved(parse(docs, longest, lang, text), "chunks")
    found, frequent = [], None
    for size in range(1, longest + 1):
        found.append(saved(count(chunks, size, frequent).where(F.col("n") >= least), "phrases"))
        frequent = _bitmap(found[-1]) if size < longest else None
    known = found[0].select("lang", "phrase", "n")
    candidates = None
    for size, phrases in enumerate(found[1:], 2):
        known = known.union(phrases.select("lang", "phrase", "n"))
        more = phrases.select("lang", "phrase", F.col("n").alias("a"), F.lit(size).alias("size"))
        candidates = more if candidates is None else candidates.union(more)

    whole = F.col("phrase").cast("string")
    begin = lambda k: F.expr(f"cast(substring_index(cast(phrase as string), ' ', {k}) as binary)")
    after = lambda k: F.expr(f"substring(phrase, octet_length(substring_index(cast(phrase as string), ' ', {k})) + 2)")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumn("first", begin("k")).withColumn("rest", after("k"))
    firsts, rests = known.toDF("lang", "first", "l"), known.toDF("lang", "rest", "r")
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    # a longer phrase is at most as frequent as one between, so those longer by one word are enough
    parts = F.explode(F.array(begin("size - 1"), after("1"))).alias("phrase")
    holders = candidates.where("size > 2").select("lang", parts, "a").groupBy("lang", "phrase").agg(F.max("a").alias("holder"))
    free = F.expr(f"holder is null or 100 * cast(holder as decimal(20, 0)) < {covered} * cast(a as decimal(20, 0))")
    kept = scored.join(holders, ["lang", "phrase"], "left").where(free)

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    words = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return best.join(words, "lang").select("lang", "rank", whole.alias("phrase"), "a", "l", "r", "n", "score")
