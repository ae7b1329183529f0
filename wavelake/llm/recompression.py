"""Removal of long word sequences that an earlier document already holds.

Words become symbols, and rounds of recompression replace runs of one symbol and pairs of
neighbouring symbols by new ones.  A symbol's name is a hash of what it stands for, and
whether two symbols pair depends on them alone, so every task gives equal text equal
names without a shared dictionary.  Around a window's edges the naming depends on what
stands outside; which symbols are free of that follows from the window's own words.  The
highest such symbol is the window's anchor, hence equal windows always have equal anchors.

Spark groups the anchors: windows whose anchor no other document has are done.  The rest
are compared as whole word sequences (96-bit hashes), each against the smallest document
that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.llm.blocks import Block, blocks, mix, range_hashes, word_hashes

ROUNDS = 9
LONGEST = 24
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_OTHER_BASE = 0xC2B2AE3D27D4EB4F
_ADDED = ("n_words", "n_removed", "kept_text")


def anchors(names: np.ndarray, first: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window of ``window`` words that begins at ``starts``.

    ``names`` are the words' hashes, ``first`` the positions at which documents begin.
    """
    head = np.zeros(len(names), bool)
    head[first[first < len(names)]] = True
    size = np.ones(len(names), np.int32)
    anchor = names[starts]
    live, low, high = np.arange(len(starts)), starts, starts + window
    for level in range(ROUNDS + 1):
        if level == 0:  # runs of one word
            joined = (names[1:] == names[:-1]) & ~head[1:]
            begins = np.flatnonzero(np.r_[True, ~joined])
            place = np.cumsum(np.r_[True, ~joined]) - 1
            count = np.diff(np.r_[begins, len(names)])
            size = count.astype(np.int32)
            names = np.where(count > 1, mix(names[begins] * _PAIR + count.astype(np.uint64)), names[begins])
            low, high = place[low] + 1, place[high - 1]
        else:  # pairs: a symbol whose bit is 0 followed by one whose bit is 1
            second = (names >> np.uint64(level)) & np.uint64(1) == 1
            open_ = size < LONGEST
            joined = ~second[:-1] & second[1:] & ~head[1:] & (size[:-1] + size[1:] <= LONGEST)
            low = low + (second[low] & open_[low])
            high = high - (~second[high - 1] & open_[high - 1])
            keep = np.r_[True, ~joined]
            place = np.r_[np.cumsum(keep) - 1, keep.sum()]
            low, high = place[low], place[high]
            left = np.flatnonzero(joined)
            names, size = names.copy(), size.copy()
            names[left] = mix(names[left] * _PAIR + names[left + 1])
            size[left] += size[left + 1]
            begins = np.flatnonzero(keep)
            names, size = names[begins], size[begins]
        head = head[begins]
        inside = low < high
        live, low, high = live[inside], low[inside], high[inside]
        if not len(live):
            break
        anchor[live] = names[low]
    return anchor


class _Windows:
    """The words of a block and its windows of ``window`` words."""

    def __init__(self, block: Block, window: int):
        self.begin, self.end, self.first = block.words()
        self.names = word_hashes(block.data, self.begin, self.end)
        self.window = window
        room = np.maximum(np.diff(self.first) - window + 1, 0)
        self.row = np.repeat(np.arange(len(room)), room)
        self.at = np.arange(len(self.row)) - np.repeat(np.cumsum(room) - room, room) + self.first[:-1][self.row]

    def anchors(self) -> np.ndarray:
        return anchors(self.names, self.first[:-1], self.at, self.window) if len(self.at) else np.zeros(0, np.uint64)

    def hashes(self, base: int = _OTHER_BASE) -> np.ndarray:
        return range_hashes(self.names, self.at, self.at + self.window, base)


def _listed(block: Block, column: str, row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether each ``key`` stands in its row's list in ``column``."""
    lists = block.batch.column(block.batch.schema.get_field_index(column))
    lengths = np.array([0 if n is None else n for n in pc.list_value_length(lists).to_pylist()], np.int64)
    values = np.asarray(lists.flatten(), np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    tie = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(key ^ mix(row.astype(np.uint64) * tie), values ^ mix(owner * tie))


def _asks(ids: np.ndarray, key: np.ndarray, check: np.ndarray, any_other: bool) -> pa.RecordBatch:
    """One row per document and key; of a block's documents with a key, the smallest asks for all.

    The others are settled here (``known``); they get a group of their own, marked by a
    negative ``check``, so a key that very many documents hold makes few rows in one group.
    ``key`` is null where it equals ``spot``.
    """
    order = np.lexsort((ids, key))
    ids, key, check = ids[order], key[order], check[order]
    new_key = np.r_[True, key[1:] != key[:-1]]
    fresh = new_key | np.r_[True, ids[1:] != ids[:-1]]
    ids, key, check, new_key = ids[fresh], key[fresh], check[fresh], new_key[fresh]
    known = ~new_key
    if any_other:
        known[:-1] |= ~new_key[1:]
    spot = np.where(new_key, key, mix(key ^ mix(ids.astype(np.uint64))))
    return pa.RecordBatch.from_arrays(
        [pa.array(spot.view(np.int64)), pa.array(np.where(new_key, check, -1).astype(np.int32)), pa.array(ids),
         pa.array(key.view(np.int64), mask=new_key), pa.array(known)], ["spot", "check", "id", "key", "known"])


_ASK = "spot long, check int, id long, key long, known boolean"


def _settled(asks: DataFrame, any_other: bool, name: str) -> DataFrame:
    """Per document the keys that another (or only a smaller) document holds too."""
    group = Window.partitionBy("spot", "check").orderBy("id")
    other = (F.lag("id").over(group).isNotNull() | F.lead("id").over(group).isNotNull()) if any_other else F.rank().over(group) > 1
    return asks.withColumn("held", F.col("known") | other).where("held").groupBy(F.col("id").alias("_owner")).agg(F.collect_list(F.coalesce("key", "spot")).alias(name))


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text: str = "text",
                   partitions: int | None = None) -> DataFrame:
    """Drop every word covered by a window of words that also starts in a document with a smaller id.

    Words are what ASCII white space separates.  Adds ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one space) to the columns of ``docs``; input
    columns of these names are replaced.  A null text has no words.  Rows without an id
    keep all their words and count as no earlier document; rows that share an id count as
    one document.  Repeated windows inside one document stay.
    """
    spark = docs.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop(*_ADDED, "_shared", "_held", "_owner")
    dealt = docs.repartition(parts, id_column)
    names = [*docs.columns, *_ADDED]

    def ids_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
        column = block.batch.column(block.batch.schema.get_field_index(id_column)).cast(pa.int64())
        return np.asarray(column.fill_null(0)), np.asarray(column.is_valid())

    def ask_anchors(batches):
        for block in blocks(batches, text):
            words, (ids, valid) = _Windows(block, window), ids_of(block)
            use = valid[words.row]
            key = words.anchors()[use]
            if len(key):
                yield _asks(ids[words.row[use]], key, np.zeros(len(key)), True)

    def ask_windows(batches):
        found = (batch.filter(batch.column(batch.schema.get_field_index("_shared")).is_valid()) for batch in batches)
        for block in blocks(found, text):
            words, (ids, _) = _Windows(block, window), ids_of(block)
            use = _listed(block, "_shared", words.row, words.anchors())
            if use.any():
                other = words.hashes(0xA0761D6478BD642F)[use] >> np.uint64(33)
                yield _asks(ids[words.row[use]], words.hashes()[use], other, False)

    def cut(batches):
        for block in blocks(batches, text):
            words = _Windows(block, window)
            gone = np.zeros(len(words.names) + 1, np.int32)
            use = _listed(block, "_held", words.row, words.hashes())
            np.add.at(gone, words.at[use], 1)
            np.add.at(gone, words.at[use] + window, -1)
            gone = np.cumsum(gone)[:-1] > 0
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
            kept = []
            for i, n in enumerate(removed):
                found = block.text(i).split()
                if n:
                    found = [found[k] for k in np.flatnonzero(~gone[words.first[i]:words.first[i + 1]])]
                kept.append(b" ".join(found))
            columns = [c for c, f in zip(block.batch.columns, block.batch.schema) if f.name != "_held"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(words.first)), pa.array(removed.astype(np.int64)), pa.array(kept, pa.binary()).cast(pa.string())], names)

    shared = _settled(docs.select(id_column, text).mapInArrow(ask_anchors, _ASK), True, "_shared")
    # a left join like the last one, so that both read the same shuffle of the texts
    asked = dealt.join(shared, dealt[id_column] == shared["_owner"], "left").drop("_owner").mapInArrow(ask_windows, _ASK)
    held = _settled(asked, False, "_held")
    out = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return dealt.join(held, dealt[id_column] == held["_owner"], "left").drop("_owner").mapInArrow(cut, out)
