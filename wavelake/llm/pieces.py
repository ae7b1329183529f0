"""SentencePiece encoding and decoding for byte-pair models, by suffix-array matching.

A text falls into units that no piece spans: a run of spaces with the word after it, or a
line break.  The units a task has not met before are joined into one string whose suffixes
are sorted; each piece of the vocabulary is looked up there by binary search, which gives
all places where it stands.  The places, in order of their end, are then relaxed from left
to right: in a byte-pair encoding the last token of a prefix is the one piece that ends
there and stays apart from the token before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wavelake.llm.blocks import blocks

SPACE = "▁"
#: Units that a worker keeps the encoding of (the first it meets, which are mostly the most
#: frequent), the longest unit kept, and the characters whose suffixes are sorted at once.
KEPT_UNITS, KEPT_LENGTH, SORTED = 250_000, 40, 150_000
#: Pairs of tokens that a worker keeps the answer for.
KEPT_PAIRS = 4_000_000


class Pieces:
    """A byte-pair vocabulary: its pieces with their scores, and the bytes that stand for other characters."""

    def __init__(self, model_file: str):
        """Read the model; its text rules must be those of a model that leaves text as it is."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" a  Åﬁ\n") != f"{SPACE}{SPACE}a{SPACE}{SPACE}Åﬁ\n":
            raise ValueError(f"{model_file} changes the text before it is split, which is not supported")
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        if any(s != int(s) for s in self.score.values()):
            raise ValueError(f"{model_file} is not a byte-pair model")
        if not {c for p in self.ids for c in p} <= self.ids.keys():
            raise ValueError(f"{model_file} lacks characters of its own pieces")
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{model_file} has pieces that span words, which is not supported")
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.written = [p.replace(SPACE, " ").encode() if p in self.ids else b"" for p in map(model.id_to_piece, ids)]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.written[self.unknown] = " ⁇ ".encode()
        self.key = hash((tuple(self.score.items()), tuple(self.written)))

    def __hash__(self) -> int:
        return self.key

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Pieces) and (self.score, self.written) == (other.score, other.written)


class Encoder:
    """Encodes texts with a vocabulary, keeping the encodings of short units."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.longest = max(map(len, pieces.ids))
        order = sorted(pieces.ids)
        self.names = np.array(order)
        self.limits = np.array([p.ljust(self.longest, "\U0010ffff") for p in order])
        self.lengths = np.array([len(p) for p in order])
        self.id_of = np.array([pieces.ids[p] for p in order], np.int32)
        self.unit = re.compile(_unit_pattern(order))
        self.gap = next(c for c in map(chr, range(1, 0x110000)) if not any(c in p for p in pieces.ids))
        self.kept = _Kept()
        self.pairs, self.stay = np.zeros(0, np.int64), np.zeros(0, bool)

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging the characters of two tokens in order of score leaves just these two."""
        parts, score = list(left + right), self.pieces.score
        found = [score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        cut = len(left)
        while found and (best := max(found)) != -np.inf:
            at = found.index(best)
            ends = sum(map(len, parts[:at + 1]))
            if ends == cut:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del found[at]
            if at:
                found[at - 1] = score.get(parts[at - 1] + parts[at], -np.inf)
            if at < len(found):
                found[at] = score.get(parts[at] + parts[at + 1], -np.inf)
        return len(parts) == 2

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stays`` for many pairs of pieces; answers are kept."""
        code = left * len(self.names) + right
        at = np.searchsorted(self.pairs, code)
        new = np.unique(code[(at == len(self.pairs)) | (self.pairs[np.minimum(at, len(self.pairs) - 1)] != code)] if len(self.pairs) else code)
        if len(new):
            if len(self.pairs) > KEPT_PAIRS:
                self.pairs, self.stay = self.pairs[:0], self.stay[:0]
                new = np.unique(code)
            names, n = self.names, len(self.names)
            stay = np.array([self._stays(str(names[c // n]), str(names[c % n])) for c in new.tolist()], bool)
            spots = np.searchsorted(self.pairs, new)
            self.pairs, self.stay = np.insert(self.pairs, spots, new), np.insert(self.stay, spots, stay)
            at = np.searchsorted(self.pairs, code)
        return self.stay[at]

    def learn(self, units: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each unit, as bytes of 32-bit numbers."""
        units = list(units)
        text = self.gap + self.gap.join(units).replace(" ", SPACE) + self.gap
        codes = np.frombuffer((text + self.gap * self.longest).encode("utf-32-le"), np.uint32)
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[:len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"<U{self.longest}")[:, 0]
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.names)
        times = np.searchsorted(suffixes, self.limits, "right") - low
        piece = np.repeat(np.arange(len(times)), times)
        start = order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(piece))]
        end = start + self.lengths[piece]
        size = np.array([len(u) for u in units])
        begin = np.cumsum(size + 1) - size
        # relax the edges of all units side by side, in order of where in its unit an edge ends
        head = begin[np.searchsorted(begin, start, "right") - 1]
        order = np.argsort(end - head, kind="stable")
        piece, start, end, head = piece[order], start[order], end[order], head[order]
        steps = np.searchsorted(end - head, np.arange(1, size.max() + 2))
        last = np.full(len(text) + 1, -1)
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            if a < b:
                left = last[start[a:b]]
                fits = (start[a:b] == head[a:b]) | (left < 0)
                ask = np.flatnonzero(~fits)
                fits[ask] = self._apart(left[ask], piece[a:b][ask])
                last[end[a:b][fits]] = piece[a:b][fits]
        # walk back from each unit's end; a character that is no piece is a token of its own
        token = np.zeros(len(text) + 1, bool)
        at, first = begin + size, begin
        while len(at):
            token[at] = True
            at = at - np.where(last[at] < 0, 1, self.lengths[last[at]])
            at, first = at[at > first], first[at > first]
        at = np.flatnonzero(token)
        ids = self.id_of[last[at]]
        width = np.ones(len(at), np.int64)
        strange = np.flatnonzero(last[at] < 0)
        if len(strange):
            spelled = [self._spelled(text[i - 1]) for i in at[strange].tolist()]
            width[strange] = [len(x) for x in spelled]
            ids = np.repeat(ids, width)
            places = np.repeat((np.cumsum(width) - width)[strange], width[strange])
            ids[places + np.concatenate([np.arange(len(x)) for x in spelled])] = np.concatenate(spelled)
        total = 4 * np.r_[0, np.cumsum(width)]
        low, high = total[np.searchsorted(at, begin, "right")].tolist(), total[np.searchsorted(at, begin + size, "right")].tolist()
        flat = ids.astype(np.int32).tobytes()
        return {u: flat[a:b] for u, a, b in zip(units, low, high)}

    def _spelled(self, character: str) -> list[int]:
        """Token ids of a character that is no piece: its bytes, or else the unknown token."""
        return [self.pieces.bytes[b] for b in character.encode()] if self.pieces.bytes else [self.pieces.unknown]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.unit.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        found, part, size = {}, [], 0
        for unit in set().union(*split).difference(self.kept):
            part.append(unit)
            size += len(unit) + 1
            if size > SORTED:
                found.update(self.learn(part))
                part, size = [], 0
        if part:
            found.update(self.learn(part))
        self.kept.fresh = found
        out = [np.frombuffer(b"".join(map(self.kept.__getitem__, units)), np.int32) for units in split]
        room = KEPT_UNITS - len(self.kept)
        self.kept.update(islice(((u, ids) for u, ids in found.items() if len(u) <= KEPT_LENGTH), max(room, 0)))
        return out


class _Kept(dict):
    """The units kept, and behind them those just found."""

    fresh: dict[str, bytes]

    def __missing__(self, unit: str) -> bytes:
        return self.fresh[unit]


def _unit_pattern(pieces: list[str]) -> str:
    """Pattern of the units of a text; no piece reaches from one unit into the next.

    Units end before a space, around a line break, and before a mark (a character that no
    piece has after anything but marks and spaces) that follows something else.
    """
    marks = {c for p in pieces for c in p if not (c.isalpha() or c.isdecimal()) and c not in (SPACE, "\n")}
    while bad := {b for p in pieces for a, b in zip(p, p[1:]) if b in marks and a not in marks and a != SPACE}:
        marks -= bad
    # the ASCII ones are enough, with those that a piece has before them
    few = {c for c in marks if c.isascii()}
    while more := {a for p in pieces for a, b in zip(p, p[1:]) if b in few and a in marks} - few:
        few |= more
    marks = few
    line = "" if any("\n" in p for p in pieces) else "\n"
    some = re.escape("".join(sorted(marks)))
    lead = f"[{some}]*" if some else ""
    return f" *{lead}[^ {line}{some}]+|" + (f" *[{some}]+|" if some else "") + (f"{line}|" if line else "") + " +"


@lru_cache(1)
def _encoder(pieces: Pieces) -> Encoder:
    """One encoder for all tasks of a worker, so that they share what it keeps."""
    return Encoder(pieces)


def _encoding(pieces: Pieces, text: str, names: list[str]):
    def run(batches):
        encoder = _encoder(pieces)
        for block in blocks(batches, text, 1 << 20):
            ids = encoder.encode([block.text(i).decode() for i in range(block.batch.num_rows)])
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*block.batch.columns, lists], names)

    return run


def _decoding(pieces: Pieces, ids: str, names: list[str]):
    def run(batches):
        written = np.array([*pieces.written, b""], object)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                lists = batch.column(batch.schema.get_field_index(ids))
                flat = np.asarray(lists.flatten().fill_null(-1), np.int64)
                parts = written[np.where((flat < 0) | (flat >= len(written)), -1, flat)].tolist()
                ends = np.cumsum([0, *(n or 0 for n in pc.list_value_length(lists).to_pylist())]).tolist()
                texts = [b"".join(parts[a:b]) for a, b in zip(ends, ends[1:])]
                texts = [t[t[:1] == b" ":].decode(errors="replace") if ok else None for t, ok in zip(texts, lists.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return run


_IDS = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
_DECODED = T.StructField("decoded", T.StringType())


def encode(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to the columns of ``docs``; an input column of that name is replaced.

    A null or empty text has no tokens.  No start or end token is added.
    """
    schema = T.StructType([*docs.drop("token_ids").schema.fields, _IDS])
    return docs.drop("token_ids").mapInArrow(_encoding(pieces, text, schema.names), schema)


def decode(rows: DataFrame, pieces: Pieces, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the token ids; an input column of that name is replaced.

    The space put before the first word is dropped, and bytes that are not UTF-8 become
    U+FFFD.  Null lists give null; null ids and ids outside the vocabulary are skipped.
    """
    schema = T.StructType([*rows.drop("decoded").schema.fields, _DECODED])
    return rows.drop("decoded").mapInArrow(_decoding(pieces, ids, schema.names), schema)


def round_trip(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """``encode`` and ``decode`` in one pass, which needs half the Python workers of two."""
    docs = docs.drop("token_ids", "decoded")
    schema = T.StructType([*docs.schema.fields, _IDS, _DECODED])
    first, second = _encoding(pieces, text, schema.names[:-1]), _decoding(pieces, "token_ids", schema.names)
    return docs.mapInArrow(lambda batches: second(first(batches)), schema)
