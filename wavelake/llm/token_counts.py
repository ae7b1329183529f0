"""Token counts of whole texts with a SentencePiece model, without keeping the tokens.

Texts are encoded in batches of about equal bytes.  A long text is split where no piece of
the model can reach across, so the counts of its parts add up to that of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wavelake.llm.blocks import blocks

SPACE = "▁"
#: Bytes of text that are encoded at once, and characters after which a text is split.
BATCH_BYTES, PART = 1 << 20, 1 << 16


class Counter:
    """Counts tokens with a model that is given as the bytes of its file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i)]
        plain = self.model.normalize(" a  b\n") == f"{SPACE}{SPACE}a{SPACE}{SPACE}b\n"
        joined = any(SPACE in p.lstrip(SPACE) for p in pieces)
        # a text is cut at a space after a word: the next part's own leading space stands for it
        self.cut = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL) if plain and not joined else None
        # or before a character that no piece has after another one; that part's leading space is one token too many
        inner = {c for p in pieces for c in p[1:]}
        self.alone = re.compile(f"(?<=[^ {SPACE}])[^ {SPACE}{re.escape(''.join(sorted(inner)))}]") if self.cut and SPACE in pieces else None

    def parts(self, text: str) -> Iterator[tuple[str, int]]:
        """Parts of about ``PART`` characters or more, and what to add to each one's count."""
        at = extra = 0
        while self.cut and len(text) - at > PART:
            space = self.cut.search(text, at + PART)
            alone = self.alone and self.alone.search(text, at + PART, space.start() if space else len(text))
            if alone:
                yield text[at:alone.start()], extra
                at, extra = alone.start(), -1
            elif space:
                yield text[at:space.start()], extra
                at, extra = space.end(), 0
            else:
                break
        yield text[at:], extra

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        parts = [(i, part, extra) for i, text in enumerate(texts) for part, extra in self.parts(text)]
        found = self.model.encode([part for _, part, _ in parts], num_threads=1)
        out = np.zeros(len(texts), np.int64)
        np.add.at(out, [i for i, _, _ in parts], [len(ids) + extra for ids, (_, _, extra) in zip(found, parts)])
        return out


@lru_cache(1)
def _counter(model: bytes) -> Counter:
    return Counter(model)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to the columns of ``docs``; input columns of these names are replaced.

    Tokens are those the model gives for the whole text, without begin or end tokens.  A null
    text counts as empty.  The model file is read here and sent to the executors.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.drop("n_bytes", "n_tokens")
    names = [*docs.columns, "n_bytes", "n_tokens"]

    def run(batches):
        counter = _counter(model)
        for block in blocks(batches, text, BATCH_BYTES):
            counts = counter.count([block.text(i).decode(errors="replace") for i in range(block.batch.num_rows)])
            yield pa.RecordBatch.from_arrays([*block.batch.columns, pa.array(np.diff(block.offsets)), pa.array(counts)], names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]))
