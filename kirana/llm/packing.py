"""Pack the token ids of texts into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss.  Each Spark task fills one sequence after another from a pool of
waiting texts.  Next comes the text that fits and whose needs have the greatest
dot product with the room left, both as shares of the limits: what is scarce in
a sequence counts little, so texts that need much of the rest come first.  When
no text fits whole, one is cut to fill the rest.

A sequence that isn't full is shortened to a power of two and what is cut off
goes back to the pool, so nothing is padded; with ``cut`` off, texts within the
limits stay whole and their sequences end where they end.

Nothing is shuffled, and a task holds ``POOL`` texts at most.  Defined cases:
null counts as the empty text; every text ends with ``end_id``, which bears
loss; rows with equal or null ids are packed one by one; no rows give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kirana.llm.word_ids import word_ids

#: Texts that a task chooses among.
POOL = 256
#: Pieces sent back to Spark at once.
ROWS = 512
PIECE_COLUMNS = "start long, length long, ids binary, text_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


@dataclass
class Example:
    """A waiting text: its ids from ``start`` on are still to be placed; those before ``loss_from`` bear no loss."""

    key: object
    ids: np.ndarray
    loss_from: int = 0
    start: int = 0

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids) - self.start, 1, len(self.ids) - max(self.start, self.loss_from)

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """How many ids fit into the given room."""
        free = max(self.loss_from - self.start, 0)
        return min(tokens, free + loss_tokens, len(self.ids) - self.start)


Piece = tuple[Example, int, int]


class Packer:
    """Sequences of pieces of the examples given to ``add``."""

    def __init__(self, limits: Limits, cut: bool = True):
        self.cut = cut
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.waiting: list[Example] = []
        self.needs = np.zeros((0, 3))

    def add(self, examples: list[Example]) -> None:
        self.waiting += examples
        self.needs = np.concatenate([self.needs, np.array([e.needs() for e in examples], dtype=float).reshape(-1, 3)])

    def _choose(self, room: np.ndarray, among: np.ndarray) -> int:
        """The waiting example in ``among`` with the greatest dot product of needs and room left, as shares of the limits."""
        return int(among[np.argmax(self.needs[among] @ (room / self.limits ** 2))])

    def next_sequence(self) -> list[Piece]:
        room, pieces, filled = self.limits.copy(), [], 0
        unplaced = np.ones(len(self.waiting), dtype=bool)
        while room[0] >= 1 and room[1] >= 1:
            fits = unplaced & (self.needs <= room).all(axis=1)
            if not pieces and not fits[unplaced].all():
                # A text beyond the limits of a whole sequence is divided in any case, and begins one.
                among = unplaced & ~fits
            else:
                among = fits if fits.any() or not self.cut else unplaced
            if not among.any():
                break
            at = self._choose(room, np.flatnonzero(among))
            example = self.waiting[at]
            length = example.longest(int(room[0]), int(room[2]))
            if not length:
                break
            pieces.append((example, example.start, length))
            before = example.needs()[2]
            example.start += length
            filled += length
            room -= (length, 1, before - max(example.needs()[2], 0))
            if example.start == len(example.ids):
                unplaced[at] = False
            else:
                self.needs[at] = example.needs()
                break
        if self.cut and filled < self.limits[0]:
            self._shorten(pieces, filled, unplaced)
        self.waiting = [e for e, keep in zip(self.waiting, unplaced) if keep]
        self.needs = self.needs[unplaced]
        return pieces

    def _shorten(self, pieces: list[Piece], filled: int, unplaced: np.ndarray) -> None:
        """Give back what lies beyond the greatest power of two."""
        extra = filled - (1 << filled.bit_length() - 1)
        places = {id(e): i for i, e in enumerate(self.waiting)}
        while extra:
            example, start, length = pieces.pop()
            back = min(extra, length)
            extra -= back
            example.start -= back
            at = places[id(example)]
            unplaced[at], self.needs[at] = True, example.needs()
            if back < length:
                pieces.append((example, start, length - back))


def _sequences(examples: Iterator[Example], packer: Packer) -> Iterator[list[Piece]]:
    """All examples in sequences, keeping the pool full until none is left to add."""
    fresh: list[Example] = []
    for example in examples:
        fresh.append(example)
        if len(packer.waiting) + len(fresh) >= POOL:
            packer.add(fresh)
            fresh = []
            while len(packer.waiting) >= POOL:
                yield packer.next_sequence()
    packer.add(fresh)
    while packer.waiting:
        yield packer.next_sequence()


def pack_texts(docs: DataFrame, id_col: str, tokenizer: str, end_id: int, limits: Limits = Limits(), text_col: str = "text",
               prompt_col: str | None = None, cut: bool = True) -> DataFrame:
    """One row per piece: the text's id, where the piece lies in the text's ids and in its sequence, and its ids.

    ``tokenizer`` is the text of a tokenizer file.  The ids of ``prompt_col`` come before those of the text and bear
    no loss.  ``ids`` holds little-endian unsigned 32-bit numbers, ``text_tokens`` how many the whole text has.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([docs.schema[id_col], *T._parse_datatype_string(PIECE_COLUMNS).fields])
    arrow_schema = to_arrow_schema(schema)
    end = np.array([end_id], dtype="<u4").tobytes()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        encode = word_ids(definition.value).encode
        for batch in batches:
            for key, text, prompt in zip(batch.column(0), batch.column(1), batch.column(2)):
                first = encode(prompt.as_py())
                yield Example(key.as_py(), np.frombuffer(first + encode(text.as_py()) + end, dtype="<u4"), len(first) // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows = TaskContext.get().partitionId() << 33, []
        for pieces in _sequences(read(batches), Packer(limits, cut)):
            offset = 0
            for example, start, length in pieces:
                rows.append((example.key, start, length, example.ids[start:start + length].tobytes(), len(example.ids),
                             number, offset))
                offset += length
            number += 1
            if len(rows) >= ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return docs.select(F.col(id_col), F.col(text_col).alias("__text"), prompt.alias("__prompt")).mapInArrow(run, schema)
