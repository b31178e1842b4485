"""Token ids of a corpus as binary blocks with Elias-Fano document boundaries.

Documents are put in id order and encoded; each block concatenates the ids of
consecutive documents as little-endian integers, without gaps.  The ends of the
documents in a block are an Elias-Fano sequence: the low bits of every end
packed side by side, the high parts in unary, and the positions of every 64th
one bit so that any boundary is found without reading the others.  That takes
about two bits more than log2(ids / documents) per document.

A store is a Parquet dataset with one row per block, so it lives in any storage
that Spark reaches and a lost task rewrites only its own blocks.

Defined cases: null counts as the empty text; every document ends with
``end_id``; rows with equal or null ids keep one entry each.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kirana.llm.word_ids import word_ids

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20
SELECT_EVERY = 64
BLOCK_SCHEMA = ("part int, block int, before long, doc_ids array<long>, width int, ids binary, n_ids long, low_bits int, "
                "low binary, high binary, samples array<long>")


@dataclass
class EliasFano:
    """A non-decreasing sequence of numbers in near-minimal space."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: list[int]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(count, 1)).bit_length() - 1)
        low = ((values[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
        ones = (values >> bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(count, bits, np.packbits(low, bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SELECT_EVERY].tolist())

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        start, end = first * self.low_bits, last * self.low_bits
        data = np.frombuffer(self.low, dtype=np.uint8)[start // 8:-(-end // 8)]
        bits = np.unpackbits(data, bitorder="little")[start % 8:start % 8 + end - start]
        return bits.reshape(-1, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, index: int) -> int:
        """One value, found from the nearest sampled one bit."""
        at = self.samples[index // SELECT_EVERY]
        left = index % SELECT_EVERY
        while left:
            at += 1
            left -= self.high[at // 8] >> (at % 8) & 1
        return int((at - index) << self.low_bits | int(self._low(index, index + 1)[0]))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))
        return (ones - np.arange(self.count)) << self.low_bits | self._low(0, self.count)


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                text_col: str = "text") -> None:
    """Encode the documents with a tokenizer (the text of its file) and write the store to ``path``."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    width = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches):
        from pyspark import TaskContext

        kind = np.dtype(f"<u{width}")
        encode, end, block, before = word_ids(definition.value).encode, np.array([end_id], dtype=kind).tobytes(), 0, 0
        doc_ids: list = []
        pieces: list[bytes] = []
        ends: list[int] = []
        filled = 0

        def close() -> pa.RecordBatch:
            marks = EliasFano.of(np.array(ends, dtype=np.int64))
            row = {"part": TaskContext.get().partitionId(), "block": block, "before": before, "doc_ids": doc_ids, "width": width,
                   "ids": b"".join(pieces), "n_ids": filled, "low_bits": marks.low_bits, "low": marks.low,
                   "high": marks.high, "samples": marks.samples}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(encode(text), dtype="<u4").astype(kind).tobytes()
                doc_ids.append(doc_id)
                pieces += [data, end]
                filled += len(data) // width + 1
                ends.append(filled)
                if filled >= BLOCK_IDS:
                    yield close()
                    doc_ids, pieces, ends, before, filled, block = [], [], [], before + filled, 0, block + 1
        if doc_ids:
            yield close()

    ordered = docs.select(F.col(id_col).cast("long"), F.col(text_col)).repartitionByRange(
        F.col(id_col).asc_nulls_first()).sortWithinPartitions(F.col(id_col).asc_nulls_first(), F.col(text_col))
    ordered.mapInArrow(run, schema=BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def _marks(row: dict) -> EliasFano:
    return EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document, in any order: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # Blocks know the ids before them in their partition; one row per partition tells those before that.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part").alias("written_part"),
        F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_part"))
    schema = pa.schema({"part": pa.int32(), "doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()})

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = _marks(row).all()
                begins = np.concatenate(([0], ends[:-1])).astype(np.int64)
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(begins + row["before"]), pa.array(ends - begins), pa.array(sums, pa.int64())], schema=schema)

    read = blocks.drop("n_ids", "block").mapInArrow(run, from_arrow_schema(schema))
    return read.join(F.broadcast(parts), F.col("part") == F.col("written_part")).select(
        "doc_id", (F.col("start") + F.col("before_part")).alias("start"), "n_tokens", "ids_crc32")


def fetch_ids(spark: SparkSession, path: str, doc_ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The ``ids`` of given documents, with the end id; one row per stored document with that id.

    Only blocks that hold one of them are opened, and each document's place
    there is found without decoding the other boundaries.
    """
    blocks = spark.read.parquet(path)
    places = blocks.select("part", "block", F.posexplode("doc_ids").alias("place", "doc_id")).join(
        doc_ids.select(F.col(id_col).cast("long").alias("doc_id")).distinct(), "doc_id")
    wanted = places.groupBy("part", "block").agg(F.collect_list("place").alias("places"))
    schema = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int64())})

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                marks, ids = _marks(row), np.frombuffer(row["ids"], dtype=f"<u{row['width']}")
                found = [(row["doc_ids"][i], ids[marks.select(i - 1) if i else 0:marks.select(i)].tolist()) for i in row["places"]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return blocks.join(wanted, ["part", "block"]).mapInArrow(run, from_arrow_schema(schema))
