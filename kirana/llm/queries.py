"""The operators applied to the ``documents`` table of a folder.

Each function takes a session and the folder of the tables and returns one row
per document: its id and a compact digest of what the operator made of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import (decontamination, licences, packing, personal_data, quality_classifier, quality_rules, repeats, sharding,
                        simhash, token_store)
from kirana.llm.bpe import encode_texts
from kirana.session import scratch_path

#: Byte-level BPE definition, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: BPE definition with word ends, in the same folder.
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Least score of a document that counts as good text.
GOOD_SCORE = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def read_tokenizer(name: str = TOKENIZER_FILE, folder: str | None = None) -> str:
    """The text of a tokenizer file: a few megabytes, whatever the corpus."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over 16 shards of equal row count."""
    text = F.col("text")
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], shards=16, seed=20240229)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def scan_document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document's own sentences declare."""
    found = licences.scan_licences(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.array_join("licences", ",").alias("licences"),
                        F.size("licences").alias("n_licences"), F.array_join("sentence_ids", ",").alias("sentence_ids"))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), ["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def store_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to a token store and report each document as read back from it."""
    path = scratch_path(spark, "token-store")
    token_store.write_store(read_table(spark, sf_dir, "documents"), path, read_tokenizer(), END_ID)
    return token_store.read_store(spark, path)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), ["doc_id"], read_tokenizer())
    return with_digests(encoded).drop("ids")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Encoded documents with the number of their ids and a digest of them."""
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          "decoded_sha256", "ids")


def find_contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for measuring and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of the documents labelled as good text, without those set aside."""
    labels = read_table(spark, sf_dir, "labels")
    return labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id")


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being good text, learned from trusted and unlabelled documents."""
    scored = quality_classifier.score_quality(
        read_table(spark, sf_dir, "documents"), trusted_documents(spark, sf_dir), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's rule counts, its likeness to trusted text and whether it stays."""
    docs = read_table(spark, sf_dir, "documents")
    weights = quality_rules.learn_weights(docs, trusted_documents(spark, sf_dir))
    return quality_rules.score_documents(docs, weights, ["doc_id"])


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    return repeats.repeat_digests(read_table(spark, sf_dir, "documents"))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data; counts and digest cover what its form alone shows."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"), ["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_texts(read_table(spark, sf_dir, "documents"), "doc_id", read_tokenizer(WORD_TOKENIZER_FILE), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("text_tokens").alias("doc_tokens"), "sequence_id", "offset")
