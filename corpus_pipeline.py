"""From raw documents to token ids: five stages, each working on what the one before kept.

Every stage is a function of a session, the documents and the folder with the
other tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import decontamination, personal_data, quality_classifier, queries, simhash
from kirana.llm.bpe import encode_texts
from kirana.llm.textmap import map_texts
from kirana.session import scratch_path

#: Words that the encoder keeps at hand: few, as its workers still hold memory of the stages before.
REMEMBERED_PARTS = 150_000


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns in ``rest``, so that no name clashes with what an operator adds."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), "text")


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in columns])


def _with_new_text(rows: DataFrame, docs: DataFrame, change: Callable, spans: str) -> DataFrame:
    """Packed rows with ``change(text, spans)`` as text; where it differs, ``n_chars`` (if there is one) follows."""
    def work(texts: list, found: list) -> list:
        made = [change(t, s) if t and s else t for t, s in zip(texts, found)]
        return [made, [new != old for new, old in zip(made, texts)]]

    changed = map_texts(rows, ["rest"], "text", "text string, changed boolean", lambda: work, also=[spans])
    whole = _unpacked(changed.withColumn("rest", F.struct("rest.*", F.col("changed").alias("__changed"))), [*docs.columns, "__changed"])
    if "n_chars" in docs.columns:
        length = F.when(F.col("__changed"), F.length("text")).otherwise(F.col("n_chars"))
        whole = whole.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return whole.select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Every row is judged by its own text, whatever its id; null counts as empty.  Without trusted documents all stay.
    """
    trusted = queries.trusted_documents(spark, sf_dir)
    if trusted.isEmpty():
        return docs
    scored = quality_classifier.score_quality(_packed(docs).select("rest.doc_id", "*"), trusted, ["doc_id", "rest", "text"])
    return _unpacked(scored.where(F.col("score") >= queries.GOOD_SCORE), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: the one with the smallest id, a null id last.

    Rows that share an id are told apart.  Texts without words are near-duplicates of each other.
    """
    path = scratch_path(spark, "numbered-documents")
    # Numbers stay the same once written, so the groups and the rows to keep agree on them.
    _packed(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select("row", "rest.doc_id", "text"), ["row", "doc_id"], id_col="row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.groupBy("component_id").agg(F.min(order).getField("row").alias("row")).select("row")
    return _unpacked(rows.join(kept, "row", "left_semi"), docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and cut shorter benchmark passages out of the others; null texts stay."""
    found = decontamination.find_benchmark_passages(_packed(docs), queries.read_table(spark, sf_dir, "benchmark"), ["rest", "text"])
    clean = found.where(~decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")))
    return _with_new_text(clean, docs, decontamination.cut_words, "hit_spans")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; null texts stay."""
    found = personal_data.find_personal_data(_packed(docs), ["rest", "text"])
    return _with_new_text(found, docs, personal_data.mask, "spans")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their count and digests; null counts as empty."""
    encoded = encode_texts(docs, ["doc_id"], queries.read_tokenizer(), remembered_parts=REMEMBERED_PARTS)
    return queries.with_digests(encoded)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_text),
    ("personal data", mask_personal_data),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order; each result is written as Parquet and read again."""
    docs = queries.read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
