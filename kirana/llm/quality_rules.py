"""Text quality by fixed rules and by likeness to trusted text.

The likeness of a document is the mean, over its words and word pairs, of the
logarithm of how much more frequent each is in trusted documents than in the
whole corpus.  Words and pairs are hashed into a fixed number of bins, so both
sides are plain multinomials of that size and no vocabulary is kept.  Every
document at or above the threshold stays; nothing is drawn at random.

Both sides count every document they have.  Everything is built from Spark SQL
functions; a document is read twice and its text is shuffled once, to meet the
trusted ids.  Those grow with the corpus, so they are never broadcast.

Defined cases: null and empty texts have no words, fail the word count rule and
score 0; repeated words count each time; without trusted documents every score
is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.session import cut_lineage

BINS = 8192
#: Lowest mean log-likelihood ratio per word or pair of a document that stays.
THRESHOLD = -0.2
#: Length of the windows that count as repeated text.
REPEAT_WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more.

    Window hashes are sorted with their positions; a repeated one equals a
    neighbour.  Each repeated window covers five words, less where the next begins.
    """
    last = F.size(words) - REPEAT_WINDOW

    def windows(hashes: Column) -> Column:
        return F.sort_array(F.transform(
            F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
            lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)]).alias("h"), i.alias("at"))))

    def starts(found: Column) -> Column:
        equal = F.filter(found, lambda x, i: (x["h"] == F.get(found, i - 1)["h"]) | (x["h"] == F.get(found, i + 1)["h"]))
        return F.sort_array(F.transform(equal, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(REPEAT_WINDOW),
                                                                F.coalesce(F.get(at, i + 1) - x, F.lit(REPEAT_WINDOW)))),
                           F.lit(0), lambda total, x: total + x)

    # Wrapped in one-element arrays so that each list is computed once and then named.
    hashes = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    return F.get(F.transform(F.transform(F.transform(hashes, windows), starts), covered), 0).cast("long")


def with_rules(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns, the ``words`` and the counts that the fixed rules use."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*keep, text.alias("__text"), split_words(text).alias("words"))
    lines = F.filter(F.split("__text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *keep, "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 0).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    return counted.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _bin(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BINS)).cast("int")


def _bins(words: Column) -> Column:
    """The bin of every word and of every pair of neighbours."""
    pairs = F.transform(F.slice(words, 2, F.size(words)), lambda w, i: _bin(F.get(words, i), w))
    return F.concat(F.transform(words, lambda w: _bin(w)), pairs)


def mark_trusted(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as ``__text``, with 1 in ``__trusted`` where its id is a trusted one and null elsewhere."""
    chosen = trusted_ids.select(id_col).where(F.col(id_col).isNotNull()).distinct().withColumn("__trusted", F.lit(1))
    # Only the ids are held in memory; a merge join would sort the texts, and spill them where they are many.
    return docs.select(id_col, F.col(text_col).alias("__text")).join(chosen.hint("shuffle_hash"), id_col, "left")


def learn_weights(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log-likelihood ratio of each bin: trusted against all documents, each bin counted once more."""
    words = mark_trusted(docs, trusted_ids, id_col, text_col).select("__trusted", split_words(F.col("__text")).alias("words"))
    bins = words.select("__trusted", F.explode(_bins(F.col("words"))).alias("bin"))
    counts = cut_lineage(bins.groupBy("bin").agg(F.count("*").alias("raw"), F.count("__trusted").alias("trusted")))
    every = docs.sparkSession.range(BINS).select(F.col("id").cast("int").alias("bin")).join(counts, "bin", "left").select(
        "bin", (F.coalesce("raw", F.lit(0)) + 1).alias("raw"), (F.coalesce("trusted", F.lit(0)) + 1).alias("trusted"))
    total = every.agg(F.sum("raw").alias("all_raw"), F.sum("trusted").alias("all_trusted"))
    totals = total.first()
    if totals["all_trusted"] == BINS:
        return [0.0] * BINS
    ratio = F.log(F.col("trusted") / totals["all_trusted"]) - F.log(F.col("raw") / totals["all_raw"])
    return [row[0] for row in every.orderBy("bin").select(ratio).collect()]  # BINS rows, whatever the corpus


def score_documents(docs: DataFrame, weights: list[float], keep: list[str], text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """``keep`` columns, rule counts, ``base_failed``, ``likeness`` and the verdict ``kept``."""
    table = F.lit(weights)
    rated = with_rules(docs, keep, text_col).withColumn("__bins", _bins(F.col("words")))
    total = F.aggregate("__bins", F.lit(0.0), lambda s, b: s + F.get(table, b))
    return rated.withColumn("likeness", F.coalesce(F.try_divide(total, F.size("__bins")), F.lit(0.0))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= threshold)).drop("__bins", "words")
