"""Text quality learned from trusted documents and unlabelled ones.

Only good examples are known; all other text is a mixture.  With the share of
good text in the corpus (the class prior), the risk of a classifier on bad text
can be estimated without bad examples: the risk on all text as if it were bad,
less the prior times the same on good text.  That estimate must not fall below
zero; a fit for which it does is too flexible and is regularised further.

A text is described by how it is written (letter cases, symbols, repetition,
lengths), each measure cut into fixed bands.  With a squared loss, the risk
needs only the means and products of the band indicators, so Spark sums them
over every document and the driver solves a system of fixed size.

The prior is estimated from the scores of a first fit: above any score, all text
holds at least the prior times the share of trusted text there.

Defined cases: null and empty texts get the score that their measures give;
without trusted documents every score is 0.5; repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.textmap import map_texts
from kirana.session import scratch_path

#: Upper ends of the bands of every measure that is a share between 0 and 1.
SHARES = np.array([0.0, 0.003, 0.01, 0.02, 0.04, 0.07, 0.12, 0.2, 0.35, 0.6, 0.9])
BANDS = len(SHARES) + 1
MEASURES = 10
WIDTH = BANDS * MEASURES + 1
#: Standard errors allowed for when the share of good text is estimated.
CHANCE = 2.0
RIDGES = [1e-4, 1e-3, 1e-2, 1e-1, 1.0]
#: Added to the ridge, divided by the number of trusted texts: few texts allow only a plain fit.
LEAST_RIDGE = 10.0
SCORE_STEPS = 100
#: Least share of trusted text above a score for the prior's estimate there to count.
LEAST_TAIL = 0.7

_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()?-]")


def measures(text: str | None) -> np.ndarray:
    """The band of each measure of a text."""
    words = (text or "").split()
    n = max(1, len(words))
    chars = max(1, len(text or ""))
    lines = [x for x in (text or "").split("\n") if x.strip()]
    grams = list(zip(words, words[1:], words[2:]))
    values = [
        sum(map(str.isupper, words)) / n,
        len(_SYMBOLS.findall(text or "")) / chars,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(words)) / n,
        1 - len(set(grams)) / max(1, len(grams)),
        1 - len(set(lines)) / max(1, len(lines)),
        Counter(words).most_common(1)[0][1] / n if words else 1.0,
        sum(not w[-1].isalnum() for w in words) / n,
        min(1.0, len(words) / 2000),
        min(1.0, chars / n / 40),
    ]
    return np.searchsorted(SHARES, values, side="left").astype(np.uint8)


def _indicators(bands: list[bytes]) -> np.ndarray:
    """One row of 0 and 1 per text; the last column is always 1."""
    codes = np.frombuffer(b"".join(bands), dtype=np.uint8).reshape(-1, MEASURES).astype(np.int64)
    out = np.zeros((len(codes), WIDTH))
    out[np.arange(len(codes))[:, None], codes + np.arange(MEASURES) * BANDS] = 1
    out[:, -1] = 1
    return out


def _moments(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sums of indicator products over all texts and over the trusted ones."""
    def sums(batches):
        total = np.zeros((2, WIDTH, WIDTH))
        for batch in batches:
            x = _indicators(batch.column(0).to_pylist())
            good = x[np.array(batch.column(1).to_pylist(), dtype=bool)]
            total += np.stack([x.T @ x, good.T @ good])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "amount": total.ravel()})

    cells = described.select("bands", "trusted").mapInArrow(sums, "cell long, amount double")
    rows = cells.groupBy("cell").agg(F.sum("amount").alias("amount")).collect()  # 2 * WIDTH**2 rows at most
    out = np.zeros(2 * WIDTH * WIDTH)
    out[[r["cell"] for r in rows]] = [r["amount"] for r in rows]
    return tuple(out.reshape(2, WIDTH, WIDTH))


def fit(every: np.ndarray, trusted: np.ndarray, prior: float) -> np.ndarray:
    """Weights of least risk whose estimated risk on bad text is not negative."""
    least = LEAST_RIDGE / trusted[-1, -1]
    every, trusted = every / every[-1, -1], trusted / trusted[-1, -1]
    weights = np.zeros(WIDTH)
    for ridge in (least + r for r in RIDGES):
        weights = np.linalg.solve(every + np.diag([ridge] * (WIDTH - 1) + [1e-9]), 2 * prior * trusted[-1] - every[-1])
        as_bad = [(1 + 2 * m[-1] @ weights + weights @ m @ weights) / 4 for m in (every, trusted)]
        if as_bad[0] >= prior * as_bad[1]:
            break
    return weights


def _score(described: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability of good text: the squared loss makes the output 2p - 1."""
    def rate(bands: list) -> list:
        return [np.clip((1 + _indicators(bands) @ weights) / 2, 0, 1) if bands else []]

    # The measures are kept here so that the other columns, texts perhaps, stay out of Python.
    return map_texts(described, described.columns, "bands", "score double", lambda: rate).drop("bands")


def estimate_prior(scored: DataFrame) -> float:
    """Share of good text in the corpus, from the scores of all and of trusted texts.

    At every score, the share of all texts above it over that of trusted ones
    bounds the answer from above.  The least bound counts, with an allowance at
    each for chance, which would otherwise pull it down in small corpora.
    """
    rows = scored.groupBy(F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step")).agg(
        F.count("*").alias("n"), F.sum(F.col("trusted").cast("long")).alias("good")).collect()  # SCORE_STEPS + 1 rows
    steps = sorted(((r["step"], r["n"], r["good"]) for r in rows), reverse=True)
    n, good = (np.cumsum([s[i] for s in steps]) for i in (1, 2))
    every, tail = n / n[-1], good / good[-1]
    every_high = every + CHANCE * np.sqrt(every * (1 - every) / n[-1])
    tail_low = np.maximum(tail - CHANCE * np.sqrt(tail * (1 - tail) / good[-1]), 1e-9)
    return float(np.clip(np.min((every_high / tail_low)[tail >= LEAST_TAIL]), 0.01, 0.99))


def score_quality(docs: DataFrame, trusted_ids: DataFrame, keep: list[str], id_col: str = "doc_id",
                  text_col: str = "text", prior: float | None = None) -> DataFrame:
    """``keep`` columns (with the id) and ``score``, the probability that a text is as good as the trusted ones."""
    path = scratch_path(docs.sparkSession, "text-measures")
    map_texts(docs, keep, text_col, "bands binary", lambda: lambda texts: [[measures(t).tobytes() for t in texts]]
              ).write.parquet(path)
    known = trusted_ids.select(F.col(id_col).alias("__id")).distinct().withColumn("trusted", F.lit(True))
    measured = docs.sparkSession.read.parquet(path)
    described = measured.select(id_col, "bands").join(known, F.col(id_col) == F.col("__id"), "left").select(
        "bands", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    every, trusted = _moments(described)
    if not trusted[-1, -1]:
        return measured.select(*keep, F.lit(0.5).alias("score"))
    if prior is None:
        prior = estimate_prior(_score(described, fit(every, trusted, 0.5)))
    return _score(measured, fit(every, trusted, prior)).select(*keep, "score")
