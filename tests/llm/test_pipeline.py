"""Every stage of the corpus pipeline on small tables with null and repeated ids, clashing names and few columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

PASSAGE = " ".join(f"quiz{i}" for i in range(14))
ROW = "doc_id long, text string, n_words string, spans string, score string, row string"


def good_text(seed: int) -> str:
    rng = random.Random(seed)
    return ". ".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(9)) for _ in range(8)) + "."


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (None, PASSAGE), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def run(spark, stage, folder, rows):
    docs = spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], ROW)
    made = stage(spark, docs, folder)
    assert made.columns == docs.columns and stage(spark, docs.where("false"), folder).count() == 0
    found = made.collect()
    assert all((r.n_words, r.spans, r.score, r.row) == ("a", "b", "c", "d") for r in found)
    return sorted(((r.doc_id, r.text) for r in found), key=str)


def test_quality_stage_judges_each_row_by_its_text(spark, folder):
    good, junk = [(i, good_text(i)) for i in range(150)], "SPAM### " * 60
    rows = [*good, *[(1000 + i, junk) for i in range(40)], (None, junk), (None, good_text(900)), (7, junk), (7, good_text(7))]
    kept = run(spark, pipeline.keep_good_text, folder, rows)
    assert not [t for _, t in kept if t == junk] and len(kept) >= 0.97 * 152


def test_one_row_of_each_group_stays(spark, folder):
    same, other = good_text(1), good_text(2)
    rows = [(None, same), (5, same), (5, same), (9, same + " "), (None, other), (None, other), (3, None), (4, "")]
    assert run(spark, pipeline.keep_one_of_each_group, folder, rows) == sorted([(5, same), (None, other), (3, None)], key=str)


def test_benchmark_text_goes(spark, folder):
    text = good_text(3)
    rows = [(1, PASSAGE), (None, f"{text} {PASSAGE} {text * 8}"), (2, None), (2, text)]
    kept = run(spark, pipeline.remove_benchmark_text, folder, rows)
    assert len(kept) == 3 and not any(PASSAGE in (t or "") for _, t in kept) and (2, text) in kept and (2, None) in kept


def test_personal_data_is_masked_and_lengths_follow(spark, folder):
    # Invented addresses.
    assert run(spark, pipeline.mask_personal_data, folder, [(None, "to a@mail.example.com now"), (1, None), (1, "none")]) == sorted(
        [(None, "to <email> now"), (1, None), (1, "none")], key=str)
    docs = spark.createDataFrame([(1, "b@mail.example.com", 99), (2, "plain", 77)], "doc_id long, text string, n_chars int")
    assert {r.doc_id: r.n_chars for r in pipeline.mask_personal_data(spark, docs, folder).collect()} == {1: 7, 2: 77}
