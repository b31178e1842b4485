"""Each corpus operator on small rows, odd ones included, against a plain model of the same rule."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kirana.llm import (components, decontamination, licences, personal_data, quality_classifier, quality_rules, queries,
                        repeats, sharding, simhash, token_store)
from kirana.llm.bpe import PrefixBpe
from kirana.session import cut_lineage, scratch_path

SCHEMA = "doc_id long, text string, shard string, n_words string"


def documents(spark, texts):
    """Documents with two further columns whose names clash with what the operators add."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", "  \n", "one", "a b c", "a b c", "é ß 日本 " * 3, "word " * 3000]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 17, 100])
def test_permutation_covers_every_number_once(spark, count):
    p = sharding.FeistelPermutation.for_count(spark, count, seed=5)
    rows = spark.range(count).select("id", p.forward(F.col("id")).alias("to")).select(
        "id", "to", p.inverse(F.col("to")).alias("back")).collect()
    assert sorted(r.to for r in rows) == list(range(count))
    assert all(r.back == r.id for r in rows)


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 40 if i else None,) for i in range(50)], "doc_id long")
    placed = sharding.shuffle_into_shards(rows, ["doc_id"], shards=7, seed=1).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert {len(x) for x in slots.values()} <= {7, 8}
    assert all(x == list(range(len(x))) for x in slots.values())


def test_licence_sentences_must_come_in_rule_order(spark):
    grant, notice = licences.SENTENCES["mit-grant"][0], licences.SENTENCES["mit-notice"][0]
    texts = [*ODD, f"x\n{grant}\n{notice}", f"{notice} {grant}", "Some text. Licensed under CC BY-NC 4.0.\nmore"]
    found = {r.doc_id: r.licences for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[]] * len(ODD) + [["MIT"], [], ["CC-BY-NC-4.0"]]


def test_wrapped_licence_headers_are_recognised(spark):
    def header(names, mark, first="Copyright (c) 2020 The authors"):
        paragraphs = [textwrap.wrap(licences.SENTENCES[n][0], 70) for n in names]
        return "\n".join(mark + line for line in [first, *[x for p in paragraphs for x in [*p, ""]]]) + "\ncode()"

    texts = [header(["mit-grant", "mit-notice"], " * "), header(["bsd-grant", "bsd-source", "bsd-binary"], "# "),
             header(["isc-grant"], ""), header(["gpl-grant-3", "gpl-copy"], "// "), header(["mpl2"], "-- "),
             header(["apache2-grant", "apache2-copy"], "\t"), header(["mit-notice", "mit-grant"], " * "), "\n" * 100_000]
    found = {r.doc_id: r.licences for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [
        ["MIT"], ["BSD-2-Clause"], ["ISC"], ["GPL-3.0-or-later"], ["MPL-2.0"], ["Apache-2.0"], [], []]


def test_fingerprint_links_equal_all_pairs(spark):
    rng = random.Random(2)
    values = {0, -1}
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {(base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))) - (1 << 63) for _ in range(4)}
    values = sorted(values)
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(rows).collect()
    assert len(links) == len(want) and {(r.a, r.b) for r in links} == want


@pytest.mark.parametrize("distance", range(5))
def test_every_close_pair_shares_a_posting(distance):
    choices = simhash.posting_positions(distance)
    assert all(any(not set(c) & set(bad) for c in choices) for bad in itertools.combinations(range(8), distance))


def test_tally_removes_pairs_with_too_few_equal_bytes(spark):
    # The second value differs from zero in three bytes, the third in two bits of two bytes.
    rows = spark.createDataFrame([(0,), (0x010101,), (0x0101,)], "fingerprint long")
    met = {(r.a, r.b) for r in simhash.meeting_pairs(rows).collect()}
    assert (0, 0x010101) in met
    assert {(r.a, r.b) for r in simhash.fingerprint_links(rows).collect()} == {(0, 0x0101), (0x0101, 0x010101)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 120)] + [(7, 7)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicates(documents(spark, ODD), ["doc_id"]).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.read_tokenizer()


def test_prefix_bpe_equals_the_library(tokenizer):
    ours, theirs = PrefixBpe(tokenizer), Tokenizer.from_str(tokenizer)
    for text in [*ODD[1:], "don't  stop\n now ", " a", "x<|endoftext|> y", "\x1cq \x85z", "🎉 🎉x 12 3", "\t  tab"]:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_last_stage_returns_the_ids_of_every_document(spark, tokenizer):
    rows = {r.doc_id: r for r in corpus_pipeline.encode(spark, documents(spark, ODD), "").collect()}
    for i, text in enumerate(ODD):
        ids = Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_store_reads_back_what_was_written(spark, tokenizer):
    path = scratch_path(spark, "store-test")
    token_store.write_store(documents(spark, ODD), path, tokenizer, end_id=2)
    rows = sorted(token_store.read_store(spark, path).collect(), key=lambda r: r.doc_id)
    sizes = [len(Tokenizer.from_str(tokenizer).encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD]
    assert [r.n_tokens for r in rows] == sizes
    assert [r.start for r in rows] == [sum(sizes[:i]) for i in range(len(sizes))]
    whole = [[*Tokenizer.from_str(tokenizer).encode(t or "", add_special_tokens=False).ids, 2] for t in ODD]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in whole]
    wanted = spark.createDataFrame([(0,), (6,), (7,), (7,), (99,)], "doc_id long")
    assert {r.doc_id: r.ids for r in token_store.fetch_ids(spark, path, wanted).collect()} == {i: whole[i] for i in (0, 6, 7)}


def test_elias_fano_selects_every_value():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000, 500))
    marks = token_store.EliasFano.of(values)
    assert marks.all().tolist() == values.tolist() == [marks.select(i) for i in range(500)]


def test_benchmark_passages_are_found_and_cut(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    texts = [*ODD, f"Start, {passage.upper()}! end", "short item here", "w1 w2 w3"]
    items = spark.createDataFrame([(1, passage), (2, "Short ITEM"), (3, None), (4, "..")], "item_id long, text string")
    rows = decontamination.find_benchmark_passages(documents(spark, texts), items, ["doc_id"]).collect()
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in rows}
    assert [found[i] for i in range(len(texts))] == [(0, [])] * len(ODD) + [(15, ["1"]), (2, ["2"]), (0, [])]
    spans = next(r.hit_spans for r in rows if r.doc_id == len(ODD))
    assert decontamination.cut_words(texts[len(ODD)], spans) == "Start, ! end"


def test_repeats_equal_a_plain_scan(spark):
    rng = random.Random(4)
    passages = [[rng.choice("abcdefgh") for _ in range(30)] for _ in range(3)]
    texts = [" ".join([str(rng.random()) for _ in range(5)] + rng.choice(passages)[rng.randrange(9):]
                      + [rng.choice("xyz")] * rng.randrange(40)) for _ in range(30)] + ODD
    seen, want = {}, []
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = {k for s in range(len(words) - 19)
                if seen.setdefault(tuple(words[s:s + 20]), (i, s)) != (i, s) for k in range(s, s + 20)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(map(tuple, repeats.remove_repeats(documents(spark, texts)).collect())) == want


def test_weights_equal_plain_counts(spark):
    texts = [*ODD, "good words here good", "bad words there"]
    docs = documents(spark, texts)
    trusted = spark.createDataFrame([(4,), (8,), (8,), (None,), (999,)], "doc_id long")
    bins = {r.doc_id: r.bins for r in docs.select("doc_id", quality_rules._bins(
        quality_rules.split_words(F.col("text"))).alias("bins")).collect()}
    raw, good = np.ones(quality_rules.BINS), np.ones(quality_rules.BINS)
    for i, found in bins.items():
        for b in found:
            raw[b] += 1
            good[b] += i in (4, 8)
    want = np.log(good / good.sum()) - np.log(raw / raw.sum())
    assert np.allclose(quality_rules.learn_weights(docs, trusted), want)


def test_trusted_ids_are_never_broadcast(spark, capsys):
    docs = documents(spark, ["a b", "c d", None])
    marked = quality_rules.mark_trusted(docs, docs.where("doc_id = 1").select("doc_id"))
    marked.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(r["__text"], r["__trusted"]) for r in marked.collect()} == {("a b", None), ("c d", 1), (None, None)}


def test_rule_counts_and_verdict(spark):
    texts = [*ODD, "a b c d e f a b c d e g", "x #\nx #\n\n y"]
    rows = quality_rules.with_rules(documents(spark, texts), ["doc_id"]).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found[0] == (0, 0, 0, 0, 0) and found[7] == (3000, 12000, 0, 0, 3000)
    assert found[8] == (12, 12, 0, 0, 10) and found[9] == (5, 5, 2, 1, 0)


def test_unlabelled_junk_scores_below_trusted_text(spark):
    rng = random.Random(1)
    good = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)) for _ in range(200)]
    junk = [" ".join(["SPAM###"] * 60) for _ in range(60)]
    docs = documents(spark, good + junk + ODD)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(
        docs, docs.where("doc_id < 100").select("doc_id"), ["doc_id"]).collect()}
    assert len(scores) == 268 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(100, 200)) > max(scores[i] for i in range(200, 260))


def test_rounds_store_only_what_they_add(spark, monkeypatch):
    # Invented values: those of kind "phone" make one pattern good, and its other value the next.
    known = [(f"v{i}", ["call"], "phone") for i in range(4)]
    chain = [("w", ["call", "ring"], None), *[(f"v{i}", ["ring"], None) for i in range(3)], ("x", ["ring"], None)]
    places = spark.createDataFrame(known + chain, "value string, patterns array<string>, kind string")
    stored = []

    def store(rows):
        stored.append(cut_lineage(rows))
        return stored[-1]

    monkeypatch.setattr(personal_data, "cut_lineage", store)
    values = [r.value for r in personal_data.reveal(places).collect()]
    assert sorted(values) == ["v0", "v1", "v2", "v3", "w", "x"]
    assert sum(s.where("value = 'v0'").count() for s in stored if "pattern" not in s.columns) == 1


def test_labels_reveal_identifiers_without_known_form(spark):
    # Invented contact details.
    known = [f"Contact: user{i}@mail.example.com ok" for i in range(5)]
    texts = [*known, "Contact: user77(at)example", "code: 12345", *ODD]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts), ["doc_id"]).collect()}
    assert [s.kind for s in rows[5].spans] == ["email"] and not rows[5].plain
    assert not rows[6].spans and len(rows) == len(texts)
    assert personal_data.mask(texts[0], rows[0].spans) == "Contact: <email> ok"


def test_words_around_known_values_reveal_others_until_nothing_is_added(spark):
    # Invented contact details. Each step's phrase is learned from what the phrase before it reveals.
    steps = ["please write to {} today", "send it to {} now", "mail goes to {} always", "ask for {} first", "reach {} soon"]
    names = [f"person{i}@mail.example.com" if i < 3 else f"person{i}(at)example" for i in range(13)]
    texts = [phrase.format(name) for step, phrase in enumerate(steps) for name in names[2 * step:2 * step + 5]]
    texts += ["we sold 12345678 pieces", None]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts), ["doc_id"]).collect()}
    assert [[s.kind for s in rows[i].spans] for i in range(len(texts))] == [["email"]] * (len(texts) - 2) + [[], []]


def test_values_in_digit_groups_are_masked_whole(spark):
    # Invented phone numbers.
    groups = ["(555) 123-4567", "(555) 123-4568", "555.123.4569", "555 123 - 4570", "5551234571x12"]
    texts = [*[f"phone: +1 (555) 555-{i}000 ok" for i in range(1, 9)], *[f"phone: {g}, ok" for g in groups]]
    rows = personal_data.find_personal_data(documents(spark, texts), ["doc_id"]).collect()
    masked = {personal_data.mask(texts[r.doc_id], r.spans) for r in rows}
    assert masked == {"phone: <phone> ok", "phone: <phone>, ok"}


def test_empty_table(spark):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for made in (simhash.near_duplicates(none, ["doc_id"]), repeats.remove_repeats(none), licences.scan_licences(none),
                 decontamination.find_benchmark_passages(none, items, ["doc_id"]),
                 personal_data.find_personal_data(none, ["doc_id"]),
                 quality_classifier.score_quality(none, none, ["doc_id"]),
                 quality_rules.score_documents(none, quality_rules.learn_weights(none, none), ["doc_id"])):
        assert made.count() == 0
