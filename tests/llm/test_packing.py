"""Packed sequences keep every id once and stay within all limits."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kirana.llm import packing, queries
from kirana.llm.packing import Limits, pack_texts
from kirana.llm.word_ids import WordIds

ODD = [None, "", "  \n", "one", "a b c", "a b c", "é ß 日本 " * 3, "word " * 9000]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, queries.WORD_TOKENIZER_FILE])
def definition(request):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.read_tokenizer(request.param)


def test_ids_equal_the_library(definition):
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(256), *[32] * 60, 0x300, 0x301, 0x3A3, 0x130, 0x1E9E, 0x2028, 0x3000, 0xFB01, 0xBD, 0x1F600, 0xAC00]]
    ours, theirs = WordIds(definition), Tokenizer.from_str(definition)
    texts = [*ODD[1:], "don't  we'LL\n12 345 ", "x<|endoftext|> y", *["".join(rng.choices(letters, k=12)) for _ in range(3000)]]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("cut", [True, False])
def test_every_id_lies_in_one_piece_within_all_limits(spark, cut):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    definition, rng = queries.read_tokenizer(queries.WORD_TOKENIZER_FILE), random.Random(1)
    texts = [*ODD, *[" ".join(["word"] * rng.randrange(1, 90)) for _ in range(600)]]
    rows = [(i if i > 1 else None, t, "of two words" if i % 3 else None, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string, offset string").coalesce(2)
    limits = Limits(tokens=128, segments=4, loss_tokens=100)
    pieces = pack_texts(docs, "doc_id", definition, 2, limits, prompt_col="prompt", cut=cut).collect()
    encode = Tokenizer.from_str(definition).encode
    texts_of, sequences = {}, {}
    for p in pieces:
        texts_of.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    prompts = {}
    for i, text, prompt, _ in rows[2:]:
        first = encode(prompt or "", add_special_tokens=False).ids
        ids, prompts[i] = [*first, *encode(text or "", add_special_tokens=False).ids, 2], len(first)
        own = sorted(texts_of[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert cut or len(own) == 1 or len(ids) > 128 or len(ids) - len(first) > 100
    assert len(texts_of[None]) == 2
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        sizes = [p.length for p in own]
        loss = sum(max(0, p.start + p.length - max(p.start, prompts.get(p.doc_id, 0))) for p in own if p.doc_id is not None)
        assert sum(sizes) <= 128 and len(own) <= 4 and loss <= 100
        assert [p.offset for p in own] == [sum(sizes[:k]) for k in range(len(own))]
        assert not cut or sum(sizes).bit_count() == 1


def test_whole_texts_leave_little_room():
    rng = np.random.default_rng(5)
    examples = [packing.Example(i, np.zeros(n, "<u4")) for i, n in enumerate(rng.integers(1, 1500, 3000))]
    total = sum(len(e.ids) for e in examples)
    sequences = list(packing._sequences(iter(examples), packing.Packer(Limits(), cut=False)))
    assert len(sequences) * 4096 < 1.02 * total
    assert sum(map(len, sequences)) == len(examples)


def test_no_texts_give_no_pieces(spark, definition):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_texts(none, "doc_id", definition, 2).count() == 0
