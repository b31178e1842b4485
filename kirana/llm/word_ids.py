"""Token ids of whole texts, for the two kinds of BPE file of the ``tokenizers`` library.

A byte-level file keeps white space, and its texts are merged whole.  A file
with word ends drops white space and lower-cases, so the words of a text are
encoded alone: each is merged once and then looked up, in a table of bounded size.

Merging is done by ``tiktoken``, which applies the same merges in the same
order.  Texts that spell out an added token go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import cached_property, lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

from kirana.llm.bpe import PIECES, Remembered, byte_letters

WORD_END = "</w>"
#: Words kept in the table at least, and twice as many at most.
WORDS = 400_000
#: How a file with word ends cuts its normalised text.
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds:
    """Encoder for the text of a tokenizer file; ids are little-endian unsigned 32-bit numbers."""

    def __init__(self, definition: str):
        self.definition = definition
        model = json.loads(definition)
        self.added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.word_ends = bool(model["model"].get("end_of_word_suffix"))
        letters = byte_letters()
        ranks = {}
        for token, i in model["model"]["vocab"].items():
            if token in self.added:
                continue
            ended = self.word_ends and token.endswith(WORD_END)
            data = bytes(letters[c] for c in (token[:-len(WORD_END)] if ended else token))
            # No piece holds a space if white space is dropped, so a space can stand for the end of a word.
            ranks[data + b" " if ended else data] = i
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ " if self.word_ends else PIECES.pattern,
                                        mergeable_ranks=ranks, special_tokens={})
        self.known = Remembered(self._word, WORDS)

    @cached_property
    def library(self) -> Tokenizer:
        encoder = Tokenizer.from_str(self.definition)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder

    def _merged(self, text: str) -> bytes:
        return array("I", self.merger.encode_ordinary(text)).tobytes()

    def _word(self, word: str) -> bytes:
        # Letters are lower-cased one by one: a sigma at the end of a word has no form of its own.
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        if not word.isalpha():
            word = " ".join(WORD_PIECES.findall(word))
        return self._merged(word + " ") if word else b""

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self.added):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if self.word_ends:
            known = self.known
            return b"".join([known[w] for w in text.replace("\n", " ").split(" ")])
        return self._merged(text)


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One encoder per file and worker process, so that its tasks share the words seen."""
    return WordIds(definition)
