"""Subword ids of whole texts, with repeated words looked up instead of tokenised again."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: A run of letters and closing punctuation: the commonest shape of a word. Such
#: a word's ids are those of its letters followed by those of its punctuation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Characters at which str.split() breaks a text but the vocabulary's pattern does not.
UNUSUAL_BREAKS = re.compile("[\x1c-\x1f]")
#: Words remembered by one Python worker before it starts afresh.
REMEMBERED_WORDS = 300_000


class Remembered(dict):
    """Values worked out on first use."""

    def __init__(self, work_out):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key):
        value = self[key] = self.work_out(key)
        return value


class WordTokenizer:
    """Ids from a vocabulary that drops white space, so that words can be taken one by one.

    ``ids(text)`` equals the ids that the tokenizers library gives for the whole
    text without special tokens, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self.as_bytes = {ord(c): level.pre_tokenize_str(c)[0][0] for c in letters}
        self.words = Remembered(self.word)
        self.runs = Remembered(self.letters)
        self.marks = Remembered(lambda run: self.encode(run) if run else b"")

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def letters(self, run: str) -> bytes:
        spelled = run if run.isascii() else run.translate(self.as_bytes)
        return np.array([t.id for t in self.merges.tokenize(spelled)], dtype="<u4").tobytes()

    def word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            return self.encode(word)
        return self.runs[plain[1].lower()] + self.marks[plain[2]]

    def ids(self, text: str) -> bytes:
        if UNUSUAL_BREAKS.search(text):
            return self.encode(text)
        if max(len(self.words), len(self.runs), len(self.marks)) > REMEMBERED_WORDS:
            self.forget()
        return b"".join(map(self.words.__getitem__, text.split()))

    def forget(self) -> None:
        """Free the memory of all words. A worker outlives its task and may serve other steps next."""
        for remembered in (self.words, self.runs, self.marks):
            remembered.clear()


_tokenizers: dict[int, WordTokenizer] = {}


def tokenizer_for(vocabulary: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks find its words."""
    key = hash(vocabulary)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(vocabulary)
    return _tokenizers[key]
