"""Token ids of whole texts, exactly as the tokenizers library gives them, with repeated words looked up."""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from riskframe.llm.words import Cache

#: Signs at the end of a word. An apostrophe may belong to the letters after it, so it is none of them.
_SIGNS = re.compile(r"[!-&(-/:-@\[-`{-~]+$")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, to be sent to tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TokenIds(Cache):
    """From a word to its ids as bytes.

    A tokenizer that ignores case and white space gives a text the ids of its words one after another, so
    each word is encoded once. With any other tokenizer whole texts are encoded.
    """

    def __init__(self, definition: str, most: int = 300_000):
        super().__init__(__name__, most)
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_word = self.encode("Ab,  cd") == b"".join(map(self.encode, ("ab", ",", "cd")))
        self.plain_letters = self.by_word and self.encode_letters("abcdefg") == self.encode("abcdefg")

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def encode_letters(self, word: str) -> bytes:
        """Ids of a word of small ASCII letters, which needs no normalising or splitting."""
        return np.array([token.id for token in self.tokenizer.model.tokenize(word)], dtype=self.dtype).tobytes()

    def work_out(self, word: str) -> bytes:
        lower = word.lower()
        signs = _SIGNS.search(lower)
        letters = lower[: signs.start()] if signs else lower
        # plain letters, then signs: two tokens' worth of text whose ids other words share
        if letters and letters != word and letters.isalpha() and max(letters) < "Ā":
            return self[letters] + (self[signs[0]] if signs else b"")
        if letters == word and self.plain_letters and word.isascii() and word.isalpha():
            return self.encode_letters(word)
        return self.encode(word)

    def of(self, text: str) -> np.ndarray:
        if self.by_word:
            ids = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        else:
            ids = self.encode(text)
        return np.frombuffer(ids, dtype=self.dtype)


_KEPT: dict[str, TokenIds] = {}


def token_ids(definition: str) -> TokenIds:
    """The lookup for a tokenizer, kept between the tasks of a worker."""
    if definition not in _KEPT:
        _KEPT.clear()
        _KEPT[definition] = TokenIds(definition)
    return _KEPT[definition]
