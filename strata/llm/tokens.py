"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Natural text repeats its words, so each worker encodes a word once and keeps its ids. That
gives the ids of the whole text for every tokenizer that drops white space and never
merges across it, which is checked when the file is loaded.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Letters followed by plain punctuation; such a word is two units for most tokenizers.
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]+)")
_PLAIN_WORD = re.compile(r"[A-Za-z]+")
#: Words a worker keeps before it starts again, about 200 MB.
MAX_WORDS = 1_000_000


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Word to its token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        probe = ["One word,", "another's", "  word\n\t2nd"]
        parts = [i for text in probe for w in text.split(" ") for i in self._ids(w)]
        self.by_word = parts == self._ids(" ".join(probe))
        self.marks_apart = all(self._ids(w + m) == self._ids(w) + self._ids(m)
                               for w in ("word", "end", "A", "été") for m in (".", ",", "?!", "..."))
        # Nothing but lower-casing happens to plain letters before the merges, if these agree.
        self.model = self.tokenizer.model
        self.plain = all(self._merged(w) == self._ids(w) for w in ("word", "Another", "QUIXOTRY", "abcdefgh"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word.lower())]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        if self.marks_apart and (found := _WORD_AND_MARKS.fullmatch(word)):
            ids = self[found[1]] + self[found[2]]
        elif self.plain and _PLAIN_WORD.fullmatch(word):
            ids = array("I", self._merged(word)).tobytes()
        else:
            ids = array("I", self._ids(word)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return array("I", self._ids(text)).tobytes()
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder of this worker process for one tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)
