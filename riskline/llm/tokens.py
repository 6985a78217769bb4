"""Encode whole texts fast by remembering the ids of their words.

Byte-level BPE splits a text before every single space, so the ids of a text are the ids of its
space-separated words, one after another. Words repeat a lot; each is encoded once and looked up
afterwards. The result equals encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

#: A space with no other space beside it: the tokenizer always splits there.
LONE_SPACE = re.compile("(?<! ) (?! )")
#: Marks after a word that always form a token group of their own.
_MARKS = ".,;:!?$%&*#"


def _byte_letters() -> dict[int, int]:
    """The vocabulary's letter for each byte: printable ones stand for themselves, the others for U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(zip([b for b in range(256) if b not in printable], range(0x100, 0x200)))


#: The letter of each byte that does not stand for itself.
LETTERS = _byte_letters()
_SPACE = chr(LETTERS[0x20])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_json(path: str) -> str:
    """A tokenizer file's content, read once on the driver, so that executors need no such file."""
    return Path(path).read_text(encoding="utf-8")


class WordCache(dict):
    """Ids of texts as little-endian unsigned 32-bit values; the dictionary maps words to theirs."""

    #: Words remembered at most; beyond it the memory starts anew. It has no effect on results.
    LIMIT = 1_000_000

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.marks: dict[str, bytes] = {}

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(definition: str) -> WordCache:
        """One cache for all tasks that a Python worker runs."""
        return WordCache(definition)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        """Ids of a word with the space before it."""
        body = word.rstrip(_MARKS)
        if body.isalpha():  # a single token group, which the merges can take as it is
            letters = body if body.isascii() else body.encode().decode("latin-1").translate(LETTERS)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.merges.tokenize(_SPACE + letters)])
            if len(body) < len(word):
                if (marks := word[len(body) :]) not in self.marks:
                    if len(self.marks) >= self.LIMIT:
                        self.marks.clear()
                    self.marks[marks] = self._plain(marks)
                ids += self.marks[marks]
        else:
            ids = self._plain(f" {word}")
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *words = LONE_SPACE.split(text) if "  " in text else text.split(" ")
        return self._plain(first) + b"".join(map(self.__getitem__, words))
