"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer of this kind cuts a text into words, with the space
before them, and runs of other signs, and merges bytes within these only.  So
a word has the same ids wherever it stands: each is encoded once per worker
and remembered, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words remembered at a time; with their ids and the last filling they take up to about 80 MB.
_CACHE = 300_000
_ID = attrgetter("id")
_TWO_SPACES = re.compile(r"\s\s")
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)}


class _Words(dict):
    """Ids of words, and of words with signs after them, that follow ``before``.

    Ids are bytes of little-endian 32-bit integers.

    When full, it starts anew and takes over from the last filling what is
    asked for again.
    """

    def __init__(self, tokenizer: Tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.letters, self.last, self.signs = _byte_letters(), {}, {}
        self.lead, self.tokenize = before.translate(self.letters), self.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        ids = self.last.pop(piece, None) or self._ids(piece)
        if len(self) >= _CACHE:
            self.last = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def _ids(self, piece: str) -> bytes:
        word = piece.rstrip(_SIGNS)
        if not word.isalpha():
            return self._whole(self.before + piece)
        if word == piece:
            return self._merged(word)
        signs = piece[len(word):]
        if signs not in self.signs:
            if len(signs) > 4:
                return self._merged(word) + self._whole(signs)
            self.signs[signs] = self._whole(signs)
        return (self.get(word) or self._merged(word)) + self.signs[signs]

    def _merged(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", map(_ID, self.tokenize(self.lead + letters))).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class Encoder:
    """Encodes whole texts; a special token's string in a text gives that token's id, as the library has it."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.first, self.later = _Words(self.tokenizer, ""), _Words(self.tokenizer, " ")
        self.line_end = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if _TWO_SPACES.search(text):
            return self._whole(text)
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, later)))
        return self.line_end.join(lines)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def load(spark: SparkSession, tokenizer: str | None = None) -> Broadcast:
    """Send a tokenizer file to the executors; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(texts: pa.Array, tokenizer: Broadcast, end: int) -> list[bytes]:
    """The ids of each text and then ``end``, as little-endian 32-bit integers; a null is an empty text."""
    encoder, last = _encoder(tokenizer.value), np.array([end], "<u4").tobytes()
    return [encoder.encode(t.as_py() or "") + last for t in texts]
