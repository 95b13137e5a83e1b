"""Token ids of whole texts, by the tokenizers library.

A tokenizer's split pattern never joins characters across the start of a run
of white space, so each word with the white space before it is encoded once
and remembered; a corpus repeats its words far more often than it brings new ones.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np

PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+\Z")
# White space that the pieces do not cut at; texts that hold it are encoded whole.
OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
# Words remembered at once, which bounds a worker's memory.
CACHED_WORDS = 1_000_000
# Id that ends each document.
END_ID = 2


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to arrays of unsigned 32-bit ids, without special tokens."""

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The worker's encoder for this file, so that tasks share remembered words."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _bytes(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.asarray(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, strung together where each starts with white space, as in a text."""
        alone = [p for p in pieces if p[0] not in " \t\n\r" or p[-1] in " \t\n\r"]
        if alone:
            self.known.update(zip(alone, self._bytes(alone)))
        strung = list(pieces.difference(alone))
        if strung:
            found = self.tokenizer.encode("".join(strung), add_special_tokens=False)
            starts = [a for a, _ in found.offsets]
            cuts = [4 * bisect_left(starts, end) for end in accumulate(map(len, strung))]
            data = np.array(found.ids, "<u4").tobytes()
            self.known.update(zip(strung, map(data.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; a NULL text has none."""
        if not text:
            return np.empty(0, "<u4")
        if OTHER_SPACE.search(text):
            return np.frombuffer(self._bytes([text])[0], "<u4")
        pieces = PIECE.findall(text)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set(pieces).difference(self.known)
        if new:
            self._learn(new)
        ids = b"".join(map(self.known.__getitem__, pieces))
        return np.frombuffer(ids, "<u4")

    def document(self, text: str | None) -> np.ndarray:
        """Ids of a document, with the end id."""
        return np.append(self.encode(text), np.uint32(END_ID)).astype("<u4", copy=False)
