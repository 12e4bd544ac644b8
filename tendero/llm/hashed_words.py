"""Hashed word features shared by the text classifiers."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np

WORDS = re.compile(r"\w+")
REMEMBERED = 200_000


class HashedWords:
    """Distinct words of a text as bucket numbers; a worker hashes each word once."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        self.known: dict[str, int] = {}

    def counts(self, text: str) -> Counter[str]:
        return Counter(WORDS.findall(text.lower()))

    def each(self, words: Counter[str]) -> np.ndarray:
        """The bucket of each of ``words``, in their order."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = zlib.crc32(word.encode("utf-8", "replace")) % self.buckets
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def ids(self, words: Counter[str]) -> np.ndarray:
        """Sorted distinct buckets of ``words``."""
        return np.unique(self.each(words))
