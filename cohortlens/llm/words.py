"""Words and their 64-bit hashes, shared by the operators that compare word sequences.

A word is a maximal run of characters other than the six ASCII white-space
characters, exactly what ``bytes.split`` returns on UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest


class Remembered(dict):
    """Results of ``make`` for frequent keys; a worker keeps at most ``entries`` of them.

    When half of them are new, the older half goes, save what is asked for again.
    """

    def __init__(self, make: Callable, entries: int):
        super().__init__()
        self.make, self.half, self.older = make, entries // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
