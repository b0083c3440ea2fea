"""Words of whole texts as 64-bit codes, and windows over them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import ClassVar

import numpy as np
import xxhash

#: Factor of the polynomial that turns a window of word codes into one number.
FACTOR = 0x9E3779B97F4A7C15


class Cache(dict):
    """What a task worked out for a word. Emptied when full, which costs time and changes nothing.

    Workers outlive their tasks. Only the caches of one ``user``, an operator, hold anything at a time: those of the
    last one are emptied when another operator's task begins to fill its own.
    """

    filled: ClassVar[list[Cache]] = []

    def __init__(self, user: str, most: int):
        super().__init__()
        self.user, self.most = user, most

    def work_out(self, word):
        raise NotImplementedError

    def __missing__(self, word):
        if not self:
            for other in Cache.filled:
                if other.user != self.user:
                    other.clear()
            Cache.filled = [c for c in Cache.filled if c and c is not self] + [self]
        elif len(self) >= self.most:
            self.clear()
        self[word] = found = self.work_out(word)
        return found


class Codes(Cache):
    """From a word to its code."""

    def __init__(self, user: str, code=xxhash.xxh64_intdigest, most: int = 500_000):
        super().__init__(user, most)
        self.work_out = code

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` codes; one for all of them where there are fewer, none for none."""
    width = min(width, len(codes))
    return next(windows_of_widths(codes, [width]))[1] if width else codes


def windows_of_widths(codes: np.ndarray, widths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(width, the hashes of :func:`windows`) for each of ``widths`` up to the number of codes, in one pass."""
    found = codes.copy()
    for width in range(1, min(max(widths, default=0), len(codes)) + 1):
        if width > 1:
            found = found[:-1] * np.uint64(FACTOR)
            found += codes[width - 1 :]
        if width in widths:
            mixed = found ^ (found >> np.uint64(29))
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            yield width, mixed ^ (mixed >> np.uint64(32))
