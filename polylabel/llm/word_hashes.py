"""Hashes of all words of many texts by array operations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from polylabel.llm.automata import chunks
from polylabel.llm.tables import SPACES

_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))
_ONE_SPACE = bytes.maketrans(SPACES.encode(), b" " * len(SPACES))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the factor and of its inverse."""
    factors = np.full((2, n), [[_FACTOR], [pow(_FACTOR, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and where each text's words begin (one more at the end)."""
    hashes, counts = [np.empty(0, np.uint64)], []
    for _, group, _ in chunks(texts):
        encoded = [t.encode("utf-8", "surrogatepass").lower() for t in group]
        data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
        space = _IS_SPACE[data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        size = 1 << max(22, int(len(data)).bit_length())
        powers, inverse = _powers(size)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[:len(data)])])
        hashes.append(mixed((sums[ends] - sums[starts]) * inverse[starts]))
        begins = np.cumsum([0, *[len(e) + 1 for e in encoded]])
        counts.append(np.diff(np.searchsorted(starts, begins)))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts) if counts else [])]).astype(int)


def letter_pairs(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of neighbouring bytes (256 * first + second) of the lower-cased texts, and where each word's pairs begin.

    A word's first pair is a space and its first letter, its last one its last letter and a space.
    """
    for _, group, _ in chunks(texts):
        joined = b" ".join([b"", *[t.encode("utf-8", "surrogatepass") for t in group], b""])
        data = np.frombuffer(joined.lower().translate(_ONE_SPACE), np.uint8)
        pairs = data[:-1].astype(np.int64) * 256 + data[1:]
        yield pairs, np.flatnonzero((data[:-1] == 32) & (data[1:] != 32))
