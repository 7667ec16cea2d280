"""Words, word shingles and MinHash values of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Texts are joined into one buffer, so
every step is a few array operations however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.arange(1, 257, dtype=U64)
_VALUE[65:91] += U64(32)
#: Separators that leave letters and digits only: every other ASCII byte.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit affects every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=U64) * U64(_BASE) + U64(seed)) | U64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_TABLES = {"up": _powers(_BASE, 1 << 16), "down": _powers(_BASE_INVERSE, 1 << 16)}


def _table(way: str, n: int) -> np.ndarray:
    if len(_TABLES[way]) < n:
        _TABLES[way] = _powers(_BASE if way == "up" else _BASE_INVERSE, 2 * n)
    return _TABLES[way]


@dataclass
class Words:
    """Words of several texts: hash, text index, and byte range in the joined buffer."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    buffer: np.ndarray
    offset: np.ndarray  # where each text begins in the buffer


def chunks(texts: list, most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``most`` bytes, with the index of the first; null counts as empty."""
    first, held, size = 0, [], 0
    for k, t in enumerate(texts):
        raw = t.encode() if isinstance(t, str) else t or b""
        if held and size + len(raw) > most:
            yield first, held
            first, held, size = k, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def split_words(raw: list[bytes], separators: np.ndarray = _SPACE) -> Words:
    """The words of every text in ``raw``."""
    buffer = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    offset = np.cumsum([0] + [len(r) + 1 for r in raw], dtype=np.int64)[:-1]
    space = separators[buffer]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none.astype(U64), none, none, none, buffer, offset)
    n = len(buffer)
    sums = np.add.reduceat(np.where(space, U64(0), _VALUE[buffer]) * _table("up", n)[:n], start)
    h = mix(sums * _table("down", n)[start])
    return Words(h, np.searchsorted(offset, start, "right") - 1, start, end, buffer, offset)


def running_hashes(values: np.ndarray) -> np.ndarray:
    """Sums over ``values`` from which ``range_hashes`` takes the hash of any range."""
    return np.concatenate([np.zeros(1, U64), np.cumsum((values + U64(1)) * _table("up", len(values))[:len(values)], dtype=U64)])


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from each ``start`` up to its ``end``, the same wherever they stand."""
    return mix((sums[end] - sums[start]) * _table("down", len(sums))[start])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """``range_hashes`` of every range of ``width`` values, in order."""
    return mix((sums[width:] - sums[:-width]) * _table("down", len(sums))[:len(sums) - width])


def prefix_hashes(w: Words, length: int) -> np.ndarray:
    """Hash of each word's first ``length`` bytes; shorter words hash whole."""
    n = len(w.buffer)
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(_VALUE[w.buffer] * _table("up", n)[:n], dtype=U64)])
    return mix((sums[np.minimum(w.end, w.start + length)] - sums[w.start]) * _table("down", n)[w.start])


def group_starts(key: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)


def shingles(word_hash: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside a group, and their groups; ``group`` ascends.

    A group with fewer words gives one shingle, its whole sequence.
    """
    if not len(word_hash):
        return word_hash, group
    begin = group_starts(group)
    count = np.diff(np.append(begin, len(group)))
    left = np.repeat(begin + count, count) - np.arange(len(group))  # words from here to the group's end
    factor = seeds(width, 7)
    total = word_hash * factor[0]
    for k in range(1, width):
        total[:-k] += np.where(left[:-k] > k, word_hash[k:] * factor[k], U64(0))
    keep = left >= width
    keep[begin[count < width]] = True
    return mix(total[keep]), group[keep]


def distinct(h: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group's distinct hashes, ascending; ``group`` ascends."""
    h, begin = h.copy(), group_starts(group)
    for a, b in zip(begin, np.append(begin[1:], len(h))):
        h[a:b].sort()
    keep = np.ones(len(h), bool)
    keep[1:] = (h[1:] != h[:-1]) | (group[1:] != group[:-1])
    return h[keep], group[keep]


def min_hashes(h: np.ndarray, begin: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values (columns) of each group of hashes that starts at ``begin``."""
    low = (h ^ (h >> U64(32))).astype(np.uint32)
    out = np.empty((len(begin), n), np.uint32)
    for k, (a, b) in enumerate(zip(seeds(n, 11).astype(np.uint32), seeds(n, 13).astype(np.uint32))):
        out[:, k] = np.minimum.reduceat(low * a + b, begin)
    return out
