"""Vectorised hashing of words and word shingles of UTF-8 texts, for use inside tasks."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD1342543DE82EF95)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix64((folded + np.uint64(1)) * _ODD)


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: All ASCII but letters and digits.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = np.full(1 << n.bit_length(), _ODD if kind == "up" else _INVERSE)
        base[0] = 1
        _powers[kind] = np.cumprod(base, dtype=np.uint64)
    return _powers[kind][:n]


def words_of(text: str | None, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(UTF-8 bytes of ``text``, start, end of each word). Words are runs without the bytes
    marked in ``breaks``: space, tab, line feed, vertical tab, form feed and carriage return by default."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    change = np.diff(inside)
    return data, np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def running_hash(data: np.ndarray) -> np.ndarray:
    """A running sum from which ``span_hashes`` reads the hash of any stretch of bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power("up", len(data)), out=total[1:])
    return total


def span_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each stretch start..end; equal bytes, with A-Z as a-z, hash alike."""
    if not len(start):
        return np.zeros(0, np.uint64)
    return mix64((total[end] - total[start]) * _power("down", len(total))[start] + (end - start).astype(np.uint64) * _STEP)


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of ``text``."""
    data, start, end = words_of(text)
    return span_hashes(running_hash(data), start, end)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= _STEP
        out += words[i:i + count]
    return mix64(out)


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's ``n``-word shingles; a shorter text is one shingle,
    a text without words has none."""
    words = word_hashes(text)
    return distinct(gram_hashes(words, min(n, len(words)))) if len(words) else words


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x
