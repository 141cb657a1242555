"""Word hashing at the speed of numpy: every word of many texts at once.

A text is a run of UTF-8 bytes; a 256-entry table says which bytes belong to
words. Word hashes come from one running polynomial sum over the bytes, so the
cost is a few array operations per byte, whatever the number of words. Hashes of
word sequences are built from word hashes in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> U(30))
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.ones(1, U)
    while len(out) < n:
        out = np.concatenate([out, out * U(pow(base, len(out), 1 << 64))])
    return out[:n]


class _PowerTable:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_POWERS = _PowerTable()
_BYTE_CODES = mix(np.arange(1, 257, dtype=U) * U(_BASE))

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass(frozen=True)
class Alphabet:
    """Which bytes make up words, and the code of each byte in word hashes."""

    in_word: np.ndarray
    codes: np.ndarray


#: Words are what white space separates, taken as they are.
PLAIN = Alphabet(~WHITE_SPACE, _BYTE_CODES)


def letters_and_digits() -> Alphabet:
    """Words of a-z, 0-9 and everything outside ASCII; A-Z count as a-z."""
    lower = np.arange(256)
    lower[ord("A"):ord("Z") + 1] += 32
    in_word = np.zeros(256, bool)
    in_word[ord("0"):ord("9") + 1] = in_word[ord("a"):ord("z") + 1] = in_word[ord("A"):ord("Z") + 1] = True
    in_word[128:] = True
    return Alphabet(in_word, _BYTE_CODES[lower])


@dataclass(frozen=True)
class Words:
    """Words of several texts: byte span and hash of each, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] up to bounds[i + 1]


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet = PLAIN) -> Words:
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, U), np.zeros(len(offsets), np.int64))
    inside = alphabet.in_word[data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    edges = offsets[offsets < n]
    before[edges] = False
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _POWERS.get(n)
    total = np.empty(n + 1, U)
    total[0] = 0
    np.cumsum(alphabet.codes[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U))
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive entries; shorter input gives none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, U)
    up, down = _POWERS.get(len(hashes))
    total = np.empty(len(hashes) + 1, U)
    total[0] = 0
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[length:] - total[:-length]) * down[:n])


def runs_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """For runs of ``length`` entries over all texts' words: True where a run stays in one text."""
    n = int(bounds[-1]) - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    crossing = np.zeros(n + 1, np.int32)
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < bounds[-1])]
    np.add.at(crossing, np.maximum(inner - length + 1, 0), 1)
    np.add.at(crossing, np.minimum(inner, n), -1)
    return np.cumsum(crossing[:-1]) == 0
