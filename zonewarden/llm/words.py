"""Hashed words and word n-grams of whole texts, computed on their UTF-8 bytes.

A word's 64-bit hash comes from a running polynomial sum over the text, so a
text costs a few vectorised passes instead of one Python object per word.  Two
different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; keeps the working arrays inside a CPU cache.
PIECE = 1 << 17
BASE = 0x9E3779B97F4A7C15
GRAM_BASE = np.uint64(0xD1342543DE82EF95)
MIX_SHIFTS = np.array([30, 27, 31], np.uint64)
MIX_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    out = x >> MIX_SHIFTS[0]
    out ^= x
    out *= MIX_FACTORS[0]
    high = out >> MIX_SHIFTS[1]
    out ^= high
    out *= MIX_FACTORS[1]
    np.right_shift(out, MIX_SHIFTS[2], out=high)
    out ^= high
    return out


def _byte_table(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a value for each byte; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return inside, values


def _alphanumeric() -> np.ndarray:
    inside = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        inside[first:last + 1] = True
    return inside


def _not_space() -> np.ndarray:
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _byte_table(_alphanumeric())
#: Words between ASCII white space.
SPACED = _byte_table(_not_space())


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


POWERS = _powers(BASE, PIECE)
INVERSES = _powers(pow(BASE, -1, 1 << 64), PIECE)


def _pieces(u: np.ndarray, inside: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a text between words into pieces of about :data:`PIECE` bytes."""
    start = 0
    while start < len(u):
        stop = start + PIECE
        if stop < len(u):
            gaps = np.flatnonzero(~inside[u[start:stop]])
            while not len(gaps) and stop < len(u):  # a word longer than a piece
                gaps = np.flatnonzero(~inside[u[stop:stop + PIECE]]) + (stop - start)
                stop += PIECE
            stop = start + int(gaps[-1]) + 1 if len(gaps) else len(u)
        yield u[start:stop]
        start = stop


def _hashed_pieces(text: str | None, table: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each piece of ``text``: the hashes of its words, its bytes, and where its words start and end in them."""
    inside, values = table
    for u in _pieces(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), inside):
        flags = np.zeros(len(u) + 2, bool)
        flags[1:-1] = inside[u]
        edge = np.flatnonzero(flags[1:] != flags[:-1])
        first, end = edge[::2], edge[1::2]
        power, inverse = (POWERS, INVERSES) if len(u) <= PIECE else (
            _powers(BASE, len(u)), _powers(pow(BASE, -1, 1 << 64), len(u)))
        sums = np.zeros(len(u) + 1, np.uint64)
        np.cumsum(values[u] * power[:len(u)], out=sums[1:])
        yield mix((sums[end] - sums[first]) * inverse[first]), u, first, end


def hashed_words(text: str | None, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each word of ``text`` in order, a 64-bit hash and its last three bytes as one number; none for null."""
    out, tails = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for hashes, u, first, end in _hashed_pieces(text, table):
        out.append(hashes)
        tail = np.zeros(len(end), np.int64)
        for back in (3, 2, 1):
            at = end - back
            letter = u[np.maximum(at, 0)].astype(np.int64)
            letter += 32 * ((letter >= 65) & (letter <= 90))
            tail = tail * 256 + np.where(at >= first, letter, 0)
        tails.append(tail)
    return np.concatenate(out), np.concatenate(tails)


def word_hashes(text: str | None, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order; none for null."""
    found = [piece[0] for piece in _hashed_pieces(text, table)]
    return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint64), *found])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct ``values``."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for each run of ``n`` consecutive words."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for i in range(n):
        out = out * GRAM_BASE + words[i:i + size]
    return mix(out)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str | None]:
    return batch.column(batch.schema.get_field_index(column)).to_pylist()
