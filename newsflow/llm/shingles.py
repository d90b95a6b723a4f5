"""Word shingles of texts as 64-bit hashes, computed on whole Arrow batches.

A word is a run of characters other than space and U+0009 to U+000D, with
A-Z lower-cased.  A text's set holds its distinct runs of ``width`` words; a
text with fewer words has the whole sequence as its only element, and a text
without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUE[ord("A") : ord("Z") + 1] = BYTE_VALUE[ord("a") : ord("z") + 1]
BASE = 0x9E3779B97F4A7C15


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (np.unique takes three times as long on short arrays)."""
    ordered = np.sort(values)
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _word_hashes(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in a block that ends with white space."""
    inside = ~SPACE[block]
    at = np.flatnonzero(inside)
    if not len(at):
        return at, at.astype(np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    length = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, length)
    values = BYTE_VALUE[block[at]] * _powers(int(length.max()), BASE)[place]
    return at[first], mix(np.add.reduceat(values, first) + length.astype(np.uint64))


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about BLOCK_BYTES; a longer text is a run of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BLOCK_BYTES:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a run of texts, and where each text's words begin."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):  # a long text is read in pieces that end at white space
        stop = at + BLOCK_BYTES
        while stop < len(data) and not (gap := SPACE[data[stop : stop + BLOCK_BYTES]]).any():
            stop += BLOCK_BYTES
        stop = min(len(data), stop + int(gap.argmax()) + 1) if stop < len(data) else len(data)
        where, found = _word_hashes(data[at:stop])
        starts.append(where + at)
        hashes.append(found)
        at = stop
    begins = np.searchsorted(np.concatenate(starts), np.concatenate([[0], ends]))
    return np.concatenate(hashes), begins


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text (null: empty set)."""
    texts = [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]
    weights = _powers(width + 1, 0xD1342543DE82EF95)[1:]
    for _, run in _blocks(texts):
        words, begins = _words(run)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        rolled = np.zeros(len(words), np.uint64)
        for i in range(width):
            rolled += padded[i : i + len(words)] * weights[i]
        rolled = mix(rolled)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= width:
                yield distinct(rolled[a : b - width + 1])
            elif b > a:
                yield mix((words[a:b] * weights[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
            else:
                yield rolled[:0]
