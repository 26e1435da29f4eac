"""Words of a whole column of texts at once, as numpy arrays.

Operators that compare word sequences need word positions and word
identities, not strings.  ``split_words`` finds every word of an Arrow string
column with a few passes over its UTF-8 bytes and gives each a 64-bit hash, so
that Python never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
# A random number per byte value; upper-case A-Z share those of a-z.
_BYTE_CODE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]

_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(is_word) -> np.ndarray:
    """Which byte values belong to words, for the predicate ``is_word(byte)``."""
    return np.array([bool(is_word(b)) for b in range(256)])


# Everything but the blanks \x20 and \x09-\x0D.
NON_BLANK = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            with np.errstate(over="ignore"):
                self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, dtype=np.uint64)])
                self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _INVERSE, dtype=np.uint64)])
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of ``rows`` texts in reading order: the text each belongs to and
    its hash.  Text ``r`` has the words ``first[r]`` to ``first[r + 1]``."""
    rows: int
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def position(self) -> np.ndarray:
        """Place of each word in its text, from 0."""
        return np.arange(len(self.row)) - self.first[self.row]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return bounds - bounds[0], raw[bounds[0]:bounds[-1]]


def word_spans(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, where each word starts and ends in them, and the number of
    words before each text and in all.  Words are maximal runs of ``word_bytes``."""
    bounds, raw = text_bytes(texts)
    inside = word_bytes[raw]
    edge = np.empty(len(raw) + 1, dtype=bool)
    edge[0] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True  # a word ends with its text
    cuts = np.flatnonzero(edge)
    starts = cuts[:-1]
    is_word = inside[starts]
    ends = cuts[1:][is_word]
    starts = starts[is_word]
    return raw, starts, ends, np.searchsorted(starts, bounds)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of each text: maximal runs of ``word_bytes``.  A-Z hash like
    a-z; null and empty texts have no words."""
    raw, starts, ends, first = word_spans(texts, word_bytes)
    up, down = _POWERS.upto(len(raw) + 1)
    with np.errstate(over="ignore"):
        total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[raw] * up[:len(raw)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts])
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(len(texts), row, hashes, first)


def phrase_hashes(phrase: str, word_bytes: np.ndarray) -> np.ndarray:
    """Word hashes of one short text."""
    return split_words(pa.array([phrase]), word_bytes).hash


_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values (texts not kept apart)."""
    n = max(0, len(hashes) - width + 1)
    with np.errstate(over="ignore"):
        out = np.full(n, width, dtype=np.uint64)
        for k in range(width):
            out = out * _GRAM_STEP + hashes[k:k + n]
        return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces whose texts take about ``most_bytes`` (one row at
    least), which bounds the arrays built for each."""
    for batch in batches:
        bounds, _ = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto
