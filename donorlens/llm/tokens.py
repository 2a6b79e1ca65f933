"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes that are not blanks (space, tab, line feed, vertical
tab, form feed, carriage return).  Each word is reduced to a 64-bit hash, and
k words in a row to a hash of those, so that texts can be compared without
Python strings.  Texts are taken in blocks of a few megabytes, which bounds
the memory of a task however large an Arrow batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SAME = np.arange(256)
#: What lies between runs of letters and digits: all of ASCII but those.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.where((SAME >= ord("A")) & (SAME <= ord("Z")), SAME + 32, SAME)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def series(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; several times as fast as np.unique on 64-bit hashes."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])]


BYTE_VALUES, GRAM_FACTORS = series(1, 256), series(2, 64)
PLACE_FACTOR = series(3, 1)[0]


@dataclass
class Words:
    """Words of one block: byte range, index of the text in the block, and hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray  # first word of each text, and the number of words at the end

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``k`` words within one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.full(n, k, np.uint64)
        for j in range(k):
            total += self.hashes[j:j + n] * GRAM_FACTORS[j]
        first = np.flatnonzero(self.text[:n] == self.text[k - 1:])
        return first, mix(total[first])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of the texts and the end) for blocks of
    whole texts; a text over ``block_bytes`` is a block alone.  NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SAME,
               blanks: np.ndarray = BLANKS) -> Words:
    """Words of the texts that lie at ``offsets`` in ``data``.

    ``letters`` maps bytes before hashing (``LOWER`` ignores the case of A-Z);
    ``blanks`` marks the bytes between words.
    """
    inside = ~blanks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    after[-1:], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    hashes = np.zeros(0, np.uint64)
    if len(starts):
        places = np.cumprod(np.full(lengths.max(), PLACE_FACTOR))
        value = (BYTE_VALUES[letters])[data[inside]] * places[np.arange(lengths.sum()) - np.repeat(first, lengths)]
        hashes = mix(np.add.reduceat(value, first))
    per_text = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(per_text))
    return Words(data, starts, ends, text, hashes, per_text)
