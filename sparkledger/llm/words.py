"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All functions work on the UTF-8 bytes of
many texts at once, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Texts are taken in slices of about this many bytes (one longer text is a
#: slice of its own), which bounds the arrays that a task holds.
SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    data: np.ndarray     # the texts' bytes, one after the other
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # of each text: its first word; one more entry holds the word count
    row: np.ndarray      # of each word: its text's index in the slice

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, read eight at a time."""
        padded = np.zeros(len(self.data) + 8, dtype=np.uint8)
        padded[:-8] = self.data
        lanes = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        size = self.ends - self.starts
        out = mix(size.astype(np.uint64) * _ODD)
        live, at = np.arange(len(size)), self.starts
        while len(live):
            left = size[live]
            unused = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
            lane = lanes[at] << unused
            out[live] = mix((out[live] ^ lane) * _ODD + np.uint64(1))
            more = left > 8
            live, at = live[more], at[more] + 8
            size[live] -= 8
        return out


#: White space is 0, letters and all non-ASCII bytes are 1, digits 2, other signs 3.
KIND = np.full(256, 3, dtype=np.uint8)
KIND[128:] = KIND[65:91] = KIND[97:123] = 1
KIND[48:58] = 2
KIND[:33] = 0


def find_words(texts: pa.Array) -> Words:
    """The words of a string array; null texts have none."""
    return find_runs(texts, (~SPACE).astype(np.uint8))


def find_tokens(texts: pa.Array) -> Words:
    """Longest runs of letters, of digits or of other signs."""
    return find_runs(texts, KIND)


def find_runs(texts: pa.Array, kinds: np.ndarray) -> Words:
    """Longest runs of bytes of one kind other than 0."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(bounds[0]), int(bounds[-1])
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[low:high] if raw is not None and high > low else np.zeros(0, np.uint8)
    bounds = bounds - low
    kind = kinds[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[bounds] = True   # a run ends with its text
    starts = np.flatnonzero(edge[:-1] & (kind > 0))
    ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    first = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, first, row)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``size`` bytes."""
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths.astype(np.int64) + 16) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for low, high in zip(edges, edges[1:]):
        yield batch.slice(low, high - low)


def shingle_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The hash of each run of ``size`` words that starts at a word; runs may
    cross texts, which the caller masks.  The result is ``size - 1`` shorter."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, np.uint64(seed) + _M2, dtype=np.uint64)
    for k in range(size):
        out = out * _ODD + hashes[k:k + n]
        out ^= out >> np.uint64(29)
    return mix(out)
