"""Words of whole Arrow text columns as numpy arrays.

Texts are handled as UTF-8 bytes, many documents at a time: word borders,
64-bit word hashes and shingle hashes come from a few array operations, with
no Python object per word.  A word is a run of bytes other than the space and
the control characters 9 to 13.

The hash of a word is a polynomial over random 64-bit values of its bytes,
taken from one running sum per slice; it depends on the word alone, so it is
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SEED = 20240607
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
IS_PUNCTUATION = np.isin(_BYTES, np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))
_VALUES = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES[LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finishing steps of a splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class TextSlice:
    """Consecutive documents of a batch: row ``first`` on, their bytes and byte offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word starts, ends and hashes of a slice, and where each document's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def docs(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cuts a string column between documents into slices of about ``max_bytes``; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(piece: TextSlice, lower: bool = False) -> Words:
    data, offsets = piece.data, piece.offsets
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    begins[touching] = True
    ends[touching] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(starts, ends, span_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within one document."""
    factors = random_odd(size, _SEED + size)
    n = len(words.hashes)
    first = np.arange(max(0, n - size + 1))
    last_start = np.repeat(words.bounds[1:] - size, words.counts)[: len(first)]
    first = first[first <= last_start]
    total = np.zeros(len(first), np.uint64)
    for i in range(size):
        total += words.hashes[first + i] * factors[i]
    return first, mix(total)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Per document its sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    first, hashes = windows(words, size)
    bounds = np.searchsorted(first, words.bounds)
    factors = random_odd(size, _SEED - size)
    sets = []
    for doc, count in enumerate(words.counts):
        if count >= size:
            own = np.sort(hashes[bounds[doc] : bounds[doc + 1]])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif count:
            own = words.hashes[words.bounds[doc] : words.bounds[doc + 1]]
            sets.append(mix(np.array([(own * factors[:count]).sum() + np.uint64(count)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def small_slices(column: pa.Array) -> Iterator[TextSlice]:
    """Slices of fewer than 65,536 documents, so that a document's number fits its terms' keys."""
    for low in range(0, len(column), 60_000):
        for piece in text_slices(column.slice(low, 60_000)):
            piece.first += low
            yield piece


def slice_terms(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds per document, and its distinct terms (48-bit hashes, ascending) with their counts.

    A term is a word in lower case; ASCII punctuation separates words here.
    """
    data = np.where(IS_PUNCTUATION[piece.data], np.uint8(32), piece.data)
    words = split_words(TextSlice(piece.first, data, piece.offsets), lower=True)
    keys = (words.docs.astype(np.uint64) << np.uint64(48)) | (words.hashes >> np.uint64(16))
    keys, counts = np.unique(keys, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(piece.n_docs + 1, dtype=np.uint64) << np.uint64(48))
    return bounds, keys & np.uint64((1 << 48) - 1), counts
