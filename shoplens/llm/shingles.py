"""Word shingles of whole texts as sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_SLICE_BYTES = 2_000_000

_random = np.random.default_rng(20260110)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWER, _UNPOWER = _powers(_BASE, 1), _powers(_INVERSE, 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of non-space bytes."""
    global _POWER, _UNPOWER
    if len(_POWER) < len(data):
        _POWER, _UNPOWER = _powers(_BASE, len(data) + 1024), _powers(_INVERSE, len(data) + 1024)
    filled = np.zeros(len(data) + 2, np.int8)
    filled[1:-1] = ~_SPACE[data]
    steps = np.diff(filled)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _POWER[: len(data)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * _UNPOWER[starts] + (ends - starts).astype(np.uint64))


def word_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all words of some consecutive texts, and where each text's words begin and end.

    Words are runs of anything but ASCII white space, with A-Z as a-z; a null
    text has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES)) - 1)
        last = min(last, len(texts))
        # A space between the texts keeps their words apart.
        bounds = offsets[first : last + 1] - offsets[first]
        data = np.full(int(bounds[-1]) + last - first, 32, np.uint8)
        at = np.arange(int(bounds[-1])) + np.repeat(np.arange(last - first), np.diff(bounds))
        data[at] = everything[offsets[first] : offsets[last]]
        starts, words = _word_hashes(data)
        yield words, np.searchsorted(starts, bounds + np.arange(last - first + 1))
        first = last


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of each text's five-word shingles, as sorted distinct hashes.

    A text of one to four words has its whole sequence as the only shingle;
    without words, or if null, its set is empty.
    """
    for words, edges in word_slices(texts):
        runs = max(len(words) - SHINGLE_WORDS + 1, 0)
        shingles = np.zeros(runs, np.uint64)
        for i in range(SHINGLE_WORDS):
            shingles += words[i : i + runs] * _PLACE[i]
        shingles = mixed(shingles)
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(shingles[begin : end - SHINGLE_WORDS + 1])
            elif end > begin:
                short = words[begin:end] * _PLACE[: end - begin]
                yield mixed(np.array([short.sum() + np.uint64(end - begin)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
