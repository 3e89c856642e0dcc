"""Hashed words and word shingles of whole texts, computed on arrays of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together.
_SLICE = 1 << 20
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)

#: One random number for each byte, A-Z like a-z; white space (space and \\t to \\r) separates words.
_CODES = np.random.default_rng(20).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_GAP = np.zeros(256, dtype=bool)
_GAP[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread differences between 64-bit numbers over all their bits; distinct numbers stay distinct."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and each row's limits in them; null rows are empty."""
    wide = texts.cast(pa.large_binary()).fill_null(b"")
    _, limits, data = wide.buffers()
    limits = np.frombuffer(limits, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    return np.frombuffer(data or b"", np.uint8), limits


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = ~_GAP[data]
    edges = np.flatnonzero(np.diff(inner, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    longest = int((ends - starts).max())
    powers = np.cumprod(np.full(longest + 1, _WORD_FACTOR))
    values = np.where(inner, _CODES[data] * powers[np.minimum(place, longest)], np.uint64(0))
    return mix(np.add.reduceat(values, starts)), starts


def hash_words(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each limit) over the texts between ``limits``.

    Texts must not touch: a word never crosses a limit because each text is
    hashed up to its own end.
    """
    hashes, starts = [], []
    at, end = int(limits[0]), int(limits[-1])
    while at < end:
        # Cut at the last text limit within the slice, or else at the next gap of a long text.
        stop = int(limits[np.searchsorted(limits, at + _SLICE, side="right") - 1])
        if stop <= at:
            stop = min(at + _SLICE, end)
            limit = int(limits[np.searchsorted(limits, stop)])
            while stop < limit and not _GAP[data[stop]]:
                stop += 1
        own = limits[(limits > at) & (limits < stop)]
        # A gap put between neighbouring texts keeps their words apart.
        part = np.insert(data[at:stop], own - at, 32) if len(own) else data[at:stop]
        h, s = _hash_slice(part)
        hashes.append(h)
        starts.append(at + s - np.searchsorted(own - at + np.arange(len(own)), s))
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(limits), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), limits)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text, its distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words has their whole sequence as its one shingle; without
    words, the set is empty.
    """
    words, counts = hash_words(*text_bytes(texts))
    n = np.diff(counts)
    rolled = words.copy()
    for k in range(1, size):
        rolled[:-k] = rolled[:-k] * _SHINGLE_FACTOR + words[k:]
    rolled = mix(rolled)
    sets = []
    for first, count in zip(counts.tolist(), n.tolist()):
        if count >= size:
            shingles = np.sort(rolled[first:first + count - size + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        elif count:
            short = np.uint64(count)
            for w in words[first:first + count]:
                short = mix(np.array([short]) * _SHINGLE_FACTOR + w)[0]
            sets.append(np.array([short]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
