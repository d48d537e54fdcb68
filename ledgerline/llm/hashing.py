"""Vectorised hashing of the words and shingles of an Arrow text column.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower
case. A whole column slice is hashed with a few numpy passes instead of a Python loop over
words, so memory and time follow the bytes of text, whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the rolling-hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without nulls, and where each text starts and ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def _words(data: np.ndarray, bounds: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    inside = _WORD_BYTE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = _Powers.upto(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODE[data] * up[: len(data)], dtype=np.uint64)))
    hashes = mix64((sums[ends] - sums[starts]) * down[starts])
    if prefixes:
        short = [mix64((sums[np.minimum(starts + p, ends)] - sums[starts]) * down[starts] + np.uint64(p)) for p in prefixes]
        hashes = np.stack([hashes, *short], axis=1)
    return hashes, np.searchsorted(bounds, starts, "right") - 1


def word_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, prefixes: tuple[int, ...] = ()
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, word hashes, each word's row counted from the first row).

    With ``prefixes``, each word has a row of hashes: its own, then those of its first bytes, as
    many as given. A slice holds whole texts, at least one, and about ``slice_bytes`` of text at most.
    """
    if not len(texts):
        return
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    _, sizes = text_buffers(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(sizes, sizes[first] + slice_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        data, bounds = text_buffers(pc.utf8_lower(texts.slice(first, end - first)))
        hashes, row = _words(data[bounds[0] : bounds[-1]], bounds - bounds[0], prefixes)
        yield first, end, hashes, row
        first = end


def shingle_hashes(words: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with their rows. A text with fewer words has one
    shingle, made of all its words."""
    n = len(words)
    if not n:
        return words, row
    total = np.zeros(n, np.uint64)
    factor = 1
    for j in range(min(size, n)):
        same = row[: n - j] == row[j:]
        total[: n - j] += np.where(same, words[j:] * np.uint64(factor), np.uint64(0))
        factor = factor * _BASE % (1 << 64)
    whole = np.zeros(n, bool)
    if n >= size:
        whole[: n - size + 1] = row[: n - size + 1] == row[size - 1 :]
    first = np.concatenate(([True], row[1:] != row[:-1]))
    keep = whole | (first & ~whole)
    return mix64(total[keep]), row[keep]


def distinct_in_rows(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each row, cut to 40 bits, as (hash, row, how often it occurs)."""
    packed = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    if not len(packed):
        return packed, row, np.zeros(0, np.int64)
    at = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1])))
    counts = np.diff(np.append(at, len(packed)))
    packed = packed[at]
    return packed & np.uint64((1 << 40) - 1), (packed >> np.uint64(40)).astype(np.int64), counts
