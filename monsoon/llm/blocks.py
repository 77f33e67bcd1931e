"""Texts of an Arrow batch as one byte array, in which numpy finds words and hashes them.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Missing texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes, or are one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and the offset of each text plus that of the end."""
    column = pc.fill_null(column.cast(pa.large_string()), "") if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else pc.fill_null(column.cast(pa.large_binary()), b"")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1] if places else np.zeros(1, np.int64)
    if data is None or not len(offsets):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (and at the end).

    ``white`` tells for each byte whether it separates words.
    """
    solid = ~white[data]
    filled = offsets[:-1] < offsets[1:]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one to one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers (or more) of the polynomials' base, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 2 * len(_powers))
        powers, inverses = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, _MASK + 1), np.uint64)
        powers[0] = inverses[0] = 1
        _powers, _inverses = np.cumprod(powers), np.cumprod(inverses)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 19) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are in order and don't overlap.

    Running sums of a polynomial over the bytes give each span's value in two
    look-ups, ``step`` bytes at a time.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + step)))
        high = ends[j - 1]
        powers, inverses = power_tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[b] - sums[a]) * inverses[a])
        i = j
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run of the given length, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def word_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` as an Arrow column of bytes."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, lengths)])])


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """One string per text: its words with a space between; text t has the words ``first[t]`` up to ``first[t + 1]``."""
    lengths = ends - starts
    after = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(after[-1], 32, np.uint8)
    out[ragged(after[:-1], lengths)] = data[ragged(starts, lengths)]
    # The space behind a text's last word is cut off.
    cut = np.ones(len(out), bool)
    last = first[1:][first[1:] > first[:-1]]
    cut[after[last] - 1] = False
    counts = after[first] - np.concatenate([[0], np.cumsum(first[1:] > first[:-1])])
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(counts.astype(np.int64)), pa.py_buffer(out[cut])).cast(pa.string())


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the place of one occurrence of each, and each key's number among them."""
    order = np.argsort(keys)
    found = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = found[1:] != found[:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return found[new], order[new], number
