"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np

from monsoon.llm.blocks import mix

#: Names of substrings are sorted by another induced sort up to so many names, and by doubling beyond.
SMALL_ALPHABET = 512


def _induce(text: np.ndarray, falling: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order.

    A first sweep from small to large symbols places each falling suffix (larger
    than the next one) behind the suffix that starts one place to its right; a
    second sweep back places the rising ones. Each bucket is handled as a whole;
    only suffixes that stay in their bucket need another turn.
    """
    down: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    up: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    first = text[seeds]
    cuts = np.searchsorted(first, np.arange(symbols + 1))

    def place(found: np.ndarray, wanted: np.ndarray, into: list[list[np.ndarray]], symbol: int) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[wanted[before]]
        heads = text[before]
        order = np.argsort(heads, kind="stable")
        before, heads = before[order], heads[order]
        starts = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]])) if len(heads) else []
        again = before[:0]
        for a, b in zip(starts, [*starts[1:], len(heads)]):
            into[heads[a]].append(before[a:b])
            if heads[a] == symbol:
                again = before[a:b]
        return again

    for symbol in range(symbols):
        found = np.concatenate(down[symbol]) if down[symbol] else seeds[:0]
        while len(found):
            found = place(found, falling, down, symbol)
        place(seeds[cuts[symbol] : cuts[symbol + 1]], falling, down, symbol)
    rising = ~falling
    up[0].append(np.array([len(text) - 1]))  # the end follows from no other suffix
    for symbol in range(symbols - 1, -1, -1):
        found = np.concatenate(up[symbol]) if up[symbol] else seeds[:0]
        while len(found):
            found = place(found, rising, up, symbol)
        if down[symbol]:
            place(np.concatenate(down[symbol])[::-1], rising, up, symbol)
    return np.concatenate([part for symbol in range(symbols) for part in (*down[symbol], *(x[::-1] for x in up[symbol][::-1]))])


def _by_doubling(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` names, or of all where that tells no two apart."""
    rank, length = names.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while length < depth:
        later = np.zeros(len(rank), np.int64)
        later[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 1) + later
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        length *= 2
        if new[-1] == len(rank) - 1:
            break
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``text``, in order of at least their first ``depth`` symbols.

    Symbols are small whole numbers, and the last one is a 0 that occurs nowhere
    before. A suffix is falling if it is larger than the next one. The rising ones
    after a falling one are the leftmost-smaller: they cut the text into
    substrings. Those are sorted by inducing and named in order; the text of their
    names, at most half as long, is sorted the same way; its order induces all.
    """
    size = len(text)
    if size < 3:
        return np.argsort(text, kind="stable")
    step = np.sign(text[1:].astype(np.int32) - text[:-1])
    ahead = np.where(step != 0, np.arange(size - 1), size)
    ahead = np.minimum.accumulate(ahead[::-1])[::-1]
    falling = np.zeros(size, bool)  # the end is the smallest suffix and counts as rising
    falling[:-1] = step[np.minimum(ahead, size - 2)] < 0
    starts = np.flatnonzero(~falling[1:] & falling[:-1]) + 1
    symbols = int(text.max()) + 1
    ordered = _induce(text, falling, starts[np.argsort(text[starts], kind="stable")], symbols)
    leftmost = np.zeros(size, bool)
    leftmost[starts] = True
    ordered = ordered[leftmost[ordered]]

    # Equal substrings, each with the first symbol of the next, get one name.
    place = np.arange(size, dtype=np.uint64)
    spread = mix(text.astype(np.uint64) + np.uint64(1))
    near = place - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [size]]))).astype(np.uint64)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(spread * (mix(near + np.uint64(77)) | np.uint64(1)), out=sums[1:])
    ends = np.append(starts[1:], size - 1)
    prints = mix(sums[ends] - sums[starts]) + mix(spread[ends] + (ends - starts).astype(np.uint64))
    number = np.empty(size, np.int64)
    number[starts] = np.arange(len(starts))
    sorted_prints = prints[number[ordered]]
    name = np.concatenate([[0], np.cumsum(sorted_prints[1:] != sorted_prints[:-1])])
    if name[-1] < len(starts) - 1:
        names = np.empty(len(starts), np.int64)
        names[number[ordered]] = name
        small = name[-1] < SMALL_ALPHABET
        ordered = starts[suffix_array(names.astype(np.int32), depth) if small else _by_doubling(names, depth)]
    return _induce(text, falling, ordered, symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``text``, how many symbols its suffix shares with the one before it in ``order``.

    ``order`` must be complete: suffixes may not be tied at a depth. Prefixes end at a 0 or 1, so a text may hold several parts. A place whose left neighbour continues the match of the
    pair one place to the left shares one symbol less than that pair; only the
    others are compared symbol by symbol.
    """
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = len(text) - 1
    left = np.empty(len(text), text.dtype)
    left[0], left[1:] = 0, text[:-1]
    own = np.flatnonzero((left <= 1) | (left != left[before]))
    shared, active, length = np.zeros(len(own), np.int64), np.arange(len(own)), 0
    while len(active):
        a, b = own[active] + length, before[own[active]] + length
        inside = np.maximum(a, b) < len(text)
        active, a, b = active[inside], a[inside], b[inside]
        same = (text[a] == text[b]) & (text[a] > 1)
        active = active[same]
        length += 1
        shared[active] = length
    ends = np.zeros(len(text), np.int64)
    ends[own] = own + shared
    last = np.zeros(len(text), np.int64)
    last[own] = own
    return np.maximum(ends[np.maximum.accumulate(last)] - np.arange(len(text)), 0)
