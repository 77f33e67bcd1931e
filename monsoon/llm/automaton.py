"""Byte n-gram language models as automata that read many texts at once.

Every frequent run of up to ``order - 1`` bytes is a state. An arc for byte b
leads to the state of the longest known suffix and carries log10 of b's smoothed
probability. A byte that a state hasn't seen follows its failure arc to the
state without the oldest byte, at a price. Failure arcs are followed once, when
the table of arcs is filled, so reading a byte is one look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.blocks import small_batches
from monsoon.llm.storage import saved

#: Ends every text and, repeated, stands before it.
EDGE = b"\n"
_LANE = 512


def stream(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end, each with edges around it, and the offset of each plus that of the end."""
    head = EDGE * (order - 1)
    data = b"".join([head + text + EDGE for text in texts])
    return np.frombuffer(data, np.uint8), np.cumsum([0, *(len(t) + order for t in texts)])


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Each predicted byte with the bytes before it, packed with the predicted byte lowest."""
    wide = data.astype(np.uint64)
    packed = wide.copy()
    for back in range(1, order):
        packed[back:] |= wide[:-back] << np.uint64(8 * back)
    read = np.ones(len(data), bool)
    for k in range(order - 1):
        read[offsets[:-1] + k] = False
    return packed[read]


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``n``: every run of ``order`` bytes in the binary column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in small_batches(batches, "text", 4 << 20):
            new = np.sort(_grams(*stream(batch.column("text").to_pylist(), order), order))
            first = np.flatnonzero(np.concatenate([[True], new[1:] != new[:-1]])) if len(new) else np.empty(0, int)
            both = np.concatenate([grams, new[first]])
            sizes = np.concatenate([counts, np.diff(np.append(first, len(new)))])
            at = np.argsort(both, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], both[at][1:] != both[at][:-1]])) if len(at) else np.empty(0, int)
            grams, counts = both[at][first], np.add.reduceat(sizes[at], first) if len(at) else sizes
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Automaton:
    """``arcs[state, symbol]`` is the next state, ``logs`` the log10 probability; ``symbols`` maps bytes to columns."""

    order: int
    symbols: np.ndarray
    arcs: np.ndarray
    logs: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """log10 of each text's probability, its end included.

        The texts are cut into lanes that are read side by side. A lane first
        reads the few bytes before it, which bring it to the state that a single
        pass over everything would have there.
        """
        data, offsets = stream(texts, self.order)
        if not len(texts):
            return np.empty(0)
        warm = self.order - 1
        lanes = -(-len(data) // _LANE)
        padded = np.full(warm + lanes * _LANE, self.symbols[EDGE[0]], np.int64)
        padded[warm : warm + len(data)] = self.symbols[data]
        columns = np.lib.stride_tricks.sliding_window_view(padded, warm + _LANE)[::_LANE].T.copy()
        arcs, logs, width = self.arcs.ravel(), self.logs.ravel(), self.arcs.shape[1]
        state, found = np.zeros(lanes, np.int64), np.empty((_LANE, lanes), np.float32)
        for step, symbol in enumerate(columns):
            at = state * width + symbol
            if step >= warm:
                found[step - warm] = logs[at]
            state = arcs[at]
        found = found.T.reshape(-1)[: len(data)].astype(np.float64)
        for k in range(warm):
            found[offsets[:-1] + k] = 0.0
        return np.add.reduceat(found, offsets[:-1])


def build(counts: dict[int, dict[bytes, int]], order: int) -> Automaton:
    """The automaton of n-gram counts: ``counts[k]`` has the runs of k bytes, for k from 1 to ``order``.

    Witten-Bell smoothing: a state that was seen n times with t different next
    bytes gives the share t / (n + t), and what pruned runs leave over, to the
    state of its failure arc. The empty state falls back to 256 equal bytes.
    """
    seen = sorted({gram[0] for gram in counts[1]} | set(EDGE))
    symbols = np.full(256, len(seen), np.uint8)  # the last column stands for bytes never seen
    symbols[seen] = np.arange(len(seen))
    after: dict[bytes, list[tuple[int, int]]] = {b"": []}
    for k in range(1, order + 1):
        for gram, n in counts[k].items():
            after.setdefault(gram[:-1], []).append((gram[-1], n))
    states = sorted(after, key=len)
    number = {context: i for i, context in enumerate(states)}
    shares = np.full((len(states), len(seen) + 1), 1 / 256)
    arcs = np.zeros(shares.shape, np.int32)
    for i, context in enumerate(states):
        if context:
            shorter = context[1:]
            while shorter not in number:
                shorter = shorter[1:]
            back, arcs[i] = shares[number[shorter]], arcs[number[shorter]]
        else:
            back = shares[0].copy()
        found = after[context]
        n = max(counts[len(context)].get(context, 0) if context else 0, sum(c for _, c in found))
        rest = n - sum(c for _, c in found) + max(len(found), 1)
        shares[i] = back * (rest / (n + max(len(found), 1)))
        for byte, c in found:
            shares[i, symbols[byte]] += c / (n + max(len(found), 1))
            longer = (context + bytes([byte]))[-(order - 1) :] if order > 1 else b""
            while longer not in number:
                longer = longer[1:]
            arcs[i, symbols[byte]] = number[longer]
    return Automaton(order, symbols, arcs, np.log10(shares).astype(np.float32))


def train(texts: DataFrame, order: int = 6, least_share: float = 5e-5) -> Automaton:
    """Learn an automaton from every row of the binary column ``text``.

    Runs of bytes that make up less than ``least_share`` of the training bytes are
    left to shorter ones, so at most ``order / least_share`` runs reach the driver,
    for any corpus.
    """
    grams = saved(count_grams(texts, order), "byte_runs")
    total = grams.agg(F.sum("n")).first()[0] or 0
    shorter = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("run")) for k in range(1, order + 1)]))
    kept = grams.select(shorter.alias("key"), "n").groupBy("key.k", "key.run").agg(F.sum("n").alias("n")).where(F.col("n") >= least_share * total)
    counts: dict[int, dict[bytes, int]] = {k: {} for k in range(1, order + 1)}
    found = kept.toArrow()
    for k, run, n in zip(*(found.column(c).to_pylist() for c in ("k", "run", "n"))):
        counts[k][run.to_bytes(k, "big")] = n
    return build(counts, order)
