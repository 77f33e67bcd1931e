"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that no neighbouring word continues. Looping generators, broken templates and
pasted keyword lists leave such runs.

Only words inside a repeated window can belong to a run, so ordinary prose is
left after one hash per word. The rest goes through suffix ranks: suffixes that
share a long prefix are united first. A class of suffixes is the ordered set of
their places; when two classes meet at a common prefix of length l, every pair
of places that become neighbours at a small enough distance d is the start of a
stretch of length l + d with period d.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.blocks import distinct, joined_words, mix, small_batches, text_bytes, word_array, word_spans
from monsoon.llm.storage import share_package

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: the rank of each place by its next 2**k symbols, until all ranks differ."""
    ranks = [distinct(symbols.astype(np.uint64))[2]]
    while ranks[-1].max() < len(symbols) - 1:
        rank, step = ranks[-1], 1 << (len(ranks) - 1)
        later = np.zeros(len(rank), np.int64)
        later[:-step] = rank[step:] + 1
        ranks.append(distinct((rank * (len(rank) + 1) + later).astype(np.uint64))[2])
    return ranks


def _neighbour_prefixes(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places in suffix order, and the common prefix of each with the next one."""
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][a] == ranks[k][b]
        a[same] += 1 << k
        b[same] += 1 << k
    return order, a - order[:-1]


def _seeds(order: np.ndarray, prefixes: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Rows (place, distance, common prefix) of neighbours in a class at most prefix / (repeats - 1) apart.

    Classes are intervals of the suffix order, so each is found by its two ends.
    The smaller class joins the larger one.
    """
    edges = np.flatnonzero(prefixes >= least)
    edges = edges[np.argsort(-prefixes[edges], kind="stable")]
    classes: dict[int, tuple[list[int], int, int]] = {}
    found: list[tuple[int, int, int]] = []
    lefts, rights = order[edges].tolist(), order[edges + 1].tolist()
    for edge, prefix, left, right in zip(edges.tolist(), prefixes[edges].tolist(), lefts, rights):
        some, low, _ = classes.pop(edge, None) or ([left], edge, edge)
        more, _, high = classes.pop(edge + 1, None) or ([right], edge + 1, edge + 1)
        if len(some) > len(more):
            some, more = more, some
        slots = [bisect_left(more, place) for place in some]
        reach = prefix // (repeats - 1)
        for i, (place, slot) in enumerate(zip(some, slots)):
            if slot and (i == 0 or slots[i - 1] < slot) and place - more[slot - 1] <= reach:
                found.append((more[slot - 1], place - more[slot - 1], prefix))
            if slot < len(more) and (i + 1 == len(slots) or slots[i + 1] > slot) and more[slot] - place <= reach:
                found.append((place, more[slot] - place, prefix))
        if len(some) == 1:
            more.insert(slots[0], some[0])
        else:
            more += some
            more.sort()
        classes[low] = classes[high] = (more, low, high)
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(symbols: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``symbols``, by start, then period.

    A run is at least ``shortest`` symbols long and holds its period ``repeats``
    times or more.
    """
    least = min(max(shortest - q, (repeats - 1) * q) for q in range(1, shortest + 1))
    none = np.empty((0, 3), np.int64)
    windows = len(symbols) - least + 1
    if windows < 2:
        return none
    prints = np.zeros(windows, np.uint64)
    for k in range(least):
        prints = mix(prints + symbols[k : k + windows].astype(np.uint64) + np.uint64(1))
    order = np.argsort(prints)
    same = prints[order][1:] == prints[order][:-1]
    again = np.zeros(len(symbols), np.int64)
    again[order[1:][same]] = again[order[:-1][same]] = 1
    if not again.any():
        return none
    covered = np.flatnonzero(np.convolve(again, np.ones(least, np.int64))[: len(symbols)])
    # Each stretch is followed by a symbol of its own, so that no prefix leaves it.
    ends = np.flatnonzero(np.append(np.diff(covered) > 1, True))
    places = np.insert(covered, ends + 1, -1)
    text = np.where(places >= 0, symbols[places], 0)
    text[places < 0] = int(symbols.max()) + 1 + np.arange(len(ends))
    found = _seeds(*_neighbour_prefixes(_ranks(text)), least, repeats)
    start, period, length = found[:, 0], found[:, 1], found[:, 1] + found[:, 2]
    first = (start == 0) | (text[start - 1] != text[start - 1 + period])
    runs = np.stack([places[start], length, period], 1)[first & (length >= np.maximum(shortest, repeats * period))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Find the runs of every text and keep the first period of each.

    Words are separated by ASCII white space; a run has ``shortest`` words or more
    and repeats its period ``repeats`` times or more (2 at least). Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0,
    ``length`` and ``period`` in words, by start, then period) and ``collapsed``:
    the words that no run holds after its first period, with one space between.
    A missing text has no words. Other columns are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            counts = np.diff(first)
            numbers = word_array(data, starts, ends).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            # Equal words of different texts are different symbols, so no run crosses texts.
            text = np.repeat(np.arange(len(counts)), counts)
            runs = find_runs(text * (len(numbers) + 1) + numbers, shortest, repeats)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[first]
            fields = [pa.array(runs[:, 0] - first[text[runs[:, 0]]]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            cuts = np.searchsorted(runs[:, 0], first).astype(np.int32)
            columns = [
                batch.column("doc_id"),
                pa.array(counts),
                pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(fields, fields=list(_RUN))),
                joined_words(data, starts[kept], ends[kept], left),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    share_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(work, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Number of runs, the run with most repetitions and digests of all runs and of the collapsed text.

    One row per row of ``docs``. The first of equally good runs counts; a text
    without runs has NULL there. ``exponent_milli`` is length / period in
    thousandths, rounded down. ``runs_sha256`` covers one line
    ``start,length,period`` per run.
    """
    better = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = collapse_runs(docs, shortest, repeats).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", F.get("runs", F.lit(0)), better).alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return found.select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
