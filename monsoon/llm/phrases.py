"""Phrases that occur more often than their parts would suggest, mined per language.

Every run of one to four words gets a fingerprint from running sums of a
polynomial over the words. Each slice of documents sends a distinct fingerprint
once, with its count, and gets the corpus-wide count back, so the fingerprint
points to its places in every slice that holds it. Longer runs are hashed only
where all their word pairs are frequent. Slices then read the frequent
fingerprints' places in their texts; the counts that stand are those of the
texts, so two phrases with the same fingerprint can't add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.llm.blocks import LOWER, distinct, mix, power_tables, small_batches, span_hashes, text_bytes, word_array, word_spans
from monsoon.llm.exchange import by_slice, combine
from monsoon.llm.storage import bucketed, saved, share_package

#: Bytes that end a piece of text: . , ; : ! ? and line feed, vertical tab, form feed, carriage return.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\v\f\r")] = True

#: Bytes between words: the breaks, space and tab.
GAPS = BREAKS.copy()
GAPS[list(b" \t")] = True

_SLICE = pa.schema([("slice", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.list_(pa.binary())), ("places", pa.binary()), ("reach", pa.binary())])
_SLICE_DDL = "slice long, lang string, n_words long, words array<binary>, places binary, reach binary"
_ASKED = pa.schema([("slice", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


class _Runs:
    """The word runs of one slice: their places, and a fingerprint of each."""

    def __init__(self, row: dict):
        self.words = row["words"].values
        self.places = np.frombuffer(row["places"].as_py(), np.int32)
        self.reach = np.frombuffer(row["reach"].as_py(), np.uint8)
        data, offsets = text_bytes(self.words)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])[self.places]
        powers, self.inverses = power_tables(len(hashes) + 1)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[: len(hashes)], dtype=np.uint64)])
        lang = (row["lang"].as_py() + " ").encode()
        self.seed = span_hashes(np.frombuffer(lang, np.uint8), np.array([0]), np.array([len(lang)]))

    def starts(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words start that don't leave their piece."""
        return np.flatnonzero(self.reach >= size)

    def prints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """48 bits are enough, as texts settle what shares a fingerprint; the rest compresses away."""
        return mix((self.sums[starts + size] - self.sums[starts]) * self.inverses[starts] + self.seed + np.uint64(size)) & ~np.uint64(0xFFFF)


def _totals(answers: pa.Scalar, number: np.ndarray) -> np.ndarray:
    """The corpus-wide count of each run, from the answers for the slice's distinct fingerprints."""
    packed = b"".join(answers.as_py() or [])
    return np.frombuffer(packed, np.int64)[number]


def _short_runs(runs: _Runs) -> tuple[list[np.ndarray], np.ndarray]:
    starts = [runs.starts(size) for size in (1, 2)]
    return starts, np.concatenate([runs.prints(where, size) for size, where in zip((1, 2), starts)])


def _long_runs(runs: _Runs, starts: list[np.ndarray], totals: np.ndarray, longest: int, least: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Runs of three words and more in which every pair is frequent."""
    frequent = np.zeros(len(runs.places) + longest, bool)
    frequent[starts[1]] = totals[len(starts[0]) :] >= least
    found = []
    for size in range(3, longest + 1):
        where = runs.starts(size)
        found.append(where[np.logical_and.reduce([frequent[where + k] for k in range(size - 1)])])
    prints = [runs.prints(where, size) for size, where in enumerate(found, 3)]
    return found, np.concatenate([np.empty(0, np.uint64), *prints])


def _counted(runs: _Runs, where: np.ndarray, prints: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
    """The texts at the places ``where`` and how often each occurs, whatever fingerprints they share."""
    phrases, counts = [], []
    while len(where):
        _, first, number = distinct(prints)
        same = np.ones(len(where), bool)
        for k in range(size):
            words = runs.places[where + k]
            same &= words == words[first][number]
        counts.append(np.bincount(number[same], minlength=len(first)))
        parts = [runs.words.take(pa.array(runs.places[where[first] + k])) for k in range(size)]
        phrases.append(reduce(lambda a, b: pc.binary_join_element_wise(a, b, b" "), parts))
        where, prints = where[~same], prints[~same]
    return pa.concat_arrays(phrases) if phrases else pa.array([], pa.binary()), np.concatenate([np.empty(0, np.int64), *counts]).astype(np.int64)


def _slices(docs: DataFrame, longest: int) -> DataFrame:
    """One row per language and block of documents: its distinct words, and which of them each place holds."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", 4 << 20):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                data, offsets = text_bytes(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                data = LOWER[data]
                starts, ends, first = word_spans(data, offsets, GAPS)
                if not len(starts):
                    continue
                piece = np.cumsum(BREAKS[data], dtype=np.int64)[starts] + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True))
                reach = last[np.searchsorted(last, np.arange(len(starts)))] - np.arange(len(starts)) + 1
                words = word_array(data, starts, ends).dictionary_encode()
                row = [number, lang, len(starts), words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int32).tobytes(), np.minimum(reach, longest).astype(np.uint8).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _SLICE)], schema=_SLICE)
                number += 1

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return bucketed(texts.mapInArrow(cut, _SLICE_DDL), "phrase_slices", "slice")


def frequent_phrases(slices: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``count`` of all runs of up to ``longest`` words that occur ``least`` times."""

    def ask(prints: np.ndarray, number: pa.Scalar) -> pa.RecordBatch:
        keys, _, places = distinct(prints)
        packed = [pa.array([each.tobytes()], pa.binary()) for each in (keys, np.bincount(places, minlength=len(keys)).astype(np.int64))]
        return pa.RecordBatch.from_arrays([pa.array([number.as_py()]), *packed], schema=_ASKED)

    def ask_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield ask(_short_runs(_Runs(row))[1], row["slice"])

    def ask_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            runs = _Runs(row)
            starts, prints = _short_runs(runs)
            prints = _long_runs(runs, starts, _totals(row["short"], distinct(prints)[2]), longest, least)[1]
            if len(prints):
                yield ask(prints, row["slice"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            runs = _Runs(row)
            starts, prints = _short_runs(runs)
            totals = _totals(row["short"], distinct(prints)[2])
            longer, more = _long_runs(runs, starts, totals, longest, least)
            starts, prints = starts + longer, np.concatenate([prints, more])
            totals = np.concatenate([totals, _totals(row["long"], distinct(more)[2])]) if len(more) else totals
            ends = np.cumsum([0, *map(len, starts)])
            for size, where, a, b in zip(range(1, longest + 1), starts, ends, ends[1:]):
                frequent = totals[a:b] >= least
                phrases, counts = _counted(runs, where[frequent], prints[a:b][frequent], size)
                columns = [pa.array([row["lang"].as_py()] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(np.full(len(phrases), size)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "count"])

    words = slices.agg(F.sum("n_words")).first()[0] or 0
    tokens = slices.select("slice", "lang", "words", "places", "reach")
    short = by_slice(combine(tokens.mapInArrow(ask_short, "slice long, keys binary, values binary"), np.add.reduceat, 2 * words)).withColumnRenamed("answers", "short")
    short = bucketed(short, "phrase_counts", "slice")
    tokens = tokens.join(short, "slice")
    long = by_slice(combine(tokens.mapInArrow(ask_long, "slice long, keys binary, values binary"), np.add.reduceat, words)).withColumnRenamed("answers", "long")
    found = tokens.join(long, "slice", "left").mapInArrow(read, "lang string, phrase string, size long, count long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, cover: int = 80) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of every language by how firmly they hold together.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends,
    pieces into words at spaces and tabs. A phrase lies within a piece and occurs
    ``least`` times or more. Cutting it in two gives its score: twice its count over
    the counts of both parts, in millionths, rounded down; the weakest cut counts,
    the first of equal ones. A phrase is left out if a longer one that contains it
    occurs at least ``cover`` percent as often.

    Returns ``lang`` (``und`` if missing), ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (those of the parts), ``n`` (words of the language) and ``score``. Missing
    texts are empty; repeated rows count as often as they occur; other columns are ignored.
    """
    share_package(docs.sparkSession)
    slices = _slices(docs, longest)
    counts = saved(frequent_phrases(slices, longest, least), "phrases")
    phrases = counts.where("size > 1").withColumnRenamed("count", "a")
    part = counts.select("lang", F.col("phrase").alias("part"), "count")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', int(k))").alias("head"), F.expr("substring_index(phrase, ' ', int(k - size))").alias("tail")
    )
    scored = (
        cuts.join(part.withColumnsRenamed({"part": "head", "count": "l"}), ["lang", "head"])
        .join(part.withColumnsRenamed({"part": "tail", "count": "r"}), ["lang", "tail"])
        .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(split(phrase, ' '), int(s), int(m)), ' '))))"
    covering = phrases.where("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {cover} * cast(a as decimal(20, 0))"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = slices.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
