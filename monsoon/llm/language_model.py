"""Log-probabilities of documents under a weighted backoff automaton, beside a word-frequency baseline.

The automaton's states are the runs of up to two tokens that training texts hold.
A token that they hold after such a run is an arc with its smoothed probability,
and leads to the longest state that the tokens read so far end in. Any other
token is reached over the state's failure arc, which costs a weight and leads to
the state without the oldest token. Texts are read once from left to right.

The arcs grow with the corpus, so they stay spread over the cluster: every slice
of documents asks for the counts of its own runs, which are all arcs that its
texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.blocks import LOWER, distinct, mix, small_batches, span_hashes, text_bytes, word_spans
from monsoon.llm.exchange import by_slice, combine, unpacked
from monsoon.llm.storage import bucketed, saved, share_package

#: Key of the token that ends a text and, twice, stands before its first word.
END = np.uint64(0)

#: Tokens of the longest state.
MEMORY = 2

#: Bits of a run's key beyond those that number all runs: one in 65,536 runs shares the key of another, whatever the corpus.
SPARE_BITS = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LANE = 512
_LEVELS = 128

_SLICE = pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("places", pa.binary()), ("keys", pa.binary()), ("values", pa.binary()), ("trained", pa.int64())])


def _held_out(doc_id: int | None, folds: int, fold: int) -> bool:
    return crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == fold


def _places(row: dict) -> np.ndarray:
    """Which of the slice's distinct tokens each place holds."""
    return np.frombuffer(row["places"], np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _runs(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of two and three tokens of a slice, how often training texts hold each, and those that end at each token."""
    tokens, lengths = np.frombuffer(row["keys"], np.uint64)[_places(row)], np.array(row["lengths"], np.int64)
    last = np.concatenate([[END], tokens[:-1]])
    older = np.concatenate([[END], last[:-1]])
    older[np.cumsum(lengths) - lengths] = END
    pairs = mix(last * _STEP + tokens)
    unused = np.uint64(64 - bits)
    keys, _, places = distinct(np.concatenate([pairs, mix(pairs * _STEP + older + np.uint64(1))]) >> unused << unused)
    trained = np.tile(np.repeat(~np.array(row["held_out"], bool), lengths), MEMORY)
    return keys, np.bincount(places[trained], minlength=len(keys)).astype(np.int64), places.reshape(MEMORY, -1)


def _counts(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a slice: its own count, and for states of one and two tokens, how often training texts hold the state and then the token."""
    counts, places = unpacked(row["words"]), _places(row)
    lengths, single = np.array(row["lengths"], np.int64), counts[places]
    follow = unpacked(row["runs"])[_runs(row, bits)[2]]
    # A state's count is that of the run that ended one token earlier; ends have the smallest key, so they come first.
    states = np.concatenate([np.full((MEMORY, 1), counts[0]), [single[:-1], follow[0, :-1]]], axis=1)
    states[:, np.cumsum(lengths) - lengths] = counts[0]
    return single, states, follow


def _level(counts: np.ndarray) -> np.ndarray:
    """Half powers of two, so that states of about the same count share a failure weight."""
    return (2 * np.log2(np.maximum(counts, 1))).astype(np.int64)


def walk(arcs: np.ndarray, fails: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-probability of each token, reading from left to right.

    ``arcs[k]`` holds the log-probability of each token from the state of the k tokens
    before it, minus infinity where that state has no such arc; ``fails[k]`` is the
    weight of that state's failure arc. ``starts`` marks first tokens of texts. The
    tokens are cut into lanes that are read side by side; each first reads the
    tokens before it that bring it to the state of a single pass.
    """
    top, size = len(arcs) - 1, arcs.shape[1]
    lanes = -(-size // _LANE)
    at = np.arange(lanes) * _LANE - top
    state, found = np.zeros(lanes, np.int64), np.zeros(lanes * _LANE)
    for step in range(top + _LANE):
        place = np.clip(at + step, 0, size - 1)
        state[starts[place]] = top
        total = np.zeros(lanes)
        for k in range(top, 0, -1):
            failing = (state == k) & np.isneginf(arcs[k, place])
            total += np.where(failing, fails[k, place], 0)
            state -= failing
        if step >= top:
            found[at + step] = total + arcs[state, place]
        state = np.minimum(state + 1, top)
    return found[:size]


def score_documents(docs: DataFrame, folds: int = 5, fold: int = 1) -> DataFrame:
    """Score every whole text of ``docs`` with a model of those outside the held-out fold.

    A document is held out if the CRC-32 of its id as text leaves ``fold`` when
    divided by ``folds``; rows without id are trained on. Tokens are words, with A-Z
    in lower case, and one end. Returns one row per row of ``docs``: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from token frequencies with
    0.5 added to each) and ``score`` (log10 probability under the automaton). A
    missing text is an end alone; repeated rows each count and are each scored.

    A state's failure arc has the weight that leaving one out gives: of all places
    in training texts whose state is found about as often elsewhere, the share
    whose next token follows that state nowhere else. An arc has the rest of the
    weight by its count, and what the failure arc would give it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per slice: its distinct tokens, and which of them each place in its texts holds."""
        number = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", 2 << 20):
            ids = batch.column("doc_id").to_pylist()
            out = np.array([_held_out(i, folds, fold) for i in ids])
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            starts, ends, first = word_spans(data, offsets)
            tokens = np.insert(span_hashes(data, starts, ends), first[1:], END)
            lengths = np.diff(first) + 1
            keys, _, places = distinct(tokens)
            trained = places[np.repeat(~out, lengths)]
            values = np.bincount(trained, minlength=len(keys)).astype(np.int64)
            row = [number, ids, out, lengths, places.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), keys.tobytes(), values.tobytes(), len(trained)]
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _SLICE)], schema=_SLICE)
            number += 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(len(batch)):
                yield batch.slice(i, 1).to_pylist()[0]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            keys, values, _ = _runs(row, bits)
            columns = [pa.array([row["slice"]]), pa.array([keys.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "keys", "values"])

    share_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    slices = bucketed(texts.mapInArrow(cut, "slice long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, places binary, keys binary, values binary, trained long"), "token_slices", "slice")
    size = slices.agg(F.sum("trained"), F.sum(F.length("keys") / 8).cast("long"), F.sum(F.length("places") / 4).cast("long")).first()
    tokens, distinct_tokens, places = (n or 0 for n in size)
    words = saved(combine(slices, np.add.reduceat, distinct_tokens, bits=64), "token_counts")
    known = words.groupBy("part").agg(F.max("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0
    bits = min(64, (MEMORY * places).bit_length() + SPARE_BITS)
    asked = slices.select("slice", "held_out", "lengths", "places", "keys").mapInArrow(ask, "slice long, keys binary, values binary")
    runs = bucketed(by_slice(combine(asked, np.add.reduceat, MEMORY * places, bits=bits)).withColumnRenamed("answers", "runs"), "run_counts", "slice")
    counted = slices.select("slice", "doc_ids", "held_out", "lengths", "places", "keys").join(by_slice(words).withColumnRenamed("answers", "words"), "slice").join(runs, "slice")

    def leave_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places of training texts by their state's size and count elsewhere, and those whose token is new there."""
        seen = np.zeros((2, MEMORY * _LEVELS), np.int64)
        for row in rows(batches):
            _, states, follow = _counts(row, bits)
            used = np.repeat(~np.array(row["held_out"], bool), np.array(row["lengths"], np.int64)) & (states > 1)
            level = _level(states - 1) + np.arange(MEMORY)[:, None] * _LEVELS
            for line, chosen in zip(seen, (used, used & (follow == 1))):
                line += np.bincount(level[chosen], minlength=MEMORY * _LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(MEMORY * _LEVELS)), *map(pa.array, seen)], ["level", "n", "new"])

    weights = np.full(MEMORY * _LEVELS, 0.5)
    for level, n, new in counted.mapInArrow(leave_out, "level long, n long, new long").groupBy("level").agg(F.sum("n"), F.sum("new")).collect():
        weights[level] = (new + 1) / (n + 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            single, states, follow = _counts(row, bits)
            lengths = np.array(row["lengths"], np.int64)
            first = np.cumsum(lengths) - lengths
            fail = np.where(states > 0, weights[_level(states) + np.arange(MEMORY)[:, None] * _LEVELS], 1.0)
            chance = (single + 0.5) / (tokens + 0.5 * (known + 1))
            here = np.log10(chance)
            arcs = [here]
            for k in range(MEMORY):
                chance = fail[k] * chance + (1 - fail[k]) * follow[k] / np.maximum(states[k], 1)
                arcs.append(np.where(follow[k] > 0, np.log10(chance), -np.inf))
            starts = np.zeros(len(single), bool)
            starts[first] = True
            steps = walk(np.array(arcs), np.concatenate([np.zeros((1, len(single))), np.log10(fail)]), starts)
            sums = [np.add.reduceat(each, first) for each in ((single > 0).astype(np.int64), here, steps)]
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"]), pa.array(lengths), pa.array(sums[0]), pa.array(np.full(len(lengths), tokens)), pa.array(sums[1]), pa.array(sums[2])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
