"""Exact passages that an earlier document holds already, found with suffix arrays.

Documents are packed into slices. Every string of ``length`` bytes is led by an
anchor, the run of ``ANCHOR`` bytes in it with the smallest hash; equal strings
have equal anchors. Slices first learn which of their anchors other documents
share, then send the text around those to the part of the cluster that the anchor
names. There a suffix array over all texts of the part puts equal strings side by
side, and each slice hears which of its strings begin in a smaller document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.blocks import distinct, mix, power_tables, ragged, small_batches, text_bytes
from monsoon.llm.exchange import by_slice, combine, cut_keys
from monsoon.llm.storage import bucketed, saved, share_package
from monsoon.llm.suffix_array import common_prefixes, suffix_array

#: Bytes of an anchor: enough that unrelated texts seldom share one.
ANCHOR = 20

#: Rows without an id count as later than all others.
_NO_ID = np.iinfo(np.int64).max

_SLICE = pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())])
_SENT = pa.schema([("part", pa.int32()), ("slice", pa.int64()), ("docs", pa.binary()), ("lengths", pa.binary()), ("anchors", pa.binary()), ("data", pa.binary())])


def _hashes(data: np.ndarray, size: int, step: int = 1 << 19) -> np.ndarray:
    """The hash of each run of ``size`` bytes."""
    out = np.empty(max(0, len(data) - size + 1), np.uint64)
    powers, inverses = power_tables(step + size + 1)
    for low in range(0, len(out), step):
        part = data[low : low + step + size - 1].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        n = len(part) - size + 1
        out[low : low + n] = mix((sums[size:] - sums[:-size]) * inverses[:n])
    return out


def _runs(row: dict, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes with the same anchor, none over a document's end.

    For each run: the first string's start, the number of strings, the anchor's
    hash and the number of the document in its slice.
    """
    data, ends = np.frombuffer(row["data"], np.uint8), np.array([0, *row["ends"]], np.int64)
    if len(data) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    least, width, wanted = _hashes(data, ANCHOR), 1, length - ANCHOR + 1
    while width < wanted:
        move = min(width, wanted - width)
        least = np.minimum(least[:-move], least[move:])
        width += move
    inside = np.zeros(len(least) + 1, np.int8)
    sizes = np.diff(ends)
    whole = sizes >= length
    np.add.at(inside, ends[:-1][whole], 1)
    np.add.at(inside, np.minimum(ends[1:][whole] - length + 1, len(least)), -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[ends[:-1][whole]] = True
    starts = np.flatnonzero(new)
    stops = np.minimum(np.append(starts[1:], len(least)), len(least))
    doc = np.searchsorted(ends, starts, "right") - 1
    stops = np.minimum(stops, ends[doc + 1] - length + 1)
    # Smallest hashes lie near 0; mixed again, they spread evenly over the parts.
    return starts, stops - starts, mix(least[starts] + np.uint64(1)), doc


def _ids(row: dict) -> np.ndarray:
    return np.array([_NO_ID if i is None else i for i in row["doc_ids"]], np.int64)


def _anchors(row: dict, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors of a slice, 1 or 2 (for more) documents that hold each, and each run's anchor."""
    _, _, anchors, doc = _runs(row, length)
    keys, _, places = distinct(anchors)
    low, high = np.full(len(keys), _NO_ID), np.full(len(keys), -1)
    np.minimum.at(low, places, doc)
    np.maximum.at(high, places, doc)
    return keys, 1 + (high > low).astype(np.int64), places


def _segments(row: dict, length: int) -> dict:
    """The distinct texts around shared anchors, by anchor, and the runs that have each."""
    starts, strings, anchors, doc = _runs(row, length)
    _, _, places = _anchors(row, length)
    shared = np.frombuffer(b"".join(row["answers"] or []), np.int64)[places] > 1
    starts, strings, anchors, doc = starts[shared], strings[shared], anchors[shared], doc[shared]
    data = np.frombuffer(row["data"], np.uint8)
    ends = starts + strings + length - 1
    powers, inverses = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    prints = mix((sums[ends] - sums[starts]) * inverses[starts]) + strings.astype(np.uint64)
    _, at, number = distinct(prints)
    order = np.argsort(anchors[at], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    at, number = at[order], rank[number]
    first = np.full(len(at), _NO_ID)
    np.minimum.at(first, number, _ids(row)[doc])
    return {"start": starts[at], "length": ends[at] - starts[at], "anchor": anchors[at], "doc": first, "runs": (starts, strings, doc, number)}


def _begin_earlier(docs: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in the given texts, whether a text of a smaller document holds it.

    Equal texts count once, with their smallest document. A text that is then
    alone under its anchor has nothing to be compared with; the suffix array
    covers all others.
    """
    starts = np.cumsum(lengths) - lengths
    prints = np.empty(len(starts), np.uint64)
    powers, inverses = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    prints = mix((sums[starts + lengths] - sums[starts]) * inverses[starts]) + lengths.astype(np.uint64)
    _, at, number = distinct(prints)
    first = np.full(len(at), _NO_ID)
    np.minimum.at(first, number, docs)

    strings = lengths - length + 1
    least = np.repeat(first, strings[at])  # for each string of each distinct text
    _, _, group = distinct(anchors[at])
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    if len(several):
        own = lengths[at][several]
        text = np.zeros(int(own.sum()) + len(own) + 1, np.int16)
        place = np.cumsum(own + 1) - own - 1
        text[place + own] = 1
        text[ragged(place, own)] = data[ragged(starts[at][several], own)].astype(np.int16) + 2
        # Common prefixes are only right in the complete order, also where texts repeat themselves for long.
        order = suffix_array(text, len(text))
        shared = common_prefixes(text, order)[order] >= length
        holder = np.repeat(np.append(first[several], _NO_ID), np.append(own + 1, 1))[order]
        groups = np.flatnonzero(~shared)
        found = np.empty(len(text), np.int64)
        found[order] = np.repeat(np.minimum.reduceat(holder, groups), np.diff(np.append(groups, len(text))))
        own = own - length + 1
        least[ragged((np.cumsum(strings[at]) - strings[at])[several], own)] = found[ragged(place, own)]
    return least[ragged((np.cumsum(strings[at]) - strings[at])[number], strings)] < np.repeat(docs, strings)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut from every whole text the bytes that lie in a string of ``length`` bytes of an earlier document.

    Texts are UTF-8 bytes; a missing one is empty. A string is cut if it begins in a
    document with a smaller ``doc_id``, as the texts came in; strings don't cross
    documents. Returns ``doc_id``, ``n_bytes``, ``spans`` (start and end of each cut
    run of bytes) and ``kept`` (the remaining bytes), one row per row of ``docs``.
    Rows that repeat an id don't count as earlier than each other; rows without an
    id count as last.
    """
    share_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", 2 << 20):
            data, offsets = text_bytes(batch.column("text"))
            row = [number, batch.column("doc_id").to_pylist(), offsets[1:], data.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _SLICE)], schema=_SLICE)
            number += 1

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(len(batch)):
                yield batch.slice(i, 1).to_pylist()[0]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            keys, values, _ = _anchors(row, length)
            yield pa.RecordBatch.from_arrays([pa.array([row["slice"]]), pa.array([keys.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())], ["slice", "keys", "values"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    slices = bucketed(texts.mapInArrow(pack, "slice long, doc_ids array<long>, ends array<long>, data binary"), "text_slices", "slice")
    size = slices.agg(F.sum(F.length("data"))).first()[0] or 0
    sent = slices.mapInArrow(anchors, "slice long, keys binary, values binary")
    marked = slices.join(saved(by_slice(combine(sent, np.add.reduceat, size // 12)), "shared_anchors"), "slice", "left")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (1 << 20))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            found, data = _segments(row, length), np.frombuffer(row["data"], np.uint8)
            held, cuts = cut_keys(found["anchor"].view(np.uint64), parts)
            rows = [
                {"part": p, "slice": row["slice"], "docs": found["doc"][a:b].tobytes(), "lengths": found["length"][a:b].tobytes(), "anchors": found["anchor"][a:b].tobytes(), "data": data[ragged(found["start"][a:b], found["length"][a:b])].tobytes()}
                for p, a, b in zip(held, cuts, cuts[1:])
            ]
            yield pa.RecordBatch.from_pylist(rows, _SENT)

    def search(table: pa.Table) -> pa.Table:
        docs, lengths, anchors = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("docs", "lengths", "anchors"))
        earlier = _begin_earlier(docs, lengths, anchors, np.frombuffer(b"".join(table.column("data").to_pylist()), np.uint8), length)
        counts = [len(x) // 8 for x in table.column("docs").to_pylist()]
        ends = np.concatenate([[0], np.cumsum(lengths - length + 1)])[np.cumsum([0, *counts])]
        answers = pa.array([earlier[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.table({"slice": table.column("slice"), "part": table.column("part"), "answer": answers})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each(batches):
            found, data, ends = _segments(row, length), np.frombuffer(row["data"], np.uint8), np.array([0, *row["ends"]], np.int64)
            starts, strings, doc, number = found["runs"]
            earlier = np.frombuffer(b"".join(row["earlier"] or []), bool)
            sizes = found["length"] - length + 1
            own = earlier[ragged((np.cumsum(sizes) - sizes)[number], strings)] | np.repeat(found["doc"][number] < _ids(row)[doc], strings)
            change = np.zeros(len(data) + 1, np.int32)
            begun = ragged(starts, strings)[own]
            change[begun] += 1
            change[begun + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            first, last = gone.copy(), gone.copy()
            filled = ends[:-1] < ends[1:]
            first[1:] &= ~gone[:-1]
            last[:-1] &= ~gone[1:]
            first[ends[:-1][filled]], last[ends[1:][filled] - 1] = gone[ends[:-1][filled]], gone[ends[1:][filled] - 1]
            first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
            cuts, base = np.searchsorted(first, ends), np.searchsorted(ends, first, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(first - ends[base]), pa.array(last - ends[base])], ["start", "end"])
            kept = np.concatenate([[0], np.cumsum(~gone)])[ends]
            columns = [
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans),
                pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    answers = marked.mapInArrow(send, "part int, slice long, docs binary, lengths binary, anchors binary, data binary").groupBy("part").applyInArrow(search, "slice long, part int, answer binary")
    return marked.join(by_slice(answers).withColumnRenamed("answers", "earlier"), "slice", "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary")
