"""Corpus-wide sums and minima for keys that lie in many slices, moved as packed arrays.

A slice is a run of documents with its distinct 64-bit keys in ascending order.
Each slice sends every key once, however often its documents hold it, so a key
in a third of all documents costs no task more than one entry a slice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY = "slice long, part int, answer binary, distinct long"


def cut_keys(keys: np.ndarray, parts: int) -> tuple[list[int], list[int]]:
    """The parts that hold any of the ascending keys, and where each begins, plus the end.

    Equal keys of all slices lie in the same part.
    """
    part = keys // np.uint64((1 << 64) // parts + 1)
    new = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    return part[new].tolist(), [*new.tolist(), len(keys)]


def _planes(packed: bytes) -> bytes:
    """The first bytes of all 8-byte numbers, then the second ones, and so on: those that differ little compress well."""
    return np.frombuffer(packed, np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a column that ``_planes`` made."""
    return np.concatenate([np.frombuffer(piece.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(kind).ravel() for piece in column])


def unpacked(pieces: list[bytes]) -> np.ndarray:
    """A slice's answers from a ``combine`` with ``bits``."""
    return np.concatenate([np.empty(0, np.int64), *(np.frombuffer(zstandard.decompress(piece), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for piece in pieces)])


def _gaps(keys: bytes, bits: int) -> bytes:
    """The upper ``bits`` of the first key, and each key's distance from the one before it."""
    return np.diff(np.frombuffer(keys, np.uint64) >> np.uint64(64 - bits), prepend=np.uint64(0)).tobytes()


def combine(slices: DataFrame, combiner: Callable[[np.ndarray, np.ndarray], np.ndarray], keys: int, part_keys: int = 1 << 19, bits: int | None = None) -> DataFrame:
    """Combine the values of equal keys over all slices and answer each slice.

    ``slices`` has ``slice`` (long), ``keys`` (uint64, ascending, distinct) and
    ``values`` (int64), both packed. ``combiner`` gets the values sorted by key and
    the start of each key's run. ``keys`` is the number of keys that all slices hold,
    or a little more; a part has about ``part_keys``. Returns rows of ``slice``, ``part``, ``answer`` (the
    combined value of each of the slice's keys in that part, in order) and
    ``distinct`` (keys of the part with a positive answer). With ``bits``, only
    that many upper bits of a key may be set; keys then travel as gaps and everything
    compressed, which saves memory and disk where slices hold very many, and
    ``unpacked`` reads the answers.
    """
    parts = max(int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-keys // part_keys))

    def pack(numbers: bytes) -> bytes:
        return zstandard.compress(_planes(numbers), 1) if bits else _planes(numbers)

    def send(batches):
        for batch in batches:
            for number, keys, values in zip(*(batch.column(c).to_pylist() for c in ("slice", "keys", "values"))):
                held, cuts = cut_keys(np.frombuffer(keys, np.uint64), parts)
                own = [keys[8 * a : 8 * b] for a, b in zip(cuts, cuts[1:])]
                own = [_gaps(k, bits) for k in own] if bits else own
                rows = [{"part": p, "slice": number, "keys": pack(k), "values": pack(values[8 * a : 8 * b])} for p, k, a, b in zip(held, own, cuts, cuts[1:])]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("slice", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())]))

    def answer(table: pa.Table) -> pa.Table:
        if bits:
            for column in ("keys", "values"):
                plain = pa.array([zstandard.decompress(piece.as_buffer()) for piece in table.column(column)], pa.binary())
                table = table.set_column(table.schema.get_field_index(column), column, plain)
        keys, values = _numbers(table.column("keys"), np.uint64), _numbers(table.column("values"), np.int64)
        ends = np.cumsum([0, *(len(piece.as_buffer()) for piece in table.column("keys"))]).tolist()
        if bits:
            for a, b in zip(ends, ends[1:]):
                keys[a // 8 : b // 8] = np.cumsum(keys[a // 8 : b // 8]) << np.uint64(64 - bits)
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        found = combiner(values[order], np.flatnonzero(new))
        out = np.empty(len(keys), np.int64)
        out[order] = found[np.cumsum(new) - 1]
        data = out.tobytes()
        answers = pa.array([pack(data[a:b]) if bits else data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
        distinct = pa.array(np.full(len(table), int((found > 0).sum())))
        return pa.table({"slice": table.column("slice"), "part": table.column("part"), "answer": answers, "distinct": distinct})

    sent = slices.select("slice", "keys", "values").mapInArrow(send, "part int, slice long, keys binary, values binary")
    return sent.groupBy("part").applyInArrow(answer, REPLY)


def by_slice(answers: DataFrame) -> DataFrame:
    """``slice`` and ``answers``: its answers for all keys in order, in pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("part", "answer")))
    return answers.groupBy("slice").agg(pieces.alias("pieces")).select("slice", F.col("pieces.answer").alias("answers"))
