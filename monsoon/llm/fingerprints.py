"""Document sketches that keep a fixed fraction of all word runs.

A sketch holds the hashes of a text's word runs that fall below a threshold, the
same for every text. It grows with the text, so a short text can be looked up in
a very long one, and the sketch of several texts is the union of theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from monsoon.llm.blocks import LOWER, mix, small_batches, span_hashes, text_bytes, word_spans
from monsoon.llm.storage import share_package


def _packed(keys: np.ndarray, rows: int) -> pa.Array:
    """A binary column with the lower half of each row's keys; the upper half is the row number."""
    ends = np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << np.uint64(32)) * 4
    hashes = keys.astype(">u4")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(hashes)]).cast(pa.binary())


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``_packed``, and the number of hashes in each row."""
    data, offsets = text_bytes(column)
    counts = np.diff(offsets) // 4
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(32), counts)
    return rows + np.frombuffer(data.tobytes(), ">u4").astype(np.uint64), counts


def _sketches(texts: pa.Array, share: float, shingle: int) -> pa.Array:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words, counts = span_hashes(data, starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    width = np.minimum(counts, shingle)[text]
    place = np.flatnonzero(np.arange(len(words)) + width <= first[1:][text])
    width, text = width[place], text[place]
    prints = np.zeros(len(place), np.uint64)
    for k in range(shingle):
        more = width > k
        prints[more] = mix(prints[more] + words[place[more] + k] + np.uint64(k))
    kept = prints < np.uint64(min(int(share * 2.0**64), 2**64 - 1))
    # A text with none below the threshold keeps its smallest hash, so no text with words has an empty sketch.
    bare = np.flatnonzero((counts > 0) & (np.bincount(text[kept], minlength=len(counts)) == 0))
    if len(bare):
        heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        least = np.zeros(len(counts), np.uint64)
        least[text[heads]] = np.minimum.reduceat(prints, heads)
        kept |= np.isin(text, bare) & (prints == least[text])
    low = prints[kept] & np.uint64(0xFFFFFFFF)
    return _packed(np.unique((text[kept].astype(np.uint64) << np.uint64(32)) + low), len(counts))


def sketches(texts: pa.Array, share: float = 1 / 8, shingle: int = 5) -> pa.Array:
    """The sketch of every text of an Arrow column; see ``with_fingerprints``."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    found = [_sketches(piece.column(0), share, shingle) for piece in small_batches([batch], "text", 4 << 20)]
    return pa.concat_arrays(found) if found else pa.array([], pa.binary())


def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    """The likeness of two columns of sketches, row by row; see ``likeness``."""
    (left, some), (right, more) = _keys(a), _keys(b)
    shared = np.intersect1d(left, right, assume_unique=True) >> np.uint64(32)
    both = np.bincount(shared.astype(np.int64), minlength=len(some))
    smaller = np.minimum(some, more)
    return pa.array(np.where(smaller > 0, both / np.maximum(smaller, 1), (some == more).astype(float)))


def with_fingerprints(df: DataFrame, text: str = "text", into: str = "fingerprint", share: float = 1 / 8, shingle: int = 5) -> DataFrame:
    """``df`` with the sketch of column ``text`` as the binary column ``into``, replacing one of that name.

    Words are separated by ASCII white space, with A-Z in lower case. A sketch has
    four bytes for each different run of ``shingle`` words whose 64-bit hash lies in
    the lowest ``share`` of all values, in ascending order. A shorter text is one
    run; a missing text or one without words has an empty sketch.
    """

    @F.arrow_udf(BinaryType())
    def sketch(column: pa.Array) -> pa.Array:
        return sketches(column, share, shingle)

    share_package(df.sparkSession)
    return df.withColumn(into, sketch(F.col(text)))


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return likenesses(a, b)


@F.arrow_udf(BinaryType())
def _union(a: pa.Array, b: pa.Array) -> pa.Array:
    return _packed(np.union1d(_keys(a)[0], _keys(b)[0]), len(a))


def likeness(a: Column, b: Column) -> Column:
    """The share of the smaller sketch that the other holds: how much of the shorter text lies in the longer one.

    From 0 to 1. Two empty or missing sketches are alike, an empty one is unlike any other.
    """
    return _likeness(a, b)


def union(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return _union(a, b)
