"""Token ids in compact files: frequency ranks, byte-aligned, with the lengths apart from the data.

The commonest token of the corpus has rank 0, so most tokens fit one byte. Each
rank takes one to four little-endian bytes; a control byte holds the lengths of
four ranks in two bits each. Readers turn control bytes into byte masks by one
table look-up and fill whole arrays at once.

A folder holds two Parquet tables: ``ranks`` (the token of each rank) and
``blocks`` (control and data bytes of a run of documents in ascending id order).
Parquet carries the bytes so that Spark's commit protocol guards them and any
store that Spark reads can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monsoon.llm.blocks import small_batches, text_bytes
from monsoon.llm.encoder import encoder
from monsoon.llm.storage import saved, share_package

_SIZES = np.array([[1 + (control >> shift & 3) for shift in (0, 2, 4, 6)] for control in range(256)])
#: For each control byte, which of the 16 bytes of four numbers are stored.
_STORED = (np.arange(4) < _SIZES[:, :, None]).reshape(256, 16)

_BLOCK = "part int, tokens_before long, n_tokens long, doc_ids array<long>, lengths array<long>, control binary, data binary"


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    sizes = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = sizes[:, 0] | sizes[:, 1] << 2 | sizes[:, 2] << 4 | sizes[:, 3] << 6
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers that ``pack_numbers`` stored."""
    stored = _STORED[np.frombuffer(control, np.uint8)]
    out = np.zeros(stored.shape, np.uint8)
    out[stored] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:count]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text of ``docs`` and write the ids to a new folder ``path``.

    Each document ends with ``end_id``; a missing or empty text is that id alone.
    Rows without ``doc_id`` come first, rows that repeat one stand side by side.
    """
    spark = docs.sparkSession
    share_package(spark)
    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            ids, ends = encoder(tokenizer).ids(batch.column("text"))
            ids, ends = np.insert(ids, ends[1:], end_id).astype(kind), ends + np.arange(len(ends))
            lengths = pa.py_buffer((ends * ids.itemsize).astype(np.int32))
            column = pa.Array.from_buffers(pa.binary(), len(batch), [None, lengths, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(text_bytes(batch.column("ids"))[0].view(kind), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    encoded = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary"), "token_ids")
    # At most one row for each token of the vocabulary.
    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(rank, token) for rank, token in enumerate(by_rank)], "rank int, id long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(size, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, schema = 0, None
        for batch in small_batches(batches, "ids", 4 << 20):
            data, ends = text_bytes(batch.column("ids"))
            ids, lengths = data.view(kind), np.diff(ends) // np.dtype(kind).itemsize
            control, data = pack_numbers(ranks[ids])
            row = {"part": TaskContext.get().partitionId(), "tokens_before": before, "n_tokens": len(ids), "doc_ids": batch.column("doc_id").to_pylist(), "lengths": lengths, "control": control, "data": data}
            schema = schema or pa.schema([("part", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
            yield pa.RecordBatch.from_pylist([row], schema)
            before += len(ids)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = encoded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    in_order.mapInArrow(pack, _BLOCK).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    by_rank = np.array([row.id for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    # One row for each partition that was written.
    parts, start, starts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect(), 0, {}
    for row in parts:
        starts[row.part] = start
        start += row.n

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                row = {name: batch.column(name)[block] for name in batch.schema.names}
                n = row["n_tokens"].as_py()
                ids = by_rank[unpack_numbers(row["control"].as_py(), row["data"].as_py(), n)]
                ends = np.concatenate([[0], np.cumsum(row["lengths"].values.to_numpy())])
                column = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                first = starts[row["part"].as_py()] + row["tokens_before"].as_py()
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(first + ends[:-1]), pa.array(np.diff(ends)), column], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
