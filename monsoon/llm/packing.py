"""Batches of equally padded documents, with bucket lengths that waste least."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.llm.storage import saved
from monsoon.llm.token_counts import length_histogram, token_lengths


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The padded lengths of at most ``buckets`` buckets with the least padding in total.

    ``lengths`` are distinct and ascending. Dynamic programming: the best way to
    cover all lengths up to one of them with k buckets extends a best way with
    k - 1 buckets that ends at a shorter length.
    """
    size = len(lengths)
    if not size:
        return []
    documents = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    padding = np.full(size + 1, np.inf)
    padding[0] = 0.0
    cuts = []
    for _ in range(min(buckets, size)):
        best, cut = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        best[0] = 0.0
        for end in range(1, size + 1):
            waste = padding[:end] + lengths[end - 1] * (documents[end] - documents[:end]) - (tokens[end] - tokens[:end])
            cut[end] = np.argmin(waste)
            best[end] = waste[cut[end]]
        padding = best
        cuts.append(cut)
    bounds, end = [], size
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = cut[end]
    return bounds[::-1]


def pack_batches(docs: DataFrame, tokenizer: str, context: int = 2048, budget: int = 65536, buckets: int = 16, slices: int = 1024) -> DataFrame:
    """Assign every document of ``docs`` to a batch of at most ``budget`` padded tokens.

    A document of more than ``context`` tokens is cut into pieces of that length
    and a rest, so no token is lost. Pieces of a bucket are padded to its length.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (in tokens),
    ``n_tokens``, ``bucket_length``, ``batch`` (numbered within its bucket) and
    ``slot``. Empty and missing texts hold one end token. Every row of ``docs``
    counts, also rows that repeat or lack an id. No rows give no batches.

    A bucket may hold most of the corpus, so its pieces are numbered in
    ``slices`` slices by a hash of the id, each after the one before it; every
    batch but the last of a bucket is full.
    """
    if not 0 < context <= budget:
        raise ValueError("a batch must hold at least one full context")
    lengths = saved(token_lengths(docs, tokenizer), "token_lengths")
    piece = F.explode(F.sequence(F.lit(0), F.floor((F.col("n_tokens") - 1) / context).cast("int"))).alias("piece")
    pieces = lengths.select("doc_id", "n_tokens", piece).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * context).alias("start"),
        F.least(F.lit(context).cast("long"), F.col("n_tokens") - F.col("piece") * context).alias("n_tokens"),
    )
    # At most one row for each length up to the context.
    histogram = np.array(length_histogram(pieces).orderBy("n_tokens").collect(), np.int64).reshape(-1, 2)
    bounds = bucket_lengths(histogram[:, 0], histogram[:, 1], buckets) or [context]

    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= bound, bound) for bound in bounds])
    placed = pieces.withColumns({"bucket_length": bucket, "slice": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices))})
    before = Window.partitionBy("bucket_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # At most buckets x slices rows.
    offsets = placed.groupBy("bucket_length", "slice").count().select("bucket_length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("bucket_length", "slice").orderBy("doc_id", "piece", "n_tokens")
    place = F.col("before") + F.col("place") - 1
    capacity = F.floor(F.lit(budget) / F.col("bucket_length"))
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(offsets), ["bucket_length", "slice"])
        .select("doc_id", "piece", "start", "n_tokens", "bucket_length", F.floor(place / capacity).alias("batch"), (place % capacity).cast("int").alias("slot"))
    )
