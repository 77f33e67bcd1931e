"""Exact token lengths of a corpus as one histogram that answers every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.llm.blocks import small_batches
from monsoon.llm.encoder import encoder
from monsoon.llm.storage import share_package


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` (end token included) of every row of ``docs``.

    ``tokenizer`` is the path of a word tokenizer file (see ``WordEncoder``).
    A missing or empty text has one token, the end.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            lengths = encoder(tokenizer).counts(batch.column("text")) + 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths.astype(np.int64))], ["doc_id", "n_tokens"])

    share_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Number of documents of each token length."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, what a context limit of that length keeps.

    One row per length: ``documents`` of just that length, ``documents_longer``,
    ``tokens`` in all documents, ``tokens_kept`` when each document is cut to
    the limit, and ``quantile``, the share of documents that fit whole. Between
    two lengths, ``tokens_kept`` rises by ``documents_longer`` for each token, so
    the table answers every limit. No documents give no rows.

    The running sums pass through one task. Distinct lengths are few: their sum
    can't exceed the corpus's tokens, so T tokens have at most sqrt(2 T) of them.
    """
    longest_first = Window.orderBy(F.desc("n_tokens"))
    above = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    longer = F.coalesce(F.sum("documents").over(above), F.lit(0))
    tokens_longer = F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(above), F.lit(0))
    total = F.sum(F.col("documents") * F.col("n_tokens")).over(everything)
    return histogram.select(
        "n_tokens",
        "documents",
        longer.alias("documents_longer"),
        total.alias("tokens"),
        (total - tokens_longer + longer * F.col("n_tokens")).alias("tokens_kept"),
        (1 - longer / F.sum("documents").over(everything)).alias("quantile"),
    )
