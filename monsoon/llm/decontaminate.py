"""Benchmark items inside documents, found by small MinHash sketches and verified by exact containment."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.llm.text_columns import plain_words, shingle_hashes


def _shingles(words: Column, size: int) -> Column:
    """Distinct hashes of all runs of ``size`` words; fewer words are one run."""
    whole = F.when(F.size(words).between(1, size - 1), F.array(F.xxhash64(words)))
    return F.array_distinct(F.coalesce(whole, shingle_hashes(words, size)))


def leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8, block: int = 1_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item whose word shingles it holds to at least ``containment``.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct, of the item), ``n_found``
    and ``containment``; rows that would repeat are given once. Words are letters and
    digits in lower case. A text of fewer than ``shingle`` words is one sequence, so
    an item that short is found only where it is the whole document. Missing texts
    and those without words match nothing. Items that share an id are searched for
    one by one.

    An item is short and a document may be long, so their whole MinHash sketches
    never agree. Instead, items are partitioned by size: one with s shingles may
    miss at most m = s - ceil(containment s) of them, so a sketch of its m + 1
    smallest hashes has one in every document that holds the item. Each
    document's shingles look up those sketches, and a hit is verified on all
    shingles. Items go to the executors in blocks of about ``block`` shingles, each
    item's shingles once; a larger benchmark takes more passes.
    """
    least = F.ceil(F.lit(containment) * F.col("n_shingles") - F.lit(1e-9)).cast("int")
    items = (
        benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
        .select("item_id", F.sort_array(_shingles(F.col("words"), shingle)).alias("shingles"))
        .select("*", F.xxhash64("item_id", "shingles").alias("item"), F.size("shingles").alias("n_shingles"))
        .where("n_shingles > 0")
        .dropDuplicates(["item"])
        .withColumn("least", least)
    )
    blocks = max(1, ceil((items.agg(F.sum("n_shingles")).first()[0] or 0) / block))
    texts = docs.select("doc_id", plain_words(F.col("text")).alias("words")).select("doc_id", _shingles(F.col("words"), shingle).alias("found"))
    # The outer form keeps Spark from testing each text for shingles before it makes them.
    looked_up = texts.select("doc_id", "found", F.explode_outer("found").alias("hash"))

    def search(part: int) -> DataFrame:
        own = items.where(F.pmod("item", F.lit(blocks)) == part)
        sketch = own.select("item", F.explode(F.slice("shingles", F.lit(1), F.col("n_shingles") - F.col("least") + 1)).alias("hash"))
        hits = looked_up.join(F.broadcast(sketch), "hash").join(F.broadcast(own), "item")
        return hits.select("doc_id", "item_id", "n_shingles", "least", F.size(F.array_intersect("shingles", "found")).alias("n_found")).where("n_found >= least").distinct()

    return reduce(DataFrame.union, map(search, range(blocks))).select("doc_id", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"))
