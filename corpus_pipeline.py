"""From raw documents to training batches, stage by stage.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``; the last returns the batches. Rows without ``doc_id``
pass the stages that compare documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monsoon.llm import decontaminate, lines, packing, quality, simhash
from monsoon.llm.queries import word_tokenizer
from monsoon.llm.storage import saved
from monsoon.sources.tables import read_table


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``found``."""
    return docs.join(saved(found.select("doc_id").distinct(), "dropped_documents"), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text rules and read like trusted ones."""
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return quality.judged(docs, model).where("kept").select("row.*")


def drop_similar_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier place holds, exactly or nearly."""
    return lines.without_similar_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicates(docs, shingle=3, radius=2).where("doc_id != component_id"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontaminate.leaks(docs, read_table(spark, data_dir, "benchmark")))


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch and slot of every remaining document."""
    return packing.pack_batches(docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_similar_lines),
    ("near-duplicates", drop_similar_documents),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each written as Parquet and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
