"""All stages in a row, over made-up documents whose fate is known."""

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from monsoon.llm.storage import saved
from monsoon.sources.tables import read_table


def stages(spark, docs, folder):
    """The documents after each stage but the last, and the batches."""
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), "stage")
        kept[name] = docs
    return kept


def test_planted_copies_and_benchmark_items_go(spark, small):
    docs, benchmark = read_table(spark, small, "documents"), read_table(spark, small, "benchmark")
    good = corpus_pipeline.keep_good_texts(spark, docs, small).where(F.length("text") > 1500).orderBy("doc_id").limit(2).collect()
    item = max((r.text for r in benchmark.collect() if r.text), key=len)
    # Made up for the test: a copy, and two texts with a benchmark item as one long line, which is like no other line or document.
    texts = {900001: good[0].text, 900002: " ".join([good[0].text, good[1].text, item]).replace("\n", " ")}
    planted = docs.limit(1).crossJoin(spark.createDataFrame(list(texts.items()), "new_id long, new_text string"))
    planted = planted.withColumn("doc_id", F.col("new_id").cast(docs.schema["doc_id"].dataType)).withColumn("text", F.col("new_text")).select(docs.columns)
    kept = stages(spark, docs.union(planted), small)
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert {900001, 900002} <= ids["quality rules"]
    assert 900001 not in ids["near-duplicates"]
    assert 900002 in ids["near-duplicates"] - ids["decontamination"]
    assert all(kept[name].columns == docs.columns for name in list(kept)[:-1])
    assert ids["packing"] == ids["decontamination"] != set()


def test_no_documents(spark, small):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small, name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
