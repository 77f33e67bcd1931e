"""One callable ``(spark, data_dir) -> DataFrame`` per operator, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.config import run_dir
from monsoon.llm import decontaminate, language_model, lines, packing, passages, phrases, quality, simhash, token_counts, token_files, url_filter
from monsoon.sources.tables import read_table


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and list, from the files, where each document lies.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its ids.
    """
    path = run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), word_tokenizer(), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def context_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and documents that each context limit keeps of all documents."""
    lengths = token_counts.token_lengths(read_table(spark, data_dir, "documents"), word_tokenizer())
    return token_counts.context_totals(token_counts.length_histogram(lengths))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch and slot of every document, in buckets with the least padding."""
    return packing.pack_batches(read_table(spark, data_dir, "documents"), word_tokenizer())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return quality.judged(docs, model).select("row.doc_id", *columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model trained on four fifths of them."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


#: Which addresses to take: all of com, of example.com's English pages only those on www, no Spanish or French ones of net.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by its address."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line, exactly or nearly, with the line that stays."""
    found = lines.similar_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "line", "kept_doc_id", "kept_line")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    found = passages.without_repeats(read_table(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def firm_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of two to four words of every language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
