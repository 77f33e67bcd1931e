"""Quality rules: fixed text statistics and a likelihood ratio between trusted texts and the raw corpus.

Words and pairs of words are hashed into buckets. Two multinomials over the
buckets, one of trusted documents and one of all documents, give each bucket a
log ratio; a document's score is the mean ratio of its words and pairs. Weights
are whole numbers, so a score doesn't depend on the order of its sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.llm.storage import saved
from monsoon.llm.text_columns import shingle_hashes, words

#: Weights and scores are in units of 1 / SCALE nats.
SCALE = 10_000

#: Trusted documents are dealt over so many parts, each of which is scored by what the others teach.
PARTS = 5


@dataclass(frozen=True)
class QualityModel:
    """A weight for each bucket, and the least mean weight of a document that is kept."""

    weights: tuple[int, ...]
    threshold: int


def _buckets(words: Column, count: int) -> Column:
    """The bucket of every word and of every pair of neighbours."""
    hashes = F.concat(F.transform(words, lambda w: F.xxhash64(w)), shingle_hashes(words, 2))
    return F.transform(hashes, lambda h: F.pmod(h, F.lit(count)).cast("int"))


def _score(words: Column, weights: tuple[int, ...], buckets: int, part: Column) -> Column:
    """Mean weight of the document's words and pairs, rounded down; 0 without words.

    ``weights`` may hold several sets of ``buckets`` weights, of which ``part`` names the document's.
    """
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<bigint>")
    total = F.aggregate(_buckets(words, buckets), F.lit(0).cast("bigint"), lambda a, b: a + F.get(table, b + part * buckets))
    return F.when(F.size(words) > 0, F.floor(total / (2 * F.size(words) - 1))).otherwise(F.lit(0).cast("bigint"))


def fit(docs: DataFrame, labels: DataFrame, buckets: int = 8192, kept_share: float = 0.99) -> QualityModel:
    """Learn bucket weights and the threshold.

    Trusted documents are all those that ``labels`` marks with quality 1 and not as
    toxic. Their counts and those of every document give the weights. The threshold
    is the score that ``kept_share`` of the trusted documents reach. As texts that
    gave weights score higher than new ones, each of them is scored there by weights
    from the other parts of ``PARTS``. Documents that the text rules reject don't
    count for the threshold, as short texts have the most extreme scores. Without
    trusted documents it keeps all.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    good = good.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(PARTS)).cast("int"))
    # Their ids are written first: Spark then knows whether to send them to the texts or
    # to deal out both sides, which moves the texts once.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    trusted = saved(texts.join(saved(good, "trusted_ids"), "doc_id"), "trusted_texts")

    def counts(texts: DataFrame, *keys: str) -> dict:
        """How often each bucket occurs, by ``keys`` and bucket."""
        found = texts.select(*keys, words(F.col("text")).alias("words")).select(*keys, F.explode(_buckets(F.col("words"), buckets)).alias("bucket"))
        return {tuple(row[:-1]): row[-1] for row in found.groupBy(*keys, "bucket").count().collect()}

    held, by_part = {bucket: n for (bucket,), n in counts(texts).items()}, counts(trusted, "part")
    every, fine = sum(held.values()), [sum(by_part.get((k, b), 0) for b in held) for k in range(PARTS)]
    if not sum(fine):
        return QualityModel((0,) * buckets, 0)

    def weights(parts: list[int]) -> tuple[int, ...]:
        found, total = [0] * buckets, sum(fine[k] for k in parts)
        for bucket, n in held.items():
            own = sum(by_part.get((k, bucket), 0) for k in parts)
            found[bucket] = round(SCALE * (log((own + 1) / (total + buckets)) - log((n + 1) / (every + buckets))))
        return tuple(found)

    others = [weights([k for k in range(PARTS) if k != part]) for part in range(PARTS)]
    scored = _scored(trusted, sum(others, ()), buckets, F.col("row.part"))
    # One row per distinct score, a whole number within the range of the weights.
    scores = [r for r in scored.groupBy("score").agg(F.count_if(~F.col("base_failed")).alias("count")).orderBy("score").collect() if r["count"]]
    model = weights(list(range(PARTS)))
    allowed, threshold = (1 - kept_share) * sum(r["count"] for r in scores), min(model)
    for r in scores:
        threshold, allowed = r["score"], allowed - r["count"]
        if allowed < 0:
            break
    return QualityModel(model, threshold)


def _repeated_words(places: Column) -> Column:
    """Words that lie in a run of three found twice or more; ``places`` holds hash and start of each run, sorted."""
    pairs = F.greatest(F.size(places) - 1, F.lit(0))
    both = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["start"], b["start"])).otherwise(F.array().cast("array<int>"))
    twice = F.flatten(F.zip_with(F.slice(places, F.lit(1), pairs), F.slice(places, F.lit(2), pairs), both))
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = lambda seen, start: F.struct((seen["words"] + start + 3 - F.greatest(start, seen["end"])).alias("words"), (start + 3).alias("end"))
    return F.aggregate(F.sort_array(F.array_distinct(twice)), none, covered, lambda seen: seen["words"]).cast("long")


def judged(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its statistics and verdict.

    ``base_failed``: under 50 words, or more than half of them in runs of three
    words that occur twice or more. ``kept``: the rules passed and the score
    reaches the model's threshold. A missing text counts as one without words.
    """
    # The partition number keeps Spark from moving a filter on ``kept`` down to the
    # scan, where it would take every text apart once for each mention.
    kept = ~F.col("base_failed") & (F.col("score") >= model.threshold) & (F.spark_partition_id() >= 0)
    return _scored(docs, model.weights, len(model.weights), F.lit(0)).withColumn("kept", kept)


def _scored(docs: DataFrame, weights: tuple[int, ...], buckets: int, part: Column) -> DataFrame:
    """The columns of ``judged`` but ``kept``, with the weights of each document's ``part``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    runs = shingle_hashes(F.col("words"), 3)
    places = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("hash"), i.alias("start"))))
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    return (
        docs.select(F.struct("*").alias("row"), text.alias("text"), words(text).alias("words"))
        .select("row", "text", "words", lines.alias("lines"), places.alias("places"))
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("places")).alias("n_repeat_words"),
            _score(F.col("words"), weights, buckets, part).alias("score"),
        )
        .withColumn("base_failed", (n_words < 50) | (100 * repeated > 50 * n_words))
    )
