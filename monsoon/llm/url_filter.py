"""Allow or block addresses by host and path rules, and by likeness to ruled addresses where no rule fits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.llm.automaton import train
from monsoon.llm.blocks import small_batches
from monsoon.llm.storage import share_package

#: (verdict, host, path): a rule holds for the host and its subdomains, for paths that start so.
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def judge_urls(pages: DataFrame, rules: list[Rule], order: int = 5, least_share: float = 5e-5, steps: int = 1000) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides. Other addresses go to two byte models, one of
    the addresses that rules allow and one of those that they block: ``score`` is
    the difference of log10 probabilities per byte. The limit between the two is
    calibrated on the fifth of the ruled addresses that the models don't see: the
    score, in steps of 1 / ``steps``, at which the shares of wrongly allowed and
    wrongly blocked ones are least in sum, midway to the next score seen. A missing address has host and path
    empty and score 0. Without ruled addresses of both kinds, all others pass.
    """
    share_package(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    longest = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    on_host = lambda h: (F.col("host") == h) | F.endswith("host", F.lit("." + h))
    fits = [F.when(on_host(h) & F.startswith("path", F.lit(p)), F.lit(i)) for i, (_, h, p) in enumerate(longest)]
    name, ruling = F.array(*[F.lit(h + p) for _, h, p in longest]), F.array(*[F.lit(v) for v, _, _ in longest])
    found = (
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .withColumn("fit", F.coalesce(*fits))
        .select("page_id", "url", "host", "path", F.get(name, F.col("fit")).alias("rule"), F.get(ruling, F.col("fit")).alias("ruling"))
    )
    known = found.where("ruling is not null").select("ruling", F.col("url").cast("binary").alias("text"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))
    models = pages.sparkSession.sparkContext.broadcast([train(known.where((F.col("ruling") == v) & ~F.col("held_out")), order, least_share) for v in ("allow", "block")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "url", 2 << 20):
            urls = [(url or "").encode() for url in batch.column("url").to_pylist()]
            allowed, blocked = (model.scores(urls) for model in models.value)
            lengths = np.fromiter(map(len, urls), np.int64, len(urls))
            scores = np.where(lengths > 0, (allowed - blocked) / (lengths + 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    scored = found.mapInArrow(compare, "page_id long, url string, host string, path string, rule string, ruling string, score double")
    unseen = scored.where("ruling is not null").where(F.pmod(F.xxhash64("url"), F.lit(5)) == 0)
    step = F.floor(F.col("score") * steps).alias("step")
    # Scores lie within the range of the models' log-probabilities, so steps are few.
    rows = unseen.groupBy(step).agg(F.count_if(F.col("ruling") == "allow").alias("allow"), F.count_if(F.col("ruling") == "block").alias("block")).orderBy("step").collect()
    allow, block = sum(r["allow"] for r in rows), sum(r["block"] for r in rows)
    limit = None
    if allow and block:
        wrong, least = 1.0, 1.0  # nothing is blocked yet: all that should be are wrong
        limit = rows[0]["step"]
        for r, above in zip(rows, [*rows[1:], rows[-1]]):
            wrong += r["allow"] / allow - r["block"] / block
            if wrong < least:
                limit, least = max(r["step"] + 1, (r["step"] + 1 + above["step"]) // 2), wrong
    by_score = F.lit("allow") if limit is None else F.when(F.col("score") * steps >= limit, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruling", by_score).alias("verdict"), "score")
