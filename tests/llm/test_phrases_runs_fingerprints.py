"""Phrases, runs and fingerprints of small invented texts, against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.llm import fingerprints, phrases, word_runs

DOCS = "doc_id long, text string, lang string, size string, count long"


@pytest.fixture(scope="module")
def texts():
    """Invented texts with common phrases, repeated patterns, odd white space, empty and missing ones."""
    random.seed(11)
    common = ["new york", "of the", "in spite of", "As A Matter of", "état d'esprit"]
    make = lambda n: " ".join(random.choice(common) if random.random() < 0.4 else random.choice("abcdefgh") + random.choice(",. \t") for _ in range(n))
    found = [make(random.randint(1, 60)) for _ in range(60)]
    found += ["x y " * 9 + "x", "spam " * 40, "a b c " * 3 + "tail", "one two\n" * 7, "", None, " \n\t ", ":;!?", make(4000), make(5) * 6]
    return found + found[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, (None, "en", "fr")[i % 3], "other", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def expected_phrases(rows, longest, least, top, cover):
    counts, sizes, found = Counter(), Counter(), {}
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    covered = {(lang, p[i : i + k]) for (lang, p), n in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n >= cover * counts[lang, p[i : i + k]]}
    for (lang, p), n in candidates.items():
        if (lang, p) not in covered:
            score, k = min((2000000 * n // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -n, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [(lang, i, p.decode(), -n, l, r, sizes[lang], -score) for lang in sorted(found) for i, (score, n, p, l, r) in enumerate(sorted(found[lang])[:top], 1)]


def test_phrases_equal_counts_of_the_texts(docs, texts):
    rows = [(t, (None, "en", "fr")[i % 3]) for i, t in enumerate(texts)]
    for least, top in ((30, 2000), (3, 25)):
        found = phrases.collocations(docs, least=least, top=top).orderBy("lang", "rank").collect()
        assert [tuple(r) for r in found] == expected_phrases(rows, 4, least, top, 80)
        assert found


def test_phrases_that_share_a_fingerprint_are_counted_apart(spark, docs, texts, monkeypatch):
    class Colliding(phrases._Runs):
        def prints(self, starts, size):
            return super().prints(starts, size) % np.uint64(50)

    slices = phrases._slices(docs, 3)
    expected = {(r.lang, r.phrase): r["count"] for r in phrases.frequent_phrases(slices, 3, 5).collect()}
    monkeypatch.setattr(phrases, "_Runs", Colliding)
    runs = [Colliding({k: _scalar(v) for k, v in r.asDict().items()}) for r in slices.collect()]
    counted = Counter()
    for row, each in zip(slices.collect(), runs):
        where = each.starts(2)
        found, n = phrases._counted(each, where, each.prints(where, 2), 2)
        counted.update({(row.lang, p.decode()): int(c) for p, c in zip(found.to_pylist(), n)})
    assert {k: n for k, n in counted.items() if n >= 5} == {k: n for k, n in expected.items() if k[1].count(" ") == 1}


def _scalar(value):
    import pyarrow as pa

    return pa.scalar([bytes(v) for v in value], pa.list_(pa.binary())) if isinstance(value, list) else pa.scalar(bytes(value) if isinstance(value, bytearray) else value)


def expected_runs(words, shortest, repeats):
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for end in [i for i in range(len(words) - q) if words[i] != words[i + q]] + [len(words) - q]:
            length, part = end - start + q, words[start : end + q]
            if end > start and length >= max(shortest, repeats * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest, repeats", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_brute_force(shortest, repeats):
    random.seed(shortest)
    for _ in range(400):
        symbols = []
        for _ in range(random.randint(1, 12)):
            symbols += [random.randrange(3) for _ in range(random.randint(1, 5))] * random.choice([1, 1, 2, 5])
        assert [tuple(r) for r in word_runs.find_runs(np.array(symbols), shortest, repeats).tolist()] == expected_runs(symbols, shortest, repeats)


def test_texts_keep_one_period_of_each_run(spark, docs, texts):
    rows = {r.doc_id: r for r in word_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected_runs(words, 6, 4)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    digests = {r.doc_id: r for r in word_runs.run_digests(docs).collect()}
    assert digests[60][1:6] == (1, 0, 19, 2, 9500) and digests[64][1:6] == (0, None, None, None, None)


def test_fingerprints_measure_how_much_of_a_text_lies_in_another(spark):
    random.seed(2)
    make = lambda n: " ".join(str(random.randrange(10**6)) for _ in range(n))
    long, short = make(20000), make(3)
    part = " ".join(long.split()[5000:6000])
    pairs = [(part, long, 1.0), (long, make(20000), 0.0), (part + " " + make(1000), long, 0.5), (short, short.upper(), 1.0), ("", None, 1.0), ("", short, 0.0), (None, long, 0.0)]
    df = spark.createDataFrame([(i, a, b, "old") for i, (a, b, _) in enumerate(pairs)], "i int, a string, b string, x string")
    df = fingerprints.with_fingerprints(fingerprints.with_fingerprints(df, "a", "x"), "b", "y")
    both = fingerprints.union(F.col("x"), F.col("y"))
    rows = df.select("i", fingerprints.likeness(F.col("x"), F.col("y")).alias("near"), fingerprints.likeness(F.col("x"), both).alias("whole"), F.length("x").alias("size")).orderBy("i").collect()
    for row, (a, _, near) in zip(rows, pairs):
        assert abs(row.near - near) < 0.08 and (row.whole == 1.0 or not a)
    assert abs(rows[1]["size"] / 4 - 20000 / 8) < 200 and rows[3]["size"] == 4


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert phrases.collocations(empty).count() == 0 == word_runs.run_digests(empty).count()
    assert fingerprints.with_fingerprints(empty).count() == 0
