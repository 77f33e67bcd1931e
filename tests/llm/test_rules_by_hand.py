"""Text statistics and address verdicts against plain Python over made-up rows."""

import random
import re

from monsoon.llm import quality, url_filter
from monsoon.llm.queries import URL_RULES


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_text_statistics_equal_plain_counts(spark):
    random.seed(11)
    texts = [None, "", " \n\t\r\n", "a a a a", "x y \U0001f600 <b>\x0b#|\n x\n x\nx", "a b\r\na b\na b"]
    for size in (3, 8, 40):
        for n in (2, 49, 50, 51, 120):
            vocabulary = [f"w{i}" for i in range(size)] + ["\n", "$5", "été\n"]
            texts += [" ".join(random.choices(vocabulary, k=n)) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = {r["row"]["doc_id"]: tuple(r[n] for n in names) for r in quality.judged(docs, model).collect()}
    assert rows == {i: statistics(t) for i, t in enumerate(texts)}
    assert len({failed for *_, failed in rows.values()}) == 2


def test_addresses_without_a_rule_go_by_their_likeness(spark):
    random.seed(12)
    allowed = [f"http://site{i}.com/garden/{random.choice(['rose', 'tulip', 'daisy'])}{i}" for i in range(300)]
    blocked = [f"http://site{i}.net/es/{random.choice(['casino', 'poker', 'slots'])}{i}" for i in range(300)]
    fresh = ["http://new.org/garden/tulip7", "http://new.org/es/casino7"]
    odd = [None, "", "no address", fresh[0]]
    urls = allowed + blocked + fresh + odd
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    found = url_filter.judge_urls(pages, URL_RULES)
    rows = {r.page_id: r for r in found.select("page_id", "host", "path", "rule", "verdict").collect()}
    assert len(rows) == len(urls)
    assert {rows[i].verdict for i in range(300)} == {"allow"} and {rows[i].verdict for i in range(300, 600)} == {"block"}
    assert [(rows[i].rule, rows[i].verdict) for i in (600, 601)] == [(None, "allow"), (None, "block")]
    assert [(rows[i].host, rows[i].path) for i in (602, 603, 604)] == [("", "")] * 3
    assert all(rows[i].verdict in ("allow", "block") for i in (602, 603, 604))
    assert rows[605].verdict == rows[600].verdict
    assert url_filter.judge_urls(pages.limit(0), URL_RULES).count() == 0
