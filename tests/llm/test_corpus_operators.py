"""Corpus operators on small invented texts, against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import tempfile
from collections import Counter
from itertools import combinations
from math import log2, log10
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from monsoon.llm import decontaminate, language_model, lines, packing, passages, quality, simhash, token_counts, token_files, url_filter
from monsoon.llm.queries import URL_RULES, word_tokenizer
from monsoon.llm.suffix_array import suffix_array

DOCS = "doc_id long, text string, lang string, n_chars long, n_tokens string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, one altered copy, shared passages, empty, missing and long ones."""
    random.seed(7)
    vocabulary = ["".join(random.choices("abcdefghij", k=random.randint(2, 9))) for _ in range(400)]
    make = lambda n: " ".join(random.choices(vocabulary, k=n))
    base, passage = make(300), make(30)
    altered = base.split()
    altered[5] = "changed"
    found = [base, base, " ".join(altered), make(40) + "\n" + passage, make(50) + "\n" + passage + "\n" + make(20), "", None, " \n\t", make(9000), "É. Ünï, don't <|endoftext|> x"]
    return found + [make(random.randint(1, 120)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 0, "other") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_files_return_every_id(spark, docs, texts, empty):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    token_files.write_token_files(docs, word_tokenizer(), path)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    token_files.write_token_files(empty, word_tokenizer(), path + "-empty")
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


def test_numbers_of_every_width_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert token_files.unpack_numbers(*token_files.pack_numbers(numbers), len(numbers)).tolist() == numbers.tolist()


def test_histogram_answers_every_limit(docs, empty):
    lengths = [r.n_tokens for r in token_counts.token_lengths(docs, word_tokenizer()).collect()]
    for row in token_counts.context_totals(token_counts.length_histogram(token_counts.token_lengths(docs, word_tokenizer()))).collect():
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
    assert token_counts.context_totals(token_counts.length_histogram(token_counts.token_lengths(empty, word_tokenizer()))).count() == 0


def test_buckets_waste_least():
    from itertools import combinations

    lengths, counts = np.array([1, 4, 5, 9, 12]), np.array([10, 1, 7, 3, 2])
    waste = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
    best = min(waste((*some, 12)) for some in combinations(lengths[:-1].tolist(), 2))
    assert waste(packing.bucket_lengths(lengths, counts, 3)) == best


def test_batches_keep_every_token_within_the_budget(docs, empty):
    rows = packing.pack_batches(docs, word_tokenizer(), context=128, budget=512, buckets=4).collect()
    assert sum(r.n_tokens for r in rows) == sum(r.n_tokens for r in token_counts.token_lengths(docs, word_tokenizer()).collect())
    places = {(r.bucket_length, r.batch, r.slot) for r in rows}
    assert len(places) == len(rows) and all((r.slot + 1) * r.bucket_length <= 512 for r in rows)
    assert packing.pack_batches(empty, word_tokenizer()).count() == 0


def test_close_fingerprints_share_a_group(docs, empty):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    top = {i: i for i in rows}
    for _ in rows:
        for i in rows:
            top[i] = min(top[j] for j in rows if ((rows[i].fingerprint ^ rows[j].fingerprint) & (1 << 64) - 1).bit_count() <= 2)
    assert {i: r.component_id for i, r in rows.items()} == top
    assert rows[1].component_id == 0 and simhash.near_duplicates(empty).count() == 0


def test_repeated_passages_go_byte_by_byte(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        starts = [k for k in range(len(data) - 49) if data[k : k + 50] in seen]
        gone = {b for k in starts for b in range(k, k + 50)}
        seen |= {data[k : k + 50] for k in range(len(data) - 49)}
        expected[i] = hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in passages.without_repeats(docs).collect()} == expected
    assert passages.without_repeats(empty).count() == 0


def test_passages_of_texts_that_repeat_themselves():
    """Invented texts of a short pattern over and over, which some texts take up from others and break off."""
    draw, found, seen, expected = random.Random(3), [], set(), []
    for group in range(80):
        for number in range(4):
            text = bytes(draw.choices(range(33 + group, 37 + group), k=draw.randint(2, 9))) * draw.randint(30, 200)
            if number:
                other = draw.choice(found[-number:])
                text = text[: draw.randrange(len(text))] + other[draw.randrange(len(other)) :] + text[:60]
            strings = [text[k : k + 50] for k in range(len(text) - 49)]
            expected += [string in seen for string in strings]
            seen |= set(strings)
            found.append(text)
    lengths = np.array([len(t) for t in found])
    earlier = passages._begin_earlier(np.arange(len(found)), lengths, np.zeros(len(found), np.int64), np.frombuffer(b"".join(found), np.uint8), 50)
    assert earlier.tolist() == expected


def test_suffixes_are_in_order():
    random.seed(5)
    for size in (1, 2, 3, 40, 300):
        text = [random.randint(1, 3) for _ in range(size)] + [0]
        assert suffix_array(np.array(text, np.int32), 1024).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_like_lines_keep_one_occurrence(spark, empty):
    line = "the remarkable lighthouse overlooks a particularly treacherous stretch of northern coastline"
    rows = [(0, line + "\nfirst", "", 0, ""), (1, "other\n" + line.replace(" a ", " one "), "", 0, ""), (2, line.upper(), "", 0, ""), (3, None, "", 0, ""), (None, line, "", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    assert {(r.doc_id, r.line, r.kept_doc_id) for r in lines.similar_lines(docs).collect()} == {(1, 1, 0), (2, 0, 0)}
    kept = {r.doc_id: r for r in lines.without_similar_lines(docs).collect()}
    assert kept[1].text == "other" and kept[1].n_chars == 5 and set(kept) == {0, 1, 3, None}
    assert lines.similar_lines(empty).count() == 0


@pytest.mark.parametrize("step", [1, -1])
def test_like_lines_that_each_occur_once_keep_the_first(spark, step):
    two = "the remarkable lighthouse overlooks {} particularly treacherous stretch of northern coastline"
    three = "several experienced gardeners recommended planting {} strawberries underneath the greenhouse"
    texts = [two.format(w) for w in ("a", "one")][::step] + [three.format(w) for w in ("the", "some", "my")][::step]
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)], DOCS)
    assert {(r.doc_id, r.kept_doc_id) for r in lines.similar_lines(docs).collect()} == {(1, 0), (3, 2), (4, 2)}


@pytest.mark.parametrize("n_words", [6, 40])
def test_lines_that_share_a_long_word_need_few_comparisons(monkeypatch, n_words):
    random.seed(3)
    word = lambda: "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(2, 9)))
    texts = [["anextraordinarilylongword"] + [word() for _ in range(n_words)] for _ in range(150)]
    texts += [[*t[:3], word(), *t[4:]] for t in texts[:50]]
    texts = [" ".join(t).encode() for t in texts]
    values, masks = np.array([random.choice([0, 0, 1, 1 << 63, 15]) for _ in texts], np.uint64), np.array(simhash.shared_parts(5, 3), np.uint64)
    for choice in (0, 4, 9):
        expected = list(range(len(texts)))
        for i, j in combinations(range(len(texts)), 2):
            differing = int(values[i] ^ values[j])
            if differing.bit_count() <= 3 and all(differing & int(m) for m in masks[:choice]) and lines.alike(texts[i], texts[j], 0.8):
                expected = [expected[i] if e == expected[j] else e for e in expected]
        compared, distance = [], lines.edit_distance
        with monkeypatch.context() as patch:
            patch.setattr(lines, "edit_distance", lambda a, b: compared.append(1) or distance(a, b))
            found = lines.linked_lines(texts, values, masks[:choice], 3, 0.8).tolist()
        assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))
        assert n_words == 6 or len(compared) <= len(texts)


def test_quality_rules_keep_clean_texts(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10, 50)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    rows = {r["row"].doc_id: r for r in quality.judged(docs, model).collect()}
    assert len(rows) == docs.count() and not rows[5].kept and rows[6].n_words == 0
    assert all(rows[i].kept == (rows[i].n_words >= 50) for i in range(10, 50))
    assert quality.judged(empty, quality.fit(empty, labels)).count() == 0


def test_every_trusted_text_counts(spark):
    """Invented texts, each with a word of its own that only this text can give a weight."""
    docs = spark.createDataFrame([(i, f"own{i} " * 60, "", 0, "") for i in range(30)], DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels, buckets=1 << 16)
    scores = {r["row"].doc_id: r.score for r in quality.judged(docs, model).collect()}
    assert min(scores[i] for i in range(20)) > 0 > max(scores[i] for i in range(20, 30))


def test_short_trusted_texts_do_not_let_bad_ones_pass(spark):
    random.seed(3)
    make = lambda kind, n: " ".join(random.choices([f"{kind}{i}" for i in range(50)], k=n))
    # Made up for the test: trusted texts, trusted scraps of what fills bad texts, and bad texts.
    found = [make("fine", 80) for _ in range(150)] + ["offer"] * 2 + [make("fine", 40) + " offer" * 5 + " " + make("bad", 40) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(found)], DOCS)
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(100), 150, 151]], "doc_id long, quality int, toxic int")
    kept = {r["row"].doc_id for r in quality.judged(docs, quality.fit(docs, labels)).where("kept").collect()}
    assert len(kept & set(range(100, 150))) >= 45 and not kept & set(range(150, 192))


def test_items_are_found_in_long_texts(spark, docs, texts, empty):
    item = " ".join(texts[8].split()[4000:4040])
    items = spark.createDataFrame([(1, item.upper() + "!"), (2, "too short"), (3, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.containment) for r in decontaminate.leaks(docs, items).collect()] == [(8, 1, 1.0)]
    assert decontaminate.leaks(empty, items).count() == 0 == decontaminate.leaks(docs, items.limit(0)).count()


def test_leaks_equal_a_plain_search(spark):
    random.seed(4)
    make = lambda n: random.choices([f"w{i}" for i in range(3000)], k=n)
    texts = [make(random.randint(1, 300)) for _ in range(30)] + [make(7000), ["two", "words"], ["now", "two", "words"]]
    items = [(k, texts[k][3:] if k % 3 else texts[k][:40] + make(k)) for k in range(20)] + [(20, texts[30][500:5600]), (21, ["two", "words"]), (21, texts[1]), (21, texts[1]), (None, texts[2])]

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            own, found = shingles(item), len(shingles(item) & shingles(text))
            if own and found >= 0.8 * len(own):
                expected.add((doc_id, item_id, len(own), found))
    docs = spark.createDataFrame([(i, " ".join(t), "", 0, "") for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    for block in (1_000_000, 2000):
        rows = decontaminate.leaks(docs, benchmark, block=block).collect()
        assert {(r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in rows} == expected and len(rows) == len(expected)
    assert {(30, 20), (31, 21)} <= {e[:2] for e in expected}


def test_model_beats_word_frequencies_on_held_out_texts(spark, empty):
    random.seed(1)
    follow = {w: random.sample(range(60), 3) for w in range(60)}
    rows = []
    for i in range(120):
        words = [random.randrange(60)]
        for _ in range(60):
            words.append(random.choice(follow[words[-1]]))
        rows.append((i, " ".join(f"w{w}" for w in words), "", 0, ""))
    found = language_model.score_documents(spark.createDataFrame(rows, DOCS)).where("held_out").collect()
    assert found and all(r.score > r.base_score for r in found)
    assert language_model.score_documents(empty).count() == 0


def test_scores_equal_a_plain_backoff_model(spark):
    random.seed(2)
    texts = [" ".join(random.choices("abcdef", [9, 5, 3, 2, 1, 1], k=random.randint(0, 40))) for _ in range(60)] + [None, "", "A b", "A b", "new words", "a " * 700]
    ids = [*range(len(texts) - 1), 3]
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in zip(ids, texts)], DOCS)
    sequences = [["", "", *(t or "").lower().split(), "<end>"] for t in texts]
    trained = [s for i, s in zip(ids, sequences) if crc32(str(i).encode()) % 5 != 1]
    runs = Counter(tuple(s[i - k : i + 1]) for s in trained for i in range(2, len(s)) for k in range(3))
    states = Counter(tuple(s[i - k : i]) for s in trained for i in range(2, len(s)) for k in range(3))
    level = lambda n: int(2 * log2(n))
    n, new = Counter(), Counter()
    for s in trained:
        for i in range(2, len(s)):
            for k in (1, 2):
                if states[tuple(s[i - k : i])] > 1:
                    key = k, level(states[tuple(s[i - k : i])] - 1)
                    n[key] += 1
                    new[key] += runs[tuple(s[i - k : i + 1])] == 1
    total, known = states[()], sum(len(run) == 1 for run in runs)

    def chance(s, i, k):
        state, run = tuple(s[i - k : i]), tuple(s[i - k : i + 1])
        if not k:
            return (runs[run] + 0.5) / (total + 0.5 * (known + 1))
        if not states[state]:
            return chance(s, i, k - 1)
        key = k, level(states[state])
        fail = (new[key] + 1) / (n[key] + 2)
        return fail * chance(s, i, k - 1) + (1 - fail) * runs[run] / states[state]

    expected = sorted((i, *(round(sum(log10(chance(s, j, k)) for j in range(2, len(s))), 6) for k in (0, 2))) for i, s in zip(ids, sequences))
    rows = language_model.score_documents(docs).collect()
    found = sorted((r.doc_id, round(r.base_score, 6), round(r.score, 6)) for r in rows)
    assert np.allclose(found, expected, atol=1e-5) and {r.train_tokens for r in rows} == {total}


def test_rules_come_before_the_model(spark):
    urls = ["http://a.com/x", "http://EXAMPLE.com/en/1", "http://www.example.com/en/1", "http://b.net/es/2", "http://b.org/fr/3", "none", None, "http://xcom/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert [rows[i].rule for i in range(8)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert [rows[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (rows[1].host, rows[1].path, rows[6].host) == ("example.com", "/en/1", "")
