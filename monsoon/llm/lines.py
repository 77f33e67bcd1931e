"""Lines that repeat, exactly or nearly, over the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.blocks import LOWER, mix, small_batches, span_hashes, text_bytes, word_spans
from monsoon.llm.components import components
from monsoon.llm.simhash import candidate_groups, close_pairs, shared_parts
from monsoon.llm.storage import saved, share_package

#: Lines of more words than this are compared word by word, shorter ones character by character.
LONG_LINE = 20


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``.

    One column of the distance table is held as two whole numbers, whose bits say
    where it rises and falls from one row to the next.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for i, unit in enumerate(a):
        places[unit] = places.get(unit, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, distance = full, 0, len(a)
    for unit in b:
        same = places.get(unit, 0)
        level = ((same & rises) + rises ^ rises) | same
        up, down = falls | full & ~(level | rises), rises & level
        distance += bool(up & last) - bool(down & last)
        up, down, same = up << 1 | 1, down << 1, same | falls
        rises, falls = full & (down | ~(same | up)), full & up & same
    return distance


def alike(a: bytes, b: bytes, similarity: float) -> bool:
    """Whether the edit similarity of two lines reaches ``similarity``: 1 less the distance over the longer length."""
    units = [a.split(b" "), b.split(b" ")]
    if max(map(len, units)) <= LONG_LINE:
        units = [a.decode("utf-8", "replace"), b.decode("utf-8", "replace")]
    a, b = units
    allowed = (1 - similarity) * max(len(a), len(b)) + 1e-9
    if abs(len(a) - len(b)) > allowed or len(a) - sum(map(set(b).__contains__, a)) > allowed:
        return False  # every unit that b lacks is an edit
    return edit_distance(a, b) <= allowed


def _line_fingerprints(hashes: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHash of each line's words. Long words, which are rare, weigh most, so changing a common one moves few bits."""
    weights = np.minimum(lengths, 40).astype(np.uint64) ** np.uint64(4)
    total, out = np.add.reduceat(weights, first), np.zeros(len(first), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)) * weights, first)
        out |= (2 * votes > total).astype(np.uint64) << np.uint64(bit)
    return out


def line_occurrences(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``version`` (hash of the text), ``line``, ``key`` and ``fingerprint``.

    ``key`` is the same for lines with the same words, A-Z in lower case.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            breaks = np.flatnonzero(data == 10)
            doc = np.concatenate([np.arange(len(batch)), np.searchsorted(offsets, breaks, "right") - 1])
            start = np.concatenate([offsets[:-1], breaks + 1])
            order = np.lexsort((start, doc))
            doc, start = doc[order], start[order]
            line = np.arange(len(doc)) - np.searchsorted(doc, doc)
            begins, ends, first = word_spans(data, np.append(start, len(data)))
            filled = np.flatnonzero(np.diff(first))
            first = first[:-1][filled]
            if len(filled):
                hashes = span_hashes(data, begins, ends)
                place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
                keys = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64)), first))
                prints = _line_fingerprints(hashes, ends - begins, first)
            else:
                keys = prints = np.empty(0, np.uint64)
            rows = pa.array(doc[filled])
            columns = [batch.column("doc_id").take(rows), batch.column("version").take(rows), pa.array(line[filled].astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "line", "key", "fingerprint"])

    share_package(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    return texts.mapInArrow(lines, "doc_id long, version long, line int, key long, fingerprint long")


def _close_members(choices: np.ndarray, sizes: np.ndarray, values: np.ndarray, masks: np.ndarray, radius: int) -> np.ndarray:
    """Places of the members with a partner in their group that they agree with under no earlier mask.

    ``sizes`` are those of the groups, whose fingerprints ``values`` holds end to
    end. Equal fingerprints are compared once, however many lines have them.
    """
    group = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((values, group))
    first = np.flatnonzero(np.diff(group[order], prepend=-1).astype(bool) | (values[order] != np.roll(values[order], 1)))
    copies, group, values = np.diff(np.append(first, len(order))), group[order[first]], values[order[first]]
    wanted = (copies > 1) & (choices[group] == 0)
    distinct = np.bincount(group, minlength=len(sizes))
    largest_first = np.argsort(-distinct[group], kind="stable")
    group, values = group[largest_first], values[largest_first]
    for i, j in close_pairs(values, -np.sort(-distinct), radius):
        own = np.argmax((values[i] ^ values[j])[:, None] & masks == 0, axis=1) == choices[group[i]]
        wanted[largest_first[i[own]]] = wanted[largest_first[j[own]]] = True
    return order[np.repeat(wanted, copies)]


def _unit_counts(lines: Iterable[Sequence]) -> np.ndarray:
    """How many units of each of 64 kinds, told apart by hash, every line has."""
    return np.array([np.bincount(np.fromiter(map(hash, line), np.int64, len(line)) & 63, minlength=64) for line in lines], np.int32)


def _possibly_alike(texts: Sequence[bytes], similarity: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that keeps those of many lines that may be alike to a given one.

    Two lines are at least as many edits apart as one has units that the other lacks.
    """
    short = np.array([text.count(b" ") < LONG_LINE for text in texts])
    words = _unit_counts(text.split(b" ") for text in texts)
    characters = _unit_counts(text.decode("utf-8", "replace") if few else "" for text, few in zip(texts, short))
    units = np.stack([words, characters])
    lengths = units.sum(axis=2)

    def keep(line: int, others: np.ndarray) -> np.ndarray:
        kind = (short[others] & short[line]).astype(int)
        longer, shorter = (choose(lengths[kind, others], lengths[kind, line]) for choose in (np.maximum, np.minimum))
        lacking = np.maximum(units[kind, others], units[kind, line]).sum(axis=1) - shorter
        return others[lacking <= (1 - similarity) * longer + 1e-9]

    return keep


def linked_lines(texts: Sequence[bytes], values: np.ndarray, earlier: np.ndarray, radius: int, similarity: float) -> np.ndarray:
    """For each line of a group, the place of one that stands for all lines it is linked to.

    Pairs that agree under one of the ``earlier`` masks are left to that mask's
    group. A pair that other lines join already needs no comparison.
    """
    label, possible = np.arange(len(texts)), None
    for i in range(len(texts) - 1):
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        differing = values[others] ^ values[i]
        near = np.bitwise_count(differing) <= radius
        for mask in earlier:
            near &= differing & mask != 0
        others = others[near]
        if len(others) > 16:  # counting units costs more than a few comparisons
            possible = possible or _possibly_alike(texts, similarity)
            others = possible(i, others)
        for other in others.tolist():
            if label[other] != label[i] and alike(texts[i], texts[other], similarity):
                label[label == label[other]] = label[i]
    return label


def similar_lines(docs: DataFrame, similarity: float = 0.8, radius: int = 3) -> DataFrame:
    """Lines to remove so that one occurrence of each group of like lines stays.

    Returns one row per removed line: ``doc_id``, ``version``, ``line`` (counted from
    0), and ``kept_doc_id`` and ``kept_line``, the group's first occurrence. Lines are
    alike if they have the same words, or if their fingerprints differ in at most
    ``radius`` of 64 bits and their edit similarity reaches ``similarity``; groups
    join lines over any chain of likeness. Lines without a word stay, and so does
    everything in rows without ``doc_id``.
    """
    occurrences = saved(line_occurrences(docs), "lines")
    place = F.struct("doc_id", "version", "line")
    distinct_lines = saved(occurrences.groupBy(F.col("key").alias("node")).agg(F.count("*").alias("n"), F.min(place).alias("first"), F.max("fingerprint").alias("fingerprint")), "distinct_lines")
    shared = shared_parts(5, radius)
    masks = np.array(shared, np.uint64)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members with a partner to be compared with, in the group that has both."""
        for batch in batches:
            members, sizes = batch.column("members").flatten(), batch.column("members").value_lengths().to_numpy()
            values = members.field("fingerprint").to_numpy().view(np.uint64)
            wanted = _close_members(batch.column("choice").to_numpy(), sizes, values, masks, radius)
            group, wanted = pa.array(np.repeat(np.arange(len(sizes)), sizes)[wanted]), pa.array(wanted)
            columns = [batch.column("choice").take(group), batch.column("rest").take(group), *(members.field(name).take(wanted) for name in ("node", "fingerprint"))]
            yield pa.RecordBatch.from_arrays(columns, ["choice", "rest", "node", "fingerprint"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between lines that are alike."""
        for batch in batches:
            members, sizes = batch.column("members").flatten(), batch.column("members").value_lengths().to_numpy()
            nodes, values = members.field("node").to_numpy(), members.field("fingerprint").to_numpy().view(np.uint64)
            linked, start = np.empty(len(nodes), np.int64), 0
            for choice, size in zip(batch.column("choice").to_pylist(), sizes.tolist()):
                own = slice(start, start + size)
                linked[own] = start + linked_lines(members.field("text")[own].to_pylist(), values[own], masks[:choice], radius, similarity)
                start += size
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[linked])], ["a", "b"])

    candidates = saved(candidate_groups(distinct_lines.select("node", "fingerprint"), shared).mapInArrow(close, "choice int, rest long, node long, fingerprint long"), "close_lines")
    wanted = candidates.select("node").distinct().join(distinct_lines.select("node", "first.*"), "node")
    by_document = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("line", "node")).alias("wanted"))
    line = F.get(F.split("text", "\n"), F.col("wanted.line"))
    words = F.btrim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))
    texts = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
        .join(by_document, ["doc_id", "version"])
        .select("text", F.explode("wanted").alias("wanted"))
        .select("wanted.node", words.cast("binary").alias("text"))
    )
    groups = candidates.join(texts, "node").groupBy("choice", "rest").agg(F.collect_list(F.struct("node", "fingerprint", "text")).alias("members"))
    found = components(groups.mapInArrow(verify, "a long, b long"))
    # Without its smallest node a group would keep that line, too.
    found = found.union(found.select("component", "component").distinct())
    repeated = distinct_lines.join(found, "node", "left").where("n > 1 or component is not null")
    labels = repeated.select("node", "first", F.coalesce("component", "node").alias("component"))
    # Written first, so that the join can split a group that holds very many lines.
    firsts = saved(labels.groupBy("component").agg(F.min("first").alias("kept")), "first_lines")
    kept = labels.join(firsts, "component").select(F.col("node").alias("key"), "kept")
    return (
        occurrences.join(kept, "key")
        .where(place != F.col("kept"))
        .select("doc_id", "version", "line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))
    )


def without_similar_lines(docs: DataFrame, similarity: float = 0.8, radius: int = 3) -> DataFrame:
    """``docs`` without the lines that ``similar_lines`` finds, and without documents that lose their last word so.

    All columns stay; ``n_chars``, if there is one, is counted anew for texts that change.
    """
    removed = similar_lines(docs, similarity, radius).groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
    removed = saved(removed.select(F.struct(F.col("doc_id"), F.col("version")).alias("own"), "lines"), "removed_lines")
    own = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"))
    left = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    columns = {"text": F.col("text"), "n_chars": F.when(F.col("lines").isNull(), F.col("row.n_chars")).otherwise(F.length("text")) if "n_chars" in docs.columns else None}
    changed = docs.select(F.struct("*").alias("row"), own.alias("own")).join(removed, "own", "left").select("row", "lines", text.alias("text"))
    # The partition number keeps the filter above the text's making.
    emptied = F.col("lines").isNotNull() & ~F.col("text").rlike(r"[^\x20\x09-\x0D]") & (F.spark_partition_id() >= 0)
    changed = changed.withColumn("emptied", emptied).where("not emptied")
    return changed.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
