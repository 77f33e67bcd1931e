"""Near-duplicate documents by SimHash, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from monsoon.llm.blocks import small_batches
from monsoon.llm.components import components
from monsoon.llm.storage import saved, share_package

_ONE = np.uint64(1)


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each run of hashes, the 64-bit number whose bits are set in over half of them; 0 for an empty run.

    ``first`` holds the start of each run and the end of the last.
    """
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if len(filled):
        low = np.uint64(0x0000000100000001)  # two counters of 32 bits in each sum
        for bit in range(32):
            sums = np.add.reduceat(hashes >> np.uint64(bit) & low, first[filled])
            out[filled] |= (2 * (sums & np.uint64(0xFFFFFFFF)) > sizes[filled]).astype(np.uint64) << np.uint64(bit)
            out[filled] |= (2 * (sums >> np.uint64(32)) > sizes[filled]).astype(np.uint64) << np.uint64(bit + 32)
    return out


def _shingle_hashes(text: bytes | None, size: int) -> bytes:
    words = (text or b"").lower().split()
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    spans = zip(ends, ends[size:]) if len(words) > size else [(0, len(joined) + 1)] if words else []
    return b"".join([xxh64_digest(joined[i : j - 1], 42) for i, j in spans])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row of ``docs``.

    Words are split at ASCII white space with A-Z in lower case. Each run of
    ``shingle`` words counts, repeats included; a shorter text counts whole; a
    text without words has fingerprint 0.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            hashes = [_shingle_hashes(text, shingle) for text in batch.column("text").to_pylist()]
            first = np.cumsum([0, *map(len, hashes)]) // 8
            bits = majority_bits(np.frombuffer(b"".join(hashes), ">u8").astype(np.uint64), first)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    share_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(fingerprint, "doc_id long, fingerprint long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every value, 64 values to a word, with a spare word at the end."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    out = np.zeros((64, (-(-len(values) // 64) + 1) * 8), np.uint8)
    out[:, : packed.shape[1]] = packed
    return out.view("<u8")


def close_pairs(values: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one group that differ in at most ``radius`` bits.

    ``values`` holds the groups end to end, largest group first. Value i meets
    value i + shift for all i at once: each bit plane is compared with itself
    moved by ``shift`` and added to counters that are bit planes, too. Words of
    64 pairs drop out once all their pairs are too far apart.
    """
    planes, group = _planes(values), np.repeat(np.arange(len(sizes)), sizes)
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius  # one more than radius differences overflow the counter
    for shift in range(1, int(sizes[0]) if len(sizes) else 0):
        active = int(sizes[sizes > shift].sum()) - shift
        words, (skip, move) = -(-active // 64), divmod(shift, 64)
        place = np.arange(words)
        counter = [np.full(words, ~np.uint64(0) if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        far = np.zeros(words, np.uint64)
        for bit, plane in enumerate(planes):
            at = place + skip
            moved = plane[at] >> np.uint64(move)
            if move:
                moved |= plane[np.minimum(at + 1, len(plane) - 1)] << np.uint64(64 - move)
            carry = plane[place] ^ moved
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            far |= carry
            if bit % 8 == 7:
                near = far != ~np.uint64(0)
                if not near.all():
                    place, far, counter = place[near], far[near], [c[near] for c in counter]
                    if not len(place):
                        break
        word, lane = np.nonzero(np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i = place[word] * 64 + lane
        i = i[i < active]
        i = i[group[i] == group[i + shift]]
        if len(i):
            yield i, i + shift


def _forest(a: list[int], b: list[int]) -> dict[int, int]:
    """A link from each node to a smaller one that keeps the groups of all links a-b together."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = above.get(y, y)
            x = y
        return x

    for x, y in zip(a, b):
        x, y = top(x), top(y)
        if x != y:
            above[max(x, y)] = min(x, y)
    return above


def shared_parts(blocks: int, radius: int) -> list[int]:
    """Masks of the bits that may have to agree: every way to leave out ``radius`` of ``blocks`` equal parts.

    Fingerprints that differ in at most ``radius`` bits agree under one of them.
    """
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [(1 << 64) - 1 - sum(free) for free in combinations(parts, radius)]


def candidate_groups(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Groups of two or more nodes whose fingerprints agree under a mask: ``choice``, ``rest`` and ``members``."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest")) for k, m in enumerate(signed)])
    return (
        prints.select("node", "fingerprint", F.explode(keys).alias("key"))
        .groupBy("key.choice", "key.rest")
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .where(F.size("members") > 1)
    )


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between nodes whose ``fingerprint`` differs in at most ``radius`` bits.

    ``prints`` has distinct fingerprints, each with a long ``node``. One group for
    each choice of bytes left out finds every pair. With two bytes left out a group
    has at most 65,536 members, whatever the corpus. Each group yields links that
    join its connected parts, not all pairs.
    """
    groups = candidate_groups(prints, shared_parts(8, radius)).select("members")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            sizes = column.value_lengths().to_numpy()
            order = np.argsort(-sizes, kind="stable")
            members = column.take(pa.array(order)).flatten()
            nodes, values = (members.field(name).to_numpy() for name in ("node", "fingerprint"))
            above: dict[int, int] = {}
            for i, j in close_pairs(values.view(np.uint64), sizes[order], radius):
                above = _forest([*above, *nodes[i].tolist()], [*above.values(), *nodes[j].tolist()])
            yield pa.RecordBatch.from_arrays([pa.array(list(above), pa.int64()), pa.array(list(above.values()), pa.int64())], ["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words link like any other. Rows that repeat an id count as copies of
    each other's group; a row without id gets its group's smallest id, or none.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    nodes = saved(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    groups = components(fingerprint_links(nodes, radius))
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
