"""Near-duplicate detection: SimHash fingerprints searched with vantage-point trees.

A vantage-point tree divides fingerprints by their Hamming distance from a chosen
one.  Two fingerprints within t bits differ in that distance by t at most, so a
pair can only be parted when one of them lies within t of the dividing radius:
those rows go to both sides.  The top of the tree, fitted to a bounded sample,
deals fingerprints out to shards; each shard goes on dividing by itself.  All
pairs are found, whatever the sample was.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.tables import bounded_sample

SHINGLE = 3
MAX_BITS = 2
#: Fingerprints that the top of the tree is fitted to, at most.
TREE_SAMPLE = 1 << 15
#: Fingerprints meant for a shard.
SHARD_ROWS = 4_000
#: A node of this size is compared in full.
LEAF = 512
_BLOCK = 1 << 16

#: A node: (vantage point, radius, inner node, outer node); a leaf: its shard's number.
Node = tuple[int, int, "Node", "Node"] | int


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the words, as a signed integer; a text without words has 0."""
    words = (text or "").encode().lower().split()  # both know ASCII only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        ones += np.unpackbits(hashes[i:i + _BLOCK].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return prints.asNondeterministic()(text)


def _split(points: np.ndarray, bits: int) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """The division that leaves the fewest pairs to compare, of a few vantage points; None if none helps."""
    best, least = None, 0.8 * len(points) ** 2.0
    for vantage in points[np.linspace(0, len(points) - 1, 4).astype(int)]:
        counts = np.bincount(np.bitwise_count(points ^ vantage), minlength=65).cumsum()
        beyond = len(points) - np.concatenate([np.zeros(bits, int), counts])[:65]  # farther than radius - bits
        cost = counts.astype(float) ** 2 + beyond.astype(float) ** 2
        if cost.min() < least:
            least, best = cost.min(), (int(vantage), int(cost.argmin()))
    return None if best is None else (*best, *_sides(points, *best, bits))


def _sides(points: np.ndarray, vantage: int, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    away = np.bitwise_count(points ^ np.uint64(vantage)).astype(np.int16)
    return away <= radius, away > radius - bits


def build_tree(sample: np.ndarray, bits: int, leaf: int) -> tuple[Node, int]:
    """Divide the sample down to ``leaf`` fingerprints; returns the tree and its number of shards."""
    shards = 0

    def grow(points: np.ndarray) -> Node:
        nonlocal shards
        if len(points) > leaf and (found := _split(points, bits)):
            vantage, radius, inner, outer = found
            return vantage, radius, grow(points[inner]), grow(points[outer])
        shards += 1
        return shards - 1

    return grow(sample), shards


def _dealt(batches: Iterator[pd.DataFrame], tree: Node, bits: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        todo = [(tree, batch["fingerprint"].to_numpy().view(np.uint64))]
        while todo:
            node, points = todo.pop()
            if isinstance(node, int):
                yield pd.DataFrame({"shard": node, "fingerprint": points.view(np.int64)})
            elif len(points):
                vantage, radius, near, far = node
                inner, outer = _sides(points, vantage, radius, bits)
                todo += [(near, points[inner]), (far, points[outer])]


def _links(points: np.ndarray, bits: int) -> np.ndarray:
    """Links that connect what pairs within ``bits`` connect: each point to the least one it reaches."""
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= bits
    some = near.sum(1) > 1
    if not some.any():
        return np.empty((0, 2), np.uint64)
    points, near = points[some], near[np.ix_(some, some)]
    label, last = np.arange(len(points)), None
    while last is None or (label != last).any():
        last = label
        label = np.where(near, label, len(points)).min(1)
        label = label[label]
    own = label != np.arange(len(points))
    return np.stack([points[own], points[label[own]]], 1)


def shard_links(points: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Divide a shard down to leaves and compare these.  What no vantage point divides is compared in blocks."""
    todo = [points]
    while todo:
        points = todo.pop()
        if len(points) <= LEAF:
            yield _links(points, bits)
        elif found := _split(points, bits):
            todo += [points[found[2]], points[found[3]]]
        else:
            blocks = np.array_split(points, -(-len(points) // LEAF))
            for i, one in enumerate(blocks):
                for other in blocks[i + 1:]:
                    yield _links(np.concatenate([one, other]), bits)


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links a, b between distinct fingerprints that join all those within ``bits`` of each other."""
    rows = prints.count()
    sample = np.array([r[0] for r in bounded_sample(prints, TREE_SAMPLE, "fingerprint").collect()],
                      np.int64).view(np.uint64)
    tree, _ = build_tree(sample, bits, max(8, SHARD_ROWS * len(sample) // max(rows, 1)))

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([np.empty((0, 2), np.uint64),
                                *shard_links(shard["fingerprint"].to_numpy().view(np.uint64), bits)])
        return pd.DataFrame(found.view(np.int64), columns=["a", "b"])

    return (prints.select("fingerprint")
            .mapInPandas(lambda batches: _dealt(batches, tree, bits), "shard int, fingerprint long")
            .groupBy("shard").applyInPandas(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (long) and component_id.

    Fingerprints within ``bits`` of each other are linked; component_id is the
    least doc_id that links reach.  Null and empty texts have fingerprint 0, which
    links like any other.  A null doc_id never is a component_id, unless its
    component has no other.  Repeated rows are returned as often as they came.
    """
    prints = docs.select("doc_id", fingerprint_of(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(near_links(distinct, bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each component the least doc_id stays.

    Rows repeated under one doc_id leave one.  Rows with a null doc_id can't be
    told apart and all stay.
    """
    groups = near_duplicates(docs, shingle, bits)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    rest = docs.join(extra, "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if repeated.isEmpty():
        return rest.select(docs.columns)
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))
