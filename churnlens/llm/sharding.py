"""Placement of documents on a weighted hash tree of regions, racks and shards.

A document descends the tree.  At each level every child draws a number from a
hash of the document's key and the child's name, scaled by the child's weight,
and the least draw wins.  A child's draw depends on nothing but its own name and
weight, so a change of weight moves documents only into or out of the subtrees
whose weights changed; the rest of the tree keeps its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import with_running_total

#: region name -> rack name -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def regular_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal weights; shards are numbered from 0."""
    return {f"region{r}": {f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No existing weight changes, so documents move only into the new shard.
    (A shard added to an existing rack raises the weights above it, and documents
    that enter that region spread over all of it.)
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region{len(tree)}": {"rack0": {shard: weight}}}


def _levels(tree: Tree) -> list[dict[str, dict[str, float]]]:
    """For each level, the children of every node with their weights."""
    racks = {r: {f"{r}/{k}": sum(shards.values()) for k, shards in ks.items()} for r, ks in tree.items()}
    return [{"": {r: sum(ks.values()) for r, ks in racks.items()}}, racks,
            {f"{r}/{k}": {f"{r}/{k}/{s}": w for s, w in shards.items()}
             for r, ks in tree.items() for k, shards in ks.items()}]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that a key descends to.  A null key is a key like any other."""
    node = F.lit("")
    for level in _levels(tree):
        children = F.create_map(*[x for parent, kids in level.items() for x in (
            F.lit(parent), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
                                     for name, weight in kids.items() if weight > 0]))])

        def draw(child: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
            return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"),
                            child["name"].alias("name"))

        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return F.element_at(F.split(node, "/"), 3).cast("int")


def shard_documents(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the document's place in its shard, gapless from 0.

    Columns of these names in the input are replaced.  Rows with a null key go to
    one shard; repeated rows get slots of their own; no rows give no rows.
    """
    placed = docs.withColumn("shard", shard_of(F.col(key), tree))
    return with_running_total(placed, F.col("shard"), [key], F.lit(1).cast("long"), "slot")
