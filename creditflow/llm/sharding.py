"""Placing rows on shards by a weighted hash tree of regions, racks and shards.

A row descends the tree. At each level every child draws ``-ln(u) / weight``,
with ``u`` hashed from the row's key and the child's name, and the least draw
wins, so a child gets rows in proportion to its weight. A changed weight alters
only the draws of the nodes above it: rows move into or out of that subtree and
nowhere else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: {region: {rack: {shard number: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]

#: Groups that number their rows on their own, for each shard.
SLOT_GROUPS = 1024


def even_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> Tree:
    """A tree of equal shards, numbered from 0."""
    return {
        f"region{r}": {
            f"rack{r}.{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """Add the next shard in a region of its own, so that rows move only into the new shard."""
    new = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region{new}": {f"rack{new}": {new: weight}}}


def _draw(key: Column, children: dict[str, float]) -> Column:
    """The number of the child that wins the draw, in the order given."""
    if len(children) == 1:
        return F.lit(0)

    def draw(number: int, name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(number).alias("child"))

    return F.least(*(draw(k, name, weight) for k, (name, weight) in enumerate(children.items())))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key. All null keys go to one shard. Shards of weight 0 or less are skipped."""

    def weight(node: dict | float) -> float:
        return sum(map(weight, node.values())) if isinstance(node, dict) else max(0.0, node)

    def descend(node: dict) -> Column:
        children = {name: child for name, child in node.items() if weight(child) > 0}
        chosen = _draw(key, {str(name): weight(child) for name, child in children.items()})
        below = [descend(c) if isinstance(c, dict) else F.lit(n) for n, c in children.items()]
        return reduce(lambda rest, k: F.when(chosen == k, below[k]).otherwise(rest), range(len(below) - 1), below[-1])

    return descend(tree)


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard without gaps from 0.

    A shard's rows are spread over ``SLOT_GROUPS`` groups that number their own
    rows, so no task sorts a whole shard. The groups' sizes (at most shards times
    ``SLOT_GROUPS`` rows) are broadcast. ``order`` decides within a group; rows
    equal in all of it are interchangeable.
    """
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(F.lit("slot"), F.col(order[0])), F.lit(SLOT_GROUPS)))
    before = Window.partitionBy("_shard").orderBy("_size_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy(F.col(shard).alias("_shard"), F.col("_group").alias("_size_group"))
        .agg(F.count("*").alias("_n"))
        .select("_shard", "_size_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(*order))
    return (
        grouped.withColumn("_place", inside - 1)
        .join(F.broadcast(starts), (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_size_group")))
        .withColumn(slot, F.col("_start") + F.col("_place"))
        .drop("_group", "_shard", "_size_group", "_start", "_place")
    )


def place_documents(docs: DataFrame, tree: Tree, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document on a shard of the tree.

    Returns doc_id, size (bytes of the text plus 1; a null text has none),
    text_crc32 (of a null text: of no bytes), shard, slot, and grown_shard: the
    shard once the tree has one more. Repeated rows share a shard and get slots
    of their own. An empty table gives no rows.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    placed = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(doc_id), tree).alias("shard"),
        shard_of(F.col(doc_id), with_new_shard(tree)).alias("grown_shard"),
    )
    return with_slots(placed, "shard", ["doc_id", "size", "text_crc32"])
