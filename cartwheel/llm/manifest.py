"""Merkle manifest of a dataset: one hash for all rows, and for every row a proof that it belongs to them.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a last tree. Every run of 16 consecutive nodes becomes their hash until one
node remains. A proof lists the siblings that a leaf is hashed with on its way up.

A leaf's place in its group, written in base 16, says where it stands on each
level. Blocks of 4,096 leaves are rolled up by grouping these digits away one by
one: each time, the nodes that differ only in the last digit become an array of
structs in their parent. A block so ends as one nested row, whose arrays hold
all siblings: transforms and explodes turn it back into leaves with proofs. The
blocks' own hashes are rolled up in the same way. Only there do rows of
different blocks meet, with one row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.places import matched, with_places
from cartwheel.session import cut_lineage

BITS = 4
DIGITS = 3
STEP = "struct<left:string,right:string>"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of the columns as text, each with its length in bytes before it, so that no two rows read alike."""
    text = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_text(path: Column) -> Column:
    """All siblings of a path, from the leaf's to the root's, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _hashes(kids: Column) -> Column:
    return F.array_join(F.transform(kids, lambda kid: kid["hash"]), "")


def _blocks(nodes: DataFrame, digits: int) -> DataFrame:
    """One row per block of 16^digits nodes (group, place, places, hash, item), with its hash and nested kids."""
    names = [f"digit{i}" for i in range(digits)]
    rows = nodes.select("group", F.shiftright("place", BITS * digits).alias("block"), "places", "hash", "item", *(
        F.shiftright("place", BITS * i).bitwiseAND((1 << BITS) - 1).cast("int").alias(name) for i, name in enumerate(names)))
    # All levels of a block are grouped where this puts it.
    rows = rows.repartition("group", "block")
    for level, digit in enumerate(names):
        content = "item" if level == 0 else "kids"
        kids = F.sort_array(F.collect_list(F.struct(digit, "hash", content))).alias("kids")
        rows = rows.groupBy("group", "block", "places", *names[level + 1:]).agg(kids)
        # A group that has come down to one node stays as it is.
        many = F.col("places") > 1 << BITS * level
        rows = rows.withColumn("hash", F.when(many, F.sha2(_hashes(F.col("kids")), 256)).otherwise(F.col("kids")[0]["hash"]))
    return rows


def _unrolled(blocks: DataFrame, digits: int) -> DataFrame:
    """The nodes of blocks that know their own path: what each node is hashed with is put before it."""
    rows, others = blocks, [c for c in blocks.columns if c not in ("kids", "path", "hash")]
    for level in reversed(range(digits)):
        def placed(kid: Column, i: Column) -> Column:
            left = _hashes(F.slice("kids", F.lit(1), i))
            right = _hashes(F.slice("kids", i + 2, F.size("kids")))
            return F.struct(kid.alias("kid"), F.struct(left.alias("left"), right.alias("right")).alias("step"))

        rows = rows.select(*others, "path", F.explode(F.transform("kids", placed)).alias("_at"))
        step = F.when(F.col("places") > 1 << BITS * level, F.array("_at.step")).otherwise(F.array().cast(f"array<{STEP}>"))
        content = "item" if level == 0 else "kids"
        rows = rows.select(*others, F.concat(step, "path").alias("path"), F.col("_at.kid.hash").alias("hash"),
                           F.col(f"_at.kid.{content}").alias(content))
    return rows


def _heads(blocks: DataFrame, digits: int) -> DataFrame:
    """group, block, top and path of each block: the root of its group, and the way there from the block's hash."""
    size = 1 << BITS * digits
    nodes = blocks.select("group", F.col("block").alias("place"), F.ceil(F.col("places") / size).alias("places"), "hash",
                          F.col("block").alias("item"))
    if (blocks.agg(F.max("places")).first()[0] or 0) <= size:
        return nodes.select("group", F.col("item").alias("block"), F.col("hash").alias("top"), F.array().cast(f"array<{STEP}>").alias("path"))
    return _proved(nodes, digits).select("group", F.col("item").alias("block"), "top", "path")


def _proved(nodes: DataFrame, digits: int) -> DataFrame:
    """group, places, hash, item, top and path of every node."""
    blocks = cut_lineage(_blocks(nodes, digits))
    return _unrolled(matched(blocks, _heads(blocks, digits), ["group", "block"]), digits)


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf", digits: int = DIGITS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have a leaf hash.

    Leaves go by ``order`` within their group and groups by their name, nulls
    first. Repeated rows are leaves of their own; rows of one group that are
    equal in ``order`` go by their leaf. ``fold`` leads from leaf and path to the
    root. No rows give no rows. Keep texts out of ``rows``: they travel through the tree.
    """
    item = F.struct(*(F.col(c) for c in rows.columns))
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("_order"), F.col(leaf).alias("hash"), item.alias("item"))
    leaves = with_places(leaves, ["group"], ["_order", "hash"]).drop("_order")
    blocks = cut_lineage(_blocks(leaves, digits))
    heads = cut_lineage(_heads(blocks, digits))

    groups = heads.groupBy("group").agg(F.min("top").alias("hash"))
    groups = with_places(groups.select(F.lit(0).alias("all"), F.col("group").alias("item"), "hash"), [], ["item"])
    groups = _proved(groups.withColumnRenamed("all", "group"), digits).select(
        F.col("item").alias("group"), F.col("top").alias("root"), F.col("path").alias("_rest"))
    heads = matched(heads, groups, ["group"]).select(
        "group", "block", F.col("top").alias("subroot"), "root", F.concat("path", "_rest").alias("path"))
    return _unrolled(matched(blocks, heads, ["group", "block"]), digits).select("item.*", "subroot", "root", "path")
