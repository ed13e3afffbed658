"""A Merkle tree over a table: one digest for all of it, and for every row a proof that it belongs to it.

Every row is a leaf.  Per group, leaves stand in the order of their key, and every
``FAN`` consecutive nodes are hashed into one of the next level until one is left,
the group's subroot.  The subroots, in the order of the groups, are hashed into
the root in the same way.  A row's proof is the digests beside it on each level;
with them anybody who has the row alone can compute the root.

Nodes are gathered in aligned blocks of ``FAN`` ** 2.  A block holds a level of
its nodes as one string of hexadecimal digits.  Substrings of fixed width give
the parents, and what flanks a node in such a substring is its part of the proof.
The blocks' own nodes are hashed in the same way again, so each pass is 256 times
smaller.  No task holds more than a block, however large a group is.

Null is a group and a value of its own and stands first.  Rows with one key are
ordered by their digests, so repeated rows need no order.  An empty table has no
rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import attach_by_keys
from tessera.operators.ranking import global_row_number
from tessera.session import cut_lineage

#: Nodes hashed into one, and hexadecimal digits of a digest.
FAN, DIGITS = 16, 64

PATH = "array<struct<left: string, right: string>>"

Digest = Column | str


def row_digest(*values: Digest) -> Column:
    """SHA-256 of the values' text, each behind its length in bytes; null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(level: Column) -> Column:
    """The digests of every ``FAN`` nodes of a level, end to end."""
    width = FAN * DIGITS
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(starts, lambda k: F.sha2(F.substring(level, k * width + 1, F.lit(width)), 256)), "")


def flanks(level: Column, place: Column) -> Column:
    """The digests before and after a node among the nodes that it is hashed with."""
    run, own = F.floor(place / FAN).cast("int") * (FAN * DIGITS), place * DIGITS
    return F.struct(F.substring(level, run + 1, own - run).alias("left"),
                    F.substring(level, own + DIGITS + 1, run + (FAN - 1) * DIGITS - own).alias("right"))


def blocks_of(nodes: DataFrame) -> DataFrame:
    """(tree, block, nodes, low, high, height, top) of nodes (tree, place, digest, ...).

    ``height`` is the number of levels to hash in the block: none for a tree of one
    node, one for a tree of up to ``FAN``; ``top`` is what is left.
    """
    size = FAN * FAN
    held = [c for c in nodes.columns if c not in ("tree", "place")]
    node = F.struct((F.col("place") % size).cast("int").alias("place"), *held)
    gathered = (nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
                .agg(F.array_sort(F.collect_list(node)).alias("nodes")))
    count = F.size("nodes")
    return (gathered.withColumn("low", F.array_join("nodes.digest", ""))
            .withColumn("height", F.when((F.col("block") > 0) | (count > FAN), 2).when(count > 1, 1).otherwise(0))
            .withColumn("high", F.when(F.col("height") > 0, parents(F.col("low"))))
            .withColumn("top", F.when(F.col("height") == 2, F.sha2("high", 256)).otherwise(F.coalesce("high", "low"))))


def with_paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, digest, ...) with the root of their tree and the flanks on the path to it."""
    blocks = cut_lineage(blocks_of(nodes))
    if blocks.where("block > 0").isEmpty():
        above = blocks.withColumn("root", F.col("top")).withColumn("rest", F.array().cast(PATH))
    else:
        upper = with_paths(blocks.select("tree", F.col("block").alias("place"), F.col("top").alias("digest")))
        rest = upper.select("tree", F.col("place").alias("block"), "root", F.col("path").alias("rest"))
        above = attach_by_keys(blocks, rest, ["tree", "block"])
    each = above.select("tree", "block", "low", "high", "height", "root", "rest", F.explode("nodes").alias("node"))
    place = F.col("node.place")
    levels = F.array(flanks(F.col("low"), place), flanks(F.col("high"), F.floor(place / FAN).cast("int")))
    own = F.slice(levels, F.lit(1), F.col("height"))
    return each.select("tree", (F.col("block") * FAN * FAN + place).alias("place"), "root", F.concat(own, "rest").alias("path"),
                       *[F.col(f"node.{c}") for c in nodes.columns if c not in ("tree", "place")])


def manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``; ``leaf`` is their digest.

    ``path`` lists per level the digests to the left and right, from the leaf to
    the root.  ``rows`` should hold little besides: all columns are shuffled.
    """
    names = [f"c{i}" for i in range(len(rows.columns))]
    of = dict(zip(rows.columns, names))
    leaves = rows.toDF(*names).withColumns({"tree": F.col(of[group]), "digest": F.col(of[leaf])})
    placed = global_row_number(leaves, [of[key], "digest"], "place", by=["tree"]).withColumn("place", F.col("place") - 1)
    inner = with_paths(placed)
    roots = inner.where("place = 0").select("tree", F.col("root").alias("digest"))
    order = global_row_number(roots.withColumnRenamed("tree", "of"), ["of"], "place")
    outer = with_paths(order.select(F.lit(0).alias("tree"), (F.col("place") - 1).alias("place"), "digest", "of"))
    above = outer.select(F.col("of").alias("tree"), "root", F.col("path").alias("rest"))
    both = attach_by_keys(inner.withColumnRenamed("root", "subroot"), above, ["tree"])
    return both.select(*[F.col(n).alias(c) for c, n in of.items()], "subroot", "root", F.concat("path", "rest").alias("path"))


def folded_root(leaf: Digest, path: Digest = "path") -> Column:
    """The root that follows from a row's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(path: Digest = "path") -> Column:
    """SHA-256 of all digests of a proof, end to end."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
