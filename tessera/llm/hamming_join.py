"""Near copies found by a Hamming join of short MinHash signatures; full sets decide.

A document is the set of its four-word shingles in lower case.  Its signature is
``VALUES`` MinHash values of 16 bits; two signatures are as far apart as the
number of values in which they differ.  ``distance_bound`` follows from the
similarity and the recall wanted.

Signatures are split into so many chunks that two within the bound differ in at
most ``ERRORS`` values of some chunk.  Every way of leaving out that many values
of a chunk gives a key, so all pairs within the bound share a key.

Only membership of a group is wanted, so copies that already hang together are
not compared again.  First every document is compared with one leader, the one
that it shares most keys with.  Keys whose documents all hang together are then
done.  The documents of the others meet in cells of two blocks of bounded size,
by signature first; those with a partner within the bound are compared on their
full sets.  The largest group of a key has blocks of its own, which do not meet
each other, so a key that holds a third of all documents costs in proportion
unless most of them differ.

Null texts and texts without words have no shingles and stay alone, and so does a
row without a key.  A text of one to three words is a single shingle.  Keys name
documents: rows that repeat one get the same result each, and of different texts
under one key any may count.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.components import connected_components
from tessera.llm.near_copies import shingle_sets
from tessera.llm.text_arrays import MULTIPLIER, mix, text_slices
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

WORDS = 4
SIMILARITY = 0.8

#: MinHash values in a signature, values of a chunk that may differ, and the share of pairs at the threshold within the distance bound.
VALUES, ERRORS, RECALL = 96, 1, 0.99999

#: Bytes of text in a block, and what a document counts besides its text.
BLOCK_BYTES, ROW_BYTES = 2 << 20, 1000


def distance_bound(similarity: float, values: int = VALUES, recall: float = RECALL) -> int:
    """The distance that pairs of this similarity keep to with probability ``recall``."""
    within, bound = similarity ** values, 0
    while within < recall:
        bound += 1
        within += comb(values, bound) * (1 - similarity) ** bound * similarity ** (values - bound)
    return bound


def lower_sets(texts: pa.Array, n: int = WORDS) -> list[np.ndarray]:
    return shingle_sets(pc.ascii_lower(texts.fill_null("")), n)


def signatures_of(sets: list[np.ndarray], values: int = VALUES) -> np.ndarray:
    """One row of 16-bit MinHash values per (non-empty) set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    grams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * values + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2)
    lowest = [np.minimum.reduceat((grams ^ flip) * (factor | np.uint32(1)), starts) for flip, factor in seeds]
    return (mix(np.stack(lowest, axis=1).astype(np.uint64) + np.uint64(1)) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray, bound: int, errors: int = ERRORS) -> np.ndarray:
    """64-bit keys per signature; two signatures within ``bound`` share at least one."""
    keys = []
    for chunk in np.array_split(np.arange(signatures.shape[1]), bound // (errors + 1) + 1):
        for rest in combinations(chunk, max(0, len(chunk) - errors)):
            key = np.full(len(signatures), len(keys), np.uint64)
            for value in rest:
                key = mix(key * MULTIPLIER + signatures[:, value])
            keys.append(key)
    return np.stack(keys, axis=1)


def signed(rows: DataFrame) -> DataFrame:
    """(key, n_shingles, bytes, digest, signature) of rows (key, text); digest and signature are null without shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            sets = lower_sets(texts)
            full = [s for s in sets if len(s)]
            made = iter(signatures_of(full) if full else [])
            digests = [np.append(mix(s).sum(), mix(s * MULTIPLIER).sum()).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([len(s) for s in sets], pa.int64()), pc.binary_length(texts).fill_null(0).cast(pa.int64()),
                 pa.array(digests, pa.binary()), pa.array([next(made).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["key", "n_shingles", "bytes", "digest", "signature"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_shingles bigint, bytes bigint, digest binary, signature binary")


def with_keys(nodes: DataFrame, bound: int) -> DataFrame:
    """(node, bucket): the chunk keys of every node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = chunk_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(batch.num_rows, -1), bound)
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))],
                                                 ["node", "buckets"])

    kind = nodes.schema["node"].dataType.simpleString()
    return nodes.select("node", "signature").mapInArrow(run, f"node {kind}, buckets array<bigint>").select("node", F.explode("buckets").alias("bucket"))


def joined(first: np.ndarray, part: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of members that link the parts of a cell; only members marked in ``first`` are compared with the others.

    Members of one part hang together already.  Parts grow as links are found, so
    no more pairs are returned than there are parts.
    """
    part, sizes, pairs = part.copy(), np.array([len(s) for s in sets]), []
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(values), np.int32)
    for i in np.flatnonzero(first):
        others = np.flatnonzero((part != part[i]) & (np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i]) - 1e-9))
        if not len(others):
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        if len(others) * 4 < len(sets):
            shared = np.array([marked[codes[starts[j]:starts[j] + sizes[j]]].sum() for j in others])
        else:
            shared = np.add.reduceat(marked[codes], starts)[others]
        marked[own] = 0
        found = others[shared >= similarity * (sizes[others] + sizes[i] - shared) - 1e-9]
        parts, at = np.unique(part[found], return_index=True)
        pairs += [(int(i), int(j)) for j in found[at]]
        part[np.isin(part, parts)] = part[i]
    return pairs


def members_of(cell: pa.Scalar) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]:
    """Nodes, marks, numbered parts and contents (texts or signatures) of a cell."""
    node, first, part, content = (cell.values.field(name) for name in ("node", "first", "part", "content"))
    return node, first.to_numpy(zero_copy_only=False), part.dictionary_encode().indices.to_numpy(), content


def linked(cells: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links between the parts of every cell, by the full sets of its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(node[i], node[j]) for node, first, part, texts in map(members_of, batch.column("members"))
                     for i, j in joined(first, part, lower_sets(texts), similarity)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[k].as_py() for pair in found], node_type) for k in (0, 1)], ["a", "b"])

    kind = cells.schema["members"].dataType.elementType["node"].dataType
    node_type = to_arrow_type(kind)
    return cells.select("members").mapInArrow(run, f"a {kind.simpleString()}, b {kind.simpleString()}")


def close_members(cells: DataFrame, bound: int) -> DataFrame:
    """``cells`` without the members that have no partner of another part within ``bound``; one row per member left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            for k, cell in enumerate(batch.column("members")):
                node, first, part, content = members_of(cell)
                signatures = np.frombuffer(b"".join(content.to_pylist()), np.uint16).reshape(len(node), -1)
                close = np.zeros(len(node), bool)
                for i in np.flatnonzero(first):
                    others = np.flatnonzero(part != part[i])
                    near = others[(signatures[others] != signatures[i]).sum(axis=1) <= bound]
                    close[near] = True
                    close[i] |= len(near) > 0
                kept.append(cell.values.filter(pa.array(close)))
                rows += [k] * len(kept[-1])
            if rows:
                members = pa.concat_arrays(kept)
                yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(rows)) for c in ("bucket", "i", "j")],
                                                  *[members.field(c) for c in ("node", "first", "part")]], ["bucket", "i", "j", "node", "first", "part"])

    kind = cells.schema["members"].dataType.elementType["node"].dataType.simpleString()
    return cells.mapInArrow(run, f"bucket bigint, i int, j int, node {kind}, first boolean, part {kind}")


def gathered(members: DataFrame, contents: DataFrame, *cell: str) -> DataFrame:
    """One row per cell with its members' (node, first, part, content)."""
    return (members.join(contents, "node").groupBy(*cell).agg(F.collect_list(F.struct("node", "first", "part", "content")).alias("members"))
            .where(F.size("members") > 1))


def block_count(size: str) -> F.Column:
    return F.ceil(F.col(size) / BLOCK_BYTES).cast("int")


def star_cells(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """(leader, block, node, first, part): every node beside the leader that it shares most keys with; large groups have several blocks."""
    shared = members.where("node <> leader").repartition("node").groupBy("node", "leader").agg((-F.sum("times")).alias("n"))
    best = shared.groupBy("node").agg(F.min(F.struct("n", "leader")).alias("best")).select("node", "best.leader").join(sizes, "node")
    groups = best.groupBy("leader").agg(F.sum("size").alias("size")).select("leader", block_count("size").alias("blocks"))
    placed = best.join(groups, "leader").select("leader", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node", F.lit(False).alias("first"))
    leaders = groups.select("leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("leader").alias("node"), F.lit(True).alias("first"))
    return placed.union(leaders).withColumn("part", F.col("node"))


def open_cells(members: DataFrame, sizes: DataFrame, parts: DataFrame) -> DataFrame:
    """(bucket, i, j, node, first, part) for the keys whose nodes do not all hang together.

    Blocks are numbered per key, those of its largest part last.  Each of the others meets every block.
    """
    placed = cut_lineage(members.join(sizes, "node").join(parts, "node", "left")
                         .select("bucket", "node", "size", F.coalesce("component", "node").alias("part")))
    largest = (placed.groupBy("bucket", "part").agg(F.sum("size").alias("size"))
               .groupBy("bucket").agg(F.max(F.struct("size", "part")).alias("main"), F.sum("size").alias("all"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("bucket", F.col("main.part").alias("main"), block_count("main.size").alias("own"), (F.col("all") - F.col("main.size")).alias("other"))
               .withColumn("other", block_count("other")))
    spread = F.xxhash64("node", F.lit(1))
    in_main = F.col("part") == F.col("main")
    block = F.when(in_main, F.col("other") + F.pmod(spread, "own")).otherwise(F.pmod(spread, "other")).cast("int")
    last = F.col("other") - 1 + F.when(in_main, 0).otherwise(F.col("own"))
    return (placed.join(largest, "bucket").select("bucket", "node", "part", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("with"))
            .select("bucket", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "node", (F.col("block") <= F.col("with")).alias("first"), "part"))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest key that links of at least ``similarity`` reach, ``kept``
    marks its row.  Without a key it is null and the row is kept.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    bound = distance_bound(similarity)
    all_rows = cut_lineage(signed(rows))
    # Documents with one set are one node, named by its smallest key.
    nodes = cut_lineage(all_rows.where("key IS NOT NULL AND digest IS NOT NULL").groupBy("digest")
                        .agg(F.min("key").alias("node"), F.any_value("signature").alias("signature"), (F.max("bytes") + ROW_BYTES).alias("size")))
    spread = with_keys(nodes, bound)
    # Keys with the same nodes need one visit.
    buckets = (spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("leader"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"))
               .where("n > 1").groupBy("n", "who", "leader").agg(F.min("bucket").alias("bucket"), F.count(F.lit(1)).alias("times")))
    members = cut_lineage(spread.join(buckets.select("bucket", "leader", "times"), "bucket"))
    sizes = cut_lineage(nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "size"))
    texts = cut_lineage(rows.join(sizes.select(F.col("node").alias("key")), "key", "left_semi").select(F.col("key").alias("node"), F.col("text").alias("content"))
                        .dropDuplicates(["node"]))
    links = cut_lineage(linked(gathered(star_cells(members, sizes), texts, "leader", "block"), similarity))
    signatures = nodes.select("node", F.col("signature").alias("content"))
    near = close_members(gathered(open_cells(members, sizes, connected_components(links)), signatures, "bucket", "i", "j"), bound)
    more = cut_lineage(linked(gathered(near, texts, "bucket", "i", "j"), similarity))
    labels = nodes.join(connected_components(links.union(more)), "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (all_rows.select("key", "n_shingles", F.when(F.col("key").isNotNull(), F.col("digest")).alias("digest")).join(labels, "digest", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(f"`{key}`") == F.col("component_id"), F.lit(True))))


def document_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of 0.8 on four-word shingles connect, and which document of each is kept."""
    return copy_groups(read_table(spark, data_dir, "documents"))
