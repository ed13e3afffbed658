"""Jaccard join of documents on word n-grams: MinHash bands find candidates, full sets decide.

Documents with the same set of five-word shingles form one node, so copies
cost one row.  Nodes meet in buckets of equal band hashes; the number of bands
follows from the recall wanted at the threshold.  Members of a bucket are
compared on their full shingle sets, in cells of two blocks, so that a large
bucket is spread over many tasks and no pair becomes a row: a cell returns how
many partners each node has and which nodes hang together.  Every linked pair
counts in the first band that it shares only.

Words are runs of non-blank characters, taken as they are.  A text of one to
four words is a single shingle.  Null and empty texts have none and stay alone
with no links.  Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text_arrays import MULTIPLIER, mix, text_bytes, text_slices, words_of
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8

#: Rows per band, and the recall that the number of bands gives for pairs at the threshold.
BAND_ROWS, RECALL = 5, 0.9995

#: Nodes in a block; a task compares two blocks at a time.
BLOCK = 256


def band_count(similarity: float, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands needed so that a pair of this similarity shares one with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity ** rows))


def shingle_sets(texts: pa.Array, n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of every text's n-word shingles."""
    words, starts = words_of(*text_bytes(texts))
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    last = max(0, len(words) - n + 1)
    rolled = np.zeros(last, np.uint64)
    for k in range(n):
        rolled += words[k:k + last] * factors[k]
    rolled = mix(rolled)
    return [np.unique(rolled[a:b - n + 1]) if b - a >= n else mix((words[a:b] * factors[:b - a]).sum(keepdims=True))[:b - a]
            for a, b in zip(starts, starts[1:])]


def band_hashes(sets: list[np.ndarray], bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit hash per (non-empty) set and band."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    grams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2)
    result = np.zeros((len(sets), bands), np.uint64)
    for k, (flip, factor) in enumerate(seeds):
        lowest = np.minimum.reduceat((grams ^ flip) * (factor | np.uint32(1)), starts)
        result[:, k // rows] = mix(result[:, k // rows] * MULTIPLIER + lowest + np.uint64(k + 1))
    return result


def signatures(rows: DataFrame, bands: int) -> DataFrame:
    """(key, node, bands) of rows (key, text): ``node`` is a hash of the whole shingle set, null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"))
            full = [s for s in sets if len(s)]
            hashes = iter(band_hashes(full, bands).view(np.int64).tolist() if full else [])
            nodes = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(nodes, pa.int64()),
                 pa.array([next(hashes) if len(s) else None for s in sets], pa.list_(pa.int64()))], ["key", "node", "bands"])

    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, node bigint, bands array<bigint>")


def with_sets(rows: DataFrame) -> DataFrame:
    """(node, grams) of rows (node, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())], ["node", "grams"])

    return rows.mapInArrow(run, "node bigint, grams binary")


def compare_cell(band: int, left: np.ndarray, copies: np.ndarray, bands: np.ndarray, sets: list[np.ndarray],
                 same_block: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Partners (with their copies) of each member of a cell, and for each the first member it hangs together with.

    ``left`` marks the first block of the cell; with ``same_block`` there is only one.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked, links, group = np.zeros(len(values), np.int32), np.zeros(n, np.int64), np.arange(n)
    for i in np.flatnonzero(left):
        others = np.arange(n) > i if same_block else ~left
        if band:
            others &= ~(bands[:, :band] == bands[i, :band]).any(axis=1)
        others &= np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i]) - 1e-9
        if not others.any():
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        if (few := np.flatnonzero(others)).size * 4 < n:
            shared = np.zeros(n, np.int64)
            for j in few:
                shared[j] = marked[codes[starts[j]:starts[j] + sizes[j]]].sum()
        else:
            shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        found = np.flatnonzero(others & (shared >= similarity * (sizes + sizes[i] - shared) - 1e-9))
        if found.size:
            links[found] += copies[i]
            links[i] += copies[found].sum()
            joined = group[np.append(found, i)]
            group[np.isin(group, joined)] = joined.min()
    return links, group


def linked(cells: DataFrame, similarity: float) -> DataFrame:
    """(node, other, links) from cells of members: one row per node with a partner in the cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, others, counts = [], [], []
            for k in range(batch.num_rows):
                members = batch.column("members")[k].values
                field = lambda name: members.field(name)
                node, block = field("node").to_numpy(), field("block").to_numpy()
                links, group = compare_cell(
                    batch.column("band")[k].as_py(), block == batch.column("i")[k].as_py(), field("copies").to_numpy(),
                    np.array(field("bands").to_pylist()), [np.frombuffer(s, np.uint64) for s in field("grams").to_pylist()],
                    batch.column("i")[k] == batch.column("j")[k], similarity)
                has = links > 0
                nodes += node[has].tolist()
                others += node[group[has]].tolist()
                counts += links[has].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (nodes, others, counts)], ["node", "other", "links"])

    return cells.mapInArrow(run, "node bigint, other bigint, links bigint")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(key, class_id, n_links) for every row of ``docs``.

    ``n_links`` counts the other documents with at least this similarity;
    ``class_id`` is the smallest key among the documents that links connect.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    signed = cut_lineage(signatures(rows, band_count(similarity)))
    nodes = cut_lineage(signed.where("node IS NOT NULL").groupBy("node")
                        .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")))
    spread = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    # Buckets of different bands with the same members need one visit, in the lowest band.
    buckets = (spread.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min(F.struct("band", "bucket")).alias("b")).select("n", "b.*"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = cut_lineage(spread.join(buckets, ["band", "bucket"])
                          .select("band", "bucket", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node", F.lit(1)), blocks).cast("int").alias("block")))
    wanted = nodes.join(members.select("node").distinct(), "node").select("node", "copies", "bands", F.col("first").alias("key"))
    texts = with_sets(rows.join(wanted.select("key", "node"), "key").dropDuplicates(["node"]).select("node", "text"))
    cells = (members.join(wanted.drop("key").join(texts, "node"), "node")
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("band", "bucket", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
             .agg(F.collect_list(F.struct("node", "block", "copies", "bands", "grams")).alias("members"))
             .where(F.size("members") > 1))
    links = cut_lineage(linked(cells, similarity))
    group = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (nodes.select("node", "first", "copies").join(group, "node", "left").join(counted, "node", "left")
                .select("node", "first", F.coalesce("component", "node").alias("component"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("class_id"))
    return (signed.select("key", "node").join(labelled.join(smallest, "component").select("node", "class_id", "n_links"), "node", "left")
            .select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row per group of near copies, that of the smallest key; rows without a key stay."""
    groups = near_copy_groups(docs, key, text)
    first = groups.where(F.col(key) == F.col("class_id")).select(key)
    return docs.join(first, key, "left_semi").select(docs.columns).dropDuplicates([key]).unionByName(docs.where(F.col(key).isNull()))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document at a Jaccard similarity of 0.8 on five-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
