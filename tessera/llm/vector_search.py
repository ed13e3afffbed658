"""Exact top-k search by inner product with a uniform threshold in three phases.

The dimensions are dealt into ``LISTS`` lists; a pair's score is the sum of its
partial scores.  Phase one takes the best entries of every local list and
scores them fully; the k-th best score per query is a safe cutoff.  It goes
back to all blocks.  Phase two collects the entries with a partial score of at
least cutoff / LISTS: any pair that reaches the cutoff has one.  Phase three
resolves their remaining scores exactly.  Queries and candidates meet in blocks
of ``BLOCK`` vectors, so no pair becomes a row before it has passed the cutoff.
Both passes over the blocks compute all partial scores: the cutoff saves rows, not
products.

Components x become floor(scale * x).  Vectors that are null or hold null or
non-finite components take no part; shorter vectors are filled up with zeros.
Products must stay below 2**53.  A query never meets rows of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

LISTS, BLOCK = 2, 2048


def matrix(rows: pa.Scalar) -> np.ndarray:
    vectors = rows.values
    sizes = np.diff(vectors.offsets.to_numpy())
    result = np.zeros((len(sizes), int(sizes.max(initial=0))))
    result[np.arange(result.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return result


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores (list, query, vector) over each list's share of the dimensions."""
    width = min(queries.shape[1], vectors.shape[1])
    cuts = np.linspace(0, width, LISTS + 1).astype(int)
    return np.stack([queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:])])


def best_of_lists(parts: np.ndarray, own: np.ndarray, k: int) -> list[list[int]]:
    """Phase one: for each query, the k best full scores among the entries that lead its local lists."""
    total = np.where(own, -np.inf, parts.sum(axis=0))
    k = min(k, total.shape[1])
    heads = np.concatenate([np.argpartition(-np.where(own, -np.inf, p), k - 1, axis=1)[:, :k] for p in parts], axis=1)
    scores = []
    for row, head in zip(total, heads):
        found = np.sort(row[np.unique(head)])[::-1][:k]
        scores.append(found[np.isfinite(found)].astype(np.int64).tolist())
    return scores


def reaching(parts: np.ndarray, own: np.ndarray, ids: np.ndarray, cutoff: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """Phases two and three: (query, vector, score) of the block's k best entries that reach the query's cutoff."""
    query, vector = np.nonzero((LISTS * parts >= cutoff[:, None]).any(axis=0) & ~own)
    score = parts[:, query, vector].sum(axis=0)
    keep = score >= cutoff[query]
    query, vector, score = query[keep], vector[keep], score[keep]
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    yield from zip(query[place < k].tolist(), vector[place < k].tolist(), score[place < k].astype(np.int64).tolist())


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank, ``key``, score): the k highest scores of every query, ties to the smaller key."""
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = cut_lineage(vectors.where(sound).select(F.col(f"`{key}`").cast("bigint").alias("id"), is_query.alias("asks"), scaled.alias("x"))
                       .where("id IS NOT NULL"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()

    def blocks(of: DataFrame, size: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(-(-size // BLOCK) or 1)).alias(name)
        return of.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("id", "x"))).alias("rows")).select(
            name, F.col("rows.id").alias(f"{name}_ids"), F.col("rows.x").alias(f"{name}_x"))

    asking = cut_lineage(blocks(rows.where("asks"), n_queries, "q"))
    all_blocks = cut_lineage(blocks(rows, n, "c"))

    def cells(questions: DataFrame) -> DataFrame:
        spread = questions.select("*", F.explode(F.sequence(F.lit(0), F.lit((-(-n // BLOCK) or 1) - 1))).alias("at"))
        return spread.join(all_blocks, F.col("at") == F.col("c")).repartition("q", "c")

    def opened(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for r in range(batch.num_rows):
                ids, others = (batch.column(c)[r].values.to_numpy() for c in ("q_ids", "c_ids"))
                parts = partial_scores(matrix(batch.column("q_x")[r]), matrix(batch.column("c_x")[r]))
                yield batch, r, ids, others, parts, ids[:, None] == others

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, _, parts, own in opened(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best_of_lists(parts, own, k), pa.list_(pa.int64()))], ["id", "scores"])

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, r, ids, others, parts, own in opened(batches):
            cutoff = batch.column("cutoffs")[r].values.to_numpy(zero_copy_only=False)
            found = [(int(ids[q]), int(others[v]), s) for q, v, s in reaching(parts, own, others, cutoff, k)]
            yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["query_id", "id", "score"])

    local = cells(asking).mapInArrow(first, "id bigint, scores array<bigint>")
    cutoffs = local.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("scores")), asc=False).alias("s")) \
                   .select("id", F.coalesce(F.get("s", F.lit(k - 1)).cast("double"), F.lit(float("-inf"))).alias("cutoff"))
    # The cutoffs of a block of queries travel with it, in the order of its ids.
    sent = (asking.select("q", F.explode("q_ids").alias("id")).join(cutoffs, "id")
            .groupBy("q").agg(F.sort_array(F.collect_list(F.struct("id", "cutoff"))).alias("sent")))
    informed = asking.join(sent, "q").select(asking["*"], F.col("sent.cutoff").alias("cutoffs"))
    found = cells(informed).mapInArrow(second, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings of every embedding whose id is divisible by 20."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
