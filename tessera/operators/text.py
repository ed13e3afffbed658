"""Vocabulary fitting and token encoding as joins over exploded tokens.

Tokens are exploded with their positions, joined to the vocabulary, and
regrouped per document in position order.  A document is one group, so
per-group work is bounded by document length, never by corpus size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import global_row_number


def explode_tokens(df: DataFrame, id_col: str, tokens: Column, token: str = "word",
                   pos: str = "pos") -> DataFrame:
    """One row per (document, position, token)."""
    return df.select(id_col, F.posexplode(tokens).alias(pos, token))


def fit_vocabulary(tokens: DataFrame, id_col: str, token: str = "word", pos: str = "pos",
                   max_id: int | None = None) -> DataFrame:
    """Word ids from 1 by falling frequency, ties by first appearance (document id, then position).

    Returns word, occurrences, first_id, word_id and, when ``max_id`` is
    given, in_vocabulary = word_id < max_id.
    """
    stats = tokens.groupBy(token).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct(F.col(id_col).alias("i"), F.col(pos).alias("p"))).alias("__first"))
    ranked = global_row_number(stats, [F.col("occurrences").desc(), F.col("__first.i").asc(),
                                       F.col("__first.p").asc(), F.col(token).asc()], "word_id")
    out = ranked.select(token, "occurrences", F.col("__first.i").alias("first_id"),
                        F.col("word_id").cast("int").alias("word_id"))
    if max_id is not None:
        out = out.withColumn("in_vocabulary", F.col("word_id") < max_id)
    return out


def encode_tokens(tokens: DataFrame, id_col: str, vocab: DataFrame, token: str = "word", pos: str = "pos",
                  unknown: int | None = None) -> DataFrame:
    """Per document, the array of word ids in position order.

    ``vocab`` has (word, word_id).  Unknown words are dropped, or take the id
    ``unknown`` when given.  Documents whose tokens are all dropped are absent;
    callers left-join to their document list.
    """
    how = "inner" if unknown is None else "left"
    j = tokens.join(vocab.select(token, "word_id"), token, how)
    if unknown is not None:
        j = j.withColumn("word_id", F.coalesce("word_id", F.lit(unknown)))
    return j.groupBy(id_col).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col(pos), F.col("word_id")))),
                    lambda s: s["word_id"]).alias("ids"))


def pad_left(ids: Column, length: int, pad: int = 0) -> Column:
    """Keep the last ``length`` ids and pad on the left with ``pad``."""
    n = F.size(ids)
    tail = F.when(n > length, F.slice(ids, n - length + 1, length)).otherwise(ids)
    return F.concat(F.array_repeat(F.lit(pad), F.greatest(F.lit(length) - F.size(tail), F.lit(0))), tail)


def pad_right(ids: Column, length: int, pad: int = 0) -> Column:
    """Keep the first ``length`` ids and pad on the right with ``pad``."""
    head = F.slice(ids, 1, length)
    return F.concat(head, F.array_repeat(F.lit(pad), F.greatest(F.lit(length) - F.size(head), F.lit(0))))
