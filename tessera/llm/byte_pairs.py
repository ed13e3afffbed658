"""Byte-level BPE encoding and decoding.

A text is split into words by a regular expression.  In the bytes of a word the
pair of lowest rank, the first of them, merges until no pair has a rank.  The
pairs wait in a heap, so a text without any break takes little more than time
with its length.  Decoding joins the ids' bytes.

Each worker process keeps the ids of words that it has met, up to a bound.  That
saves work only: a word that is not kept is merged again, with the same ids.
Null and empty texts have no ids.  Repeated rows are encoded each for itself.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.subwords import tokenizer_path
from tessera.llm.text_arrays import schema_with, text_slices
from tessera.sources.tables import read_table

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++|"""
                      r"""\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")

#: Words that a worker process keeps, and the longest word kept.
MOST_WORDS, LONGEST = 500_000, 40


class BytePairs(dict[str, tuple[int, ...]]):
    """Encodes and decodes by the ranks in the file at ``path``; as a dictionary it gives the ids of any word."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.merged(word.encode())
        if len(word) <= LONGEST:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def merged(self, word: bytes) -> tuple[int, ...]:
        """Ids of one word: its own rank if it has one, else those of its merged pieces."""
        ranks, size = self.ranks, len(word)
        if word in ranks:
            return (ranks[word],)
        # A piece is known by its start; ``end`` is 0 for a start that was merged into the piece before it.
        end, before = list(range(1, size + 1)), list(range(-1, size))
        pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, start, stop = heappop(pairs)
            middle = end[start]
            if not middle or middle == size or end[middle] != stop:
                continue  # one of the two has merged with another piece since
            end[start], end[middle], before[stop] = stop, 0, start
            around = [(start, end[stop])] if stop < size else []
            if start:
                around.append((before[start], stop))
            for a, b in around:
                if (rank := ranks.get(word[a:b])) is not None:
                    heappush(pairs, (rank, a, b))
        return tuple(ranks[word[i:e]] for i, e in enumerate(end) if e)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, WORDS.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(1)
def byte_pairs(path: str) -> BytePairs:
    """The ranks of a file, read once per worker process."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and the bytes ``decoded`` from them; columns of those names are replaced."""
    docs = docs.drop(*{"ids", "decoded"} - {text})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for part in text_slices(batches, text):
            ids, decoded = [np.zeros(0, np.int32)], []
            for value in part.column(text).to_pylist():
                found = pairs.encode(value or "")
                ids.append(np.array(found, np.int32))
                decoded.append(pairs.decode(found))
            ends = np.cumsum([len(i) for i in ids], dtype=np.int32)
            yield (part.append_column("ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
                   .append_column("decoded", pa.array(decoded, pa.binary())))

    return docs.mapInArrow(run, schema_with(docs, "ids array<int>, decoded binary"))


def encoded_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = encode_texts(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken", folder))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
