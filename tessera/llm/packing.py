"""Sum-of-squares packing of documents into training sequences.

Documents are tokenized and closed with an end id.  Whole windows are cut off
first; what is left of a document goes, as it comes, to the open window for
which the sum of squared counts of open windows per fill level is lowest
afterwards.  An array holds the count of each level.

The newest documents of a task are held back, as many tokens as its open
windows lack, and are cut to fill those windows at the end.  Their last tokens
become sequences whose lengths are powers of two, which need no padding.

Null and empty texts are documents of the end id alone.  Repeated rows are
packed each for itself.  A task packs the rows of its own input partition, so a
task that runs again gives the same sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.subwords import encoder, tokenizer_path
from tessera.llm.text_arrays import text_slices
from tessera.sources.tables import read_table

END_ID = np.uint32(1).tobytes()

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Packer:
    """Packs documents given one after the other; ``pieces`` collects (document, start, length, sequence, offset)."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.level = np.zeros(window + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(window)]
        self.lacking = 0
        self.pieces: list[tuple[object, int, int, int, int]] = []

    def new_sequence(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, doc: object, size: int) -> None:
        full = size - size % self.window
        for start in range(0, full, self.window):
            self.pieces.append((doc, start, self.window, self.new_sequence(), 0))
        if not (rest := size - full):
            return
        # What the sum of squares gains if the piece lands on a window of each level; 0 is a new window.
        cost = 2 * (self.level[rest:] - self.level[:self.window + 1 - rest]) + 2
        cost[0] -= 1
        cost[-1] -= 1
        cost[1:][self.level[1:self.window + 1 - rest] == 0] = np.iinfo(np.int64).max
        at = int(cost.argmin())
        sequence = self.open[at].pop() if at else self.new_sequence()
        self.pieces.append((doc, full, rest, sequence, at))
        self.lacking += (0 if at else self.window) - rest
        if at:
            self.level[at] -= 1
        if at + rest < self.window:
            self.level[at + rest] += 1
            self.open[at + rest].append(sequence)

    def finish(self, docs: list[tuple[object, int]]) -> None:
        """Cut ``docs`` so that they fill the open windows, whole windows and then powers of two."""
        gaps = [(s, at, self.window - at) for at in range(self.window) for s in self.open[at]]
        more = sum(size for _, size in docs) - sum(g for *_, g in gaps)
        gaps += [(self.new_sequence(), 0, self.window) for _ in range(max(0, more) // self.window)]
        more = max(0, more) % self.window
        while more:
            part = 1 << (more.bit_length() - 1)
            gaps.append((self.new_sequence(), 0, part))
            more -= part
        gaps.reverse()
        for doc, size in docs:
            start = 0
            while start < size:
                sequence, at, room = gaps.pop()
                part = min(room, size - start)
                self.pieces.append((doc, start, part, sequence, at))
                start += part
                if part < room:
                    gaps.append((sequence, at + part, room - part))


def pack_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", window: int = 2048) -> DataFrame:
    """One row per piece of a document: its key and the columns of PIECES.

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence; ``ids`` are little-endian unsigned 32-bit integers.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        held: deque[tuple[tuple[object, bytes], int]] = deque()
        waiting = 0

        def result() -> pa.RecordBatch:
            pieces, packer.pieces = packer.pieces, []
            columns = [(d[0], start, n, d[1][4 * start:4 * (start + n)], len(d[1]) // 4, sequence, at)
                       for d, start, n, sequence, at in pieces]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*columns), types)], names)

        for part in text_slices(batches):
            types = [part.schema.field("key").type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            for doc, ids in zip(part.column("key").to_pylist(), encoder(path).encode(part.column("text").to_pylist())):
                ids += END_ID
                held.append(((doc, ids), len(ids) // 4))
                waiting += len(ids) // 4
                while waiting - held[0][1] >= packer.lacking + window:
                    waiting -= held[0][1]
                    packer.place(*held.popleft())
            if packer.pieces:
                yield result()
        if held:
            packer.finish(list(held))
            yield result()

    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}")


def packed_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", folder))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
