"""Whole Arrow columns of text as numpy arrays: slices of bounded size, words and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each piece stays near ``most_bytes`` (one row at least)."""
    for batch in batches:
        sizes = batch.column(column).fill_null("").cast(pa.large_string())
        ends = np.cumsum(np.diff(offsets_of(sizes)))
        start = 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def offsets_of(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (one more entry than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = offsets_of(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each whitespace-separated word, and where each text's words start.

    A word is a run of bytes other than space and the controls 9 to 13 within one text.
    """
    inside = ~WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    word_offsets = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), word_offsets
    before = np.cumsum(inside)[starts] - 1
    chars = data[inside]
    lengths = np.diff(np.append(before, len(chars)))
    place = np.arange(len(chars)) - np.repeat(before, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER))
    return mix(np.add.reduceat(BYTE_CODES[chars] * powers[place], before)), word_offsets


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns declared in ``more``."""
    return StructType(df.schema.fields + StructType.fromDDL(more).fields)
