"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text is built.  A text is then
parsed against every automaton into phrases, each the longest match that starts
where the last one ended.  The language that needs the fewest phrases per
character, weighted by the bits of a pointer into its text, wins.  All texts of
a slice advance together, one character a step, in numpy arrays.

Parsing restarts every ``SEGMENT`` characters so that long texts run as many
lanes; every character is parsed.  Null texts and texts without a letter are
``und`` with score 0.  Ties go to the language that sorts first.  Without any
labelled text every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import schema_with, text_slices
from tessera.operators.topk import top_k_per_group
from tessera.sources.tables import read_table

SEGMENT = 256

#: Bounds of the labelled sample: documents per language, and characters read of each.
SAMPLE_DOCS, SAMPLE_CHARS = 60, 3000

UNKNOWN = "und"


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def one_space(codes: np.ndarray) -> np.ndarray:
    """True for letters and for the first other character after a letter."""
    return (codes > 0) | (np.append(0, codes[:-1]) > 0)


@lru_cache(1)
def letters() -> np.ndarray:
    """True for the code points that are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings of ``codes``; 0 where there is none."""
    edges, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(edges), width), np.int32)
    for state, out in enumerate(edges):
        for c, to in out.items():
            table[state, c] = to
    return table


class Parser:
    """One table of all languages' automata; an entry is the next state, times two, plus one if a phrase ended."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        known = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.width = len(known) + 2
        self.code = letters().astype(np.int32)  # 0: no letter, 1: a letter of no sample
        for k, c in enumerate(known, 2):
            self.code[ord(c)] = k
        tables, self.roots = [], []
        for _, text in samples:
            codes = self.code[code_points(text.lower())]
            table = suffix_automaton(codes[one_space(codes)].tolist(), self.width)
            base = sum(map(len, tables))
            jump = np.where(table > 0, 2 * (table + base), 2 * (table[0] + base) + 1)
            tables.append(jump.astype(np.int32))
            self.roots.append(base)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        self.bits = np.array([log2(len(text) + 2) for _, text in samples])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text in each language, and each text's number of parsed characters."""
        texts = [t.lower() + "\0" for t in texts]
        codes = self.code[code_points("".join(texts))]
        ends = np.cumsum([len(t) for t in texts])
        keep = one_space(codes)
        sizes = np.diff(np.append(0, np.cumsum(keep)[ends - 1]))
        codes = codes[keep]
        lanes = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), lanes)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = (np.cumsum(sizes) - sizes)[owner] + part * SEGMENT
        long = np.minimum(sizes[owner] - part * SEGMENT, SEGMENT)
        order = np.argsort(-long, kind="stable")
        start, long = start[order], long[order]
        count = np.zeros((len(self.roots), len(owner)), np.int32)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(owner), 1)
        active = np.searchsorted(-long, -np.arange(SEGMENT), "left")
        for step in range(int(long.max(initial=0))):
            n = active[step]
            jump = self.table[state[:, :n] * self.width + codes[start[:n] + step]]
            count[:, :n] += jump & 1
            state[:, :n] = jump >> 1
        total = np.zeros((len(self.roots), len(texts)))
        for k, row in enumerate(count):
            total[k] = np.bincount(owner[order], row + 1, len(texts))
        return total, sizes

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Best language and its share of the evidence, 1 / languages (no preference) to 1."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        phrases, sizes = self.phrases(texts)
        bits = phrases * self.bits[:, None] / np.maximum(sizes, 1)
        best = bits.argmin(axis=0)
        weight = np.exp2(4 * (bits.min(axis=0) - bits))
        named = [self.languages[k] if n else UNKNOWN for k, n in zip(best, sizes)]
        return named, np.where(sizes > 0, 1 / weight.sum(axis=0), 0.0)


@lru_cache(1)
def parser_of(samples: tuple[tuple[str, str], ...]) -> Parser:
    """The parser of these samples, built once per worker process."""
    return Parser(samples)


def labelled_sample(docs: DataFrame, id_column: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """Per language, the joined texts of at most SAMPLE_DOCS labelled documents picked by a hash of their id.

    Of a text over SAMPLE_CHARS characters a stretch of that length is read; the hash also tells where it starts.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    pick = F.xxhash64(F.col(id_column))
    keyed = usable.select("lang", pick.alias("pick"), F.col(id_column).alias("id"))
    chosen = top_k_per_group(keyed, ["lang"], [F.col("pick"), F.col("id")], SAMPLE_DOCS)
    start = F.pmod(pick, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    texts = usable.join(F.broadcast(chosen.select(F.col("id").alias(id_column))), id_column).select(
        "lang", id_column, F.col("text").substr(start, F.lit(SAMPLE_CHARS)).alias("text"))
    by: dict[str, list[str]] = {}
    for row in sorted(texts.distinct().collect()):
        by.setdefault(row.lang, []).append(row.text)
    return tuple((lang, "\n".join(rows)) for lang, rows in sorted(by.items()))


def identify_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``; columns of those names are replaced."""
    docs = docs.drop(*{"lang_pred", "lang_score"} - {text})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = parser_of(samples)
        for part in text_slices(batches, text):
            lang, score = parser.identify(part.column(text).fill_null("").to_pylist())
            yield part.append_column("lang_pred", pa.array(lang, pa.string())) \
                      .append_column("lang_score", pa.array(score, pa.float64()))

    return docs.mapInArrow(run, schema_with(docs, "lang_pred string, lang_score double"))


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by checksum of the id, that training never sees."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    samples = labelled_sample(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
