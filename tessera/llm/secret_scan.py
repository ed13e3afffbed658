"""Secret scan: a trigram index picks the texts that each rule has to look at.

From every rule's regular expression a Boolean query over trigrams is derived:
a text can only match if it holds the trigrams of one of the rule's literal
alternatives.  Each slice of the corpus builds an inverted index of those
trigrams, intersects and unites the postings, and runs the expression on the
texts that are left.  Rules without a mandatory trigram run on every text.
The index lives and dies with its slice, so nothing is shuffled.

Null and empty texts have no secrets.  Repeated rows are scanned each for
itself.  Matches of different rules may overlap and are all reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_arrays import LOWER, schema_with, text_bytes, text_slices
from tessera.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key from its first line to its last.  Without a last line it ends with the lines of base64, of which the
#: quotes, escaped line ends or comment signs of surrounding code may be part.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])*(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*)*"
    r"(?:[^A-Za-z0-9-]{0,12}[A-Za-z0-9+/=]{20,}|(?:\s|\\[nr])+[A-Za-z0-9+/]+={0,2}(?=[^\S\n]*(?:\n|\\[nr]|$)))*)")

RULES = [
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("payment_key", r"[sr]k_live_[0-9A-Za-z]{16,}"),
    Rule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{1,64}@"),
]

#: Kinds whose spans make up the stable digest of the document report.
BASE_KINDS = ["assign", "access", "hex"]

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """What a text must hold to match: for each entry, all trigrams of one of its sets (lower case).

    An empty list means that the pattern has no mandatory trigram.
    """
    clauses: list[list[frozenset[bytes]]] = []

    def close(strings: set[str]) -> set[str]:
        raw = [s.encode() for s in strings]
        if all(len(s) >= 3 for s in raw):
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in raw])
        return {""}

    def texts(items) -> set[str] | None:
        """Every string that ``items`` can match, or None if they are too many to list."""
        found = {""}
        for kind, value in items:
            more = step(kind, value)
            if more is None or len(found) * len(more) > 200:
                return None
            found = {a + b for a in found for b in more}
        return found

    def step(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()} if value < 128 else None
        if kind is op.IN and all(k is op.LITERAL and v < 128 for k, v in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return texts(value[3])
        if kind is op.BRANCH:
            parts = [texts(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is op.MAX_REPEAT and value[1] == 1:
            part = texts(value[2])
            return part and part | ({""} if value[0] == 0 else set())
        return None

    run = {""}
    for kind, value in parser.parse(pattern):
        more = step(kind, value)
        if more is None or len(run) * len(more) > 200:
            run = close(run)
        else:
            run = {a + b for a in run for b in more}
    close(run)
    return clauses


class Scanner:
    """Compiled rules with their trigram queries and the table of trigrams to index."""

    def __init__(self, rules: list[Rule]):
        self.rules = [(k, r, re.compile(r.pattern), trigram_query(r.pattern)) for k, r in enumerate(rules)]
        grams = sorted({g for *_, query in self.rules for clause in query for s in clause for g in s})
        self.number = {g: k for k, g in enumerate(grams, 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        for gram, k in self.number.items():
            self.table[int.from_bytes(gram)] = k

    def postings(self, texts: pa.Array) -> list[np.ndarray]:
        """For each indexed trigram, the sorted positions of the texts that hold it."""
        data, offsets = text_bytes(texts)
        codes = LOWER[data].astype(np.uint32)
        grams = self.table[(codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]]
        places = np.flatnonzero(grams)
        pairs = np.unique(grams[places].astype(np.int64) * len(texts) + np.searchsorted(offsets, places, "right") - 1)
        cuts = np.searchsorted(pairs, np.arange(len(self.number) + 2) * len(texts))
        return [pairs[a:b] % len(texts) for a, b in zip(cuts, cuts[1:])]

    def candidates(self, query: list[list[frozenset[bytes]]], postings: list[np.ndarray], n: int) -> np.ndarray:
        left = np.ones(n, bool)
        for clause in query:
            held = np.zeros(n, bool)
            for grams in clause:
                every = np.ones(n, bool)
                for gram in grams:
                    one = np.zeros(n, bool)
                    one[postings[self.number[gram]]] = True
                    every &= one
                held |= every
            left &= held
        return np.flatnonzero(left)

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Spans of every text by start, then by the order of the rules; ends are exclusive, in code points."""
        postings, values = self.postings(texts), texts.to_pylist()
        found: list[list[tuple[int, int, int]]] = [[] for _ in values]
        for k, rule, regex, query in self.rules:
            for row in self.candidates(query, postings, len(values)):
                for m in regex.finditer(values[row] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[row].append((m.start(), k, m.end()))
        return [[(self.rules[k][1].kind, start, end) for start, k, end in sorted(spans)] for spans in found]


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each stretch covered by spans replaced by the name of its first kind."""
    if not spans:
        return text
    out, at, k = [], 0, 0
    while k < len(spans):
        kind, start, end = spans[k]
        while (k := k + 1) < len(spans) and spans[k][1] < end:
            end = max(end, spans[k][2])
        out += [text[at:start], f"<{kind.upper()}>"]
        at = end
    return "".join(out) + text[at:]


def find_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets`` of spans; a column of that name is replaced."""
    docs = docs.drop("secrets") if text != "secrets" else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in text_slices(batches, text):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in scanner.scan(part.column(text))]
            yield part.append_column("secrets", pa.array(spans, kind))

    return docs.mapInArrow(run, schema_with(docs, f"secrets {SPANS}"))


def redact_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder such as ``<ASSIGN>``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part in text_slices(batches, text):
            column = part.column(text)
            clean = [redacted(t, s) for t, s in zip(column.to_pylist(), scanner.scan(column))]
            yield part.set_column(part.schema.get_field_index(text), text, pa.array(clean, column.type))

    return docs.mapInArrow(run, docs.schema)


def _joined(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind.isin(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))
