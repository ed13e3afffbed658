"""Token counts by rank-synchronous merging.

Texts are normalised and split as the tokenizer file says.  The new words of a
slice stand end to end in one ragged numpy array of symbols.  Each round looks
up the rank of every neighbouring pair, finds the lowest rank of each word and
merges all its pairs of that rank at once; words without a known pair are
finished.  The symbols that survive are the word's tokens.

Null and empty texts have no tokens.  The file's special strings count as one
token wherever they occur in a text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.subwords import special_strings, tokenizer_path
from tessera.llm.text_arrays import schema_with, text_slices
from tessera.sources.tables import read_table

#: How the file splits normalised text; what no alternative matches is dropped.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+""")

NEVER = np.int64(1 << 40)


class TokenCounter:
    """Counts the tokens that the BPE file at ``path`` gives; ``most_words`` bounds the table of known words."""

    def __init__(self, path: str, most_words: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        letters = byte_letters()
        self.inner = np.array([vocab.get(c, -1) for c in letters], np.int64)
        self.last = np.array([vocab.get(c + end, -1) for c in letters], np.int64)
        self.split, added = special_strings(Tokenizer.from_file(path))
        self.added = list(added)
        self.most_words, self.known = most_words, {}

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each (non-empty) word."""
        raw = [w.encode() for w in words]
        left = np.array([len(w) for w in raw])
        symbols = self.inner[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.cumsum(left)
        symbols[ends - 1] = self.last[[w[-1] for w in raw]]
        owner, result = np.repeat(np.arange(len(raw)), left), left.copy()
        while len(symbols) > 1:
            key = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[place] == key) & (owner[:-1] == owner[1:]), self.rank[place], NEVER)
            rank = np.append(rank, NEVER)
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(heads, len(owner)))
            lowest = np.minimum.reduceat(rank, heads)
            going = np.repeat(lowest < NEVER, sizes)
            at = np.flatnonzero(going & (rank == np.repeat(lowest, sizes)))
            if not len(at):
                break
            # In a run such as "aaa" every other pair merges, from the left.
            fresh = np.append(True, np.diff(at) != 1)
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            result -= np.bincount(owner[at], minlength=len(result))
            going[at + 1] = False
            symbols, owner = symbols[going], owner[going]
        return result

    def words(self, text: str) -> list[str]:
        if not is_normalized("NFC", text):
            text = normalize("NFC", text)
        return WORDS.findall(text.replace("Σ", "σ").lower())  # every capital sigma alike

    def count(self, texts: list[str | None]) -> list[int]:
        specials, split = [], []
        for text in texts:
            parts = [text or ""]
            if self.split and text and any(s in text for s in self.added):
                parts = self.split.split(text)
            specials.append(len(parts) // 2)
            split.append(self.words(parts[0]) if len(parts) == 1 else [w for p in parts[::2] for w in self.words(p)])
        needed = set().union(*split)
        new = list(needed - self.known.keys())
        if len(self.known) + len(new) > self.most_words:
            self.known, new = {}, list(needed)
        if new:
            self.known.update(zip(new, self.merged_lengths(new).tolist()))
        of = self.known.__getitem__
        return [n + sum(map(of, words)) for n, words in zip(specials, split)]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@lru_cache(1)
def counter(path: str) -> TokenCounter:
    """The counter of a file, one per worker process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``n_tokens``; a column of that name is replaced."""
    docs = docs.drop("n_tokens") if text != "n_tokens" else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield part.append_column("n_tokens", pa.array(counter(path).count(part.column(text).to_pylist()), pa.int64()))

    return docs.mapInArrow(run, schema_with(docs, "n_tokens bigint"))


def document_token_counts(spark: SparkSession, data_dir: str, folder: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path("word_bpe_49k.json", folder))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
