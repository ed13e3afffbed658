"""Stretches of a text that repeat one group of words over and over, and texts without the repeats.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least ``REPEATS`` periods and ``SHORTEST`` words long and that no
neighbouring word extends.

Runs are found with a dictionary of basic factors: every stretch of 1, 2, 4, ...
words gets a number, the same for equal stretches of a text, made from the
numbers of its two halves.  In a window of twice a factor's length its
occurrences form an arithmetic progression, whose step is a period.  So a
factor's next occurrence, no further away than its length, proposes the period,
and neighbouring factors that propose the same one extend it to the whole run.
Each period is read at the shortest factor length that is not below it, where
every run appears once.  Factors that occur once are dropped, since longer ones
cannot occur again either; ordinary text is soon used up.

Words are runs of characters other than space and the controls 9 to 13.  Null
and empty texts have no words and no runs; their collapsed text is empty.  Rows
are handled one by one, so repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import MULTIPLIER, mix, text_bytes, text_slices, words_of

#: Fewest periods and words in a run.
REPEATS, SHORTEST = 4, 6

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds the word hashes of several texts end to end, ``starts`` where
    each text begins and, last, the end.  No run goes over the end of a text.
    """
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    names = mix(words + text * MULTIPLIER)
    at, size, found = np.arange(len(words)), 1, []
    number = np.full(len(words) + 1, -1)
    while len(at):
        order = np.argsort(names, kind="stable")
        again = names[order][1:] == names[order][:-1]
        step = np.zeros(len(at), np.int64)
        step[order[:-1][again]] = np.diff(at[order])[again]
        near = np.flatnonzero((step > size // 2) & (step <= size))
        if len(near):
            first = np.append(True, (np.diff(at[near]) != 1) | (np.diff(step[near]) != 0))
            begin = near[first]
            count = np.diff(np.append(np.flatnonzero(first), len(near)))
            length = count - 1 + size + step[begin]
            long = length >= np.maximum(SHORTEST, REPEATS * step[begin])
            found.append(np.stack([at[begin], length, step[begin]], axis=1)[long])
        # Number the factors that occur again; two of them side by side make one of twice the length.
        repeated = np.append(again, False) | np.append(False, again)
        number[at[order[repeated]]] = np.cumsum(np.append(True, ~again))[repeated]
        left = at[number[at] >= 0]
        left = left[number[np.minimum(left + size, len(words))] >= 0]
        names = number[left] * np.int64(len(words) + 1) + number[left + size]
        number[at] = -1
        at = left
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats_of(runs: np.ndarray, words: int) -> np.ndarray:
    """Marks each of ``words`` words that some run holds behind its first period."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed) for every row of ``docs``.

    ``runs`` counts words from 0 and is sorted by start, then period;
    ``collapsed`` keeps the first period of each run and all words outside runs,
    joined by single spaces.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            words, starts = words_of(data, offsets)
            runs = find_runs(words, starts)
            dropped = repeats_of(runs, len(words))
            of_text = np.searchsorted(runs[:, 0], starts)
            values = runs - np.stack([np.repeat(starts[:-1], np.diff(of_text)), *[np.zeros(len(runs), np.int64)] * 2], axis=1)
            raw, kept = data.tobytes(), []
            for a, b, i, j in zip(offsets, offsets[1:], starts, starts[1:]):
                parts = raw[a:b].split()
                if dropped[i:j].any():
                    parts = [parts[k] for k in np.flatnonzero(~dropped[i:j])]
                kept.append(b" ".join(parts))
            structs = pa.StructArray.from_arrays([pa.array(c) for c in values.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), structs),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["key", "runs", "collapsed"])

    found = rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, {RUNS}")
    return found.withColumnRenamed("key", key)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the
    smaller period; without runs its four columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
