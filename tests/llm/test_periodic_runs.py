"""Repeated stretches of words against a search over every period; all texts are made up for the tests."""

import re
from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import periodic_runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:len(words) - q])


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q) and smallest_period(words[i:i + length]) == q:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    made = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 4 + "a", "x " + "a b c " * 9 + "y", " a " * 8, "a\x1cb " * 7]
    for k in range(250):
        size, letters = int(rng.integers(1, 90)), int(rng.integers(1, 4))
        made.append(" ".join("abc"[c] for c in rng.integers(0, letters, size)))
        part = [f"w{c}" for c in rng.integers(0, 3, int(rng.integers(1, 12)))]
        made.append("  ".join(part[:3] + part * int(rng.integers(1, 9)) + part[:k % 4]) + "\n" + made[-1])
    return made + ["ha " * 70000, " ".join(f"n{k}" for k in range(3000)) * 5]


def test_runs_equal_a_search_over_every_period(spark, texts):
    rows = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id bigint, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(rows).collect()}
    for k, text in enumerate(texts[:-2]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in found[k].runs] == runs, text
        assert found[k].collapsed == plain_collapsed(words, runs)
    assert found[len(texts) - 2].runs[0] == (0, 70000, 1) and found[len(texts) - 2].collapsed == "ha"
    assert [r.period for r in found[len(texts) - 1].runs] == [2999]


def test_report_names_the_longest_run(spark):
    rows = spark.createDataFrame([(1, "a a a a a a b c d b c d b c d b c d"), (2, "a b a b a b a b c c c c c c c c"), (3, None), (3, None)],
                                 "doc_id bigint, text string")
    first, second, third, again = periodic_runs.run_report(rows).orderBy("doc_id").collect()
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert first[1:] == (2, 6, 12, 3, 4000, digest("0,6,1\n6,12,3\n"), digest("a b c d"))
    assert second[1:] == (2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("a b c"))
    assert third == again and third[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs.run_report(rows.where("false")).count() == 0
