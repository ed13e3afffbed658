"""Near copies by short signatures against a comparison of all pairs; all texts are made up for the tests."""

import re
from itertools import combinations

import numpy as np
import pytest

from tessera.llm import hamming_join


def plain_groups(texts):
    """Shingle counts, and the smallest index that chains of links reach."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    first = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and first[i] != first[j]:
            low, high = sorted((first[i], first[j]))
            first = [low if f == high else f for f in first]
    return list(zip(map(len, sets), first))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    fresh = lambda n: [f"w{k}" for k in rng.integers(0, 4000, n)]
    made = [None, "", " \n\t", "One", "one", "two words", "Two  words", "a b c", "a b c d", "a b c d e", "É b c d", "é b c d"]
    passage = fresh(60)
    for _ in range(12):
        text = fresh(int(rng.integers(30, 200)))
        for _ in range(25):
            # Chains of edits: neighbours are alike, the ends of a chain are not.
            text = list(text)
            for place in rng.integers(0, len(text), int(rng.integers(0, 4))):
                text[place] = "changed" if rng.random() < 0.3 else f"w{rng.integers(0, 4000)}"
            made.append(" ".join(text).upper() if rng.random() < 0.2 else "\n".join(text))
    made += [" ".join(passage + fresh(int(rng.integers(10, 90)))) for _ in range(80)]
    return made


def found_groups(rows):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in hamming_join.copy_groups(rows).collect()}


@pytest.mark.parametrize("block_bytes", [hamming_join.BLOCK_BYTES, 12000])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(hamming_join, "BLOCK_BYTES", block_bytes)
    rows = spark.createDataFrame([(k, t, "mine", 7) for k, t in enumerate(texts)], "doc_id bigint, text string, node string, bucket int").repartition(3)
    found = found_groups(rows)
    assert [found[k] for k in range(len(texts))] == [(n, first, first == k) for k, (n, first) in enumerate(plain_groups(texts))]


def test_every_pair_within_the_bound_shares_a_key():
    rng = np.random.default_rng(6)
    bound = hamming_join.distance_bound(0.8)
    left = rng.integers(0, 1 << 16, (500, hamming_join.VALUES)).astype(np.uint16)
    right = left.copy()
    for row in right:
        row[rng.permutation(hamming_join.VALUES)[:bound]] ^= np.uint16(1)
    assert (hamming_join.chunk_keys(left, bound) == hamming_join.chunk_keys(right, bound)).any(axis=1).all()


def test_missing_keys_repeated_rows_and_empty_tables(spark):
    text = "the same few words once more"
    rows = spark.createDataFrame([("b", text), ("b", text), ("a", text.upper()), (None, text), (None, None)], "doc_id string, text string")
    found = sorted((tuple(r) for r in hamming_join.copy_groups(rows).collect()), key=str)
    assert found == [("a", 3, "a", True), ("b", 3, "a", False), ("b", 3, "a", False), (None, 0, None, True), (None, 3, None, True)]
    assert hamming_join.copy_groups(rows.where("false")).count() == 0
