"""The hash tree against one built level by level in plain Python; all rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.merkle_manifest import folded_root, manifest, proof_digest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and the siblings of each on the way to it."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(place):
            run = k // 16 * 16
            proofs[leaf] += nodes[run:k] + nodes[k + 1:run + 16]
            place[leaf] = k // 16
        nodes = [digest(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


SIZES = {None: 17, "": 1, "Z": 16, "a": 257, "b": 5000, "é": 256, "\U0001f600": 2, "￿": 33}


@pytest.fixture(scope="module")
def rows(spark):
    names = [s for s, n in SIZES.items() for _ in range(n)]
    made = [((k * 7919) % len(names), s, f"text {k}" if k % 9 else None) for k, s in enumerate(names)]
    return spark.createDataFrame(made, "doc_id bigint, source string, text string").repartition(5)


def test_roots_and_proofs_equal_a_plain_tree(rows):
    made = manifest(rows.select("*", row_digest("doc_id", "source", "text").alias("leaf"), F.lit("mine").alias("path")).drop("text"), "source", "doc_id")
    assert made.columns[:4] == ["doc_id", "source", "leaf", "path"]
    made = made.toDF("doc_id", "source", "leaf", "mine", "subroot", "root", "path")
    found = {r.doc_id: r for r in made.select("*", proof_digest().alias("proof"), folded_root("leaf").alias("folded"),
                                              folded_root(F.lit("0" * 64)).alias("other")).collect()}
    of_source = {}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for r in sorted(rows.collect()):
        assert found[r.doc_id].leaf == digest(field(r.doc_id), field(r.source), field(r.text))
        of_source.setdefault(r.source, []).append(r.doc_id)
    order = sorted(of_source, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: tree([found[i].leaf for i in of_source[s]]) for s in order}
    root, above = tree([inner[s][0] for s in order])
    for s, top in zip(order, above):
        subroot, proofs = inner[s]
        for i, proof in zip(of_source[s], proofs):
            r = found[i]
            assert (r.subroot, r.root, r.proof, r.folded) == (subroot, root, digest(*proof, *top), root) and r.other != root


def test_one_row_repeated_rows_and_empty_tables(rows):
    leaves = rows.select("source", "doc_id", row_digest("text").alias("leaf"))
    assert manifest(leaves.where("false"), "source", "doc_id").count() == 0
    [alone] = manifest(leaves.where("source = ''"), "source", "doc_id").collect()
    assert alone.root == alone.subroot == alone.leaf and alone.path == []
    twice = manifest(leaves.where("source = ''").union(leaves.where("source = ''")), "source", "doc_id").collect()
    assert {r.root for r in twice} == {digest(alone.leaf, alone.leaf)} and len(twice) == 2
