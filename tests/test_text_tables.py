"""Text files made up for the tests: every line becomes a record or a reject."""

import gzip

import pytest
from pyspark.sql.types import StructType

from tessera.sources.text_tables import read_delimited, read_word_vectors

SCHEMA = "id bigint, name string, price double, seen timestamp_ntz, kind smallint"


def test_every_line_is_a_record_or_a_reject(spark, tmp_path):
    good = ["1,a,1.5,2025-03-04 05:06:07.000008,3", "2,,,,", '3,"x, y",2,2025-03-30 02:30:00.000000,-4', "1,a,1.5,2025-03-04 05:06:07.000008,3"]
    bad = ["1,a,1.5,2025-03-04 05:06:07.000008", "1,a,1.5,,3,9", "x,a,1.5,,3", "1,a,1.5,,99999", "1,a,1.5,yesterday,3", "", "1,a,much,,3"]
    (tmp_path / "a.csv").write_text("id,name,price,seen,kind\n" + "\n".join(good[:2] + bad[:4]) + "\n")
    with gzip.open(tmp_path / "b.csv.gz", "wt") as out:
        out.write("id,name,price,seen,kind\n" + "\n".join(bad[4:] + good[2:]) + "\n")
    schema = StructType.fromDDL(SCHEMA)
    records, rejects = read_delimited(spark, str(tmp_path), schema)
    assert sorted(r.value for r in rejects.collect()) == sorted(bad) and records.schema.simpleString() == schema.simpleString()
    found = sorted((r.id, r.name, r.price, str(r.seen), r.kind) for r in records.collect())
    assert found == [(1, "a", 1.5, "2025-03-04 05:06:07.000008", 3)] * 2 + [(2, None, None, "None", None), (3, "x, y", 2.0, "2025-03-30 02:30:00", -4)]
    assert records.select("kind").where("kind < 0").count() == 1


def test_other_separators_and_files_without_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes("1\tcafé\n2\tb\tc\n".encode("latin-1"))
    records, rejects = read_delimited(spark, str(tmp_path), StructType.fromDDL("id int, name string"), sep="\t", header=False, encoding="ISO-8859-1")
    assert [tuple(r) for r in records.collect()] == [(1, "café")] and [r.value for r in rejects.collect()] == ["2\tb\tc"]


def test_last_vector_of_a_word_wins(spark, tmp_path):
    (tmp_path / "v.txt").write_text("4 2\na 1 2\nA 3 4\né 1e-1 -5\nb 1\nb 1 x\n4 2\nb  1\na 7 8\nc 1 2 3\n")
    vectors, rejects = read_word_vectors(spark, str(tmp_path), 2)
    found = {r.word: r.vector for r in vectors.collect()}
    assert found == {"a": [7, 8], "A": [3, 4], "é": [pytest.approx(0.1), -5]}
    assert sorted(r.value for r in rejects.collect()) == ["4 2", "b  1", "b 1", "b 1 x", "c 1 2 3"]
