"""The adoption model on the medium tables: folds, classes and reports that fit together."""

import os

import pytest

from tessera.operators.vectors import dense_vectors
from tessera.plans.pets import pets
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.1")


def test_values_take_their_names_place(spark):
    rows = spark.createDataFrame([("a", "y", 2.0), ("b", "x", 1.0), ("a", "z", 3.0), ("b", "z", float("nan")), ("a", "other", 9.0)], "pet_id string, feature string, value double")
    found = dense_vectors(rows, "pet_id", ["x", "y", "z"], -1.0)
    assert {r.pet_id: str(r.features.toArray().tolist()) for r in found.collect()} == {"a": "[-1.0, 2.0, 3.0]", "b": "[1.0, -1.0, nan]"}
