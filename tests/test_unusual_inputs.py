"""Inputs that the sample tables do not hold; all of them are made up for the tests."""
from tessera.operators import masks
from tessera.plans import pets


def test_drift_without_unlabelled_pets_has_no_distance(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/pets.parquet").where("adoption_speed IS NOT NULL").write.parquet(f"{tmp_path}/pets.parquet")
    rows = pets.pets_split_drift(spark, str(tmp_path)).collect()
    assert rows and all(r.ks is None and r.zeros_unlabelled == 0 for r in rows)


def test_iou_cut_offs_are_exact_hundredths():
    assert masks.THRESHOLDS == [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]
