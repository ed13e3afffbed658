"""The price model: its features on listings made up for the tests, its error, and equal prices in table and stream."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import listing_models as M
from tessera.plans.listings import listings
from tessera.streaming import jobs
from tests.conftest import data_root


def test_words_count_once_and_terms_by_share():
    batch = pa.RecordBatch.from_pydict({"words": [[5, 5, 7], []], "pairs": [[7], []], "terms": [[1, 1, 2, 2, 3], [9]], "fields": [[5], [4]]},
                                       pa.schema([(c, pa.list_(pa.int32())) for c in M.SLOT_COLUMNS]))
    place, weight = M.weights_of(batch)
    assert dict(zip(place.tolist(), weight.round(9).tolist())) == {
        1: round(2 / 3, 9), 2: round(2 / 3, 9), 3: round(1 / 3, 9), 5: 2.5, 7: 2.5, M.SLOTS + 4: 1.0, M.SLOTS + 9: 1.0}


def test_features_keep_used_slots_only(spark):
    rows = spark.createDataFrame([(1, 9.0, [1], [2], [3, 4], [5]), (2, None, [], [], [], []), (3, 4.0, [9], [], [3], [3])],
                                 "train_id bigint, price double, words array<int>, pairs array<int>, terms array<int>, fields array<int>")
    used = np.zeros(M.SLOTS, bool)
    used[[2, 3, 9]] = True
    found = {r.train_id: r.features for r in M.encoded(rows.repartition(2), used).collect()}
    assert found[1].size == 3 and found[1].indices.tolist() == [0, 1] and found[1].values == pytest.approx([1, 0.5 ** 0.5])
    assert found[2].indices.tolist() == [] and found[3].indices.tolist() == [1, 2] and found[3].values == pytest.approx([2, 1.5])


def test_prices_beat_the_median(spark):
    [found] = M.listing_price_holdout(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert found.listings > 1000 and found.rmsle_model < found.rmsle_median - 0.03


def test_stream_prices_equal_table_prices_after_a_restart(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    want = {r.train_id: r.price for r in M.listing_price_model(spark, data_dir).collect()}
    assert sorted(want) == sorted(r.train_id for r in listings(spark, data_dir).where("price IS NULL").collect()) and min(want.values()) >= 0
    work, rows = tempfile.mkdtemp(prefix="stream-test-"), pq.read_table(f"{data_dir}/listings.parquet")
    os.mkdir(f"{work}/in")
    for part, (start, size) in enumerate([(0, 100), (100, 650), (750, rows.num_rows)]):
        pq.write_table(rows.slice(start, size), f"{work}/in/{part}.parquet")
        if part:  # The first run finds two files, the second only the last one.
            jobs.start_price_scoring(spark, f"{work}/in", M.saved_price_model(spark, data_dir), f"{work}/out", f"{work}/state", max_files_per_trigger=1).awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(f"{work}/out").collect()]
    assert len(found) == len(want) and dict(found) == pytest.approx(want)


def test_the_price_fit_sees_no_more_partitions_than_cores(spark, sf01, tmp_path, monkeypatch):
    from tessera.plans import listing_models
    seen = []

    class Unsaved:
        def save(self, path):
            pass

    monkeypatch.setattr(listing_models.FMRegressor, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or Unsaved())
    listing_models.fit_price_model(listing_models.listings(spark, sf01).where("price > 0"), str(tmp_path / "model"))
    assert seen and seen[0] <= spark.sparkContext.defaultParallelism
