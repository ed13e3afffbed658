"""The growth model of county densities: what it may see, and which counties keep their last value."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import panel_models as M
from tessera.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def test_forecast_of_an_origin_ignores_later_months(spark, data_dir):
    grid, counties = M.clean_grid(spark, data_dir), read_table(spark, data_dir, "counties")
    later = F.col("step") > 33
    altered = grid.withColumns({c: F.when(later, F.col(c) * 3 + 1).otherwise(F.col(c)) for c in ("microbusiness_density", "active")})
    seen, again = (sorted(map(tuple, M.next_densities(g, counties, 33, M.BACKTEST_GROWTH).collect())) for g in (grid, altered))
    assert seen == again and any(last != ahead for _, last, ahead in seen)
