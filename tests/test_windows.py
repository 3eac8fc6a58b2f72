"""The sliding-frame market model equals the per-window fan-out on tables
with gaps, repeated rows and missing index days."""

import os

import pytest
from pyspark.sql import functions as F

from panelsmith.operators import sliding, windows
from panelsmith.plans import inputs, residuals


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sliding_equals_fan_out(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    panel, market = inputs.usable(spark, d), inputs.market(spark, d)
    a = windows.market_model_from_rows(windows.window_rows(panel, market, 60)).alias("a")
    b = sliding.sliding_market_model(panel, market, 60).alias("b")
    assert a.count() == b.count()
    j = a.join(b, ["as_of", "ticker"], "full")
    assert j.filter(F.col("a.n_obs").isNull() | F.col("b.n_obs").isNull()).count() == 0
    for c in ["alpha", "beta", "y_t", "x_t", "raw_t"]:
        bad = j.filter(~(F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
                         | (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= 1e-9 * (1 + F.abs(F.col(f"a.{c}"))))))
        assert bad.count() == 0, c
    assert j.filter(F.col("a.n_obs") != F.col("b.n_obs")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_in_sample_residuals_shuffle_no_window_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    panel, market = inputs.usable(spark, d), inputs.market(spark, d)
    want = windows.in_sample_residuals_from_rows(windows.window_rows(panel, market, 60))
    want = {(r.as_of, r.date, r.ticker): r.residual for r in want.collect()}
    found = residuals.in_sample_residuals(spark, d)
    rows = found.collect()
    got = {(r.as_of, r.date, r.ticker): r.residual for r in rows}
    assert len(got) == len(rows) and set(got) == set(want)
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(v - got[k]) < 1e-9
    # Once the windows are unfolded, nothing is shuffled any more.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Generate explode(slice(_days" in plan.split("Window")[0]
