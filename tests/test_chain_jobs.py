"""Jobs along the chain from features to graphs, each through its own function."""

import json

import numpy as np
import pandas as pd
import pytest
from panelsmith.operators.features import FEATURES, HORIZONS, LAGS
from panelsmith.operators.folds import fold_assignment
from panelsmith.plans import clusters, features, forecast

KEY = ["date", "cluster"]


def _same(got, want):
    assert np.allclose(got.astype(float), want.astype(float), rtol=1e-9, atol=1e-12, equal_nan=True)


@pytest.fixture(scope="module")
def panel(spark, sf001):
    return features.feature_panel_build(spark, sf001).toPandas().sort_values(["cluster", "date"]).reset_index(drop=True)


def test_feature_panel_agrees_with_its_parts(spark, sf001, panel):
    parts = [features.risk_adjusted_momentum, features.macd, features.rolling_skew, features.rolling_kurtosis, features.forward_target]
    for job in parts:
        part = job(spark, sf001).toPandas()
        both = panel.merge(part, on=KEY, suffixes=("", "_part"))
        assert len(both) == len(panel) == len(part)
        for c in part.columns.drop(KEY):
            _same(both[c], both[f"{c}_part"])
    assert len(panel.columns.drop(KEY)) == 89


def test_momentum_target_and_lags(panel):
    by = panel.groupby("cluster")
    for horizon, n in HORIZONS[1:]:
        _same(panel[f"feature_{horizon}_ra"], panel[f"{horizon}_ret"] / (panel["rVol"] * np.sqrt(n)))
    _same(panel["fwd_ret1d"], by["1d_ret"].shift(-1))
    _same(panel["target"], panel["fwd_ret1d"] / panel["rVol"])
    _same(panel["targetBin"], np.sign(panel["fwd_ret1d"]))
    for name in FEATURES:
        for n in range(1, 6):
            _same(panel[f"lag{n}_{name}"], by[name].shift(n))


def test_model_matrix_and_target_description(spark, sf001, panel):
    matrix = forecast.model_matrix(spark, sf001).toPandas()
    want = panel.dropna(subset=[*FEATURES, *LAGS, "target"])
    assert set(map(tuple, matrix[KEY].to_numpy())) == set(map(tuple, want[KEY].to_numpy())) and len(matrix) == len(want) > 0
    assert matrix["target"].abs().max() <= 10
    stages = features.describe_target(spark, sf001).toPandas().set_index("stage")
    for stage, values in (("raw", panel["target"].dropna()), ("clipped", panel["target"].dropna().clip(-10, 10))):
        _same(stages.loc[stage, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]], values.describe())


def test_labelled_distances(spark, sf0001):
    edges = clusters.ticker_distance_export(spark, sf0001).toPandas()
    labelled = clusters.labelled_distances(spark, sf0001).toPandas()
    turned = edges.merge(edges, left_on=["source", "target"], right_on=["target", "source"])
    assert len(turned) == len(edges) and np.allclose(turned["distance_x"], turned["distance_y"])
    assert labelled.merge(edges, on=["source", "target", "distance"]).shape[0] == len(labelled) > 0
    assert (labelled.groupby("source")["source_cluster"].nunique() == 1).all()
