"""Jobs over trailing windows against NumPy on the in-sample residuals of the same tables."""

import numpy as np
import pandas as pd
import pytest

from panelsmith.operators import kernels
from panelsmith.plans import clusters, residuals


@pytest.fixture(scope="module")
def windows(spark, sf0001):
    """{as_of: (tickers, correlations of their residuals, number of returns)} without constant series."""
    rows = residuals.in_sample_residuals(spark, sf0001).toPandas()
    out = {}
    for as_of, window in rows.groupby("as_of"):
        wide = window.pivot(index="date", columns="ticker", values="residual").dropna(how="all")
        wide = wide.loc[:, wide.nunique() > 1]
        out[as_of] = list(wide.columns), wide.corr().to_numpy(), len(wide)
    assert len(out) > 20
    return out


def _edge_count(corr, n_returns):
    vals = np.linalg.eigvalsh(corr)
    return max(1, int((vals > (1 + np.sqrt(n_returns / len(corr))) ** 2).sum()))


def test_cluster_counts(spark, sf0001, windows):
    edges = {r.as_of: (r.n_tickers, r.n_returns, r.k) for r in clusters.marchenko_pastur_k(spark, sf0001).collect()}
    assert edges == {t: (len(names), n, _edge_count(corr, n)) for t, (names, corr, n) in windows.items()}
    shares = {r.as_of: (r.k, r.share) for r in clusters.explained_variance_k(spark, sf0001).collect()}
    for as_of, (_, corr, _) in windows.items():
        vals = np.linalg.eigvalsh(corr)[::-1]
        total = np.cumsum(vals) / vals.sum()
        k = int(np.argmax(total >= 0.8)) + 1
        assert shares[as_of] == (k, pytest.approx(total[k - 1]))


def test_loadings_are_eigenvectors(spark, sf0001, windows):
    got = clusters.pca_loadings(spark, sf0001).toPandas()
    for as_of, rows in got.groupby("as_of"):
        names, corr, _ = windows[as_of]
        vectors = np.stack(rows.sort_values("ticker")["loadings"].to_numpy())
        values = np.diag(vectors.T @ corr @ vectors)
        assert sorted(rows["ticker"]) == names and np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-8)
        assert np.allclose(corr @ vectors, vectors * values, atol=1e-7)
        assert values.sum() > 0.8 * len(names) >= values[:-1].sum()


def test_clusters_of_an_automatic_number(spark, sf0001, windows):
    got = clusters.auto_k_clusters(spark, sf0001).toPandas()
    assert not got.duplicated(["as_of", "ticker"]).any() and set(got["as_of"]) == set(windows)
    for as_of, rows in got.groupby("as_of"):
        rows = rows.sort_values("ticker")
        names, corr, n = windows[as_of]
        assert set(names) <= set(rows["ticker"]) and set(rows["k"]) == {_edge_count(corr, n)}
        firsts = rows.drop_duplicates("cluster")["cluster"].tolist()
        assert firsts == list(range(len(firsts))) and len(firsts) <= max(rows["k"].iloc[0], 1)
        if len(names) == len(rows) and rows["k"].iloc[0] > 1:
            assert rows["cluster"].tolist() == kernels.sponge(corr, rows["k"].iloc[0]).tolist()


def test_sampled_windows(spark, sf001):
    pairs = clusters.sampled_correlations(spark, sf001).toPandas()
    assert set(pairs["draw"]) == set(range(5)) and (pairs.groupby("draw")["as_of"].nunique() == 1).all()
    assert (pairs["source"] < pairs["target"]).all() and pairs["corr"].dropna().between(-1, 1).all()
    full = clusters.sponge_sym_clusters(spark, sf001).toPandas()
    for _, window in full.groupby("draw"):
        n = window["source"].nunique()
        assert len(window) == n * n
        assert sorted(zip(window["row_pos"], window["col_pos"])) == [(i, j) for i in range(n) for j in range(n)]
        turned = window.merge(window, left_on=["source", "target"], right_on=["target", "source"])
        assert np.allclose(turned["corr_x"], turned["corr_y"], equal_nan=True)
    both = full.merge(pairs, on=["draw", "source", "target"])
    assert len(both) == len(pairs) and np.allclose(both["corr_x"], both["corr_y"], equal_nan=True)


def test_density_clusters(spark, sf0001, windows):
    labels = clusters.optics_clusters(spark, sf0001).toPandas()
    best = {r.as_of: r for r in clusters.optics_search(spark, sf0001).collect()}
    assert set(best) == set(labels["as_of"]) <= set(windows)
    for as_of, rows in labels.groupby("as_of"):
        assert sorted(rows["ticker"]) == windows[as_of][0]
        assert best[as_of].n_labels == rows["cluster"].nunique() and rows["cluster"].min() >= -1
        assert pd.isna(best[as_of].score) or -1 <= best[as_of].score <= 1
