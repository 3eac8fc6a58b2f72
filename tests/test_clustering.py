"""Signed clustering recovers planted groups; spectra and silhouettes match
direct NumPy computations."""

import datetime
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from panelsmith.operators import blocks, kernels, window_fns


def _planted(n_groups=4, per=6, t=80, seed=5):
    """Made-up residual series: each group shares a factor, groups are anti-aligned in pairs."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(t, n_groups))
    cols, truth = [], []
    for g in range(n_groups):
        for j in range(per):
            cols.append(factors[:, g] + 0.3 * rng.normal(size=t))
            truth.append(g)
    return np.column_stack(cols), np.array(truth)


def _same_partition(a, b):
    pairs_a = {(i, j) for i in range(len(a)) for j in range(len(a)) if a[i] == a[j]}
    pairs_b = {(i, j) for i in range(len(b)) for j in range(len(b)) if b[i] == b[j]}
    return pairs_a == pairs_b


def test_sponge_kernel_recovers_groups():
    x, truth = _planted()
    c, _ = kernels.correlation(x)
    for sym in (False, True):
        labels = kernels.sponge(c, 4, symmetric=sym)
        assert _same_partition(labels, truth)
        assert labels[0] == 0


def test_silhouette_holds_few_distances_at_once():
    points = np.random.default_rng(5).normal(size=(2_000, 8))
    groups = np.arange(2_000) % 7
    want = kernels.silhouette(points, groups, kernels.pairwise_distances(points))
    tracemalloc.start()
    got = kernels.silhouette(points, groups)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert abs(got - want) < 1e-12 and peak < len(points) ** 2 * 8


def test_returns_matrix_takes_the_first_known_value():
    days = [datetime.date(2024, 1, d) for d in (3, 2, 2, 2, 3)]
    rows = pd.DataFrame({"date": days, "ticker": list("BAABA"), "y": [1.0, np.nan, 2.0, 3.0, np.nan]})
    dates, tickers, y = blocks.returns_matrix(pd.concat([rows, rows.assign(y=9.0).iloc[:1]]))
    assert list(dates) == [days[1], days[0]] and list(tickers) == ["B", "A"]
    np.testing.assert_array_equal(y, [[3.0, 2.0], [1.0, np.nan]])


def test_spectrum_counts_and_silhouette():
    x, truth = _planted()
    names = np.array([f"T{j:02d}" for j in range(x.shape[1])], dtype=object)
    s = window_fns.spectrum()[0](names, x, None, x).iloc[0]
    c = np.corrcoef(x.T)
    vals = np.sort(np.linalg.eigvalsh(c))[::-1]
    assert s.mp_k == max(1, int((vals > (1 + np.sqrt(x.shape[0] / x.shape[1])) ** 2).sum()))
    share = np.cumsum(vals) / vals.sum()
    assert s.ev_k == int(np.argmax(share >= 0.8)) + 1
    score = window_fns.silhouette()[0](names, x, pd.DataFrame({"cluster": truth}), x)["score"][0]
    d = np.sqrt(((x.T[:, None, :] - x.T[None, :, :]) ** 2).sum(-1))
    sil = []
    for i in range(len(truth)):
        same = truth == truth[i]
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, truth == g].mean() for g in set(truth) if g != truth[i])
        sil.append((b - a) / max(a, b))
    assert abs(score - np.mean(sil)) < 1e-10


def test_optics_finds_dense_groups():
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(0, 0.05, size=(10, 2)), rng.normal(3, 0.05, size=(10, 2)), [[10.0, 10.0]]])
    labels = kernels.optics_labels(pts, 3, 1.0)
    assert len(set(labels[:10])) == 1 and len(set(labels[10:20])) == 1 and labels[0] != labels[10]
    assert labels[20] == -1


def test_points_reached_from_outside_leave_a_valley():
    # Place 5 is as near as places 2 to 4 but was reached from place 0, outside the valley.
    reach = np.array([np.inf, 1.0, 1.0, 1.0, 1.0, 1.0, 8.0, 8.0])
    inside = np.array([-1, 0, 1, 2, 3, 4, 0, 0])
    outside = np.array([-1, 0, 1, 2, 3, 0, 0, 0])
    assert kernels.reached_from_within(reach, inside, 1, 5) == 5
    assert kernels.reached_from_within(reach, outside, 1, 5) == 4
    # The top of a steep fall lies higher than the valley's end: it stays whole.
    assert kernels.reached_from_within(reach, outside, 0, 5) == 5


def test_optics_keeps_where_points_were_reached_from():
    line = np.array([0.0, 1.0, 2.0, 4.0, 5.0])
    order, reach, source = kernels.optics_order(np.abs(line[:, None] - line), 2, np.inf)
    assert order.tolist() == [0, 1, 2, 3, 4] and source.tolist() == [-1, 0, 1, 2, 3]
    assert reach.tolist() == [np.inf, 1.0, 1.0, 2.0, 1.0]


def test_optics_search_finds_groups_of_different_density():
    rng = np.random.default_rng(3)
    centres, spread = [(0, 0), (4, 0), (0, 4)], [0.02, 0.08, 0.2]
    pts = np.vstack([rng.normal(c, s, size=(20, 2)) for c, s in zip(centres, spread)] + [[[9.0, 9.0]], [[-7.0, 8.0]]])
    _, _, score, labels = kernels.optics_search(pts)
    common = [np.bincount(labels[20 * g : 20 * g + 20] + 1).argmax() - 1 for g in range(3)]
    assert len(set(common)) == 3 and -1 not in common and score > 0.6
    assert all((labels[20 * g : 20 * g + 20] == common[g]).mean() >= 0.8 for g in range(3))
    assert set(labels[60:]) == {-1}


def test_optics_search_sorts_distances_once(monkeypatch):
    pts = np.random.default_rng(7).normal(size=(300, 3)).round(1)
    d, sorts, whole = kernels.all_distances(pts), [], kernels.nearest_distances
    assert np.allclose(d, np.sqrt(((pts[:, None] - pts) ** 2).sum(axis=2)))
    for least, eps in ((2, 0.3), (9, 1.0)):
        alone, shared = kernels.optics_order(d, least, eps), kernels.optics_order(d, least, eps, whole(d, 9))
        assert all((a == b).all() for a, b in zip(alone, shared))
        # Each point was reached within eps from one visited before it, at its core distance or more.
        order, reach, source = alone
        place, core = np.argsort(order), np.sort(d, axis=1)[:, least - 1]
        got = np.flatnonzero(source >= 0)
        assert (place[source[got]] < place[got]).all() and (d[source[got], got] <= eps).all() and (core[source[got]] <= eps).all()
        assert (reach[got] == np.maximum(core[source[got]], d[source[got], got])).all() and np.isinf(reach[source < 0]).all()
    monkeypatch.setattr(kernels, "nearest_distances", lambda *args: sorts.append(1) or whole(*args))
    kernels.optics_search(pts)
    assert len(sorts) == 1


def test_optics_search_tries_one_radius_beyond_all_distances(monkeypatch):
    pts, tried, labels = np.random.default_rng(8).normal(size=(40, 2)), [], kernels.optics_labels
    monkeypatch.setattr(kernels, "optics_labels", lambda p, ms, eps, *rest: tried.append((ms, eps)) or labels(p, ms, eps, *rest))
    widest = kernels.all_distances(pts).max()
    found = kernels.optics_search(pts, (3, 4), (widest / 4, widest, 2 * widest, 3 * widest))
    assert tried[:4] == [(ms, eps) for ms in (3, 4) for eps in (widest / 4, widest)] and 2 * widest not in {eps for _, eps in tried}
    every = [kernels.silhouette(pts, labels(pts, ms, eps)) for ms in (3, 4) for eps in (widest / 4, widest, 2 * widest)]
    assert found[2] == pytest.approx(max(s for s in every if s is not None))


def _made_up_series(n: int) -> np.ndarray:
    """Invented returns of ``n`` tickers in 11 sectors over 58 days, one of them constant."""
    rng = np.random.default_rng(1)
    x = 0.5 * rng.normal(size=(58, 11))[:, rng.integers(0, 11, n)] + rng.normal(size=(58, n))
    x[:, 5] = 1.0
    return x


@pytest.mark.parametrize("symmetric", [False, True])
def test_many_series_are_clustered_as_by_their_matrix(monkeypatch, symmetric):
    x = _made_up_series(400)
    want = kernels.sponge(kernels.correlation(x)[0], 12, symmetric=symmetric)
    monkeypatch.setattr(kernels, "DENSE", 10)
    monkeypatch.setattr(kernels, "TILE", 150)
    got = kernels.sponge_of_series(x, 12, symmetric=symmetric)
    assert ((got[:, None] == got) == (want[:, None] == want)).mean() > 0.98


def test_clusters_of_many_series_need_no_square_memory():
    x = _made_up_series(3_000)
    tracemalloc.start()
    kernels.sponge_of_series(x, 12)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * 3_000**2  # less than one matrix of all pairs


def test_eigenvalues_and_vectors_come_from_the_shorter_side():
    x = np.delete(_made_up_series(200), 5, axis=1)
    want, vectors = kernels.sorted_eigen(kernels.correlation(x)[0])
    got, found = kernels.correlation_eigen(x)
    assert len(got) < 58 and np.allclose(got, want[: len(got)]) and np.allclose(found[:, :20], vectors[:, :20])


def test_pair_sums_by_tiles(monkeypatch):
    monkeypatch.setattr(kernels, "TILE", 7)
    x, y = _made_up_series(40), _made_up_series(40)[::-1] ** 3
    at = np.triu_indices(40, 1)
    a, b = (kernels.correlation(m)[0][at] for m in (x, y))
    known = ~np.isnan(a)
    a, b = a[known], b[known]
    assert np.allclose(kernels.pair_sums(x, y), [len(a), a.sum(), b.sum(), (a < 0).sum(), (b < 0).sum()])
