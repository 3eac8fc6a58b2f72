"""NumPy kernels for one window at a time.

Spark builds the windows, shuffles them by their key and calls these inside
``applyInPandas``; only one window's matrix is ever in memory, on one task.
They cover what Spark's built-ins cannot express: eigenproblems, k-means,
density ordering and spanning trees.  Everything here is plain NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


# ---------------------------------------------------------------- matrices

def wide(pdf: pd.DataFrame, value: str, row: str = "date", col: str = "ticker"):
    """(row labels, column labels sorted in binary order, dense matrix).

    Rows where every value is missing (a day whose market factor is unknown,
    so no residual exists) are dropped: correlations use the days all series
    share."""
    w = pdf.pivot_table(index=row, columns=col, values=value, aggfunc="first", dropna=False)
    w = w.sort_index(axis=0)
    w = w.loc[~w.isna().all(axis=1)]
    cols = sorted(w.columns.tolist())
    w = w[cols]
    return w.index.to_numpy(), np.asarray(cols, dtype=object), w.to_numpy(dtype=float)


def constant_columns(x: np.ndarray) -> np.ndarray:
    """True for columns that are constant or hold a missing value."""
    bad = np.isnan(x).any(axis=0)
    filled = np.where(np.isnan(x), 0.0, x)
    const = np.all(filled == filled[:1, :], axis=0)
    return bad | const


def correlation(x: np.ndarray):
    """Pearson correlation of the columns of ``x``; rows and columns of
    constant series are NaN.  Returns (matrix, constant mask)."""
    const = constant_columns(x)
    n = x.shape[1]
    c = np.full((n, n), np.nan)
    keep = np.flatnonzero(~const)
    if keep.size:
        z = x[:, keep] - x[:, keep].mean(axis=0)
        z = z / np.sqrt((z * z).sum(axis=0))
        ck = np.clip(z.T @ z, -1.0, 1.0)
        np.fill_diagonal(ck, 1.0)
        c[np.ix_(keep, keep)] = ck
    return c, const


def standardised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(z, constant mask): the columns of ``x`` centred and of length 1, so that ``z.T @ z`` is
    their correlation matrix; constant series are zero."""
    const = constant_columns(x)
    z = np.where(const, 0.0, x)
    z = z - np.where(const, 0.0, z.mean(axis=0)) if len(z) else z
    return z / np.where(const, 1.0, np.sqrt((z * z).sum(axis=0))), const


def pair_frame(labels: np.ndarray, c: np.ndarray, lower: bool = False, diagonal: bool = False) -> pd.DataFrame:
    """Long (source, target, corr) over pairs i < j (or i <= j with ``diagonal``)."""
    k = 0 if diagonal else 1
    i, j = np.triu_indices(len(labels), k=k)
    vals = c[i, j]
    return pd.DataFrame({"source": labels[i], "target": labels[j],
                         "corr": np.where(np.isnan(vals), None, vals)})


# ---------------------------------------------------------------- k-means

def _kmeanspp(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = x.shape[0]
    centers = [x[rng.integers(n)]]
    d2 = ((x - centers[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = d2.sum()
        if total <= 0:
            idx = rng.integers(n)
        else:
            idx = rng.choice(n, p=d2 / total)
        centers.append(x[idx])
        d2 = np.minimum(d2, ((x - x[idx]) ** 2).sum(axis=1))
    return np.array(centers)


def kmeans(x: np.ndarray, k: int, seed: int = 49, n_init: int = 10, max_iter: int = 300) -> np.ndarray:
    """Lloyd's k-means with k-means++ starts; the lowest inertia of ``n_init``
    seeded restarts wins.  Returns labels."""
    n = x.shape[0]
    if k <= 1 or n <= 1:
        return np.zeros(n, dtype=int)
    k = min(k, n)
    rng = np.random.default_rng(seed)
    lengths = (x * x).sum(axis=1)
    best, best_inertia = None, np.inf
    for _ in range(n_init):
        centers = _kmeanspp(x, k, rng)
        labels = None
        for _ in range(max_iter):
            # Squared distances but for each point's own length, by center and point.
            d = (centers * centers).sum(axis=1)[:, None] - 2.0 * (centers @ x.T)
            new_labels = d.argmin(axis=0)
            if labels is not None and np.array_equal(new_labels, labels):
                break
            labels = new_labels
            size = np.bincount(labels, minlength=k)
            centers = ((labels == np.arange(k)[:, None]).astype(float) @ x) / np.maximum(size, 1)[:, None]
            if not size.all():
                centers[size == 0] = x[(d[labels, np.arange(n)] + lengths).argmax()]
        inertia = ((x - centers[labels]) ** 2).sum()
        if inertia < best_inertia:
            best, best_inertia = labels.copy(), inertia
    return best


def number_by_first(labels: np.ndarray) -> np.ndarray:
    """Renumber labels 0, 1, ... in order of first appearance; with labels
    listed by sorted ticker this numbers clusters by their smallest ticker."""
    mapping: dict[int, int] = {}
    out = np.empty(len(labels), dtype=int)
    for i, lab in enumerate(labels):
        if lab not in mapping:
            mapping[lab] = len(mapping)
        out[i] = mapping[lab]
    return out


# ---------------------------------------------------------------- signed spectral clustering

def _inv_lower(lower: np.ndarray) -> np.ndarray:
    return np.linalg.solve(lower, np.eye(lower.shape[0]))


def sponge(c: np.ndarray, k: int, tau_pos: float = 1.0, tau_neg: float = 1.0,
           symmetric: bool = False, n_vectors: int | None = None, seed: int = 49) -> np.ndarray:
    """SPONGE signed-graph clustering (Cucuringu et al., AISTATS 2019).

    ``c`` is a correlation matrix (NaN rows are isolated nodes).  Positive and
    negative parts form two graphs; the smallest generalised eigenvectors of
    (L+ + tau- D-, L- + tau+ D+) -- or, with ``symmetric``, of the
    symmetric-normalised pair (L+sym + tau- I, L-sym + tau+ I) -- embed the
    nodes, and seeded k-means groups the embedding.  Labels are numbered by
    each cluster's first node.
    """
    n = c.shape[0]
    k = max(1, min(k, n))
    if k == 1:
        return np.zeros(n, dtype=int)
    c = np.where(np.isnan(c), 0.0, c)
    np.fill_diagonal(c, 1.0)
    pos = np.where(c > 0, c, 0.0)
    neg = np.where(c < 0, -c, 0.0)
    dp, dn = pos.sum(axis=1), neg.sum(axis=1)
    if symmetric:
        ip = np.where(dp > 0, 1.0 / np.sqrt(np.where(dp > 0, dp, 1.0)), 0.0)
        ineg = np.where(dn > 0, 1.0 / np.sqrt(np.where(dn > 0, dn, 1.0)), 0.0)
        lp = np.eye(n) - ip[:, None] * pos * ip[None, :]
        ln = np.eye(n) - ineg[:, None] * neg * ineg[None, :]
        a = lp + tau_neg * np.eye(n)
        b = ln + tau_pos * np.eye(n)
    else:
        a = np.diag(dp) - pos + tau_neg * np.diag(dn)
        b = np.diag(dn) - neg + tau_pos * np.diag(dp)
    b = b + 1e-10 * np.eye(n)
    linv = _inv_lower(np.linalg.cholesky(b))
    m = linv @ a @ linv.T
    m = (m + m.T) / 2.0
    _, vecs = np.linalg.eigh(m)
    dim = n_vectors if n_vectors is not None else k - 1
    emb = linv.T @ vecs[:, :max(1, dim)]
    return number_by_first(kmeans(emb, k, seed=seed))


#: More series than this are clustered without forming their correlation matrix.
DENSE = 1_000
TILE = 1_024


def positive_product(z: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``max(z.T @ z, 0) @ x``, tile by tile."""
    n = z.shape[1]
    z, x, out = z.astype(np.float32), x.astype(np.float32), np.zeros(x.shape)
    for a in range(0, n, TILE):
        for b in range(a, n, TILE):
            i, j = slice(a, a + TILE), slice(b, b + TILE)
            tile = z[:, i].T @ z[:, j]
            np.maximum(tile, 0, out=tile)
            out[i] += tile @ x[j]
            if a != b:
                out[j] += tile.T @ x[i]
    return out


def sponge_of_series(x: np.ndarray, k: int, tau_pos: float = 1.0, tau_neg: float = 1.0, symmetric: bool = False,
                     seed: int = 49, tolerance: float = 1e-5, rounds: int = 30) -> np.ndarray:
    """:func:`sponge` of the correlations of ``x``'s columns.

    Above ``DENSE`` columns the eigenvectors are found by block iteration, which only needs
    products with the positive and negative part; memory grows with the columns, not their square.
    It begins with the series themselves: they span the correlations' own eigenvectors.
    """
    n = x.shape[1]
    if n <= DENSE or k == 1:
        return sponge(correlation(x)[0], k, tau_pos, tau_neg, symmetric, seed=seed)
    z, const = standardised(x)
    alone = const[:, None].astype(float)

    def parts(v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positive part times ``v`` and the negative part times ``w``."""
        if v is w:
            both = positive_product(z, v)
            return both + alone * v, both - z.T @ (z @ v)
        both = positive_product(z, np.hstack([v, w]))
        return both[:, : v.shape[1]] + alone * v, both[:, v.shape[1] :] - z.T @ (z @ w)

    ones = np.ones((n, 1))
    dp, dn = parts(ones, ones)
    dn = np.maximum(dn, 0.0)
    if symmetric:
        ip, ineg = (np.where(d > 1e-6, 1.0 / np.sqrt(np.maximum(d, 1e-6)), 0.0) for d in (dp, dn))
        left, right = np.full((n, 1), 1.0 + tau_neg), np.full((n, 1), 1.0 + tau_pos)
    else:
        left, right = dp + tau_neg * dn, dn + tau_pos * dp

    def pair(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both sides of the eigenproblem applied to ``v``."""
        if symmetric:
            pos, neg = parts(ip * v, ineg * v)
            return left * v - ip * pos, right * v - ineg * neg
        pos, neg = parts(v, v)
        return left * v - pos, right * v - neg

    basis = np.linalg.qr(np.hstack([ones, z.T]) / right)[0]
    width = max(k - 1, min(basis.shape[1], 2 * k))
    a, b = pair(basis)
    for _ in range(rounds):
        low = np.linalg.inv(np.linalg.cholesky((basis.T @ b + b.T @ basis) / 2))
        small = low @ (basis.T @ a + a.T @ basis) @ low.T / 2
        values, turn = np.linalg.eigh((small + small.T) / 2)
        turn = low.T @ turn[:, :width]
        found, a, b, values = basis @ turn, a @ turn, b @ turn, values[:width]
        rest = (a - b * values) / right
        size = np.linalg.norm(rest, axis=0) / np.linalg.norm(found, axis=0)
        if size[: k - 1].max() < tolerance:
            break
        more = rest / np.maximum(np.linalg.norm(rest, axis=0), 1e-300)
        inside = np.linalg.qr(found)[0]
        for _ in range(2):
            more = np.linalg.qr(more - inside @ (inside.T @ more))[0]
        more_a, more_b = pair(more)
        basis, a, b = np.hstack([found, more]), np.hstack([a, more_a]), np.hstack([b, more_b])
    return number_by_first(kmeans(found[:, : k - 1], k, seed=seed))


# ---------------------------------------------------------------- spectra

def correlation_eigen(x: np.ndarray):
    """Eigenvalues (descending) and unit eigenvectors of the correlations of ``x``'s columns, none
    constant; each vector's sign is chosen so that its largest-magnitude entry is positive.

    With more columns than rows the products of the rows give all eigenvalues but zeros."""
    z, _ = standardised(x)
    if z.shape[1] <= z.shape[0]:
        return sorted_eigen(correlation(x)[0])
    vals, rows = np.linalg.eigh(z @ z.T)
    some = np.flatnonzero(vals > 1e-10 * max(vals[-1], 1e-300))[::-1]
    return vals[some], _signed(z.T @ rows[:, some] / np.sqrt(vals[some]))


def sorted_eigen(c: np.ndarray):
    """Eigenvalues (descending) and unit eigenvectors, each vector's sign
    chosen so that its largest-magnitude entry is positive."""
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    return vals[order], _signed(vecs[:, order])


def _signed(vecs: np.ndarray) -> np.ndarray:
    big = np.abs(vecs).argmax(axis=0)
    signs = np.sign(vecs[big, np.arange(vecs.shape[1])])
    signs[signs == 0] = 1.0
    return vecs * signs


def marchenko_pastur_count(vals: np.ndarray, n: int, n_returns: int, textbook: bool = False) -> int:
    """Eigenvalues of the correlations of ``n`` series above the random-matrix edge, at least one.  By default the
    edge is (1 + sqrt(T/N))^2, with q = N/T inverted inside the bound; with
    ``textbook`` it is (1 + sqrt(N/T))^2."""
    if n == 0:
        return 1
    q = n / n_returns if textbook else n_returns / n
    edge = (1.0 + np.sqrt(q)) ** 2
    return int(max(1, (vals > edge).sum()))


def explained_count(vals_desc: np.ndarray, share: float, strict: bool = False):
    """Fewest leading eigenvalues reaching ``share`` of the total (``strict``:
    exceeding it).  Returns (count, achieved share)."""
    total = vals_desc.sum()
    cum = np.cumsum(vals_desc) / total
    hit = cum > share if strict else cum >= share - 1e-15
    k = int(np.argmax(hit)) + 1 if hit.any() else len(vals_desc)
    return k, float(cum[k - 1])


def pair_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Over the pairs of columns that are constant in neither ``x`` nor ``y``: their number, the sum
    of their correlations in each, and how many of these are negative; tile by tile."""
    (zx, cx), (zy, cy) = standardised(x), standardised(y)
    both = [z[:, ~(cx | cy)] for z in (zx, zy)]
    n = both[0].shape[1]
    sums = np.array([n * (n - 1) / 2, 0, 0, 0, 0])
    for a in range(0, n, TILE):
        for b in range(a, n, TILE):
            for place, z in enumerate(both, 1):
                tile = z[:, a : a + TILE].T @ z[:, b : b + TILE]
                tile = tile[np.triu_indices(len(tile), 1)] if a == b else tile
                sums[place] += tile.sum()
                sums[place + 2] += np.count_nonzero(tile < 0)
    return sums


# ---------------------------------------------------------------- silhouette

#: Points whose distances to all others are held at once when only their sums are wanted.
AT_ONCE = 256


def pairwise_distances(points: np.ndarray, first: int = 0, n: int | None = None) -> np.ndarray:
    """Euclidean distances from ``n`` rows of ``points``, by default all, to every row."""
    sq = (points * points).sum(axis=1)
    some = slice(first, None if n is None else first + n)
    d2 = sq[some, None] + sq[None, :] - 2.0 * points[some] @ points.T
    own = np.arange(len(d2))
    d2[own, first + own] = 0.0
    return np.sqrt(np.clip(d2, 0.0, None))


def all_distances(points: np.ndarray) -> np.ndarray:
    """:func:`pairwise_distances` of all rows; besides the result only those of ``AT_ONCE`` rows are held."""
    d = np.empty((len(points), len(points)))
    for i in range(0, len(points), AT_ONCE):
        d[i : i + AT_ONCE] = pairwise_distances(points, i, AT_ONCE)
    return d


def silhouette(points: np.ndarray, groups: np.ndarray, distances: np.ndarray | None = None) -> float | None:
    """Mean silhouette; a singleton group scores 0, and so does a = b = 0.
    None when fewer than two groups are present."""
    uniq, place = np.unique(groups, return_inverse=True)
    if len(uniq) < 2:
        return None
    member = np.eye(len(uniq))[place]
    if distances is None:
        total = np.concatenate([pairwise_distances(points, i, AT_ONCE) @ member for i in range(0, len(points), AT_ONCE)])
    else:
        total = distances @ member
    size, each = member.sum(axis=0), np.arange(len(groups))
    a = total[each, place] / np.maximum(size[place] - 1, 1)
    others = total / size
    others[each, place] = np.inf
    b = others.min(axis=1)
    most = np.maximum(a, b)
    scores = np.where((size[place] > 1) & (most > 0), (b - a) / np.where(most > 0, most, 1.0), 0.0)
    return float(scores.mean())


# ---------------------------------------------------------------- density clustering

def nearest_distances(d: np.ndarray, n: int) -> np.ndarray:
    """Per row of a distance matrix its ``n`` smallest entries, rising."""
    n = min(n, len(d))
    return np.concatenate([np.sort(np.partition(d[i : i + AT_ONCE], n - 1, axis=1)[:, :n], axis=1) for i in range(0, len(d), AT_ONCE)])


def optics_order(d: np.ndarray, min_samples: int, max_eps: float,
                 nearest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """OPTICS (Ankerst et al., SIGMOD 1999) over a distance matrix: the visiting
    order, each point's reachability distance (inf when unreachable within
    ``max_eps``) and the point it was reached from (-1 if none).  Of equally near points
    the first comes first.  ``nearest`` may hold the :func:`nearest_distances` of ``d``."""
    n = len(d)
    core = (nearest_distances(d, min_samples) if nearest is None else nearest)[:, min(min_samples, n) - 1]
    reach, source, order = np.full(n, np.inf), np.full(n, -1), np.empty(n, dtype=int)
    # What a waiting point is reached at: visited points come last, those not reached yet before them.
    waiting, ahead = np.ones(n, dtype=bool), np.full(n, np.finfo(float).max)
    for i in range(n):
        p = ahead.argmin()
        order[i], waiting[p], ahead[p] = p, False, np.inf
        if core[p] <= max_eps:
            through = np.maximum(core[p], d[p])
            nearer = np.flatnonzero((through < ahead) & waiting)
            nearer = nearer[d[p, nearer] <= max_eps]
            reach[nearer] = ahead[nearer] = through[nearer]
            source[nearer] = p
    return order, reach, source


def reached_from_within(reach: np.ndarray, source: np.ndarray, first: int, last: int) -> int:
    """The last place of a valley without the points at its end that were reached from
    outside it (Schubert and Gertz, LWDA 2018); ``source`` holds places in the visiting order.
    A valley whose first point lies higher than its last has no such points."""
    while last > first and reach[first] <= reach[last] and not first <= source[last] < last:
        last -= 1
    return last


def xi_clusters(reach: np.ndarray, source: np.ndarray, min_samples: int, xi: float = 0.05) -> list[tuple[int, int]]:
    """(first, last) places in the visiting order of the valleys between a steep
    fall and a steep rise of ``reach``; a step is steep when it changes the
    distance by the share ``xi``.  Valleys may lie in one another.  ``source`` is the
    place of the point that each was reached from."""
    r, n = np.append(reach, np.inf), len(reach)
    here, following = r[:-1], r[1:]
    falls = (here > following) & (here * (1 - xi) >= following)
    rises = (here < following) & (here <= following * (1 - xi))

    def slope_end(i: int, steep: np.ndarray, onward: np.ndarray) -> int:
        last = i
        for j in range(i + 1, n):
            if steep[j]:
                last = j
            elif not onward[j] or j - last > min_samples:
                break
        return last

    found, slopes, i, peak = [], [], 0, 0.0
    while i < n:
        peak = max(peak, r[i])
        if not (falls[i] or rises[i]):
            i += 1
            continue
        # A fall stays open while nothing after it is as high as its top.
        slopes = [(top, foot, max(high, peak)) for top, foot, high in slopes if peak <= r[top] * (1 - xi)]
        if falls[i]:
            last = slope_end(i, falls, here >= following)
            slopes.append((i, last, 0.0))
        else:
            last = slope_end(i, rises, here <= following)
            rim = r[last + 1]
            for top, foot, high in slopes:
                if high > rim * (1 - xi):
                    continue
                a, b = top, last
                if r[top] * (1 - xi) >= rim:
                    while a < foot and r[a + 1] > rim:
                        a += 1
                elif rim * (1 - xi) >= r[top]:
                    while b > i and r[b] >= r[top]:
                        b -= 1
                b = reached_from_within(r, source, a, b)
                if b > a and b - a + 1 >= min_samples:
                    found.append((a, b))
        i = last + 1
        peak = r[i]
    return found


def optics_labels(points: np.ndarray, min_samples: int, max_eps: float, distances: np.ndarray | None = None,
                  nearest: np.ndarray | None = None) -> np.ndarray:
    """Density clusters, noise -1: the innermost valleys of the reachability
    distances, numbered in visiting order."""
    order, reach, source = optics_order(all_distances(points) if distances is None else distances, min_samples, max_eps, nearest)
    place = np.empty(len(order) + 1, dtype=int)
    place[order], place[-1] = np.arange(len(order)), -1
    taken = np.full(len(order), -1, dtype=int)
    inner = []
    for a, b in sorted(xi_clusters(reach[order], place[source[order]], min_samples), key=lambda c: (c[1] - c[0], c)):
        if (taken[a : b + 1] < 0).all():
            taken[a : b + 1] = 0
            inner.append((a, b))
    for label, (a, b) in enumerate(sorted(inner)):
        taken[a : b + 1] = label
    labels = np.empty(len(order), dtype=int)
    labels[order] = taken
    return labels


def optics_search(points: np.ndarray, min_samples_grid=range(2, 10), eps_grid=(0.5, 1.0, 1.5)):
    """Best (min_samples, max_eps, score, labels) by silhouette over the grid,
    noise counted as one more cluster; the first best with two or more labels
    wins, else the defaults min_samples=5, max_eps=inf."""
    d = all_distances(points)
    nearest = nearest_distances(d, max(min_samples_grid))
    # Radii that reach every point from anywhere give the same labels: the first stands for all.
    widest = d.max()
    radii = [eps for i, eps in enumerate(eps_grid) if not any(wider >= widest for wider in eps_grid[:i])]
    best = None
    for ms in min_samples_grid:
        for eps in radii:
            lab = optics_labels(points, ms, eps, d, nearest)
            s = silhouette(points, lab, d)
            if s is not None and (best is None or s > best[2]):
                best = (ms, eps, s, lab)
    if best is None:
        lab = optics_labels(points, 5, np.inf, d)
        best = (5, float("inf"), silhouette(points, lab, d), lab)
    return best
