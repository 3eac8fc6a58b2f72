"""Per-window functions for :func:`panelsmith.operators.blocks.run_windows`.

Each takes the tickers sorted in binary order, their residuals (dates x tickers), the window's
model rows and the tickers' returns, and returns that window's output rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from panelsmith.operators import kernels

AS_OF = T.StructField("as_of", T.DateType())


def _pairs_here(g: pd.DataFrame, diagonal: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i before j, of the ticker pairs that belong to this pair of blocks."""
    i, j = np.triu_indices(len(g), k=0 if diagonal else 1)
    part = g["part"].to_numpy()
    here = (part[i] != part[j]) | (g["one"].iloc[0] == g["two"].iloc[0])
    return i[here], j[here]


def pairs(diagonal: bool = False):
    """Correlations of the ticker pairs of two blocks."""
    schema = T.StructType([AS_OF, T.StructField("source", T.StringType()), T.StructField("target", T.StringType()),
                           T.StructField("corr", T.DoubleType())])

    def fn(tickers, e, g, _y):
        i, j = _pairs_here(g, diagonal)
        corr = kernels.correlation(e)[0][i, j]
        return pd.DataFrame({"source": tickers[i], "target": tickers[j], "corr": np.where(np.isnan(corr), None, corr)})

    return fn, schema


def pair_sums():
    """Sums over all pairs of tickers: their number, their correlations before and after the
    market is removed, and how many are negative."""
    sums = ("mean_raw", "mean_resid", "negative_raw", "negative_resid")
    schema = T.StructType([AS_OF, T.StructField("n_pairs", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in sums]])

    def fn(_tickers, e, _g, y):
        return pd.DataFrame([kernels.pair_sums(y, e)], columns=["n_pairs", *sums]).astype({"n_pairs": "int64"})

    return fn, schema


def sponge(k: int = 20, symmetric: bool = False, seed: int = 49):
    schema = T.StructType([AS_OF, T.StructField("ticker", T.StringType()), T.StructField("cluster", T.IntegerType())])

    def fn(tickers, e, _g, _y):
        labels = kernels.sponge_of_series(e, min(k, len(tickers)), symmetric=symmetric, seed=seed)
        return pd.DataFrame({"ticker": tickers, "cluster": labels.astype("int32")})

    return fn, schema


def auto_sponge(seed: int = 49):
    """SPONGE clusters, as many as there are eigenvalues above the random-matrix edge."""
    schema = T.StructType([AS_OF, T.StructField("ticker", T.StringType()), T.StructField("k", T.IntegerType()),
                           T.StructField("cluster", T.IntegerType())])

    def fn(tickers, e, _g, _y):
        varying = e[:, ~kernels.constant_columns(e)]
        k = kernels.marchenko_pastur_count(kernels.correlation_eigen(varying)[0], varying.shape[1], e.shape[0])
        labels = np.arange(len(tickers)) if len(tickers) <= k else kernels.sponge_of_series(e, k, seed=seed)
        return pd.DataFrame({"ticker": tickers, "k": np.int32(k), "cluster": labels.astype("int32")})

    return fn, schema


def spectrum(share: float = 0.80):
    schema = T.StructType([AS_OF, T.StructField("n_tickers", T.IntegerType()),
                           T.StructField("n_returns", T.IntegerType()), T.StructField("mp_k", T.IntegerType()),
                           T.StructField("ev_k", T.IntegerType()), T.StructField("ev_share", T.DoubleType())])

    def fn(tickers, e, _g, _y):
        keep = ~kernels.constant_columns(e)
        n, t = int(keep.sum()), e.shape[0]
        vals = kernels.correlation_eigen(e[:, keep])[0] if n else np.array([1.0])
        mp = kernels.marchenko_pastur_count(vals, n, t)
        ev_k, ev_share = kernels.explained_count(vals, share)
        return pd.DataFrame({"n_tickers": [n], "n_returns": [t], "mp_k": [mp], "ev_k": [ev_k],
                             "ev_share": [ev_share]}).astype({"n_tickers": "int32", "n_returns": "int32",
                                                               "mp_k": "int32", "ev_k": "int32"})

    return fn, schema


def loadings(share: float = 0.80):
    schema = T.StructType([AS_OF, T.StructField("ticker", T.StringType()),
                           T.StructField("loadings", T.ArrayType(T.DoubleType()))])

    def fn(tickers, e, _g, _y):
        keep = ~kernels.constant_columns(e)
        if not keep.any():
            return None
        vals, vecs = kernels.correlation_eigen(e[:, keep])
        kk, _ = kernels.explained_count(vals, share, strict=True)
        return pd.DataFrame({"ticker": tickers[keep],
                             "loadings": pd.Series([list(map(float, r)) for r in vecs[:, :kk]], dtype=object)})

    return fn, schema


def optics(share: float = 0.80):
    schema = T.StructType([AS_OF, T.StructField("ticker", T.StringType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("min_samples", T.IntegerType()), T.StructField("max_eps", T.DoubleType()),
                           T.StructField("score", T.DoubleType())])

    def fn(tickers, e, _g, _y):
        keep = ~kernels.constant_columns(e)
        if keep.sum() < 2:
            return None
        vals, vecs = kernels.correlation_eigen(e[:, keep])
        kk, _ = kernels.explained_count(vals, share, strict=True)
        ms, eps, score, labels = kernels.optics_search(vecs[:, :kk])
        return pd.DataFrame({"ticker": tickers[keep], "cluster": labels.astype("int32"),
                             "min_samples": np.int32(ms), "max_eps": float(eps),
                             "score": None if score is None else float(score)})

    return fn, schema


def silhouette(group_col: str = "cluster"):
    schema = T.StructType([AS_OF, T.StructField("score", T.DoubleType())])

    def fn(tickers, e, g, _y):
        ok = ~np.isnan(e).any(axis=0)
        labels = g[group_col].to_numpy()[ok]
        s = kernels.silhouette(e[:, ok].T, labels)
        return None if s is None else pd.DataFrame({"score": [s]})

    return fn, schema


def group_sorted():
    """Both directions of the ticker pairs of two blocks, by the tickers' places ``pos``."""
    schema = T.StructType([AS_OF, T.StructField("row_pos", T.IntegerType()), T.StructField("col_pos", T.IntegerType()),
                           T.StructField("corr", T.DoubleType())])

    def fn(_tickers, e, g, _y):
        i, j = _pairs_here(g, True)
        off = i != j
        i, j = np.concatenate([i, j[off]]), np.concatenate([j, i[off]])
        pos, corr = g["pos"].to_numpy(), kernels.correlation(e)[0][i, j]
        return pd.DataFrame({"row_pos": pos[i].astype("int32"), "col_pos": pos[j].astype("int32"),
                             "corr": np.where(np.isnan(corr), None, corr)})

    return fn, schema
