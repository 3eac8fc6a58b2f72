"""Cluster membership sets and how they turn over between dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _arr(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.array().cast("array<string>"))


def turnover_fraction(a, b) -> Column:
    """|A xor B| / |A union B| of two ticker arrays."""
    a, b = _arr(a), _arr(b)
    union = F.size(F.array_union(a, b))
    inter = F.size(F.array_intersect(a, b))
    return F.try_divide((union - inter).cast("double"), union.cast("double"))


def turnover_pct(a, b) -> Column:
    """Turnover in percent; NULL when either set is empty."""
    both = (F.size(_arr(a)) > 0) & (F.size(_arr(b)) > 0)
    return F.when(both, F.lit(100.0) * turnover_fraction(a, b))


def membership_sets(panel: DataFrame) -> DataFrame:
    """(date, cluster, members, n_members): sorted distinct tickers per cluster
    and date.  One aggregation; a set is bounded by the tickers of one day."""
    return panel.groupBy("date", "cluster").agg(
        F.array_sort(F.collect_set("ticker")).alias("members")).select(
        "date", "cluster", "members", F.size("members").cast("int").alias("n_members"))


def cluster_turnover(panel: DataFrame) -> DataFrame:
    """(date, cluster, turnover) over the full grid of panel dates after the
    first and clusters seen anywhere; NULL when either day's set is empty."""
    sets = membership_sets(panel)
    dates = panel.select("date").distinct()
    clusters = panel.select("cluster").distinct()
    grid = dates.crossJoin(clusters).join(sets, ["date", "cluster"], "left")
    w = Window.partitionBy("cluster").orderBy("date")
    prev = F.lag("members").over(w)
    out = grid.select("date", "cluster", turnover_pct(prev, F.col("members")).alias("turnover"),
                      F.row_number().over(w).alias("_rn"))
    return out.filter(F.col("_rn") > 1).drop("_rn")


def membership_changes(panel: DataFrame, d1: Column, d2: Column) -> DataFrame:
    """(cluster, added, removed, turnover) between dates ``d1`` and ``d2``
    (Columns over a one-row frame).  Turnover is a fraction: 0 when both sets
    are empty, 1 when only one is."""
    bounds = panel.agg(d1.alias("_d1"), d2.alias("_d2"))
    p = panel.crossJoin(bounds).filter((F.col("date") == F.col("_d1")) | (F.col("date") == F.col("_d2")))
    sets = p.groupBy("cluster").agg(
        F.array_sort(F.collect_set(F.when(F.col("date") == F.col("_d1"), F.col("ticker")))).alias("a"),
        F.array_sort(F.collect_set(F.when(F.col("date") == F.col("_d2"), F.col("ticker")))).alias("b"))
    frac = F.coalesce(turnover_fraction("a", "b"), F.lit(0.0))
    return sets.select("cluster", F.array_except("b", "a").alias("added"),
                       F.array_except("a", "b").alias("removed"), frac.alias("turnover"))
