"""Ordered scans over long series without a single-partition window.

A series ordered by a dense 0-based index ``i`` (per partition key, or over
the whole table for pooled series) is cut into blocks of ``B`` rows.  Inside a
block Spark computes running sums with an ordinary window partitioned by
(key, block); the total of all earlier blocks is a carry joined in from a tiny
per-block table.  Work is linear in rows and parallel across blocks, so a
series of any length spreads over the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pooled_index(df: DataFrame, date_col: str = "date", tie_col: str = "cluster", out: str = "i") -> DataFrame:
    """Dense 0-based row number over the whole table in (date, tie) order.

    Per-date row counts (one row per date) are accumulated over the calendar,
    then each row adds its rank within its date: no window ever spans more
    than the calendar, and the rows themselves stay partitioned by date.
    """
    df = materialize(df)
    counts = df.groupBy(date_col).agg(F.count("*").alias("_c"))
    before = counts.select(date_col, (F.sum("_c").over(
        Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(date_col).orderBy(tie_col)) - 1
    return (df.join(before, date_col)
              .withColumn(out, (F.coalesce(F.col("_before"), F.lit(0)) + rank).cast("long"))
              .drop("_before"))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a series that is read more than once below (block
    totals and the rows themselves) with a reliable checkpoint in the shared
    ``spark.checkpoint.dir``; series here are calendar-sized."""
    from panelsmith.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def series_index(df: DataFrame, keys: list[str], order: str = "date", out: str = "i") -> DataFrame:
    """Dense 0-based row number per series key in ``order``."""
    return df.withColumn(out, (F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1).cast("long"))


def _block_size(decay: float) -> int:
    # d**(-2B) must stay far from overflow: B * 2 * (-ln d) < ~600.
    if decay >= 1.0:
        return 4096
    return max(1, min(4096, int(300.0 / -math.log(decay))))


def ewm_sums(df: DataFrame, keys: list[str], value: str, decay: float, idx: str = "i",
             prefix: str = "") -> DataFrame:
    """Exponentially weighted sums of one value; see :func:`ewm_sums_multi`."""
    return ewm_sums_multi(df, keys, [(value, decay, prefix)], idx=idx)


def ewm_sums_multi(df: DataFrame, keys: list[str], specs: list[tuple[str, float, str]],
                   idx: str = "i") -> DataFrame:
    """Exponentially weighted sums over each series up to each row, for
    several (value, decay, prefix) specs in one pass.

    A value ``j`` rows back weighs ``decay**j``; a NULL value adds nothing but
    still ages the others.  Per spec adds ``{prefix}W`` (sum of weights),
    ``{prefix}W2`` (sum of squared weights), ``{prefix}S`` (weighted sum),
    ``{prefix}Q`` (weighted sum of squares) and ``{prefix}N`` (non-NULL
    count).  Exact: old weights are never truncated.  All specs share one
    block layout, one running window and one carry join.
    """
    B = min(_block_size(float(d)) for _, d, _ in specs)
    df = materialize(df)
    x = df.withColumn("_blk", (F.col(idx) / B).cast("long")).withColumn("_k", (F.col(idx) % B).cast("int"))
    run = Window.partitionBy(*keys, "_blk").orderBy(idx).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = []
    names = []
    for value, d, p in specs:
        d = float(d)
        v = F.col(value)
        has = v.isNotNull()
        inv = F.pow(F.lit(d), -F.col("_k"))
        inv2 = F.pow(F.lit(d), -2 * F.col("_k"))
        dk = F.pow(F.lit(d), F.col("_k"))
        dk2 = F.pow(F.lit(d), 2 * F.col("_k"))
        local += [
            (dk * F.sum(F.when(has, inv).otherwise(0.0)).over(run)).alias(f"_l{p}W"),
            (dk2 * F.sum(F.when(has, inv2).otherwise(0.0)).over(run)).alias(f"_l{p}W2"),
            (dk * F.sum(F.when(has, inv * v).otherwise(0.0)).over(run)).alias(f"_l{p}S"),
            (dk * F.sum(F.when(has, inv * v * v).otherwise(0.0)).over(run)).alias(f"_l{p}Q"),
            F.sum(F.when(has, 1).otherwise(0)).over(run).alias(f"_l{p}N"),
        ]
        names += [f"_l{p}{c}" for c in ("W", "W2", "S", "Q", "N")]
    x = x.select("*", *local)
    # Block totals at each block's last row; every block before the last is full.
    ends = x.groupBy(*keys, "_blk").agg(F.max_by(F.struct(*names), F.col("_k")).alias("_e"))
    ends = ends.select(*keys, "_blk", "_e.*")
    a = ends.alias("a")
    b = ends.select(*keys, F.col("_blk").alias("_tb")).alias("b")
    cond = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in keys] + [F.col("a._blk") < F.col("b._tb")]
    age = (F.col("b._tb") - 1 - F.col("a._blk")) * B
    carries = []
    for _, d, p in specs:
        d = float(d)
        carries += [
            F.sum(F.pow(F.lit(d), age) * F.col(f"a._l{p}W")).alias(f"_c{p}W"),
            F.sum(F.pow(F.lit(d), 2 * age) * F.col(f"a._l{p}W2")).alias(f"_c{p}W2"),
            F.sum(F.pow(F.lit(d), age) * F.col(f"a._l{p}S")).alias(f"_c{p}S"),
            F.sum(F.pow(F.lit(d), age) * F.col(f"a._l{p}Q")).alias(f"_c{p}Q"),
            F.sum(F.col(f"a._l{p}N")).alias(f"_c{p}N"),
        ]
    # The carry table has one row per block: tiny next to the series.
    carry = a.join(b, cond).groupBy(*[F.col(f"b.{c}").alias(c) for c in keys],
                                    F.col("b._tb").alias("_blk")).agg(*carries)
    x = x.join(carry, [*keys, "_blk"], "left")
    outs = []
    for _, d, p in specs:
        d = float(d)
        g = F.pow(F.lit(d), F.col("_k") + 1)
        g2 = F.pow(F.lit(d), 2 * (F.col("_k") + 1))
        outs += [
            (F.col(f"_l{p}W") + g * F.coalesce(f"_c{p}W", F.lit(0.0))).alias(f"{p}W"),
            (F.col(f"_l{p}W2") + g2 * F.coalesce(f"_c{p}W2", F.lit(0.0))).alias(f"{p}W2"),
            (F.col(f"_l{p}S") + g * F.coalesce(f"_c{p}S", F.lit(0.0))).alias(f"{p}S"),
            (F.col(f"_l{p}Q") + g * F.coalesce(f"_c{p}Q", F.lit(0.0))).alias(f"{p}Q"),
            (F.col(f"_l{p}N") + F.coalesce(f"_c{p}N", F.lit(0))).alias(f"{p}N"),
        ]
    return x.select(*df.columns, *outs)


def ewm_mean(prefix: str = "") -> Column:
    return F.try_divide(F.col(f"{prefix}S"), F.col(f"{prefix}W"))


def ewm_std(prefix: str = "") -> Column:
    """Bias-corrected weighted deviation sqrt((Q W - S^2) / (W^2 - W2));
    NULL below two values."""
    W, W2, S, Q, N = (F.col(f"{prefix}{c}") for c in ("W", "W2", "S", "Q", "N"))
    var = F.try_divide(Q * W - S * S, W * W - W2)
    var = F.when(var < 0, F.lit(0.0)).otherwise(var)
    return F.when(N >= 2, F.sqrt(var))


def with_lead_in(df: DataFrame, idx: str, lead: int, block: int = 4096) -> DataFrame:
    """Assign rows to blocks of ``block`` consecutive indexes and copy the last
    ``lead`` rows of each block into the next as lead-in (``_lead`` true), so a
    frame of up to ``lead + 1`` rows can be evaluated per block."""
    if lead >= block:
        raise ValueError("lead must be smaller than the block")
    b = (F.col(idx) / block).cast("long")
    spill = (F.col(idx) % block) >= (block - lead)
    blocks = F.when(spill, F.array(b, b + 1)).otherwise(F.array(b))
    x = df.withColumn("_blks", blocks).select("*", F.posexplode("_blks").alias("_pos", "_blk"))
    return x.withColumn("_lead", F.col("_pos") == 1).drop("_blks", "_pos")


def rolling_moments(df: DataFrame, value: str, n: int, idx: str = "i", keys: list[str] | None = None) -> DataFrame:
    """Bias-corrected skew and excess kurtosis of ``value`` over each row and
    the ``n - 1`` rows before it (by ``idx``), NULL unless all ``n`` are
    present; 0 and -3 for a constant frame.  Adds ``_skew{n}``, ``_kurt{n}``."""
    keys = keys or []
    x = with_lead_in(df, idx, n - 1)
    frame = Window.partitionBy(*keys, "_blk").orderBy(idx).rowsBetween(-(n - 1), 0)
    v = F.col(value)
    cnt = F.count(v).over(frame)
    g1 = F.skewness(v).over(frame)
    g2 = F.kurtosis(v).over(frame)
    var = F.var_pop(v).over(frame)
    nn = float(n)
    skew = F.when(var == 0, F.lit(0.0)).otherwise(g1 * math.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when(var == 0, F.lit(-3.0)).otherwise(((nn + 1) * g2 + 6) * (nn - 1) / ((nn - 2) * (nn - 3)))
    x = x.select("*", F.when(cnt == n, skew).alias(f"_skew{n}"), F.when(cnt == n, kurt).alias(f"_kurt{n}"))
    return x.filter(~F.col("_lead")).drop("_blk", "_lead")
