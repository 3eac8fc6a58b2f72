"""Walk-forward folds over trading dates and the splits inside them.

Folds are a handful of rows; every operator here joins them to the modelling
rows, so each row appears in at most one row per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expanding_folds(dates: DataFrame, length: int = 1260) -> DataFrame:
    """(fold, train_start, train_end, test_end) of expanding-window folds.

    With n dates d[0..n-1] and K = n div L: fold 0 trains to d[L] and tests
    to d[2L]; middle folds train to d[L(k+1)+1] and test to d[L(k+2)]; the
    last fold (K >= 2) trains to d[LK+1] and tests to d[n-1].  Indexes clamp
    to n-1 and a fold with train_end >= test_end is dropped, so one date
    between neighbouring test spans is never tested.
    """
    d = dates.select("date").distinct()
    pos = d.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("p"))
    n = d.agg(F.count("*").alias("n"))
    L = int(length)
    K = F.floor(F.col("n") / L).cast("int")
    seq = F.when(K >= 1, F.sequence(F.lit(0), K - 1)).otherwise(F.array().cast("array<int>"))
    k_all = n.select("n", F.explode(seq).alias("fold"))
    last = F.col("n") - 1
    train_end = (F.when(F.col("fold") == 0, F.lit(L))
                 .when((F.col("fold") == K - 1) & (K >= 2), L * K + 1)
                 .otherwise(L * (F.col("fold") + 1) + 1))
    test_end = (F.when(F.col("fold") == 0, F.when(K >= 2, F.lit(2 * L)).otherwise(last))
                .when(F.col("fold") == K - 1, last)
                .otherwise(L * (F.col("fold") + 2)))
    f = k_all.select("fold", F.least(train_end, last).alias("_te"), F.least(test_end, last).alias("_xe"))
    f = f.filter(F.col("_te") < F.col("_xe"))
    pd_ = pos.withColumnRenamed("date", "_d")
    f = (f.join(pd_.withColumnRenamed("_d", "train_end").withColumnRenamed("p", "_te"), "_te")
          .join(pd_.withColumnRenamed("_d", "test_end").withColumnRenamed("p", "_xe"), "_xe")
          .crossJoin(d.agg(F.min("date").alias("train_start"))))
    return f.select(F.col("fold").cast("int").alias("fold"), "train_start", "train_end", "test_end")


def fold_assignment(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Rows with (fold, role): 'train' on [train_start, train_end], 'test' on
    (train_end, test_end].  The fold table is tiny and broadcast."""
    j = rows.crossJoin(F.broadcast(folds))
    role = (F.when((F.col("date") >= F.col("train_start")) & (F.col("date") <= F.col("train_end")), F.lit("train"))
             .when((F.col("date") > F.col("train_end")) & (F.col("date") <= F.col("test_end")), F.lit("test")))
    j = j.withColumn("role", role).filter(F.col("role").isNotNull())
    return j.drop("train_start", "train_end", "test_end")


def train_validation_split(assigned: DataFrame, train_pct: float = 0.90) -> DataFrame:
    """Within each fold's train rows ordered by (date, cluster), the first
    round-half-even(pct * count) rows train and rows dated strictly after the
    last of them validate; other rows of that date get no role."""
    t = assigned.filter(F.col("role") == "train")
    w = Window.partitionBy("fold").orderBy("date", "cluster")
    whole = Window.partitionBy("fold")
    t = t.withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count("*").over(whole))
    m = F.bround(F.col("_n") * train_pct, 0)
    t = t.withColumn("_m", m)
    cut = t.filter(F.col("_rn") <= F.col("_m")).groupBy("fold").agg(F.max("date").alias("_cut"))
    t = t.join(cut, "fold", "left")
    role = (F.when(F.col("_rn") <= F.col("_m"), F.lit("train"))
             .when(F.col("date") > F.col("_cut"), F.lit("validate")))
    return t.withColumn("role", role).filter(F.col("role").isNotNull()).drop("_rn", "_n", "_m", "_cut")
