"""Summary statistics per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe(df: DataFrame, group: str, value: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of ``value`` per group.

    ``exact`` uses ``percentile`` (linear interpolation between order
    statistics; it holds a group's values in memory).  Otherwise
    ``percentile_approx`` with ``accuracy`` keeps a bounded sketch per group
    (rank error about 1/accuracy), suited to groups too large to sort.
    """
    v = F.col(value)
    if exact:
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    else:
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    agg = df.groupBy(group).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
    return agg.select(group, "count", "mean", "std", "min",
                      F.col("_q")[0].cast("double").alias("q25"), F.col("_q")[1].cast("double").alias("q50"),
                      F.col("_q")[2].cast("double").alias("q75"), "max")
