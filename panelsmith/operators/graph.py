"""Cluster correlation graphs per date range: correlations of the clusters'
mean residuals, correlation distances and minimum spanning forests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelsmith.functions import cluster_distance, safe_corr
from panelsmith.session import ship_code


def cluster_means(panel: DataFrame) -> DataFrame:
    """(date, cluster, m): mean residual per date and cluster, NULLs skipped."""
    return panel.groupBy("date", "cluster").agg(F.avg("residual_return").alias("m"))


def range_correlations(means: DataFrame, membership: DataFrame) -> DataFrame:
    """(date_range, source, target, corr) for every pair of clusters with a
    row in the range; corr over the range dates both have, NULL with fewer
    than two or a constant side.  ``membership`` is (date_range, date).

    The means are aggregated once, before the range join; the pair self-join
    is per (range, date) and bounded by clusters squared."""
    rm = membership.join(means, "date")
    a = rm.select("date_range", "date", F.col("cluster").alias("source"), F.col("m").alias("ma"))
    b = rm.select("date_range", "date", F.col("cluster").alias("target"), F.col("m").alias("mb"))
    pairs = a.join(b, ["date_range", "date"]).filter(F.col("source") < F.col("target"))
    corr = pairs.groupBy("date_range", "source", "target").agg(safe_corr("ma", "mb").alias("corr"))
    present = rm.select("date_range", "cluster").distinct()
    grid = (present.select("date_range", F.col("cluster").alias("source"))
            .join(present.select("date_range", F.col("cluster").alias("target")), "date_range")
            .filter(F.col("source") < F.col("target")))
    return grid.join(corr, ["date_range", "source", "target"], "left")


def distance_edges(corr: DataFrame) -> DataFrame:
    """Edges with distance sqrt((1 - c)/2); NULL correlations give no edge."""
    return corr.filter(F.col("corr").isNotNull()).select(
        "date_range", "source", "target", cluster_distance("corr").alias("distance"))


def _kruskal(pdf: pd.DataFrame) -> pd.DataFrame:
    edges = pdf.sort_values(["distance", "source", "target"], kind="mergesort")
    parent: dict[int, int] = {}

    def find(u):
        parent.setdefault(u, u)
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    keep = []
    for row in edges.itertuples(index=False):
        ru, rv = find(row.source), find(row.target)
        if ru != rv:
            parent[ru] = rv
            keep.append(row)
    return pd.DataFrame(keep, columns=pdf.columns)


def spanning_forest(edges: DataFrame, key: str = "date_range") -> DataFrame:
    """Minimum spanning forest per ``key``: edges taken in ascending
    (distance, source, target) order, each kept when it joins two
    unconnected nodes.  One range's edges (clusters squared) go to one task."""
    ship_code()
    schema = T.StructType([edges.schema[key], T.StructField("source", T.IntegerType()),
                           T.StructField("target", T.IntegerType()), T.StructField("distance", T.DoubleType())])
    e = edges.select(key, F.col("source").cast("int"), F.col("target").cast("int"), "distance")
    return e.groupBy(key).applyInPandas(_kruskal, schema)


def nodes(panel_ranges: DataFrame) -> DataFrame:
    """(date_range, id, label): every cluster with a row in the range."""
    n = panel_ranges.select("date_range", F.col("cluster").cast("int").alias("id")).distinct()
    return n.withColumn("label", F.concat(F.lit("Cluster "), F.col("id").cast("string")))


def graph_json(node_rows: DataFrame, edge_rows: DataFrame) -> DataFrame:
    """(date_range, graph): one JSON document {nodes, links} per range with
    nodes sorted by id and links by (source, target)."""
    n = node_rows.groupBy("date_range").agg(F.array_sort(F.collect_list(F.struct("id", "label"))).alias("nodes"))
    links = edge_rows.groupBy("date_range").agg(
        F.array_sort(F.collect_list(F.struct("source", "target", "distance"))).alias("links"))
    j = n.join(links, "date_range", "left")
    empty = F.array().cast("array<struct<source:int,target:int,distance:double>>")
    doc = F.struct(F.col("nodes"), F.coalesce("links", empty).alias("links"))
    return j.select("date_range", F.to_json(doc).alias("graph"))
