"""Jobs over per-window residual correlations: correlation tables, signed
clustering, spectra, embeddings, and the stored residual panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.operators import blocks, clustering, correlation, sliding, window_fns, windows
from panelsmith.operators.calendar import trading_calendar
from panelsmith.operators.returns import panel_returns
from panelsmith.plans import inputs, store
from panelsmith.sources import tables
from panelsmith.sources.schemas import DISTANCES

LOOKBACK = 60
K = 20
N_DRAWS = 5
DRAW_SEED = 7


def _panel(spark, data_dir):
    return inputs.usable(spark, data_dir), inputs.market(spark, data_dir)


def run_on_windows(spark: SparkSession, data_dir: str, window_fn, as_of_dates: DataFrame | None = None,
                   groups: bool = False, paired: bool = False) -> DataFrame:
    """Apply a per-window function to every as-of window (or those given),
    fed by blocks of consecutive as-of dates.  With ``paired`` it gets two blocks of
    tickers at a time, else all of a window's tickers."""
    panel, market = _panel(spark, data_dir)
    model = sliding.sliding_market_model(panel, market, LOOKBACK)
    extra = inputs.sector_groups(spark, data_dir) if groups else None
    rows, m = blocks.window_blocks(panel, market, model, LOOKBACK, as_of_dates=as_of_dates, extra=extra)
    fn, schema = window_fn
    if not paired:
        return blocks.run_windows(rows, m, fn, schema)
    if groups:
        m = m.withColumn("pos", F.row_number().over(Window.partitionBy("as_of").orderBy("cluster", "ticker")) - 1)
    rows, m = blocks.ticker_pairs(rows, m, tables.tickers(spark, data_dir).count())
    return blocks.run_windows(rows, m, fn, schema, blocks.PAIR_KEYS)


def _in_sample(spark: SparkSession, data_dir: str, as_of_dates: DataFrame | None = None) -> DataFrame:
    panel, market = _panel(spark, data_dir)
    rows = windows.window_rows(panel, market, LOOKBACK, as_of_dates=as_of_dates)
    return windows.in_sample_residuals_from_rows(rows)


def as_of_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """(as_of, k): the as-of dates (panel position >= lookback) numbered from 0."""
    cal = trading_calendar(inputs.usable(spark, data_dir))
    return cal.filter(F.col("position") >= LOOKBACK).select(
        F.col("date").alias("as_of"), (F.col("position") - LOOKBACK).alias("k"))


def draw_dates(spark: SparkSession, data_dir: str, n: int = N_DRAWS, seed: int = DRAW_SEED) -> DataFrame:
    """(draw, as_of): ``n`` as-of dates drawn uniformly with replacement by a
    seeded hash of the draw number; computed in Spark, nothing collected."""
    asof = as_of_calendar(spark, data_dir)
    count = asof.agg(F.count("*").alias("n_asof"))
    draws = spark.range(n).select(F.col("id").cast("int").alias("draw"))
    draws = draws.crossJoin(count).select(
        "draw", F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), F.col("n_asof")).alias("k"))
    return draws.join(asof, "k").select("draw", "as_of")


def _sampled_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(draw, as_of, date, ticker, residual) of the drawn windows, fitted on
    all window returns including the as-of day's."""
    draws = draw_dates(spark, data_dir)
    panel, market = _panel(spark, data_dir)
    rows = windows.window_rows(panel, market, LOOKBACK, as_of_dates=draws)
    resid = windows.in_sample_residuals_from_rows(rows, include_last=True)
    return resid.join(draws, "as_of")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_on_windows(spark, data_dir, window_fns.pairs(), paired=True)


def market_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, level and sign of the tickers' correlations before and after the market is removed."""
    sums = run_on_windows(spark, data_dir, window_fns.pair_sums())
    n = F.sum("n_pairs")
    means = [(F.sum(c) / n).alias(c) for c in ("mean_raw", "mean_resid", "negative_raw", "negative_resid")]
    return sums.filter("n_pairs > 0").groupBy("as_of").agg(n.alias("n_pairs"), *means)


def auto_k_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-correlation clusters per window, their number taken from the correlations."""
    return run_on_windows(spark, data_dir, window_fns.auto_sponge())


def sampled_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = correlation.correlation_pairs(_sampled_residuals(spark, data_dir), ["draw", "as_of"],
                                          tickers=tables.tickers(spark, data_dir).count())
    return pairs.select("draw", "as_of", "source", "target", "corr")


def signed_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.signed_adjacency(run_on_windows(spark, data_dir, window_fns.pairs(diagonal=True), paired=True))


def sponge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_on_windows(spark, data_dir, window_fns.sponge(K))


def sponge_sym_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled windows clustered with symmetric-normalised SPONGE, their
    correlation matrices ordered by (cluster, ticker) for a heatmap."""
    resid = _sampled_residuals(spark, data_dir).cache()
    labels = clustering.sponge_clusters(resid, ["draw", "as_of"], k=K, symmetric=True)
    pairs = correlation.correlation_pairs(resid, ["draw", "as_of"], diagonal=True,
                                          tickers=tables.tickers(spark, data_dir).count())
    pos = labels.select("draw", "as_of", "ticker", (F.row_number().over(
        Window.partitionBy("draw", "as_of").orderBy("cluster", "ticker")) - 1).cast("int").alias("pos"))
    # One row per draw and ticker: small beside the pairs, which so stay where they are.
    for end, place in (("source", "row_pos"), ("target", "col_pos")):
        pairs = pairs.join(F.broadcast(pos.select("draw", "as_of", F.col("ticker").alias(end), F.col("pos").alias(place))),
                           ["draw", "as_of", end])
    there = F.struct("source", "target", "row_pos", "col_pos")
    back = F.struct(F.col("target").alias("source"), F.col("source").alias("target"),
                    F.col("col_pos").alias("row_pos"), F.col("row_pos").alias("col_pos"))
    ways = F.when(F.col("source") == F.col("target"), F.array(there)).otherwise(F.array(there, back))
    both = pairs.select("draw", "as_of", "corr", F.explode(ways).alias("_w"))
    return both.select("draw", "as_of", "_w.source", "_w.target", "corr", "_w.row_pos", "_w.col_pos")


def period_clusters(spark: SparkSession, data_dir: str, days: int = 365, k: int = 30) -> DataFrame:
    """SPONGE clusters of simple returns over the last ``days`` of the panel,
    without removing the market; one window keyed by its start date."""
    panel = inputs.usable(spark, data_dir)
    cal = trading_calendar(panel)
    start = panel.agg(F.date_sub(F.max("date"), days).alias("start"))
    period_cal = cal.crossJoin(start).filter(F.col("date") >= F.col("start"))
    n_dates = period_cal.agg(F.count("*").alias("n_dates"))
    rets = panel_returns(panel, cal).join(period_cal.select("date", "start"), "date")
    whole = Window.partitionBy("ticker")
    rets = rets.crossJoin(n_dates).withColumn("_n", F.count("*").over(whole)).filter(F.col("_n") == F.col("n_dates"))
    first = period_cal.agg(F.min("date").alias("_first"))
    rets = rets.crossJoin(first).filter(F.col("date") > F.col("_first"))
    resid = rets.select(F.col("start").alias("period_start"), "date", "ticker", F.col("raw").alias("residual"))
    labels = clustering.sponge_clusters(resid, ["period_start"], k=k)
    return labels.select("ticker", "cluster")


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover (0..100) per label between fresh clusterings of the last two
    as-of dates.  Labels are not matched, so relabelling counts as turnover."""
    asof = as_of_calendar(spark, data_dir)
    last_two = asof.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("as_of")))).filter("_r <= 2")
    labels = run_on_windows(spark, data_dir, window_fns.sponge(K), as_of_dates=last_two)
    tagged = labels.join(last_two.select("as_of", "_r"), "as_of")
    sets = tagged.groupBy("cluster").agg(
        F.array_sort(F.collect_set(F.when(F.col("_r") == 2, F.col("ticker")))).alias("a"),
        F.array_sort(F.collect_set(F.when(F.col("_r") == 1, F.col("ticker")))).alias("b"))
    from panelsmith.operators.turnover import turnover_pct
    return sets.select("cluster", turnover_pct("a", "b").alias("turnover"))


def marchenko_pastur_k(spark: SparkSession, data_dir: str) -> DataFrame:
    s = run_on_windows(spark, data_dir, window_fns.spectrum())
    return s.select("as_of", "n_tickers", "n_returns", F.col("mp_k").alias("k"))


def explained_variance_k(spark: SparkSession, data_dir: str) -> DataFrame:
    s = run_on_windows(spark, data_dir, window_fns.spectrum())
    return s.select("as_of", F.col("ev_k").alias("k"), F.col("ev_share").alias("share"))


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_on_windows(spark, data_dir, window_fns.loadings())


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_on_windows(spark, data_dir, window_fns.silhouette(), groups=True)


def cluster_sorted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_on_windows(spark, data_dir, window_fns.group_sorted(), groups=True, paired=True)


def _latest_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    asof = as_of_calendar(spark, data_dir)
    return asof.agg(F.max("as_of").alias("as_of"))


def latest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, target, distance) of the latest window, both directions and
    the diagonal: sqrt(2(1 - c)) of the residual correlation."""
    pairs = run_on_windows(spark, data_dir, window_fns.pairs(diagonal=True), as_of_dates=_latest_as_of(spark, data_dir), paired=True)
    return correlation.distance_edges(pairs)


def ticker_distance_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest window's distance edge list as a folder of headed CSV files
    (overwriting the previous export) and return what was written."""
    out_dir = out_dir or distance_export_path(spark, data_dir)
    latest_distances(spark, data_dir).write.mode("overwrite").option("header", True).csv(out_dir)
    return read_distance_csv(spark, out_dir)


def distance_export_path(spark: SparkSession, data_dir: str) -> str:
    return store.input_path(spark, data_dir, "distance_export")


def read_distance_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DISTANCES).option("header", True).csv(path)


def labelled_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported distance CSV (declared schema, header), reject a
    repeated (source, target), label each edge with its source's group and
    replace the stored table."""
    path = distance_export_path(spark, data_dir)
    if not store.exists(spark, f"{path}/_SUCCESS"):
        ticker_distance_export(spark, data_dir, path)
    edges = read_distance_csv(spark, path)
    store.assert_unique(edges, ["source", "target"], "distance export")
    groups = inputs.sector_groups(spark, data_dir)
    labelled = edges.join(groups.select(F.col("ticker").alias("source"), F.col("cluster").alias("source_cluster")),
                          "source")
    out = store.input_path(spark, data_dir, "labelled_distances")
    labelled.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def optics_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    o = run_on_windows(spark, data_dir, window_fns.optics())
    return o.select("as_of", "ticker", "cluster")


def optics_search(spark: SparkSession, data_dir: str) -> DataFrame:
    o = run_on_windows(spark, data_dir, window_fns.optics())
    return o.groupBy("as_of").agg(F.first("min_samples").alias("min_samples"), F.first("max_eps").alias("max_eps"),
                                  F.first("score").alias("score"),
                                  F.countDistinct("cluster").cast("int").alias("n_labels"))
