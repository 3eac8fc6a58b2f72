"""The wide close panel, with more tickers than one pivot takes."""

from pyspark.sql import functions as F

from panelsmith.plans import inputs, prep


def test_more_than_ten_thousand_tickers(spark):
    cells = spark.range(10_001).select(
        F.format_string("T%05d", "id").alias("ticker"), F.explode(F.sequence(F.lit(1), F.lit(2))).alias("day"), "id")
    panel = cells.filter("day = 1 OR id % 2 = 0").select(
        "ticker", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")).alias("date"), (F.col("id") * F.col("day")).cast("double").alias("close"))
    wide = prep.wide_export(panel)
    assert wide.columns == ["date", *[f"T{i:05d}" for i in range(10_001)]]
    some = ["T00000", "T00001", "T00999", "T01000", "T10000"]
    got = {r.date.day: tuple(r)[1:] for r in wide.select("date", *some).collect()}
    assert got == {2: (None, 1.0, 999.0, 1000.0, 10000.0), 3: (None, None, None, 2000.0, 20000.0)}


def test_wide_panel_holds_every_close(spark, sf0001):
    wide = prep.pivot_panel(spark, sf0001)
    names = wide.columns[1:]
    long = wide.unpivot(["date"], [F.col(f"`{n}`") for n in names], "ticker", "close").filter("close IS NOT NULL")
    want = inputs.curated(spark, sf0001).filter("close > 0").select("date", "ticker", "close")
    assert names == sorted(names) and len(names) > 1
    assert {tuple(r) for r in long.collect()} == {tuple(r) for r in want.collect()}


def test_panel_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(50).selectExpr("DATE'2024-01-02' AS date", "concat('T', id) AS ticker", "id + 1.0D AS close")
    wide = prep.wide_export(rows.mapInPandas(counted, rows.schema), width=20)
    assert sum(wide.first()[1:]) == sum(range(1, 51)) and seen.value == 50
