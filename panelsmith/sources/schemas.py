"""Declared schemas of every stored table.  Tables are never read with inferred types."""

from pyspark.sql import types as T

PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("close", T.FloatType()),
    T.StructField("closeunadj", T.FloatType()),
    T.StructField("volume", T.FloatType()),
    T.StructField("dollar_volume", T.FloatType()),
    T.StructField("marketcap", T.FloatType()),
    T.StructField("marketcap_med3m", T.FloatType()),
    T.StructField("dollar_volume_med3m", T.FloatType()),
    T.StructField("closeunadj_med3m", T.FloatType()),
    T.StructField("in_universe", T.BooleanType()),
    T.StructField("lastupdated", T.TimestampType()),
])

# The eight numeric columns of the feed, in feed order.
PRICE_NUMERIC = [
    "close", "closeunadj", "volume", "dollar_volume", "marketcap",
    "marketcap_med3m", "dollar_volume_med3m", "closeunadj_med3m",
]

TICKERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("security_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("is_delisted", T.BooleanType()),
])

INDEX_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

RANGE_CATALOG = T.StructType([
    T.StructField("date_range", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("built_at", T.TimestampType()),
])

CURATED = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_NUMERIC]
    + [T.StructField("in_universe", T.BooleanType()),
       T.StructField("lastupdated", T.TimestampType()),
       T.StructField("versions", T.IntegerType())]
)

DISTANCES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])
