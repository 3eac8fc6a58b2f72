"""Column expressions shared by the jobs.  All stay inside Spark's JVM codegen."""

from panelsmith.functions.core import (
    business_day_offset,
    clip,
    cluster_distance,
    format_range_key,
    nan_to_null,
    parse_range_key,
    safe_corr,
    signed_neg,
    signed_pos,
    ticker_distance,
    valid_price,
    weekday_key,
)
