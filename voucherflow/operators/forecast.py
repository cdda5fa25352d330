"""Forecast daily voucher volume per issuer.

A forecast is the issuer's current level multiplied by its weekday seasonality factor. The level
is exponentially weighted toward recent days, so it tracks growth and step changes. Weekday factors
of low-volume issuers are shrunk toward the global factors. Everything is computed by aggregating
daily counts.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.functions.common import map_code

# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_DAYS = 10

# Prior weight of the global weekday pattern, as an equivalent number of the issuer's vouchers.
PATTERN_PRIOR = 60


def daily_volume(vouchers: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return (empresa_id, day, volume) for the days with vouchers in an inclusive date range."""
    in_range = vouchers.filter(
        f"fecha_emision >= TIMESTAMP_NTZ '{start_date}'"
        f" AND fecha_emision < TIMESTAMP_NTZ '{end_date + timedelta(1)}'"
    )
    return in_range.groupBy("empresa_id", F.to_date("fecha_emision").alias("day")).agg(
        F.count("*").alias("volume")
    )


def forecast_volume(
    vouchers: DataFrame, start_date: date, end_date: date, horizon: int
) -> DataFrame:
    """Train on ``start_date`` through ``end_date`` and forecast the next ``horizon`` days.

    Each row also includes the actual volume and, as a baseline, the issuer's unweighted mean.
    """
    daily = daily_volume(vouchers, start_date, end_date + timedelta(horizon))
    per_weekday = _weekday_forecasts(
        daily.filter(F.col("day") <= end_date), start_date, end_date
    )
    forecast_dates = F.sequence(
        F.lit(end_date + timedelta(1)), F.lit(end_date + timedelta(horizon))
    )
    return (
        per_weekday.withColumn("day", F.explode(forecast_dates))
        .filter("weekday(day) = weekday")
        .join(daily, ["empresa_id", "day"], "left")
        .selectExpr(
            "empresa_id",
            "day AS forecast_date",
            "coalesce(volume, 0) AS actual",
            "baseline",
            "forecast",
        )
    )


def _weekday_forecasts(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return (empresa_id, weekday, baseline, forecast), with seven rows per issuer."""
    # Days without vouchers have no row but count as 0, so day counts come from the calendar.
    n_days = (end_date - start_date).days + 1
    weekday_counts = Counter()
    weekday_weights = Counter()
    for days_ago in range(n_days):
        weekday = (end_date - timedelta(days_ago)).weekday()
        weekday_counts[weekday] += 1
        weekday_weights[weekday] += 0.5 ** (days_ago / HALF_LIFE_DAYS)
    if len(weekday_counts) < 7:
        raise ValueError("a forecast needs at least a week to learn from")

    weight = f"pow(0.5, datediff(DATE '{end_date}', day) / {HALF_LIFE_DAYS})"
    weekday_stats = (
        history.withColumn("weekday", F.expr("explode(sequence(0, 6))"))
        .groupBy("empresa_id", "weekday")
        .agg(
            F.expr(f"sum(volume) / {n_days} AS baseline"),
            F.expr("sum(if(weekday(day) = weekday, volume, 0)) AS volume"),
            F.expr(
                f"sum(if(weekday(day) = weekday, volume * {weight}, 0)) AS recent_volume"
            ),
        )
        .withColumn("mean", F.col("volume") / map_code("weekday", weekday_counts))
    )
    global_factors = weekday_stats.groupBy("weekday").agg(
        F.expr("sum(mean) / sum(baseline) AS common_factor")
    )
    factor = (
        f"(mean * {n_days} + common_factor * {PATTERN_PRIOR})"
        f" / (baseline * {n_days} + {PATTERN_PRIOR})"
    )
    issuer_window = Window.partitionBy("empresa_id")
    exposure = F.col("factor") * map_code("weekday", weekday_weights)
    level = F.sum("recent_volume").over(issuer_window) / F.sum(exposure).over(
        issuer_window
    )
    return (
        weekday_stats.join(global_factors, "weekday")
        .withColumn("factor", F.expr(factor))
        .select(
            "empresa_id",
            "weekday",
            "baseline",
            (level * F.col("factor")).alias("forecast"),
        )
    )
