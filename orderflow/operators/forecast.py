"""Next week's demand per SKU, for restock planning.

The forecast blends the recent daily rate with the longer-run one: daily
units per SKU over the last 7 and 28 days before the end of the data, each
turned into a rate, weighted equally, and scaled to seven days.  Net stock
movement over the same 28 days is reported beside it, so a planner sees
demand against recent receipts.  Everything is grouped per SKU, so the work
spreads over SKUs and combines map-side for a hot one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import is_filled, norm_code


def demand_forecast(
    lines: DataFrame,
    dates: DataFrame,
    moves: DataFrame,
    short_days: int = 7,
    long_days: int = 28,
    horizon_days: int = 7,
) -> DataFrame:
    """One row per SKU with recent demand and the units expected next week."""
    daily = (
        lines.join(dates, "source_order_id")
        .where(F.col("order_date").isNotNull())
        .groupBy("sku", "order_date")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .checkpoint(eager=True)
    )
    last_day = daily.agg(F.max("order_date")).first()[0]
    if last_day is None:
        return daily.select(
            "sku",
            F.lit(None).cast("date").alias("forecast_from"),
            F.lit(0).cast("bigint").alias("units_last_7d"),
            F.lit(0).cast("bigint").alias("units_last_28d"),
            F.lit(0.0).alias("daily_rate"),
            F.lit(0).cast("bigint").alias("forecast_units"),
            F.lit(0).cast("bigint").alias("net_moves_28d"),
        ).limit(0)
    age = F.datediff(F.lit(last_day), F.col("order_date"))
    recent = daily.groupBy("sku").agg(
        F.sum(F.when(age < short_days, F.col("units")).otherwise(0)).cast("bigint").alias("units_last_7d"),
        F.sum(F.when(age < long_days, F.col("units")).otherwise(0)).cast("bigint").alias("units_last_28d"),
    )
    move_age = F.datediff(F.lit(last_day), F.to_date("moved_at"))
    moved = (
        moves.where(is_filled("sku") & (move_age >= 0) & (move_age < long_days))
        .groupBy(norm_code("sku").alias("sku"))
        .agg(F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))).alias("net_moves_28d"))
    )
    rate = 0.5 * F.col("units_last_7d") / short_days + 0.5 * F.col("units_last_28d") / long_days
    return (
        recent.join(moved, "sku", "left")
        .select(
            "sku",
            F.date_add(F.lit(last_day), 1).alias("forecast_from"),
            "units_last_7d",
            "units_last_28d",
            rate.alias("daily_rate"),
            F.ceil(rate * horizon_days).cast("bigint").alias("forecast_units"),
            F.coalesce("net_moves_28d", F.lit(0)).cast("bigint").alias("net_moves_28d"),
        )
    )


def stock_cover(closing: DataFrame, forecast: DataFrame) -> DataFrame:
    """Days each SKU's closing stock lasts at its forecast daily rate.

    ``closing``: sku, closing (after a fulfilment run).  ``forecast``: the
    output of ``demand_forecast``.  SKUs without recent demand have no cover
    figure (null); SKUs at or below zero have zero days.
    """
    days = F.when(F.col("daily_rate") > 0, F.greatest(F.col("closing"), F.lit(0)) / F.col("daily_rate"))
    return (
        closing.select("sku", "closing")
        .join(forecast.select("sku", "daily_rate", "forecast_units"), "sku", "left")
        .select(
            "sku",
            "closing",
            F.coalesce("daily_rate", F.lit(0.0)).alias("daily_rate"),
            F.coalesce("forecast_units", F.lit(0)).cast("bigint").alias("forecast_units"),
            days.alias("days_of_cover"),
            (F.col("closing") < F.coalesce("forecast_units", F.lit(0))).alias("short_next_week"),
        )
    )
