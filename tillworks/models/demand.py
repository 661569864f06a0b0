"""Top-down forecasting of daily unit demand per category.

A single category's daily sales are too noisy to estimate trend or weekly seasonality. Both are
fitted on total sales instead, and the forecast is allocated by each category's recent share.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import utc_day
from tillworks.functions.numbers import zero_if_null
from tillworks.operators.sales import sold_lines, with_product
from tillworks.schema import Tables
from tillworks.sources.scratch import materialize

# Observation weights decay exponentially with this half-life.
HALF_LIFE_DAYS = 120

DAYS_PER_WEEK = 7

# The slope is shrunk towards zero, and is halved with only this many days of history.
SHRINKAGE_DAYS = 8 * DAYS_PER_WEEK

# Each forecast day's trend increment is this fraction of the previous day's.
DAMPING = 0.98


def _forecast_total_demand(
    units_by_age: dict[int, int], horizon_days: int
) -> list[float]:
    """Forecast total daily units as a damped trend multiplied by day-of-week seasonality.

    `units_by_age` maps the number of days before the forecast start to the units sold that day.
    """
    if not units_by_age:
        return [0.0] * horizon_days
    offsets = np.arange(-max(*units_by_age, DAYS_PER_WEEK), 0)
    units = np.array([units_by_age.get(-offset, 0) for offset in offsets], dtype=float)
    weights = 0.5 ** (-offsets / HALF_LIFE_DAYS)
    centered = offsets - np.average(offsets, weights=weights)
    slope = (
        weights @ (centered * units) / (weights @ centered**2 + SHRINKAGE_DAYS**3 / 12)
    )
    trend = np.average(units, weights=weights) + slope * centered
    observed = np.bincount(offsets % DAYS_PER_WEEK, weights * units)
    expected = np.bincount(offsets % DAYS_PER_WEEK, weights * trend)
    seasonality = np.divide(
        observed, expected, out=np.ones(DAYS_PER_WEEK), where=expected > 0
    )
    days_ahead = np.arange(horizon_days)
    damped_trend = trend[-1] + slope * np.cumsum(DAMPING**days_ahead)
    return (
        damped_trend.clip(0) * seasonality[days_ahead % DAYS_PER_WEEK].clip(0)
    ).tolist()


def forecast_category_demand(
    tables: Tables, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units per category for `horizon_days` days from `start`.

    Only orders dated before `start` affect the forecast.
    """
    lines_df = sold_lines(tables).withColumn("day", utc_day("order_date"))
    lines_df = lines_df.where(F.col("day") < start + timedelta(horizon_days))
    daily_df = materialize(
        with_product(lines_df, tables, "category_id")
        .groupBy("category_id", "day")
        .agg(zero_if_null(F.sum("qty")).alias("units"))
        .join(tables["categories"].select("category_id"), "category_id")
    )

    history_df = daily_df.where(F.col("day") < start)
    units = F.col("units")
    age = F.datediff(F.lit(start), "day")
    # Safe to collect: one row per calendar day, regardless of order volume.
    forecast = _forecast_total_demand(
        dict(history_df.groupBy(age).agg(F.sum(units)).collect()), horizon_days
    )
    recent_units = F.greatest(
        F.sum(units * F.pow(0.5, age / HALF_LIFE_DAYS)), F.lit(0.0)
    )
    levels_df = history_df.groupBy("category_id").agg(recent_units.alias("level"))
    share = zero_if_null(F.try_divide("level", levels_df.agg(F.sum("level")).scalar()))

    actuals_df = daily_df.toDF("category_id", "forecast_day", "actual_units")
    return (
        tables["categories"]
        .join(levels_df, "category_id", "left")
        .select("category_id", share.alias("share"), F.posexplode(F.lit(forecast)))
        .withColumn("forecast_day", F.date_add(F.lit(start), "pos"))
        .join(actuals_df, ["category_id", "forecast_day"], "left")
        .select(
            "category_id",
            "forecast_day",
            zero_if_null("actual_units").alias("actual_units"),
            (F.col("share") * F.col("col")).alias("forecast_units"),
        )
    )
