"""Weekly demand per store and product category, forecast from past orders.

A series' level is its mean daily demand over the past year, recent weeks
counting more.  Demand also follows the day of the month: part of that is how
stores order, part that dates such as 03/04/2025 can't be read with certainty,
which hides orders of early days.  Both repeat every month, so each day of the
month gets a factor, shared by all series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.casts import clamp_negative
from stockflow.plans.inventory import sku_category

HISTORY_WEEKS = 52
#: A week this many weeks back counts half as much as the last one.
HALF_LIFE_WEEKS = 13

SERIES = ("store_id", "category")


def daily_demand(current: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Units per store, category and order date; orders lacking one of the three are left out."""
    return (current.join(sku_category(raw_products), "sku_id")
            .withColumnRenamed("order_date_refined", "day")
            .dropna(subset=[*SERIES, "day"]).groupBy(*SERIES, "day")
            .agg(F.coalesce(F.sum(clamp_negative(F.col("quantity_ordered"))), F.lit(0))
                 .alias("units")))


def weekly_demand_forecast(demand: DataFrame, start: dt.date, weeks: int = 4) -> DataFrame:
    """Forecast and actual units for ``weeks`` weeks from ``start``, a Monday.

    ``demand`` comes from ``daily_demand``.  Every series with an order before
    ``start`` has a row per week; later orders only fill actual_units.
    """
    first_day = start - dt.timedelta(weeks=HISTORY_WEEKS)
    past = demand.where(F.col("day") < F.lit(start))
    recent = past.where(F.col("day") >= F.lit(first_day))
    # One row per day and then 31 rows, whatever the number of orders.
    totals = recent.groupBy("day").agg(F.sum("units").alias("units"))
    factors = totals.groupBy(F.dayofmonth("day").alias("month_day")).agg(F.avg("units").alias("factor"))

    def with_factor(days: DataFrame) -> DataFrame:
        return (days.withColumn("month_day", F.dayofmonth("day")).join(factors, "month_day", "left")
                .fillna(0.0, ["factor"]))

    week = F.date_trunc("week", F.col("day")).cast("date")
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(start), week) / (7 * HALF_LIFE_WEEKS))
    calendar = demand.sparkSession.range(HISTORY_WEEKS * 7 + weeks * 7).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    by_week = (with_factor(calendar).groupBy(week.alias("week_start"))
               .agg(F.sum("factor").alias("factor"), F.sum(F.col("factor") * weight).alias("weighted")))
    since = Window.orderBy(F.desc("week_start"))
    # What a series that began in a given week had the chance to sell since.
    chances = (by_week.where(F.col("week_start") < F.lit(start))
               .select(F.col("week_start").alias("first_week"), F.sum("weighted").over(since)
                       .alias("chance")))
    begun = F.greatest(F.date_trunc("week", F.min("day")).cast("date"), F.lit(first_day))
    sold = F.when(F.col("day") >= F.lit(first_day), F.col("units") * weight)
    levels = (past.groupBy(*SERIES).agg(F.sum(sold).alias("sold"), begun.alias("first_week"))
              .join(chances, "first_week")
              .withColumn("level", F.coalesce(F.try_divide("sold", "chance"), F.lit(0.0))))

    ahead = by_week.where(F.col("week_start") >= F.lit(start)).select("week_start", "factor")
    actual = (demand.where(F.col("day") >= F.lit(start)).groupBy(*SERIES, week.alias("week_start"))
              .agg(F.sum("units").alias("actual_units")))
    mondays = F.array(*[F.lit(start + dt.timedelta(weeks=n)) for n in range(weeks)])
    return (levels.withColumn("week_start", F.explode(mondays)).join(ahead, "week_start")
            .join(actual, [*SERIES, "week_start"], "left")
            .select(*SERIES, "week_start", (F.col("level") * F.col("factor")).alias("forecast_units"),
                    F.coalesce("actual_units", F.lit(0).cast("long")).alias("actual_units")))
