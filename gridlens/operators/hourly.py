"""Hourly series without holes, and forecasts from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.revisions import values_as_of
from gridlens.schemas import METRICS

HOUR = "INTERVAL 1 HOUR"
RECENT_DAYS = 28


def _hours(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("HOUR", earlier, later)


def complete_series(deliveries: DataFrame) -> DataFrame:
    """Every hour of each zone from its first to its last reported one, holes filled on a straight line.

    Of several deliveries of a zone and time the latest counts. A value missing in an hour is
    interpolated between the nearest hours that have one, and stays null before the first and after the last of them.
    ``<metric>_gap`` tells how many hours in a row lack the value, 0 where it was reported.

    Neighbours are looked up among reported hours only; the hours between are made afterwards. A zone's window
    holds at most one row for each hour of the calendar.
    """
    latest = values_as_of(deliveries, {"now": None})
    hours = latest.groupBy("zone_id", F.date_trunc("HOUR", "ts").cast("timestamp_ntz").alias("ts")).agg(*[F.avg(f"now.{m}").alias(m) for m in METRICS])

    up = Window.partitionBy("zone_id").orderBy("ts")
    down = Window.partitionBy("zone_id").orderBy(F.desc("ts"))
    known = {m: F.when(F.col(m).isNotNull(), F.struct("ts", F.col(m).alias("value"))) for m in METRICS}
    steps = hours.select(
        "zone_id", "ts", *METRICS,
        F.first("ts").over(up).alias("first_hour"),
        *[F.last(known[m], ignorenulls=True).over(up).alias(f"{m}_before") for m in METRICS],
        F.first("ts").over(down).alias("last_hour"),
        F.lag("ts").over(down).alias("next_hour"),
        *[F.last(known[m], ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{m}_after") for m in METRICS],
    )
    until = F.coalesce(F.col("next_hour") - F.expr(HOUR), F.col("ts"))
    every = steps.withColumn("hour", F.explode(F.sequence("ts", until, F.expr(HOUR))))

    def filled(m: str) -> list[Column]:
        before, after = F.col(f"{m}_before"), F.col(f"{m}_after")
        reported = (F.col("hour") == F.col("ts")) & F.col(m).isNotNull()
        share = _hours(before["ts"], F.col("hour")) / _hours(before["ts"], after["ts"])
        start = F.coalesce(before["ts"], F.col("first_hour") - F.expr(HOUR))
        end = F.coalesce(after["ts"], F.col("last_hour") + F.expr(HOUR))
        value = F.when(reported, F.col(m)).otherwise(before["value"] + (after["value"] - before["value"]) * share)
        gap = F.when(reported, F.lit(0)).otherwise(_hours(start, end) - 1).cast("int")
        return [value.alias(m), gap.alias(f"{m.removeprefix('carbon_')}_gap")]

    return every.select("zone_id", F.col("hour").alias("ts"), *[c for m in METRICS for c in filled(m)])


def day_ahead_forecast(readings: DataFrame, first_day: date, last_day: date, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Each country's carbon intensity for every hour of the days asked for, told from the days before, next to the measured mean.

    The forecast is the mean of the same hour over the last ``recent_days`` days. Where these
    hold few readings it leans on the country's recent level plus the hour's usual distance from the usual level. Nothing read on the
    forecast day itself or later has any influence. Countries are those with a reading in the calendar year before ``first_day``.

    Readings are summed per country and hour first, exactly, so the result does not depend on their
    order; what the windows hold is bounded by the calendar.
    """
    usable = readings.where(F.col("carbon_intensity").isNotNull())
    exact = F.col("carbon_intensity").try_cast("decimal(20,6)")
    hourly = usable.groupBy("country", F.to_date("ts").alias("day"), "hour").agg(
        F.avg("carbon_intensity").alias("actual"), F.sum(exact).alias("total"), F.count(exact).alias("n")
    )
    year = first_day.year - 1
    known = hourly.where((F.year("day") == year) & (F.col("n") > 0)).select("country").distinct()
    days = known.select("country", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    asked = days.select("country", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(True).alias("asked"))

    number = F.unix_date("day")
    earlier = lambda *by: Window.partitionBy(*by).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    recent = lambda *by: Window.partitionBy(*by).orderBy(number).rangeBetween(-recent_days, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window).cast("double"), F.lit(0.0))

    def leaning(window, towards: Column, weight: float) -> Column:
        """Mean over the window, with ``towards`` counting as much as ``weight`` readings."""
        return (total("total", window) + towards * weight) / (total("n", window) + weight)

    # The country's level: one row for each day, so that the recent days are few rows.
    daily = hourly.groupBy("country", "day").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    daily = days.join(daily, ["country", "day"], "full")
    usual = total("total", earlier("country")) / F.nullif(total("n", earlier("country")), F.lit(0.0))
    levels = daily.select("country", "day", usual.alias("usual"), leaning(recent("country"), usual, 5.0).alias("level"))

    slots = asked.join(hourly, ["country", "day", "hour"], "full").join(levels, ["country", "day"])
    by_hour = ("country", "hour")
    shape = leaning(earlier(*by_hour), F.col("usual"), 5.0) - F.col("usual")
    told = slots.withColumn("forecast", leaning(recent(*by_hour), F.col("level") + shape, 3.0))
    ts = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return told.where("asked").select("country", ts.alias("ts"), "actual", "forecast")
