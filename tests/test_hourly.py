"""Complete hourly series, day-ahead forecasts and repaired readings."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, spark_rows
from gridlens.operators.hourly import complete_series, day_ahead_forecast
from gridlens.operators.repair import number_in_text, parse_day_first_time
from gridlens.plans import hourly as plans
from gridlens.plans import hourly_sql as sql

DELIVERY = "zone_id string, ts timestamp_ntz, country string, carbon_intensity double, cfe double, ingested_at timestamp"


@pytest.mark.parametrize("scale", ["odd_dir", "sf001"])
def test_complete_series_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(plans.complete_hourly_series(spark, folder)), duck_rows(folder, sql.COMPLETE_HOURLY_SERIES))


def test_gaps_are_filled_only_between_known_hours(spark):
    at = lambda h: datetime(2024, 1, 1, h)
    came = datetime(2024, 2, 1)
    rows = [("z", at(0), "x", None, 10.0, came), ("z", at(2), "x", 20.0, None, came), ("z", at(5), "x", 50.0, None, came), ("z", at(6), "x", None, None, came)]
    got = complete_series(spark.createDataFrame(rows, DELIVERY)).orderBy("ts").collect()
    assert [r.ts.hour for r in got] == list(range(7))
    assert [r.carbon_intensity for r in got] == [None, None, 20.0, 30.0, 40.0, 50.0, None]
    assert [r.intensity_gap for r in got] == [2, 2, 0, 2, 2, 0, 1]
    assert [r.cfe for r in got] == [10.0] + [None] * 6
    assert [r.cfe_gap for r in got] == [0] + [6] * 6
    assert complete_series(spark.createDataFrame([], DELIVERY)).collect() == []


def test_forecast_beats_the_mean_of_the_year_before(spark, sf001):
    rows = plans.forecast_intensity_day_ahead(spark, sf001).collect()
    assert len(rows) == len({(r.country, r.ts) for r in rows}) == len({r.country for r in rows}) * 367 * 24
    assert all(r.forecast is not None and math.isfinite(r.forecast) for r in rows)
    known = plans.readings(spark, sf001).where("year = 2023 and carbon_intensity is not null")
    means = {r.country: r.mean for r in known.groupBy("country").agg(F.avg("carbon_intensity").alias("mean")).collect()}
    measured = [r for r in rows if r.actual is not None]
    error = sum(abs(r.forecast - r.actual) for r in measured)
    assert error < 0.7 * sum(abs(means[r.country] - r.actual) for r in measured)


def test_forecast_ignores_the_day_itself_and_later(spark, sf001):
    readings = plans.readings(spark, sf001)
    days = date(2024, 1, 1), date(2024, 5, 10)
    later = F.col("ts") >= F.lit("2024-05-10").cast("timestamp_ntz")
    changed = readings.where(~later | (F.col("hour") % 2 == 0)).withColumn("carbon_intensity", F.when(later, 1e6).otherwise(F.col("carbon_intensity")))
    told = lambda df: {(r.country, r.ts): r.forecast for r in day_ahead_forecast(df, *days).collect()}
    assert told(readings) == told(changed)


def test_forecast_covers_a_country_with_one_old_reading(spark):
    row = ("x", datetime(2023, 1, 5, 7), 7, 80.0)
    rows = day_ahead_forecast(spark.createDataFrame([row], "country string, ts timestamp_ntz, hour int, carbon_intensity double"), date(2024, 1, 1), date(2024, 1, 2)).collect()
    assert sorted(r.ts for r in rows) == [datetime(2024, 1, 1) + timedelta(hours=h) for h in range(48)]
    assert all(r.forecast == pytest.approx(80.0) and r.actual is None for r in rows)


def test_repaired_readings_match_reference_sql(spark, odd_dir, tmp_path):
    got = plans.repair_readings(spark, odd_dir, str(tmp_path))
    assert_same_rows(spark_rows(got), duck_rows(odd_dir, sql.REPAIR_READINGS))
    unusable = spark.read.parquet(f"{tmp_path}/unusable")
    assert unusable.where("reason is null").count() == 0
    assert {r.reason for r in unusable.select("reason").distinct().collect()} <= {"null_time", "bad_time", "null_country", "null_intensity", "null_cfe"}
    again = plans.repair_readings(spark, odd_dir, str(tmp_path))
    assert again.count() == len(duck_rows(odd_dir, sql.REPAIR_READINGS))


def test_numbers_and_times_in_other_forms(spark):
    # Invented cell texts, as a faulty export might hold them.
    numbers = {"12,5": 12.5, " -3 ": -3.0, "+1.25\t": 1.25, "1,2,3": None, ",5": None, "5.": None, "": None, "NaN": None, "1e3": None, None: None}
    df = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert {r.t: r.n for r in df.select("t", number_in_text(F.col("t")).alias("n")).collect()} == numbers
    times = {"31/12/2022 23:00": datetime(2022, 12, 31, 23), "30/02/2023 12:00": None, "1/2/2023 12:00": None, "2023-01-01 00:00:00": None, None: None}
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r.t: r.n for r in df.select("t", parse_day_first_time(F.col("t")).alias("n")).collect()} == times
