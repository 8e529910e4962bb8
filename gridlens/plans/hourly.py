"""Complete hourly series, forecasts and repaired readings, as functions of (spark, tables_dir)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import hourly, quality, repair
from gridlens.plans.readings import countries, raw_readings, readings, zones
from gridlens.sources import files


def complete_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone's hourly series without holes, for charts and models that need one; filled hours tell how long their gap is."""
    return hourly.complete_series(quality.keyed_deliveries(raw_readings(spark, tables_dir)))


def forecast_intensity_day_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carbon intensity of every country one day ahead, for each hour of 2024 and of the day after, next to what was measured."""
    known = readings(spark, tables_dir).join(countries(spark, tables_dir).select("country"), "country", "left_semi")
    return hourly.day_ahead_forecast(known, date(2024, 1, 1), date(2025, 1, 1))


def repair_readings(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Write readings with country, time and numbers repaired to ``base/readings``; return that table.

    Rows beyond repair go to ``base/unusable``, each with its reason. A rerun replaces both.
    """
    base = base or files.fixed_dir(spark, "repaired", tables_dir)
    fields = repair.repaired_fields(raw_readings(spark, tables_dir), zones(spark, tables_dir))
    files.write_parquet(repair.beyond_repair(fields), f"{base}/unusable")
    files.write_parquet(repair.repaired_readings(fields), f"{base}/readings")
    return spark.read.parquet(f"{base}/readings")
