"""Dashboard series and key-value records built from the reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import series, stats
from gridlens.plans.readings import readings
from gridlens.schemas import REPORT_COUNTRIES
from gridlens.sources import files

MONTHLY_FIELDS = ("carbon_intensity", "cfe", "year", "month")


def monthly_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the monthly trend report (measurement ``monthly``), tagged by country."""
    return series.to_points(stats.monthly_means(readings(spark, tables_dir)), "monthly")


def results_to_points(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The yearly report as points (measurement ``annual``), delivered to the series store folder."""
    report = files.written_once(stats.annual_stats(readings(spark, tables_dir), REPORT_COUNTRIES), "annual-report")
    points = series.to_points(report, "annual")
    series.write_points(points, dest or files.work_dir(spark, "points"))
    return points


def keyed_records(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The yearly report as records keyed ``query1:<country>:<year>``, delivered to the key-value folder."""
    report = files.written_once(stats.annual_stats(readings(spark, tables_dir), REPORT_COUNTRIES), "annual-report")
    records = series.to_keyed_records(report, "query1", ["country", "year"])
    series.write_keyed_records(records, dest or files.work_dir(spark, "records"))
    return records


def filter_points_range(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2022, 1, 1),
    stop: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Monthly points of Italy and Sweden's intensity and CFE in ``[start, stop)``."""
    return series.filter_points(
        monthly_points(spark, tables_dir),
        measurement="monthly",
        start=start,
        stop=stop,
        fields=["carbon_intensity", "cfe"],
        tags={"country": list(REPORT_COUNTRIES)},
    )


def pivot_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly points back to wide rows: one per (month start, country)."""
    return series.pivot_points(monthly_points(spark, tables_dir), ["country"], MONTHLY_FIELDS).orderBy("country", "time")


def group_point_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly points regrouped into one time-ordered series per (field, country)."""
    return series.group_series(monthly_points(spark, tables_dir), "country").orderBy("field", "country")
