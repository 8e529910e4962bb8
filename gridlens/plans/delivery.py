"""Reports delivered to their readers.

Each job computes its report once, exports it as one CSV file with a header in
report order, and, for dashboards, writes the same rows as time-series points.
It returns the exported rows. With ``dest`` a rerun overwrites the delivery
before it; without, each run gets a new folder below the session's shared one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import series
from gridlens.plans import clustering, reports
from gridlens.sources import files


def deliver(result: DataFrame, order_by: Sequence[str], dest: str, measurement: str | None = None) -> DataFrame:
    """Export a small report to ``dest/csv`` and, with a ``measurement``, its points to ``dest/points``."""
    files.export_result(result, f"{dest}/csv", order_by)
    exported = files.scan_csv(result.sparkSession, f"{dest}/csv", result.schema)
    if measurement is not None:
        series.write_points(series.to_points(exported, measurement), f"{dest}/points")
    return exported


def annual_stats_it_se(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Yearly statistics of Italy and Sweden, as CSV and points."""
    dest = dest or files.work_dir(spark, "annual-stats")
    return deliver(reports.annual_stats_it_se(spark, tables_dir), ["country", "year"], dest, "annual")


def monthly_extremes_italy(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Italy's highest and lowest months, as CSV and points."""
    dest = dest or files.work_dir(spark, "monthly-extremes")
    order = ["country", "metric", "direction", "rank"]
    return deliver(reports.monthly_extremes_italy(spark, tables_dir), order, dest, "monthly_extremes")


def hourly_summary_it_se(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Hour-of-day summary of Italy and Sweden with observed quartiles, as CSV and points."""
    dest = dest or files.work_dir(spark, "hourly-summary")
    return deliver(reports.hourly_summary_it_se(spark, tables_dir), ["country", "metric"], dest, "hourly_summary")


def hourly_summary_linear(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Hour-of-day summary of Italy and Sweden with interpolated quartiles, as CSV."""
    dest = dest or files.work_dir(spark, "hourly-summary-linear")
    return deliver(reports.hourly_summary_linear(spark, tables_dir), ["country", "metric"], dest)


def cluster_countries_2024(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Countries grouped by their 2024 mean carbon intensity, as CSV."""
    dest = dest or files.work_dir(spark, "country-clusters")
    return deliver(clustering.cluster_countries_2024(spark, tables_dir), ["cluster", "country"], dest)
