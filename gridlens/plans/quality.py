"""Data-quality reports over the raw merged readings, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import clean, quality, revisions
from gridlens.operators.rank import top_k
from gridlens.plans.readings import countries, raw_readings, zones
from gridlens.sources import files


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written country: valid raw rows, repeats removed by cleaning, conflicting hours."""
    return quality.duplicate_report(raw_readings(spark, tables_dir))


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each zone's hourly series per year."""
    return quality.hourly_coverage(raw_readings(spark, tables_dir))


def zone_gap_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing hours inside each zone's hourly series, for targeted backfills."""
    return quality.gap_spans(raw_readings(spark, tables_dir))


def country_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose written country differs from their zone's canonical country."""
    return quality.country_name_mismatch(raw_readings(spark, tables_dir), zones(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings arrive after their hour, per country and month."""
    return quality.late_arrivals(raw_readings(spark, tables_dir))


def restatement_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hours whose values a later delivery restated, with first and current values."""
    return quality.restatements(quality.keyed_deliveries(raw_readings(spark, tables_dir)))


def annual_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means per country as published the February after, and as late deliveries have changed them since."""
    deliveries = quality.keyed_deliveries(raw_readings(spark, tables_dir))
    return revisions.annual_revisions(deliveries, zones(spark, tables_dir)).orderBy("country", "year")


def largest_restatements(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` zone-hours whose carbon intensity a later delivery changed most, for checking their feeds first."""
    changed = restatement_changes(spark, tables_dir)
    moved = changed.withColumn("change", F.abs(F.col("current_carbon_intensity") - F.col("first_carbon_intensity")))
    return top_k(moved, "change", k, ties=("zone_id", "ts")).select("zone_id", "ts", "change", "first_carbon_intensity", "current_carbon_intensity", "last_ingested_at")


def local_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of both measures by local hour of day, using each zone's own time zone."""
    return quality.local_hourly_profile(
        raw_readings(spark, tables_dir), zones(spark, tables_dir), countries(spark, tables_dir)
    )


def validate_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning's required columns against the raw table's columns and types."""
    return quality.validate_schema(raw_readings(spark, tables_dir))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Write the raw rows that cleaning rejects, each with its reason, to their own table; return that table."""
    dest = dest or files.work_dir(spark, "quarantine")
    files.write_parquet(clean.quarantine(raw_readings(spark, tables_dir)), dest)
    return spark.read.parquet(dest)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current reading per zone and hour, later deliveries replacing earlier ones."""
    return quality.latest_per_key(quality.keyed_deliveries(raw_readings(spark, tables_dir)))
