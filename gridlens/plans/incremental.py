"""Incremental jobs over the raw table: daily merges of newly ingested rows.

Every day of ingestion is a batch of its own. Days not merged yet are loaded
in one distributed pass, and merging a day again changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.quality import LATEST_COLUMNS
from gridlens.plans.readings import raw_readings
from gridlens.sources.files import work_dir
from gridlens.streaming import incremental, jobs
from gridlens.streaming.monthly_store import MonthlyStore


def incremental_annual_stats(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Yearly statistics per country kept from daily merges of new arrivals."""
    base = base or work_dir(spark, "incremental-annual")
    incremental.apply_history(spark, raw_readings(spark, tables_dir), base)
    return incremental.annual_stats_from_state(spark, base)


def latest_readings_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The current reading per zone and hour, kept by merging each day's arrivals into a stored table."""
    table = table or work_dir(spark, "latest")
    jobs.merge_latest_days(raw_readings(spark, tables_dir), table)
    return jobs.latest_table(spark, table).select(*LATEST_COLUMNS)


def update_monthly_store(
    spark: SparkSession, tables_dir: str, base: str | None = None, cut: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """Store by month what was ingested before ``cut``, bring in the rest, and report what each month gained by it."""
    store = MonthlyStore(spark, base or work_dir(spark, "monthly-store"))
    raw = raw_readings(spark, tables_dir)
    store.bring_in(raw.filter(F.col("ingested_at") < F.lit(cut)))
    late = store.bring_in(raw.filter(F.col("ingested_at") >= F.lit(cut)))
    store.remove_replaced()
    gained = F.when(F.col("version") == F.lit(late).cast("long"), F.col("added")).otherwise(0).cast("long")
    months = store.months().select("year", "month", "readings", gained.alias("added"))
    return months.withColumn("rewritten", F.col("added") > 0).orderBy("year", "month")
