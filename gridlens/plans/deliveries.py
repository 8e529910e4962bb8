"""Jobs over delivered source files that are held as text, one file per row (``grid_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.rank import sort_result
from gridlens.operators.stats import year_on_year
from gridlens.plans.readings import raw_readings
from gridlens.sources.files import load_table, work_dir
from gridlens.sources.ingest import KEPT_COLUMNS
from gridlens.sources.text_files import underscored, with_layout
from gridlens.streaming import deliveries


def load_delivered_files(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Clean newly delivered files into the readings table under ``base`` and return the table.

    Files and records that cannot be read are kept there with the reason. Files loaded before are passed over.
    """
    base = base or work_dir(spark, "delivered")
    deliveries.load_files(spark, load_table(spark, tables_dir, "grid_files"), base)
    return deliveries.delivered_readings(spark, base)


def source_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct headers of delivered files, how many files have each, and the needed columns that each one lacks."""
    files = with_layout(load_table(spark, tables_dir, "grid_files"), KEPT_COLUMNS, underscored)
    layouts = (
        files.groupBy("header", F.col("fields").alias("columns"), "missing")
        .agg(F.count(F.lit(1)).alias("files"), F.min("delivered_at").alias("first_delivered_at"), F.max("delivered_at").alias("last_delivered_at"))
        .select("header", "files", "columns", "missing", (F.size("missing") == 0).alias("loadable"), "first_delivered_at", "last_delivered_at")
    )
    return sort_result(layouts, ["files", "header"], [False, True])


def roll_in_new_year(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Add the delivered files to the stored history, then compare every country and year with the year before."""
    base = base or work_dir(spark, "history")
    deliveries.load_history(spark, raw_readings(spark, tables_dir), base, "grid_hourly")
    deliveries.load_files(spark, load_table(spark, tables_dir, "grid_files"), base)
    return year_on_year(deliveries.delivered_readings(spark, base)).orderBy("country", "year")
