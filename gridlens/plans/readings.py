"""Reading the input tables of a folder and preparing the readings table.

Every report takes a folder holding the tables as one Parquet file each
(``grid_hourly``, ``grid_zones``, ``grid_countries``, ``run_log``). Readings that
were cleaned before can lie there too, as ``readings.parquet``; reports then start from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.clean import prepare
from gridlens.operators.quality import require_schema
from gridlens.schemas import RAW_TIME, READINGS_SCHEMA
from gridlens.sources.files import load_table, table_path
from gridlens.streaming.store import read_partitioned


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw merged readings table."""
    return load_table(spark, tables_dir, "grid_hourly")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone reference data: one row per grid zone."""
    return load_table(spark, tables_dir, "grid_zones")


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country reference data: code, continent and time zone per canonical name."""
    return load_table(spark, tables_dir, "grid_countries")


def readings(
    spark: SparkSession, tables_dir: str, drop_invalid: bool = False, years: Sequence[int] | None = None
) -> DataFrame:
    """The cleaned readings table: the stored one of the folder if it has one, else a lazy plan over the raw table.

    The raw table's schema is checked first; a missing or mistyped column
    stops the job before anything runs. With ``years`` only readings of
    those UTC years are kept. Both accepted ways of writing the time start
    with the year, so the raw rows are first narrowed by a prefix of the
    time text, a filter the Parquet scan can use to skip data; rows of
    other years never share a reading's identity, so cleaning is unchanged.
    """
    stored = read_partitioned(spark, table_path(tables_dir, "readings"), READINGS_SCHEMA)
    if stored is not None:
        cleaned = stored.filter("carbon_intensity is not null and cfe is not null") if drop_invalid else stored
        return cleaned if years is None else cleaned.filter(F.col("year").isin([int(y) for y in years]))
    raw = require_schema(raw_readings(spark, tables_dir))
    if years is not None:
        prefix = F.lit(False)
        for y in years:
            prefix = prefix | F.col(RAW_TIME).startswith(f"{int(y):04d}-")
        raw = raw.filter(prefix)
    cleaned = prepare(raw, drop_invalid=drop_invalid)
    return cleaned if years is None else cleaned.filter(F.col("year").isin([int(y) for y in years]))
