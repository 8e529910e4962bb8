"""Data-quality checks over the raw merged readings.

These look at what cleaning hides: repeated and restated deliveries,
gaps in each zone's hourly series, country names that disagree with the
zone's canonical name, and how late rows arrive. Keys are fine-grained
(zone or country plus hour), so the shuffles spread evenly even when one
country holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.clean import valid_raw_rows
from gridlens.schemas import (
    RAW_CFE,
    RAW_COUNTRY,
    RAW_INGESTED_AT,
    RAW_INTENSITY,
    RAW_TIME,
    RAW_ZONE,
    REQUIRED_RAW_SCHEMA,
)

SECONDS_PER_DAY = 86400
ROWS_PER_TASK = 500_000


def utc_instant(ts: Column) -> Column:
    """The instant of a zone-less UTC time, independent of the session time zone."""
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), F.lit("UTC")
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` (both instants), as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def tasks_for(raw: DataFrame) -> int:
    """How many tasks to deal the rows of ``raw`` out to, so that a task's share stays the same however large the table.

    Counting a stored Parquet table reads only its footers.
    """
    return raw.count() // ROWS_PER_TASK + 1


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per written country: valid raw rows, exact repeats cleaning removes, conflicting hours.

    An hour conflicts when the rows cleaning keeps for it hold more than one
    distinct (intensity, CFE) pair, a missing value counting as a value: then
    one of the two measures has more than one value.
    Both levels group on keys that contain (country, hour), so the rows are
    shuffled once by that pair and both run where the rows are.
    """
    valid = valid_raw_rows(raw.select(RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE)).repartition(
        tasks_for(raw), RAW_COUNTRY, "ts"
    )
    identities = valid.groupBy(RAW_COUNTRY, "ts", RAW_INTENSITY, RAW_CFE).agg(F.count(F.lit(1)).alias("_raw"))
    conflict = F.lit(False)
    for measure in (RAW_INTENSITY, RAW_CFE):
        value = F.col(measure).getField("member0")
        # With a missing value among others, the number of values lies between none and all.
        conflict = conflict | (F.count(value).between(1, F.count(F.lit(1)) - 1)) | F.coalesce(F.min(value) != F.max(value), F.lit(False))
    hours = identities.groupBy(RAW_COUNTRY, "ts").agg(
        F.sum("_raw").alias("_raw"), F.count(F.lit(1)).alias("_kept"), conflict.alias("_conflict")
    )
    return (
        hours.groupBy(F.col(RAW_COUNTRY).alias("country"))
        .agg(
            F.sum("_raw").cast("bigint").alias("raw_rows"),
            (F.sum("_raw") - F.sum("_kept")).cast("bigint").alias("repeats_removed"),
            F.count_if("_conflict").cast("bigint").alias("conflicting_hours"),
        )
        .orderBy("country")
    )


def hours_in_year(year: Column) -> Column:
    """8784 in leap years, else 8760."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(8784)).otherwise(F.lit(8760)).cast("int")


def hourly_coverage(raw: DataFrame) -> DataFrame:
    """Per (zone, UTC year): distinct hours reported against hours in the year.

    Rows are first dealt out by zone and year, so that no task collects the hours of many zones.
    """
    valid = valid_raw_rows(raw.select(RAW_ZONE, RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE))
    hours = valid.select(F.col(RAW_ZONE).alias("zone_id"), F.year("ts").cast("int").alias("year"), "ts")
    per_year = hours.repartition(tasks_for(raw), "zone_id", "year").groupBy("zone_id", "year").agg(F.countDistinct("ts").alias("hours_reported"))
    total = hours_in_year(F.col("year"))
    return (
        per_year.select(
            "zone_id",
            "year",
            F.col("hours_reported").cast("bigint").alias("hours_reported"),
            total.alias("hours_in_year"),
            (total - F.col("hours_reported")).cast("bigint").alias("missing_hours"),
            (F.col("hours_reported") / total).alias("coverage"),
        )
        .orderBy("zone_id", "year")
    )


def gap_spans(raw: DataFrame) -> DataFrame:
    """Runs of missing hours inside each zone's hourly series.

    Each zone's distinct valid hours are ordered; wherever two consecutive
    reported hours are more than an hour apart, the hours between them form
    a gap: first and last missing hour and how many there are. The window
    holds one row per reported hour of one zone, so its size is set by the
    calendar, not by the number of deliveries.
    """
    valid = valid_raw_rows(raw.select(RAW_ZONE, RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE))
    hours = valid.select(F.col(RAW_ZONE).alias("zone_id"), "ts").distinct()
    previous = F.lag("ts").over(Window.partitionBy("zone_id").orderBy("ts"))
    steps = hours.select("zone_id", "ts", previous.alias("_prev"))
    missing = F.timestamp_diff("HOUR", F.col("_prev"), F.col("ts")) - 1
    return (
        steps.filter(missing >= 1)
        .select(
            "zone_id",
            (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            (F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
            missing.cast("bigint").alias("missing_hours"),
        )
        .orderBy("zone_id", "gap_start")
    )


def country_name_mismatch(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw rows whose written country is not exactly their zone's canonical country.

    Rows are counted per (zone, written country) before the join, so only
    one row per pair meets the zone table. Rows of zones missing from the
    zone table are listed with a null ``zone_country``.
    """
    pairs = raw.groupBy(F.col(RAW_ZONE).alias("zone_id"), F.col(RAW_COUNTRY).alias("country")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    canon = zones.select("zone_id", F.col("country").alias("zone_country"), F.lit(True).alias("_known"))
    return (
        pairs.join(canon, "zone_id", "left")
        .filter(F.col("_known").isNull() | ~F.col("country").eqNullSafe(F.col("zone_country")))
        .select("zone_id", "country", "zone_country", F.col("rows").cast("bigint").alias("rows"))
        .orderBy("zone_id", "country")
    )


def late_arrivals(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """How late valid rows arrive after their hour, per (written country, year, month).

    ``late_rows`` counts delays over ``late_after_days`` days; repeated rows
    count each time.
    """
    valid = valid_raw_rows(raw.select(RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE, RAW_INGESTED_AT))
    delay = seconds_between(F.col(RAW_INGESTED_AT), utc_instant(F.col("ts")))
    rows = valid.select(
        F.col(RAW_COUNTRY).alias("country"),
        F.year("ts").cast("int").alias("year"),
        F.month("ts").cast("int").alias("month"),
        delay.alias("_delay"),
    )
    return (
        rows.groupBy("country", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") > late_after_days * SECONDS_PER_DAY, True)).alias("late_rows"),
            (F.max("_delay") / 3600.0).alias("max_delay_hours"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
        .select(
            "country",
            "year",
            "month",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("late_rows").cast("bigint").alias("late_rows"),
            "max_delay_hours",
            "late_share",
        )
        .orderBy("country", "year", "month")
    )


def keyed_deliveries(raw: DataFrame) -> DataFrame:
    """Valid raw rows as deliveries of a (zone, hour) reading.

    Columns: zone_id, ts, country (as written), carbon_intensity, cfe,
    ingested_at.
    """
    valid = valid_raw_rows(raw.select(RAW_ZONE, RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE, RAW_INGESTED_AT))
    return valid.select(
        F.col(RAW_ZONE).alias("zone_id"),
        "ts",
        F.col(RAW_COUNTRY).alias("country"),
        F.col(RAW_INTENSITY).getField("member0").alias("carbon_intensity"),
        F.col(RAW_CFE).getField("member0").alias("cfe"),
        F.col(RAW_INGESTED_AT).alias("ingested_at"),
    )


LATEST_COLUMNS = ("zone_id", "ts", "country", "carbon_intensity", "cfe", "ingested_at")


def latest_per_key(deliveries: DataFrame, *also: str) -> DataFrame:
    """One current row per (zone, hour), and per value of the columns ``also``: the delivery with the latest ``ingested_at``.

    Among deliveries with the same latest time the choice is fixed by the
    values, so merging the same rows again, in any order, gives the same row.
    """
    winner = F.max(
        F.struct(
            F.col("ingested_at"),
            F.col("country"),
            F.col("carbon_intensity"),
            F.col("cfe"),
        )
    ).alias("_w")
    return deliveries.groupBy("zone_id", "ts", *also).agg(winner).select(
        "zone_id", "ts", "_w.country", "_w.carbon_intensity", "_w.cfe", "_w.ingested_at", *also
    )


def restatements(deliveries: DataFrame) -> DataFrame:
    """Every (zone, hour) whose deliveries carry more than one distinct (intensity, CFE) pair.

    ``first_*`` are the values of the earliest delivery, ``current_*`` those
    of the latest, ``versions`` the number of distinct pairs, a missing value
    counting as a value. Deliveries are shuffled once by (zone, hour); both
    grouping levels then run where the rows are.
    """
    per_pair = (
        deliveries.repartition("zone_id", "ts")
        .groupBy("zone_id", "ts", "carbon_intensity", "cfe")
        .agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"))
    )
    grouped = per_pair.groupBy("zone_id", "ts").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("_first", "carbon_intensity", "cfe")).alias("_f"),
        F.max(F.struct("_last", "carbon_intensity", "cfe")).alias("_c"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )
    return (
        grouped.filter(F.col("versions") > 1)
        .select(
            "zone_id",
            "ts",
            F.col("versions").cast("bigint").alias("versions"),
            F.col("_f.carbon_intensity").alias("first_carbon_intensity"),
            F.col("_f.cfe").alias("first_cfe"),
            F.col("_c.carbon_intensity").alias("current_carbon_intensity"),
            F.col("_c.cfe").alias("current_cfe"),
            "first_ingested_at",
            "last_ingested_at",
        )
        .orderBy("zone_id", "ts")
    )


def local_hourly_profile(raw: DataFrame, zones: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean of both measures by local hour of day, per zone country.

    Each zone's own time zone is used, else its country's; rows of unknown
    zones, or without any time zone, are left out. Daylight saving applies.
    Valid raw rows count once per equal (zone, time, both structs).
    """
    valid = valid_raw_rows(raw.select(RAW_ZONE, RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE))
    distinct = valid.dropDuplicates([RAW_ZONE, "ts", RAW_INTENSITY, RAW_CFE]).select(
        F.col(RAW_ZONE).alias("zone_id"),
        "ts",
        F.col(RAW_INTENSITY).getField("member0").alias("carbon_intensity"),
        F.col(RAW_CFE).getField("member0").alias("cfe"),
    )
    zone_tz = zones.select("zone_id", "country", F.col("time_zone").alias("_zone_tz")).join(
        countries.select("country", F.col("time_zone").alias("_country_tz")), "country", "left"
    ).select("zone_id", "country", F.coalesce("_zone_tz", "_country_tz").alias("_tz"))
    located = distinct.join(zone_tz, "zone_id", "inner").filter(F.col("_tz").isNotNull())
    local_hour = F.hour(F.convert_timezone(F.lit("UTC"), F.col("_tz"), F.col("ts"))).cast("int")
    return (
        located.groupBy("country", local_hour.alias("local_hour"))
        .agg(F.avg("carbon_intensity").alias("carbon_intensity"), F.avg("cfe").alias("cfe"))
        .orderBy("country", "local_hour")
    )


def validate_schema(df: DataFrame, expected: T.StructType = REQUIRED_RAW_SCHEMA) -> DataFrame:
    """One row per expected column: expected type, found type (null if absent), ok."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [
        (f.name, f.dataType.simpleString(), found.get(f.name), found.get(f.name) == f.dataType.simpleString())
        for f in expected.fields
    ]
    return df.sparkSession.createDataFrame(rows, "column string, expected string, found string, ok boolean")


class SchemaMismatch(ValueError):
    """Raised when a raw table lacks a required column or has it with another type."""


def require_schema(df: DataFrame, expected: T.StructType = REQUIRED_RAW_SCHEMA) -> DataFrame:
    """Return ``df`` unchanged, or stop the job when a required column is missing or mistyped."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    bad = [
        f"{f.name}: expected {f.dataType.simpleString()}, found {found.get(f.name)}"
        for f in expected.fields
        if found.get(f.name) != f.dataType.simpleString()
    ]
    if bad:
        raise SchemaMismatch("raw table does not match the cleaning schema: " + "; ".join(bad))
    return df

