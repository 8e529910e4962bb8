"""Cleaning: raw merged readings to the flat readings table.

Cleaning is one lazy plan with one shuffle (the whole-row de-duplication).
Invalid rows are those with a null time, country or measure struct, or time
text that is not a valid UTC instant in one of the two accepted forms. A
null ``member0`` does not make a row invalid: its value is simply missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.timeparts import calendar_parts, parse_utc_time
from gridlens.schemas import (
    METRICS,
    RAW_CFE,
    RAW_COUNTRY,
    RAW_INGESTED_AT,
    RAW_INTENSITY,
    RAW_SOURCE_FILE,
    RAW_TIME,
    RAW_ZONE,
    READINGS_COLUMNS,
)

# Whole-row identity of a reading: parsed time, country as written, both structs.
READING_IDENTITY = ("ts", RAW_COUNTRY, RAW_INTENSITY, RAW_CFE)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any of ``cols`` (default: all columns)."""
    return df.dropna("any", subset=list(cols) if cols else None)


def dedup_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per distinct value of ``cols`` (default: the whole row)."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def unwrap_union(df: DataFrame, cols: Iterable[str], member: str = "member0") -> DataFrame:
    """Replace struct-wrapped measures by their ``member``; plain columns pass through."""
    out = df
    for name in cols:
        dtype = df.schema[name].dataType
        if hasattr(dtype, "fieldNames"):
            out = out.withColumn(name, F.col(name).getField(member))
    return out


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (old name to new name), renamed, in that order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast ``cols`` to double and drop rows where any value is null or does not cast."""
    out = df
    for name in cols:
        out = out.withColumn(name, F.col(name).try_cast("double"))
    return out.dropna("any", subset=list(cols))


def filter_countries(df: DataFrame, countries: Sequence[str] | None, col: str = "country") -> DataFrame:
    """Keep rows whose country is exactly one of ``countries`` (``None`` keeps all)."""
    if countries is None:
        return df
    return df.filter(F.col(col).isin(list(countries)))


def filter_cohort(df: DataFrame, countries: Sequence[str], year: int) -> DataFrame:
    """Keep one year's rows of the named countries."""
    return df.filter(F.col("country").isin(list(countries)) & (F.col("year") == F.lit(year)))


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Add ``ts``, the parsed UTC reading time (null when the text is not valid)."""
    return raw.withColumn("ts", parse_utc_time(F.col(RAW_TIME)))


def is_valid_raw(ts: Column | None = None) -> Column:
    """True for raw rows that cleaning keeps: time, country and both structs present."""
    ts = F.col("ts") if ts is None else ts
    return (
        ts.isNotNull()
        & F.col(RAW_COUNTRY).isNotNull()
        & F.col(RAW_INTENSITY).isNotNull()
        & F.col(RAW_CFE).isNotNull()
    )


def valid_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning accepts, with their parsed time in ``ts``.

    Repeated rows are kept; callers choose the de-duplication they need.
    """
    return with_parsed_time(raw).filter(is_valid_raw())


def readings_from_valid(valid: DataFrame) -> DataFrame:
    """Flatten valid raw rows (with ``ts``) into the readings layout."""
    names = {"ts": "ts", RAW_COUNTRY: "country", RAW_INTENSITY: "carbon_intensity", RAW_CFE: "cfe"}
    flat = select_rename(unwrap_union(valid, [RAW_INTENSITY, RAW_CFE]), names)
    return calendar_parts(flat).select(*READINGS_COLUMNS)


def prepare(raw: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """Clean raw merged readings into the readings table.

    Steps, in order: parse the time text, drop invalid rows, keep one row per
    distinct (time, country, intensity struct, CFE struct), unwrap the
    measures and add calendar parts. Rows of one country and hour that carry
    other values all stay. With ``drop_invalid`` rows whose intensity or CFE
    is not a number are dropped too.
    """
    valid = valid_raw_rows(raw.select(RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE))
    readings = readings_from_valid(dedup_rows(valid, READING_IDENTITY))
    return drop_incomplete(readings, METRICS) if drop_invalid else readings


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning rejects, each with the first reason that applies.

    Reasons, in order: ``null_time``, ``bad_time``, ``null_country``,
    ``null_intensity``, ``null_cfe``. Repeated rows are each listed; rows
    that are only repeats, or only have a missing number, are not.
    """
    ts = parse_utc_time(F.col(RAW_TIME))
    reason = (
        F.when(F.col(RAW_TIME).isNull(), F.lit("null_time"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(F.col(RAW_COUNTRY).isNull(), F.lit("null_country"))
        .when(F.col(RAW_INTENSITY).isNull(), F.lit("null_intensity"))
        .when(F.col(RAW_CFE).isNull(), F.lit("null_cfe"))
    )
    return (
        raw.select(RAW_SOURCE_FILE, RAW_TIME, RAW_COUNTRY, RAW_INGESTED_AT, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def distinct_zone_readings(raw: DataFrame) -> DataFrame:
    """Valid raw rows once per equal (zone, parsed time, both structs).

    Flattened to ``zone_id, ts, carbon_intensity, cfe`` plus the calendar
    parts; the written country is not part of the identity.
    """
    valid = valid_raw_rows(raw.select(RAW_ZONE, RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE))
    distinct = valid.dropDuplicates([RAW_ZONE, "ts", RAW_INTENSITY, RAW_CFE])
    flat = distinct.select(
        F.col(RAW_ZONE).alias("zone_id"),
        F.col("ts"),
        F.col(RAW_INTENSITY).getField("member0").alias("carbon_intensity"),
        F.col(RAW_CFE).getField("member0").alias("cfe"),
    )
    return calendar_parts(flat)
