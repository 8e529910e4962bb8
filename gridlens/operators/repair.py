"""Repairing raw rows that cleaning would lose or file under a misspelt country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.timeparts import parse_utc_time
from gridlens.schemas import RAW_CFE, RAW_COUNTRY, RAW_INGESTED_AT, RAW_INTENSITY, RAW_SOURCE_FILE, RAW_TIME, RAW_ZONE

DAY_FIRST_PATTERN = r"\A\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"
DECIMAL_PATTERN = r"\A\s*([+-]?[0-9]+(?:[.,][0-9]+)?)\s*\z"


def parse_day_first_time(text: Column) -> Column:
    """UTC time written ``DD/MM/YYYY HH:MM``; null for anything else and for impossible dates."""
    part = lambda at, n: F.substring(text, at, n)
    iso = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), F.lit(" "), part(12, 5), F.lit(":00"))
    return F.when(text.rlike(DAY_FIRST_PATTERN), iso).try_cast("timestamp_ntz")


def number_in_text(text: Column) -> Column:
    """The number a text consists of, with a point or a comma before its decimals; null if it is anything else."""
    digits = F.nullif(F.regexp_extract(text, DECIMAL_PATTERN, 1), F.lit(""))
    return F.translate(digits, ",", ".").try_cast("double")


def repaired_fields(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Every raw row as ``delivered``, with its repaired fields, whether it ``needed`` a repair, and why it still can't be used.

    The country is that of the row's zone; a zone not in ``zones`` keeps what is written. ``reason`` is the first of ``null_time``,
    ``bad_time``, ``null_country``, ``null_intensity`` and ``null_cfe`` that applies, null for usable rows.
    """
    places = zones.select(F.col("zone_id").alias("place"), F.col("country").alias("place_country"))
    time, regular = F.col(RAW_TIME), parse_utc_time(F.col(RAW_TIME))
    located = raw.join(places, F.col(RAW_ZONE) == F.col("place"), "left")
    measures = {"carbon_intensity": F.col(RAW_INTENSITY), "cfe": F.col(RAW_CFE)}
    from_text = {name: F.when(m["member0"].isNull(), number_in_text(m["member1"])) for name, m in measures.items()}
    country = F.when(F.col("place").isNotNull(), F.col("place_country")).otherwise(F.col(RAW_COUNTRY))
    fields = located.select(
        F.col(RAW_ZONE).alias("zone_id"),
        F.coalesce(regular, parse_day_first_time(time)).alias("ts"),
        country.alias("country"),
        *[F.coalesce(m["member0"], from_text[name]).alias(name) for name, m in measures.items()],
        (regular.isNull() | ~country.eqNullSafe(F.col(RAW_COUNTRY)) | from_text["carbon_intensity"].isNotNull() | from_text["cfe"].isNotNull()).alias("needed"),
        F.struct(RAW_ZONE, RAW_SOURCE_FILE, RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE, RAW_INGESTED_AT).alias("delivered"),
    )
    reason = (
        F.when(F.col("delivered")[RAW_TIME].isNull(), "null_time")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("country").isNull(), "null_country")
        .when(F.col("delivered")[RAW_INTENSITY].isNull(), "null_intensity")
        .when(F.col("delivered")[RAW_CFE].isNull(), "null_cfe")
    )
    return fields.withColumn("reason", reason)


def repaired_readings(fields: DataFrame) -> DataFrame:
    """One row per distinct usable reading; ``repaired`` if no row delivered it as it is."""
    values = ("zone_id", "ts", "country", "carbon_intensity", "cfe")
    return fields.where(F.col("reason").isNull()).groupBy(*values).agg(F.bool_and("needed").alias("repaired"))


def beyond_repair(fields: DataFrame) -> DataFrame:
    """The raw rows that stay unusable, as delivered, each with its reason."""
    return fields.where(F.col("reason").isNotNull()).select("delivered.*", "reason")
