"""Reshaping results for dashboards and key-value stores.

A result row becomes time-series points: text columns become tags, each
non-null number becomes a float field, and the time is the first day of the
row's year and month. Points can be filtered as dashboard panels do,
pivoted back to wide rows, regrouped into series, or written as line
protocol for a time-series store. Rows can also become keyed records with
every value as text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.text import double_text
from gridlens.functions.timeparts import period_start, year_epoch_millis

POINT_COLUMNS = ("measurement", "time", "tags", "field", "value")
POINTS_SCHEMA = T.StructType(
    [
        T.StructField("measurement", T.StringType(), False),
        T.StructField("time", T.TimestampNTZType(), True),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def string_tags(df: DataFrame) -> Column:
    """Map of every string column's name to its value, leaving out nulls."""
    names = _string_columns(df)
    if not names:
        return F.create_map().cast("map<string,string>")
    pairs = F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))])
    return F.map_filter(pairs, lambda k, v: v.isNotNull())


def to_points(df: DataFrame, measurement: str, default_year: int = 2021) -> DataFrame:
    """One point per (row, numeric column) with a non-null value.

    Columns: measurement, time (first day of the row's year and month; a
    table without a year column uses ``default_year``, without a month
    column January), tags (string columns), field (column name) and value
    (the number as a double). Numeric keys such as year become fields.
    """
    numeric = _numeric_columns(df)
    base = df.select(
        F.lit(measurement).alias("measurement"),
        period_start(df, default_year=default_year).alias("time"),
        string_tags(df).alias("tags"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
    )
    if not numeric:
        return df.sparkSession.createDataFrame([], POINTS_SCHEMA)
    long = base.unpivot(["measurement", "time", "tags"], numeric, "field", "value")
    return long.filter(F.col("value").isNotNull()).select(*POINT_COLUMNS)


def filter_points(
    points: DataFrame,
    measurement: str | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    fields: Sequence[str] | None = None,
    tags: Mapping[str, Sequence[str]] | None = None,
    months_back: int | None = None,
) -> DataFrame:
    """Points of one measurement in ``[start, stop)``, with a listed field and tag values.

    Each tag key must hold one of its listed values (AND across keys, OR
    within a key), compared exactly. A range is always given by explicit
    bounds; a relative range, of ``months_back`` calendar months, is measured back from an explicit ``stop``.
    """
    cond = F.lit(True)
    if months_back is not None:
        cond = cond & (F.col("time") >= F.lit(stop).cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.lit(months_back)))
    if measurement is not None:
        cond = cond & (F.col("measurement") == measurement)
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start).cast("timestamp_ntz"))
    if stop is not None:
        cond = cond & (F.col("time") < F.lit(stop).cast("timestamp_ntz"))
    if fields is not None:
        cond = cond & F.col("field").isin(list(fields))
    for key, values in (tags or {}).items():
        cond = cond & F.col("tags").getItem(key).isin(list(values))
    return points.filter(cond)


def pivot_points(points: DataFrame, tag_keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Long points to wide rows: one row per (time, tag values), one column per field.

    A cell holds the greatest value among points sharing time, tags and
    field, and is null when there is none. Listing ``fields`` lets Spark
    plan the pivot without a pass to discover them.
    """
    keyed = points.select("time", *[F.col("tags").getItem(k).alias(k) for k in tag_keys], "field", "value")
    return keyed.groupBy("time", *tag_keys).pivot("field", list(fields)).agg(F.max("value"))


def group_series(points: DataFrame, tag_key: str) -> DataFrame:
    """One series per (field, tag value): all its (time, value) points, sorted by time then value.

    Nothing is dropped or merged. A series holds one point per period of
    its field and tag, e.g. one per month, so its size is set by the
    calendar rather than by the data volume.
    """
    keyed = points.select("field", F.col("tags").getItem(tag_key).alias(tag_key), "time", "value")
    return keyed.groupBy("field", tag_key).agg(
        F.sort_array(F.collect_list(F.struct("time", "value"))).alias("series")
    )


def _escape_key(col: Column) -> Column:
    return F.regexp_replace(col, r"([ ,=\\])", r"\\$1")


def to_line_protocol(points: DataFrame) -> DataFrame:
    """Points as time-series store lines: ``measurement,tag=v field=value epoch_ns``.

    Spaces, commas, equals signs and backslashes in names and tag values are
    escaped; tags are written in key order.
    """
    tag_text = F.array_join(
        F.transform(
            F.array_sort(F.map_entries("tags")),
            lambda e: F.concat(_escape_key(e["key"]), F.lit("="), _escape_key(e["value"])),
        ),
        ",",
    )
    instant = F.make_timestamp(
        F.year("time"), F.month("time"), F.dayofmonth("time"),
        F.hour("time"), F.minute("time"), F.second("time"), F.lit("UTC"),
    )
    head = F.when(tag_text == "", _escape_key(F.col("measurement"))).otherwise(
        F.concat(_escape_key(F.col("measurement")), F.lit(","), tag_text)
    )
    line = F.concat(
        head, F.lit(" "), _escape_key(F.col("field")), F.lit("="), double_text(F.col("value")),
        F.lit(" "), (F.unix_micros(instant) * 1000).cast("string"),
    )
    return points.select(line.alias("value"))


def write_points(points: DataFrame, path: str) -> None:
    """Deliver points to a time-series store's bulk-load folder as line-protocol text (overwrite)."""
    to_line_protocol(points).write.mode("overwrite").text(path)


def to_keyed_records(df: DataFrame, prefix: str, key_cols: Sequence[str]) -> DataFrame:
    """One record per row: ``key`` = prefix and key values joined by ``:``, ``fields`` = columns as text.

    Keys depend on values, not on row position. Numbers are rendered in a
    form that reads back to the same value and nulls are left out. With a
    ``year`` column, ``@timestamp`` holds the epoch milliseconds of
    1 January of that year at 00:00 UTC.
    """
    key = F.concat_ws(":", F.lit(prefix), *[F.col(c).cast("string") for c in key_cols])
    pairs = []
    for f in df.schema.fields:
        text = double_text(F.col(f.name)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name).cast("string")
        pairs += [F.lit(f.name), text]
    if "year" in df.columns:
        pairs += [F.lit("@timestamp"), year_epoch_millis(F.col("year")).cast("string")]
    fields = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return df.select(key.alias("key"), fields.alias("fields"))


def write_keyed_records(records: DataFrame, path: str) -> None:
    """Deliver keyed records to a key-value store's bulk-load folder as JSON lines (overwrite)."""
    records.write.mode("overwrite").json(path)
