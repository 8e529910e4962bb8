"""Column functions for reading times and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two accepted ways of writing a UTC reading hour.
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_UTC_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def parse_utc_time(text: Column) -> Column:
    """Parse reading-time text into a zone-less UTC ``timestamp_ntz``.

    Accepts exactly ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ``.
    Anything else, impossible dates (``2023-02-30``) included, gives null.
    The result never depends on the session time zone.
    """
    normalized = F.when(text.rlike(PLAIN_TIME_PATTERN), text).when(
        text.rlike(ISO_UTC_TIME_PATTERN),
        F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8)),
    )
    return normalized.try_cast("timestamp_ntz")


def calendar_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add integer ``year``, ``month``, ``day`` (of month) and ``hour`` of ``ts``."""
    col = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(col).cast("int"),
            "month": F.month(col).cast("int"),
            "day": F.dayofmonth(col).cast("int"),
            "hour": F.hour(col).cast("int"),
        }
    )


def period_start(df: DataFrame, default_year: int = 2021, default_month: int = 1) -> Column:
    """First instant of the row's month, from its ``year`` and ``month`` columns.

    A table without a ``year`` column stands for ``default_year`` and one
    without a ``month`` column for ``default_month``.
    """
    year = F.col("year").cast("int") if "year" in df.columns else F.lit(default_year)
    month = F.col("month").cast("int") if "month" in df.columns else F.lit(default_month)
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def year_epoch_millis(year: Column) -> Column:
    """Epoch milliseconds of 1 January of ``year`` at 00:00 UTC."""
    return F.unix_millis(
        F.make_timestamp(year.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    )
