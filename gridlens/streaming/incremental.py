"""Yearly statistics kept up to date from each day's arrivals.

Each day's raw rows (by UTC date of ``ingested_at``) are merged as one
batch: new readings are stored (see ``gridlens.streaming.store``), their
sums, counts, minima and maxima per (country, year) are stored as that
day's partial state, and the day is recorded as done. A day already done
is skipped, so running it again changes nothing. What a merge stored before it
stopped midway has no done mark and is ignored, both when readings are compared
and when states are read. The yearly statistics are the fold of all partial
states, which stays small: one row per (country, year) and day.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.schemas import RAW_INGESTED_AT
from gridlens.streaming.store import (
    in_store_order,
    merge_batch,
    new_readings,
    read_partitioned,
    write_batch_partitions,
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("n_carbon_intensity", T.LongType(), True),
        T.StructField("sum_carbon_intensity", T.DoubleType(), True),
        T.StructField("min_carbon_intensity", T.DoubleType(), True),
        T.StructField("max_carbon_intensity", T.DoubleType(), True),
        T.StructField("n_cfe", T.LongType(), True),
        T.StructField("sum_cfe", T.DoubleType(), True),
        T.StructField("min_cfe", T.DoubleType(), True),
        T.StructField("max_cfe", T.DoubleType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)
DONE_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType(), True), T.StructField("batch", T.LongType(), True)]
)
MICROS_PER_DAY = 86_400_000_000


def ingest_day(col: str = RAW_INGESTED_AT):
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / MICROS_PER_DAY).cast("int"))


def batch_number(day: dt.date) -> int:
    """Batches are numbered by their last day, so later days get larger numbers."""
    return int(day.strftime("%Y%m%d"))


def day_batch(col: str = RAW_INGESTED_AT):
    """``batch_number`` of each row's ingestion day; 0 for rows without one."""
    day = ingest_day(col)
    return F.coalesce((F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long"), F.lit(0).cast("long"))


def done_days(spark: SparkSession, base: str) -> DataFrame | None:
    return read_partitioned(spark, f"{base}/done", DONE_SCHEMA)


def is_done(spark: SparkSession, base: str, day: dt.date) -> bool:
    done = done_days(spark, base)
    return done is not None and done.filter(F.col("day") == F.lit(day)).count() > 0


def partial_state(fresh: DataFrame) -> DataFrame:
    """Mergeable yearly state of each batch's new readings."""
    aggs = []
    for m in ("carbon_intensity", "cfe"):
        aggs += [
            F.count(m).alias(f"n_{m}"),
            F.sum(m).alias(f"sum_{m}"),
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
        ]
    return fresh.groupBy("country", "year", "batch").agg(*aggs)


def _merge(spark: SparkSession, raw_rows: DataFrame, batch: int, days: DataFrame, base: str) -> None:
    fresh = merge_batch(spark, raw_rows, batch, f"{base}/readings", marks=f"{base}/done")
    write_batch_partitions(partial_state(fresh), f"{base}/state", ("batch",))
    # Recorded last: a batch that failed before this point is simply run again.
    write_batch_partitions(days.withColumn("batch", F.lit(batch).cast("long")), f"{base}/done", ("batch",))


def apply_day(spark: SparkSession, raw: DataFrame, day: dt.date, base: str) -> bool:
    """Merge the rows ingested on ``day`` (UTC). Returns False when the day was already done."""
    if is_done(spark, base, day):
        return False
    # A range of instants, which reaches the scan.
    start = (day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    at = F.col(RAW_INGESTED_AT)
    rows = raw.filter((at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(start + MICROS_PER_DAY))))
    days = spark.createDataFrame([(day,)], "day date")
    _merge(spark, rows, batch_number(day), days, base)
    return True


def apply_history(spark: SparkSession, raw: DataFrame, base: str) -> None:
    """Merge every day not done yet in one pass.

    Each day gets its own state rows and done mark, as if the days were merged one
    by one in date order: a reading counts for the first day that delivered it.
    All are stored under one number of this run's own, so that a long history needs few files.
    """
    done = done_days(spark, base)
    merged = [] if done is None else [batch_number(r.day) if r.day else 0 for r in done.select("day").collect()]
    rows = raw.filter(~day_batch().isin(merged)) if merged else raw
    if rows.isEmpty():
        return
    batch = time.time_ns() // 1000
    number = F.lit(batch).cast("long")
    fresh = new_readings(spark, rows, f"{base}/readings", batch, f"{base}/done", day_batch()).persist()
    days = rows.select(ingest_day().alias("day")).distinct()
    write_batch_partitions(in_store_order(fresh, batch), f"{base}/readings", ("year", "month", "batch"))
    write_batch_partitions(partial_state(fresh).withColumn("batch", number), f"{base}/state", ("batch",))
    fresh.unpersist()
    # Recorded last: until then nothing of this run counts.
    write_batch_partitions(days.withColumn("batch", number), f"{base}/done", ("batch",))


def annual_stats_from_state(spark: SparkSession, base: str) -> DataFrame:
    """Yearly mean, minimum and maximum per (country, year) from all stored partial states."""
    state, done = read_partitioned(spark, f"{base}/state", STATE_SCHEMA), done_days(spark, base)
    if state is None or done is None:
        state = spark.createDataFrame([], STATE_SCHEMA)
    else:
        state = state.join(done.select("batch").distinct(), "batch", "left_semi")
    folded = state.groupBy("country", "year").agg(
        *[
            agg
            for m in ("carbon_intensity", "cfe")
            for agg in (
                F.sum(f"n_{m}").alias(f"n_{m}"),
                F.sum(f"sum_{m}").alias(f"sum_{m}"),
                F.min(f"min_{m}").alias(f"min_{m}"),
                F.max(f"max_{m}").alias(f"max_{m}"),
            )
        ]
    )
    cols = []
    for m in ("carbon_intensity", "cfe"):
        cols += [
            F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f"avg_{m}"),
            F.col(f"min_{m}"),
            F.col(f"max_{m}"),
        ]
    return folded.select("country", "year", *cols).orderBy("country", "year")
