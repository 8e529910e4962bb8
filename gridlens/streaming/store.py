"""Idempotent merges of arriving raw rows into stored tables.

Arriving rows are cleaned by the readings rules. A reading already stored
(equal time, country and both measure structs) is not stored again,
whenever it arrives. Every merge is labelled by a batch number and writes
only partitions that carry that number, with dynamic partition overwrite,
so running a batch again (after a failure, or on purpose) rewrites the
same partitions with the same rows instead of adding them twice.

Stored readings are partitioned by (year, month, batch). A merge compares
new rows only with the months it touches, so its cost follows the batch,
not the history.

A job that records finished batches in a table of its own passes that table as
``marks``. Rows of batches that it does not name come from merges that stopped
midway; they are neither compared with nor read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridlens.functions.timeparts import calendar_parts
from gridlens.operators.clean import is_valid_raw, quarantine, with_parsed_time
from gridlens.schemas import (
    RAW_CFE,
    RAW_COUNTRY,
    RAW_INGESTED_AT,
    RAW_INTENSITY,
    RAW_SOURCE_FILE,
    RAW_TIME,
    READINGS_COLUMNS,
)

# Stored readings: the readings columns plus the text members of both
# measures, which are part of a reading's identity.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("carbon_intensity", T.DoubleType(), True),
        T.StructField("cfe", T.DoubleType(), True),
        T.StructField("intensity_note", T.StringType(), True),
        T.StructField("cfe_note", T.StringType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)
IDENTITY = ("ts", "country", "carbon_intensity", "cfe", "intensity_note", "cfe_note")

# What a merge reads of the raw rows. A stream reads all its columns anew for every step of a batch, so it should have no others.
MERGED_COLUMNS = (RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE, RAW_SOURCE_FILE, RAW_INGESTED_AT)

# So many readings are sent to all tasks, or compared and written by one task, without harm.
FEW_ARRIVALS = 500_000


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A partitioned table with a declared schema, or ``None`` if nothing is stored yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_finished(spark: SparkSession, store: str, marks: str | None) -> DataFrame | None:
    """The stored readings, with ``marks`` only those of batches named there."""
    stored = read_partitioned(spark, store, STORE_SCHEMA)
    if stored is None or marks is None:
        return stored
    finished = read_partitioned(spark, marks, T.StructType([STORE_SCHEMA["batch"]]))
    return None if finished is None else stored.join(finished.distinct(), "batch", "left_semi")


def write_batch_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace exactly the partitions ``df`` has rows for; others are left alone."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def valid_arrivals(raw: DataFrame, batch: Column | None = None) -> DataFrame:
    """Arriving raw rows that cleaning keeps, with the columns of a reading's identity and ``batch``; repeats stay."""
    number = F.lit(None).cast("long") if batch is None else batch
    parsed = with_parsed_time(raw.select(RAW_COUNTRY, RAW_TIME, RAW_INTENSITY, RAW_CFE, number.alias("batch")))
    return parsed.filter(is_valid_raw()).select(
        "ts",
        F.col(RAW_COUNTRY).alias("country"),
        F.col(RAW_INTENSITY).getField("member0").alias("carbon_intensity"),
        F.col(RAW_CFE).getField("member0").alias("cfe"),
        F.col(RAW_INTENSITY).getField("member1").alias("intensity_note"),
        F.col(RAW_CFE).getField("member1").alias("cfe_note"),
        "batch",
    )


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Arriving raw rows that cleaning keeps, as store rows without a batch (once per identity)."""
    return calendar_parts(valid_arrivals(raw).select(*IDENTITY).distinct())


def in_months(months: list[tuple[int, int]]):
    """True for rows of the listed (year, month) partitions."""
    return (F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months])


def months_with_few(counts: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """The months with the fewest arrivals, as many as hold at most ``FEW_ARRIVALS`` together."""
    few, total = [], 0
    for month in sorted(counts, key=lambda m: (counts[m], m)):
        total += counts[month]
        if total > FEW_ARRIVALS:
            break
        few.append(month)
    return few


def _same_reading(a: DataFrame, b: DataFrame) -> list[Column]:
    # Time and country are never null in cleaned readings.
    return [a[c] == b[c] for c in IDENTITY[:2]] + [a[c].eqNullSafe(b[c]) for c in IDENTITY[2:]]


def _rows_per_day(raw: DataFrame) -> list[tuple[int, int, int, int]]:
    """(year, month, day, rows) of every calendar day that arriving times start with, valid or not."""
    # Both accepted ways of writing a time start with the date, so the times need not be parsed.
    texts = raw.groupBy(F.substring(RAW_TIME, 1, 10).alias("text")).agg(F.count(F.lit(1)).alias("rows"))
    dates = texts.filter(F.col("text").rlike(r"^\d{4}-\d{2}-\d{2}$")).select(F.col("text").try_cast("date").alias("date"), "rows")
    return [tuple(r) for r in dates.dropna().select(F.year("date"), F.month("date"), F.dayofmonth("date"), "rows").collect()]


def _deal_by_month(readings: DataFrame, counts: dict[tuple[int, int], int]) -> DataFrame:
    """Readings with their task in ``part``: one for each month, or for each ``FEW_ARRIVALS`` rows or so of a large month."""
    first, parts, total = [], [], 0
    for (year, month), rows in sorted(counts.items()):
        tasks = -(-rows // FEW_ARRIVALS)
        first += [F.lit(year * 100 + month), F.lit(total)]
        parts += [F.lit(year * 100 + month), F.lit(tasks)]
        total += tasks
    if not total:
        return readings.withColumn("part", F.lit(0)).repartitionById(1, "part")
    month = F.year("ts") * 100 + F.month("ts")
    # A large month is cut into stretches of equal length, by the hours since its start.
    hour = (F.dayofmonth("ts") - 1) * 24 + F.hour("ts")
    part = F.create_map(*first)[month] + F.floor(hour * F.create_map(*parts)[month] / (31 * 24))
    return readings.withColumn("part", part.cast("int")).repartitionById(total, "part")


def new_readings(
    spark: SparkSession, raw: DataFrame, store: str, batch: int, marks: str | None = None, number: Column | None = None,
    days: list[tuple[int, int, int, int]] | None = None,
) -> DataFrame:
    """Cleaned readings of arriving raw rows whose identity is not stored by another (finished) batch than ``batch``.

    They come dealt out for writing by month. Arrivals are moved once: repeats among them and
    readings stored before meet in the task that writes their month. Only the (year, month) partitions and days
    the arrivals touch are read. Late arrivals touch many old months with few rows each; the history of
    those months is first narrowed to identities that arrive again, without moving it. Rows the same batch stored
    in an earlier attempt are ignored, so the answer does not change when a batch runs again.

    ``number`` numbers the rows of several batches; a reading then carries the smallest number it came with.
    ``days`` are the (year, month, day, rows) of the arrivals, where the caller has counted them; else they are counted here.
    """
    if days is None:
        days = _rows_per_day(raw)
    counts: dict[tuple[int, int], int] = {}
    for year, month, _, rows in days:
        counts[year, month] = counts.get((year, month), 0) + rows
    readings = valid_arrivals(raw, number).withColumn("known", F.lit(False))
    stored = read_finished(spark, store, marks)
    if stored is not None and counts:
        few = months_with_few(counts)
        many = sorted(set(counts) - set(few))
        # Months prune partitions; days let the scan skip row groups, which are
        # written in time order.
        history = stored.filter((F.col("batch") != batch) & F.col("day").isin(sorted({day for _, _, day, _ in days})))
        old = history.filter(in_months(few)).select(*IDENTITY)
        late = raw.filter(F.substring(RAW_TIME, 1, 7).isin([f"{y:04d}-{m:02d}" for y, m in few]))
        late = F.broadcast(valid_arrivals(late).select(*IDENTITY))
        known = old.join(late, _same_reading(old, late), "left_semi")
        if many:
            compared = history.filter(in_months(many))
            for r in compared.groupBy("year", "month").count().collect():
                counts[r.year, r.month] += r["count"]
            known = known.unionByName(compared.select(*IDENTITY))
        readings = readings.unionByName(known.withColumns({"batch": F.lit(None).cast("long"), "known": F.lit(True)}))
    met = _deal_by_month(readings, counts).groupBy("part", *IDENTITY).agg(F.min("batch").alias("batch"), F.max("known").alias("known"))
    return calendar_parts(met.filter(~F.col("known"))).select(*STORE_SCHEMA.fieldNames())


def in_store_order(readings: DataFrame, batch: int) -> DataFrame:
    """New readings under their batch number, each task's in the order in which they are stored."""
    return readings.withColumn("batch", F.lit(batch).cast("long")).sortWithinPartitions("year", "month", "batch", "ts")


def merge_batch(
    spark: SparkSession, raw_batch: DataFrame, batch: int, store: str, quarantine_path: str | None = None, marks: str | None = None,
    days: list[tuple[int, int, int, int]] | None = None,
) -> DataFrame:
    """Merge one batch of arriving raw rows into the stored readings; return its new rows, as they are stored.

    Rows that cleaning rejects go to ``quarantine_path`` under the batch number. ``days`` are as for ``new_readings``.
    """
    number = F.lit(batch).cast("long")
    if quarantine_path is not None:
        write_batch_partitions(quarantine(raw_batch).withColumn("batch", number), quarantine_path, ("batch",))
    fresh = new_readings(spark, raw_batch, store, batch, marks, days=days)
    write_batch_partitions(in_store_order(fresh, batch), store, ("year", "month", "batch"))
    return read_partitioned(spark, store, STORE_SCHEMA).filter(F.col("batch") == number)


def stored_readings(spark: SparkSession, store: str, marks: str | None = None) -> DataFrame:
    """The stored readings in the readings layout."""
    stored = read_finished(spark, store, marks)
    if stored is None:
        return spark.createDataFrame([], T.StructType([f for f in STORE_SCHEMA.fields if f.name in READINGS_COLUMNS]))
    return stored.select(*READINGS_COLUMNS)
