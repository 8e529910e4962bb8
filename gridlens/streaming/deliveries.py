"""Delivered source files brought into a stored readings table.

The table lies under a base folder:

- ``readings``: cleaned readings by (year, month, batch);
- ``files``: the ledger, one row for each file taken in, with the reason if it was set aside;
- ``records``: records that could not be parted into fields, with the reason;
- ``quarantine``: records that cleaning rejects, with the reason.

Every load is a batch. The ledger is written last, and readers take only
batches that it names, so a load that stops midway changes nothing and is simply run again. Files already
in the ledger (same path and content) are passed over.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.schemas import RAW_CFE, RAW_COUNTRY, RAW_INGESTED_AT, RAW_INTENSITY, RAW_SOURCE_FILE, RAW_TIME
from gridlens.sources.ingest import KEPT_COLUMNS, measure_struct
from gridlens.sources.text_files import file_fault, file_records, underscored, with_layout
from gridlens.streaming.store import merge_batch, read_partitioned, stored_readings, write_batch_partitions

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("digest", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)


def new_batch() -> int:
    """A number no earlier load has, so that what a stopped load left behind is never taken for another's."""
    return time.time_ns() // 1000


def loaded_files(spark: SparkSession, base: str) -> DataFrame:
    """The ledger: every file taken in so far, with the reason if it was set aside."""
    ledger = read_partitioned(spark, f"{base}/files", LEDGER_SCHEMA)
    return spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger


def records_of(files: DataFrame) -> DataFrame:
    """Records of readable files (see ``with_layout``) as text columns of the raw table, with ``surplus``."""
    readable = files.where(file_fault().isNull())
    return file_records(readable, KEPT_COLUMNS, [RAW_SOURCE_FILE, "delivered_at"])


def to_raw_rows(records: DataFrame) -> DataFrame:
    """Records as raw rows; the time of delivery is their time of ingestion."""
    return records.select(
        RAW_TIME, RAW_COUNTRY, measure_struct(F.col(RAW_INTENSITY)).alias(RAW_INTENSITY), measure_struct(F.col(RAW_CFE)).alias(RAW_CFE),
        RAW_SOURCE_FILE, F.col("delivered_at").alias(RAW_INGESTED_AT),
    )


def load_files(spark: SparkSession, files: DataFrame, base: str) -> bool:
    """Bring new files (``source_file``, ``delivered_at``, ``content``) into the table; False if there were none.

    Files without text or without a needed column are set aside whole, and so are records with more or fewer fields than their header. A
    reading that is stored already, or comes in several files, is kept once.
    """
    batch = new_batch()
    number = F.lit(batch).cast("long")
    digest = F.sha2(F.coalesce("content", F.lit("")), 256)
    known = loaded_files(spark, base).select("source_file", "digest").distinct()
    fresh = files.withColumn("digest", digest).join(known, ["source_file", "digest"], "left_anti")
    if fresh.isEmpty():
        return False
    laid_out = with_layout(fresh, KEPT_COLUMNS, underscored)
    records = records_of(laid_out)
    uneven = records.where("surplus <> 0").select(
        "source_file", "record", "line", F.when(F.col("surplus") > 0, "too many fields").otherwise("too few fields").alias("reason"), number.alias("batch")
    )
    write_batch_partitions(uneven, f"{base}/records", ("batch",))
    raw = to_raw_rows(records.where("surplus = 0")).persist()  # a merge reads its rows several times
    merge_batch(spark, raw, batch, f"{base}/readings", f"{base}/quarantine", f"{base}/files")
    raw.unpersist()
    ledger = laid_out.select("source_file", "digest", "delivered_at", file_fault().alias("reason"), number.alias("batch"))
    write_batch_partitions(ledger, f"{base}/files", ("batch",))
    return True


def load_history(spark: SparkSession, raw: DataFrame, base: str, name: str) -> bool:
    """Bring a table of raw rows into the stored readings under a name of its own; False if that name was loaded before."""
    if not loaded_files(spark, base).where(F.col("source_file") == name).isEmpty():
        return False
    batch = new_batch()
    merge_batch(spark, raw, batch, f"{base}/readings", f"{base}/quarantine", f"{base}/files")
    write_batch_partitions(spark.createDataFrame([(name, None, None, None, batch)], LEDGER_SCHEMA), f"{base}/files", ("batch",))
    return True


def delivered_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings of all finished loads."""
    return stored_readings(spark, f"{base}/readings", f"{base}/files")


def records_set_aside(spark: SparkSession, base: str) -> DataFrame:
    """Records that could not be parted into their header's fields: (source_file, record, line, reason)."""
    schema = "source_file string, record int, line string, reason string, batch long"
    rows = read_partitioned(spark, f"{base}/records", schema)
    if rows is None:
        return spark.createDataFrame([], schema).drop("batch")
    return rows.join(loaded_files(spark, base).select("batch").distinct(), "batch", "left_semi").drop("batch")
