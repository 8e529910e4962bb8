"""Reading benchmark timing logs: many small CSV files read as one table.

Each row is tagged with the path of the file it came from, so the storage
format and executor count named in the file name can be recovered. Files
that cannot be read (corrupt, or with other columns) are skipped, and
``unread_files`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.clean import coerce_numeric
from gridlens.sources.text_files import file_fault, file_records, overfull, with_layout

# Columns of one timing log file.
RUN_LOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType(), True),
        T.StructField("query_type", T.StringType(), True),
        T.StructField("execution_time_sec", T.DoubleType(), True),
        T.StructField("num_executors", T.IntegerType(), True),
    ]
)


def read_run_logs(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """All timing log files under ``folder`` (recursively) as one table with ``file_name``.

    Files whose header does not name the log columns, or that fail to
    decode, are skipped instead of failing the job.
    """
    return (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("ignoreCorruptFiles", "true")
        .option("mode", "PERMISSIVE")
        .schema(RUN_LOG_FILE_SCHEMA)
        .csv(folder)
        .select(F.col("_metadata.file_path").alias("file_name"), *RUN_LOG_FILE_SCHEMA.fieldNames())
    )


def unread_files(spark: SparkSession, folder: str, logs: DataFrame, glob: str = "*.csv") -> DataFrame:
    """Files under ``folder`` that gave no rows in ``logs`` (skipped, or holding only a header).

    Only file paths are listed; file contents are not read here.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(F.col("path").alias("file_name"))
    )
    # Reading a data column makes every file go through the header check; a
    # projection of the path alone would let a file with other columns pass.
    read = logs.filter(F.col("query_name").isNotNull()).select("file_name").distinct()
    return listed.join(read, "file_name", "left_anti")


def judged_logs(files: DataFrame) -> DataFrame:
    """Log files held as text (``file_name``, ``content``), each with the ``reason`` why it is unreadable, or null.

    A file is unreadable as a whole without text, without one of the log columns, or with a record that has more fields than the header.
    """
    laid_out = with_layout(files, RUN_LOG_FILE_SCHEMA.fieldNames())
    return laid_out.withColumn("reason", F.coalesce(file_fault(), F.when(overfull(), F.lit("record with too many fields"))))


def logs_from_text(judged: DataFrame) -> DataFrame:
    """The records of readable ``judged_logs`` as one table with ``file_name``; those without a time or an executor count are left out."""
    fields = RUN_LOG_FILE_SCHEMA.fields
    records = file_records(judged.where("reason is null"), [f.name for f in fields], ["file_name"])
    timed = coerce_numeric(records, ["execution_time_sec", "num_executors"])
    return timed.select("file_name", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
