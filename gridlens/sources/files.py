"""Readers and writers for the three storage formats, and result export.

Tables are written in parallel, one file per task, and always overwrite
their destination. Only small results go through one task (``export_result``).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark ships Avro support as a module that is addressed by its class name
# when the short name is not registered on the classpath.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV options that keep every microsecond of a timestamp, keep leading and
# trailing spaces of text, and tell null (written \N) from empty text
# (written "") when a table is written and read back.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "nullValue": "\\N",
}

FORMATS = ("parquet", "csv", "avro")


def table_path(folder: str, name: str) -> str:
    """Path of a one-file Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def scan_csv(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None, strict: bool = True
) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` the columns are declared, and with ``strict`` a file whose
    header names differ from the schema is rejected instead of being read by
    position. Without ``schema`` the types are inferred.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false" if strict else "true")
    return reader.csv(path if isinstance(path, str) else list(path))


def scan_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an Avro table."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table stored as ``parquet``, ``csv`` or ``avro``."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if schema else df
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    if fmt == "avro":
        return scan_avro(spark, path, schema)
    raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write (overwrite) a Parquet table, optionally one folder per partition value."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write (overwrite) a CSV table with a header, keeping microseconds."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_avro(df: DataFrame, path: str) -> None:
    """Write (overwrite) an Avro table."""
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def write_table(df: DataFrame, path: str, fmt: str) -> None:
    """Write (overwrite) a table in ``parquet``, ``csv`` or ``avro``."""
    if fmt == "parquet":
        write_parquet(df, path)
    elif fmt == "csv":
        write_csv(df, path)
    elif fmt == "avro":
        write_avro(df, path)
    else:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")


def convert_format(spark: SparkSession, src: str, dest: str, fmt: str) -> None:
    """Rewrite the Parquet table at ``src`` as ``fmt`` at ``dest``."""
    write_table(spark.read.parquet(src), dest, fmt)


def export_result(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a small result as exactly one CSV data file, with a header, in order.

    The rows are sorted inside the single task that writes the file, so the
    file keeps the result order. Meant for reports, not for tables: the
    whole result passes through one task. An empty result gives a file that
    holds only the header.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new shared folder and read it back, so that later steps do not compute it again."""
    path = work_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``, so every executor can reach it."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that store tables need a folder shared by all executors"
        )
    return f"{base.rstrip('/')}/gridlens"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for a job's written tables, below the session's shared folder."""
    return f"{_shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def fixed_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder for what job ``name`` delivers from ``tables_dir``: always the same, so a rerun replaces the delivery before it."""
    return f"{_shared_dir(spark)}/{name}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
