"""Ingestion: source CSV files merged into the raw readings table.

Source files name their columns with punctuation (``Datetime (UTC)``,
``Carbon intensity gCO₂eq/kWh (direct)``); the raw table uses the same names
with every character other than a letter, digit or ``_`` replaced by ``_``.
A measure cell holds a number or a note such as ``n/a``; the raw table keeps
both as a two-member struct: the number in ``member0``, otherwise the text
in ``member1``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.labels import mapped
from gridlens.operators.quality import require_schema
from gridlens.schemas import (
    RAW_CFE,
    RAW_COUNTRY,
    RAW_INGESTED_AT,
    RAW_INTENSITY,
    RAW_RENEWABLE,
    RAW_SOURCE_FILE,
    RAW_TIME,
    RAW_ZONE,
    REQUIRED_RAW_SCHEMA,
)
from gridlens.sources.files import write_parquet
from gridlens.sources.text_files import parted_lines, underscored, with_layout

# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

MEASURE_COLUMNS = (RAW_INTENSITY, RAW_CFE, RAW_RENEWABLE)
KEPT_COLUMNS = (RAW_TIME, RAW_COUNTRY, RAW_INTENSITY, RAW_CFE)


def raw_column_name(header: str) -> str:
    """The raw-table name of a source header: punctuation and spaces become ``_``."""
    return re.sub(r"[^A-Za-z0-9_]", "_", header.strip())


def measure_struct(text: Column) -> Column:
    """A measure cell as ``struct<member0 double, member1 string>``; null stays null."""
    is_number = text.rlike(NUMBER_PATTERN)
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.struct(
            F.when(is_number, F.trim(text).cast("double")).alias("member0"),
            F.when(~is_number, text).alias("member1"),
        )
    )


def read_source_csv(
    spark: SparkSession, paths: str | Sequence[str], headers: Sequence[str], null_value: str = ""
) -> DataFrame:
    """Read source CSV files of one layout as text columns, named for the raw table.

    ``headers`` are the layout's column headers, in file order; every column
    is declared as text, so nothing is inferred. ``null_value`` is the text
    that stands for a missing cell. Each row carries the path of its file in
    ``source_file``.
    """
    schema = T.StructType([T.StructField(raw_column_name(h), T.StringType(), True) for h in headers])
    df = (
        spark.read.option("header", "true")
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    return df.withColumn(RAW_SOURCE_FILE, F.col("_metadata.file_path"))


def to_raw(text_rows: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Text columns of source files to the raw table's types.

    ``aliases`` maps a layout's raw-style names to the canonical ones (for
    example ``Datetime_UTC`` to ``Datetime__UTC_``). Measures become
    structs; columns a layout lacks are null.
    """
    renamed = text_rows
    for old, new in (aliases or {}).items():
        if old in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    cols = set(renamed.columns)

    def text(name: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast("string")

    return renamed.select(
        text(RAW_TIME).alias(RAW_TIME),
        text(RAW_COUNTRY).alias(RAW_COUNTRY),
        text(RAW_ZONE).alias(RAW_ZONE),
        *[measure_struct(text(m)).alias(m) for m in MEASURE_COLUMNS],
        text("Data_Source").alias("Data_Source"),
        text("Data_Estimated").try_cast("boolean").alias("Data_Estimated"),
        text("Data_Estimation_Method").alias("Data_Estimation_Method"),
        text(RAW_SOURCE_FILE).alias(RAW_SOURCE_FILE),
        F.current_timestamp().alias(RAW_INGESTED_AT),
    )


def keep_analysed_columns(raw: DataFrame) -> DataFrame:
    """The raw table reduced to time, country and the two analysed measures, unchanged."""
    require_schema(raw, REQUIRED_RAW_SCHEMA)
    return raw.select(*KEPT_COLUMNS)


def ingest_csv(spark: SparkSession, paths: str | Sequence[str], headers: Sequence[str], dest: str) -> DataFrame:
    """Merge source CSV files of one layout into a Parquet raw table (overwrite); return it."""
    raw = keep_analysed_columns(to_raw(read_source_csv(spark, paths, headers)))
    write_parquet(raw, dest)
    return spark.read.parquet(dest)


def text_of_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every file under ``folder`` as one row: ``source_file`` and its whole ``content``."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return reader.text(folder, wholetext=True).select(F.col("_metadata.file_path").alias(RAW_SOURCE_FILE), F.col("value").alias("content"))


def lines_of_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every line of the files under ``folder``, large files in several parts, each read by a task of its own.

    Columns: ``source_file``, ``block`` (where the line's part of the file starts), ``place`` (unique, rising
    within a part) and ``line``. Lines end in LF or CRLF.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias(RAW_SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each file of ``lines_of_files``: ``source_file``, ``place`` and the line as ``content``."""
    by_part = lines.groupBy(RAW_SOURCE_FILE, "block").agg(F.min("place").alias("place"))
    places = by_part.groupBy(RAW_SOURCE_FILE).agg(F.min_by("place", "block").alias("place")).select("place")
    return lines.join(F.broadcast(places), "place", "left_semi").select(RAW_SOURCE_FILE, "place", F.col("line").alias("content"))


def ingest_mixed_layouts(
    spark: SparkSession,
    folder: str,
    dest: str,
    aliases: Mapping[str, str] | None = None,
    glob: str = "*.csv",
    null_value: str = "",
) -> DataFrame:
    """Merge source CSV files with differing headers into one Parquet raw table (overwrite).

    Every file is read by its own header, its first line that is not blank; ``aliases`` maps other names of the needed
    columns to the raw ones. A column that a file lacks is null. Files are read line by line, so their size does not
    matter; only where each file has its columns, one small row for each, is sent to all tasks.
    """
    lines = lines_of_files(spark, folder, glob)
    if lines.isEmpty():
        raise ValueError(f"no source files matching {glob!r} under {folder}")
    lines = lines.where(F.col("line").rlike(r"\S"))
    meant = {raw_column_name(old).lower(): raw_column_name(new).lower() for old, new in (aliases or {}).items()}
    laid_out = with_layout(first_lines(lines), KEPT_COLUMNS, lambda name: mapped(underscored(name), meant))
    layouts = laid_out.select(RAW_SOURCE_FILE, F.col("place").alias("header_place"), "fields", "places")
    records = lines.join(F.broadcast(layouts), RAW_SOURCE_FILE).where("place != header_place")
    rows = parted_lines(records, KEPT_COLUMNS, null_value=null_value)
    measures = {m: measure_struct(F.col(m)) for m in (RAW_INTENSITY, RAW_CFE)}
    write_parquet(keep_analysed_columns(rows.withColumns(measures)), dest)
    return spark.read.parquet(dest)
