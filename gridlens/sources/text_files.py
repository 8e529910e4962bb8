"""CSV files held as text, one file per row, read by each file's own header.

Delivered files name and order their columns differently, so no one schema fits
them all. Here every line is parted into fields by built-in functions, and needed columns
are found by name in the file's header. All files are read in one pass; none of
them, nor a list of them, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field with the comma before it; commas inside double quotes do not part fields.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)'


def csv_fields(line: Column) -> Column:
    """The fields of a line, without the double quotes around them."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    quoted = lambda f: F.replace(F.regexp_replace(f, r'(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.startswith('"'), quoted(f)).otherwise(f))


def underscored(name: Column) -> Column:
    """A header in lower case with ``_`` for every character other than a letter A-Z or a digit."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", "_"))


def with_layout(files: DataFrame, needed: Sequence[str], name_of: Callable[[Column], Column] = lambda c: c, content: str = "content") -> DataFrame:
    """Add each file's ``lines`` (blank ones left out), ``header`` (the first), ``fields`` (their number in it),
    ``places`` (where each needed column stands, from 1; 0 if absent) and ``missing`` (absent columns, in ascending order).

    Lines end in LF or CRLF. ``name_of`` is applied to header names and needed names alike before they are compared. A file without text has an empty header.
    """
    lines = F.filter(F.split(F.coalesce(F.col(content), F.lit("")), "\r?\n"), lambda x: x.rlike(r"\S"))
    named = files.withColumn("lines", lines).withColumn("header", F.coalesce(F.get("lines", F.lit(0)), F.lit("")))
    names = csv_fields(F.col("header"))
    placed = named.withColumn("fields", F.when(F.col("header") == "", 0).otherwise(F.size(names))).withColumn("names", F.transform(names, name_of))
    places = F.array(*[F.array_position("names", name_of(F.lit(c))).cast("int") for c in needed])
    absent = [F.when(~F.array_contains("names", name_of(F.lit(c))), F.lit(c)) for c in sorted(needed)]
    return placed.withColumn("places", places).withColumn("missing", F.array_compact(F.array(*absent))).drop("names")


def file_fault() -> Column:
    """Why a file of ``with_layout`` cannot be read; null if it can."""
    return F.when(F.col("header") == "", F.lit("no text")).when(
        F.size("missing") > 0, F.concat(F.lit("no column "), F.array_join("missing", ", "))
    )


def overfull() -> Column:
    """True if a record of a ``with_layout`` file has more fields than the header."""
    return F.exists("lines", lambda line: F.size(csv_fields(line)) > F.col("fields"))


def file_records(files: DataFrame, needed: Sequence[str], keep: Sequence[str] = (), null_value: str = "") -> DataFrame:
    """One row per line after the header of ``with_layout`` files: ``keep``, ``record`` (from 1), ``line``, ``surplus`` and the needed columns.

    ``surplus`` is how many fields the record has more than the header, negative if fewer. Missing fields are null, and those holding ``null_value``.
    """
    rows = files.select(*keep, "fields", "places", F.posexplode("lines").alias("record", "line")).where("record > 0")
    return parted_lines(rows, needed, (*keep, "record"), null_value)


def parted_lines(rows: DataFrame, needed: Sequence[str], keep: Sequence[str] = (), null_value: str = "") -> DataFrame:
    """Part each ``line`` by the ``fields`` and ``places`` next to it: ``keep``, ``line``, ``surplus`` and the needed columns, as in ``file_records``."""
    parted = rows.withColumn("values", csv_fields(F.col("line")))
    value = lambda i: F.nullif(F.get("values", F.col("places")[i] - 1), F.lit(null_value))
    return parted.select(*keep, "line", (F.size("values") - F.col("fields")).alias("surplus"), *[value(i).alias(c) for i, c in enumerate(needed)])
