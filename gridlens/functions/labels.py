"""Column functions for labels: country codes, log labels and file tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_label(col: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, newlines) and lower-case."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def file_tag(path: Column) -> Column:
    """Lower-cased text between the last ``_`` of a file's base name and the next ``.``.

    ``runs/x/query_exec_log_2_rdd_workers_Csv.csv`` gives ``csv``. A name
    without the format token gives whatever stands in its place
    (``query_exec_log_4_dataframe.csv`` gives ``dataframe``).
    """
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    last_part = F.regexp_extract(base, r"([^_]*)$", 1)
    return F.lower(F.substring_index(last_part, ".", 1))


def code_or_name(code: Column, name: Column) -> Column:
    """A country's code where one matched, else its name as written."""
    return F.coalesce(code, name)


def mapped(col: Column, mapping: Mapping[str, str]) -> Column:
    """What ``mapping`` gives for a text, such as a country's code; texts it does not list stay unchanged."""
    if not mapping:
        return col
    known = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(known[col], col)


def array_to_columns(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Spread the elements of an array column over named columns (element 0 to the first name)."""
    return df.select(
        *[c for c in df.columns if c != col], *[F.get(F.col(col), i).alias(n) for i, n in enumerate(names)]
    )
