"""Summaries of benchmark timing logs.

Log labels are written inconsistently (case, surrounding spaces and tabs),
so style and query names are normalised before grouping, and the storage
format is taken from each log file's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.labels import file_tag, normalize_label


def tag_runs(logs: DataFrame) -> DataFrame:
    """Normalised ``style``, ``query`` and ``format`` for each timed run; rows without a time dropped."""
    return logs.filter(F.col("execution_time_sec").isNotNull()).select(
        normalize_label(F.col("query_type")).alias("style"),
        file_tag(F.col("file_name")).alias("format"),
        normalize_label(F.col("query_name")).alias("query"),
        F.col("num_executors").cast("int").alias("num_executors"),
        F.col("execution_time_sec"),
    )


def run_log_summary(
    logs: DataFrame,
    style: str | None = None,
    exclude_queries: Sequence[str] = (),
    keys: Sequence[str] = ("style", "format", "query", "num_executors"),
) -> DataFrame:
    """Mean run time and run count per configuration.

    ``style`` keeps one API style; ``exclude_queries`` drops queries by
    normalised name. Repeated rows count each time.
    """
    runs = tag_runs(logs)
    if style is not None:
        runs = runs.filter(F.col("style") == style)
    if exclude_queries:
        runs = runs.filter(~F.col("query").isin(list(exclude_queries)))
    return (
        runs.groupBy(*keys)
        .agg(F.avg("execution_time_sec").alias("mean_seconds"), F.count(F.lit(1)).alias("runs"))
        .orderBy(*keys)
    )


def executor_speedup(logs: DataFrame) -> DataFrame:
    """``run_log_summary`` with ``speedup``: how many times faster than with the fewest executors of the same configuration.

    Runs without an executor count are left out. Where the mean time is 0 the speedup is null.
    """
    means = run_log_summary(logs.filter(F.col("num_executors").isNotNull()))
    # A configuration has one row for each executor count, so its window is small.
    fewest = Window.partitionBy("style", "format", "query").orderBy("num_executors")
    speedup = F.when(F.col("mean_seconds") != 0, F.first("mean_seconds").over(fewest) / F.col("mean_seconds"))
    return means.withColumn("speedup", speedup)
