"""Benchmark timing reports over the run-log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import perf
from gridlens.operators.perf import run_log_summary
from gridlens.sources import run_logs
from gridlens.sources.files import fixed_dir, load_table, write_parquet


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean run time per (style, format, query, executor count) over all timing logs."""
    return run_log_summary(load_table(spark, tables_dir, "run_log"))


def performance_dataframe_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean run time by executor count for the DataFrame style, without the clustering query."""
    return run_log_summary(
        load_table(spark, tables_dir, "run_log"),
        style="dataframe",
        exclude_queries=["query4"],
        keys=("format", "query", "num_executors"),
    )


def executor_speedup(spark: SparkSession, tables_dir: str, unreadable: str | None = None) -> DataFrame:
    """How much faster each query runs as executors are added, from all timing-log files held as text.

    Files that cannot be read are skipped; ``unreadable`` is where they are listed (overwrite), with the reason.
    """
    judged = run_logs.judged_logs(load_table(spark, tables_dir, "run_log_files"))
    report = judged.where("reason is not null").select("file_name", "reason")
    write_parquet(report, unreadable or fixed_dir(spark, "unreadable-logs", tables_dir))
    return perf.executor_speedup(run_logs.logs_from_text(judged)).orderBy("style", "format", "query", "num_executors")
