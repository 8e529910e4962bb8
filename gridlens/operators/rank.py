"""Sorting, top-k lists, monthly extremes and year-over-year change.

Per-group top-k uses ``row_number() <= k`` over a window, which Spark runs
as a group limit on each task before the shuffle, so at most ``k`` rows per
group and task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.clean import filter_countries
from gridlens.operators.stats import MONTH_KEYS, means_by
from gridlens.schemas import METRIC_LABELS, METRICS


def sort_result(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | None = None) -> DataFrame:
    """Sort by ``keys``, each ascending unless ``ascending`` says otherwise."""
    ascending = list(ascending) if ascending is not None else [True] * len(keys)
    return df.orderBy(*[F.col(k).asc() if up else F.col(k).desc() for k, up in zip(keys, ascending)])


def top_k(df: DataFrame, col: str, k: int = 5, descending: bool = True, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``col``; ``ties`` break equal values ascending."""
    first = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    return df.orderBy(first, *[F.col(t).asc() for t in ties]).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def monthly_extremes(
    readings: DataFrame,
    countries: Sequence[str] | None = None,
    metrics: Sequence[str] = METRICS,
    k: int = 5,
) -> DataFrame:
    """Each country's ``k`` highest and lowest months by the mean of each metric.

    One row per (country, metric, direction, rank). Equal means go to the
    earlier year, then month; months whose mean is null rank last. Every row
    carries the month's means of all metrics, so a month can appear in
    several lists. Ordered by country, then intensity high, intensity low,
    CFE high, CFE low, each by rank.
    """
    months = means_by(readings, MONTH_KEYS, countries, metrics)
    # One generated row per (metric, direction); "high" sorts by the negated mean.
    lists = F.array(
        *[
            F.struct(
                F.lit(METRIC_LABELS[m]).alias("metric"),
                F.lit(direction).alias("direction"),
                (-F.col(m) if direction == "high" else F.col(m)).alias("sort_value"),
            )
            for m in metrics
            for direction in ("high", "low")
        ]
    )
    expanded = months.select("country", "year", "month", *metrics, F.explode(lists).alias("l")).select(
        "country", "l.metric", "l.direction", "l.sort_value", "year", "month", *metrics
    )
    order = Window.partitionBy("country", "metric", "direction").orderBy(
        F.col("sort_value").asc_nulls_last(), "year", "month"
    )
    return (
        expanded.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("country", "metric", "direction", "rank", "year", "month", *metrics)
        .orderBy("country", "metric", "direction", "rank")
    )


def top_readings(readings: DataFrame, k: int = 10, metric: str = "carbon_intensity") -> DataFrame:
    """Each country's ``k`` readings with the highest ``metric``, in a fixed order.

    Ties go to the earlier time, then the higher CFE (nulls last); equal
    readings fill consecutive ranks.
    """
    order = Window.partitionBy("country").orderBy(
        F.col(metric).desc(), F.col("ts").asc(), F.col("cfe").desc_nulls_last()
    )
    return (
        readings.filter(F.col(metric).isNotNull())
        .select("country", "ts", "carbon_intensity", "cfe")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("country", "rank", "ts", "carbon_intensity", "cfe")
        .orderBy("country", "rank")
    )


def year_over_year(months: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Change of each monthly mean against the same month one year earlier.

    ``months`` holds (country, year, month, carbon_intensity, cfe). A row is
    kept only when the previous year's same month exists. The percent change
    is null when last year's intensity is null or zero.
    """
    w = Window.partitionBy("country", "month").orderBy("year")
    prev = filter_countries(months, countries).select(
        "country",
        "year",
        "month",
        "carbon_intensity",
        "cfe",
        F.lag("year").over(w).alias("_py"),
        F.lag("carbon_intensity").over(w).alias("_pci"),
        F.lag("cfe").over(w).alias("_pcfe"),
    )
    change = F.col("carbon_intensity") - F.col("_pci")
    return (
        prev.filter(F.col("_py") == F.col("year") - 1)
        .select(
            "country",
            "year",
            "month",
            change.alias("intensity_change"),
            (F.col("cfe") - F.col("_pcfe")).alias("cfe_change"),
            F.when(F.col("_pci") != 0, change / F.col("_pci") * 100).alias("intensity_change_pct"),
        )
        .orderBy("country", "year", "month")
    )
