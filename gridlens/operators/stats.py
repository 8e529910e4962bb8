"""Aggregations over readings: yearly, monthly, daily and hour-of-day statistics,
quantiles and the hour-of-day five-number summary.

Every aggregate is a ``groupBy().agg()`` that Spark plans in two phases (a
partial aggregate before the shuffle, a final one after), so a country that
holds a large share of the rows never sends its rows through one task.
Means skip nulls and weigh every reading row equally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.labels import array_to_columns
from gridlens.operators.clean import filter_cohort, filter_countries
from gridlens.schemas import METRIC_LABELS, METRICS

QUARTILES = (0.25, 0.5, 0.75)
# Rank accuracy of approximate quantiles: the returned value's rank is
# within n / APPROX_ACCURACY of the exact one.
APPROX_ACCURACY = 10000


MONTH_KEYS = ("country", "year", "month")


def min_mean_max(metrics: Sequence[str]) -> list:
    aggs = []
    for m in metrics:
        aggs += [
            F.avg(m).alias(f"avg_{m}"),
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
        ]
    return aggs


def annual_stats(
    readings: DataFrame,
    countries: Sequence[str] | None = None,
    metrics: Sequence[str] = METRICS,
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """Mean, minimum and maximum of each metric per (``by``, year), ordered by those keys."""
    keys = [*by, "year"]
    return (
        filter_countries(readings, countries)
        .groupBy(*keys)
        .agg(*min_mean_max(metrics))
        .orderBy(*keys)
    )


def means_by(
    readings: DataFrame, keys: Sequence[str], countries: Sequence[str] | None = None, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Mean of each metric per ``keys``, in no order: the form that further steps start from."""
    return filter_countries(readings, countries).groupBy(*keys).agg(*[F.avg(m).alias(m) for m in metrics])


def monthly_means(
    readings: DataFrame, countries: Sequence[str] | None = None, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Mean of each metric per (country, year, month), ordered by those keys."""
    return means_by(readings, MONTH_KEYS, countries, metrics).orderBy(*MONTH_KEYS)


def hourly_profile(
    readings: DataFrame,
    countries: Sequence[str] | None = None,
    metrics: Sequence[str] = METRICS,
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """Mean of each metric per (``by``, UTC hour of day), over all dates."""
    keys = [*by, "hour"]
    return means_by(readings, keys, countries, metrics).orderBy(*keys)


def daily_means(readings: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Reading count and mean of each metric per (country, UTC calendar day)."""
    keys = ["country", "year", "month", "day"]
    return (
        readings.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in metrics])
        .orderBy(*keys)
    )


def cohort_means(
    readings: DataFrame, countries: Sequence[str], year: int, metric: str = "carbon_intensity"
) -> DataFrame:
    """One mean of ``metric`` per listed country for ``year``, in no order; countries without a value drop out."""
    return (
        filter_cohort(readings, countries, year)
        .groupBy("country")
        .agg(F.avg(metric).alias(f"mean_{metric}"))
        .filter(F.col(f"mean_{metric}").isNotNull())
    )


def cohort_coverage(
    readings: DataFrame, countries: Sequence[str], year: int, metric: str = "carbon_intensity"
) -> DataFrame:
    """Per listed country, present or not: readings of ``year``, non-null values, usable flag."""
    spark = readings.sparkSession
    names = spark.createDataFrame([(c,) for c in countries], "country string")
    counts = (
        filter_cohort(readings, countries, year)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("readings"), F.count(metric).alias("non_null_values"))
    )
    return (
        names.join(counts, "country", "left")
        .select(
            "country",
            F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
            F.coalesce("non_null_values", F.lit(0)).cast("bigint").alias("non_null_values"),
        )
        .withColumn("usable", F.col("non_null_values") > 0)
        .orderBy("country")
    )


def group_annual_stats(
    readings: DataFrame, groups: DataFrame, group_col: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Yearly statistics pooled over the countries of each group (e.g. a continent).

    ``groups`` maps ``country`` to ``group_col``; readings whose country has
    no match are left out. ``countries`` counts the distinct matched countries.
    """
    parts = [agg for m in metrics for agg in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"), F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"))]
    by_country = readings.groupBy("country", "year").agg(*parts)
    # Only one row for each country and year is joined.
    keys = [group_col, "year"]
    whole = [
        agg
        for m in metrics
        for agg in (
            F.when(F.sum(f"n_{m}") > 0, F.sum(f"sum_{m}") / F.sum(f"n_{m}")).alias(f"avg_{m}"), F.min(f"min_{m}").alias(f"min_{m}"), F.max(f"max_{m}").alias(f"max_{m}")
        )
    ]
    return by_country.join(groups.select("country", group_col), "country").groupBy(*keys).agg(F.countDistinct("country").alias("countries"), *whole).orderBy(*keys)


def stack_metrics(
    df: DataFrame, ids: Sequence[str], metrics: Sequence[str] = METRICS, labels: dict | None = None
) -> DataFrame:
    """Wide to long: one row per metric, labelled, with its value in ``value``.

    Null values stay as rows, so the output has ``len(metrics)`` rows per input row.
    """
    labels = labels or METRIC_LABELS
    renamed = df.select(*ids, *[F.col(m).alias(labels[m]) for m in metrics])
    return renamed.unpivot(list(ids), [labels[m] for m in metrics], "metric", "value")


def quantiles_discrete(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Approximate quantiles per group, each an observed value.

    The value at ``p`` has ascending rank within ``n / 10000`` (at least one
    rank) of ``max(1, ceil(p * n))``. ``n``, ``min`` and ``max`` are exact.
    A sketch per task is merged across tasks, so large groups stay spread out.
    """
    names = [_prob_name(p) for p in probs]
    q = F.percentile_approx(col, list(probs), APPROX_ACCURACY)
    summary = df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.count(col).alias("n"), F.min(col).alias("min"), q.alias("_q"), F.max(col).alias("max")
    )
    return array_to_columns(summary, "_q", names).select(*keys, "n", "min", *names, "max")


def _equal_widths(values: DataFrame, keys: Sequence[str], name: str, parts: int) -> DataFrame:
    """Number the ``parts`` equal pieces of each group's range of ``_v``, from 0 to ``parts``."""
    ends = values.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    step = F.floor((F.col("_v") - F.col("_min")) / F.nullif(F.col("_max") - F.col("_min"), F.lit(0)) * parts)
    return values.join(ends, same).select(*values.columns, F.coalesce(step, F.lit(0)).alias(name))


def quantiles_linear(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at 0-based position ``(n - 1) * p``.

    No group has to fit in one task:

    1. rows are counted per (group, value), so repeated values cost one row;
    2. every group's range of values is cut into blocks of equal width, and each
       of those once more by its own range, so a large group spans many tasks even
       if an outlier stretches its range; both cuts depend on the values only;
    3. each block gets running counts in its own window
       task, and the small table of block totals gives each block's offset;
    4. only the values next to each wanted position, and the extremes, are kept.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [_prob_name(p) for p in probs]
    counted = (
        df.filter(F.col(col).isNotNull())
        .groupBy(*keys, F.col(col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    cut = _equal_widths(_equal_widths(counted, keys, "_wide", parts), [*keys, "_wide"], "_narrow", parts)
    blocks = cut.select(*keys, "_v", "_c", (F.col("_wide") * (parts + 1) + F.col("_narrow")).alias("_pid"))
    block = Window.partitionBy(*keys, "_pid")
    running = blocks.select(
        *keys,
        "_pid",
        "_v",
        "_c",
        F.sum("_c").over(block.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
        F.sum("_c").over(block).alias("_block"),
    )
    totals = running.groupBy(*keys, "_pid").agg(F.first("_block").alias("_block"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_pid",
        F.coalesce(F.sum("_block").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_block").over(Window.partitionBy(*keys)).alias("n"),
    )
    # A distinct value covers the 0-based positions [_lo, _hi).
    ranked = running.join(offsets, [*keys, "_pid"]).select(
        *keys,
        "_v",
        "n",
        (F.col("_offset") + F.col("_run") - F.col("_c")).alias("_lo"),
        (F.col("_offset") + F.col("_run")).alias("_hi"),
    )

    def covers(position):
        return (F.col("_lo") <= position) & (position < F.col("_hi"))

    picks, needed = [], (F.col("_lo") == 0) | (F.col("_hi") == F.col("n"))
    for p, name in zip(probs, names):
        pos = (F.col("n") - 1) * F.lit(p)
        lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
        needed = needed | covers(lo_pos) | covers(hi_pos)
        picks += [
            F.max(F.when(covers(lo_pos), F.col("_v"))).alias(f"_{name}_a"),
            F.max(F.when(covers(hi_pos), F.col("_v"))).alias(f"_{name}_b"),
            F.first(pos - lo_pos).alias(f"_{name}_f"),
        ]
    result = (
        ranked.filter(needed)
        .groupBy(*keys)
        .agg(F.first("n").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"), *picks)
    )
    cols = []
    for name in names:
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        cols.append((a + (b - a) * f).alias(name))
    return result.select(*keys, F.col("n").cast("bigint").alias("n"), "min", *cols, "max")


def _prob_name(p: float) -> str:
    return f"p{round(p * 100):02d}"


def hourly_summary(
    readings: DataFrame,
    countries: Sequence[str] | None = None,
    metrics: Sequence[str] = METRICS,
    method: str = "discrete",
    codes: DataFrame | None = None,
) -> DataFrame:
    """Five-number summary of each country's hour-of-day means, one row per (country, metric).

    Hour-of-day means are computed first (at most 24 per country and metric);
    hours without a value drop out. Over those ``n`` means, ``method``
    ``"discrete"`` takes the mean at 1-based rank ``max(1, ceil(p * n))`` and
    ``"linear"`` interpolates at 0-based position ``(n - 1) * p``. With
    ``codes`` (``country``, ``country_code``) a matched country is labelled
    by its code; others keep their name. Ordered by country, then metric.
    """
    profile = means_by(readings, ["country", "hour"], countries, metrics)
    long = stack_metrics(profile, ["country", "hour"], metrics).filter(F.col("value").isNotNull())
    # At most 24 means per group: sorting them in one array is bounded.
    grouped = long.groupBy("country", "metric").agg(F.sort_array(F.collect_list("value")).alias("_means"))
    n = F.size("_means")
    if method == "discrete":
        def at(p: float):
            return F.element_at("_means", F.greatest(F.lit(1), F.ceil(n * F.lit(p)).cast("int")))
    elif method == "linear":
        def at(p: float):
            pos = (n - 1) * F.lit(p)
            lo = F.floor(pos).cast("int")
            hi = F.ceil(pos).cast("int")
            a = F.element_at("_means", lo + 1)
            b = F.element_at("_means", hi + 1)
            return a + (b - a) * (pos - lo)
    else:
        raise ValueError(f"unknown quantile method {method!r}; expected 'discrete' or 'linear'")
    summary = grouped.select(
        "country",
        "metric",
        F.element_at("_means", 1).alias("min"),
        *[at(p).alias(_prob_name(p)) for p in QUARTILES],
        F.element_at("_means", -1).alias("max"),
    )
    if codes is not None:
        summary = (
            summary.join(codes.select(F.col("country"), F.col("country_code")), "country", "left")
            .withColumn("country", F.coalesce("country_code", "country"))
            .drop("country_code")
        )
    return summary.select("country", "metric", "min", "p25", "p50", "p75", "max").orderBy("country", "metric")


def measure_correlation(readings: DataFrame, keys: Sequence[str] = ("country", "year")) -> DataFrame:
    """Pearson correlation and covariance of intensity and carbon-free share per group.

    Only readings holding both numbers count (``pairs``); a group with fewer
    than two pairs, or a constant measure, has a null correlation.
    """
    both = readings.filter(F.col("carbon_intensity").isNotNull() & F.col("cfe").isNotNull())
    return (
        both.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            # Covariance over the product of standard deviations; a constant
            # measure gives a zero divisor and so a null correlation.
            F.try_divide(
                F.covar_pop("carbon_intensity", "cfe"),
                F.stddev_pop("carbon_intensity") * F.stddev_pop("cfe"),
            ).alias("correlation"),
            F.covar_samp("carbon_intensity", "cfe").alias("covariance"),
        )
        .orderBy(*keys)
    )


def extreme_hours(readings: DataFrame, metric: str = "carbon_intensity") -> DataFrame:
    """Each country's hour of day with the lowest and the highest mean ``metric``.

    Ties go to the earlier hour; hours without a value are ignored. The
    spread is the difference between the two means.
    """
    profile = hourly_profile(readings, metrics=(metric,)).filter(F.col(metric).isNotNull())
    return (
        profile.groupBy("country")
        .agg(
            F.min(F.struct(F.col(metric), F.col("hour"))).alias("_lo"),
            F.max(F.struct(F.col(metric), -F.col("hour"))).alias("_hi"),
        )
        .select(
            "country",
            F.col("_lo.hour").alias("cleanest_hour"),
            F.col(f"_lo.{metric}").alias("cleanest_mean"),
            (-F.col("_hi.col2")).cast("int").alias("dirtiest_hour"),
            F.col(f"_hi.{metric}").alias("dirtiest_mean"),
            (F.col(f"_hi.{metric}") - F.col(f"_lo.{metric}")).alias("spread"),
        )
        .orderBy("country")
    )


def monthly_sums(readings: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Readings, and sum and number of values of each metric, per (country, year, month): parts that add up over any months."""
    sums = [agg for m in metrics for agg in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))]
    return readings.groupBy("country", "year", "month").agg(F.count(F.lit(1)).alias("readings"), *sums)


def trailing_means(readings: DataFrame, months: int = 12, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Mean of each metric over a month and the calendar months before it, ``months`` in all.

    One row per (country, year, month) with a reading. Every reading of the window weighs the same; months without
    readings do not widen it. The column ``months`` tells how many of its months hold readings.
    """
    at = F.col("year") * 12 + F.col("month")
    # A country has one row for each month here, so its window is small.
    window = Window.partitionBy("country").orderBy(at).rangeBetween(1 - months, 0)
    total = lambda c: F.sum(c).over(window)
    means = [F.when(total(f"n_{m}") > 0, total(f"sum_{m}") / total(f"n_{m}")).alias(m) for m in metrics]
    return monthly_sums(readings, metrics).select(
        "country", "year", "month", *means, F.count(F.lit(1)).over(window).cast("int").alias("months")
    )


def year_on_year(readings: DataFrame) -> DataFrame:
    """Yearly means per country, and their change from the year before over the months that both years have.

    The change is the mean difference of the calendar months with a value in both years, so a
    year delivered in part is compared with the same part of the year before.
    """
    sums = monthly_sums(readings)
    mean = lambda m: F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}"))
    means = sums.select("*", *[mean(m).alias(m) for m in METRICS])
    before = means.select("country", (F.col("year") + 1).alias("year"), "month", *[F.col(m).alias(f"last_{m}") for m in METRICS])
    yearly = means.join(before, ["country", "year", "month"], "left").groupBy("country", "year")
    average = lambda m: F.when(F.sum(f"n_{m}") > 0, F.sum(f"sum_{m}") / F.sum(f"n_{m}"))
    return yearly.agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("months"),
        average("carbon_intensity").alias("avg_carbon_intensity"),
        average("cfe").alias("avg_cfe"),
        F.avg(F.col("carbon_intensity") - F.col("last_carbon_intensity")).alias("intensity_change"),
        F.avg(F.col("cfe") - F.col("last_cfe")).alias("cfe_change"),
    )
