"""The reports against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, spark_rows
from gridlens.plans import reports
from gridlens.plans import reports_sql as sql

# (report, reference SQL, whether row order is part of the result)
CASES = [
    (reports.annual_stats_it_se, sql.ANNUAL_STATS_IT_SE, True),
    (reports.annual_stats_all_countries, sql.ANNUAL_STATS_ALL_COUNTRIES, True),
    (reports.monthly_means_all, sql.MONTHLY_MEANS_ALL, True),
    (reports.hourly_profile_all, sql.HOURLY_PROFILE_ALL, False),
    (reports.country_year_hour_profile, sql.COUNTRY_YEAR_HOUR_PROFILE, False),
    (reports.daily_country_means, sql.DAILY_COUNTRY_MEANS, False),
    (reports.cohort_means_2024, sql.COHORT_MEANS_2024, False),
    (reports.cohort_coverage_check, sql.COHORT_COVERAGE_CHECK, False),
    (reports.continent_annual_stats, sql.CONTINENT_ANNUAL_STATS, False),
    (reports.zone_annual_stats, sql.ZONE_ANNUAL_STATS, False),
    (reports.zone_balanced_monthly_means, sql.ZONE_BALANCED_MONTHLY_MEANS, True),
    (reports.stack_metrics_long, sql.STACK_METRICS_LONG, False),
    (reports.country_quantiles_exact, sql.COUNTRY_QUANTILES_EXACT, False),
    (reports.hourly_summary_it_se, sql.HOURLY_SUMMARY_IT_SE, True),
    (reports.hourly_summary_linear, sql.HOURLY_SUMMARY_LINEAR, True),
    (reports.hourly_summary_all_countries, sql.HOURLY_SUMMARY_ALL_COUNTRIES, False),
    (reports.monthly_extremes_italy, sql.MONTHLY_EXTREMES_ITALY, True),
    (reports.monthly_extremes_all_countries, sql.MONTHLY_EXTREMES_ALL_COUNTRIES, False),
    (reports.top_k_hours, sql.TOP_K_HOURS, False),
    (reports.yoy_monthly_change, sql.YOY_MONTHLY_CHANGE, False),
    (reports.prepare_readings_strict, sql.PREPARE_READINGS_STRICT, False),
    (reports.readings_sql_view, sql.ANNUAL_STATS_IT_SE, True),
    (reports.intensity_cfe_correlation, sql.INTENSITY_CFE_CORRELATION, True),
    (reports.cleanest_hours, sql.CLEANEST_HOURS, True),
    (reports.rolling_year_trend, sql.ROLLING_YEAR_TREND, True),
]


@pytest.mark.parametrize("report,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, odd_dir, report, reference, ordered):
    actual = spark_rows(report(spark, odd_dir))
    expected = duck_rows(odd_dir, reference)
    assert_same_rows(actual, expected, ordered=ordered)


def test_exact_quantiles_of_a_hot_group_spread_over_partitions(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from gridlens.operators.stats import _equal_widths, quantiles_linear

    rng = np.random.default_rng(7)
    hot = rng.normal(300, 80, size=20000).round(3)
    rows = [("hot", float(v)) for v in hot] + [("hot", float(hot[0]))] * 50 + [("small", 1.0), ("small", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    spread = df.repartitionByRange(8, "g", "v").select(F.spark_partition_id().alias("p"), "g").filter("g = 'hot'")
    assert spread.select("p").distinct().count() > 1
    rows.append(("hot", 1e9))  # an outlier that stretches the range
    df = spark.createDataFrame(rows, "g string, v double")
    counted = df.groupBy("g", df.v.alias("_v")).count()
    cut = _equal_widths(_equal_widths(counted, ["g"], "_wide", 8), ["g", "_wide"], "_narrow", 8)
    assert max(r["count"] for r in cut.groupBy("g", "_wide", "_narrow").count().collect()) < len(rows) / 2
    got = {r.g: r for r in quantiles_linear(df, ["g"], "v").collect()}
    values = np.array([v for g, v in rows if g == "hot"])
    expected = np.quantile(values, [0.25, 0.5, 0.75])
    assert got["hot"].n == len(values)
    assert [got["hot"].p25, got["hot"].p50, got["hot"].p75] == pytest.approx(list(expected), rel=1e-12)
    assert (got["hot"].min, got["hot"].max) == (values.min(), values.max())
    assert (got["small"].p25, got["small"].p50, got["small"].p75) == (1.75, 2.5, 3.25)
