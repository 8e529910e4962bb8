"""Physical plans of the headline reports, and quantile properties on random groups."""

from __future__ import annotations

import contextlib
import io

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.operators.stats import quantiles_linear
from gridlens.plans import reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_yearly_report_reads_four_columns_with_pushed_filters(spark, sf001):
    text = plan(reports.annual_stats_it_se(spark, sf001))
    assert "In(Country, [Italy,Sweden])" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert len(read) == 1
    assert "Renewable" not in read[0] and "source_file" not in read[0] and "ingested_at" not in read[0]


def test_headline_reports_run_without_python(spark, sf001):
    for report in (reports.annual_stats_it_se, reports.monthly_extremes_italy, reports.hourly_summary_it_se):
        text = plan(report(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text
        scans = [line for line in text.splitlines() if line.startswith("(") and ") Scan parquet" in line]
        assert len(scans) <= 2  # the raw readings, and the country codes for the summary


def test_year_restricted_reports_narrow_the_scan(spark, sf001):
    text = plan(reports.cohort_means_2024(spark, sf001))
    assert "StringStartsWith(Datetime__UTC_,2024-)" in text


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    text = plan(reports.top_k_hours(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=-50, max_value=50)),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    got = {r.g: r for r in quantiles_linear(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        values = np.array([float(v) for h, v in rows if h == g])
        expected = np.quantile(values, [0.25, 0.5, 0.75])
        r = got[g]
        assert r.n == len(values) and r.min == values.min() and r.max == values.max()
        assert np.allclose([r.p25, r.p50, r.p75], expected, rtol=1e-12, atol=1e-12)
        assert r.min <= r.p25 <= r.p50 <= r.p75 <= r.max


def test_cleaning_ignores_repeated_deliveries_and_partitioning(spark, odd_dir):
    from conftest import assert_same_rows, spark_rows
    from gridlens.operators.clean import prepare
    from gridlens.operators.stats import annual_stats, hourly_summary

    raw = spark.read.parquet(f"{odd_dir}/grid_hourly.parquet")
    once = prepare(raw)
    assert_same_rows(spark_rows(prepare(raw.unionByName(raw.sample(fraction=0.3, seed=3)))), spark_rows(once))
    for parts in (1, 17):
        again = prepare(raw.repartition(parts))
        assert_same_rows(spark_rows(annual_stats(again)), spark_rows(annual_stats(once)))
        assert_same_rows(spark_rows(hourly_summary(again)), spark_rows(hourly_summary(once)))
