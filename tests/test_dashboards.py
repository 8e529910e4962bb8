"""The dashboards' refresh, and reports that start from stored readings."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime

from conftest import assert_same_rows, spark_rows
from gridlens.plans import dashboards, reports


def test_refresh_shows_the_reports_and_replaces_its_delivery(spark, odd_dir):
    dest = tempfile.mkdtemp(prefix="dashboards-")
    dashboards.refresh_dashboards(spark, odd_dir, dest)
    shown = dashboards.refresh_dashboards(spark, odd_dir, dest).collect()
    expected = {}
    for r in reports.annual_stats_it_se(spark, odd_dir).collect():
        for panel, field in (("annual-carbon-intensity", "avg_carbon_intensity"), ("annual-cfe", "avg_cfe")):
            expected[panel, r.country, datetime(r.year, 1, 1), field] = r[field]
    for r in reports.monthly_extremes_italy(spark, odd_dir).collect():
        for panel, field in (("monthly-carbon-intensity", "carbon_intensity"), ("monthly-cfe", "cfe")):
            expected[panel, r.country, datetime(r.year, r.month, 1), field] = r[field]
    for r in reports.hourly_summary_it_se(spark, odd_dir).collect():
        for field in ("min", "p25", "p50", "p75", "max"):
            expected[f"hourly-{r.metric}", r.country, datetime(2021, 1, 1), field] = r[field]
    assert_same_rows([tuple(r) for r in shown], [(*k, v) for k, v in expected.items() if v is not None])
    for name in ("q1", "q2", "q3", "q4"):
        assert len(glob.glob(f"{dest}/{name}/csv/part-*")) == 1
        assert glob.glob(f"{dest}/{name}/points/part-*")
    late = dashboards.refresh_dashboards(spark, odd_dir, dest, stop=datetime(2024, 1, 1), years=1).collect()
    assert {r.time.year for r in late} == {2023}
