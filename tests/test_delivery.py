"""Delivered reports hold the report's rows, also after a second run to the same place."""

from __future__ import annotations

import glob
import tempfile

import pytest

from conftest import assert_same_rows, spark_rows
from gridlens.operators import series
from gridlens.plans import clustering, delivery, quality, reports

# (delivery job, the report it delivers, measurement of its points)
CASES = [
    (delivery.annual_stats_it_se, reports.annual_stats_it_se, "annual"),
    (delivery.monthly_extremes_italy, reports.monthly_extremes_italy, "monthly_extremes"),
    (delivery.hourly_summary_it_se, reports.hourly_summary_it_se, "hourly_summary"),
    (delivery.hourly_summary_linear, reports.hourly_summary_linear, None),
    (delivery.cluster_countries_2024, clustering.cluster_countries_2024, None),
]


@pytest.mark.parametrize("job,report,measurement", CASES, ids=[c[0].__name__ for c in CASES])
def test_second_delivery_replaces_the_first(spark, odd_dir, job, report, measurement):
    dest = tempfile.mkdtemp(prefix="gridlens-delivery-")
    job(spark, odd_dir, dest=dest)
    delivered = job(spark, odd_dir, dest=dest)
    expected = report(spark, odd_dir)
    assert delivered.dtypes == expected.dtypes
    assert_same_rows(spark_rows(delivered), spark_rows(expected), ordered=True)
    assert len(glob.glob(f"{dest}/csv/part-*")) == 1
    if measurement:
        lines = [r.value for r in spark.read.text(f"{dest}/points").collect()]
        points = series.to_line_protocol(series.to_points(delivered, measurement))
        assert sorted(lines) == sorted(r.value for r in points.collect())


def test_quarantined_rows_get_a_table_of_their_own(spark, odd_dir):
    dest = tempfile.mkdtemp(prefix="gridlens-quarantine-")
    for _ in range(2):
        rows = quality.quarantine_invalid_rows(spark, odd_dir, dest=dest)
    assert rows.count() > 0
    assert_same_rows(spark_rows(spark.read.parquet(dest)), spark_rows(rows))
