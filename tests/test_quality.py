"""Data-quality reports against their reference SQL, and the schema check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, spark_rows
from gridlens.operators import quality
from gridlens.plans import quality as plans
from gridlens.plans import quality_sql as sql
from gridlens.plans import reports_sql

CASES = [
    (plans.duplicate_readings_report, sql.DUPLICATE_READINGS_REPORT),
    (plans.hourly_coverage, sql.HOURLY_COVERAGE),
    (plans.zone_gap_spans, sql.ZONE_GAP_SPANS),
    (plans.country_name_mismatch, sql.COUNTRY_NAME_MISMATCH),
    (plans.late_arrivals_report, sql.LATE_ARRIVALS_REPORT),
    (plans.restatement_changes, sql.RESTATEMENT_CHANGES),
    (plans.local_hourly_profile, sql.LOCAL_HOURLY_PROFILE),
    (plans.quarantine_invalid_rows, sql.QUARANTINE_INVALID_ROWS),
    (plans.latest_readings, sql.LATEST_READINGS_UPSERT),
    (plans.largest_restatements, sql.LARGEST_RESTATEMENTS),
    (plans.annual_revision_report, sql.ANNUAL_REVISION_REPORT),
]


@pytest.mark.parametrize("report,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_report_matches_reference_sql(spark, odd_dir, report, reference):
    assert_same_rows(spark_rows(report(spark, odd_dir)), duck_rows(odd_dir, reference))


def test_prepare_readings_matches_reference_sql(spark, odd_dir):
    from gridlens.plans.readings import readings

    assert_same_rows(spark_rows(readings(spark, odd_dir)), duck_rows(odd_dir, reports_sql.PREPARE_READINGS))


def test_schema_check_accepts_the_raw_table(spark, odd_dir):
    rows = plans.validate_raw_schema(spark, odd_dir).collect()
    assert len(rows) == 4 and all(r.ok for r in rows)


def test_schema_check_reports_missing_and_mistyped_columns(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/grid_hourly.parquet")
    broken = raw.drop("Country").withColumn("Datetime__UTC_", F.lit(1))
    by_column = {r.column: r for r in quality.validate_schema(broken).collect()}
    assert by_column["Country"].found is None and not by_column["Country"].ok
    assert by_column["Datetime__UTC_"].found == "int" and not by_column["Datetime__UTC_"].ok
    with pytest.raises(quality.SchemaMismatch):
        quality.require_schema(broken)
    assert quality.require_schema(raw) is raw


def _raw(spark, rows):
    """Made-up raw rows of (time, country, zone, intensity, CFE)."""
    measure = "struct<member0: double, member1: string>"
    schema = (f"Datetime__UTC_ string, Country string, Zone_Id string, "
              f"Carbon_intensity_gCO_eq_kWh__direct_ {measure}, Carbon_free_energy_percentage__CFE__ {measure}")
    return spark.createDataFrame([(t, c, z, (i, None), (f, None)) for t, c, z, i, f in rows], schema)


def test_a_tasks_share_of_the_duplicate_report_stays_the_same(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 3)
    first, second, third, fourth = (f"2021-01-01 0{h}:00:00" for h in range(4))
    raw = _raw(spark, [(first, "Italy", "A", 1.0, 2.0), (first, "Italy", "A", 1.0, 2.0), (second, "Italy", "A", 1.0, None),
                       (second, "Italy", "B", 1.0, 5.0), (third, "Italy", "A", None, None), (fourth, "Italy", "A", 1.0, 2.0),
                       (fourth, "Italy", "B", 3.0, 2.0)])
    report = quality.duplicate_report(raw)
    assert [tuple(r) for r in report.collect()] == [("Italy", 7, 1, 2)]
    assert ", 3), REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()


def test_a_tasks_share_of_the_coverage_report_stays_the_same(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 2)
    raw = _raw(spark, [(f"2021-01-01 0{h}:00:00", "Italy", zone, 1.0, 2.0) for h in range(3) for zone in ("A", "A", "B")])
    report = quality.hourly_coverage(raw)
    assert [(r.zone_id, r.year, r.hours_reported) for r in report.collect()] == [("A", 2021, 3), ("B", 2021, 3)]
    assert ", 5), REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()
