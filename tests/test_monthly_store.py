"""The store of readings by month: gains, untouched months and repeated loads."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, spark_rows
from gridlens.plans import incremental
from gridlens.plans import reports_sql as sql
from gridlens.plans.readings import raw_readings, readings
from gridlens.streaming.monthly_store import MonthlyStore


def data_files(base: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{base}/data/*/*/*/part-*")}


def test_monthly_gains_match_reference_sql(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="months-")
    assert_same_rows(spark_rows(incremental.update_monthly_store(spark, odd_dir, base)), duck_rows(odd_dir, sql.MONTHLY_STORE_GAINS), ordered=True)
    store = MonthlyStore(spark, base)
    assert_same_rows(spark_rows(store.readings()), spark_rows(readings(spark, odd_dir)))
    before = data_files(base)
    assert len(before) <= 2 * store.months().count()
    assert store.bring_in(raw_readings(spark, odd_dir)) is None
    assert data_files(base) == before


def test_only_changed_months_are_rewritten_and_replaced_ones_removed(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="months-")
    raw = raw_readings(spark, odd_dir).filter(F.col("Datetime__UTC_").startswith("2022-"))
    late = F.col("Datetime__UTC_").startswith("2022-05-1")
    store = MonthlyStore(spark, base)
    assert store.readings().count() == 0
    store.bring_in(raw.filter(~late))
    first = data_files(base)
    version = store.bring_in(raw)
    assert {r.month for r in store.months().filter(F.col("version") == version).collect()} == {5}
    assert first.items() <= data_files(base).items()
    assert store.remove_replaced() == 1
    assert {f for f in first if f not in data_files(base)} == {f for f in first if "/month=5/" in f}
    expected = spark_rows(readings(spark, odd_dir).filter("year = 2022"))
    assert_same_rows(spark_rows(store.readings()), expected)
    assert MonthlyStore(spark, base).remove_replaced() == 0
