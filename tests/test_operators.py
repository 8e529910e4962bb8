"""Generic operators on small hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.functions import array_to_columns, mapped, parse_utc_time, period_start, year_epoch_millis
from gridlens.operators import clean, rank, stats
from gridlens.schemas import REQUIRED_RAW_SCHEMA

# Made-up raw rows: a repeat, a restated hour, a leap day, a null time, a
# null struct, a missing number with a note, and a country outside the report.
DIRTY = [
    ("2021-01-01 00:00:00", "Italy", (100.0, None), (40.0, None)),
    ("2021-01-01 00:00:00", "Italy", (100.0, None), (40.0, None)),
    ("2021-01-01 00:00:00", "Italy", (200.0, None), (60.0, None)),
    ("2021-12-31 23:00:00", "Italy", (300.0, None), (50.0, None)),
    ("2024-02-29 12:00:00", "Sweden", (4.0, None), (99.0, None)),
    (None, "Sweden", (5.0, None), (98.0, None)),
    ("2024-03-01 00:00:00", "Sweden", None, (98.0, None)),
    ("2024-03-01 01:00:00", "Sweden", (None, "n/a"), (97.0, None)),
    ("2024-03-01 01:00:00", "France", (30.0, None), (90.0, None)),
]


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame(DIRTY, REQUIRED_RAW_SCHEMA)


def test_cleaning_keeps_values_and_drops_invalid_rows(spark, dirty):
    assert clean.prepare(dirty).count() == 6
    assert clean.prepare(dirty, drop_invalid=True).count() == 5
    for tz in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        years = sorted(r.year for r in clean.prepare(dirty).filter("country = 'Italy'").collect())
        assert years == [2021, 2021, 2021]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_yearly_statistics_of_the_dirty_rows(dirty):
    got = {(r.country, r.year): tuple(r)[2:] for r in stats.annual_stats(clean.prepare(dirty), ["Italy", "Sweden"]).collect()}
    assert got == {("Italy", 2021): (200.0, 100.0, 300.0, 50.0, 40.0, 60.0), ("Sweden", 2024): (4.0, 4.0, 4.0, 98.0, 97.0, 99.0)}
    strict = stats.annual_stats(clean.prepare(dirty, drop_invalid=True), ["Sweden"]).first()
    assert tuple(strict)[2:] == (4.0, 4.0, 4.0, 99.0, 99.0, 99.0)


def test_time_text_forms(spark):
    rows = [("2021-01-01 16:00:00",), ("2021-01-01T16:00:00Z",), ("2023-02-30 12:00:00",), ("31/12/2022 23:00",),
            ("",), ("2021-01-01T16:00:00",), ("2021-01-01 16:00:00Z",)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(parse_utc_time(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 16), dt.datetime(2021, 1, 1, 16), None, None, None, None, None]


def test_month_ties_go_to_the_earlier_month(spark):
    rows = [(dt.datetime(2022, m, 1), "X", ci, 50.0, 2022, m, 1, 0) for m, ci in ((1, 10.0), (2, 30.0), (3, 30.0), (4, 20.0))]
    readings = spark.createDataFrame(rows, "ts timestamp_ntz, country string, carbon_intensity double, cfe double, "
                                     "year int, month int, day int, hour int")
    got = rank.monthly_extremes(readings, k=2).collect()
    lists = {}
    for r in got:
        lists.setdefault((r.metric, r.direction), []).append(r.month)
    assert lists == {("carbon-intensity", "high"): [2, 3], ("carbon-intensity", "low"): [1, 4],
                     ("cfe", "high"): [1, 2], ("cfe", "low"): [1, 2]}
    assert len(got) == 8


@pytest.mark.parametrize("method,expected", [("discrete", (1, 6, 12, 18, 24)), ("linear", (1, 6.75, 12.5, 18.25, 24))])
def test_hour_of_day_summary_of_the_means_one_to_24(spark, method, expected):
    rows = [(dt.datetime(2022, 1, 1, h), "X", float(h + 1), None, 2022, 1, 1, h) for h in range(24)]
    readings = spark.createDataFrame(rows, "ts timestamp_ntz, country string, carbon_intensity double, cfe double, "
                                     "year int, month int, day int, hour int")
    got = stats.hourly_summary(readings, ["X"], method=method).collect()
    assert [(r.metric, tuple(r)[2:]) for r in got] == [("carbon-intensity", expected)]


def test_small_operators(spark):
    df = spark.createDataFrame([("Italy", 1, " 2.5"), ("Spain", 2, "x"), ("Italy", None, "3")], "c string, n int, v string")
    assert clean.coerce_numeric(df, ["v"]).count() == 2
    assert clean.drop_incomplete(df).count() == 2
    assert clean.dedup_rows(df.union(df)).count() == 3
    renamed = clean.select_rename(df, {"v": "value", "c": "country"})
    assert renamed.columns == ["value", "country"]
    coded = [r.k for r in df.select(mapped(F.col("c"), {"Italy": "IT"}).alias("k")).collect()]
    assert coded == ["IT", "Spain", "IT"]
    assert [r.n for r in rank.top_k(df, "n", k=2).collect()] == [2, 1]
    assert [r.n for r in rank.top_k(df, "n", k=1, descending=False).collect()] == [1]
    assert rank.union_all(df, df).count() == 6
    assert [r.n for r in rank.sort_result(df.filter("n is not null"), ["n"], [False]).collect()] == [2, 1]
    arr = spark.createDataFrame([("a", [1.0, 2.0, 3.0])], "k string, q array<double>")
    assert tuple(array_to_columns(arr, "q", ["p25", "p50", "p75"]).first()) == ("a", 1.0, 2.0, 3.0)
    structs = spark.createDataFrame([((1.5, "x"), 2)], "m struct<member0:double, member1:string>, y int")
    assert tuple(clean.unwrap_union(structs, ["m", "y"]).first()) == (1.5, 2)


def test_series_times(spark):
    df = spark.createDataFrame([(2024, 2)], "year int, month int")
    row = df.select(period_start(df).alias("t"), year_epoch_millis(F.col("year")).alias("ms")).first()
    assert row.t == dt.datetime(2024, 2, 1) and row.ms == 1704067200000
