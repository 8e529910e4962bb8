"""Points, pivots, series and keyed records built from the reports."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from conftest import assert_same_rows, duck_rows, spark_rows
from gridlens.operators import series
from gridlens.plans import reports
from gridlens.plans import series as plans
from gridlens.plans import series_sql as sql


def _flat(rows):
    # Maps become sorted item tuples so rows can be compared and sorted.
    return [tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in rows]


def test_yearly_report_points(spark, odd_dir):
    points = plans.results_to_points(spark, odd_dir, dest=tempfile.mkdtemp())
    assert_same_rows(_flat(spark_rows(points)), _flat(duck_rows(odd_dir, sql.RESULTS_TO_POINTS)))
    annual = reports.annual_stats_it_se(spark, odd_dir).collect()
    full = [r for r in annual if all(v is not None for v in r)]
    if len(full) == len(annual):
        assert points.count() == 7 * len(annual)


def test_filtered_points(spark, odd_dir):
    got = plans.filter_points_range(spark, odd_dir)
    assert_same_rows(_flat(spark_rows(got)), _flat(duck_rows(odd_dir, sql.FILTER_POINTS_RANGE)))


def test_pivot_gives_back_the_monthly_report(spark, odd_dir):
    pivoted = plans.pivot_points(spark, odd_dir)
    assert_same_rows(spark_rows(pivoted), duck_rows(odd_dir, sql.PIVOT_POINTS), ordered=True)
    monthly = reports.monthly_means_all(spark, odd_dir).collect()
    back = {(r.country, int(r.year), int(r.month)): (r.carbon_intensity, r.cfe) for r in pivoted.collect()}
    assert back == {(r.country, r.year, r.month): (r.carbon_intensity, r.cfe) for r in monthly}


def test_series_keep_every_point_in_time_order(spark, odd_dir):
    grouped = plans.group_point_series(spark, odd_dir).collect()
    assert sum(len(r.series) for r in grouped) == plans.monthly_points(spark, odd_dir).count()
    for r in grouped:
        keys = [(p.time, p.value) for p in r.series]
        assert keys == sorted(keys)


def test_keyed_records_hold_text_values_and_year_timestamp(spark, odd_dir):
    records = plans.keyed_records(spark, odd_dir, dest=tempfile.mkdtemp()).collect()
    annual = reports.annual_stats_it_se(spark, odd_dir).collect()
    assert len({r.key for r in records}) == len(records) == len(annual)
    by_key = {r.key: r.fields for r in records}
    for row in annual:
        fields = by_key[f"query1:{row.country}:{row.year}"]
        assert fields["country"] == row.country and fields["year"] == str(row.year)
        stamp = int(dt.datetime(row.year, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert fields["@timestamp"] == str(stamp)
        for name in ("avg_carbon_intensity", "min_cfe"):
            value = getattr(row, name)
            assert (name not in fields) if value is None else float(fields[name]) == value


def test_line_protocol_escapes_and_orders(spark):
    # Made-up point with characters that need escaping.
    pts = spark.createDataFrame(
        [("m x", dt.datetime(2021, 1, 1), {"z": "a b", "country": "It,aly"}, "f", 1.5)],
        "measurement string, time timestamp_ntz, tags map<string,string>, field string, value double",
    )
    line = series.to_line_protocol(pts).first().value
    assert line == "m\\ x,country=It\\,aly,z=a\\ b f=1.5 1609459200000000000"


def test_points_from_a_table_without_year_use_the_default_date(spark):
    df = spark.createDataFrame([("IT", 1.0)], "country string, v double")
    row = series.to_points(df, "q3").first()
    assert row.time == dt.datetime(2021, 1, 1) and row.tags == {"country": "IT"} and row.field == "v"


def test_keyed_records_json_delivery(spark):
    df = spark.createDataFrame([("Italy", 2021, 1.25, None)], "country string, year int, a double, b double")
    out = tempfile.mkdtemp() + "/kv"
    series.write_keyed_records(series.to_keyed_records(df, "query1", ["country", "year"]), out)
    line = json.loads(spark.read.text(out).first().value)
    assert line["key"] == "query1:Italy:2021"
    assert line["fields"] == {"country": "Italy", "year": "2021", "a": "1.25", "@timestamp": "1609459200000"}
