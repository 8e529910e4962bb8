"""Delivered files held as text, against Python's own CSV reader and the reference SQL of the reports."""

from __future__ import annotations

import csv
import re
import tempfile
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, spark_rows
from gridlens.plans import deliveries as plans
from gridlens.plans import performance, reports_sql
from gridlens.sources.text_files import csv_fields
from gridlens.streaming import deliveries

NEEDED = ("Carbon_free_energy_percentage__CFE__", "Carbon_intensity_gCO_eq_kWh__direct_", "Country", "Datetime__UTC_")
MEASURE = pa.struct([("member0", pa.float64()), ("member1", pa.string())])


def given_files(spark, folder):
    return {r.source_file: r.content for r in spark.read.parquet(f"{folder}/grid_files.parquet").collect()}


def parsed(content):
    """Header, its columns in raw names, and the records of a file."""
    lines = [x for x in re.split("\r?\n", content or "") if x.strip()]
    header = next(csv.reader(lines[:1]), [])
    return lines[0] if lines else "", [re.sub("[^A-Za-z0-9]", "_", h).lower() for h in header], [next(csv.reader([x])) for x in lines[1:]]


def measure(text):
    if text == "":
        return None
    number = re.fullmatch(r"[+-]?\d+(\.\d+)?", text)
    return {"member0": float(text) if number else None, "member1": None if number else text}


def delivered_rows(files) -> pa.Table:
    rows = []
    for content in files.values():
        _, names, records = parsed(content)
        if all(n.lower() in names for n in NEEDED):
            at = {n: names.index(n.lower()) for n in NEEDED}
            rows += [{n: r[i] if n in NEEDED[2:] else measure(r[i]) for n, i in at.items()} for r in records if len(r) == len(names)]
    rows = [{n: v or None for n, v in r.items()} for r in rows]
    return pa.Table.from_pylist(rows, pa.schema([(n, MEASURE if n in NEEDED[:2] else pa.string()) for n in NEEDED]))


def test_fields_of_a_line(spark):
    lines = ["a,b", ",a,,", '"x, y",1', '"say ""hi"", ok",', "", '"', '"a', 'q"r,s']
    found = [r.f for r in spark.createDataFrame([(x,) for x in lines], "line string").select(csv_fields(F.col("line")).alias("f")).collect()]
    assert found == [["a", "b"], ["", "a", "", ""], ["x, y", "1"], ['say "hi", ok', ""], [""], ['"'], ['"a'], ['q"r', "s"]]


def test_loaded_readings_match_a_plain_parser(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="delivered-")
    files = given_files(spark, odd_dir)
    grid_hourly = delivered_rows(files)
    con = duckdb.connect()
    con.register("grid_hourly", grid_hourly)
    expected = con.execute(reports_sql.PREPARE_READINGS).fetchall()
    assert_same_rows(spark_rows(plans.load_delivered_files(spark, odd_dir, base)), expected)
    assert not deliveries.load_files(spark, spark.read.parquet(f"{odd_dir}/grid_files.parquet"), base)
    assert_same_rows(spark_rows(plans.load_delivered_files(spark, odd_dir, base)), expected)

    faults = {r.source_file: r.reason for r in deliveries.loaded_files(spark, base).collect()}
    assert faults.keys() == files.keys()
    assert {f for f, reason in faults.items() if reason} == {f for f, c in files.items() if not set(n.lower() for n in NEEDED) <= set(parsed(c)[1])}
    uneven = Counter(f for f, c in files.items() if not faults[f] for r in parsed(c)[2] if len(r) != len(parsed(c)[1]))
    assert Counter(r.source_file for r in deliveries.records_set_aside(spark, base).collect()) == uneven


def test_a_load_that_stops_midway_counts_for_nothing(spark, monkeypatch):
    # Made-up files; the second load finds the first one's half-stored readings.
    head = "Datetime (UTC),Country,Carbon intensity gCO₂eq/kWh (direct),Carbon-free energy percentage (CFE%)\r\n"
    content = {"a.csv": f"{head}2025-01-01 00:00:00,Italy,1.50,2\r\n", "b.csv": f"{head}\n2025-02-01 00:00:00,Italy,1.5,2\n2025-01-01T00:00:00Z,Italy,1.5,2.0"}
    table = lambda *names: spark.createDataFrame([(n, None, content[n]) for n in names], "source_file string, delivered_at timestamp, content string")
    base = tempfile.mkdtemp(prefix="delivered-")
    write = deliveries.write_batch_partitions

    def no_ledger(df, path, partition_by):
        if path.endswith("/files"):
            raise RuntimeError("stopped")
        write(df, path, partition_by)

    monkeypatch.setattr(deliveries, "write_batch_partitions", no_ledger)
    with pytest.raises(RuntimeError):
        deliveries.load_files(spark, table("a.csv"), base)
    monkeypatch.undo()
    assert deliveries.delivered_readings(spark, base).count() == 0
    for names, months in ((["b.csv"], [1, 2]), (["a.csv", "b.csv"], [1, 2])):
        deliveries.load_files(spark, table(*names), base)
        assert sorted(r.month for r in deliveries.delivered_readings(spark, base).collect()) == months


def test_layouts_cover_all_files(spark, odd_dir):
    files = given_files(spark, odd_dir)
    expected = Counter(parsed(c)[0] for c in files.values())
    found = plans.source_file_layouts(spark, odd_dir).collect()
    assert {r.header: r.files for r in found} == expected
    for r in found:
        names = parsed(r.header)[1]
        assert (r["columns"], r.missing) == (len(names), [n for n in NEEDED if n.lower() not in names])
        assert r.loadable == (not r.missing)


def test_new_year_is_compared_over_common_months(spark, odd_dir):
    con = duck(odd_dir)
    con.register("delivered", delivered_rows(given_files(spark, odd_dir)))
    columns = ", ".join(NEEDED)
    con.execute(f"CREATE TABLE together AS SELECT {columns} FROM grid_hourly UNION ALL SELECT {columns} FROM delivered")
    expected = con.execute(reports_sql.YEAR_ON_YEAR.replace("FROM grid_hourly", "FROM together")).fetchall()
    base = tempfile.mkdtemp(prefix="history-")
    assert_same_rows(spark_rows(plans.roll_in_new_year(spark, odd_dir, base)), expected)
    assert_same_rows(spark_rows(plans.roll_in_new_year(spark, odd_dir, base)), expected)


def test_speedup_over_all_readable_logs(spark, odd_dir):
    unreadable = tempfile.mkdtemp(prefix="logs-")
    times: dict = {}
    bad = set()
    for f in spark.read.parquet(f"{odd_dir}/run_log_files.parquet").collect():
        lines = [x for x in re.split("\r?\n", f.content or "") if x.strip()]
        rows = [next(csv.reader([x])) for x in lines]
        if not rows or not {"query_name", "query_type", "execution_time_sec", "num_executors"} <= set(rows[0]) or any(len(r) > len(rows[0]) for r in rows):
            bad.add(f.file_name)
            continue
        for r in rows[1:]:
            r = dict(zip(rows[0], r))
            if r.get("execution_time_sec") and r.get("num_executors"):
                key = r["query_type"].strip().lower(), f.file_name.rsplit("_", 1)[1].split(".")[0].lower(), r["query_name"].strip().lower()
                times.setdefault(key, {}).setdefault(int(r["num_executors"]), []).append(float(r["execution_time_sec"]))
    mean = lambda x: sum(x) / len(x)
    expected = [(*k, n, mean(x), len(x), mean(by[min(by)]) / mean(x)) for k, by in times.items() for n, x in by.items()]
    assert_same_rows(spark_rows(performance.executor_speedup(spark, odd_dir, unreadable)), expected)
    assert {r.file_name for r in spark.read.parquet(unreadable).collect()} == bad
