"""Streaming and incremental jobs on small made-up arrivals, including stops and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import assert_same_rows, duck_rows, spark_rows
from gridlens.operators.clean import prepare
from gridlens.operators.quality import keyed_deliveries, latest_per_key
from gridlens.operators.stats import annual_stats, monthly_means
from gridlens.plans.quality_sql import LATE_ROWS_BY_ARRIVAL
from gridlens.schemas import SOURCE_SCHEMA
from gridlens.streaming import incremental, jobs
from gridlens.streaming import store as store_module
from gridlens.streaming.store import merge_batch, stored_readings

UTC = dt.timezone.utc


def raw_row(time, country, ci, cfe, zone="IT-Z1", ingested=None, note=None):
    ingested = ingested or dt.datetime(2021, 1, 1, 5, tzinfo=UTC)
    return (
        time, country, zone,
        None if ci is False else (ci, note), (cfe, None), (1.0, None),
        "feed", False, None, f"incoming/{zone}.csv", ingested,
    )


# Made-up arrivals: repeats, a restatement, a missing number, a row stamped
# with a future hour, a row arriving long after its hour, and a bad time.
ROWS = [
    raw_row("2021-01-01 00:00:00", "Italy", 100.0, 40.0, ingested=dt.datetime(2021, 1, 1, 2, tzinfo=UTC)),
    raw_row("2021-01-01 00:00:00", "Italy", 100.0, 40.0, ingested=dt.datetime(2021, 1, 1, 3, tzinfo=UTC)),
    raw_row("2021-01-01 00:00:00", "Italy", 120.0, 40.0, ingested=dt.datetime(2021, 2, 1, 3, tzinfo=UTC)),
    raw_row("2021-01-01T01:00:00Z", "Italy", None, 45.0, ingested=dt.datetime(2021, 1, 1, 4, tzinfo=UTC), note="n/a"),
    raw_row("2021-03-01 00:00:00", "Sweden", 5.0, 99.0, zone="SE-Z1", ingested=dt.datetime(2021, 1, 2, tzinfo=UTC)),
    raw_row("2021-01-01 05:00:00", "Sweden", 4.0, 98.0, zone="SE-Z1", ingested=dt.datetime(2021, 1, 20, tzinfo=UTC)),
    raw_row("2023-02-30 12:00:00", "Sweden", 4.0, 98.0, zone="SE-Z1"),
    raw_row("2021-01-01 06:00:00", "Sweden", False, 98.0, zone="SE-Z1"),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, SOURCE_SCHEMA)


def test_merging_a_batch_twice_stores_it_once(spark, raw):
    store = tempfile.mkdtemp() + "/readings"
    merge_batch(spark, raw, 0, store).unpersist()
    merge_batch(spark, raw, 0, store).unpersist()
    merge_batch(spark, raw.limit(3), 1, store).unpersist()
    assert_same_rows(spark_rows(stored_readings(spark, store)), spark_rows(prepare(raw)))


def test_latest_merge_ignores_order_and_repeats(spark, raw):
    a = tempfile.mkdtemp() + "/latest"
    b = tempfile.mkdtemp() + "/latest"
    late_first = raw.filter(F.col("ingested_at") >= dt.datetime(2021, 1, 10, tzinfo=UTC))
    early = raw.filter(F.col("ingested_at") < dt.datetime(2021, 1, 10, tzinfo=UTC))
    jobs.merge_latest(spark, raw, a, 0)
    for batch, part in enumerate((late_first, early, late_first)):
        jobs.merge_latest(spark, part, b, batch)
        if batch == 0:
            jobs.compact_latest(spark, b, 0)
    jobs.merge_latest(spark, early, b, 1)  # a batch merged again
    expected = spark_rows(latest_per_key(keyed_deliveries(raw)))
    assert_same_rows(spark_rows(jobs.latest_table(spark, a)), expected)
    assert_same_rows(spark_rows(jobs.latest_table(spark, b)), expected)
    jobs.compact_latest(spark, b, 2)
    assert_same_rows(spark_rows(jobs.latest_table(spark, b)), expected)
    restated = [r for r in jobs.latest_table(spark, b).collect() if r.zone_id == "IT-Z1" and r.ts.hour == 0]
    assert [r.carbon_intensity for r in restated] == [120.0]


def test_daily_merges_give_the_yearly_report_and_repeat_as_no_ops(spark, raw):
    base = tempfile.mkdtemp()
    incremental.apply_history(spark, raw.filter(F.col("ingested_at") < dt.datetime(2021, 1, 2, tzinfo=UTC)), base)
    assert incremental.apply_day(spark, raw, dt.date(2021, 1, 2), base)
    assert not incremental.apply_day(spark, raw, dt.date(2021, 1, 2), base)
    for day in (dt.date(2021, 1, 20), dt.date(2021, 2, 1)):
        assert incremental.apply_day(spark, raw, day, base)
    assert_same_rows(
        spark_rows(incremental.annual_stats_from_state(spark, base)), spark_rows(annual_stats(prepare(raw)))
    )


def test_history_in_one_pass_equals_days_in_any_order(spark, raw):
    base, table = tempfile.mkdtemp(), tempfile.mkdtemp() + "/latest"
    assert incremental.apply_day(spark, raw, dt.date(2021, 1, 20), base)
    incremental.apply_history(spark, raw, base)
    incremental.apply_history(spark, raw, base)
    found = spark_rows(incremental.annual_stats_from_state(spark, base))
    assert_same_rows(found, spark_rows(annual_stats(prepare(raw))))
    days = sorted(r[0] for r in raw.select(incremental.ingest_day()).distinct().collect())
    assert {r.day for r in incremental.done_days(spark, base).collect()} == set(days)

    # Later days first, with a snapshot in between, and one day twice.
    for k, day in enumerate([*reversed(days), days[-1]]):
        jobs.merge_latest(spark, raw.filter(incremental.ingest_day() == F.lit(day)), table, incremental.batch_number(day))
        if k == 0:
            jobs.compact_latest(spark, table, incremental.batch_number(day))
    expected = spark_rows(latest_per_key(keyed_deliveries(raw)))
    assert_same_rows(spark_rows(jobs.latest_table(spark, table)), expected)
    jobs.merge_latest_days(raw, table)
    assert_same_rows(spark_rows(jobs.latest_table(spark, table)), expected)


def _land(spark, df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_stream_restarts_without_losing_or_repeating_rows(spark, raw):
    base = tempfile.mkdtemp()
    landing = f"{base}/landing"
    first = raw.filter(F.col("ingested_at") < dt.datetime(2021, 1, 10, tzinfo=UTC))
    rest = raw.filter(F.col("ingested_at") >= dt.datetime(2021, 1, 10, tzinfo=UTC))
    _land(spark, first, landing)
    jobs.start_monthly_means(spark, landing, f"{base}/out").awaitTermination()
    _land(spark, rest, landing)
    _land(spark, first, landing)  # the same rows delivered again
    jobs.start_monthly_means(spark, landing, f"{base}/out", max_files_per_trigger=1, compact_every=1).awaitTermination()
    assert_same_rows(spark_rows(jobs.ingested_readings(spark, f"{base}/out")), spark_rows(prepare(raw)))
    assert_same_rows(spark_rows(jobs.current_monthly_means(spark, f"{base}/out")), spark_rows(monthly_means(prepare(raw))))
    quarantined = spark.read.parquet(f"{base}/out/quarantine").select("reason").collect()
    assert sorted(r.reason for r in quarantined) == ["bad_time", "bad_time", "null_intensity", "null_intensity"]


def test_hourly_stream_closes_hours_on_the_ingestion_clock(spark, raw):
    base = tempfile.mkdtemp()
    landing = f"{base}/landing"
    cuts = [dt.datetime(2021, 1, 1, 3, 30, tzinfo=UTC), dt.datetime(2021, 1, 10, tzinfo=UTC)]
    at = F.col("ingested_at")
    groups = [raw.filter(at < cuts[0]), raw.filter((at >= cuts[0]) & (at < cuts[1])), raw.filter(at >= cuts[1])]
    for group in groups:
        _land(spark, group, landing)
        jobs.start_hourly_on_time(spark, landing, f"{base}/out").awaitTermination()
    before_end = {(r.country, r.ts) for r in jobs.hourly_result(spark, f"{base}/out").collect()}
    # The clock reached 2021-02-01 03:00, so the first hours of January are closed.
    assert ("Italy", dt.datetime(2021, 1, 1, 0)) in before_end
    assert ("Sweden", dt.datetime(2021, 3, 1, 0)) not in before_end
    jobs.close_open_hours(spark, f"{base}/out")
    result = {(r.country, r.ts): (r.carbon_intensity, r.rows) for r in jobs.hourly_result(spark, f"{base}/out").collect()}
    assert result == {
        ("Italy", dt.datetime(2021, 1, 1, 0)): (100.0, 1),
        ("Italy", dt.datetime(2021, 1, 1, 1)): (None, 1),
        ("Sweden", dt.datetime(2021, 3, 1, 0)): (5.0, 1),
    }
    late = {(r.Country, r.Datetime__UTC_) for r in jobs.late_rows(spark, f"{base}/out").collect()}
    assert late == {("Italy", "2021-01-01 00:00:00"), ("Sweden", "2021-01-01 05:00:00")}


def test_hourly_stream_corrects_hours_when_files_land_out_of_order(spark, raw):
    base = tempfile.mkdtemp()
    landing = f"{base}/landing"
    at = F.col("ingested_at")
    early = raw.filter(at < dt.datetime(2021, 1, 1, 2, 30, tzinfo=UTC))
    held_back = raw.filter((at >= dt.datetime(2021, 1, 1, 2, 30, tzinfo=UTC)) & (at < dt.datetime(2021, 1, 10, tzinfo=UTC)))
    later = raw.filter(at >= dt.datetime(2021, 1, 10, tzinfo=UTC))
    for group in (early, later, held_back):  # the middle file lands last
        _land(spark, group, landing)
        jobs.start_hourly_on_time(spark, landing, f"{base}/out").awaitTermination()
    jobs.close_open_hours(spark, f"{base}/out")
    result = {(r.country, r.ts): (r.carbon_intensity, r.rows) for r in jobs.hourly_result(spark, f"{base}/out").collect()}
    assert result == {
        ("Italy", dt.datetime(2021, 1, 1, 0)): (100.0, 1),
        ("Italy", dt.datetime(2021, 1, 1, 1)): (None, 1),
        ("Sweden", dt.datetime(2021, 3, 1, 0)): (5.0, 1),
    }


@pytest.mark.parametrize("stops_after", ["readings", "state"])
def test_interrupted_history_load_loses_nothing(spark, raw, monkeypatch, stops_after):
    base = tempfile.mkdtemp()
    write = incremental.write_batch_partitions

    def fail_after(df, path, partition_by):
        write(df, path, partition_by)
        if path.endswith(f"/{stops_after}"):
            raise RuntimeError("stopped")

    early = raw.filter(F.col("ingested_at") < dt.datetime(2021, 1, 10, tzinfo=UTC))
    monkeypatch.setattr(incremental, "write_batch_partitions", fail_after)
    with pytest.raises(RuntimeError):
        incremental.apply_history(spark, early, base)
    monkeypatch.undo()
    assert incremental.annual_stats_from_state(spark, base).count() == 0
    incremental.apply_history(spark, raw, base)  # newer days have come meanwhile
    found = spark_rows(incremental.annual_stats_from_state(spark, base))
    assert_same_rows(found, spark_rows(annual_stats(prepare(raw))))


def test_late_counts_survive_a_restart(spark, odd_dir):
    base = tempfile.mkdtemp()
    landing = f"{base}/landing"
    rows = spark.read.parquet(f"{odd_dir}/grid_hourly.parquet")
    cut = F.crc32("source_file") % 2 == 0
    for part in (rows.filter(cut), rows.filter(~cut)):
        part.repartition(3).write.mode("append").parquet(landing)
        jobs.start_late_counts(spark, landing, f"{base}/out", max_files_per_trigger=2).awaitTermination()
    counts = jobs.late_counts(spark, f"{base}/out")
    assert_same_rows(spark_rows(counts), duck_rows(odd_dir, LATE_ROWS_BY_ARRIVAL))
    assert jobs.late_rows(spark, f"{base}/out").count() == counts.agg(F.sum("late_rows")).first()[0]


def test_late_counts_keep_no_arrivals_in_memory(spark, raw, monkeypatch):
    base = tempfile.mkdtemp()
    context = spark.sparkContext._jsc
    before = set(context.getPersistentRDDs())
    kept = []
    write = jobs.write_batch_partitions

    def write_and_look(df, path, partition_by):
        write(df, path, partition_by)
        kept.append(set(context.getPersistentRDDs()) - before)

    monkeypatch.setattr(jobs, "write_batch_partitions", write_and_look)
    # Made-up row: the only one of its country, with a time that does not exist.
    bad = spark.createDataFrame([raw_row("2021-02-30 00:00:00", "Norway", 1.0, 1.0)], SOURCE_SCHEMA)
    _land(spark, raw.unionByName(bad), f"{base}/landing")
    jobs.start_late_counts(spark, f"{base}/landing", f"{base}/out").awaitTermination()
    assert kept == [set(), set()]
    counts = jobs.late_counts(spark, f"{base}/out").select("country", "arrival_date", "rows", "late_rows").collect()
    assert ("Italy", dt.date(2021, 2, 1), 1, 1) in [tuple(r) for r in counts]
    assert "Norway" not in {r.country for r in counts}


@pytest.mark.parametrize("few", [3, 500_000])
def test_a_merge_writes_few_files_and_finds_stored_readings_in_all_months(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(store_module, "FEW_ARRIVALS", few)
    # Made-up readings: two in each month of 2021 but for December, which has one on each of twenty days.
    days = [f"2021-{m:02d}-{d:02d}" for m in range(1, 12) for d in (1, 2)] + [f"2021-12-{d:02d}" for d in range(1, 21)]
    measure = "struct<member0: double, member1: string>"
    schema = (f"Datetime__UTC_ string, Country string, Carbon_intensity_gCO_eq_kWh__direct_ {measure}, "
              f"Carbon_free_energy_percentage__CFE__ {measure}")
    rows = lambda value: spark.createDataFrame([(f"{d} 00:00:00", "Italy", (value, None), (None, "n/a")) for d in days], schema)
    table = f"{tmp_path}/readings"
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream's batches
    try:
        merge_batch(spark, rows(1.0), 0, table).unpersist()
        merge_batch(spark, rows(1.0).union(rows(2.0)), 1, table).unpersist()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    got = sorted((str(r.ts.date()), r.carbon_intensity) for r in stored_readings(spark, table).collect())
    assert got == sorted((d, v) for d in days for v in (1.0, 2.0))
    old_months = [p for p in tmp_path.rglob("*.parquet") if "month=12" not in str(p)]
    assert len(old_months) == 11 * 2


def test_the_new_rows_of_a_merge_are_read_back_not_compared_again(spark, raw, tmp_path):
    raw.write.parquet(f"{tmp_path}/arrived")
    arrived = spark.read.parquet(f"{tmp_path}/arrived")
    table = f"{tmp_path}/readings"
    merge_batch(spark, raw.limit(2), 0, table)
    fresh = merge_batch(spark, arrived, 1, table)
    assert fresh.inputFiles() and all(f"{table}/" in file for file in fresh.inputFiles())
    stored = spark.read.parquet(table)
    assert fresh.count() == stored.filter("batch = 1").count() > 0
    again = merge_batch(spark, arrived, 2, table)
    assert again.columns == fresh.columns and again.count() == 0


def test_a_merge_moves_its_arrivals_once(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FEW_ARRIVALS", 2)  # some months are compared whole, others narrowed first
    table = f"{tmp_path}/readings"
    merge_batch(spark, raw.limit(2), 0, table)
    fresh = store_module.new_readings(spark, raw, table, 1)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") - plan.count("BroadcastExchange ") == 1
    assert fresh.count() == prepare(raw).count() - 1


def test_the_clock_and_the_days_of_a_batch_come_from_one_pass(spark, raw, tmp_path, monkeypatch):
    # Made-up rows that are neither on time nor late; the second one moves the clock all the same.
    odd = spark.createDataFrame(
        [
            raw_row("2021-01-03 00:00:00", None, 1.0, 1.0),
            raw_row("no time", "Italy", 1.0, 1.0, ingested=dt.datetime(2021, 2, 2, tzinfo=UTC)),
            raw_row(None, "Italy", 1.0, 1.0),
            (*raw_row("2021-01-04 00:00:00", "Italy", 1.0, 1.0)[:-1], None),
        ],
        T.StructType([T.StructField(f.name, f.dataType) for f in SOURCE_SCHEMA]),
    )
    batch = raw.unionByName(odd)
    days, clock = jobs.days_and_clock(batch)
    assert sorted(days) == [(2021, 1, 1, 3), (2021, 3, 1, 1)]
    assert clock == dt.datetime(2021, 2, 2, tzinfo=UTC).timestamp() * 1_000_000
    assert jobs.days_and_clock(batch.limit(0)) == ([], None)
    on_time, late = jobs.split_on_time(batch)
    assert (on_time.count(), late.count()) == (4, 2)

    monkeypatch.setattr(store_module, "_rows_per_day", lambda raw: pytest.fail("the days are counted a second time"))
    jobs.hourly_batch(spark, batch, 0, str(tmp_path))
    jobs.close_open_hours(spark, str(tmp_path))
    assert sorted((r.country, r.rows) for r in jobs.hourly_result(spark, str(tmp_path)).collect()) == [("Italy", 1), ("Italy", 1), ("Sweden", 1)]
