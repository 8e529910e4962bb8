"""Structured Streaming jobs over arriving raw files.

Arriving files are Parquet files of raw rows in a landing folder, read
with the declared source schema. Each job keeps its progress in its own
checkpoint folder, so a stopped job restarts where it left off; every
micro-batch merge is idempotent (see ``gridlens.streaming.store``), so a
batch replayed after a failure neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlens.operators.clean import is_valid_raw, with_parsed_time
from gridlens.operators.quality import LATEST_COLUMNS, keyed_deliveries, latest_per_key
from gridlens.schemas import RAW_COUNTRY, RAW_INGESTED_AT, RAW_TIME, SOURCE_SCHEMA
from gridlens.streaming.incremental import day_batch, ingest_day
from gridlens.streaming.store import (
    MERGED_COLUMNS,
    STORE_SCHEMA,
    in_months,
    merge_batch,
    read_partitioned,
    stored_readings,
    write_batch_partitions,
)

# Seconds after the end of its hour until a reading is late.
LATE_AFTER_SECONDS = 7 * 24 * 3600


def arrivals(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw rows from new files in ``landing``, read with the declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _start(stream_writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# --------------------------------------------------------------------------
# Readings ingest


def start_readings_ingest(
    spark: SparkSession,
    landing: str,
    base: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean arriving rows into ``base/readings``; rejected rows go to ``base/quarantine``.

    Progress is kept in ``base/_checkpoints/readings``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, f"{base}/readings", f"{base}/quarantine")

    writer = arrivals(spark, landing, max_files_per_trigger).select(*MERGED_COLUMNS).writeStream.foreachBatch(each)
    return _start(writer, f"{base}/_checkpoints/readings", available_now, interval)


def ingested_readings(spark: SparkSession, base: str) -> DataFrame:
    """The readings table kept by ``start_readings_ingest``."""
    return stored_readings(spark, f"{base}/readings")


# --------------------------------------------------------------------------
# Monthly means kept current

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("n_carbon_intensity", T.LongType(), True),
        T.StructField("sum_carbon_intensity", T.DoubleType(), True),
        T.StructField("n_cfe", T.LongType(), True),
        T.StructField("sum_cfe", T.DoubleType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)


def monthly_partials(fresh: DataFrame, batch: int) -> DataFrame:
    """Mergeable monthly sums and counts of a batch's new readings."""
    return (
        fresh.groupBy("country", "year", "month")
        .agg(
            F.count("carbon_intensity").alias("n_carbon_intensity"),
            F.sum("carbon_intensity").alias("sum_carbon_intensity"),
            F.count("cfe").alias("n_cfe"),
            F.sum("cfe").alias("sum_cfe"),
        )
        .withColumn("batch", F.lit(batch).cast("long"))
    )


SUMS_SNAPSHOT_SCHEMA = T.StructType([*PARTIALS_SCHEMA.fields[:-1], T.StructField("upto", T.LongType(), True)])
SUM_COLUMNS = ("n_carbon_intensity", "sum_carbon_intensity", "n_cfe", "sum_cfe")


def _fold(sums: DataFrame) -> DataFrame:
    return sums.groupBy("country", "year", "month").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])


def monthly_sums(spark: SparkSession, base: str, upto: int | None = None) -> DataFrame:
    """Monthly sums and counts of all batches up to ``upto``: the newest snapshot plus later partials."""
    snap, parts = None, []
    snapshots = read_partitioned(spark, f"{base}/monthly_snapshots", SUMS_SNAPSHOT_SCHEMA)
    if snapshots is not None:
        versions = snapshots.select("upto").distinct()
        if upto is not None:
            versions = versions.filter(F.col("upto") <= upto)
        snap = versions.agg(F.max("upto")).first()[0]
        parts = [] if snap is None else [snapshots.filter(F.col("upto") == snap).drop("upto")]
    partials = read_partitioned(spark, f"{base}/monthly_partials", PARTIALS_SCHEMA)
    if partials is not None:
        if snap is not None:
            partials = partials.filter(F.col("batch") > snap)
        if upto is not None:
            partials = partials.filter(F.col("batch") <= upto)
        parts.append(partials.drop("batch"))
    if not parts:
        return spark.createDataFrame([], PARTIALS_SCHEMA).drop("batch")
    sums = parts[0]
    for more in parts[1:]:
        sums = sums.unionByName(more)
    return _fold(sums)


def monthly_means_from_sums(sums: DataFrame) -> DataFrame:
    """Monthly means from folded sums and counts; a month without values has a null mean."""
    return sums.select(
        "country",
        "year",
        "month",
        F.when(F.col("n_carbon_intensity") > 0, F.col("sum_carbon_intensity") / F.col("n_carbon_intensity")).alias(
            "carbon_intensity"
        ),
        F.when(F.col("n_cfe") > 0, F.col("sum_cfe") / F.col("n_cfe")).alias("cfe"),
    )


def start_monthly_means(
    spark: SparkSession,
    landing: str,
    base: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    compact_every: int = 4,
) -> StreamingQuery:
    """Keep ``base/monthly_means`` current as rows arrive; late rows update their own month.

    Each batch stores its new readings, adds its monthly sums to
    ``base/monthly_partials`` under its batch number, and rewrites the
    small result table. Every ``compact_every`` batches the sums so far are
    folded into a snapshot, so the result is refolded from the snapshot and
    the few partial sums after it.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = merge_batch(session, batch, batch_id, f"{base}/readings", f"{base}/quarantine")
        write_batch_partitions(monthly_partials(fresh, batch_id), f"{base}/monthly_partials", ("batch",))
        if compact_every and batch_id % compact_every == compact_every - 1:
            snapshot = monthly_sums(session, base, batch_id).withColumn("upto", F.lit(batch_id).cast("long"))
            write_batch_partitions(snapshot, f"{base}/monthly_snapshots", ("upto",))
        monthly_means_from_sums(monthly_sums(session, base, batch_id)).write.mode("overwrite").parquet(
            f"{base}/monthly_means"
        )

    writer = arrivals(spark, landing, max_files_per_trigger).select(*MERGED_COLUMNS).writeStream.foreachBatch(each)
    return _start(writer, f"{base}/_checkpoints/monthly", available_now, interval)


def current_monthly_means(spark: SparkSession, base: str) -> DataFrame:
    """The monthly means table kept by ``start_monthly_means``."""
    return spark.read.parquet(f"{base}/monthly_means").orderBy("country", "year", "month")


# --------------------------------------------------------------------------
# Latest reading per zone and hour

# The latest-reading table is kept merge-on-read: each merge appends the
# batch's own winners under its batch number (its cost follows the batch,
# however old the hours it touches), and compaction folds them into a new
# snapshot version now and then, next to the numbers of the batches it holds.
# Reading takes the newest snapshot and lets the winners of all other batches,
# whatever their numbers, replace its rows by key.
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("carbon_intensity", T.DoubleType(), True),
        T.StructField("cfe", T.DoubleType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)
SNAPSHOT_SCHEMA = T.StructType([*DELTA_SCHEMA.fields[:-1], T.StructField("upto", T.LongType(), True)])
FOLDED_SCHEMA = T.StructType([T.StructField("batch", T.LongType(), True), T.StructField("upto", T.LongType(), True)])
KEY = ["zone_id", "ts"]


def merge_latest(spark: SparkSession, raw_batch: DataFrame, table: str, batch: int) -> None:
    """Merge a batch of raw rows into the latest-reading table by (zone, hour).

    Only the batch's own winners are written, under its batch number, so a
    merge costs what the batch holds and running it again rewrites the same
    rows. Later deliveries win and ties are settled by value, so batches
    merged in any order give the same table.
    """
    winners = latest_per_key(keyed_deliveries(raw_batch)).withColumn("batch", F.lit(batch).cast("long"))
    write_batch_partitions(winners, f"{table}/deltas", ("batch",))


def merge_latest_days(raw: DataFrame, table: str) -> None:
    """Merge a history of raw rows in one pass, each UTC day of ingestion as a batch of its own.

    The result is that of merging the days one by one with ``merge_latest``. Rows
    are spread by day for writing, and large days over several tasks.
    """
    deliveries = keyed_deliveries(raw).withColumn("batch", day_batch("ingested_at"))
    write_batch_partitions(latest_per_key(deliveries, "batch").hint("rebalance", "batch"), f"{table}/deltas", ("batch",))


def _newest_snapshot(spark: SparkSession, table: str, upto: int | None) -> tuple[DataFrame | None, int | None]:
    snapshots = read_partitioned(spark, f"{table}/snapshots", SNAPSHOT_SCHEMA)
    if snapshots is None:
        return None, None
    versions = snapshots.select("upto").distinct()
    if upto is not None:
        versions = versions.filter(F.col("upto") <= upto)
    newest = versions.agg(F.max("upto")).first()[0]
    if newest is None:
        return None, None
    return snapshots.filter(F.col("upto") == newest).select(*LATEST_COLUMNS), newest


def _merged(spark: SparkSession, table: str, upto: int | None) -> tuple[DataFrame, list[int]]:
    """The current rows from batches up to ``upto`` (all, if not given), and the numbers of those batches."""
    base, snap = _newest_snapshot(spark, table, upto)
    deltas = read_partitioned(spark, f"{table}/deltas", DELTA_SCHEMA)
    if deltas is None:
        return spark.createDataFrame([], DELTA_SCHEMA).select(*LATEST_COLUMNS), []
    if upto is not None:
        deltas = deltas.filter(F.col("batch") <= upto)
    batches = [r.batch for r in deltas.select("batch").distinct().collect()]
    if base is None:
        return latest_per_key(deltas), batches
    folded = read_partitioned(spark, f"{table}/folded", FOLDED_SCHEMA)
    held = set() if folded is None else {r.batch for r in folded.filter(F.col("upto") == snap).collect()}
    recent = latest_per_key(deltas.filter(F.col("batch").isin([b for b in batches if b not in held])))
    keys = recent.select(*KEY)
    untouched = base.join(keys, KEY, "left_anti")
    touched = base.join(keys, KEY, "left_semi")
    return untouched.unionByName(latest_per_key(touched.unionByName(recent))), batches


def latest_table(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The current reading per (zone, hour): the newest snapshot with the winners of all other batches laid over it.

    Snapshot rows whose key has no other winner are kept as they are; the
    others are settled together with those winners. A batch merged after a
    snapshot of larger number counts like any other.
    """
    return _merged(spark, table, upto)[0]


def compact_latest(spark: SparkSession, table: str, upto: int) -> None:
    """Fold every merge up to batch ``upto`` into a new snapshot version.

    Earlier snapshots and merged batches stay where they are; readers use
    the newest snapshot, so removing old versions is left to the operator.
    """
    rows, batches = _merged(spark, table, upto)
    folded = rows.withColumn("upto", F.lit(upto).cast("long")).checkpoint(eager=True)
    write_batch_partitions(folded, f"{table}/snapshots", ("upto",))
    # Written last: until then readers lay all batches over the snapshot, with the same result.
    held = spark.createDataFrame([(b, upto) for b in batches], FOLDED_SCHEMA)
    write_batch_partitions(held.coalesce(1), f"{table}/folded", ("upto",))


def start_latest_upsert(
    spark: SparkSession,
    landing: str,
    base: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    compact_every: int = 4,
) -> StreamingQuery:
    """Maintain ``base/latest``: the current reading per zone and hour, merged per micro-batch.

    Every ``compact_every`` micro-batches the merges are folded into a new snapshot.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, batch, f"{base}/latest", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_latest(batch.sparkSession, f"{base}/latest", batch_id)

    writer = arrivals(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each)
    return _start(writer, f"{base}/_checkpoints/latest", available_now, interval)


# --------------------------------------------------------------------------
# Hourly means of on-time rows, each hour emitted once closed
#
# An hour closes ``late_after_seconds`` after it ends, measured on the
# ingestion clock: the latest ``ingested_at`` seen so far. The clock moves
# with arrivals, not with reading times, so a row stamped with a future hour
# cannot close hours early. Each micro-batch stores its new on-time rows
# (once per reading identity), moves the clock, and appends the hours whose
# closing time the clock passed in this batch. Rows later than their hour's
# closing time go to a side table.

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("clock_us", T.LongType(), True), T.StructField("batch", T.LongType(), True)]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("carbon_intensity", T.DoubleType(), True),
        T.StructField("cfe", T.DoubleType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)
HOURLY_COLUMNS = ("country", "ts", "carbon_intensity", "cfe", "rows")
MICROS = 1_000_000


def _hour_start_us(ts: str = "ts"):
    # Names ``ts`` once: where it is still to be parsed from text, each mention parses it again.
    since_1970 = F.col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since_1970.cast("interval second").cast("long") * MICROS


def _came_late(late_after_seconds: int):
    close_us = _hour_start_us() + F.lit((3600 + late_after_seconds) * MICROS)
    return F.unix_micros(F.col(RAW_INGESTED_AT)) > close_us


def _is_on_time(late_after_seconds: int):
    """True for valid rows that came before their hour closed, false for valid rows that came later, never true or false for others."""
    # Where the time text is not valid the comparison gives null, so the text need not be parsed again to see that.
    return F.when(is_valid_raw(F.col(RAW_TIME)), ~_came_late(late_after_seconds))


def split_on_time(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Raw rows that are valid and on time, and valid rows that came after their hour closed."""
    timed, on_time = with_parsed_time(raw), _is_on_time(late_after_seconds)
    return timed.filter(on_time).drop("ts"), timed.filter(~on_time).drop("ts")


def days_and_clock(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> tuple[list[tuple[int, int, int, int]], int | None]:
    """(year, month, day, rows) of the on-time rows of every day, and the latest ``ingested_at`` of all rows in epoch microseconds."""
    days = with_parsed_time(raw).groupBy(F.to_date("ts").alias("date")).agg(
        F.count_if(_is_on_time(late_after_seconds)).alias("rows"), F.max(F.unix_micros(RAW_INGESTED_AT)).alias("latest")
    )
    found = days.select(F.year("date"), F.month("date"), F.dayofmonth("date"), "rows", "latest").collect()
    return [tuple(r[:4]) for r in found if r.rows], max((r.latest for r in found if r.latest is not None), default=None)


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean of both measures and row count per (country, hour) of stored readings."""
    return readings.groupBy("country", "ts").agg(
        F.avg("carbon_intensity").alias("carbon_intensity"),
        F.avg("cfe").alias("cfe"),
        F.count(F.lit(1)).alias("rows"),
    )


def _month_index(epoch_us: int) -> int:
    """Months since year 0 of a UTC instant given in epoch microseconds."""
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=epoch_us)
    return t.year * 12 + t.month - 1


def _hours_between(stored: DataFrame, lo_us: int | None, hi_us: int | None) -> DataFrame:
    start = _hour_start_us()
    cond = F.lit(True)
    if lo_us is not None:
        cond = cond & (start > F.lit(lo_us))
    if hi_us is not None:
        cond = cond & (start <= F.lit(hi_us))
    return stored.filter(cond)


def emit_hours(
    spark: SparkSession,
    base: str,
    batch: int,
    clock_us: int | None,
    late_after_seconds: int = LATE_AFTER_SECONDS,
    folder: str = "hourly",
) -> None:
    """Append the hours whose closing time falls after the previous clock and at or before ``clock_us``.

    With ``clock_us`` None every hour not emitted yet is closed (the end of
    the input).
    """
    progress = read_partitioned(spark, f"{base}/progress", PROGRESS_SCHEMA)
    previous = None
    if progress is not None:
        previous = progress.filter(F.col("batch") < batch).agg(F.max("clock_us")).first()[0]
    offset = (3600 + late_after_seconds) * MICROS
    lo = None if previous is None else previous - offset
    hi = None if clock_us is None else clock_us - offset
    if lo is not None and hi is not None and hi <= lo:
        return
    stored = read_partitioned(spark, f"{base}/on_time", STORE_SCHEMA)
    if stored is None:
        return
    # Only the (year, month) partitions that can hold hours of the range are read.
    month_index = F.col("year") * 12 + F.col("month") - 1
    if lo is not None:
        stored = stored.filter(month_index >= _month_index(lo))
    if hi is not None:
        stored = stored.filter(month_index <= _month_index(hi))
    closed = hourly_means(_hours_between(stored, lo, hi)).withColumn("batch", F.lit(batch).cast("long"))
    write_batch_partitions(closed, f"{base}/{folder}", ("batch",))


def hourly_batch(spark: SparkSession, raw_batch: DataFrame, batch: int, base: str,
                 late_after_seconds: int = LATE_AFTER_SECONDS) -> None:
    """One micro-batch: late rows aside, new on-time rows stored, clock moved, closed hours appended."""
    on_time, late = split_on_time(raw_batch, late_after_seconds)
    write_batch_partitions(late.withColumn("batch", F.lit(batch).cast("long")), f"{base}/late", ("batch",))
    days, seen = days_and_clock(raw_batch, late_after_seconds)
    fresh = merge_batch(spark, on_time, batch, f"{base}/on_time", days=days)
    progress = read_partitioned(spark, f"{base}/progress", PROGRESS_SCHEMA)
    earlier = None if progress is None else progress.filter(F.col("batch") < batch).agg(F.max("clock_us")).first()[0]
    if earlier is not None:
        _correct_closed_hours(spark, fresh, base, batch, earlier - (3600 + late_after_seconds) * MICROS)
    known = [v for v in (seen, earlier) if v is not None]
    if not known:
        return
    clock = max(known)
    emit_hours(spark, base, batch, clock, late_after_seconds)
    write_batch_partitions(
        spark.createDataFrame([(clock, batch)], PROGRESS_SCHEMA), f"{base}/progress", ("batch",)
    )


def _correct_closed_hours(spark: SparkSession, fresh: DataFrame, base: str, batch: int, closed_up_to_us: int) -> None:
    """Emit again the hours already closed that received on-time rows in this batch.

    Files can land out of ingestion order, so an on-time row may arrive
    after its hour was emitted. Such hours are recomputed from all their
    stored rows and written as corrections under the batch number.
    """
    reopened = fresh.filter(_hour_start_us() <= F.lit(closed_up_to_us)).select("country", "ts", "year", "month")
    reopened = reopened.distinct().persist()
    if not reopened.isEmpty():
        months = [(r.year, r.month) for r in reopened.select("year", "month").distinct().collect()]
        stored = read_partitioned(spark, f"{base}/on_time", STORE_SCHEMA).filter(in_months(months))
        rows = stored.join(reopened.select("country", "ts"), ["country", "ts"], "left_semi")
        corrected = hourly_means(rows).withColumn("batch", F.lit(batch).cast("long"))
        write_batch_partitions(corrected, f"{base}/hourly_corrections", ("batch",))
    reopened.unpersist()


def start_hourly_on_time(
    spark: SparkSession,
    landing: str,
    base: str,
    late_after_seconds: int = LATE_AFTER_SECONDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Hourly means per country from on-time rows into ``base/hourly``, each hour once it has closed.

    Late rows go to ``base/late``; progress is kept in ``base/_checkpoints/hourly``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        hourly_batch(batch.sparkSession, batch, batch_id, base, late_after_seconds)

    writer = arrivals(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each)
    return _start(writer, f"{base}/_checkpoints/hourly", available_now, interval)


def close_open_hours(spark: SparkSession, base: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> None:
    """At the end of the input, append every hour the clock has not closed yet.

    The stream closes an hour only once later arrivals move the clock past
    it; when no more data will come, the remaining hours are final too. They
    are kept apart from the stream's own, whose batches go on counting: if
    data comes after all, the stream emits those hours anew and its versions win.
    """
    progress = read_partitioned(spark, f"{base}/progress", PROGRESS_SCHEMA)
    last = None if progress is None else progress.agg(F.max("batch")).first()[0]
    emit_hours(spark, base, 0 if last is None else last + 1, None, late_after_seconds, "hourly_at_end")


def hourly_result(spark: SparkSession, base: str) -> DataFrame:
    """Every hour emitted so far, in its newest version when an hour was corrected."""
    versions = spark.createDataFrame([], HOURLY_SCHEMA).withColumn("_order", F.lit(0))
    for order, folder in enumerate(("hourly_at_end", "hourly", "hourly_corrections")):
        some = read_partitioned(spark, f"{base}/{folder}", HOURLY_SCHEMA)
        if some is not None:
            versions = versions.unionByName(some.withColumn("_order", F.lit(order)))
    newest = F.max_by(F.struct("carbon_intensity", "cfe", "rows"), F.struct("batch", "_order")).alias("_v")
    return versions.groupBy("country", "ts").agg(newest).select(
        "country", "ts", "_v.carbon_intensity", "_v.cfe", "_v.rows"
    )


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows set aside because they arrived after their hour had closed."""
    return spark.read.parquet(f"{base}/late")


# --------------------------------------------------------------------------
# How much of each day's arrivals is late

ARRIVALS_SCHEMA = "country string, arrival_date date, rows bigint, late_rows bigint, batch bigint"


def start_late_counts(
    spark: SparkSession,
    landing: str,
    base: str,
    late_after_seconds: int = LATE_AFTER_SECONDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Count valid and late rows per country and day of arrival into ``base/arrivals``; late rows go to ``base/late``.

    Both are written under the batch number, so a batch that runs again after a stop replaces its own
    counts. Progress is kept in ``base/_checkpoints/arrivals``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        timed, came_late = with_parsed_time(batch), _came_late(late_after_seconds)
        # Only a row whose time could be parsed is late, so its text need not be parsed again to see that it is valid.
        late = timed.filter(came_late & is_valid_raw(F.col(RAW_TIME))).drop("ts")
        write_batch_partitions(late.withColumn("batch", number), f"{base}/late", ("batch",))
        # The batch is read a second time: keeping its whole rows in memory for the counts takes several times the size of its files.
        counts = timed.groupBy(F.col(RAW_COUNTRY).alias("country"), ingest_day().alias("arrival_date")).agg(
            F.count_if(is_valid_raw()).alias("rows"), F.count_if(is_valid_raw() & came_late).alias("late_rows")
        )
        write_batch_partitions(counts.filter("rows > 0").withColumn("batch", number), f"{base}/arrivals", ("batch",))

    writer = arrivals(spark, landing, max_files_per_trigger).writeStream.foreachBatch(each)
    return _start(writer, f"{base}/_checkpoints/arrivals", available_now, interval)


def late_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, late rows and their share per (country, arrival_date), over all batches so far."""
    counts = read_partitioned(spark, f"{base}/arrivals", ARRIVALS_SCHEMA)
    if counts is None:
        counts = spark.createDataFrame([], ARRIVALS_SCHEMA)
    total = counts.groupBy("country", "arrival_date").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    return total.withColumn("late_share", F.col("late_rows") / F.col("rows"))
