"""Readings stored by month, where a delivery rewrites only the months it changes.

Each load writes the months that gained readings into a version of its own, and then a
manifest that names the live version of every month. The manifest is one file, and readers
follow the newest, so they see the state before a load or after it, never a mix. Versions that no
manifest names any more can be removed once their readers are done.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.schemas import READINGS_COLUMNS
from gridlens.streaming.store import IDENTITY, STORE_SCHEMA, clean_arrivals, in_months, read_partitioned

ROW_SCHEMA = T.StructType([*STORE_SCHEMA.fields[:-1], T.StructField("version", T.LongType(), True)])
MANIFEST_SCHEMA = "year int, month int, version bigint, readings bigint, added bigint, load bigint"


class MonthlyStore:
    """The readings under ``base``. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self._written: set[tuple[int, int, int]] = set()  # months and versions this object wrote

    def months(self) -> DataFrame:
        """The newest manifest: each month's live version, its readings, and how many of them came with that version."""
        manifests = read_partitioned(self.spark, f"{self.base}/manifest", MANIFEST_SCHEMA)
        newest = None if manifests is None else manifests.agg(F.max("load")).first()[0]
        if newest is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return manifests.where(F.col("load") == newest)

    def _live(self) -> list[tuple[int, int, int]]:
        # One row for each calendar month.
        return [(r.year, r.month, r.version) for r in self.months().collect()]

    def _rows(self, live: list[tuple[int, int, int]]) -> DataFrame:
        if not live:
            return self.spark.createDataFrame([], ROW_SCHEMA)
        rows = read_partitioned(self.spark, f"{self.base}/data", ROW_SCHEMA)
        return rows.where(_folder().isin([_folder_name(*m) for m in live]))  # prunes folders

    def readings(self) -> DataFrame:
        """The stored readings."""
        return self._rows(self._live()).select(*READINGS_COLUMNS)

    def bring_in(self, raw: DataFrame) -> int | None:
        """Add the readings of ``raw`` that are not stored yet; the number of the new version, or None if there were none."""
        arrivals = clean_arrivals(raw).persist()
        touched = [(r.year, r.month) for r in arrivals.select("year", "month").distinct().collect()]
        live = self._live()
        stored = self._rows([m for m in live if m[:2] in set(touched)])
        keys = ("year", "month", *IDENTITY)
        known = stored.select(*keys)
        fresh = arrivals.join(known, [arrivals[c].eqNullSafe(known[c]) for c in keys], "left_anti").persist()
        added = fresh.groupBy("year", "month").agg(F.count(F.lit(1)).alias("added")).collect()
        if added:
            version = time.time_ns() // 1000
            self._write(fresh, stored, {(r.year, r.month): r.added for r in added}, live, version)
        fresh.unpersist()
        arrivals.unpersist()
        return version if added else None

    def _write(self, fresh: DataFrame, stored: DataFrame, added: dict, live: list, version: int) -> None:
        whole = stored.where(in_months(list(added))).drop("version").unionByName(fresh)
        # Few files for each month, large months in several.
        whole.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(f"{self.base}/data/version={version}")
        self._written |= {(*m, version) for m in added}
        kept = self.months().where(~in_months(list(added))) if live else self.months()
        counted = self._rows([(*m, version) for m in added]).groupBy("year", "month", "version").agg(F.count(F.lit(1)).alias("readings"))
        gained = self.spark.createDataFrame([(*m, n) for m, n in added.items()], "year int, month int, added bigint")
        manifest = kept.drop("load").unionByName(counted.join(gained, ["year", "month"]))
        manifest.coalesce(1).write.parquet(f"{self.base}/manifest/load={version}")

    def remove_replaced(self) -> int:
        """Delete the replaced months that this object wrote itself; how many. Call it when nobody reads the state before any more."""
        replaced = self._written - set(self._live())
        for month in replaced:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/data/{_folder_name(*month)}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written -= replaced
        return len(replaced)


def _folder() -> Column:
    return F.concat(F.lit("version="), "version", F.lit("/year="), "year", F.lit("/month="), "month")


def _folder_name(year: int, month: int, version: int) -> str:
    return f"version={version}/year={year}/month={month}"
