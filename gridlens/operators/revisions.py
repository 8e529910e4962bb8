"""What readings said at a past instant, next to what they say now.

Readings are delivered late and restated, so a published figure may no longer
hold. One grouping by zone and hour gives the value of each zone-hour at any number of instants:
the delivery that was the latest by then. Sums per zone follow before countries are
looked up, so only few rows are joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.schemas import METRICS


def values_as_of(deliveries: DataFrame, before: Mapping[str, Column | None]) -> DataFrame:
    """One row per (zone_id, ts) with a struct (carbon_intensity, cfe) for each name in ``before``.

    It holds the delivery with the latest ``ingested_at`` before that instant (None: of all), among equal times the one with the higher
    carbon intensity, then the higher CFE. It is null if nothing was delivered by then. An instant can depend on ``ts``.
    """
    delivery = F.struct("ingested_at", "carbon_intensity", "cfe")
    latest = [F.max(delivery if instant is None else F.when(F.col("ingested_at") < instant, delivery)).alias(name) for name, instant in before.items()]
    return deliveries.groupBy("zone_id", "ts").agg(*latest)


def publication_time(ts: Column, month: int = 2) -> Column:
    """When a reading's year is published: 00:00 UTC on the first of ``month`` of the year after."""
    zero = F.lit(0)
    return F.make_timestamp(F.year(ts) + 1, F.lit(month), F.lit(1), zero, zero, zero, F.lit("UTC"))


def annual_revisions(deliveries: DataFrame, zones: DataFrame, month: int = 2) -> DataFrame:
    """Per country and year, hours and means as published and as they are now.

    A country is that of the zone in ``zones``; zones not listed there are left out. Repeated deliveries change nothing.
    """
    states = {"published": publication_time(F.col("ts"), month), "current": None}
    sums = []
    for name in states:
        sums += [F.count(name).alias(f"{name}_hours")]
        for m in METRICS:
            sums += [F.sum(f"{name}.{m}").alias(f"{name}_sum_{m}"), F.count(f"{name}.{m}").alias(f"{name}_n_{m}")]
    by_zone = values_as_of(deliveries, states).groupBy("zone_id", F.year("ts").cast("int").alias("year")).agg(*sums)
    located = by_zone.join(zones.select("zone_id", "country"), "zone_id").groupBy("country", "year")
    mean = lambda name, m: F.when(F.sum(f"{name}_n_{m}") > 0, F.sum(f"{name}_sum_{m}") / F.sum(f"{name}_n_{m}")).alias(f"{name}_{m}")
    return located.agg(
        F.sum("published_hours").alias("published_hours"), F.sum("current_hours").alias("current_hours"),
        *[mean(name, m) for m in METRICS for name in states],
    )
