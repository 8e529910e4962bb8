"""One run that brings the dashboards up to date.

The readings are cleaned and stored, the application's four reports are computed
from the stored table and delivered as CSV files and time-series points, and every panel's
points are cut to the range it shows. All of it lies at one place for each set
of input tables; a rerun replaces it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import series
from gridlens.operators.rank import union_all
from gridlens.plans.delivery import deliver
from gridlens.plans.readings import countries
from gridlens.plans.storage import REPORT_ORDER, four_reports, prepare_readings
from gridlens.schemas import METRIC_LABELS, METRICS
from gridlens.sources import files

SUMMARY_FIELDS = ("min", "p25", "p50", "p75", "max")
# Panel: the report it draws, the tag values it picks, the fields it shows.
PANELS = {
    "annual-carbon-intensity": ("q1", {}, ("avg_carbon_intensity",)),
    "annual-cfe": ("q1", {}, ("avg_cfe",)),
    "monthly-carbon-intensity": ("q2", {}, ("carbon_intensity",)),
    "monthly-cfe": ("q2", {}, ("cfe",)),
    **{f"hourly-{METRIC_LABELS[m]}": ("q3", {"metric": [METRIC_LABELS[m]]}, SUMMARY_FIELDS) for m in METRICS},
}


def refresh_dashboards(
    spark: SparkSession, tables_dir: str, dest: str | None = None, stop: datetime = datetime(2025, 1, 1), years: int = 5
) -> DataFrame:
    """Compute and deliver all reports, and return what every panel shows for the ``years`` before ``stop``."""
    dest = dest or files.fixed_dir(spark, "dashboards", tables_dir)
    stored = prepare_readings(spark, tables_dir, f"{dest}/readings")
    reports = four_reports(stored, countries(spark, tables_dir))
    points = {name: series.to_points(deliver(report, REPORT_ORDER[name], f"{dest}/{name}", name), name) for name, report in reports.items()}
    shown = [
        series.filter_points(points[report], stop=stop, months_back=12 * years, fields=fields, tags=tags).select(
            F.lit(panel).alias("panel"), F.col("tags")["country"].alias("country"), "time", "field", "value"
        )
        for panel, (report, tags, fields) in PANELS.items()
    ]
    return union_all(*shown).distinct().orderBy("panel", "country", "time", "field")
