"""The analysis reports: yearly statistics, monthly and hourly trends, extremes,
quantiles and the hour-of-day summary.

Each report is a function of (spark, tables_dir) that returns a lazy
DataFrame: one plan from the raw table through cleaning to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import rank, stats
from gridlens.operators.clean import distinct_zone_readings
from gridlens.plans.readings import countries, raw_readings, readings, zones
from gridlens.schemas import COHORT_COUNTRIES, COHORT_YEAR, REPORT_COUNTRIES


def annual_stats_it_se(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean, minimum and maximum of both measures for Italy and Sweden."""
    return stats.annual_stats(readings(spark, tables_dir), REPORT_COUNTRIES)


def annual_stats_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean, minimum and maximum of both measures for every country as written."""
    return stats.annual_stats(readings(spark, tables_dir))


def monthly_means_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of both measures per country and month: the monthly trend."""
    return stats.monthly_means(readings(spark, tables_dir))


def hourly_profile_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of both measures per country and UTC hour of day, over all dates."""
    return stats.hourly_profile(readings(spark, tables_dir))


def country_year_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of both measures per country, year and UTC hour of day."""
    return stats.hourly_profile(readings(spark, tables_dir), by=("country", "year"))


def daily_country_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count and mean of both measures per country and UTC day."""
    return stats.daily_means(readings(spark, tables_dir))


def cohort_means_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering input: each listed country's mean 2024 carbon intensity."""
    means = stats.cohort_means(readings(spark, tables_dir, years=[COHORT_YEAR]), COHORT_COUNTRIES, COHORT_YEAR)
    return means.orderBy("country")


def cohort_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of the 30 listed countries: 2024 readings, non-null values, usable."""
    return stats.cohort_coverage(readings(spark, tables_dir, years=[COHORT_YEAR]), COHORT_COUNTRIES, COHORT_YEAR)


def continent_annual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly statistics per continent, pooling the readings of its countries."""
    return stats.group_annual_stats(readings(spark, tables_dir), countries(spark, tables_dir), "continent")


def zone_annual_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly statistics per grid zone, with the zone's canonical country.

    Valid raw rows count once per equal (zone, time, both structs).
    """
    per_zone = distinct_zone_readings(raw_readings(spark, tables_dir))
    stats_by_zone = (
        per_zone.groupBy("zone_id", "year")
        .agg(*stats.min_mean_max(("carbon_intensity", "cfe")))
    )
    zone_country = zones(spark, tables_dir).select("zone_id", "country")
    return (
        stats_by_zone.join(zone_country, "zone_id", "left")
        .select(
            "zone_id",
            "country",
            "year",
            "avg_carbon_intensity",
            "min_carbon_intensity",
            "max_carbon_intensity",
            "avg_cfe",
            "min_cfe",
            "max_cfe",
        )
        .orderBy("zone_id", "year")
    )


def zone_balanced_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means per canonical country that weigh every reporting zone equally.

    Each zone's monthly mean comes first (valid rows once per zone, time and
    both structs); a country's value is the mean of its zones' means, so a
    zone that delivers more rows does not dominate its country.
    """
    per_zone = (
        distinct_zone_readings(raw_readings(spark, tables_dir))
        .groupBy("zone_id", "year", "month")
        .agg(F.avg("carbon_intensity").alias("carbon_intensity"), F.avg("cfe").alias("cfe"))
    )
    return (
        per_zone.join(zones(spark, tables_dir).select("zone_id", "country"), "zone_id")
        .groupBy("country", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("zones"),
            F.avg("carbon_intensity").alias("carbon_intensity"),
            F.avg("cfe").alias("cfe"),
        )
        .orderBy("country", "year", "month")
    )


def intensity_cfe_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year: how closely carbon-free share moves against intensity."""
    return stats.measure_correlation(readings(spark, tables_dir))


def cleanest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: the UTC hour of day with the lowest and highest mean intensity, for shifting loads."""
    return stats.extreme_hours(readings(spark, tables_dir))


def stack_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings reshaped to one row per measure, labelled ``carbon-intensity`` or ``cfe``."""
    return stats.stack_metrics(
        readings(spark, tables_dir), ["ts", "country", "year", "month", "day", "hour"]
    )


def country_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of hourly carbon intensity per country and year."""
    return stats.quantiles_discrete(readings(spark, tables_dir), ["country", "year"], "carbon_intensity").orderBy(
        "country", "year"
    )


def country_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, linearly interpolated quartiles of hourly carbon intensity per country and year."""
    return stats.quantiles_linear(readings(spark, tables_dir), ["country", "year"], "carbon_intensity").orderBy(
        "country", "year"
    )


def hourly_summary_approx_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of every zone's hourly carbon intensity over all years."""
    per_zone = distinct_zone_readings(raw_readings(spark, tables_dir))
    return stats.quantiles_discrete(per_zone, ["zone_id"], "carbon_intensity").orderBy("zone_id")


def hourly_summary_it_se(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of Italy's and Sweden's 24 hour-of-day means, observed quartiles."""
    return stats.hourly_summary(
        readings(spark, tables_dir), REPORT_COUNTRIES, method="discrete", codes=countries(spark, tables_dir)
    )


def hourly_summary_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of Italy's and Sweden's hour-of-day means, interpolated quartiles."""
    return stats.hourly_summary(
        readings(spark, tables_dir), REPORT_COUNTRIES, method="linear", codes=countries(spark, tables_dir)
    )


def hourly_summary_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-number summary of every country's hour-of-day means, labelled by country code."""
    return stats.hourly_summary(readings(spark, tables_dir), None, method="discrete", codes=countries(spark, tables_dir))


def monthly_extremes_italy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Italy's five highest and lowest months by each measure's monthly mean."""
    return rank.monthly_extremes(readings(spark, tables_dir), ["Italy"], k=5)


def monthly_extremes_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest and lowest months by each measure, for every country."""
    return rank.monthly_extremes(readings(spark, tables_dir), None, k=5)


def top_k_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most carbon-intensive readings of each country, in a fixed order."""
    return rank.top_readings(readings(spark, tables_dir), k=10)


def yoy_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of each country's monthly means."""
    return rank.year_over_year(stats.means_by(readings(spark, tables_dir), stats.MONTH_KEYS))


def rolling_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means over the twelve months up to each month, per country: the trend without the seasons."""
    return stats.trailing_means(readings(spark, tables_dir)).orderBy("country", "year", "month")


def prepare_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings without rows whose intensity or CFE is not a number."""
    return readings(spark, tables_dir, drop_invalid=True)


def readings_sql_view(spark: SparkSession, tables_dir: str, view: str = "ElectricityData") -> DataFrame:
    """The yearly report answered in SQL over the readings registered as a view."""
    readings(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(ANNUAL_STATS_VIEW_SQL.format(view=view))


# The yearly report in Spark SQL, over the readings view.
ANNUAL_STATS_VIEW_SQL = """
WITH selected AS (
  SELECT country, year, carbon_intensity, cfe
  FROM {view}
  WHERE country IN ('Italy', 'Sweden')
)
SELECT country, year,
       avg(carbon_intensity) AS avg_carbon_intensity,
       min(carbon_intensity) AS min_carbon_intensity,
       max(carbon_intensity) AS max_carbon_intensity,
       avg(cfe) AS avg_cfe,
       min(cfe) AS min_cfe,
       max(cfe) AS max_cfe
FROM selected
GROUP BY country, year
ORDER BY country, year
"""

