"""Clustering reports: countries by their yearly mean carbon intensity, zones by
their mean intensity and carbon-free share.

The country features are one mean per country of a fixed 30-name list, so
a year's clustering input never exceeds 30 rows whatever the data volume;
computing those means is the distributed part and reads every reading of
the years asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import cluster, stats
from gridlens.operators.clean import distinct_zone_readings
from gridlens.plans.readings import countries, raw_readings, readings, zones
from gridlens.schemas import COHORT_COUNTRIES, COHORT_YEAR
from gridlens.sources import files

CLUSTER_YEARS = (2021, 2022, 2023, 2024)
FIXED_K = 5


def _cohort_means(spark: SparkSession, tables_dir: str, year: int = COHORT_YEAR) -> DataFrame:
    return stats.cohort_means(readings(spark, tables_dir, years=[year]), COHORT_COUNTRIES, year)


def _cohort_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    sweep = cluster.kmeans_1d_sweep(_cohort_means(spark, tables_dir), [], "country", "mean_carbon_intensity")
    return cluster.best_k(sweep, [])


def cluster_countries_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 listed countries grouped by 2024 mean carbon intensity, k chosen by silhouette."""
    return _cohort_clusters(spark, tables_dir).select("country", "cluster").orderBy("cluster", "country")


def cluster_countries_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country clustering run separately for each year 2021 to 2024."""
    means = (
        readings(spark, tables_dir, years=CLUSTER_YEARS)
        .filter(F.col("country").isin(list(COHORT_COUNTRIES)))
        .groupBy("year", "country")
        .agg(F.avg("carbon_intensity").alias("mean_carbon_intensity"))
        .filter(F.col("mean_carbon_intensity").isNotNull())
    )
    sweep = cluster.kmeans_1d_sweep(means, ["year"], "country", "mean_carbon_intensity")
    return cluster.best_k(sweep, ["year"]).select("year", "country", "cluster").orderBy("year", "cluster", "country")


def kmeans_fixed_k(spark: SparkSession, tables_dir: str, k: int = FIXED_K) -> DataFrame:
    """The 30 countries' 2024 means split into ``k`` least-squares groups, with centroids."""
    sweep = cluster.kmeans_1d_sweep(_cohort_means(spark, tables_dir), [], "country", "mean_carbon_intensity", fixed_k=k)
    return sweep.select("country", "cluster", "centroid").orderBy("cluster", "country")


def assign_clusters_new_year(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Each country's mean of ``year`` placed in the nearest cluster of the 2024 clustering.

    The 2024 clustering is the model: at most 14 centroids, brought to the
    driver like any fitted model and applied to the new points as a column
    expression.
    """
    model = (
        _cohort_clusters(spark, tables_dir)
        .groupBy("cluster")
        .agg(F.avg("mean_carbon_intensity").alias("centroid"))
        .orderBy("cluster")
        .collect()
    )
    centroids = [r.centroid for r in model]
    points = _cohort_means(spark, tables_dir, year)
    nearest, distance = cluster.nearest_centroid(F.col("mean_carbon_intensity"), centroids)
    return points.select("country", "mean_carbon_intensity", nearest.alias("cluster"), distance.alias("distance")).orderBy(
        "country"
    )


def continent_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the 30 countries' 2024 means grouped by continent."""
    means = files.written_once(_cohort_means(spark, tables_dir), "country-means")
    points = means.join(countries(spark, tables_dir).select("country", "continent"), "country")
    score, n, groups = cluster.group_silhouette(points, ["mean_carbon_intensity"], "continent")
    return spark.createDataFrame([(score, n, groups)], "silhouette double, points bigint, groups bigint")


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLlib k-means for k = 2..14 on the 2024 means, with silhouette, cost and the best k."""
    feats = cluster.assemble_features(_cohort_means(spark, tables_dir), ["mean_carbon_intensity"])
    results, _ = cluster.kmeans_sweep(feats, "country", ks=range(2, 15))
    scored = [r for r in results if r[1] is not None]
    best = max(scored, key=lambda r: (r[1], -r[0]))[0] if scored else None
    rows = [(k, s, c, k == best) for k, s, c in results]
    return spark.createDataFrame(rows, "k int, silhouette double, cost double, best boolean").orderBy("k")


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least within-cluster cost per k over the 2024 means, and the k at the bend."""
    sweep = cluster.kmeans_1d_sweep(_cohort_means(spark, tables_dir), [], "country", "mean_carbon_intensity")
    costs = sweep.groupBy("k").agg(F.first("cost").alias("cost"), F.first("silhouette").alias("silhouette"))
    bend = cluster.elbow(costs)
    return bend.join(costs.select("k", "silhouette"), "k").select(
        "k", "cost", "silhouette", "below_chord", "is_bend"
    ).orderBy("k")


def cluster_zones_profile(spark: SparkSession, tables_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Grid zones grouped by standardised mean intensity and mean carbon-free share.

    k is chosen by silhouette among ``ks``; clusters are numbered by
    ascending centroid intensity. Zones lacking either mean are left out.
    """
    profile = (
        distinct_zone_readings(raw_readings(spark, tables_dir))
        .groupBy("zone_id")
        .agg(F.avg("carbon_intensity").alias("mean_carbon_intensity"), F.avg("cfe").alias("mean_cfe"))
        .filter(F.col("mean_carbon_intensity").isNotNull() & F.col("mean_cfe").isNotNull())
    )
    profile = files.written_once(profile, "zone-profile")
    named = zones(spark, tables_dir).select("zone_id", "country")
    columns = ["zone_id", "country", "mean_carbon_intensity", "mean_cfe"]
    if profile.isEmpty():
        return profile.join(named, "zone_id", "left").select(
            *columns, *[F.lit(None).cast(t).alias(c) for c, t in (("cluster", "int"), ("k", "int"), ("silhouette", "double"))]
        )
    feats = cluster.scale_features(cluster.assemble_features(profile, ["mean_carbon_intensity", "mean_cfe"]))
    results, models = cluster.kmeans_sweep(feats, "zone_id", features="scaled", ks=ks)
    scored = [r for r in results if r[1] is not None]
    if not scored:
        labelled = profile.withColumn("cluster", F.lit(0))
        k, score = 1, None
    else:
        k, score, _ = max(scored, key=lambda r: (r[1], -r[0]))
        model = models[k]
        labelled = cluster.label_by_centroid(model.transform(feats), model)
    return (
        labelled.join(named, "zone_id", "left")
        .select(
            *columns,
            F.col("cluster").cast("int").alias("cluster"),
            F.lit(k).cast("int").alias("k"),
            F.lit(score).cast("double").alias("silhouette"),
        )
        .orderBy("cluster", "zone_id")
    )
