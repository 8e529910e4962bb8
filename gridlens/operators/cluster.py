"""Clustering of countries and zones by their mean readings.

Two tools:

* ``kmeans_1d_sweep``: the exact k-means partition of one-dimensional
  features (the least within-cluster sum of squares), for every k of a
  range, scored by silhouette. For one number per entity the optimal
  clusters are runs of the sorted values, found by dynamic programming.
  Each group (for example a year) is solved in its own task with
  ``applyInPandas``; a group holds one row per entity of a bounded list.
* MLlib ``KMeans`` and ``ClusteringEvaluator`` for features of any
  dimension, fitted on a fixed partitioning so a seed gives the same model.

Clusters are numbered from 0 by ascending centroid (first feature).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Partitions the features are spread over before MLlib fits, so that a
# seed gives the same model whatever the upstream partitioning was.
FIT_PARTITIONS = 8


# --------------------------------------------------------------------------
# Exact one-dimensional k-means


def optimal_partition_1d(values: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Split sorted distinct ``values`` (with multiplicities ``weights``) into ``k`` runs.

    Returns the run index of each value and the least total weighted sum of
    squared deviations from the run means.
    """
    d = len(values)
    w = np.concatenate([[0.0], np.cumsum(weights)])
    s1 = np.concatenate([[0.0], np.cumsum(weights * values)])
    s2 = np.concatenate([[0.0], np.cumsum(weights * values * values)])

    def cost(i: int, j: int) -> float:  # values[i:j]
        n = w[j] - w[i]
        s = s1[j] - s1[i]
        return max(0.0, (s2[j] - s2[i]) - s * s / n)

    best = np.full((k + 1, d + 1), np.inf)
    cut = np.zeros((k + 1, d + 1), dtype=int)
    best[0, 0] = 0.0
    for m in range(1, k + 1):
        for j in range(m, d + 1):
            for i in range(m - 1, j):
                c = best[m - 1, i] + cost(i, j)
                if c < best[m, j]:
                    best[m, j], cut[m, j] = c, i
    labels = np.zeros(d, dtype=int)
    j = d
    for m in range(k, 0, -1):
        i = cut[m, j]
        labels[i:j] = m - 1
        j = i
    return labels, float(best[k, d])


def silhouette_1d(x: np.ndarray, labels: np.ndarray) -> float | None:
    """Mean silhouette with squared distance, from per-cluster means and variances.

    For a point ``x`` the mean squared distance to the points of a cluster
    with mean ``mu`` and variance ``var`` is ``(x - mu)^2 + var``; excluding
    the point itself from its own cluster scales that by ``n / (n - 1)``.
    A point alone in its cluster scores 0. ``None`` for fewer than two clusters.
    """
    ids = np.unique(labels)
    if len(ids) < 2:
        return None
    n = np.array([np.sum(labels == c) for c in ids], dtype=float)
    mu = np.array([x[labels == c].mean() for c in ids])
    var = np.array([((x[labels == c] - m) ** 2).mean() for c, m in zip(ids, mu)])
    to_cluster = (x[:, None] - mu[None, :]) ** 2 + var[None, :]
    own = np.searchsorted(ids, labels)
    rows = np.arange(len(x))
    size = n[own]
    a = np.where(size > 1, to_cluster[rows, own] * size / np.maximum(size - 1, 1), 0.0)
    others = to_cluster.copy()
    others[rows, own] = np.inf
    b = others.min(axis=1)
    score = np.where(a < b, 1 - a / np.where(b == 0, 1, b), np.where(a > b, b / np.where(a == 0, 1, a) - 1, 0.0))
    score = np.where(size > 1, score, 0.0)
    return float(score.mean())


SWEEP_FIELDS = "k int, cost double, silhouette double, {id} string, {value} double, cluster int, centroid double"


def kmeans_1d_sweep(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    value_col: str,
    k_min: int = 2,
    k_max: int = 14,
    fixed_k: int | None = None,
) -> DataFrame:
    """Exact 1-D k-means for every k in ``k_min..min(k_max, d)`` per group.

    ``d`` is the number of distinct values of the group; with ``fixed_k``
    only ``k = min(fixed_k, d)`` is solved. Returns one row per
    (group, k, entity): the entity's cluster and centroid, and the k's total
    cost (within-cluster sum of squares) and mean silhouette. A group with
    fewer than two distinct values gets a single row set with k = 1,
    cluster 0 and a null silhouette. Rows with a null value are ignored.
    """
    group_cols = list(group_cols)
    schema = ", ".join(
        [f"{c} {df.schema[c].dataType.simpleString()}" for c in group_cols]
        + [SWEEP_FIELDS.format(id=id_col, value=value_col)]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[value_col]).sort_values([value_col, id_col], kind="mergesort")
        if pdf.empty:
            return pd.DataFrame(columns=[*group_cols, "k", "cost", "silhouette", id_col, value_col, "cluster", "centroid"])
        x = pdf[value_col].to_numpy(dtype=float)
        distinct, inverse, counts = np.unique(x, return_inverse=True, return_counts=True)
        d = len(distinct)
        if fixed_k is not None:
            ks = [max(1, min(fixed_k, d))]
        else:
            ks = list(range(k_min, min(k_max, d) + 1)) if d >= 2 else [1]
        out = []
        for k in ks:
            labels_distinct, cost = optimal_partition_1d(distinct, counts.astype(float), k)
            labels = labels_distinct[inverse]
            centroids = np.array([x[labels == c].mean() for c in range(k)])
            part = pdf[[*group_cols, id_col, value_col]].copy()
            part["k"] = k
            part["cost"] = cost
            part["silhouette"] = silhouette_1d(x, labels) if k >= 2 else None
            part["cluster"] = labels.astype("int32")
            part["centroid"] = centroids[labels]
            out.append(part)
        res = pd.concat(out, ignore_index=True)
        res["k"] = res["k"].astype("int32")
        return res[[*group_cols, "k", "cost", "silhouette", id_col, value_col, "cluster", "centroid"]]

    keyed = df.select(*group_cols, id_col, value_col)
    if not group_cols:
        keyed = keyed.withColumn("_all", F.lit(0))
        schema = "_all int, " + schema
        return keyed.groupBy("_all").applyInPandas(lambda p: _with_all(solve, p), schema).drop("_all")
    return keyed.groupBy(*group_cols).applyInPandas(solve, schema)


def _with_all(solve, pdf: pd.DataFrame) -> pd.DataFrame:
    res = solve(pdf.drop(columns=["_all"]))
    res.insert(0, "_all", 0)
    return res


def best_k(sweep: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows of the k with the highest silhouette per group (smaller k on ties)."""
    per_k = sweep.groupBy(*group_cols, "k").agg(F.first("silhouette").alias("_s"))
    order = Window.partitionBy(*group_cols).orderBy(F.col("_s").desc_nulls_last(), F.col("k").asc())
    chosen = per_k.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).select(*group_cols, "k")
    return sweep.join(chosen, [*group_cols, "k"], "inner") if group_cols else sweep.join(chosen, ["k"], "inner")


def elbow(costs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The bend of each group's cost-per-k curve.

    Costs and k are scaled to [0, 1]; the bend is the k whose point lies
    furthest below the straight line from the first to the last point.
    Returns (group, k, cost, below_chord, is_bend).
    """
    g = list(group_cols)
    whole = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))  # at most one row per k
    k_lo, k_hi = F.min("k").over(whole), F.max("k").over(whole)
    c_first = F.min_by("cost", "k").over(whole)
    c_last = F.max_by("cost", "k").over(whole)
    c_lo, c_hi = F.min("cost").over(whole), F.max("cost").over(whole)
    x = (F.col("k") - k_lo) / F.greatest(k_hi - k_lo, F.lit(1))
    span = F.when(c_hi > c_lo, c_hi - c_lo).otherwise(F.lit(1.0))
    y = (F.col("cost") - c_lo) / span
    chord = ((c_first - c_lo) + ((c_last - c_lo) - (c_first - c_lo)) * x) / span
    scored = costs.select(*g, "k", "cost").withColumn("below_chord", chord - y)
    order = whole.orderBy(F.col("below_chord").desc(), F.col("k").asc())
    return scored.withColumn("is_bend", F.row_number().over(order) == 1).orderBy(*g, "k")


def nearest_centroid(value: Column, centroids: Sequence[float]) -> tuple[Column, Column]:
    """Cluster number (lower on ties) and distance of ``value`` to the nearest of ``centroids``.

    ``centroids`` are the fitted model's parameters, ordered by cluster number;
    without any, both are null.
    """
    if not centroids:
        return F.lit(None).cast("int"), F.lit(None).cast("double")
    dist = F.array(*[F.abs(value - F.lit(float(c))) for c in centroids])
    nearest = F.array_min(dist)
    cluster = (F.array_position(dist, nearest) - 1).cast("int")
    return cluster, nearest


# --------------------------------------------------------------------------
# MLlib k-means for features of any dimension


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one unscaled vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def scale_features(df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
    """Standardise a vector column to unit variance and zero mean."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True).fit(df).transform(df)


def fixed_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over a fixed number of partitions, sorted, so fits are repeatable."""
    return df.repartition(FIT_PARTITIONS, key).sortWithinPartitions(key)


def kmeans_fit(df: DataFrame, k: int, seed: int = 42, features: str = "features"):
    """Fit k-means with parallel (k-means||) initialisation."""
    return KMeans(k=k, seed=seed, featuresCol=features, predictionCol="prediction").fit(df)


def silhouette(df: DataFrame, features: str = "features", cluster: str = "prediction") -> float | None:
    """Mean silhouette with squared Euclidean distance; ``None`` for fewer than two clusters.

    Spark computes it from per-cluster sums, without comparing pairs of points.
    """
    if df.agg(F.countDistinct(cluster)).first()[0] < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol=features, predictionCol=cluster, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(df))


def group_silhouette(points: DataFrame, value_cols: Sequence[str], group_col: str) -> tuple[float | None, int, int]:
    """Silhouette of given groups (e.g. continents) of points, with point and group counts."""
    indexed = StringIndexer(inputCol=group_col, outputCol="_group").fit(points).transform(points)
    feats = assemble_features(indexed, value_cols)
    counts = feats.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(group_col).alias("g")).first()
    score = silhouette(feats, "features", "_group") if counts.g >= 2 else None
    return score, int(counts.n), int(counts.g)


def kmeans_sweep(
    df: DataFrame, key: str, features: str = "features", ks: Sequence[int] = range(2, 15), seed: int = 42
) -> tuple[list[tuple[int, float | None, float]], dict]:
    """Fit MLlib k-means for each k and score it by silhouette and training cost.

    Features are cached once on a fixed partitioning; each fit is a
    distributed job. k is capped at the number of distinct feature vectors.
    Returns ``[(k, silhouette, cost)]`` and the fitted models by k.
    """
    prepared = fixed_partitioning(df.select(key, features), key).cache()
    try:
        distinct = prepared.select(features).distinct().count()
        results, models = [], {}
        for k in ks:
            if k > distinct:
                break
            model = kmeans_fit(prepared, k, seed, features)
            scored = model.transform(prepared)
            results.append((k, silhouette(scored, features), float(model.summary.trainingCost)))
            models[k] = model
        return results, models
    finally:
        prepared.unpersist()


def label_by_centroid(scored: DataFrame, model, prediction: str = "prediction", out: str = "cluster") -> DataFrame:
    """Renumber MLlib's arbitrary cluster ids from 0 by ascending centroid (first coordinate)."""
    centers = [(i, float(c[0]), [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    order = {old: new for new, (old, _, _) in enumerate(sorted(centers, key=lambda t: (t[1], t[2])))}
    mapping = F.create_map(*[x for old, new in order.items() for x in (F.lit(old), F.lit(new))])
    return scored.withColumn(out, mapping[F.col(prediction)].cast("int"))
