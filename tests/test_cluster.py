"""Clustering against brute force: exhaustive partitions and pairwise silhouettes."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from gridlens.operators import cluster
from gridlens.plans import clustering, reports


def pairwise_silhouette(x, labels):
    x = np.asarray(x, dtype=float)
    labels = np.asarray(labels)
    if len(set(labels)) < 2:
        return None
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = np.sum((x[own] - x[i]) ** 2) / (own.sum() - 1)
        b = min(np.mean((x[labels == c] - x[i]) ** 2) for c in set(labels) if c != labels[i])
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(scores))


def brute_partition(values, k):
    """Least-SSE split of sorted values into k runs (equal values kept together)."""
    xs = sorted(values)
    distinct = sorted(set(xs))
    best = None
    for cuts in itertools.combinations(range(1, len(distinct)), k - 1):
        bounds = [0, *cuts, len(distinct)]
        groups = [distinct[bounds[i] : bounds[i + 1]] for i in range(k)]
        label_of = {v: g for g, vals in enumerate(groups) for v in vals}
        labels = [label_of[v] for v in xs]
        sse = 0.0
        for g in range(k):
            member = [v for v, lab in zip(xs, labels) if lab == g]
            m = sum(member) / len(member)
            sse += sum((v - m) ** 2 for v in member)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, labels)
    return xs, best


def recursive_partition(values, k):
    """Least-SSE split of sorted values into k runs, by memoised recursion over distinct values."""
    from functools import lru_cache

    xs = sorted(values)
    distinct = sorted(set(xs))
    count = {v: xs.count(v) for v in distinct}

    def sse(i, j):
        members = [v for v in distinct[i:j] for _ in range(count[v])]
        m = sum(members) / len(members)
        return sum((v - m) ** 2 for v in members)

    @lru_cache(maxsize=None)
    def solve(j, m):  # best split of distinct[:j] into m runs
        if m == 1:
            return sse(0, j), (0,)
        best = None
        for i in range(m - 1, j):
            cost, starts = solve(i, m - 1)
            total = cost + sse(i, j)
            if best is None or total < best[0] - 1e-9:
                best = (total, starts + (i,))
        return best

    cost, starts = solve(len(distinct), k)
    bounds = [*starts, len(distinct)]
    label_of = {v: g for g in range(k) for v in distinct[bounds[g] : bounds[g + 1]]}
    return xs, (cost, [label_of[v] for v in xs])


def test_silhouette_of_the_worked_example():
    x = np.array([0, 1, 3, 10, 12, 50], dtype=float)
    labels = np.array([0, 0, 0, 1, 1, 2])
    assert math.isclose(cluster.silhouette_1d(x, labels), 0.791234654037794, rel_tol=1e-12)
    assert math.isclose(pairwise_silhouette(x, labels), 0.791234654037794, rel_tol=1e-12)


@pytest.mark.parametrize("seed", range(6))
def test_exact_partition_and_silhouette_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.uniform(0, 500, size=9), 1)
    values[3] = values[5]  # a repeated value must stay in one cluster
    distinct, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    for k in range(2, 6):
        labels_d, cost = cluster.optimal_partition_1d(distinct, counts.astype(float), k)
        xs, (brute_sse, _) = brute_partition(values.tolist(), k)
        assert math.isclose(cost, brute_sse, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(recursive_partition(values.tolist(), k)[1][0], brute_sse, rel_tol=1e-9, abs_tol=1e-6)
        labels = labels_d[inverse]
        assert math.isclose(cluster.silhouette_1d(values, labels), pairwise_silhouette(values, labels), rel_tol=1e-9)


def test_country_clustering_picks_best_silhouette(spark, odd_dir):
    means = {r.country: r.mean_carbon_intensity for r in reports.cohort_means_2024(spark, odd_dir).collect()}
    got = {r.country: r.cluster for r in clustering.cluster_countries_2024(spark, odd_dir).collect()}
    assert set(got) == set(means)
    names = sorted(means, key=lambda c: (means[c], c))
    x = [means[c] for c in names]
    best = None
    for k in range(2, min(14, len(set(x))) + 1):
        _, (sse, labels) = recursive_partition(x, k)
        score = pairwise_silhouette(x, labels)
        if best is None or score > best[0] + 1e-12:
            best = (score, labels)
    expected = dict(zip(names, best[1]))
    assert got == expected


def test_clusters_are_numbered_by_ascending_centroid(spark, odd_dir):
    rows = clustering.kmeans_fixed_k(spark, odd_dir).collect()
    centroid_of = {}
    for r in rows:
        centroid_of.setdefault(r.cluster, r.centroid)
        assert centroid_of[r.cluster] == r.centroid
    ordered = [centroid_of[c] for c in sorted(centroid_of)]
    assert ordered == sorted(ordered) and len(ordered) == min(5, len({r.centroid for r in rows}))


def test_yearly_clustering_for_2024_equals_the_2024_report(spark, odd_dir):
    by_year = {(r.country, r.cluster) for r in clustering.cluster_countries_by_year(spark, odd_dir).collect() if r.year == 2024}
    single = {(r.country, r.cluster) for r in clustering.cluster_countries_2024(spark, odd_dir).collect()}
    assert by_year == single


def test_new_year_points_go_to_the_nearest_centroid(spark, odd_dir):
    assigned = clustering.assign_clusters_new_year(spark, odd_dir).collect()
    model = clustering._cohort_clusters(spark, odd_dir).groupBy("cluster").avg("mean_carbon_intensity").collect()
    centroids = dict((r[0], r[1]) for r in model)
    for r in assigned:
        dists = {c: abs(r.mean_carbon_intensity - m) for c, m in centroids.items()}
        best = min(dists.values())
        assert r.cluster == min(c for c, d in dists.items() if d == best)
        assert math.isclose(r.distance, best, rel_tol=1e-12, abs_tol=1e-12)


def test_continent_silhouette_matches_pairwise_formula(spark, odd_dir):
    row = clustering.continent_silhouette(spark, odd_dir).first()
    means = reports.cohort_means_2024(spark, odd_dir).collect()
    continent = {r.country: r.continent for r in spark.read.parquet(f"{odd_dir}/grid_countries.parquet").collect()}
    pts = [(r.mean_carbon_intensity, continent[r.country]) for r in means if r.country in continent]
    expected = pairwise_silhouette([p[0] for p in pts], [p[1] for p in pts])
    assert row.points == len(pts) and row.groups == len({p[1] for p in pts})
    assert math.isclose(row.silhouette, expected, rel_tol=1e-9)


def test_elbow_marks_one_bend(spark, odd_dir):
    rows = clustering.kmeans_elbow(spark, odd_dir).collect()
    assert sum(r.is_bend for r in rows) == 1
    costs = [r.cost for r in sorted(rows, key=lambda r: r.k)]
    assert all(a >= b - 1e-9 for a, b in zip(costs, costs[1:]))


def test_mllib_sweep_reports_each_k_once(spark, odd_dir):
    rows = clustering.kmeans_k_sweep(spark, odd_dir).collect()
    assert [r.k for r in rows] == list(range(2, 2 + len(rows)))
    assert sum(r.best for r in rows) == 1


def test_zone_profile_labels_every_zone(spark, odd_dir):
    rows = clustering.cluster_zones_profile(spark, odd_dir).collect()
    assert rows and len({r.zone_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} == set(range(rows[0].k))
