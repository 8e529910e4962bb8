"""Whitening of embeddings: uncorrelated components of variance one, from exact sums.

Entries become whole numbers. Less the dimension's smallest value, each is a few
bits long. Every task packs one bit of one dimension of many rows into machine
words (a plane). The number of bits that two planes share, weighted by the planes'
powers of two, adds up to the exact sum of products of two dimensions. So the
covariance is exact whatever the order of rows, and is rounded once, before its
eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
_LIMIT = 2.0**62


class Fit(NamedTuple):
    """``n`` vectors; by dimension, their smallest entry, the bits that any entry less that one needs, and the sum of those differences;
    the leading eigenvectors (columns) of the covariance with their eigenvalues, and its trace.
    """

    n: int
    low: np.ndarray
    widths: np.ndarray
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    trace: float


def _finite(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).alias("id"), v.alias("v")).where(fine & (F.size("v") > 0))


def _whole(column: pa.Array, dim: int) -> np.ndarray:
    """Entries as whole numbers, one row for each vector."""
    values = np.asarray(column.flatten()).reshape(-1, dim)
    return np.clip(np.floor(SCALE * values), -_LIMIT, _LIMIT).astype(np.int64) + SHIFT


def _ranges(dim: int):
    """Smallest and largest entry of each dimension among a task's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(dim, np.iinfo(np.int64).max), np.full(dim, np.iinfo(np.int64).min)
        for batch in batches:
            x = _whole(batch.column(0), dim)
            low, high = np.minimum(low, x.min(axis=0, initial=np.iinfo(np.int64).max)), np.maximum(high, x.max(axis=0, initial=np.iinfo(np.int64).min))
        yield pa.RecordBatch.from_arrays([pa.array(range(dim), pa.int32()), pa.array(low), pa.array(high)], ["i", "low", "high"])

    return run


def bit_planes(x: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Bits of the columns of ``x`` (``widths`` bits each, lowest first), every 64 rows in one word."""
    rows = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.int64)
    rows[: len(x)] = x
    bits = [(rows[:, i] >> b & 1).astype(np.uint8) for i, width in enumerate(widths) for b in range(width)]
    return np.packbits(np.array(bits, np.uint8).reshape(-1, len(rows)), axis=1).view(np.uint64)


def products(x: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums, and sums of products of any two columns from the i-th on, as Python integers."""
    planes = bit_planes(x, widths)
    ends = np.append(0, np.cumsum(widths))
    # A plane's bits count for its power of two. Python integers hold what 64 bits may not.
    weight = np.array([1 << b for width in widths for b in range(width)], object)
    count = lambda bits: np.bitwise_count(bits).sum(axis=1, dtype=np.int64).astype(object)
    fold = lambda counts, first: [(counts[a - ends[first] : b - ends[first]] * weight[a:b]).sum() for a, b in zip(ends[first:], ends[first + 1 :])]
    out = np.zeros((len(widths), len(widths)), object)
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        shared = np.zeros(len(planes) - a, object)
        for k in range(a, b):
            shared += count(planes[a:] & planes[k]) * weight[k]
        out[i, i:] = fold(shared, i)
    return np.array(fold(count(planes), 0), object), out


def _sums(low: np.ndarray, widths: np.ndarray):
    """One task's exact sums (j = -1) and products (i, j)."""
    dim = len(low)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, scatter, n = np.zeros(dim, object), np.zeros((dim, dim), object), 0
        for batch in batches:
            x = _whole(batch.column(0), dim) - low
            one, two = products(x, widths)
            sums, scatter, n = sums + one, scatter + two, n + len(x)
        cells = [(i, -1, sums[i]) for i in range(dim)] + [(i, j, scatter[i, j]) for i in range(dim) for j in range(i, dim)] + [(-1, -1, n)]
        i, j, total = zip(*cells)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(int(x)) for x in total])], ["i", "j", "total"])

    return run


def fit(vectors: DataFrame, dim: int, components: int = COMPONENTS) -> Fit:
    """Learn the leading components of vectors (``v``) of ``dim`` entries. Only numbers by pair of dimensions reach the driver."""
    entries = vectors.select("v")
    spans = entries.mapInArrow(_ranges(dim), "i int, low long, high long").groupBy("i").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    low, high = (np.array(x, np.int64) for x in zip(*[(r.low, r.high) for r in spans.orderBy("i").collect()]))
    widths = np.array([(int(b) - int(a)).bit_length() for a, b in zip(low, high)])
    totals = entries.mapInArrow(_sums(low, widths), "i int, j int, total string").groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    cells = {(r.i, r.j): int(r.total) for r in totals.collect()}
    n = cells[-1, -1]
    shifted = [cells[i, -1] for i in range(dim)]
    covariance = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            # Centred as whole numbers; the division rounds once.
            covariance[i, j] = covariance[j, i] = (n * cells[i, j] - shifted[i] * shifted[j]) / (n * n)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    trace = float(np.trace(covariance))
    variances = np.where(values[order] > trace * dim * np.finfo(float).eps, values[order], 0)
    return Fit(n, low, widths, shifted, axes[:, order], variances, trace)


def _project(model: Fit):
    """Each fitted vector's squared distance from the mean times n squared, exact, and its whitened components."""
    dim = len(model.low)
    # No difference from the mean, times n, is larger than n times the dimension's range.
    reach = model.n << int(model.widths.max())
    kind = np.int64 if dim * reach * reach < 1 << 63 else object
    sums = np.array(model.sums, kind)
    scale = np.array([1 / np.sqrt(v) if v > 0 else np.nan for v in model.variances])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = model.n * (_whole(batch.column(1), dim) - model.low).astype(kind) - sums
            far = pa.array([str(x) for x in (away * away).sum(axis=1)], pa.string())
            white = (away.astype(np.float64) / model.n) @ model.vectors * scale
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * len(scale), pa.int32()), pa.array(white.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), far, lists], ["id", "deviation", "whitened"])

    return run


def _cross(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total, sums = np.zeros((size, size)), np.zeros(size)
    for batch in batches:
        w = np.asarray(batch.column(0).flatten(), np.float64).reshape(-1, size)
        total, sums = total + w.T @ w, sums + w.sum(axis=0)
    i, j = np.indices((size, size + 1)).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(np.column_stack([total, sums]).ravel())], ["i", "j", "total"])


def identity_error(white: DataFrame, n: int, size: int) -> float:
    """Largest distance of the covariance of ``whitened`` from the identity, over its first ``size`` components."""
    cells = white.select("whitened").mapInArrow(lambda x: _cross(x, size), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    c = np.zeros((size, size + 1))
    for r in cells.collect():
        c[r.i, r.j] = r.total / n
    return float(np.abs(c[:, :size] - np.outer(c[:, size], c[:, size]) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector, one row for each.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (vectors fitted), ``deviation`` (squared distance from the mean
    times n squared, exact), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.
    Null and empty vectors and those with null or non-finite entries are left out, also from the fit. Vectors of
    another length than most have are left out as well. Repeated rows count each time. Components without variance have null in ``whitened``.
    """
    some = _finite(vectors, id_col, vector_col)
    kind = some.schema["id"].dataType.simpleString()
    lengths = some.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if lengths is None:
        return some.sparkSession.createDataFrame([], f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    some = some.where(F.size("v") == lengths.dim)
    model = fit(some, lengths.dim, components)
    white = some.select("id", "v").mapInArrow(_project(model), f"id {kind}, deviation string, whitened array<double>")
    full = int((model.variances > 0).sum())
    error = identity_error(white.select(F.slice("whitened", 1, full).alias("whitened")), model.n, full) if full else 0.0
    shares = F.array(*[F.lit(float(v / model.trace) if model.trace else None).cast("double") for v in model.variances])
    return white.select(F.col("id").alias(id_col), F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        id_col, (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of all embeddings."""
    white = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))
