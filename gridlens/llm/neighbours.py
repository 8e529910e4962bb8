"""Nearest neighbours by multi-index hashing.

A rotation learnt from a bounded sample turns every vector into a binary code,
one bit for each dimension. The code is cut into substrings of eight bits and
every block of vectors is indexed by each substring. Two codes within a
Hamming radius r must agree, up to r divided by the number of substrings, in
one of them at least; probing those buckets therefore finds every code within
the radius. What is found is ranked by the cosine of the original vectors.

The sample also sets the radius: it covers the wanted share of the true
neighbours within the sample, which lie farther off than those in the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.vectors import matrix, unit, usable

SAMPLE_ROWS = 4096
BLOCK_ROWS = 16_384
COVER = 0.98
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class BinaryCode:
    """Signs after a rotation that brings unit vectors close to the corners of a cube."""

    def __init__(self, sample: np.ndarray, k: int, cover: float = COVER, rounds: int = 30):
        dim = sample.shape[1]
        self.rotation = np.linalg.qr(np.random.default_rng(0).standard_normal((dim, dim)))[0]
        for _ in range(rounds):
            corners = np.where(sample @ self.rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ corners)
            self.rotation = left @ right
        codes, asked = self.encode(sample), slice(0, 512)
        near = sample[asked] @ sample.T
        near[np.arange(len(near)), np.arange(len(near))] = -2
        best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
        far = _ONES[codes[asked][:, None, :] ^ codes[best]].sum(axis=2, dtype=np.int64)
        self.radius = int(np.quantile(far, cover, method="higher")) if far.size else 0

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ self.rotation >= 0, axis=1)


class SubstringIndex:
    """The codes of one block of vectors, listed by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.start = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in ``radius`` bits at most."""
        parts = self.codes.shape[1]
        share, more = divmod(radius, parts)
        found = np.zeros(len(self.codes), bool)
        for j in range(parts):
            # Were all of these farther off, the distances would add up to more than the radius.
            near = np.flatnonzero(_ONES[np.arange(256) ^ code[j]] <= (share if j <= more else share - 1))
            start, order = self.start[j], self.order[j]
            found[np.concatenate([order[:0], *[order[start[v] : start[v + 1]] for v in near.tolist()]])] = True
        rows = np.flatnonzero(found)
        return rows[_ONES[self.codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine in double precision.

    ``queries`` has the same columns as ``vectors``; a query's own id is no candidate. Columns:
    ``query_id``, ``rank`` from 1, the id, ``score``; ties go to the smaller id. Vectors without a direction take no
    part, and vectors of different length never meet. With fewer than ``k`` candidates all are given.
    Repeated ids count once.
    """
    rows = usable(vectors, id_col, vector_col).dropDuplicates(["id"])
    asked = usable(queries, id_col, vector_col).dropDuplicates(["id"])
    kind = rows.schema["id"].dataType.simpleString()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    codes = {dim: BinaryCode(unit(matrix(group["v"])), k) for dim, group in sample.groupby("dim")}
    shared = vectors.sparkSession.sparkContext.broadcast(codes)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    batches = max(1, -(-asked.count() // BLOCK_ROWS))

    def search(block: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(batch):
            x, q = unit(matrix(block["v"])), unit(matrix(batch["v"]))
            ids = block["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            x, ids = x[order], ids[order]
            code = shared.value.get(x.shape[1]) or BinaryCode(x[:SAMPLE_ROWS], k)
            index = SubstringIndex(code.encode(x))
            for own, vector, bits in zip(batch["id"].tolist(), q, code.encode(q)):
                radius, most = code.radius, 8 * index.codes.shape[1]
                found = index.within(bits, radius)
                while len(found) <= k and radius < most:  # the query itself may be among them
                    radius = min(most, radius + 4)
                    found = index.within(bits, radius)
                found = found[ids[found] != own]
                score = (x[found] * vector).sum(axis=1)
                best = np.argsort(-score, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": own, "id": ids[found[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("batch", spread(batches))
    right = asked.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")).withColumn("block", spread(blocks))
    keys = ["dim", "block", "batch"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
