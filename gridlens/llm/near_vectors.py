"""Near-duplicate vectors by navigable small-world graphs.

The vectors are dealt over shards and every shard gets a hierarchical graph:
each vector links to near but mutually distant others, and a few of them form
sparser layers above, from which a search descends. Every vector is searched in
every shard. A search keeps a beam of the best vectors met; an audit widens the
beam until searches for altered copies of stored vectors find them. Where all of
a beam is near enough, more may lie beyond it, so that vector is compared with the whole shard.

Links found unite vectors into components. Within those every pair is compared,
block by block, so the counts of links are exact there.

Graphs are built and searched for many vectors at a time, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.blocks import rows_of, stored
from gridlens.llm.components import components
from gridlens.llm.vectors import matrix, unit, usable

SIMILARITY = 0.9
SHARDS = 4
SHARD_ROWS = 50_000
BATCH_ROWS = 8192
RECALL = 0.98
LINKS = 12  # of a vector when it comes in; it keeps up to twice as many
BEAM = 32
_TOGETHER = 512


class SmallWorld:
    """A hierarchical graph over unit vectors. Rows come in random order; a layer holds the first rows."""

    def __init__(self, x: np.ndarray):
        self.x = np.ascontiguousarray(x, np.float32)
        self.sizes = [len(x)]
        while self.sizes[-1] > 4 * LINKS:
            self.sizes.append(self.sizes[-1] // LINKS)
        self.layers = [np.full((n, 2 * LINKS), -1, np.int32) for n in self.sizes]
        for layer in reversed(range(len(self.sizes))):
            self._fill(layer)

    def _fill(self, layer: int) -> None:
        links, size = self.layers[layer], self.sizes[layer]
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(2 * LINKS, min(_TOGETHER, done))))
            q = self.x[new]
            near = q @ q.T  # rows that come in together don't see each other in the graph yet
            near[np.arange(len(new)), np.arange(len(new))] = -2
            best = np.argsort(-near, axis=1)[:, :LINKS]
            ids, sims = new[best], np.take_along_axis(near, best, 1)
            if done:
                entry = self._descend(q, layer)
                found, far = self._beam(q, np.where(entry < done, entry, 0), layer, BEAM)
                ids, sims = np.hstack([ids, found]), np.hstack([sims, far])
            chosen = self._spread_out(ids, np.where(sims > -1.5, sims, -2), LINKS)
            links[new, :LINKS] = chosen
            self._link_back(links, new, chosen)
            done = int(new[-1]) + 1

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        at, to = np.nonzero(chosen >= 0)
        target, source = chosen[at, to], new[at]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, first, n = np.unique(target, return_index=True, return_counts=True)
        more = np.full((len(nodes), min(int(n.max(initial=0)), 2 * LINKS)), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(first, n)
        fits = place < more.shape[1]
        more[np.repeat(np.arange(len(nodes)), n)[fits], place[fits]] = source[fits]
        ids = np.hstack([links[nodes], more])
        sims = np.einsum("nd,nkd->nk", self.x[nodes], self.x[ids])
        links[nodes] = self._spread_out(ids, np.where(ids >= 0, sims, -2), 2 * LINKS)

    def _spread_out(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """The nearest of each row's ids, but none that is nearer to one already taken; then the nearest of the rest."""
        order = np.argsort(-sims, axis=1, kind="stable")[:, : most + LINKS]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        v = self.x[ids]
        among = v @ v.transpose(0, 2, 1)
        taken = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            taken[:, k] = (sims[:, k] > -2) & ~(taken[:, :k] & (among[:, k, :k] >= sims[:, k, None])).any(axis=1)
        rank = np.argsort(~taken * 2 + (sims <= -2), axis=1, kind="stable")[:, :most]
        out = np.full((len(ids), most), -1, np.int64)
        out[:, : rank.shape[1]] = np.where(np.take_along_axis(sims, rank, 1) > -2, np.take_along_axis(ids, rank, 1), -1)
        return out

    def _descend(self, q: np.ndarray, to: int) -> np.ndarray:
        entry = np.zeros(len(q), np.int64)
        for layer in range(len(self.sizes) - 1, to, -1):
            entry = self._beam(q, entry, layer, 4)[0][:, 0]
        return entry

    def _beam(self, q: np.ndarray, entry: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` rows met by each search, best first; -1 where there are fewer."""
        links, n = self.layers[layer], len(q)
        seen = np.zeros((n, self.sizes[layer]), bool)
        ids, sims, open_ = np.full((n, width), -1, np.int64), np.full((n, width), -2, np.float32), np.zeros((n, width), bool)
        ids[:, 0], sims[:, 0], open_[:, 0] = entry, np.einsum("nd,nd->n", q, self.x[entry]), True
        seen[np.arange(n), entry] = True
        active = np.arange(n)
        while active.size:
            step = np.argsort(~open_[active], axis=1, kind="stable")[:, :4]
            from_ = np.where(np.take_along_axis(open_[active], step, 1), np.take_along_axis(ids[active], step, 1), -1)
            open_[active[:, None], step] = False
            near = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(active), -1)
            near.sort(axis=1)
            new = near >= 0
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            new &= ~seen[active[:, None], near]
            row, col = np.nonzero(new)
            seen[active[row], near[row, col]] = True
            far = np.full(near.shape, -2, np.float32)
            far[row, col] = np.einsum("nd,nd->n", q[active[row]], self.x[near[row, col]])
            every = np.hstack([sims[active], far])
            best = np.argsort(-every, axis=1, kind="stable")[:, :width]
            sims[active] = np.take_along_axis(every, best, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(new, near, -1)]), best, 1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], new]), best, 1)
            active = active[open_[active].any(axis=1)]
        return ids, sims

    def search(self, q: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        # Marks of visited rows take a byte for each search and row.
        together = max(16, min(_TOGETHER, 16_000_000 // self.sizes[0]))
        for at in range(0, len(q), together):
            some = np.ascontiguousarray(q[at : at + together], np.float32)
            parts.append(self._beam(some, self._descend(some, 0), 0, width))
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def audited_width(self, similarity: float, recall: float, asked: int = 256) -> int:
        """The beam with which searches for copies altered to ``similarity`` find a vector that near."""
        draw = np.random.default_rng(0)
        x = self.x[draw.integers(0, len(self.x), asked)]
        noise = draw.standard_normal(x.shape)
        noise -= (noise * x).sum(axis=1, keepdims=True) * x
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        copies = similarity * x + (1 - similarity**2) ** 0.5 * noise
        width = BEAM
        while width < len(self.x) and (self.search(copies, width)[1][:, 0] >= similarity - 1e-3).mean() < recall:
            width *= 2
        return width


def _all_links(q: np.ndarray, x: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links from rows of ``q`` to rows of ``x``, by comparing all: enough of them to unite whatever all links unite."""
    label, a, b = np.arange(len(x)), [], []
    for at in range(0, len(q), 64):
        for i, near in enumerate(q[at : at + 64] @ x.T >= similarity, at):
            hits = np.flatnonzero(near)
            # Rows with one label are united already.
            labels, first = np.unique(label[hits], return_index=True)
            a += [i] * len(first)
            b.append(hits[first])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    return np.array(a, np.int64), np.concatenate([np.zeros(0, np.int64), *b])


def _pack(rows: pd.DataFrame) -> tuple[np.ndarray, list]:
    rows = rows.sort_values("id")
    return unit(matrix(rows["v"])), rows["id"].tolist()


def _found_links(vectors: DataFrame, kind: str, similarity: float, shards: int, recall: float) -> DataFrame:
    """Links (a, b) between vectors (id, v, dim) that searches of all shards find."""
    n = vectors.count()
    shards, batches = max(shards, -(-n // SHARD_ROWS)), max(1, -(-n // BATCH_ROWS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = _pack(rows)
        order = np.random.default_rng(len(x)).permutation(len(x))
        graph = SmallWorld(x[order])
        return pd.DataFrame({
            "dim": [x.shape[1]], "shard": [rows["shard"].iloc[0]], "ids": [[ids[i] for i in order]], "x": [x[order].tobytes()],
            "links": [[layer.tobytes() for layer in graph.layers]], "width": [graph.audited_width(similarity, recall)],
        })

    def batch(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = _pack(rows)
        return pd.DataFrame({"dim": [x.shape[1]], "asking": [ids], "q": [x.tobytes()]})

    def search(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for several in given:
            for row in rows_of(several):
                dim = row["dim"].as_py()
                x, q = (np.frombuffer(row[c], np.float64).reshape(-1, dim) for c in ("x", "q"))
                graph = SmallWorld.__new__(SmallWorld)
                graph.x = x.astype(np.float32)
                graph.layers = [np.frombuffer(b.as_buffer(), np.int32).reshape(-1, 2 * LINKS) for b in row["links"]]
                graph.sizes = [len(layer) for layer in graph.layers]
                found, near = graph.search(q, row["width"].as_py())
                full = near[:, -1] >= similarity - 1e-3
                a, k = np.nonzero((found >= 0) & (near >= similarity - 1e-3) & ~full[:, None])
                b = found[a, k]
                exact = (q[a] * x[b]).sum(axis=1) >= similarity
                more, to = _all_links(q[full], x, similarity)
                a, b = np.append(a[exact], np.flatnonzero(full)[more]), np.append(b[exact], to)
                pick = lambda ids, at: ids.values.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pick(row["asking"], a), pick(row["ids"], b)], ["a", "b"])

    dealt = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    graphs = stored(vectors.withColumn("shard", dealt(shards, 1)).groupBy("dim", "shard").applyInPandas(build, f"dim int, shard int, ids array<{kind}>, x binary, links array<binary>, width int"))
    asked = vectors.withColumn("batch", dealt(batches, 2)).groupBy("dim", "batch").applyInPandas(batch, f"dim int, asking array<{kind}>, q binary")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    met = graphs.join(asked, ["dim", "shard"]).repartition(shards * batches)
    return met.mapInArrow(search, f"a {kind}, b {kind}").where("a <> b")


def _count_links(members: DataFrame, kind: str, similarity: float, block_rows: int = 4096) -> DataFrame:
    """``id`` and ``near``, the rows (by ``copies``) at least that similar within the component, itself included."""
    sizes = members.groupBy("component_id").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed = members.join(sizes, "component_id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Small components share a task; each block of a large one meets every other in a task of their own.
    small = F.pmod(F.xxhash64("component_id"), F.lit(1 + members.count() // block_rows))
    key = F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64("component_id"))
    placed = placed.withColumn("key", key).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        others = dict(list(right.groupby("component_id")))
        for component, rows in left.groupby("component_id"):
            if component in others:
                x, y = unit(matrix(rows["v"])), unit(matrix(others[component]["v"]))
                copies = others[component]["copies"].to_numpy()
                near = [((x[i : i + 512] @ y.T) >= similarity) @ copies for i in range(0, len(x), 512)]
                out.append(pd.DataFrame({"id": rows["id"].to_numpy(), "near": np.concatenate(near)}))
        return pd.concat(out) if out else pd.DataFrame({"id": left["id"][:0], "near": np.zeros(0, np.int64)})

    swapped = {"block": "other", "other": "block"}
    right = placed.select([F.col(swapped.get(c, c)).alias(c) for c in placed.columns])
    keys = ["key", "block", "other"]
    return placed.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(count, f"id {kind}, near long").groupBy("id").agg(F.sum("near").alias("near"))


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, shards: int = SHARDS, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and components of vectors with a cosine of ``similarity`` or more.

    One row for each row of ``vectors``: the id, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    id reachable, its own included), ``kept`` (it is that smallest one). Vectors without a direction link with nothing, and
    neither do vectors of different length. Equal vectors are searched once.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = usable(vectors, id_col, vector_col)
    distinct = stored(rows.groupBy("v", "dim").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    joined = components(_found_links(distinct, kind, similarity, shards, recall))
    near = _count_links(distinct.join(joined, "id"), kind, similarity)
    classes = distinct.join(joined, "id", "left").join(near, "id", "left")
    classes = classes.select("v", F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("near", "copies") - 1).alias("n_links"))
    found = rows.join(classes, "v").select("id", "n_links", "component_id").distinct()
    every = vectors.select(F.col(id_col).alias("id")).join(found, "id", "left")
    return every.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
