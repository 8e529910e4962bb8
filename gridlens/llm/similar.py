"""Near-duplicate documents: a Jaccard join on word shingles.

A document is the set of its five-word shingles. Documents that share a
min-hash key meet in a tile, which holds two neighbouring bands of set size:
sets of very different size cannot be similar. In a tile, hashed bitmaps of the
sets are compared. Each bit is the parity of the shingles that fall on it, so the
bits in which two bitmaps differ are a lower bound of the shingles that only
one set holds, and bound the overlap from above. What passes is united into
candidate groups, and there the sorted shingle arrays are intersected exactly.

Where very many documents share a key or a group, blocks of them meet a few leaders
first. Only what stays apart from the largest part is then held against all others.

With the keys used here, two sets at the threshold of 0.8 miss each other in
all tiles once in ten million pairs, more similar ones still less often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import mix, text_slices, word_hashes
from gridlens.llm.blocks import stored
from gridlens.llm.components import components

WORDS = 5
SIMILARITY = 80  # per cent
KEYS, KEY_WIDTH = 16, 2
BITS = 1024
TILE_ROWS = 2048
GROUP_DOCS = 2000
LEADERS = 64
_DRAWS = mix(np.arange(1, KEYS * KEY_WIDTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row of a slice, one row after the other, and where each row begins.

    A row with fewer words has its whole sequence as its only shingle, one without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    n = np.diff(first)
    sizes = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), sizes)
    begin = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    span = np.minimum(n[row], words)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    value = mix(span.astype(np.uint64))
    for k in range(words):
        value = np.where(k < span, mix(value * np.uint64(0x9E3779B97F4A7C15) + padded[begin + k]), value)
    order = np.lexsort((value, row))
    value = value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[fresh], np.concatenate([[0], np.cumsum(np.bincount(row[fresh], minlength=len(n)))]).astype(np.int64)


def bitmaps(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the sets, as 64-bit words."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bit = row * BITS + (sets & np.uint64(BITS - 1)).astype(np.int64)
    odd = (np.bincount(bit, minlength=(len(first) - 1) * BITS) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(-1, BITS), axis=1).view(np.uint64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, offsets in text_slices(batch.column(1)):
            sets, first = shingle_sets(data, offsets)
            full = np.flatnonzero(np.diff(first))
            least = np.zeros((len(first) - 1, KEYS * KEY_WIDTH), np.uint64)
            whole = np.zeros(len(first) - 1, np.uint64)
            if len(full):
                for k, draw in enumerate(_DRAWS):
                    least[full, k] = np.minimum.reduceat(sets * draw, first[full])
                whole[full] = np.add.reduceat(mix(sets), first[full])
            keys = np.zeros((len(first) - 1, KEYS), np.uint64)
            for k in range(KEY_WIDTH):
                keys = mix(keys + least[:, k::KEY_WIDTH] + np.arange(KEYS, dtype=np.uint64))
            bits = bitmaps(sets, first)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * KEYS, pa.int32()), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, end - begin), pa.array(np.diff(first)), pa.array(whole.view(np.int64)), flat, pa.array([b.tobytes() for b in bits], pa.binary())],
                ["id", "n", "whole", "keys", "bits"],
            )


def _joined(passes: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it reaches."""
    label, before = np.arange(len(passes)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(passes, label[None, :], len(passes)).min(axis=1))
        label = label[label]
    return label


def _may_link(n: np.ndarray, bits: np.ndarray, percent: int) -> np.ndarray:
    """Pairs whose bitmaps don't rule out the wanted similarity."""
    apart = np.zeros((len(n), len(n)), np.int64)
    for word in bits.T:
        apart += np.bitwise_count(word[:, None] ^ word[None, :])
    # With d shingles in one set only, intersection and union are (a + b - d) / 2 and (a + b + d) / 2.
    return (100 + percent) * np.maximum(apart, np.abs(n[:, None] - n[None, :])) <= (100 - percent) * (n[:, None] + n[None, :])


def _tile_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tile = table["tile"].to_numpy()
        order = np.argsort(tile, kind="stable")
        tile, n = tile[order], table["n"].to_numpy()[order]
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(n), -1)[order]
        edges = np.append(np.flatnonzero(np.append(True, tile[1:] != tile[:-1])), len(tile))
        size = np.diff(edges)
        a, b = [], []
        pairs = edges[:-1][size == 2]  # most tiles
        apart = np.maximum(np.bitwise_count(bits[pairs] ^ bits[pairs + 1]).sum(axis=1, dtype=np.int64), np.abs(n[pairs] - n[pairs + 1]))
        near = pairs[(100 + percent) * apart <= (100 - percent) * (n[pairs] + n[pairs + 1])]
        a.append(near + 1)
        b.append(near)
        for k in np.flatnonzero(size > 2).tolist():
            rows = slice(edges[k], edges[k + 1])
            label = _joined(_may_link(n[rows], bits[rows], percent))
            tied = np.flatnonzero(label != np.arange(len(label)))
            a.append(edges[k] + tied)
            b.append(edges[k] + label[tied])
        take = lambda x: table["id"].take(pa.array(order[np.concatenate(x).astype(np.int64)]))
        return pa.table({"a": take(a), "b": take(b)}).group_by(["a", "b"]).aggregate([])

    return run


def _exact_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, tile, sets = table["id"].combine_chunks(), table["tile"].to_numpy(), []
        text = table["text"].combine_chunks()
        maps = []
        for _, _, data, offsets in text_slices(text):
            values, first = shingle_sets(data, offsets)
            sets += [values[x:y] for x, y in zip(first, first[1:])]
            maps.append(bitmaps(values, first))
        maps = np.vstack(maps)
        order = np.argsort(tile, kind="stable")
        edges = np.append(np.flatnonzero(np.append(True, np.diff(tile[order]) != 0)), len(tile))
        a, b = [], []
        for x, y in zip(edges, edges[1:]):
            rows = order[x:y]
            n, label = np.array([len(sets[r]) for r in rows]), np.arange(len(rows))
            bits = maps[rows]
            for i in range(1, len(rows)):
                apart = np.maximum(np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1, dtype=np.int64), np.abs(n[:i] - n[i]))
                near = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (n[:i] + n[i]))
                # The most similar first: once it is united with a group, the group's other members need no look.
                for j in near[np.argsort(apart[near], kind="stable")].tolist():
                    if label[i] != label[j]:
                        both = len(np.intersect1d(sets[rows[i]], sets[rows[j]], assume_unique=True))
                        if 100 * both >= percent * (n[i] + n[j] - both):
                            a.append(rows[i])
                            b.append(rows[j])
                            label[label == label[i]] = label[j]
        take = lambda k: ids.take(pa.array(np.array(k, np.int64)))
        return pa.table({"a": take(a), "b": take(b)})

    return run


def _links(rows: DataFrame, docs: int, compare: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Links (a, b) that unite the rows (``id``, ``key``, others) of each key as links between all pairs would.

    ``docs`` is the number of documents. ``compare`` finds the links within each ``tile`` of the rows given, in as many tasks as it is told.
    """
    sizes = rows.groupBy("key").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"), F.count("*").alias("rows")).where("rows > 1")
    met = rows.join(sizes, "key")
    rest = [c for c in rows.columns if c != "key"]
    place = lambda n, salt=0: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.expr(f"sequence(0, {n} - 1)")
    leads = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("rows") / LEADERS)) == 0
    tiled = met.withColumn("block", F.explode(F.when(leads, every("blocks")).otherwise(F.array(place("blocks")))))
    near = stored(compare(tiled.select(*rest, F.xxhash64("key", "block").alias("tile")), 1 + docs // GROUP_DOCS))

    large = stored(sizes.where("blocks > 1"))
    if large.isEmpty():
        return near
    parts = rows.join(large, "key").join(components(near).withColumnRenamed("component_id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    counts = parts.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key")
    apart = counts.agg(F.max_by("part", "n").alias("most"), F.ceil((F.sum("n") - F.max("n")) / TILE_ROWS).cast("int").alias("others"))
    parts = stored(parts.join(apart.where("others > 0"), "key"))
    all_rows = parts.withColumn("block", place("blocks")).withColumn("other", F.explode(every("others")))
    left = parts.where("part <> most").withColumn("other", place("others", 2)).withColumn("block", F.explode(every("blocks")))
    tiled = stored(all_rows.unionByName(left).select(*rest, F.xxhash64("key", "block", "other").alias("tile")))
    return near.unionByName(compare(tiled, 1 + tiled.count() // GROUP_DOCS))


def similar_documents(docs: DataFrame, percent: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size and component of every document.

    Two documents link where 100 times their intersection is at least ``percent`` times their union.
    Columns: the id, ``n_shingles``, ``component_id``: the smallest id reachable by links, its own included. Null and blank texts have an
    empty set and link with nothing. Equal sets are compared once. Rows with a repeated id are one document with several texts.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    some = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n = docs.count()
    signed = stored(some.mapInArrow(_sign, f"id {kind}, n long, whole long, keys array<long>, bits binary"))
    sets = signed.where("n > 0").groupBy("whole", "n").agg(F.min("id").alias("first"), F.min_by(F.struct("keys", "bits"), "id").alias("s"))
    sets = stored(sets.select(F.col("first").alias("id"), "whole", "n", "s.keys", "s.bits"))

    keyed = sets.select("id", F.explode("keys").alias("key"))
    shared = keyed.join(keyed.groupBy("key").count().where("count > 1").select("key"), "key")
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")
    banded = shared.join(sets.select("id", "n", "bits"), "id").withColumn("band", F.explode(F.array(band, band + 1)))
    keyed = banded.select("id", "n", "bits", F.xxhash64("key", "band").alias("key"))
    in_tasks = lambda tiled, tasks, run: tiled.groupBy(F.pmod("tile", F.lit(tasks))).applyInArrow(run(percent), f"a {kind}, b {kind}")
    maybe = _links(keyed, n, lambda tiled, tasks: in_tasks(tiled, tasks, _tile_links))

    # Only texts that may link move.
    asked = stored(components(maybe).withColumnRenamed("component_id", "key"))
    links = _links(asked, n, lambda tiled, tasks: in_tasks(tiled.join(some, "id").select("id", "tile", "text"), tasks, _exact_links))
    found = components(links)
    classes = sets.join(found, "id", "left").select("whole", "n", F.coalesce("component_id", "id").alias("component_id"))
    return signed.select("id", "n", "whole").join(classes, ["whole", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
