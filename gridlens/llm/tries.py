"""A trie over the turns of many conversations, with totals of every subtree.

Conversations that begin with the same turns share nodes. A node is known by a
digest of its turns from the first on, so grouping finds it wherever its
conversations are stored.

Totals of subtrees come from a centroid decomposition. How many turns lie at or
below a node is known from the grouping. In each component of the tree, the nodes
that hold half of its turns or more form one path down from its top; the last of them
is the centroid. What lies at or below it is added to that path, and the centroid is taken out, which
leaves components of half the size at most. So the number of rounds follows the logarithm of the
tree's size, however deep it is. Large components are split by joins; small ones are finished inside tasks, many at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.blocks import stored

# Turns at or below a component's top, up to which one task finishes it.
COMPONENT_TURNS = 200_000
PIECE_IDS = 10_000
ROOT = b""
STEPS = "id long, depth int, key binary, parent binary, bytes long, ends boolean, below long"


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every conversation's nodes, root included."""
    for batch in batches:
        out = []
        for id, turns in zip(batch["id"], batch["turns"]):
            turns = [] if turns is None else [t for t in turns if t["digest"] is not None]
            out.append((id, 0, ROOT, None, 0, not turns, len(turns) + 1))
            key = ROOT
            for depth, turn in enumerate(turns, 1):
                above, key = key, hashlib.blake2b(key + turn["digest"], digest_size=16).digest()
                out.append((id, depth, key, above, turn["bytes"], depth == len(turns), len(turns) + 1 - depth))
        yield pd.DataFrame(out, columns=["id", "depth", "key", "parent", "bytes", "ends", "below"])


def conversation_steps(turns: DataFrame) -> DataFrame:
    """One row for each conversation (``id``) and node on its way.

    ``turns`` has ``id``, ``position``, ``role`` and ``text``. A null role or text is empty. Equal positions stand by role and text.
    A row with a null position only says that the conversation exists. A conversation without turns ends at the root.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.when(F.col("position").isNotNull(), F.unhex(F.sha2(F.concat(F.sha2(role, 256), F.sha2(text, 256)), 256)))
    some = turns.where("id is not null").select("id", "position", role.alias("role"), F.sha2(text, 256).alias("order"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    each = some.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("position", "role", "order", "digest", "bytes"))).alias("turns"))
    return each.select("id", F.transform("turns", lambda t: F.struct(t["digest"], t["bytes"])).alias("turns")).mapInPandas(_paths, STEPS)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids of one node, joined, up to ``PIECE_IDS`` in one row."""
    for batch in batches:
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        runs = [(a, min(a + PIECE_IDS, b)) for first, b in zip(starts, [*starts[1:], len(keys)]) for a in range(first, b, PIECE_IDS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[a] for a, _ in runs], pa.binary()), pa.array([ids[a] for a, _ in runs], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string())],
            ["key", "first", "ids"],
        )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order: only the running digest is held."""
    key, running = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if now == key:
                running.update(b"," + ids.encode())
                continue
            done += [(key, running.hexdigest())] if running else []
            key, running = now, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist([{"key": k, "ends_sha256": d} for k, d in done], pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
    if running:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": running.hexdigest()}], pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))


def ends_digest(steps: DataFrame) -> DataFrame:
    """For every node at which conversations end: SHA-256 of their ids, ascending and joined by commas.

    A digest is made in one piece, but ids are first packed where they are, so a node with very many ends sends few rows.
    """
    ends = steps.where("ends").select("key", "id")
    packed = ends.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_pack, "key binary, first long, ids string")
    return packed.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_digest, "key binary, ends_sha256 string")


def _split(nodes: DataFrame, steps: DataFrame, values: Sequence[str]) -> DataFrame:
    """One round over components too large for a task: each loses its centroid, which becomes a component without a ``top``."""
    most = nodes.groupBy("top").agg(F.max("below").alias("most"))
    path = nodes.join(most, "top").withColumn("heavy", 2 * F.col("below") >= F.col("most")).drop("most")
    centroid = F.max_by(F.struct("key", "depth", "below"), F.when(F.col("heavy"), F.col("depth")))
    path = path.join(path.groupBy("top").agg(centroid.alias("c")), "top")
    # A node below the centroid descends from one of its children: the node that its own conversation passes next.
    child = steps.select("id", (F.col("depth") - 1).alias("at"), F.col("key").alias("child"), F.col("parent").alias("over"))
    placed = path.withColumn("at", F.when(F.col("depth") > F.col("c.depth"), F.col("c.depth"))).join(child, ["id", "at"], "left")
    placed = placed.withColumn("under", F.coalesce(F.col("over") == F.col("c.key"), F.lit(False))).drop("at", "over")
    is_centroid = F.col("key") == F.col("c.key")
    totals = placed.where(F.col("under") | is_centroid).groupBy("top").agg(*[F.sum(v).alias(f"total_{v}") for v in values])
    placed = placed.join(totals, "top")
    sums = {f"all_{v}": F.col(f"all_{v}") + F.when(F.col("heavy"), F.col(f"total_{v}")).otherwise(0) for v in values}
    placed = placed.withColumns(sums).withColumn("below", F.col("below") - F.when(F.col("heavy") & ~is_centroid, F.col("c.below")).otherwise(0))
    return placed.withColumn("top", F.when(is_centroid, None).when(F.col("under"), F.col("child")).otherwise(F.col("top"))).select(nodes.columns)


def add_up(parent: list[int], below: list[int], values: list[list[int]]) -> list[list[int]]:
    """Subtree totals of a forest (``parent`` -1: a top) by centroid decomposition; ``below`` weighs every subtree."""
    children: list[list[int]] = [[] for _ in parent]
    for i, p in enumerate(parent):
        if p >= 0:
            children[p].append(i)
    totals = [[0] * len(parent) for _ in values]
    taken, tops = [False] * len(parent), [i for i, p in enumerate(parent) if p < 0]
    while tops:
        top = tops.pop()
        whole, path = below[top], [top]
        while heavy := next((u for u in children[path[-1]] if not taken[u] and 2 * below[u] >= whole), None):
            path.append(heavy)
        centroid, part = path[-1], [path[-1]]
        for node in part:  # grows while it is read: all nodes under the centroid
            part += [u for u in children[node] if not taken[u]]
        for value, total in zip(values, totals):
            more = sum(value[i] for i in part)
            for i in path:
                total[i] += more
        for i in path[:-1]:
            below[i] -= below[centroid]
        taken[centroid] = True
        tops += [u for u in children[centroid] if not taken[u]] + path[:-1][:1]
    return totals


def _finish(values: Sequence[str]):
    """Components that fit a task, whole ones together."""

    def done(rows: pd.DataFrame) -> pd.DataFrame:
        place = {k: i for i, k in enumerate(rows["key"])}
        parent = [-1 if key == top else place[above] for key, top, above in zip(rows["key"], rows["top"], rows["parent"])]
        totals = add_up(parent, rows["below"].tolist(), [rows[v].tolist() for v in values])
        return pd.DataFrame({"key": rows["key"], **{f"all_{v}": rows[f"all_{v}"] + t for v, t in zip(values, totals)}})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["top"] == rows["top"].iloc[-1] if len(rows) else rows["top"].isna()
            rest = rows[last]
            if not last.all():
                yield done(rows[~last])
        if rest is not None and len(rest):
            yield done(rest)

    return run


def subtree_totals(nodes: DataFrame, steps: DataFrame, values: Sequence[str], most: int = COMPONENT_TURNS) -> DataFrame:
    """``key`` and ``all_<value>``: the sum of each value over the node and all nodes under it.

    ``nodes`` has ``key``, ``parent``, ``depth``, ``id`` (any conversation through the node), ``below`` (turns at or
    below it) and the values. Components with more than ``most`` turns are split by joins until none is left.
    """
    zero = {f"all_{v}": F.lit(0).cast("long") for v in values}
    open_nodes = stored(nodes.select("key", "parent", "depth", "id", "below", *values).withColumns({"top": F.lit(ROOT), **zero}))
    finished = [c for c in ("key", *zero)]
    done, small = [], []
    while True:
        tops = open_nodes.where("key = top").select("top", (F.col("below") > most).alias("large"))
        sized = open_nodes.join(tops, "top")
        small.append(sized.where("not large").drop("large"))
        large = sized.where("large").drop("large")
        if tops.where("large").isEmpty():
            break
        split = stored(_split(large, steps, values))
        done.append(split.where("top is null").select(finished))
        open_nodes = split.where("top is not null")
    rest = small[0]
    for more in small[1:]:
        rest = rest.unionByName(more)
    fields = ", ".join(["key binary", *[f"{c} long" for c in zero]])
    result = rest.repartition("top").sortWithinPartitions("top").mapInPandas(_finish(values), fields)
    for more in done:
        result = result.unionByName(more)
    return result


def prefix_trie(turns: DataFrame, most: int = COMPONENT_TURNS) -> DataFrame:
    """Every node of the trie over some conversations' turns (see ``conversation_steps``).

    Columns: ``conv_id`` (the smallest conversation through the node), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (in the subtree), ``saved_tokens`` (what storing every turn of the subtree once saves, in bytes) and ``ends_sha256``
    (digest of the conversations that end there). Repeated turns stay, repeated conversations share all nodes. Without conversations there are no nodes.
    """
    steps = stored(conversation_steps(turns))
    grouped = steps.groupBy("key").agg(
        F.min("id").alias("id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"), F.sum("below").alias("below")
    )
    # A leaf is a node at which all its conversations end.
    nodes = stored(grouped.withColumns({"leaves": (F.col("below") == F.col("n_convs")).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}))
    totals = subtree_totals(nodes, steps, ["leaves", "saved"], most)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("key").alias("parent"), F.col("id").alias("parent_conv_id"))
    whole = nodes.join(totals, "key").join(children, "key", "left").join(ends_digest(steps), "key", "left").join(above, "parent", "left")
    return whole.select(
        F.col("id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("all_leaves").alias("n_leaves"), F.col("all_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
