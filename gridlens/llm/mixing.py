"""Mixing sources to target weights.

Every source's words are packed into blocks of fixed length. The mix is a
sequence of slots, dealt over output shards: how many slots of a shard each
source fills is drawn at random, such that the totals over all shards meet the
targets. A source's slots walk through its blocks in pseudorandom order, each
block once before any comes again. Slots and blocks meet in a join on the
block's index; no text moves until then.
"""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD, GAP = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]*"
BLOCK_WORDS = 128
SHARDS = 64
GROUP_DOCS = 100_000


def target_words(sizes: list[int], weights: tuple[float, ...], epochs: float, most: float) -> list[float]:
    """Words to take from each source.

    Sources share ``epochs`` times all words by weight (weights repeat along the list). None gives more
    than ``most`` times its size; what is above goes to the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, left, open_ = [0.0] * len(sizes), epochs * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = unit * weight[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ -= full
    return targets


def _stride(blocks: int, draw: random.Random) -> int:
    """A step that visits every block once before it returns to the first."""
    while True:
        step = draw.randrange(1, max(2, min(blocks, 1 << 20)))
        if math.gcd(step, blocks) == 1:
            return step


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    epochs: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The mix of documents by source.

    Gives two tables. ``sized``: ``id``, ``size`` (words), ``source_size`` and
    ``target`` of each row's source. ``placed``: a row for each run of words in
    the mix: ``shard``, ``slot``, ``id``, ``first_word`` (from 0), ``words``.

    Sources count by code point, a null source last as one of its own. Null
    and blank texts have size 0 and are never placed. No word is placed more
    than ``most`` times, rounded up. The same input gives the same mix. The
    driver holds one row for each source and shard, not more.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    counted = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"))
    # Groups bound the rows that one task numbers, however large a source is.
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    counted = counted.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))

    blocks = F.ceil(F.col("size") / block_words)
    parts = counted.groupBy("source", "part").agg(F.sum("size").alias("size")).withColumn("blocks", blocks).collect()
    names = sorted({r.source for r in parts}, key=lambda s: (s is None, s or ""))
    size, count, first = [0] * len(names), [0] * len(names), []
    for r in sorted(parts, key=lambda r: r.part):
        k = names.index(r.source)
        first.append((k, r.source, r.part, count[k]))
        size[k] += r["size"]
        count[k] += r.blocks
    targets = target_words(size, weights, epochs, most)
    # The last block of a group is short, so slots follow the mean fill.
    slots = [min(math.floor(most * b), round(t * b / n)) if n else 0 for t, n, b in zip(targets, size, count)]

    draw, chance = random.Random(seed), np.random.default_rng(seed)
    left, runs, done = np.array(slots, np.int64), [], [0] * len(names)
    for shard in range(shards):
        want = int(left.sum()) // (shards - shard)
        # A multivariate hypergeometric draw: without replacement, so that the totals meet the targets.
        taken = chance.multivariate_hypergeometric(left, want, method="marginals") if want else np.zeros_like(left)
        for k in np.flatnonzero(taken).tolist():
            runs.append((k, shard, done[k], int(taken[k])))
            done[k] += int(taken[k])
        left -= taken
    steps = [(k, b, _stride(b, draw), draw.randrange(b)) for k, b in enumerate(count) if b]

    about = spark.createDataFrame([(k, s, n, float(t)) for k, (s, n, t) in enumerate(zip(names, size, targets))], "k int, source string, source_size long, target double")
    offsets = spark.createDataFrame(first, "k int, source string, part int, first_block long")
    filled = spark.createDataFrame(runs, "k int, shard int, done long, n long").join(spark.createDataFrame(steps, "k int, blocks long, step long, start long"), "k")

    slot = filled.select("k", "shard", "blocks", "step", "start", F.explode(F.expr("sequence(done, done + n - 1)")).alias("slot"))
    # Every pass over the blocks starts elsewhere.
    turn = F.expr("start + slot div blocks * 7919")
    slot = slot.select("k", "shard", "slot", F.pmod(F.pmod("slot", "blocks") * F.col("step") + turn, F.col("blocks")).alias("block"))

    along = Window.partitionBy("source", "part").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    packed = counted.where("size > 0").withColumn("begin", F.sum("size").over(along) - F.col("size"))
    packed = packed.join(F.broadcast(offsets).withColumnsRenamed({"source": "of", "part": "of_part"}), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    spread = packed.select("id", "k", "size", "begin", "first_block", F.explode(F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")).alias("b"))
    spread = spread.select(
        "id",
        "k",
        (F.col("first_block") + F.col("b")).alias("block"),
        F.greatest(F.lit(0), F.col("b") * block_words - F.col("begin")).alias("first_word"),
        F.least("size", (F.col("b") + 1) * block_words - F.col("begin")).alias("end_word"),
    )
    placed = spread.join(slot, ["k", "block"]).select("shard", "slot", "id", "first_word", (F.col("end_word") - F.col("first_word")).alias("words"))
    sized = counted.join(F.broadcast(about.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).select("id", "size", "source_size", "target")
    return sized, placed


def mixed_texts(docs: DataFrame, placed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the words that the mix takes of them, and a row of its own for each time a word is taken again.

    The k-th row of a document holds the words taken k times or more, each with the white space behind it, so a text taken as a whole
    stays as it is. Documents of which nothing is taken are left out. Other columns stay.
    """
    runs = placed.groupBy("id", "first_word", "words").agg(F.count("*").alias("times"))
    taken = runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first_word", "words", "times"))).alias("__runs"))
    # White space before the first word belongs to it as well.
    piece = rf"((?:\A{GAP})?{WORD}{GAP})"
    words = docs.join(taken.withColumnRenamed("id", "__id"), F.col(id_col) == F.col("__id")).withColumn("__words", F.regexp_extract_all(F.col(text_col), F.lit(piece), 1))
    passes = F.sequence(F.lit(1).cast("long"), F.array_max(F.transform("__runs", lambda r: r["times"])))
    one = lambda k: F.transform(F.filter("__runs", lambda r: r["times"] >= k), lambda r: F.slice("__words", (r["first_word"] + 1).cast("int"), r["words"].cast("int")))
    texts = F.transform(passes, lambda k: F.array_join(F.flatten(one(k)), ""))
    # Exploded at once: in a column of its own, Spark would part the text into words anew for every run.
    return words.withColumn(text_col, F.explode(texts)).select(docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, and its source's size and target."""
    sized, placed = mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = placed.groupBy("id").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
