"""Language-model scores by deleted interpolation.

A word's probability after another mixes three estimates: how often the pair
occurs after that first word, how often the word occurs at all, and an equal
share for every word. How far each estimate can be trusted depends on how often
the first word was seen, so each bucket of that frequency has weights of its
own. Expectation-maximisation learns them from a part of the training
documents whose counts are held back from the estimates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import mix, word_hashes
from gridlens.llm.blocks import RANGE_KEYS, Blocks, only_last, ranges, rows_of, stored, unpack

# Marks of documents: scored only, counted, counted but held back from the estimates while weights are learnt.
SCORED, COUNTED, HELD_BACK = 0, 1, 2
BUCKETS = 32
STEPS = 4  # of a probability's logarithm to base 2, in which weights are learnt
LEVELS = 60 * STEPS
_END, _BEGIN = np.uint64(0x8A5CD789635D2DFF), np.uint64(0x121FD2155C472F96)


class Tokens:
    """Tokens of a block, an end after each document's words: distinct words and pairs, and each token's place in both."""

    def __init__(self, row: dict):
        data, offsets = unpack(row)
        hashes, first = word_hashes(data, offsets)
        self.marks = np.asarray(row["marks"].values)
        docs = np.arange(len(first) - 1)
        self.first = first[:-1] + docs
        self.doc = np.repeat(docs, np.diff(first) + 1)
        word = np.insert(hashes, first[1:], _END)
        before = np.empty_like(word)
        before[1:] = word[:-1]
        before[self.first] = _BEGIN
        self.words, self.word = np.unique(word, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) + word), return_inverse=True)
        self.before = np.append(0, self.word[:-1])
        self.starts = np.zeros(len(word), bool)
        self.starts[self.first] = True

    def counts(self, places: np.ndarray, size: int, mark: int) -> np.ndarray:
        return np.bincount(places[self.marks[self.doc] == mark], minlength=size).astype(np.uint32)


def _ask(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                t = Tokens(row)
                for pair, keys, places in ((False, t.words, t.word), (True, t.pairs, t.pair)):
                    sums = [t.counts(places, len(keys), mark) for mark in (COUNTED, HELD_BACK)]
                    at = ranges(keys, parts)
                    pieces = [k for k in range(parts) if at[k] < at[k + 1]]
                    cut = lambda x: pa.array([x[at[k] : at[k + 1]].tobytes() for k in pieces], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pieces, pa.int32()), pa.array([pair] * len(pieces)), pa.array([row["block"].as_py()] * len(pieces), pa.int64()), cut(keys), cut(sums[0]), cut(sums[1])],
                        ["part", "pair", "block", "keys", "counted", "held_back"],
                    )

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for every block's keys of one range; ``seen`` and ``distinct`` tell of all its words.

    ``counted`` leaves the documents held back out, ``every`` has them too.
    """
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    said = {name: np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table[name]]) for name in ("counted", "held_back")}
    counted, back = (np.bincount(place, x, len(distinct)).astype(np.int64) for x in said.values())
    every = counted + back
    wide = bool(every.max(initial=0) >= 1 << 32)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    told = lambda x: pa.array([part.tobytes() for part in np.split(x.astype(np.uint64 if wide else np.uint32)[place], ends)], pa.binary())
    n = len(table)
    # The sums stand in one row only, so they can be added over the ranges.
    once = lambda x: pa.array([int(x)] + [0] * (n - 1), pa.int64())
    return pa.table(
        {"block": table["block"], "part": table["part"], "pair": table["pair"], "wide": pa.array([wide] * n), "counted": told(counted), "every": told(every),
         "seen": once(counted.sum()), "seen_every": once(every.sum()), "distinct": once((every > 0).sum())}
    )


def _looked_up(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Corpus counts of a block's words and pairs, in the order of its keys."""
    told = sorted(row["answers"].as_py(), key=lambda x: x["part"])
    read = lambda x: np.frombuffer(x["told"], np.uint64 if x["wide"] else np.uint32).astype(np.int64)
    words, pairs = (np.concatenate([read(x) for x in told if x["pair"] == pair]) for pair in (False, True))
    return words, pairs


def _estimates(t: Tokens, word: np.ndarray, pair: np.ndarray, begins: int, seen: int):
    """For every token: bucket of the word before, and the pair's and the word's share."""
    context = np.where(t.starts, begins, word[t.before])
    bucket = np.minimum(np.log2(context + 1.0).astype(np.int64), BUCKETS - 1)
    return bucket, pair[t.pair] / np.maximum(context, 1), word[t.word] / max(seen, 1)


def _level(p: np.ndarray) -> np.ndarray:
    """A step on the logarithmic scale from 1; 0 for a share of nothing."""
    return np.where(p > 0, np.minimum(1 + np.rint(-STEPS * np.log2(np.maximum(p, 1e-300))), LEVELS - 1), 0).astype(np.int64)


def learn_weights(cells: np.ndarray, counts: np.ndarray, floor: float, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, equal share) by bucket, from counts of held-back tokens by (bucket, pair level, word level)."""
    bucket, rest = np.divmod(cells, LEVELS * LEVELS)
    levels = np.stack(np.divmod(rest, LEVELS))
    share = np.vstack([np.where(levels > 0, 2.0 ** (-(levels - 1) / STEPS), 0), np.full(len(cells), floor)])
    weights = np.tile(np.array([[0.4], [0.4], [0.2]]), BUCKETS)
    for _ in range(rounds):
        part = weights[:, bucket] * share
        part *= counts / part.sum(axis=0)
        # One imagined token for each estimate keeps weights above zero where little was held back.
        new = np.stack([np.bincount(bucket, x, BUCKETS) for x in part]) + 1e-3
        weights = new / new.sum(axis=0)
    return weights


def score(docs: DataFrame, learn_from: Column, hold_back: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every whole text.

    Counts come from the rows where ``learn_from`` holds; those where ``hold_back`` holds too teach the
    weights. Columns: the id, ``n_tokens``, ``n_known`` (tokens that the counted rows hold), ``train_tokens``,
    ``base_score`` (single words, one added to each count) and ``score`` (the mix). Tokens are words in lower case, A-Z only, and an
    end; a null or blank text is an end alone. Repeated rows count and are scored each time.
    """
    yes = lambda c: F.coalesce(c, F.lit(False))
    mark = F.when(yes(learn_from), F.when(yes(hold_back), HELD_BACK).otherwise(COUNTED)).otherwise(SCORED)
    kind = docs.schema[id_col].dataType.simpleString()
    shape = f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    with only_last(docs.sparkSession), Blocks(docs, id_col, text_col, mark) as blocks:
        size = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
        asked = blocks.table.mapInArrow(_ask(max(1, -(-size // (4 * RANGE_KEYS)))), "part int, pair boolean, block long, keys binary, counted binary, held_back binary")
        told = stored(asked.groupBy("part", "pair").applyInArrow(_answer, "block long, part int, pair boolean, wide boolean, counted binary, every binary, seen long, seen_every long, distinct long"))
        seen, train, distinct = (told.where("not pair").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("seen", "seen_every", "distinct")])).first()
        marks = blocks.table.select(F.explode("marks").alias("mark")).groupBy("mark").count().collect()
        begins = {r.mark: r["count"] for r in marks}
        full = lambda name: blocks.with_answers(told.select("block", "part", "pair", "wide", F.col(name).alias("told")))

        def held_back_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in rows_of(batch):
                    t = Tokens(row)
                    bucket, pair, word = _estimates(t, *_looked_up(row), begins.get(COUNTED, 0), seen)
                    cell = ((bucket * LEVELS + _level(pair)) * LEVELS + _level(word))[t.marks[t.doc] == HELD_BACK]
                    cells, n = np.unique(cell, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

        cells = full("counted").mapInArrow(held_back_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas()
        weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), 1 / (distinct + 1))
        started = begins.get(COUNTED, 0) + begins.get(HELD_BACK, 0)

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in rows_of(batch):
                    t = Tokens(row)
                    words, pairs = _looked_up(row)
                    bucket, pair, word = _estimates(t, words, pairs, started, train)
                    w = weights[:, bucket]
                    mixed = w[0] * pair + w[1] * word + w[2] / (distinct + 1)
                    count = words[t.word]
                    base = np.log10((count + 1) / (train + distinct + 1))
                    add = lambda x: np.add.reduceat(x, t.first)
                    n = np.diff(np.append(t.first, len(t.word)))
                    yield pa.RecordBatch.from_arrays(
                        [row["ids"].values, pa.array(n), pa.array(add((count > 0).astype(np.int64))), pa.array(np.full(len(n), train, np.int64)), pa.array(add(base)), pa.array(add(np.log10(mixed)))],
                        [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                    )

        return stored(full("every").mapInArrow(scores, shape))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model learnt from six in seven, chosen by the checksum of the id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score(docs, ~out(), F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0)
    return scored.select("doc_id", out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
