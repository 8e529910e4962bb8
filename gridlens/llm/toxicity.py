"""Toxicity grades by cumulative-link ordinal regression.

A text's words give it one value on a scale; ordered thresholds on that scale
part the grades, all sharing the words' weights. The result is the expected
grade, so a text between two grades scores between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import text_slices, word_hashes

SAMPLE_DOCS = 12_000
MIN_DOCS = 3
MIN_ERRORS = 3.0


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            hashes, at = word_hashes(data, offsets)
            words = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(words, pa.list_(pa.int64()))], ["grade", "words"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class GradeModel:
    """Weights of all telling words and the thresholds between grades.

    A word is telling if it stands in ``min_docs`` texts or more and their mean grade lies more than ``min_errors`` standard errors from the overall mean.
    """

    def __init__(
        self, grades: np.ndarray, words: list[np.ndarray], penalty: float = 0.1, rounds: int = 400, rate: float = 0.5, min_docs: int = MIN_DOCS, min_errors: float = MIN_ERRORS
    ):
        top = int(grades.max()) if len(grades) else 0
        row = np.repeat(np.arange(len(words)), [len(w) for w in words])
        every, place = np.unique(np.concatenate(words) if words else np.zeros(0, np.int64), return_inverse=True)
        # How far a word's mean grade lies from the overall mean, in standard errors.
        n = np.bincount(place, minlength=len(every))
        spread = max(float(grades.std()) if len(grades) else 0, 1e-9)
        off = (np.bincount(place, grades[row], len(every)) - n * (grades.mean() if len(grades) else 0)) / (np.sqrt(np.maximum(n, 1)) * spread)
        telling = np.flatnonzero((np.abs(off) > min_errors) & (n >= min_docs))
        self.words = every[telling]
        self.weights, self.thresholds = np.zeros(len(telling)), np.zeros(top)
        if not top:
            return
        column = np.full(len(every), -1)
        column[telling] = np.arange(len(telling))
        # The words of all texts as (text, word) pairs: a table of texts by words would be mostly empty.
        hit = column[place] >= 0
        row, column = row[hit], column[place[hit]]
        share = np.array([((grades <= j).sum() + 0.5) / (len(grades) + 1) for j in range(top)])
        cut = np.log(share / (1 - share))
        w, speed_w, speed_c = self.weights, np.zeros(len(telling)), np.zeros(top)
        curve = np.maximum(n[telling], 1) / len(words)
        for _ in range(rounds):
            value = np.bincount(row, w[column], len(words))
            edges = np.concatenate([[-np.inf], cut, [np.inf]])
            low, high = _sigmoid(edges[grades] - value), _sigmoid(edges[grades + 1] - value)
            low[grades == 0], high[grades == top] = 0, 1
            p = np.maximum(high - low, 1e-12)
            step = (np.bincount(column, (1 - low - high)[row], len(telling)) + penalty * w) / len(words)
            up = np.bincount(grades, high * (1 - high) / p, top + 1)[:top]
            down = np.bincount(grades, low * (1 - low) / p, top + 1)[1:]
            speed_w = 0.9 * speed_w - rate * step / np.sqrt(curve)
            speed_c = 0.9 * speed_c + rate * (up - down) / len(words)
            w = w + speed_w
            cut = np.maximum.accumulate(cut + speed_c)
        self.weights, self.thresholds = w, cut

    def expected(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected grade of each row, given its words."""
        value = np.zeros(len(first) - 1)
        if len(self.words) and len(hashes):
            hashes = hashes.view(np.int64)
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[place] == hashes)
            row = np.searchsorted(first, hit, "right") - 1
            once = np.unique(row * len(self.words) + place[hit])
            value += np.bincount(once // len(self.words), self.weights[once % len(self.words)], len(value))
        return sum((1 - _sigmoid(t - value) for t in self.thresholds), np.zeros(len(value)))


def learn(graded: DataFrame, sample_docs: int = SAMPLE_DOCS) -> GradeModel:
    """Fit on (id, text, grade) rows, grades from 0.

    The sample is bounded: the ``sample_docs`` rows with the smallest hash of their id.
    Only ids are ranked, so no other text moves. Rows with a null text or grade teach nothing.
    """
    known = graded.where("text is not null and grade is not null")
    draw = F.xxhash64("id")
    edge = known.select(draw.alias("draw")).orderBy("draw").limit(sample_docs).agg(F.max("draw")).first()[0]
    some = known.where(draw <= F.lit(edge)).select(F.col("grade").cast("int"), "text")
    rows = some.mapInArrow(_distinct_words, "grade int, words array<long>").toArrow()
    words = [np.asarray(x.values) for x in rows["words"]]
    return GradeModel(np.asarray(rows["grade"].to_numpy(), np.int64), words)


def grade(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``severity``, the expected grade, of every whole text. A null or blank text counts as one without any telling word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                severity = shared.value.expected(*word_hashes(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(severity)], [id_col, "severity"])

    some = docs.select(id_col, text_col)
    return some.mapInArrow(run, f"`{id_col}` {some.schema[id_col].dataType.simpleString()}, severity double")


def label_grade() -> Column:
    """0: not toxic, 1: toxic, 2: toxic and poor besides."""
    return F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", label_grade().alias("grade"))
    model = learn(docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", "grade"))
    return grade(docs, model).select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))
