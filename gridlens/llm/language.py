"""Language identification by cross-parsing.

For each language a suffix automaton holds a sample of its labelled text. A
text is parsed greedily into the longest pieces that occur in that sample; a
language that needs few pieces for the text's length describes it well. The
language with the fewest pieces wins.

The parse runs in lock step over many stretches of text at once: a state and a
count for each stretch, one table look-up for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.arrays import text_slices

SAMPLE_BYTES = 12_000
SAMPLE_DOCS = 40
STRETCH = 256
SLICE_BYTES = 1_000_000
UNDETERMINED = "und"

# Byte classes: a-z, every byte of a letter outside ASCII, and one class for all else.
_CLASS = np.zeros(256, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CLASS[0x80:] = np.arange(27, 155)
_CLASSES = 155


def suffix_automaton(codes: list[int]) -> np.ndarray:
    """Next state by state and code for the smallest automaton of all substrings; 0 where there is none."""
    edges: list[dict[int, int]] = [{}, {}]  # state 0 is a sink, 1 the start
    link, length, last = [0, 0], [0, 0], 1
    for c in codes:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p and edges[p].get(c) == q:
                    edges[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    table = np.zeros((len(edges), _CLASSES), np.int32)
    for state, out in enumerate(edges):
        for c, to in out.items():
            table[state, c] = to
    return table


def _not_repeated_gap(codes: np.ndarray) -> np.ndarray:
    """False where a byte only lengthens a run between letters."""
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return keep


class CrossParser:
    """Automata of some languages and the cost, in pieces for each letter class, of texts under them."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        used = np.zeros(_CLASSES, bool)
        used[0] = True
        tables = []
        for name in self.languages:
            codes = _CLASS[np.frombuffer(samples[name].lower().encode(), np.uint8)]
            codes = codes[_not_repeated_gap(codes)]
            used[np.unique(codes)] = True
            tables.append(suffix_automaton(codes.tolist()))
        # Classes no sample holds share one column without any transition.
        self.column = np.full(_CLASSES, used.sum(), np.int64)
        self.column[used] = np.arange(used.sum())
        self.width = int(used.sum()) + 1
        self.tables = []
        for t in tables:
            narrow = np.zeros((len(t), self.width), np.int32)
            narrow[:, : self.width - 1] = t[:, used]
            self.tables.append((narrow * self.width).ravel())

    def costs(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pieces for each letter, by row and language; rows without letters get 1."""
        codes = _CLASS[data[: offsets[-1]]]
        keep = _not_repeated_gap(codes)
        codes, offsets = codes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
        sizes = np.diff(offsets)
        parts = -(-sizes // STRETCH)
        row = np.repeat(np.arange(len(sizes)), parts)
        order = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = offsets[row] + order * STRETCH
        left = np.minimum(sizes[row] - order * STRETCH, STRETCH)
        by_length = np.argsort(-left, kind="stable")
        row, begin, left = row[by_length], begin[by_length], left[by_length]
        columns = self.column[codes]
        alive = np.searchsorted(-left, -np.arange(STRETCH), "left")
        counts = np.zeros((len(self.tables), len(row)), np.int32)
        states = [np.full(len(row), self.width, np.int32) for _ in self.tables]
        for step in range(STRETCH):
            n = int(alive[step])
            if not n:
                break
            c = columns[begin[:n] + step]
            for k, table in enumerate(self.tables):
                to = table[states[k][:n] + c]
                miss = np.flatnonzero(to == 0)
                counts[k, miss] += 1
                again = table[self.width + c[miss]]
                to[miss] = np.where(again == 0, self.width, again)
                states[k][:n] = to
        out = np.ones((len(sizes), len(self.tables)))
        for k in range(len(self.tables)):
            pieces = np.bincount(row, counts[k] + 1, len(sizes))
            out[:, k] = np.where(sizes > 0, pieces / np.maximum(sizes, 1), 1)
        return out


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> CrossParser:
    """Fit on (id, text, lang) rows.

    The sample is bounded: of each language up to ``sample_docs`` whole texts, chosen by length such that together they come
    near ``sample_bytes`` characters, ties by a hash of the id. Long texts are taken only where a language has no others, and then
    no further one once the sample is full. Only ids and lengths are ranked, so no text moves but the sample's.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    size = F.length("text")
    ranked = known.select("id", "lang", size.alias("size"), F.abs(size - sample_bytes // sample_docs).alias("off"), F.xxhash64("id").alias("draw"))
    order = Window.partitionBy("lang").orderBy("off", "draw", "id")
    first = ranked.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs)
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    ids = [r.id for r in first.withColumn("before", before).where((F.col("before") < sample_bytes) | (F.col("n") == 1)).select("id").collect()]
    texts: dict[str, list[str]] = {}
    for r in known.where(F.col("id").isin(ids)).orderBy(F.xxhash64("id"), "id", "text").collect():
        texts.setdefault(r.lang, []).append(r.text)
    return CrossParser({name: " ".join(parts) for name, parts in texts.items()})


def identify(docs: DataFrame, parser: CrossParser, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text.

    Columns: the id, ``lang_pred`` and ``score``, the winner's margin: 1 minus
    its cost divided by the runner-up's, from 0 to 1. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing was learnt. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            has_letter = np.asarray(batch.column(2).fill_null(False).to_numpy(zero_copy_only=False), bool)
            for first, end, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                n = end - first
                best, score = np.full(n, len(names) - 1), np.zeros(n)
                if model.languages:
                    cost = model.costs(data, offsets)
                    lettered = has_letter[first:end]
                    low = np.sort(cost, axis=1)
                    best = np.where(lettered, cost.argmin(axis=1), best)
                    second = low[:, 1] if low.shape[1] > 1 else np.ones(n)
                    score = np.where(lettered, np.clip(1 - low[:, 0] / np.maximum(second, 1e-9), 0, 1), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(names[best], pa.string()), pa.array(score)], [id_col, "lang_pred", "score"])

    some = docs.select(id_col, F.lower(text_col).alias("low"), F.col(text_col).rlike(r"\p{L}").alias("lettered"))
    kind = some.schema[id_col].dataType.simpleString()
    return some.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


def held_out(id_col: str = "doc_id"):
    """One document in three, by the checksum of its id, is kept out of learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    parser = learn(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = identify(docs, parser)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
