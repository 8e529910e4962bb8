"""Corpus-wide look-ups between blocks of documents.

Some operators need to know, for every word pair or passage of a document, how
often it occurs in the whole corpus. Moving one row for each would cost many
times the corpus. Here the documents are packed into blocks of a few megabytes.
Each block asks about its distinct keys, as sorted arrays parted by range of
the hash; a task for each range adds up what all blocks say and answers in the
order of the question. A key that occurs everywhere is still one entry in each block.

Blocks are stored once in a bucketed table, so answers reach them without
moving the text again. Stored rows survive lost executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import text_slices

RANGE_KEYS = 4_000_000
BUCKET_DOCS = 20_000


# Folders written inside each open ``only_last``, innermost last.
_written: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """A new folder name where all executors can read and write: below the session's checkpoint folder.

    A session on one machine gets a folder of its own if it names none; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        held = spark.sparkContext._jsc.sc().getCheckpointDir()
        if held.isDefined():
            root = held.get()
        elif spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="gridlens-")
            spark.sparkContext.setCheckpointDir(root)
        else:
            raise RuntimeError("spark.checkpoint.dir is not set: intermediate tables need a folder shared by all executors")
    return os.path.join(root, f"text-{uuid.uuid4().hex}")


def stored(table: DataFrame) -> DataFrame:
    """The table written as Parquet to the shared folder and read back: cuts lineage and fixes its rows."""
    folder = shared_folder(table.sparkSession)
    if _written:
        _written[-1].append(folder)
    table.write.option("compression", "zstd").parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def only_last(spark: SparkSession) -> Iterator[None]:
    """Of the tables that ``stored`` writes within, the last one stays and the others are removed; after an error all are."""
    made: list[str] = []
    _written.append(made)
    kept: list[str] = []
    try:
        yield
        kept = [made.pop()] if made else []
    finally:
        _written.pop()
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    if _written:
        _written[-1].extend(kept)


class Blocks:
    """Documents packed into a stored table: ``block``, ``ids``, ``marks``, ``offsets``, ``text``.

    ``mark`` is a whole number that goes with each document. Use as a context manager; at its end the table is dropped.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, mark=None):
        self.spark = docs.sparkSession
        some = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), (F.lit(0) if mark is None else mark).cast("int").alias("mark"))
        kind = some.schema["id"].dataType.simpleString()

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = TaskContext.get().partitionId() << 32
            for batch in batches:
                for first, end, data, offsets in text_slices(batch.column(1)):
                    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), one(batch.column(0).slice(first, end - first)), one(batch.column(2).slice(first, end - first)), pa.array([offsets.tobytes()], pa.binary()), pa.array([data.tobytes()], pa.binary())],
                        ["block", "ids", "marks", "offsets", "text"],
                    )
                    number += 1

        packed = some.mapInArrow(pack, f"block long, ids array<{kind}>, marks array<int>, offsets binary, text binary")
        self.name = f"text_blocks_{uuid.uuid4().hex}"
        self.buckets = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 1 + docs.count() // BUCKET_DOCS)
        packed.write.format("parquet").option("compression", "zstd").bucketBy(self.buckets, "block").saveAsTable(self.name)
        self.table = self.spark.table(self.name)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def with_answers(self, answers: DataFrame) -> DataFrame:
        """The blocks, each with its ``answers``: an array of the other columns, unordered, null if there are none."""
        rest = [c for c in answers.columns if c != "block"]
        told = answers.groupBy("block").agg(F.collect_list(F.struct(*rest)).alias("answers"))
        return self.table.join(told.hint("shuffle_merge"), "block", "left")


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Text bytes, with padding, and offsets of a block."""
    return np.frombuffer(row["text"], np.uint8), np.frombuffer(row["offsets"], np.int64)


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The batch's rows with binary values as buffers, one at a time."""
    for i in range(batch.num_rows):
        yield {name: (column[i].as_buffer() if pa.types.is_binary(column.type) and column[i].is_valid else column[i]) for name, column in zip(batch.schema.names, batch.columns)}


def ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted 64-bit keys part into ``parts`` equal ranges of their values."""
    edges = [(k << 64) // parts for k in range(parts)]
    return np.append(np.searchsorted(keys, np.array(edges, np.uint64)), len(keys))

