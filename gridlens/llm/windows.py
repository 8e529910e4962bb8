"""Removing runs of words that an earlier document already holds.

A window is a fixed number of consecutive words of one document. A rolling
(Rabin-Karp) hash gives every window's fingerprint from running sums over the
word hashes. The corpus is counted in two passes, so that few bytes move:

1. Blocks of documents send 32 bits of each distinct fingerprint to the task of
   its range. What no other block sent is settled there.
2. Of the others, whole fingerprints go, each with the smallest document id it has in
   the block. The answer tells whether a smaller one exists elsewhere.

Windows found in an earlier document merge into maximal runs, which are cut out.
A window that stands everywhere is one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import hash_spans, mix, words
from gridlens.llm.blocks import Blocks, only_last, rows_of, stored, unpack

LENGTH = 13
RANGE_BYTES = 32_000_000  # of text for each range of fingerprints
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse among 64-bit numbers
_LAST = np.iinfo(np.int64).max
_CODEC = pa.Codec("zstd")


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (word numbers) and fingerprints of all windows inside one document.

    ``first`` holds each document's first word and the end. The sum of word hashes times powers of the base
    up to a word, less the sum up to the window's start, divided by the start's power, depends on the window's words only.
    """
    n = len(hashes)
    powers = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))
    sums = np.append(np.uint64(0), np.add.accumulate(hashes * powers(_BASE)[:n]))
    end = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(n) + length <= end)
    return starts, mix((sums[starts + length] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64))[starts])


class Windows:
    """Words and windows of a block: distinct fingerprints, each window's place among them, and the least id of each."""

    def __init__(self, row: dict, length: int):
        self.data, offsets = unpack(row)
        self.starts, self.lengths, self.first = words(self.data, offsets)
        ids = row["ids"].values
        # A document without an id comes after all others.
        self.ids = np.asarray(ids.fill_null(_LAST) if ids.null_count else ids).astype(np.int64)
        self.at, hashes = window_hashes(hash_spans(self.data, self.starts, self.lengths), self.first, length)
        self.keys, self.key = np.unique(hashes, return_inverse=True)
        self.doc = self.ids[np.searchsorted(self.first, self.at, "right") - 1]
        self.least = np.full(len(self.keys), _LAST)
        np.minimum.at(self.least, self.key, self.doc)


def _pieces(keys: np.ndarray, bits: int) -> tuple[list[int], np.ndarray]:
    """The ranges (first ``bits`` bits) that sorted keys fall into, and where each begins; then the end."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    at = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    return part[at].tolist(), np.append(at, len(keys))


def _send(row: dict, pieces: list[int], at: np.ndarray, keys: np.ndarray, least: np.ndarray | None = None) -> pa.RecordBatch:
    cut = lambda x, pack: pa.array([pack(x[a:b].tobytes()) for a, b in zip(at, at[1:])] if pieces else [], pa.binary())
    columns = {"part": pa.array(pieces, pa.int64()), "block": pa.array([row["block"].as_py()] * len(pieces), pa.int64()), "keys": cut(keys, bytes)}
    if least is not None:  # few different ids in random order: worth packing
        columns["least"] = cut(least, lambda x: _CODEC.compress(x, asbytes=True))
    return pa.RecordBatch.from_pydict(columns)


def _ask(bits: int, length: int):
    """32 bits of every fingerprint, after those that name its range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                keys = Windows(row, length).keys
                yield _send(row, *_pieces(keys, bits), (keys >> np.uint64(32 - bits)).astype(np.uint32))

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each block's keys of one range: does another block have them?"""
    keys = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["keys"]]
    # Two windows of one block can agree in these bits; they then count as shared, which the second pass mends.
    distinct, times = np.unique(np.concatenate(keys), return_counts=True)
    told = [np.packbits(times[np.searchsorted(distinct, x)] > 1).tobytes() for x in keys]
    return pa.table({"block": table["block"], "part": table["part"], "shared": pa.array(told, pa.binary())})


def _bits(row: dict, name: str, at: np.ndarray) -> np.ndarray:
    """One bit for each of a block's keys, from the answers ``name`` of all ranges; ``at`` holds the ranges' beginnings."""
    told = sorted((x["part"], x[name]) for x in row["answers"].as_py() or [] if x[name] is not None)
    read = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for (_, x), n in zip(told, np.diff(at))]
    return np.concatenate([np.zeros(0, np.uint8), *read]).astype(bool)


def _ask_whole(bits: int, length: int):
    """Shared fingerprints, whole, with the least id that each has in the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                w = Windows(row, length)
                shared = _bits(row, "shared", _pieces(w.keys, bits)[1])
                yield _send(row, *_pieces(w.keys[shared], bits), w.keys[shared], w.least[shared])

    return run


def _earlier(table: pa.Table) -> pa.Table:
    """For each block's keys of one range: does a block have them under a smaller id?"""
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    least = np.concatenate([np.frombuffer(_CODEC.decompress(x.as_buffer(), 8 * len(k)), np.int64) for x, k in zip(table["least"], keys)])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    first = np.full(len(distinct), _LAST)
    np.minimum.at(first, place, least)
    told = np.split(first[place] < least, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table["block"], "part": table["part"], "earlier": pa.array([np.packbits(x).tobytes() for x in told], pa.binary())})


def _joined(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space behind each, and where each ends up."""
    to = np.append(0, np.cumsum(lengths + 1))
    out = np.full(to[-1], 0x20, np.uint8)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(to[:-1], lengths) + inside] = data[np.repeat(starts, lengths) + inside]
    return out, to


def _cut_out(bits: int, length: int, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                w = Windows(row, length)
                shared = _bits(row, "shared", _pieces(w.keys, bits)[1])
                elsewhere = np.zeros(len(w.keys), bool)
                elsewhere[shared] = _bits(row, "earlier", _pieces(w.keys[shared], bits)[1])
                gone = elsewhere[w.key] | (w.least[w.key] < w.doc)
                edge = np.zeros(len(w.starts) + 1, np.int64)
                np.add.at(edge, w.at[gone], 1)
                np.add.at(edge, w.at[gone] + length, -1)
                removed = np.cumsum(edge[:-1]) > 0
                # Maximal runs of removed words; a run never goes on into the next document.
                before, starts_doc = np.append(False, removed[:-1]), np.zeros(len(removed) + 1, bool)
                starts_doc[w.first] = True
                run_starts = np.flatnonzero(removed & (~before | starts_doc[:-1]))
                run_ends = np.flatnonzero(removed & (np.append(~removed[1:], True) | starts_doc[1:])) + 1
                doc = np.searchsorted(w.first, run_starts, "right") - 1
                runs = pa.StructArray.from_arrays([pa.array(run_starts - w.first[doc]), pa.array(run_ends - run_starts)], ["start", "length"])
                kept = np.flatnonzero(~removed)
                text, to = _joined(w.data, w.starts[kept], w.lengths[kept])
                ends = to[np.searchsorted(kept, w.first)]
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values.cast(pa.int64()), pa.array(np.diff(w.first)), pa.ListArray.from_arrays(pa.array(np.searchsorted(run_starts, w.first), pa.int32()), runs),
                     pa.array([text[a : max(a, b - 1)].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    [id_col, "n_words", "removed", "kept"],
                )

    return run


def without_repeated_windows(blocks: Blocks, length: int = LENGTH, id_col: str = "doc_id") -> DataFrame:
    """The documents of ``blocks`` without the words of any window that a document with a smaller id holds as well.

    Columns: the id, ``n_words``, ``removed`` (runs as first word from 0 and number of words), ``kept`` (the other words, joined by
    one space). Words are runs of characters other than ASCII white space, compared exactly. Windows are judged on the texts as given.
    Ids are whole numbers. Rows with equal ids do not remove each other's words; rows without an id come last. Null, empty and short texts have no windows.
    A very long text is a block of its own. Windows count as equal when 64 bits of their hashes are. Read the result before the blocks are closed.
    """
    size = blocks.table.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(1, int(size // RANGE_BYTES).bit_length())
    asked = blocks.table.mapInArrow(_ask(bits, length), "part long, block long, keys binary")
    shared = stored(asked.groupBy("part").applyInArrow(_shared, "block long, part long, shared binary"))
    whole = blocks.with_answers(shared).mapInArrow(_ask_whole(bits, length), "part long, block long, keys binary, least binary")
    earlier = whole.groupBy("part").applyInArrow(_earlier, "block long, part long, earlier binary")
    answers = shared.unionByName(earlier, allowMissingColumns=True)
    return blocks.with_answers(answers).mapInArrow(
        _cut_out(bits, length, id_col), f"`{id_col}` long, n_words long, removed array<struct<start: long, length: long>>, kept binary"
    )


def document_window_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in an earlier one as part of a repeated window, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with only_last(spark), Blocks(docs, "doc_id", "text") as blocks:
        removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
        return stored(without_repeated_windows(blocks).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")))
