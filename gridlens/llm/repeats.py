"""Removing passages that occur more than once in the corpus.

Every byte inside a string of a given length that also starts elsewhere goes.
Comparing all strings of that length would move many times the corpus. Instead,
places are picked by content: in each such string, the position where a hash
of the next 32 bytes is smallest. Equal strings pick the same place, so only
surroundings of places with equal bytes have to meet.

1. Blocks of documents ask which of their places occur again, and which of
   those have equal surroundings elsewhere; those are settled.
2. Of the rest, one copy of each surrounding goes to the task of its place. There
   the suffixes of all surroundings are put in order (``suffixes``), which
   brings equal strings together.
   A place with very many surroundings would overburden that task: there the blocks ask
   for every string around it, by hash, whether it occurs again.
3. The blocks take the covered bytes away.

A passage that occurs everywhere is one surrounding for each block and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import PAD, mix, unaligned
from gridlens.llm.blocks import Blocks, only_last, ranges, rows_of, stored, unpack
from gridlens.llm.suffixes import suffix_order

LENGTH = 200
GRAM = 32
WORD = 8
RANGE_BYTES = 16_000_000
ORDER_ROWS = 8_000
PIECE = 1 << 16
NOWHERE, SETTLED, ASKS, OFFERS, COUNTS = 0, 1, 2, 4, 8
_TOP = np.uint64(2**64 - 1)


def _slide(x: np.ndarray, width: int, best: np.ufunc, rest) -> np.ndarray:
    """The least or largest value of every run of ``width``, by partial results from both ends of fixed runs."""
    n = len(x)
    table = np.full((-(-n // width), width), rest, x.dtype)
    table.ravel()[:n] = x
    ahead = best.accumulate(table, axis=1).ravel()
    back = best.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: n - width + 1], ahead[width - 1 : n])


def _picked(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of some run of ``width``, found piece by piece to save memory."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(hashes), PIECE):
        first = max(start - width + 1, 0)
        some = hashes[first : start + PIECE + width - 1]
        if len(some) >= width:
            edge = np.zeros(width - 1, np.uint64)
            least = np.concatenate([edge, _slide(some, width, np.minimum, _TOP), edge])
            at = first + np.flatnonzero(_slide(least, width, np.maximum, np.uint64(0)) == some)
            found.append(at[(at >= start) & (at < start + PIECE)])
    return np.concatenate(found)


class Places:
    """The places picked in a block: positions, their hash, what surrounds them, and how far their document reaches."""

    def __init__(self, row: dict, length: int):
        data, self.offsets = unpack(row)
        self.reach = length - GRAM
        size = int(self.offsets[-1])
        self.data = np.concatenate([np.zeros(self.reach, np.uint8), data[:size], np.zeros(length + PAD, np.uint8)])
        eight = unaligned(self.data)[self.reach :]
        n = max(size - GRAM + 1, 0)
        gram = np.zeros(n, np.uint64)
        for first in range(0, n, PIECE):
            some = gram[first : first + PIECE]
            for k in range(first, first + GRAM, 8):
                some ^= eight[k : k + len(some)]
                some *= np.uint64(0x9E3779B97F4A7C15)
                some ^= some >> np.uint64(32)
        self.gram = gram
        self.at = _picked(gram, self.reach + 1)
        doc = np.searchsorted(self.offsets, self.at, "right") - 1
        left = np.minimum(self.at - self.offsets[doc], self.reach)
        right = np.minimum(self.offsets[doc + 1] - self.at, length)
        fits = (right >= GRAM) & (left + right >= length)
        self.at, self.left, self.right = self.at[fits], left[fits], right[fits]
        around = mix((self.left * (length + 1) + self.right).astype(np.uint64))
        for k in range(0, self.reach + length, GRAM):
            around = mix(around + gram[np.minimum(self.at - self.left + k, self.at + self.right - GRAM)])
        # Equal surroundings in the block are one entry.
        pair = np.empty(len(self.at), [("key", np.uint64), ("around", np.uint64)])
        # Picked hashes are small ones; mixed, they spread over all ranges.
        pair["key"], pair["around"] = mix(gram[self.at]), around
        order = np.lexsort((pair["around"], pair["key"]))
        fresh = np.ones(len(order), bool)
        fresh[1:] = pair[order][1:] != pair[order][:-1]
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(fresh) - 1
        self.first = order[fresh]
        self.keys, self.around = pair["key"][self.first], pair["around"][self.first]
        self.count = np.bincount(self.entry, minlength=len(self.first)).astype(np.uint32)


def _ask(parts: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                p = Places(row, length)
                at = ranges(p.keys, parts)
                pieces = [k for k in range(parts) if at[k] < at[k + 1]]
                cut = lambda x: pa.array([x[at[k] : at[k + 1]].tobytes() for k in pieces], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pieces, pa.int32()), pa.array([row["block"].as_py()] * len(pieces), pa.int64()), cut(p.keys), cut(p.around), cut(p.count)],
                    ["part", "block", "keys", "around", "count"],
                )

    return run


def _settle(large: int):
    def run(table: pa.Table) -> pa.Table:
        """For each entry of each block: found nowhere else, settled, or to be compared, and whether this copy is offered for that.

        At places with more than ``large`` surroundings the strings of that copy are counted instead.
        """
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        parts = read("keys", np.uint64)
        key, around, count = (np.concatenate(x) for x in (parts, read("around", np.uint64), read("count", np.uint32)))
        order = np.lexsort((around, key))
        key, around, count = key[order], around[order], count[order].astype(np.int64)
        new_key = np.append(True, key[1:] != key[:-1])
        new = new_key | np.append(True, around[1:] != around[:-1])
        kind = np.cumsum(new) - 1
        same = np.bincount(kind, count)[kind]
        kinds = np.bincount(np.cumsum(new_key) - 1, new)[np.cumsum(new_key) - 1]
        code = np.where(same > 1, SETTLED, np.where(kinds > 1, ASKS, NOWHERE)) + np.where(new & (kinds > 1), np.where(kinds > large, COUNTS, OFFERS), 0)
        out = np.empty(len(code), np.uint8)
        out[order] = code
        answers = np.split(out, np.cumsum([len(k) for k in parts])[:-1])
        counts = pa.array([bool((x & COUNTS).any()) for x in answers], pa.bool_())
        return pa.table({"block": table["block"], "part": table["part"], "codes": pa.array([x.tobytes() for x in answers], pa.binary()), "counts": counts})

    return run


def _codes(row: dict) -> np.ndarray:
    told = sorted(row["answers"].as_py() or [], key=lambda x: x["part"])
    return np.frombuffer(b"".join(x["codes"] for x in told), np.uint8)


def _strings(p: Places, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, entry and start of each string around the places whose strings are counted."""
    entry = np.flatnonzero(codes & COUNTS)
    at, low = p.at[p.first[entry]], p.reach - p.left[p.first[entry]]
    n = p.right[p.first[entry]] - GRAM - low + 1
    row = np.repeat(np.arange(len(entry)), n)
    start = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    begin, value = at[row] - p.reach + start, mix(start.astype(np.uint64))
    for k in (*range(0, p.reach, GRAM), p.reach):
        value = mix(value + p.gram[begin + k])
    return value, entry[row], start


def _ask_strings(parts: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                codes = _codes(row)
                if (codes & COUNTS).any():
                    keys, count = np.unique(_strings(Places(row, length), codes, length)[0], return_counts=True)
                    at = ranges(keys, parts)
                    pieces = [k for k in range(parts) if at[k] < at[k + 1]]
                    cut = lambda x: pa.array([x[at[k] : at[k + 1]].tobytes() for k in pieces], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array([row["block"].as_py()] * len(pieces), pa.int64()), cut(keys), cut(count > 1)], ["part", "block", "keys", "again"])

    return run


def _count_strings(table: pa.Table) -> pa.Table:
    """For each string that a block asks about: whether it occurs again, there or in another block."""
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
    again = np.concatenate([np.frombuffer(x.as_buffer(), bool) for x in table["again"]]) | _twice(np.concatenate(keys))
    answers = np.split(again, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table["block"], "part": table["part"], "strings": pa.array([x.tobytes() for x in answers], pa.binary())})


def _offer(parts: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                p, codes = Places(row, length), _codes(row)
                entry = np.flatnonzero(codes & OFFERS)
                at = ranges(p.keys[entry], parts)
                views = np.lib.stride_tricks.sliding_window_view(p.data, p.reach + length)
                for k in range(parts):
                    some = entry[at[k] : at[k + 1]]
                    if len(some):
                        first = p.first[some]
                        reach = np.stack([p.left[first], p.right[first]]).astype(np.int16)
                        one = lambda x: pa.array([x.tobytes()], pa.binary())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([k], pa.int32()), pa.array([row["block"].as_py()], pa.int64()), one(p.keys[some]), one(reach), one((codes[some] & ASKS) > 0), one(some), one(views[p.at[first]])],
                            ["part", "block", "keys", "reach", "asks", "entry", "bytes"],
                        )

    return run


def _twice(*keys: np.ndarray) -> np.ndarray:
    """Marks the entries that occur more than once."""
    order = np.lexsort(keys)
    equal = np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys])
    out = np.zeros(len(order), bool)
    out[order[1:][equal]] = out[order[:-1][equal]] = True
    return out


def _may_repeat(key: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Marks the surroundings that share half a string's rest, before or after the place, with another of the same place."""
    place, half = (length - GRAM) // WORD, (length - GRAM) // (2 * WORD)
    before, after = key.copy(), key.copy()
    for k in range(half):
        before = mix(before + words[:, place - 1 - k])
        after = mix(after + words[:, place + GRAM // WORD + k])
    return _twice(before) | _twice(after)


def _repeated_starts(words: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of a string around each place that another place has as well; last is -1 if there is none.

    Surroundings are rows of eight-byte words, two of which make a symbol. The suffix order over all symbols
    brings strings with equal whole symbols together; the bytes that stick out on both sides decide.
    """
    reach, size, width, whole = length - GRAM, 2 * WORD, words.shape[1] // 2, (length + 1) // (2 * WORD) - 1
    symbols = np.unique(mix(mix(words[:, ::2]) + words[:, 1::2]), return_inverse=True)[1].ravel()
    order = suffix_order(symbols)
    order = order[order % width <= -(-reach // size)]
    same = np.arange(len(order) - 1)
    for k in range(whole):
        same = same[symbols[order[same] + k] == symbols[order[same + 1] + k]]
    new = np.ones(len(order), np.int64)
    new[same + 1] = 0
    kind = np.cumsum(new) * width + order % width
    some = _twice(kind)
    kind, (row, symbol) = kind[some], np.divmod(order[some], width)
    eight = unaligned(words.view(np.uint8).ravel())
    low, high = np.full(len(words), reach + 1, np.int16), np.full(len(words), -1, np.int16)
    for out in range(size):
        start = symbol * size - out
        fits = np.flatnonzero((start >= 0) & (left[row] >= reach - start) & (right[row] >= start + GRAM))
        r, at = row[fits], row[fits] * width * size + start[fits]
        ends = np.zeros(len(fits), np.uint64)
        for k in (0, WORD, *range(whole * size, length, WORD)):
            ends = mix(ends + eight[at + k])
        found = _twice(ends, kind[fits])
        np.minimum.at(low, r[found], start[fits][found].astype(np.int16))
        np.maximum.at(high, r[found], start[fits][found].astype(np.int16))
    return low, high


def _compare(length: int):
    def run(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        keys, asks, entry = read("keys", np.uint64), read("asks", bool), read("entry", np.int64)
        left, right = np.concatenate([x.reshape(2, -1) for x in read("reach", np.int16)], axis=1)
        key, words = np.concatenate(keys), np.concatenate(read("bytes", "<u8")).reshape(len(left), -1)
        low, high = np.full(len(key), length, np.int16), np.full(len(key), -1, np.int16)
        rows = np.flatnonzero(_may_repeat(key, words, length))
        rows = rows[np.argsort(key[rows], kind="stable")]
        # Whole places at a time, so that the suffix order's lists stay small.
        firsts = np.flatnonzero(key[rows][1:] != key[rows][:-1]) + 1
        for some in np.split(rows, firsts[np.diff(firsts // ORDER_ROWS, prepend=0) > 0]):
            low[some], high[some] = _repeated_starts(words[some], left[some], right[some], length)
        ends = np.cumsum([len(k) for k in keys])
        out = {name: [] for name in ("block", "entry", "low", "high")}
        for k, (a, b) in enumerate(zip(np.append(0, ends), ends)):
            hit = asks[k] & (high[a:b] >= 0)
            if hit.any():
                out["block"].append(table["block"][k].as_py())
                for name, x in (("entry", entry[k]), ("low", low[a:b]), ("high", high[a:b])):
                    out[name].append(x[hit].tobytes())
        return pa.table({"block": pa.array(out["block"], pa.int64()), **{name: pa.array(out[name], pa.binary()) for name in ("entry", "low", "high")}})

    return run


def _cut_out(length: int, id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                p = Places(row, length)
                told = row["answers"].as_py() or []
                codes = _codes({"answers": pa.scalar([x for x in told if x["codes"] is not None])})
                low, high = np.full(len(p.first), 1), np.full(len(p.first), 0)
                counted = sorted((x for x in told if x["strings"] is not None), key=lambda x: x["part"])
                if counted:
                    value, entry, start = _strings(p, codes, length)
                    again = np.frombuffer(b"".join(x["strings"] for x in counted), bool)[np.unique(value, return_inverse=True)[1]]
                    low[entry[again]], high[entry[again]] = length, -1
                    np.minimum.at(low, entry[again], start[again])
                    np.maximum.at(high, entry[again], start[again])
                settled = (codes & SETTLED) > 0
                low[settled] = (p.reach - p.left[p.first])[settled]
                high[settled] = (p.right[p.first] - GRAM)[settled]
                for x in told:
                    if x["entry"] is not None:
                        entry = np.frombuffer(x["entry"], np.int64)
                        low[entry], high[entry] = np.frombuffer(x["low"], np.int16), np.frombuffer(x["high"], np.int16)
                low, high = low[p.entry], high[p.entry]
                hit = low <= high
                size = int(p.offsets[-1])
                change = np.bincount(p.at[hit] - p.reach + low[hit], minlength=size + 1)[: size + 1] - np.bincount(p.at[hit] - p.reach + high[hit] + length, minlength=size + 1)[: size + 1]
                gone = np.cumsum(change)[:size] > 0
                edge = np.zeros(size + 1, bool)
                edge[p.offsets] = True
                before, after = np.append(False, gone[:-1]), np.append(gone[1:], False)
                starts = np.flatnonzero(gone & (~before | edge[:-1]))
                stops = np.flatnonzero(gone & (~after | edge[1:])) + 1
                text, kept = p.data[p.reach : p.reach + size], np.concatenate([[0], np.cumsum(~gone)])[p.offsets]
                raw = text[~gone].tobytes()
                rest = [raw[a:b] for a, b in zip(kept.tolist(), kept[1:].tolist())]
                doc = np.searchsorted(starts, p.offsets)
                begin = starts - np.repeat(p.offsets[:-1], np.diff(doc))
                spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(stops - starts)], ["start", "length"])
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, pa.array(np.diff(p.offsets)), pa.ListArray.from_arrays(pa.array(doc, pa.int32()), spans), pa.array(rest, pa.binary())],
                    [id_col, "n_bytes", "removed", "kept"],
                )

    return run


def without_repeats(blocks: Blocks, kind: str, length: int = LENGTH, id_col: str = "doc_id", large: int = ORDER_ROWS) -> DataFrame:
    """The documents of ``blocks`` without the bytes of any string of ``length`` bytes that starts twice or more.

    Columns: the id (of type ``kind``), ``n_bytes``, ``removed`` (runs as start from 0 and length), ``kept`` (the other bytes, joined). Strings lie within one
    document and are judged on the texts as given. Null and empty texts keep nothing. Repeated rows are repeats of each other. Read
the result before the blocks are closed. ``length`` is a multiple of 8, 48 or more. Places with more than ``large``
    different surroundings are not compared in one task.
    """
    if length % WORD or length < GRAM + 2 * WORD:
        raise ValueError(f"length must be a multiple of {WORD} from {GRAM + 2 * WORD} on, not {length}")
    size = blocks.table.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // RANGE_BYTES
    asked = blocks.table.mapInArrow(_ask(parts, length), "part int, block long, keys binary, around binary, count binary")
    codes = stored(asked.groupBy("part").applyInArrow(_settle(large), "block long, part int, codes binary, counts boolean"))
    counts, codes = not codes.where("counts").isEmpty(), codes.drop("counts")
    offered = blocks.with_answers(codes).mapInArrow(_offer(parts, length), "part int, block long, keys binary, reach binary, asks binary, entry binary, bytes binary")
    found = offered.groupBy("part").applyInArrow(_compare(length), "block long, entry binary, low binary, high binary")
    answers = codes.withColumn("strings", F.lit(None).cast("binary")).unionByName(found, allowMissingColumns=True)
    if counts:
        strings = blocks.with_answers(codes).mapInArrow(_ask_strings(parts, length), "part int, block long, keys binary, again binary")
        told = strings.groupBy("part").applyInArrow(_count_strings, "block long, part int, strings binary")
        answers = answers.unionByName(told, allowMissingColumns=True)
    return blocks.with_answers(answers).mapInArrow(_cut_out(length, id_col), f"`{id_col}` {kind}, n_bytes long, removed array<struct<start: long, length: long>>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with only_last(spark), Blocks(docs, "doc_id", "text") as blocks:
        rest = without_repeats(blocks, docs.schema["doc_id"].dataType.simpleString())
        removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
        return stored(
            rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
        )
