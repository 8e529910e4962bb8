"""Byte-pair encoding that reuses content-defined chunks.

A rolling hash over the bytes cuts every text into chunks at places that
depend on content alone, so a passage shared by documents gives the same
chunks wherever it stands. A task encodes each chunk once and keeps the
result. A cut can fall inside a word, where the parts' encoding would differ
from the whole's; each join is repaired by widening it to white space on both
sides and encoding what lies between anew. The tokenizers this suits drop
white space and never merge across it, so from there on the parts' tokens and
the whole text's agree exactly.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.arrays import spaces, text_slices, unaligned

CHUNK_BITS = 8
KEPT_CHUNKS = 20_000
KEPT_WORDS = 150_000
SLICE_BYTES = 1_000_000
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_BREAK = "0"  # a digit is always a token of its own, so it can part words in one call
# One stop or comma after a letter and before white space is a token of its own as well.
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \n])")
# Control strings, and marks that join a small letter but not its capital: there case has to stay.
_CASED = re.compile(rb"<\||[\xcc\xcd]")


class ChunkEncoder:
    """Encodes texts with one tokenizer file; keeps the chunks and words it has seen, up to a bound."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.names = [(self.tokenizer.id_to_token(i) or "").encode() + b" " for i in range(size)]
        # Token ids, packed, and token strings, each with a space behind, of chunks and of words.
        self.chunks: dict[bytes, tuple[bytes, bytes]] = {}
        self.ids: dict[bytes, bytes] = {}
        self.texts: dict[bytes, bytes] = {}
        # A tokenizer that lowers case gives both cases the same tokens, so they can share an entry.
        self.folds = '"Lowercase"' in json.dumps(json.loads(self.tokenizer.to_str())["normalizer"])
        mark = self._encode(_BREAK)
        self.mark = mark[0] if len(mark) == 1 else None

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _keep(self, words: list[bytes], ids: list[int], edges: list[int]) -> None:
        packed, names = np.asarray(ids, np.int32).tobytes(), [self.names[i] for i in ids]
        for k, word in enumerate(words):
            a, b = edges[k] + 1, edges[k + 1]
            self.ids[word] = packed[4 * a : 4 * b]
            self.texts[word] = b"".join(names[a:b])

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not seen yet, many in one call."""
        alone = [w for w in words if self.mark is None or b"0" in w]
        joined = [w for w in words if self.mark is not None and b"0" not in w]
        for at in range(0, len(joined), 2000):
            some = joined[at : at + 2000]
            ids = self._encode(b" 0 ".join(some).decode())
            edges = [-1, *np.flatnonzero(np.asarray(ids, np.int32) == self.mark).tolist(), len(ids)]
            if len(edges) == len(some) + 1:
                self._keep(some, ids, edges)
            else:
                alone += some
        for word in alone:
            ids = self._encode(word.decode())
            self._keep([word], ids, [-1, len(ids)])

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the slice parts: at row ends and around every cut, out to white space."""
        size = int(offsets[-1])
        cuts = np.flatnonzero((unaligned(data)[:size] * _ROLL) >> np.uint64(64 - CHUNK_BITS) == 0)
        blank = np.flatnonzero(spaces(data[:size]))
        if not len(blank):
            return np.unique(offsets)
        before = np.searchsorted(blank, cuts, "right") - 1
        after = np.searchsorted(blank, cuts, "left")
        edges = [offsets, blank[before[before >= 0]], blank[after[after < len(blank)]]]
        return np.unique(np.concatenate(edges))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """For each row its token ids as packed 32-bit numbers, and the decoded text."""
        if len(self.ids) > KEPT_WORDS:
            self.ids.clear()
            self.texts.clear()
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
        edges, raw = self.pieces(data, offsets), data.tobytes()
        if self.folds and not _CASED.search(raw):
            raw = raw.lower()
        at = edges.tolist()
        pieces = [raw[a:b] for a, b in zip(at, at[1:])]
        new = {p: _STOP.sub(rb" \1", p).split() for p in set(pieces) if p not in self.chunks}
        self._learn(list(set().union(*new.values()).difference(self.ids)))
        ids_of, text_of = self.ids.__getitem__, self.texts.__getitem__
        for piece, ws in new.items():
            self.chunks[piece] = b"".join(map(ids_of, ws)), b"".join(map(text_of, ws))
        ids, texts = [], []
        rows = np.searchsorted(edges, offsets).tolist()
        for a, b in zip(rows, rows[1:]):
            found = [self.chunks[p] for p in pieces[a:b]]
            ids.append(b"".join([x[0] for x in found]))
            texts.append(b"".join([x[1] for x in found])[:-1])
        return ids, texts


_encoders: dict[str, ChunkEncoder] = {}


def _encoder(path: str) -> ChunkEncoder:
    """One encoder for each tokenizer file and worker process, so its chunks serve later tasks too."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and the text they decode to.

    ``tokenizer`` is the path of a tokenizers JSON file that the executors can
    open. Columns: the id, ``ids`` (array of int), ``decoded`` (string). A
    null or blank text has no ids and decodes to an empty text. Rows stay as
    they are, repeated ones too; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, texts = encoder.encode(data, offsets)
                sizes = np.array([0, *map(len, ids)], np.int64).cumsum() // 4
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), flat)
                decoded = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists, decoded], [id_col, "ids", "decoded"])

    some = docs.select(id_col, text_col)
    kind = some.schema[id_col].dataType.simpleString()
    return some.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
