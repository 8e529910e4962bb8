"""Repeated word windows in small made-up texts against plain Python."""

from __future__ import annotations

import random
import re

import pytest

from gridlens.llm.blocks import Blocks
from gridlens.llm.windows import without_repeated_windows


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["ab", "Ünï", "c", "de,", "xyzxyzxyz"]) + str(draw.randint(0, 99)) for _ in range(n))


def removed_words(texts: dict, length: int) -> dict:
    """Words of every document, and which of them stand in a window that a smaller id holds."""
    said = {i: re.findall(r"[^\x20\x09-\x0d]+", t or "") for i, t in texts.items()}
    first: dict = {}
    for i in sorted(said):
        for k in range(len(said[i]) - length + 1):
            first.setdefault(tuple(said[i][k : k + length]), i)
    gone = {i: [False] * len(w) for i, w in said.items()}
    for i, w in said.items():
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone[i][k : k + length] = [True] * length
    return {i: (w, gone[i]) for i, w in said.items()}


@pytest.mark.parametrize("length,parts", [(13, 1), (13, 5), (3, 4)])
def test_repeated_windows_match_plain_python(spark, length, parts):
    passage, line = prose(1, 40), prose(2, 13)
    texts = [prose(3, 60), prose(3, 60), None, "", " \n ", "one", line, f"{line} {line}", f"{line}\t{line}", "a " * 50, "a " * 30, passage[:90], prose(4, 3000)]
    texts += [f"{prose(10 + i, 20 + i)} {(passage, line)[i % 2]}\n{prose(30 + i, 9)}" for i in range(12)]
    draw = random.Random(0)
    ids = draw.sample(range(1000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, kept string").repartition(parts)
    with Blocks(docs, "doc_id", "text") as blocks:
        found = {r.doc_id: r for r in without_repeated_windows(blocks, length).collect()}
    assert len(found) == len(texts)
    for i, (said, gone) in removed_words(dict(zip(ids, texts)), length).items():
        assert found[i].n_words == len(said)
        assert bytes(found[i].kept).decode() == " ".join(w for w, g in zip(said, gone) if not g)
        runs = [m.span() for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        assert [(r.start, r.start + r.length) for r in found[i].removed] == runs


def test_rows_with_equal_or_missing_ids(spark):
    text = prose(5, 20)
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (None, text)], "doc_id long, text string")
    with Blocks(docs, "doc_id", "text") as blocks:
        found = sorted((r.doc_id or 0, len(r.removed)) for r in without_repeated_windows(blocks).collect())
    assert found == [(0, 1), (0, 1), (7, 0), (7, 0)]
    with Blocks(docs.limit(0), "doc_id", "text") as blocks:
        assert without_repeated_windows(blocks).count() == 0
