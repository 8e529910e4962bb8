"""The trie over small made-up conversations against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridlens.llm.tries import add_up, prefix_trie


def plain_trie(told: dict) -> set:
    """Nodes of the trie over {id: [(role, text), ...]}, computed by walking every prefix."""
    members: dict = {}
    for i, turns in told.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    saved = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    out = set()
    for p, m in members.items():
        under = [q for q in members if q[: len(p)] == p]
        childless = [q for q in under if not any(len(r) == len(q) + 1 and r[:-1] == q for r in members)]
        ends = ",".join(str(i) for i in sorted(m) if len(told[i]) == len(p))
        out.add((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), sum(len(q) == len(p) + 1 for q in under), len(childless), sum(saved[q] for q in under), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most", [200_000, 6])
def test_trie_matches_plain_python(spark, most):
    draw = random.Random(4)
    told = {i: [(draw.choice(["user", ""]), draw.choice(["a", "é", ""])) for _ in range(draw.randint(0, 5))] for i in range(40)}
    told |= {100 + i: [("user", "go on")] * (3 * i) for i in range(12)}  # each goes on from the one before: a deep trie
    told |= {200 + i: told[7] for i in range(9)}
    rows = [(i, d, r or None, t or None, "x") for i, turns in told.items() for d, (r, t) in enumerate(turns)] + [(i, None, None, None, "x") for i in told]
    trie = prefix_trie(spark.createDataFrame(rows, "id long, position int, role string, text string, key string"), most)
    found = [tuple(r) for r in trie.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(told)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "id long, position int, role string, text string")).count() == 0


def test_totals_of_a_deep_and_a_wide_tree():
    n = 3000
    assert add_up(list(range(-1, n - 1)), list(range(n, 0, -1)), [[1] * n]) == [list(range(n, 0, -1))]
    assert add_up([-1] + [0] * n, [n + 1] + [1] * n, [[2] * (n + 1)]) == [[2 * n + 2] + [2] * n]
