"""The order of all suffixes of a sequence, by groups of equal Lyndon prefix.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all of
its own proper suffixes. Suffixes with smaller Lyndon prefixes come first, so a
first pass only has to find these groups, and a second one the order inside
each. Both take linear time, and nothing is renamed or sorted recursively.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Each suffix's group, named by its first place in the order, and its previous smaller suffix.

    Groups start as suffixes of equal first symbol and are taken from the last to
    the first. A group's prefix extends that of the previous smaller suffix of
    each member: those move behind their old groups, the further the more members point at them.
    """
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    heads = np.flatnonzero(new)
    first = np.empty(len(order), np.int64)
    first[order] = heads[np.cumsum(new) - 1]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    after = np.zeros(len(order), np.int64)
    after[heads] = np.append(heads[1:], len(order))
    at, group, slot, end = order.tolist(), first.tolist(), place.tolist(), after.tolist()
    previous = [-1] * len(at)

    stop = len(at)
    while stop:
        start = group[at[stop - 1]]
        pointed: dict[int, int] = {}
        # From left to right, so that an equal suffix passed on the way has its pointer.
        for i in at[start:stop] if stop - start == 1 else sorted(at[start:stop]):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        levels: list = [pointed]
        if len(pointed) < stop - start:
            by_count: dict[int, list[int]] = {}
            for p, count in pointed.items():
                by_count.setdefault(count, []).append(p)
            levels = [by_count[count] for count in sorted(by_count, reverse=True)]
        for level in levels:
            tails: dict[int, int] = {}
            for p in level:
                old = group[p]
                last = tails.get(old, end[old]) - 1
                tails[old] = last
                # Swap it with the last of its group that has not moved.
                other, here = at[last], slot[p]
                at[here], at[last], slot[other], slot[p] = other, p, here, last
            for old, tail in tails.items():
                if tail > old:
                    for p in at[tail : end[old]]:
                        group[p] = tail
                    end[tail], end[old] = end[old], tail
        stop = start
    return group, previous


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (whole numbers from 0), smallest suffix first."""
    closed = np.append(symbols.astype(np.int64) + 1, 0)
    group, previous = _lyndon_groups(closed)
    size = len(closed)
    order, free, placed = [0] * size, list(range(size)), bytearray(size)
    order[0], placed[-1] = size - 1, 1
    # What follows a Lyndon prefix decides inside a group, and that suffix is smaller: it has its place already.
    for k in range(size):
        i = order[k] - 1
        while i >= 0 and not placed[i]:
            head = group[i]
            order[free[head]] = i
            free[head] += 1
            placed[i] = 1
            i = previous[i]
    return np.array(order[1:], np.int64)
