"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``data`` ordered by at least the first ``depth`` bytes from there on.

    Larsson and Sadakane's refinement: places start in groups of equal first eight bytes;
    each round orders the members of a group by the groups of the places that far behind
    them, which doubles the depth. Only groups with several members are looked at again.
    ``data`` is followed by eight zero bytes, which do not count as places.
    """
    size = len(data) - 8
    first = np.ndarray((size,), dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)
    order = np.argsort(first)
    begins = np.append(True, first[order[1:]] != first[order[:-1]]) if size else np.zeros(0, bool)
    group = np.zeros(size + 1, dtype=np.int64)
    group[order] = np.maximum.accumulate(np.where(begins, np.arange(size), 0)) + 1
    reached = 8
    while reached < depth:
        alone = begins & np.append(begins[1:], True)
        slots = np.flatnonzero(~alone)
        if not len(slots):
            break
        places = order[slots]
        keys = group[places] * (size + 1) + group[np.minimum(places + reached, size)]
        resorted = np.argsort(keys)
        places, keys = places[resorted], keys[resorted]
        order[slots] = places
        begins[slots] = np.append(True, keys[1:] != keys[:-1])
        group[places] = np.maximum.accumulate(np.where(begins[slots], slots, 0)) + 1
        reached *= 2
    return order


def _match_lengths(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = len(data) - 8
    eights = np.ndarray((size + 1,), dtype="<u8", buffer=data, strides=(1,))
    lengths = np.zeros(len(a), dtype=np.int64)
    open_rows = np.arange(len(a))
    while len(open_rows):
        done = lengths[open_rows]
        x, y = a[open_rows] + done, b[open_rows] + done
        left = size - np.maximum(x, y)
        differing = eights[np.minimum(x, size)] ^ eights[np.minimum(y, size)]
        lowest = (differing & (~differing + np.uint64(1))).astype(np.float64)
        same = np.where(differing == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) >> 3)
        lengths[open_rows] += np.minimum(same, left)
        open_rows = open_rows[(same == 8) & (left > 8)]
    return lengths


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each place shares with the place before it in ``order``; 0 for the first.

    Kasai's rule: if the places behind two neighbours are neighbours too, they share one
    byte less. Bytes are compared only where that does not tell the length.
    """
    size = len(order)
    if not size:
        return np.zeros(0, dtype=np.int64)
    before = np.full(size, -2, dtype=np.int64)
    before[order[1:]] = order[:-1]
    head = np.append(True, before[1:] != before[:-1] + 1) | (before < 0)
    heads = np.flatnonzero(head)
    known = np.zeros(size, dtype=np.int64)
    usable = heads[before[heads] >= 0]
    known[usable] = _match_lengths(data, usable, before[usable])
    origin = heads[np.cumsum(head) - 1]
    shared = known[origin] - (np.arange(size) - origin)
    unclear = np.flatnonzero((shared < 0) & (before >= 0))
    shared[unclear] = _match_lengths(data, unclear, before[unclear])
    return np.maximum(shared, 0)[order]
