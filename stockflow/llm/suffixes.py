"""Two-stage suffix sorting of a byte buffer, as numpy steps over whole buckets."""

from __future__ import annotations

import numpy as np


def rising(data: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than its successor.  The last one isn't."""
    change = np.flatnonzero(data[1:] != data[:-1])
    after = np.searchsorted(change, np.arange(len(data)))
    up = np.zeros(len(data), bool)
    inside = after < len(change)
    at = change[after[inside]]
    up[inside] = data[at] < data[at + 1]
    return up


def sort_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions marked in ``wanted``, ordered by the ``depth`` bytes that follow each.

    Suffixes smaller than their successors are sorted directly.  A larger suffix is its first
    byte followed by a suffix that comes earlier in the order, so one scan over the
    buckets of first bytes, smallest first, puts those in place: the predecessors of a
    bucket's suffixes go, in the same order, to the front of their own buckets.
    """
    up = rising(data)
    # A larger suffix needs its successors down to the next smaller one.
    stops = np.flatnonzero(up | (np.arange(len(data)) == len(data) - 1))
    starts = np.flatnonzero(wanted)
    ends = stops[np.searchsorted(stops, starts)]
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends + 1, -1)
    active = np.cumsum(steps[:-1]) > 0

    direct = np.flatnonzero(active & up)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))

    front: list[list[np.ndarray]] = [[] for _ in range(256)]
    if active[-1]:
        front[data[-1]].append(np.array([len(data) - 1]))
    larger = active & ~up
    order = []
    for byte in np.unique(data[active]):
        placed, wave = front[byte], front[byte]
        while wave:
            before = np.concatenate(wave) - 1
            before = before[before >= 0]
            before = before[larger[before] & (data[before] == byte)]
            wave = [before] if len(before) else []
            placed = placed + wave
        bucket = np.concatenate([*placed, direct[bounds[byte] : bounds[int(byte) + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[larger[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else []:
            front[data[part[0]]].append(part)
    order = np.concatenate(order) if order else direct
    return order[wanted[order]]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, of the prefix that each suffix shares with the next in order."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(order) - 1, 65536):
        one, two = order[at : at + 65536], order[at + 1 : at + 65537]
        differ = windows[one[: len(two)]] != windows[two]
        found.append(np.where(differ.any(axis=1), differ.argmax(axis=1), depth))
    return np.concatenate(found)


def repeated(data: np.ndarray, wanted: np.ndarray, often: np.ndarray, depth: int) -> np.ndarray:
    """Marks wanted positions whose next ``depth`` bytes also start at another one.

    ``often`` marks positions that stand for more than one place.
    """
    order = sort_suffixes(data, wanted, depth)
    same = common_prefixes(data, order, depth) == depth
    marks = often & wanted
    marks[order[:-1][same]] = True
    marks[order[1:][same]] = True
    run = np.concatenate([[0], np.cumsum(~same)]) if len(order) else np.zeros(0, np.int64)
    many = np.bincount(run, marks[order]) > 0 if len(order) else np.zeros(0, bool)
    marks[order] |= many[run]
    return marks
