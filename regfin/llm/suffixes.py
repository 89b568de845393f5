"""Suffix sorting in two stages, on the bytes of many short passages."""

from __future__ import annotations

import numpy as np


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """All positions of ``data``, sorted by the text from there on; suffixes
    that agree in their first ``depth`` bytes may come in any order.

    Only suffixes smaller than their successors are sorted directly. A larger
    one differs from its successor by one leading byte, so its place follows
    from the successor's: going through the buckets of first bytes from the
    lowest up, every suffix met puts the one before it next in its bucket.
    """
    text, n = np.frombuffer(data, np.uint8), len(data)
    if n == 0:
        return np.empty(0, np.int64)
    change = np.append(text[:-1] != text[1:], True)
    until = np.flatnonzero(change)[np.cumsum(change) - change]  # where the run of equal bytes ends
    smaller = text[until] < np.append(text, 0)[until + 1]
    smaller[until == n - 1] = False
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(text[direct], kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket = waiting[byte]
        last = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        bucket = [last]
        while len(last):  # runs of the same byte put themselves in line
            last = last[last > 0] - 1
            last = last[(text[last] == byte) & ~smaller[last]]
            bucket.append(last)
        bucket.append(np.array(sorted(direct[bounds[byte]:bounds[byte + 1]].tolist(), key=lambda i: data[i:i + depth]), np.int64))
        found = np.concatenate(bucket)
        order.append(found)
        before = found[found > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        for group in np.split(before, np.flatnonzero(np.diff(text[before])) + 1) if len(before) else ():
            waiting[text[group[0]]].append(group)
    return np.concatenate(order)
