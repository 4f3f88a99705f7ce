"""Suffix arrays by induced sorting, and longest common prefixes in text order."""

from __future__ import annotations

from itertools import accumulate

import numpy as np


def suffix_array(text: np.ndarray) -> list[int]:
    """Starts of all suffixes in order. ``text``: whole numbers, at least 0; a shorter suffix precedes its extensions.

    A suffix is S if it is smaller than the next one, else L. The leftmost S
    after an L begins a substring up to the next such place; these substrings
    are named by rank, and the order of the suffixes they begin comes from the
    suffix array of the names. All other suffixes follow from theirs in two
    linear passes.
    """
    n = len(text)
    if n < 2:
        return list(range(n))
    # The type is that of the next place where neighbours differ; the last suffix is L.
    rises = np.append(text[:-1] < text[1:], False)
    differs = np.append(text[:-1] != text[1:], True)
    at = np.flatnonzero(differs)
    small = rises[at[np.searchsorted(at, np.arange(n))]]
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(left) > 1:
        # Fixed-width big-endian numbers compare like their bytes. What ends at a
        # leftmost S is larger than what goes on there as an L: hence the high end mark.
        width = 1 if text.max() < 255 else 4
        data, end = text.astype("u1" if width == 1 else ">u4").tobytes(), b"\xff" * width
        stops = [*(left[1:] + 1).tolist(), n]
        pieces = [data[i * width:j * width] + end for i, j in zip(left.tolist(), stops, strict=True)]
        pieces[-1] = pieces[-1][:-width]
        rank = {piece: i for i, piece in enumerate(sorted(set(pieces)))}
        names = np.fromiter(map(rank.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        order = left[np.argsort(names) if len(rank) == len(names) else suffix_array(names)]
    else:
        order = left
    return induced(text, small, order)


def induced(text: np.ndarray, small: np.ndarray, order: np.ndarray) -> list[int]:
    """The suffix array, given the leftmost S suffixes in order."""
    n = len(text)
    values = text.tolist()
    is_small = small.tolist()
    sizes = np.bincount(text).tolist()
    ends = list(accumulate(sizes))
    found = [-1] * n
    free = ends.copy()
    for i in reversed(order.tolist()):
        c = values[i]
        free[c] -= 1
        found[free[c]] = i
    free = [0, *ends[:-1]]
    c = values[-1]
    found_last = free[c]    # the last suffix is the smallest of the L suffixes that begin like it
    free[c] += 1
    if found[found_last] >= 0:
        raise AssertionError("an S suffix stands where an L suffix belongs")
    found[found_last] = n - 1
    for i in found:
        if i > 0 and not is_small[i - 1]:
            c = values[i - 1]
            found[free[c]] = i - 1
            free[c] += 1
    free = ends
    for at in range(n - 1, -1, -1):
        i = found[at]
        if i > 0 and is_small[i - 1]:
            c = values[i - 1]
            free[c] -= 1
            found[free[c]] = i - 1
    return found


def common_prefixes(text: bytes, order: list[int]) -> np.ndarray:
    """For every place, the longest prefix its suffix shares with the one before it in ``order``.

    Going through the text from left to right, it shrinks by one at most from
    one place to the next.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    ranked = np.asarray(order, dtype=np.int64)
    before[ranked[1:]] = ranked[:-1]
    out, size = [0] * n, 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            size = 0
            continue
        most = n - max(i, j)
        while size < most and text[i + size] == text[j + size]:
            size += 1
        out[i] = size
        if size:
            size -= 1
    return np.array(out, dtype=np.int64)
