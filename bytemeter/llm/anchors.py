"""Splitting a byte string into runs of windows that share an anchor."""

from __future__ import annotations

import numpy as np

TABLE = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
BASE = 0xD1342543DE82EF95
BACK = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)
ANCHOR = 64    # bytes of an anchor

_powers = {BASE: np.ones(1, dtype=np.uint64), BACK: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(1 << n.bit_length(), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def window_runs(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: anchor, first window, windows, content.

    The anchor of a window is the least hash of the ``ANCHOR``-byte strings in
    it, the leftmost of equal ones, so equal windows have equal anchors wherever they stand. ``content`` is
    a hash of all bytes that the windows of the run cover.
    """
    n = len(data) - window + 1
    if n < 1:
        return (np.zeros(0, dtype=np.int64),) * 4
    x = TABLE[np.frombuffer(data, dtype=np.uint8)]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(x * powers(BASE, len(data)), out=sums[1:])
    back = powers(BACK, len(data))
    least = (sums[ANCHOR:] - sums[:-ANCHOR]) * back[:len(data) - ANCHOR + 1]
    least = each = (least ^ (least >> np.uint64(31))) * MIX
    span, reach = window - ANCHOR + 1, 1
    while reach < span:    # least[i] becomes the minimum over ``reach`` places from i
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    # The next window has another anchor, or a later copy of it, if this one begins with it.
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (each[:n - 1] == least[:-1])]))
    count = np.diff(np.append(first, n))
    content = (sums[first + count + window - 1] - sums[first]) * back[first]
    content = (content ^ (content >> np.uint64(31))) * MIX
    return least[first].view(np.int64), first, count, content.view(np.int64)
