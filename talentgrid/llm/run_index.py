"""A run-length compressed suffix index over a text, inside a task.

The Burrows-Wheeler transform of a repetitive text has few runs.  The index keeps
three numbers for the first row of each run: where its suffix starts, where the
suffix above it starts, and how many bytes both share.  Inside a run both values
move along with the text, so one pass from left to right restores them for every
position.
"""

from __future__ import annotations

import numpy as np

#: Ends a passage in an indexed text; no UTF-8 text holds this byte.
SEPARATOR = b"\xff"


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them; zeros follow the last."""
    padded = np.concatenate([data, np.zeros(15 - (len(data) + 7) % 8, np.uint8)])
    words = np.empty((len(padded) // 8 - 1, 8), np.uint64)
    for k in range(8):
        words[:, k] = np.frombuffer(padded[k : k + 8 * len(words)].tobytes(), ">u8")
    return words.ravel()[: len(data)]


def suffix_order(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``data`` in lexical order.  The text must end with a separator."""
    n = len(data)
    order = np.argsort(words, kind="stable")
    values = words[order]
    new = np.r_[True, values[1:] != values[:-1]][:n]
    place, rank = np.arange(n), np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0)) + 1
    depth, bits = 8, (n + 1).bit_length()
    steps = 3 if 3 * bits < 64 else 2
    while True:
        # Only suffixes that still share their rank are sorted again, by the ranks that follow.
        slots = np.flatnonzero(~new | ~np.r_[new[1:], True][:n])
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at]
        for k in range(1, steps):
            key = key << bits | rank[np.minimum(at + k * depth, n)]
        again = np.argsort(key, kind="stable")
        at, key = at[again], key[again]
        order[slots] = at
        new[slots] = np.r_[True, key[1:] != key[:-1]]
        rank[at] = np.maximum.accumulate(np.where(new, place, 0))[slots] + 1
        depth *= steps


def shared_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common at their starts."""
    total, live, n = np.zeros(len(a), np.int64), np.arange(len(a)), len(words)
    while len(live):
        x, y = a[live] + total[live], b[live] + total[live]
        inside = (x < n) & (y < n)
        live, x, y = live[inside], x[inside], y[inside]
        differ = words[x] ^ words[y]
        same = sum((differ >> np.uint64(64 - 8 * k) == 0).astype(np.int64) for k in range(1, 8)) + (differ == 0)
        total[live] += same
        live = live[same == 8]
    return total


class RunIndex:
    """Sampled run ends of the Burrows-Wheeler transform of ``data``."""

    def __init__(self, data: np.ndarray):
        words = eight_bytes(data)
        order = suffix_order(data, words)
        before = np.where(order > 0, data[order - 1].astype(np.int16), -1)
        first = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        start, above = order[first], order[first - 1]
        shared = shared_bytes(words, start, above)
        shared[0] = 0  # nothing is above the first row
        by_start = np.argsort(start)
        self.size = len(data)
        self.start, self.above, self.shared = start[by_start], above[by_start], shared[by_start]

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For every position, its neighbour in suffix order and how many bytes both share."""
        steps = np.diff(np.r_[self.start, self.size])
        moved = np.arange(self.size) - np.repeat(self.start, steps)
        return np.repeat(self.above, steps) + moved, np.repeat(self.shared, steps) - moved

    def repeats(self, length: int) -> np.ndarray:
        """Positions whose next ``length`` bytes also start further left.

        Equal strings are neighbours in suffix order; all of them follow these links
        to the same one, where the leftmost is found.
        """
        neighbour, shared = self.matches()
        place = np.arange(self.size)
        top = np.where(shared >= length, neighbour, place)
        while True:
            higher = top[top]
            if np.array_equal(higher, top):
                break
            top = higher
        leftmost = np.full(self.size, self.size)
        np.minimum.at(leftmost, top, place)
        return place > leftmost[top]
