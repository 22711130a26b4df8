"""Suffix arrays by induced sorting, and the common prefixes of suffixes that are neighbours in them.

A suffix is of the smaller kind (S) if it sorts before the suffix one position later, else of the larger kind
(L). The leftmost S positions cut the text into short substrings. Once those are sorted, one sweep over the
buckets of equal first symbols puts all L suffixes in place, and one backward sweep all S suffixes. Both
sweeps handle a bucket at a time with array operations.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 2048  # a larger alphabet is written in two digits, as sweeps visit every symbol


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of small non-negative integers, in sorted order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    top = int(text.max()) + 1
    if top > SYMBOLS:
        base = int(np.ceil(np.sqrt(top)))
        order = suffix_array(np.stack([text // base, text % base], axis=1).ravel())
        return order[order % 2 == 0] // 2
    text = text.astype(np.uint16)
    step = np.sign(np.diff(text.astype(np.int32)))
    turns = np.flatnonzero(step)  # within a run of equal symbols the kind is that of its end
    smaller = np.zeros(n, dtype=bool)
    smaller[:n - 1] = np.append(step[turns] > 0, False)[np.searchsorted(turns, np.arange(n - 1))]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    larger, rest = _sweeps(text, smaller, seeds, top)
    if len(leftmost) > 1:
        is_leftmost = np.zeros(n, dtype=bool)
        is_leftmost[leftmost] = True
        seeds = _by_name(text, leftmost, rest[is_leftmost[rest]])
        larger, rest = _sweeps(text, smaller, seeds, top)
    both = np.concatenate([larger, rest])
    return both[np.argsort(text[both], kind="stable")]


def _sweeps(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """All L and all S suffixes in order, induced from the leftmost S ones."""
    larger = _sweep(text, ~smaller, seeds, top, last=True)
    backward = (top - 1 - text.astype(np.int32)).astype(np.uint16)
    return larger, _sweep(backward, smaller, larger[::-1], top, last=False)[::-1]


def _sweep(text: np.ndarray, kind: np.ndarray, seeds: np.ndarray, top: int, last: bool) -> np.ndarray:
    """Suffixes of a kind, bucket by bucket: each suffix in place puts the one before it next in its bucket."""
    sizes = np.bincount(text[kind], minlength=top)
    out = np.empty(sizes.sum(), dtype=np.int32)
    start = np.cumsum(sizes) - sizes
    free = start.copy()
    bounds = np.searchsorted(text[seeds], np.arange(top + 1))
    if last:  # the empty suffix sorts first and precedes nothing but the last position
        out[free[text[-1]]] = len(text) - 1
        free[text[-1]] += 1
    for symbol in range(top):
        done, onward = start[symbol], []
        while done < free[symbol]:
            before = _before(out[done:free[symbol]], kind)
            done = free[symbol]
            same = text[before] == symbol
            if same.any():
                own = before[same]
                out[done:done + len(own)] = own
                free[symbol] += len(own)
                before = before[~same]
            onward.append(before)
        if bounds[symbol] < bounds[symbol + 1]:
            onward.append(_before(seeds[bounds[symbol]:bounds[symbol + 1]], kind))
        if onward:
            before = np.concatenate(onward) if len(onward) > 1 else onward[0]
            symbols = text[before]
            order = np.argsort(symbols, kind="stable")
            counts = np.bincount(symbols, minlength=top)
            out[np.repeat(free - (np.cumsum(counts) - counts), counts) + np.arange(len(before))] = before[order]
            free += counts
    return out


def _before(suffixes: np.ndarray, kind: np.ndarray) -> np.ndarray:
    before = suffixes[suffixes > 0] - 1
    return before[kind[before]]


def _by_name(text: np.ndarray, leftmost: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """The leftmost S suffixes in order, given in the order of their substrings up to the next such position.

    Equal substrings get one name; the text of names is sorted in the same way.
    """
    place = np.empty(len(text), dtype=np.int64)
    place[leftmost] = np.arange(len(leftmost))
    length = np.diff(np.append(leftmost, len(text)))[place[in_order]]
    a, b = in_order[:-1], in_order[1:]
    differ = length[:-1] != length[1:]
    open_, offset = np.flatnonzero(~differ), 0
    while len(open_):
        unlike = text[a[open_] + offset] != text[b[open_] + offset]
        differ[open_[unlike]] = True
        offset += 1
        open_ = open_[~unlike & (offset < length[open_])]
    ends = np.minimum(np.append(leftmost[1:], len(text) - 1), len(text) - 1)[place[in_order]]
    differ |= text[ends[:-1]] != text[ends[1:]]
    differ |= (in_order[:-1] == leftmost[-1]) | (in_order[1:] == leftmost[-1])  # it ends with the text
    names = np.empty(len(leftmost), dtype=np.int64)
    names[place[in_order]] = np.concatenate([[0], np.cumsum(differ)])
    return in_order if differ.all() else leftmost[suffix_array(names)]


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position of a byte text, the suffix just before its own in order, and their common prefix length.

    In text order the length falls by one from position to position, unless the bytes in front differ: only
    there are suffixes compared.
    """
    n = len(text)
    previous = np.full(n, -1, dtype=np.int32)
    previous[order[1:]] = order[:-1]
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (previous[1:] < 1) | (text[:-1] != text[np.maximum(previous[1:], 1) - 1])
    fresh &= previous >= 0
    words = np.ndarray((n,), "<u8", np.concatenate([text, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    at = np.flatnonzero(fresh)
    length = np.zeros(n, dtype=np.int64)
    while len(at):
        a, b = at + length[at], previous[at] + length[at]
        inside = np.maximum(a, b) < n
        at, a, b = at[inside], a[inside], b[inside]
        unlike = words[a] ^ words[b]
        length[at] += np.where(unlike == 0, 8, np.bitwise_count((unlike & -unlike) - np.uint64(1)) // 8)
        at = at[unlike == 0]
    length = np.minimum(length, n - np.maximum(np.arange(n), previous))
    ends = np.maximum.accumulate(np.where(fresh | (previous < 0), length + np.arange(n), 0))
    return previous, np.where(previous < 0, 0, ends - np.arange(n))
