"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are of type S if they are smaller than the next one, else of type
L.  A suffix of type S after one of type L is leftmost-smaller.  Once these
are in order, one pass over the buckets of first symbols places the other L
suffixes and a second one the S suffixes; each pass handles a bucket at a
time rather than a suffix at a time.
"""

from __future__ import annotations

import numpy as np


def small_types(text: np.ndarray) -> np.ndarray:
    """True where the suffix is smaller than the one after it; the last
    symbol must be smaller than all others."""
    step = np.diff(text.astype(np.int32))
    place = np.where(step != 0, np.arange(len(step)), len(text))
    following = np.minimum.accumulate(place[::-1])[::-1]  # where the next different symbol comes
    return np.append(step[np.minimum(following, len(step) - 1)] > 0, True)


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    out = np.full(len(text), -1, np.int64)
    for kind in (False, True):  # first L, from the left; then S, from the right
        tails = ends.copy() if kind else ends - sizes
        way = -1 if kind else 1
        own = leftmost[np.argsort(text[leftmost], kind="stable")]
        own_ends = np.searchsorted(text[own], np.arange(len(sizes) + 1))

        def place(seen: np.ndarray, kind: bool = kind, tails: np.ndarray = tails, way: int = way) -> None:
            """Put the suffixes before those seen into their buckets."""
            before = seen[seen > 0] - 1
            before = before[small[before] == kind]
            if len(before):
                symbol = text[before]
                order = np.argsort(symbol, kind="stable")
                symbol, before = symbol[order], before[order]
                first = np.flatnonzero(np.diff(symbol, prepend=-1))
                rank = np.arange(len(symbol)) - np.repeat(first, np.diff(np.append(first, len(symbol))))
                out[tails[symbol] + way * rank - kind] = before
                tails[symbol[first]] += way * np.diff(np.append(first, len(symbol)))

        if kind:
            large_ends = placed
            out[ends[0] - 1] = len(text) - 1
            tails[0] -= 1
        for symbol in range(len(sizes))[::way]:
            done = ends[symbol] if kind else ends[symbol] - sizes[symbol]
            if kind and symbol == 0:
                place(out[:1])
                continue
            while done != tails[symbol]:  # placing can add to the same bucket
                upto = tails[symbol]
                place(out[upto:done][::-1] if kind else out[done:upto])
                done = upto
            if kind:
                place(out[ends[symbol] - sizes[symbol] : large_ends[symbol]][::-1])
            else:
                place(own[own_ends[symbol] : own_ends[symbol + 1]])
        placed = tails
    return out


def names(text: np.ndarray, order: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Number the sorted substrings so that equal ones share a number."""
    left, right = order[:-1], order[1:]
    differ = length[:-1] != length[1:]
    active, at = np.flatnonzero(~differ), 0
    while len(active):
        same = text[left[active] + at] == text[right[active] + at]
        differ[active[~same]] = True
        active, at = active[same], at + 1
        active = active[length[active] > at]
    return np.concatenate(([0], np.cumsum(differ)))


def sort_names(rank: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a sequence of names by their first ``depth``
    names.  The order by one half decides the order by twice as many."""
    span = 1
    while span < depth:
        later = np.append(rank[span:] + 1, np.zeros(min(span, len(rank)), rank.dtype))
        found, back = np.unique(rank * (len(rank) + 2) + later, return_inverse=True)
        rank, span = back, span * 2
        if len(found) == len(rank):
            break
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Suffixes of ``text`` in order.  Its last symbol must be 0 and occur
    nowhere else.  With ``depth``, suffixes that share that many symbols may
    stand in any order among themselves."""
    small = small_types(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        length = np.append(np.diff(leftmost) + 1, 1)
        rough = induce(text, small, leftmost)
        number = np.full(len(text), -1)
        number[leftmost] = np.arange(len(leftmost))
        which = number[rough]
        which = which[which >= 0]
        rank = np.empty(len(leftmost), np.int64)
        rank[which] = names(text, leftmost[which], length[which])
        leftmost = leftmost[sort_names(rank, len(rank) if depth is None else depth)]
    return induce(text, small, leftmost)


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; ``data`` must go
    on for seven more bytes."""
    count = len(data) - 7
    out = np.empty(count, np.uint64)
    for shift in range(min(8, count)):
        own = data[shift : shift + (count - shift + 7) // 8 * 8]
        out[shift::8] = own.view(np.uint64)
    return out


def neighbour_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, each suffix in ``order`` shares with
    the next one.  ``order`` is a sorted selection of suffixes that have
    ``limit`` bytes or more."""
    eight = packed(np.append(data, np.zeros(8, np.uint8)))
    left, right = order[:-1], order[1:]
    length = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for at in range(0, limit, 8):
        differ = eight[left[active] + at] ^ eight[right[active] + at]
        lowest = differ & (~differ + np.uint64(1))  # bytes are compared from the low end
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        length[active] += equal
        active = active[differ == 0]
    return np.minimum(length, limit)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """The longest prefix, up to ``limit``, that each suffix in ``order``
    shares with another one, permuted back: indexed by position, and -1 for
    positions that ``order`` leaves out."""
    length = neighbour_prefixes(data, order, limit)
    out = np.full(len(data), -1, np.int64)
    out[order] = np.maximum(np.append(length, 0), np.append(0, length))
    return out
