"""Bin packing by bin completion, over counts of item lengths.

The search takes the largest item left, lists the undominated fillings of the room beside it, and
branches on them, fullest first.  Items of one length are alike, so a filling is used for as many
bins at once as the counts allow, and the work depends on the number of lengths, not of items.  A
branch ends when its wasted room shows that it cannot beat the best packing known, which at first
is that of best-fit decreasing.  The search ends at a proven lower bound or after ``effort`` steps.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np

#: A set of lengths that share a bin, and the number of bins filled so.
Filling = tuple[tuple[int, ...], int]

#: Steps of the whole search, steps of listing the fillings beside one item, and fillings kept.
EFFORT, LISTING, BRANCHES = 4_000, 400, 8


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs: large items stand alone, and the others fill the room beside them."""
    lengths = np.arange(capacity + 1)
    number = np.append(0, np.cumsum(counts))
    total = np.append(0, np.cumsum(counts * lengths))
    half, best = capacity // 2, -(-int(total[-1]) // capacity)
    for least in range(half + 1):
        alone = int(number[-1] - number[capacity - least + 1])
        large = int(number[capacity - least + 1] - number[half + 1])
        room = large * capacity - int(total[capacity - least + 1] - total[half + 1])
        small = int(total[half + 1] - total[least])
        best = max(best, alone + large + max(0, -(-(small - room) // capacity)))
    return best


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Best-fit decreasing: each item goes where it leaves the least room."""
    open_bins: dict[int, list[Filling]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(room for room in open_bins if room >= length):
            while left and open_bins.get(room):
                bin_, times = open_bins[room].pop()
                # One item may leave room for more of its length, which then fits best there.
                fits = min(room // length, -(-left // times))
                used = min(times, left // fits)
                open_bins.setdefault(room - fits * length, []).append((bin_ + (length,) * fits, used))
                if times > used:
                    open_bins[room].append((bin_, times - used))
                left -= used * fits
        fits = capacity // length
        for each, times in ((fits, left // fits), (left % fits, 1)):
            if each and times:
                open_bins.setdefault(capacity - each * length, []).append(((length,) * each, times))
    return [filling for fillings in open_bins.values() for filling in fillings]


def _dominated(filling: tuple[int, ...], waste: int, lengths: list[int], free: Counter) -> bool:
    """Whether one item left over could stand for some of the filling and still fit."""
    for size in range(min(len(filling), 4) + 1):
        for part in combinations(filling, size):
            total = sum(part)
            at = bisect_right(lengths, total + waste) - 1
            while at >= 0 and lengths[at] >= max(total, 1):
                if free[lengths[at]] > 0 and (lengths[at] > total or size > 1):
                    return True
                at -= 1
    return False


def fillings(counts: list[int], lengths: list[int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``room`` with items that are left, with their waste, fullest first."""
    free, steps = Counter({length: counts[length] for length in lengths}), 0
    found: list[tuple[int, tuple[int, ...]]] = []

    def extend(chosen: tuple[int, ...], left: int, most: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        nonlocal steps
        complete = True
        for at in range(bisect_right(lengths, min(left, most)) - 1, -1, -1):
            length = lengths[at]
            if free[length] > 0:
                complete = False
                steps += 1
                free[length] -= 1
                yield from extend((*chosen, length), left - length, length)
                free[length] += 1
                if steps > LISTING:
                    return
        if complete and not _dominated(chosen, left, lengths, free):
            yield left, chosen

    for waste, filling in extend((), room, room):
        found.append((waste, filling))
        # A single item that leaves no room dominates everything else.
        if waste == 0 and (len(filling) <= 1 or sum(not waste for waste, _ in found) >= BRANCHES):
            break
    return sorted(found, key=lambda one: (one[0], len(one[1])))[:BRANCHES] or [(room, ())]


def pack(counts: np.ndarray, capacity: int, effort: int = EFFORT) -> list[Filling]:
    """Pack ``counts[length]`` items of each length up to ``capacity`` into as few bins as found."""
    best = best_fit(counts, capacity)
    fewest, least = sum(times for _, times in best), lower_bound(counts, capacity)
    total = int((counts * np.arange(capacity + 1)).sum())
    left, chosen, wasted = counts.tolist(), [], 0

    def choices() -> Iterator[tuple[int, tuple[int, ...], int]]:
        """Fillings around the largest item left, each for as many bins as possible first."""
        lengths = [length for length in range(1, capacity + 1) if left[length]]
        largest = lengths[-1]
        left[largest] -= 1
        options = fillings(left, [length for length in lengths if left[length]], capacity - largest)
        left[largest] += 1
        for waste, beside in options:
            whole = (largest, *beside)
            for times in range(min(left[length] // number for length, number in Counter(whole).items()), 0, -1):
                yield waste, whole, times

    path = [choices()] if total and fewest > least else []
    while path and fewest > least and effort > 0:
        effort -= 1
        step = next(path[-1], None)
        if step is None:
            path.pop()
            if chosen:
                waste, whole, times = chosen.pop()
                wasted -= waste * times
                for length in whole:
                    left[length] += times
            continue
        waste, whole, times = step
        if wasted + waste * times > (fewest - 1) * capacity - total:
            continue
        chosen.append(step)
        wasted += waste * times
        for length in whole:
            left[length] -= times
        if any(left):
            path.append(choices())
            continue
        fewest, best = sum(step[2] for step in chosen), [(whole, times) for _, whole, times in chosen]
        path.append(iter(()))
    return best
