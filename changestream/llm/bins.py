"""Bin completion: pack counted sizes into as few bins as a bounded search finds.

Sizes are whole numbers up to the capacity, so any number of items is described
by one count per size, and a packing by patterns that each repeat many times.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, combinations

#: A packing: the sizes in a bin, and how many bins are filled like that.
Packing = list[tuple[tuple[int, ...], int]]
#: Bins to fill next: the sizes in each, and how many of them.
Branches = Iterator[tuple[tuple[int, ...], int]]
#: Fillings of one bin that the first search looks at.
MOST_FILLINGS = 32


def bin_count(packing: Packing) -> int:
    return sum(times for _, times in packing)


def least_bins(counts: Mapping[int, int], capacity: int) -> int:
    """A number of bins that no packing goes below.

    Items over half the capacity need a bin each.  For every ``small``, items of
    at least that size cannot join one larger than ``capacity - small``, so what
    does not fit beside the other large items needs further bins.
    """
    least = -(-sum(size * n for size, n in counts.items()) // capacity)
    for small in {size for size in counts if 2 * size <= capacity}:
        large = sum(n for size, n in counts.items() if 2 * size > capacity)
        room = sum(n * (capacity - size) for size, n in counts.items() if capacity < 2 * size <= 2 * (capacity - small))
        rest = sum(n * size for size, n in counts.items() if small <= size and 2 * size <= capacity)
        least = max(least, large + max(0, -(-(rest - room) // capacity)))
    return least


def best_fit(counts: Mapping[int, int], capacity: int) -> Packing:
    """Place items from the largest down, each into the fullest bin that has room."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    done: Packing = []
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            gap = min((g for g in open_bins if g >= size and open_bins[g]), default=capacity)
            pattern, times = open_bins[gap].pop() if open_bins.get(gap) else ((), left)
            used = min(times, left)
            if times > used:
                open_bins[gap].append((pattern, times - used))
            target = done if gap == size else open_bins.setdefault(gap - size, [])
            target.append(((*pattern, size), used))
            left -= used
    return done + [group for groups in open_bins.values() for group in groups]


def likely_fillings(largest: int, counts: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Some undominated ways to fill a bin around its largest item, least waste first.

    The first three items branch over the sizes that fit, from the largest down;
    the rest of a filling is greedy.
    """
    left = {**counts, largest: counts[largest] - 1}
    sizes = sorted((s for s, n in left.items() if n and s <= capacity - largest), reverse=True)
    found: set[tuple[int, ...]] = set()

    def extend(chosen: tuple[int, ...], gap: int, start: int) -> None:
        if len(found) >= MOST_FILLINGS:
            return
        fitting = [i for i in range(start, len(sizes)) if sizes[i] <= gap and chosen.count(sizes[i]) < left[sizes[i]]]
        if len(chosen) < 3 and fitting:
            for i in fitting[:4]:
                extend((*chosen, sizes[i]), gap - sizes[i], i)
            return
        for i in fitting:
            times = min(gap // sizes[i], left[sizes[i]] - chosen.count(sizes[i]))
            chosen += (sizes[i],) * times
            gap -= sizes[i] * times
        found.add(chosen)

    extend((), capacity - largest, 0)
    best = sorted(found, key=lambda filling: (-sum(filling), len(filling)))
    free = sizes[::-1]
    return [f for f in best if not _dominated(f, capacity - largest - sum(f), free, left)] or best[:1]


def all_fillings(largest: int, counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...] | None]:
    """Every undominated way to fill a bin around its largest item, made one by one, least waste first.

    None stands for a dominated one, so that the caller can count it.
    """
    gap = capacity - largest
    left = {size: n - (size == largest) for size, n in counts.items() if size <= gap and n > (size == largest)}
    sizes = sorted(left, reverse=True)
    # For each sum, the last place in ``sizes`` from which on the items can make it.
    last = array("q", [-1]) * (gap + 1)
    last[0] = len(sizes)
    sums, every = 1, (1 << gap + 1) - 1
    for at in range(len(sizes) - 1, -1, -1):
        if sums == every:
            break
        more, times, step = sums, min(left[sizes[at]], gap // sizes[at]), 1
        while times:
            step = min(step, times)
            more |= more << step * sizes[at] & every
            times, step = times - step, 2 * step
        new, sums = more ^ sums, more
        while new:
            last[new.bit_length() - 1] = at
            new ^= 1 << new.bit_length() - 1

    def exact(start: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for at in range(max(start, bisect_left(sizes, -total, key=int.__neg__)), last[total] + 1):
            for times in range(min(left[sizes[at]], total // sizes[at]), 0, -1):
                rest = total - times * sizes[at]
                if last[rest] > at:
                    for others in exact(at + 1, rest):
                        yield (sizes[at],) * times + others

    free = sizes[::-1]
    for waste in range(gap + 1):
        if last[gap - waste] >= 0:
            for filling in exact(0, gap - waste):
                yield None if _dominated(filling, waste, free, left) else filling


def _dominated(filling: tuple[int, ...], waste: int, free: list[int], left: Mapping[int, int]) -> bool:
    """Whether one more item fits, or a larger one in place of one or two of the filling's.

    What that frees is easier to place elsewhere.
    """
    for part in chain([()], combinations(set(filling), 1), combinations(filling[:8], 2)):
        total = sum(part)
        at = bisect_left(free, total + (len(part) == 1))
        while at < len(free) and free[at] <= total + waste:
            if filling.count(free[at]) < left[free[at]]:
                return True
            at += 1
    return False


def _likely(left: Mapping[int, int], capacity: int) -> Branches:
    largest = max(size for size, n in left.items() if n)
    for filling in likely_fillings(largest, left, capacity):
        pattern = (largest, *filling)
        yield pattern, min(left[size] // pattern.count(size) for size in set(pattern))


def _every(left: Mapping[int, int], capacity: int) -> Branches:
    """Each filling as often as its items allow and then once; a dominated one is empty."""
    largest = max(size for size, n in left.items() if n)
    for filling in all_fillings(largest, left, capacity):
        pattern = () if filling is None else (largest, *filling)
        most = min((left[size] // pattern.count(size) for size in set(pattern)), default=0)
        yield pattern, most
        if most > 1:
            yield pattern, 1


def complete_bins(counts: Mapping[int, int], capacity: int, effort: int = 20_000) -> Packing:
    """The best packing found within ``effort`` search steps, never worse than best fit.

    A first search takes only likely fillings, which soon improves large
    packings.  The steps that it leaves go to a search over all of them.
    """
    counts = {size: n for size, n in counts.items() if n}
    best = best_fit(counts, capacity)
    for branches in (_likely, _every):
        best, effort = _search(branches, counts, capacity, best, effort)
    return best


def _search(
    branches: Callable[[Mapping[int, int], int], Branches],
    counts: Mapping[int, int],
    capacity: int,
    best: Packing,
    effort: int,
) -> tuple[Packing, int]:
    """The best packing found, ``best`` or a better one, and the steps that are left.

    Branches over the fillings of the bin that holds the largest item left, and
    leaves a branch once it wastes more room than a better packing could.
    """
    total, least = sum(size * n for size, n in counts.items()), least_bins(counts, capacity)
    left, wasted = dict(counts), 0
    path: list[tuple[tuple[int, ...], int, int]] = []
    levels = [branches(left, capacity)] if total else []
    while levels and bin_count(best) > least and effort:
        effort -= 1
        pattern, times = next(levels[-1], (None, 0))
        if pattern is None:
            levels.pop()
            if path:
                undone, times, waste = path.pop()
                wasted -= waste
                for size in undone:
                    left[size] += times
            continue
        waste = times * (capacity - sum(pattern))
        if not pattern or wasted + waste > (bin_count(best) - 1) * capacity - total:
            continue
        path.append((pattern, times, waste))
        wasted += waste
        for size in pattern:
            left[size] -= times
        if any(left.values()):
            levels.append(branches(left, capacity))
        else:
            best = [(done, n) for done, n, _ in path]
            levels.append(iter(()))
    return best, effort
