"""Suffix sorting by linear grouping.

Suffixes start in groups by their first symbol.  The groups are taken from the
highest down.  Each suffix of a group points to the nearest suffix before it
in a lower group, and suffixes so pointed at move to a new group just above
their own.  In the end, suffixes share a group if they begin with the same
longest Lyndon word.  One pass from the smallest suffix then writes every
group in order, following the same pointers; no names are given, and nothing
is sorted again.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in order."""
    n = len(text) + 1
    symbols = [*(b + 1 for b in text), 0]  # an end that is smaller than all else
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size, earlier = [0] * n, [0] * n, [0] * n, [-1] * n
    start = 0
    for k, i in enumerate(order):
        if symbols[i] != symbols[order[start]]:
            start = k
        place[i], group[i] = k, start
        size[start] += 1

    end = n
    while end > 0:
        start = group[order[end - 1]]
        pointed = []
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = earlier[j]
            earlier[i] = j
            if j >= 0:
                pointed.append(j)
        end = start
        if len(pointed) == 1:
            rounds = [pointed]
        else:
            times = Counter(pointed)
            most = max(times.values(), default=0)
            rounds = [list(times)] if most == 1 else [[j for j in times if times[j] == k] for k in range(most, 0, -1)]
        for moving in rounds:
            # Each goes to the end of its group; those that left one group form the next one together.
            left = []
            for j in moving:
                own = group[j]
                size[own] -= 1
                last, k = own + size[own], place[j]
                other = order[last]
                order[k], order[last], place[other], place[j] = other, j, k, last
                left.append(own)
            for j, new in zip(moving, [own + size[own] for own in left]):
                group[j] = new
                size[new] += 1

    free, done = list(range(n)), [False] * n
    order[0] = n - 1
    done[n - 1] = True
    for k in range(n):
        j = order[k] - 1
        while j >= 0 and not done[j]:
            own = group[j]
            order[free[own]] = j
            free[own] += 1
            done[j] = True
            j = earlier[j]
    return order[1:]
