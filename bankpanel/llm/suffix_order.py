"""A suffix array by grouping, in linear time and without recursion.

Suffixes are grouped by the longest prefix that is a Lyndon word.  Groups are handled in
descending order: each member points to the nearest earlier suffix of a smaller group, and
that suffix moves up into a group of its own, as its prefix now takes the member's in.
With the groups final, the suffixes are written out in ascending order: each one written
places the suffixes that point back from it at the front of their groups.
"""

from __future__ import annotations


def suffix_order(text: list[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order.

    A suffix that begins a longer one comes before it.
    """
    # A smallest symbol at the end makes suffixes differ before they run out.
    size = len(text) + 1
    first = sorted(range(size - 1), key=text.__getitem__)
    members = [size - 1, *first]
    group, place, length = [0] * size, [0] * size, [0] * size
    start, last = 0, None
    for at, i in enumerate(members):
        if at and (at == 1 or text[i] != last):
            start, last = at, text[i]
        group[i], place[i] = start, at
        length[start] += 1

    back, end = list(range(-1, size - 1)), size
    while end > 1:
        start = group[members[end - 1]]
        growing: dict[int, int] = {}
        for i in members[start:end]:
            p = back[i]
            while p >= 0 and group[p] >= start:
                p = back[p]
            back[i] = p
            if p >= 0:
                growing[p] = growing.get(p, 0) + 1
        # Those that take in more copies of the group's prefix end up higher.
        moves: dict[tuple[int, int], list[int]] = {}
        for p, copies in growing.items():
            moves.setdefault((-copies, group[p]), []).append(p)
        for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            left = length[old] - len(moved)
            if left:
                new = old + left
                _move_up(moved, new, members, place, group)
                length[old], length[new] = left, len(moved)
        end = start

    order, written, free = [size - 1] + [0] * (size - 1), [False] * size, list(range(size))
    for at in range(size):
        i = order[at] - 1
        while i >= 0 and not written[i]:
            written[i] = True
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = back[i]
    return order[1:]


def _move_up(moved: list[int], new: int, members: list[int], place: list[int], group: list[int]) -> None:
    """Swaps ``moved`` to the end of their group, which becomes a group from ``new`` on."""
    to = new + len(moved)
    for p in moved:
        to -= 1
        # The last places may hold other suffixes that move as well; they swap on.
        other, at = members[to], place[p]
        members[to], members[at], place[p], place[other] = p, other, to, at
        group[p] = new
