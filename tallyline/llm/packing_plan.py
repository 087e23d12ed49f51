"""Plan how pieces of known lengths fill sequences of a fixed capacity.

The plan works on the histogram of lengths alone, so its cost depends on the
capacity and not on how many pieces there are. A configuration says how many
pieces of each length share one sequence. The linear program that covers the
histogram with as few (fractional) configurations as possible is solved by
multiplicative weights: lengths that are covered less weigh more, and the best
configuration for the present weights is a knapsack, solved by dynamic
programming. The fractions are rounded down, and best fit places the remainder.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 100
# Parts of the fractional solution that are tried; best fit places what each leaves.
ROUNDED_SHARES = (1.0, 0.75, 0.5, 0.25)
_RATE = 8.0


@dataclass(frozen=True)
class Filling:
    """``copies`` sequences that all hold the same pieces, as (length, how many) pairs."""

    pieces: tuple[tuple[int, int], ...]
    copies: int


def plan_sequences(counts: np.ndarray, rounds: int = ROUNDS) -> list[Filling]:
    """Fillings that place every piece; ``counts[n]`` is how many have length n.

    The capacity is the largest length, ``len(counts) - 1``.
    """
    cover = _cover(counts, rounds)
    plans = [_round(counts, cover, share) for share in ROUNDED_SHARES]
    return min(plans, key=lambda plan: sum(f.copies for f in plan))


def _round(counts: np.ndarray, cover: list, share: float) -> list[Filling]:
    left = counts.astype(np.int64).copy()
    out = []
    for pieces, times in cover:
        lengths, many = np.array(pieces).T
        copies = min(int(times * share), int((left[lengths] // many).min()))
        if copies > 0:
            left[lengths] -= copies * many
            out.append(Filling(pieces, copies))
    return out + _best_fit(left)


def _cover(counts: np.ndarray, rounds: int) -> list[tuple[tuple[tuple[int, int], ...], float]]:
    """Configurations and how often each is used, fractionally, to cover all counts."""
    present = np.flatnonzero(counts)
    if not len(present) or not rounds:
        return []
    capacity = len(counts) - 1
    wanted = counts[present].astype(float)
    least = max(1.0, float(present @ wanted) / capacity)  # sequences, if all were full
    # To begin with, a piece is worth the room it takes; one that cannot share a sequence with
    # another of its length needs a sequence of its own, and is worth that besides.
    worth = present / capacity + (2 * present > capacity)
    covered = np.zeros(len(present))
    used: dict[tuple[tuple[int, int], ...], float] = {}
    for done in range(rounds):
        lag = done / rounds - covered / wanted
        value = worth * np.exp(np.clip(_RATE * lag, -20, 20))
        pieces = _knapsack(present, value, capacity)
        lengths, many = np.array(pieces).T
        at = np.searchsorted(present, lengths)
        # No length is covered beyond what it needs.
        step = min(least / rounds, float((np.maximum(wanted[at] - covered[at], 0) / many).min()))
        if step > 0:
            covered[at] += step * many
            used[pieces] = used.get(pieces, 0.0) + step
    return sorted(used.items(), key=lambda u: -u[1])


def _knapsack(lengths: np.ndarray, value: np.ndarray, capacity: int) -> tuple[tuple[int, int], ...]:
    """The most valuable multiset of lengths that fits, as (length, how many) pairs."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        total = value[: fits[room]] + best[room - lengths[: fits[room]]]
        choice[room] = at = int(total.argmax())
        best[room] = total[at]
    room, many = capacity, {}
    while room >= lengths[0]:
        length = int(lengths[choice[room]])
        many[length] = many.get(length, 0) + 1
        room -= length
    return tuple(sorted(many.items(), reverse=True))


def _best_fit(left: np.ndarray) -> list[Filling]:
    """Place pieces from the longest down, each where the least room remains.

    Sequences with equal contents are handled together.
    """
    capacity = len(left) - 1
    by_room: dict[int, list[Filling]] = {}

    def put(room: int, filling: Filling) -> None:
        if filling.copies:
            by_room.setdefault(room, []).append(filling)

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in sorted(r for r in by_room if r >= length):
            if not count:
                break
            fillings = by_room.pop(room)
            while fillings and count:
                filling = fillings.pop()
                each = room // length
                full = min(filling.copies, count // each)
                rest = min(count - full * each, each - 1) if full < filling.copies else 0
                put(room - each * length, Filling((*filling.pieces, (length, each)), full))
                if rest:
                    put(room - rest * length, Filling((*filling.pieces, (length, rest)), 1))
                unused = filling.copies - full - (rest > 0)
                if unused:
                    fillings.append(Filling(filling.pieces, unused))
                count -= full * each + rest
            if fillings:
                by_room.setdefault(room, []).extend(fillings)
        each = capacity // length
        put(capacity - each * length, Filling(((length, each),), count // each))
        if count % each:
            put(capacity - count % each * length, Filling(((length, count % each),), 1))
    return [f for fillings in by_room.values() for f in fillings]
