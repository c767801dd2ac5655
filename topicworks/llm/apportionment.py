"""Proportional allocation: capped fractional shares and integer seat apportionment."""

import heapq

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over a cap to the other shares."""
    is_capped = np.zeros(len(weights), bool)
    while uncapped_weight := weights[~is_capped].sum():
        shares = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if (shares <= caps).all():
            return shares
        is_capped |= shares > caps
    return np.where(is_capped, caps, 0.0)


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient, votes / (2 * allocated + 1).

    Ties go to the lowest index. Guaranteed seats are allocated up front, so the running time does
    not grow with the number of seats.
    """
    if not votes.sum():
        return np.zeros(len(votes), np.int64)
    allocated = np.floor(votes / votes.sum() * max(seats - len(votes), 0)).astype(
        np.int64
    )

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -votes[party] / (2 * allocated[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - allocated.sum()):
        _, party = heap[0]
        allocated[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return allocated
