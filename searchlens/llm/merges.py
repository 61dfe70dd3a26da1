"""Exact pair merging, the definition of byte-pair encoding."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

#: Up to this many symbols, scanning for the lowest rank is faster than keeping a heap.
SHORT = 48
NEVER = 1 << 60

def merge_pairs(symbols: Sequence[int], ranks: Mapping[tuple[int, int], int],
                merged: Mapping[tuple[int, int], int]) -> list[int]:
    """Merge the adjacent pair of lowest rank, leftmost first, until none can merge.

    ``ranks`` and ``merged`` give a pair's rank and the symbol it becomes.  A
    heap of candidate pairs over a linked list keeps a sequence of n symbols at
    O(n log n), so one endless word costs no more than the same text in words.
    """
    if len(symbols) > SHORT:
        return _merge_long(symbols, ranks, merged)
    symbols = list(symbols)
    rank_of = ranks.get
    waiting = [rank_of(pair, NEVER) for pair in zip(symbols, symbols[1:])]
    while waiting and (lowest := min(waiting)) != NEVER:
        i = waiting.index(lowest)
        symbols[i] = merged[symbols[i], symbols[i + 1]]
        del symbols[i + 1], waiting[i]
        if i:
            waiting[i - 1] = rank_of((symbols[i - 1], symbols[i]), NEVER)
        if i < len(waiting):
            waiting[i] = rank_of((symbols[i], symbols[i + 1]), NEVER)
    return symbols


def _merge_long(symbols: Sequence[int], ranks: Mapping[tuple[int, int], int],
                merged: Mapping[tuple[int, int], int]) -> list[int]:
    symbols = list(symbols)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = ranks.get((symbols[i], symbols[i + 1]))
        if rank is not None:
            heap.append((rank, i, symbols[i], symbols[i + 1]))
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i] if symbols[i] == left else n
        if j >= n or symbols[j] != right:
            continue  # one of the two has merged with another neighbour meanwhile
        symbols[i], symbols[j] = merged[left, right], -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n:
                rank = ranks.get((symbols[a], symbols[b]))
                if rank is not None:
                    heapq.heappush(heap, (rank, a, symbols[a], symbols[b]))
    return [s for s in symbols if s != -1]
