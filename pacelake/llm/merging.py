"""Byte-pair encoding (BPE) merges in O(n log n), using a heap of adjacent pairs over a doubly linked symbol list."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# Tombstone for a symbol that has been merged into its left neighbour.
MERGED = -1


def merge_pairs(
    symbols: list[int], ranks: Sequence[dict[int, int]], merged_symbols: Sequence[int]
) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, and return the number of merges.

    `ranks[left][right]` is the rank of a mergeable pair, and `merged_symbols[rank]` is the resulting symbol.
    `symbols` is modified in place.
    """
    n_symbols = len(symbols)
    # Current rank of the pair starting at each position. Heap entries with a different rank are stale.
    pair_ranks = [*map(dict.get, map(ranks.__getitem__, symbols), symbols[1:]), None]
    heap = [
        rank * n_symbols + pos
        for pos, rank in enumerate(pair_ranks)
        if rank is not None
    ]
    heapify(heap)
    prev_pos = list(range(-1, n_symbols))
    next_pos = list(range(1, n_symbols + 1))
    n_merges = 0
    while heap:
        rank, pos = divmod(heappop(heap), n_symbols)
        if pair_ranks[pos] != rank:
            continue
        n_merges += 1
        left, right = prev_pos[pos], next_pos[pos]
        symbols[pos] = merged_symbol = merged_symbols[rank]
        symbols[right], pair_ranks[right] = MERGED, None
        next_pos[pos] = right = next_pos[right]
        prev_pos[right] = pos
        pair_ranks[pos] = rank = (
            ranks[merged_symbol].get(symbols[right]) if right < n_symbols else None
        )
        if rank is not None:
            heappush(heap, rank * n_symbols + pos)
        if left >= 0:
            pair_ranks[left] = rank = ranks[symbols[left]].get(merged_symbol)
            if rank is not None:
                heappush(heap, rank * n_symbols + left)
    return n_merges
