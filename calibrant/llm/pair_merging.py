"""Byte-pair encoding of a single string of any length in O(n log n) time."""

from array import array
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from typing import AnyStr


def merge_pairs(text: AnyStr, ranks: Mapping[AnyStr, int]) -> Iterator[AnyStr]:
    """Merge adjacent pairs, lowest rank first and leftmost on ties, and return the resulting tokens."""
    size, heap = len(text), []
    # Linked list indexed by token start: the token's end (0 once merged away) and the previous token's start.
    ends = array("q", range(1, size + 2))
    prev_starts = array("q", range(-1, size))

    def get_merge_key(start: int) -> int | None:
        """Pack the rank and position of merging a token with the next into one integer, or return None if it cannot merge."""
        has_next = start >= 0 and 0 < ends[start] < size
        rank = ranks.get(text[start : ends[ends[start]]]) if has_next else None
        return None if rank is None else rank * size + start

    def push_candidate(start: int) -> None:
        if (merge_key := get_merge_key(start)) is not None:
            heappush(heap, merge_key)

    for start in range(size):
        push_candidate(start)
    while heap:
        merge_key = heappop(heap)
        if merge_key == get_merge_key(start := merge_key % size):
            right_start = ends[start]
            ends[start], ends[right_start] = ends[right_start], 0
            prev_starts[ends[start]] = start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return (text[start : ends[start]] for start in range(size) if ends[start])
