"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_MODULUS = 2**61 - 1
_HASH_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to ``min_length``.

    Tiles never overlap and may appear in any order. Ties are broken by the earliest position in the
    pattern, then in the text. ``None`` never matches.
    """
    pattern_tokens = _Tokens(pattern)
    text_tokens = _Tokens(text)
    tiles = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_length)
    while True:
        tiles += _mark_longest_first(pattern_tokens, text_tokens, search_length)
        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


class _Tokens:
    def __init__(self, tokens: Sequence[int | None]):
        self.unmarked = [*tokens, None]
        self._prefix_hashes = [0]
        for token in tokens:
            self._prefix_hashes.append(
                (self._prefix_hashes[-1] * _HASH_BASE + (token or 0)) % _HASH_MODULUS
            )

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
        shift = pow(_HASH_BASE, length, _HASH_MODULUS)
        hashes = self._prefix_hashes
        run_length = 0
        for stop, token in enumerate(self.unmarked, start=1):
            run_length = 0 if token is None else run_length + 1
            if run_length >= length:
                yield stop - length, (
                    hashes[stop] - hashes[stop - length] * shift
                ) % _HASH_MODULUS

    def mark(self, start: int, length: int) -> None:
        self.unmarked[start : start + length] = [None] * length


def _mark_longest_first(
    pattern: _Tokens, text: _Tokens, min_length: int
) -> Iterator[Tile]:
    heap = sorted(
        (-length, *starts)
        for *starts, length in _find_maximal_matches(pattern, text, min_length)
    )
    while heap:
        neg_length, pattern_start, text_start = heapq.heappop(heap)
        unmarked = [
            _is_unmarked_match(pattern, pattern_start + i, text, text_start + i)
            for i in range(-neg_length)
        ]
        if all(unmarked):
            pattern.mark(pattern_start, len(unmarked))
            text.mark(text_start, len(unmarked))
            yield Tile(pattern_start, text_start, len(unmarked))
            continue
        # A longer tile overlaps this match, so requeue the remaining unmarked runs.
        for is_unmarked, offsets in groupby(range(len(unmarked)), unmarked.__getitem__):
            run = list(offsets)
            if is_unmarked and len(run) >= min_length:
                heapq.heappush(
                    heap, (-len(run), pattern_start + run[0], text_start + run[0])
                )


def _find_maximal_matches(
    pattern: _Tokens, text: _Tokens, min_length: int
) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``min_length`` that cannot be extended on either side."""
    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in pattern.windows(min_length):
        starts_by_hash[window_hash].append(pattern_start)
    for text_start, window_hash in text.windows(min_length):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if _is_unmarked_match(pattern, pattern_start - 1, text, text_start - 1):
                continue
            length = 0
            while _is_unmarked_match(
                pattern, pattern_start + length, text, text_start + length
            ):
                length += 1
            if length >= min_length:
                yield Tile(pattern_start, text_start, length)


def _is_unmarked_match(
    pattern: _Tokens, pattern_index: int, text: _Tokens, text_index: int
) -> bool:
    """Return whether two tokens are equal and unmarked.

    The trailing ``None`` is a sentinel for both ends of the list, since index -1 wraps around.
    """
    token = pattern.unmarked[pattern_index]
    return token is not None and token == text.unmarked[text_index]
