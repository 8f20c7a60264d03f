"""Patience diff: align two lists of lines, anchoring on the lines that are unique in both."""

from bisect import bisect_left
from collections.abc import Hashable, Iterable
from itertools import takewhile
from typing import NamedTuple


class Block(NamedTuple):
    """A run of consecutive lines that match in both lists."""

    earlier_start: int
    later_start: int
    length: int


class IndexedLines(list[Hashable]):
    """Lines with a position index, so that alignment cost scales with the shorter list."""

    def __init__(self, lines: Iterable[Hashable]):
        super().__init__(lines)
        self.places: dict[Hashable, list[int]] = {}
        for pos, line in enumerate(self):
            self.places.setdefault(line, []).append(pos)

    def only_place(self, line: Hashable, span: range) -> int | None:
        """Return the position of ``line`` if it occurs exactly once in ``span``, else ``None``."""
        positions = self.places.get(line, ())
        first = bisect_left(positions, span.start)
        return (
            positions[first] if bisect_left(positions, span.stop) == first + 1 else None
        )


def common_blocks(earlier: IndexedLines, later: IndexedLines) -> list[Block]:
    """Return the aligned blocks in the order they appear in both lists.

    The longest common subsequence of unique lines is matched first, then the gaps between those
    anchors are aligned the same way. A gap with no unique common lines falls back to matching its
    common prefix and suffix.
    """
    matches = []
    gaps = [(range(len(earlier)), range(len(later)))]
    while gaps:
        left, right = gaps.pop()
        if not left or not right:
            continue
        anchors = _longest_increasing_subsequence(
            _match_unique_lines(earlier, left, later, right)
        )
        anchors = anchors or _match_prefix_and_suffix(earlier, left, later, right)
        if anchors:
            matches += anchors
            lower_bounds = [(left.start - 1, right.start - 1), *anchors]
            upper_bounds = [*anchors, (left.stop, right.stop)]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(lower_bounds, upper_bounds)
            ]
    return _merge_adjacent_matches(sorted(matches))


def moved_blocks(
    earlier: IndexedLines, later: IndexedLines, aligned: Iterable[Block]
) -> list[Block]:
    """Find common blocks, in any order, in the parts of ``later`` not covered by ``aligned``.

    The n-th occurrence of a line in one list is paired with its n-th occurrence in the other to
    form a seed. Starting with the rarest lines, each seed is extended in both directions over
    matching lines that no block covers yet.
    """
    covered_positions = get_later_positions(aligned)
    blocks = []
    seeds = sorted(
        (len(earlier.places[line]) + len(later.places[line]), right, left)
        for line in earlier.places.keys() & later.places.keys()
        for left, right in zip(earlier.places[line], later.places[line])
        if right not in covered_positions
    )

    def get_match_length(left: range, right: range) -> int:
        pairs = zip(left, right)
        matches = takewhile(
            lambda pair: pair[1] not in covered_positions
            and earlier[pair[0]] == later[pair[1]],
            pairs,
        )
        return sum(1 for _ in matches)

    for _, right, left in seeds:
        if n_forward := get_match_length(
            range(left, len(earlier)), range(right, len(later))
        ):
            n_backward = get_match_length(range(left)[::-1], range(right)[::-1])
            blocks.append(
                Block(left - n_backward, right - n_backward, n_backward + n_forward)
            )
            covered_positions.update(range(right - n_backward, right + n_forward))
    return blocks


def get_later_positions(blocks: Iterable[Block]) -> set[int]:
    """Return the positions in the later list that ``blocks`` cover."""
    return {pos for _, start, length in blocks for pos in range(start, start + length)}


def _match_unique_lines(
    earlier: IndexedLines, left: range, later: IndexedLines, right: range
) -> list[tuple[int, int]]:
    lines, span = (earlier, left) if len(left) < len(right) else (later, right)
    distinct_lines = set(lines[span.start : span.stop])
    pairs = (
        (earlier.only_place(line, left), later.only_place(line, right))
        for line in distinct_lines
    )
    return sorted(pair for pair in pairs if None not in pair)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _match_prefix_and_suffix(
    earlier: IndexedLines, left: range, later: IndexedLines, right: range
) -> list[tuple[int, int]]:
    def match_while_equal(left_span: range, right_span: range) -> list[tuple[int, int]]:
        return list(
            takewhile(
                lambda pair: earlier[pair[0]] == later[pair[1]],
                zip(left_span, right_span),
            )
        )

    prefix = match_while_equal(left, right)
    suffix = match_while_equal(left[len(prefix) :][::-1], right[len(prefix) :][::-1])
    return prefix + suffix[::-1]


def _merge_adjacent_matches(matches: list[tuple[int, int]]) -> list[Block]:
    blocks, previous = [], None
    for left, right in matches:
        if previous == (left - 1, right - 1):
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(Block(left, right, 1))
        previous = left, right
    return blocks
