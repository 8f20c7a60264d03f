"""Vectorized byte-pair encoding (BPE) using speculation and verification.

Two tokens are *compatible* if encoding their concatenated text yields the same two tokens. A token
sequence is a word's BPE encoding if and only if all adjacent tokens are compatible. The encoder
therefore proposes a cheap greedy longest-match tokenization, verifies it for the whole batch, and
falls back to step-by-step merging only for the words that fail.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tripstar.llm.arrays import Int64Map, RaggedArray

# Longer words are merged individually, as vectorized merging takes one pass per distinct merge.
_MAX_VECTORIZED_WORD_LENGTH = 256


class MergeTable:
    """Ranked BPE merge rules, given as ``(left, right, merged)`` token ids below ``size``.

    Words are passed as lists of *base tokens*: tokens that no merge produces.
    """

    def __init__(self, steps: Sequence[tuple[int, int, int]], size: int):
        left, right, self._made = np.array(steps, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(steps))
        self._size, self._never = size, len(steps)
        self._left, self._right, self._rank = np.full((3, size), -1)
        self._left[self._made], self._right[self._made], self._rank[self._made] = (
            left,
            right,
            ranks,
        )
        max_input_rank = np.maximum(self._rank[left], self._rank[right])
        if (self._rank[self._made] != ranks).any() or (max_input_rank >= ranks).any():
            raise ValueError(
                "each token must have one merge, ranked after those of its parts"
            )
        self._pair_ranks = Int64Map(left * size + right, ranks, missing=self._never)
        self._steps = {step[:2]: (rank, step[2]) for rank, step in enumerate(steps)}

        # Exclude tokens that are not the encoding of their own text, as no encoding contains them.
        expansions = {
            token: (token,) for token in np.flatnonzero(self._rank < 0).tolist()
        }
        for (left_id, right_id, merged_id), is_compatible in zip(
            steps, self.compatible(left, right, ranks)
        ):
            if is_compatible and left_id in expansions and right_id in expansions:
                expansions[merged_id] = expansions[left_id] + expansions[right_id]
        self._trie = _build_trie(expansions, size)

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Return the BPE tokens for each word. Words must be non-empty."""
        proposal = self.propose(words)
        tokens = proposal.values
        word_indices = proposal.owners()
        pair_starts = np.flatnonzero(proposal.remaining())
        is_compatible = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), self._never),
        )
        needs_fallback = (
            np.bincount(
                word_indices[pair_starts[~is_compatible]], minlength=len(words.sizes)
            )
            > 0
        )

        merged = self.merge_exactly(words.where(np.repeat(needs_fallback, words.sizes)))
        is_verified = ~needs_fallback[word_indices]
        parts = [
            (tokens[is_verified], word_indices[is_verified]),
            (merged.values, merged.owners()),
        ]
        return RaggedArray.of_parts(parts, len(needs_fallback))

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word by greedy longest match, from left to right."""
        base_tokens = words.values
        remaining = words.remaining()
        longest_matches = base_tokens.copy()
        lengths = np.ones(len(base_tokens), np.int64)
        positions, depth = np.flatnonzero(remaining), 1
        nodes = base_tokens[positions]
        while len(positions):
            nodes = self._trie[nodes * self._size + base_tokens[positions + depth]]
            depth = depth + 1
            terminal = np.flatnonzero((nodes >= 0) & (nodes < self._size))
            longest_matches[positions[terminal]], lengths[positions[terminal]] = (
                nodes[terminal],
                depth,
            )
            active = np.flatnonzero((nodes >= 0) & (remaining[positions] >= depth))
            positions = positions[active]
            nodes = nodes[active]

        is_token_start = np.zeros(len(base_tokens), bool)
        starts = words.bounds[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = (starts + lengths[starts])[lengths[starts] <= remaining[starts]]
        return words.holding(longest_matches).where(is_token_start)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge ranked below ``rank_limit`` crosses.

        The merges that produced the two tokens are undone in reverse rank order. At each step, the
        tokens on either side of the boundary must have no merge that precedes the one just undone.
        Merges of equal rank apply from left to right.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._pair_ranks[left * self._size + right] < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            is_merged = np.maximum(self._rank[left], self._rank[right]) >= 0
            active = np.flatnonzero(~crosses_boundary & is_merged)
            pending = pending[active]
            left = left[active]
            right = right[active]

            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def merge_exactly(self, words: RaggedArray) -> RaggedArray:
        """Repeatedly apply each word's lowest-rank merge, leftmost first, until none applies."""
        is_long = words.sizes > _MAX_VECTORIZED_WORD_LENGTH
        parts = self._merge_in_step(words.where(np.repeat(~is_long, words.sizes)))
        for word_index in np.flatnonzero(is_long):
            tokens = self._merge_alone(
                words.values[words.bounds[word_index] : words.bounds[word_index + 1]]
            )
            parts.append((np.array(tokens), np.full(len(tokens), word_index)))
        return RaggedArray.of_parts(parts, len(is_long))

    def _merge_in_step(self, words: RaggedArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge words in vectorized passes, each applying every word's lowest-rank merge.

        Finished words are removed from the batch and returned as ``(tokens, word_indices)`` pairs.
        """
        tokens = words.values
        word_indices = words.owners()
        finished = []
        while len(tokens):
            ranks = self._pair_ranks[tokens * self._size + np.roll(tokens, -1)]
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            ranks[starts - 1] = self._never
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks < self._never
            finished.append((tokens[~is_active], word_indices[~is_active]))

            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                positions * (np.diff(positions, prepend=-2) > 1)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            tokens[positions], is_active[positions + 1] = (
                self._made[ranks[positions]],
                False,
            )
            tokens = tokens[is_active]
            word_indices = word_indices[is_active]
        return finished

    def _merge_alone(self, base_tokens: np.ndarray) -> list[int]:
        """Merge a single word using a priority queue over a doubly linked list.

        The trailing ``None`` is the sentinel for both ends of the list.
        """
        tokens = [*base_tokens.tolist(), None]
        steps = self._steps
        prev_pos = list(range(-1, len(base_tokens)))
        next_pos = list(range(1, len(base_tokens) + 2))
        pairs = enumerate(pairwise(tokens))
        queue = sorted((steps[pair], pos) for pos, pair in pairs if pair in steps)
        while queue:
            step, pos = heapq.heappop(queue)
            if steps.get((tokens[pos], tokens[next_pos[pos]])) != step:
                continue
            tokens[pos], tokens[next_pos[pos]] = step[1], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            if step := steps.get((tokens[prev_pos[pos]], tokens[pos])):
                heapq.heappush(queue, (step, prev_pos[pos]))
            if step := steps.get((tokens[pos], tokens[next_pos[pos]])):
                heapq.heappush(queue, (step, pos))
        return [token for token in tokens if token is not None]


def _build_trie(expansions: dict[int, tuple[int, ...]], size: int) -> Int64Map:
    """Map ``node * size + base_token`` to the child node. Terminal nodes use their token's id."""
    nodes = {expansion: token for token, expansion in expansions.items()}
    for expansion in expansions.values():
        for stop in range(2, len(expansion)):
            nodes.setdefault(expansion[:stop], size + len(nodes))
    edges = {
        nodes[path[:-1]] * size + path[-1]: node
        for path, node in nodes.items()
        if path[1:]
    }
    return Int64Map(
        np.array([*edges], np.int64), np.array([*edges.values()]), missing=-1
    )
