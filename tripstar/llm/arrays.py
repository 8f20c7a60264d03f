"""Ragged arrays: many short lists stored in one flat NumPy array for vectorized processing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Variable-length lists, where list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Create a view of a numeric Arrow list array, which must not contain nulls."""
        offsets = lists.offsets.to_numpy()
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Create a byte view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def by_owner(
        cls, values: np.ndarray, list_indices: np.ndarray, num_lists: int
    ) -> Self:
        """Build from values and their parent list indices, which must be non-decreasing."""
        return cls(values, np.searchsorted(list_indices, np.arange(num_lists + 1)))

    @classmethod
    def of_parts(
        cls, parts: Iterable[tuple[np.ndarray, np.ndarray]], num_lists: int
    ) -> Self:
        """Build from integer ``(values, list_indices)`` parts. A list must not span parts."""
        values, list_indices = np.hstack(
            [np.empty((2, 0), np.int64), *map(np.stack, parts)]
        )
        order = np.argsort(list_indices, kind="stable")
        return cls.by_owner(values[order], list_indices[order], num_lists)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds).astype(np.int64)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def remaining(self) -> np.ndarray:
        """Return the number of elements after each value in its list."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(
            1, len(self.values) + 1
        )

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return self._replace(values=values)

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Sum each list as float64. Values are added in order, independently of other lists."""
        return np.bincount(self.owners(), self.values, len(self.bounds) - 1).astype(
            np.float64
        )

    def each(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_texts(self) -> pa.Array:
        """Convert lists of UTF-8 bytes to an Arrow string array."""
        buffers = map(pa.py_buffer, (self.bounds.astype(np.int32), self.values))
        return pa.StringArray.from_buffers(len(self.bounds) - 1, *buffers)


class Int64Map:
    """Immutable int64 hash map with vectorized lookups. Keys must be unique and non-negative."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = (4 * len(keys) + 1).bit_length()
        order = np.argsort(self._homes(keys))
        # Linear probing: each key takes the first free slot at or after its hash slot.
        ranks = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys)[order] - ranks) + ranks
        self._keys = np.full(max(2**self._bits, slots.max(initial=0) + 2), -1)
        self._values = np.full(len(self._keys), missing)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._homes(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._values[slots]

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * HASH_MULTIPLIER >> (64 - self._bits)).view(
            np.int64
        )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def find_in_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)
