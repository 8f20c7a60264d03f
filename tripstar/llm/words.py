"""Tokenize text into words, and hash words and n-grams."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tripstar.llm.arrays import HASH_MULTIPLIER, RaggedArray

# Flags the bytes that can end a UTF-8 whitespace character. The highest such character is U+3000.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    range(256), [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()]
)

# Words up to this size use vectorized hashing, eight bytes per step. Longer words are hashed
# individually.
_SHORT_WORD_BYTES = 32
_SPACE_PADDING = np.full(8, ord(" "), np.uint8)
_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return the vocabulary and each text's indices into it."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_nonempty), parts.offsets.to_numpy())
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split like ``split_words``, but losslessly: each word keeps its leading whitespace.

    Splits occur only before a space that follows a non-whitespace character.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[1:-1] = (text_bytes.values[1:] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE[
        text_bytes.values[:-1]
    ]
    is_boundary[text_bytes.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = RaggedArray(text_bytes.values, boundaries).to_texts().dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), boundaries.searchsorted(text_bytes.bounds)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def hash_each_word(texts: pa.Array) -> RaggedArray:
    """Return 64-bit hashes of the words in each text, split on ASCII whitespace.

    Words are read directly from the byte buffer to avoid allocating a string for each one. The
    hashes are not compatible with those of ``hash_words``.
    """
    prefixed = RaggedArray.of_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    text_bytes = np.append(prefixed.values, _SPACE_PADDING)
    is_space = (text_bytes == ord(" ")) | (text_bytes >= ord("\t")) & (
        text_bytes <= ord("\r")
    )
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(text_bytes) - 7, "<u8", text_bytes, strides=(1,))

    def read_uint64(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # Words contain no spaces, so only bytes past the end of a word become zero.
        return (uint64_view[offsets] ^ _SPACE_PADDING.view("<u8")) & _PREFIX_MASKS.take(
            remaining, mode="clip"
        )

    hashes = _mix64(read_uint64(starts, sizes))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = _mix64(
            hashes[pending] ^ read_uint64(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    if len(pending):
        hashes[pending] = hash_words(
            RaggedArray(text_bytes, boundaries).to_texts().take(2 * pending)
        )
    return RaggedArray(hashes, starts.searchsorted(prefixed.bounds))


def hash_windows(hashes: RaggedArray, width: int) -> RaggedArray:
    """Return a polynomial hash of each sliding window of ``width`` values per list, in order."""
    windows = hashes.values * HASH_MULTIPLIER
    for step in range(1, width):
        windows[:-step] += hashes.values[step:]
        windows *= HASH_MULTIPLIER
    return hashes.holding(windows).where(hashes.remaining() >= width - 1)


class WordCache:
    """A bounded cache of per-word results.

    When full, it evicts the newer half, because common words tend to appear first.
    """

    def __init__(
        self, result_type: pa.DataType, capacity: int = 2**18, max_word_bytes: int = 40
    ):
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._capacity = capacity
        self._longest_word = max_word_bytes

    def results(
        self, distinct_words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return a result for each word, passing all cache misses to ``compute`` in one call."""
        indices = np.array(pc.index_in(distinct_words, self._words).fill_null(-1))
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        words = pa.concat_arrays([self._words, misses])
        results = pa.concat_arrays([self._results, compute(misses)])

        retained = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= self._longest_word
        )
        retained = (
            retained[: self._capacity // 2]
            if len(retained) > self._capacity
            else retained
        )
        self._words, self._results = words.take(retained), results.take(retained)
        return results.take(indices)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place. It is bijective, so it adds no collisions."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
