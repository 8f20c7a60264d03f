"""Count the tokens a unigram tokenizer would produce without materialising them.

An Aho-Corasick automaton finds the vocabulary pieces in each word. The Viterbi algorithm then
tracks only the best score and piece count at each position, so no backtracking is needed.
"""

import re
from collections.abc import Callable, Mapping
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from tripstar.llm.documents import sanitize_text
from tripstar.llm.words import WordCache, split_before_spaces
from tripstar.llm.workers import apply_in_chunks

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_SPACE_MARK = "\u2581"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """A token counter that follows the unigram model in the ``tokenizers`` library.

    Scores are summed as doubles. Ties between paths to a position are broken by the longest final
    piece. With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8
    byte. Otherwise, consecutive unknown characters are fused into one token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = str,
    ):
        scores = {
            piece.replace(_SPACE_MARK, " "): score for piece, score in scores.items()
        }
        if " " not in scores or any(re.search("[^ ] ", piece) for piece in scores):
            raise ValueError(
                "a space must be a piece, and may be in others only at their start"
            )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = 1, min(scores.values()) - _UNKNOWN_PENALTY, True
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        self._cache = WordCache(pa.int64(), capacity=2**19)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramCounter":
        """Load the pieces, scores and normaliser of a SentencePiece file as a unigram model.

        A BPE-trained model segments text by different rules, so its own token counts will differ.
        """
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model.Normalize)

    def count(self, text: Column | str) -> Column:
        """Return the token count of the full text as a long, or 0 if it is null or empty.

        Rows are processed independently, so duplicate rows, extra columns and empty DataFrames
        need no special handling.
        """
        counter = SparkSession.active().sparkContext.broadcast(self)
        return apply_in_chunks(
            lambda texts: counter.value(texts), sanitize_text(text), "long"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._normalize(text) for text in texts.to_pylist()], pa.string()
        )
        # No piece spans these word boundaries, so each word can be segmented independently.
        vocabulary, word_ids = split_before_spaces(
            pc.replace_substring(normalized, _SPACE_MARK, " ")
        )
        counts = self._cache.results(vocabulary, self._count_words).to_numpy()
        return pa.array(
            word_ids.holding(counts[word_ids.values]).sums().astype(np.int64)
        )

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count_word, words.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def _count_word(self, word: str) -> int:
        # Matches are ordered by end index, then by descending length.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            known_chars = self._characters
            unknown_matches = [
                (i, self._unknown)
                for i, char in enumerate(word)
                if char not in known_chars
            ]
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))

        # Entry i is the best path ending at character i. The entry at -1 is the empty path.
        best_scores = [-np.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], num_tokens = score, 1
                if is_unknown:
                    unknown_ends.add(end)
                    is_fused = end - 1 in unknown_ends
                    num_tokens = (
                        len(word[end].encode())
                        if self._byte_fallback
                        else int(not is_fused)
                    )
                counts[end] = counts[end - length] + num_tokens
        return counts[len(word) - 1]
