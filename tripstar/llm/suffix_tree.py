"""A probabilistic suffix tree over symbol sequences, with counts distributed across executors.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). Each n-gram is identified by a
63-bit hash. Dropping its last symbol gives its ``context``, and dropping the context's first symbol
gives the context's ``suffix``.

If a context occurs ``total`` times and a symbol follows it ``times`` times, the symbol's smoothed
probability is (times + strength * p) / (total + strength), where p is its probability under the
context's suffix. This factorises into p, a context factor and, if the symbol ever followed, an
n-gram factor. Suffixes of a retained context are also retained, so the product of the factors at a
position is the probability under its longest retained suffix.

Only symbols and contexts frequent enough to pass the divergence test are broadcast. For n
positions, there are fewer than ln(n) / ``min_divergence`` of them per depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, size, zeroifnull

from tripstar.llm.arrays import RaggedArray
from tripstar.llm.positions import (
    END_SYMBOL,
    LEARNT,
    ROW,
    Bucket,
    NGramCounts,
    Encoder,
    NGrams,
    PositionIndex,
    RepeatedNGrams,
    add_up,
    batch_by_partition,
    blocks,
    distinct,
    extend,
    find,
    find_hashes,
    reduce_partitions,
)
from tripstar.llm.workers import Batches, apply_in_chunks, map_batches
from tripstar.sources.scratch import materialize_with_metrics, own_scratch

# Candidate pseudo-counts for smoothing a context's distribution towards that of its suffix.
_SMOOTHING_STRENGTHS = [2.0**power for power in range(4, 21)]
_MIN_VOCABULARY_PARTITIONS = 128


def _record(**fields: type) -> np.dtype:
    return np.dtype(list(fields.items()))


_UNIGRAM_DTYPE = _record(symbol=int, times=int, seen=int)
# Either a partial context total with its suffix, or a partial count of one next symbol.
_CONTEXT_STATS_DTYPE = _record(
    context=int, suffix=int, total=int, times=int, excess=float
)
_CONTEXT_DTYPE = _record(
    context=int, suffix=int, total=int, strength=float, passes=bool, open=bool
)
_ROW_SUMS_DTYPE = _record(**{ROW: int}, known=int, log_counts=float, score=float)
_WEIGHT_DTYPE = _record(key=int, times=int, single=bool, weight=float)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``levels`` holds the retained contexts at each depth, and ``dealt`` is the distributed index of
    the symbols that followed them.
    """

    training: DataFrame
    encode: Encoder
    dealt: PositionIndex
    levels: list[Broadcast]
    positions: int
    symbols: int

    @classmethod
    def grow(
        cls,
        sequences: DataFrame,
        max_depth: int = 4,
        min_divergence: float = 1e-6,
        held_out: Column | None = None,
        broadcast_share: float = 1e-6,
        encode: Encoder = None,
    ) -> "SuffixTree":
        """Fit a tree to the sequences in the ``symbols`` column, excluding ``held_out`` rows.

        A context and its suffixes are retained if its fraction of all positions, multiplied by the
        Kullback-Leibler divergence of its next-symbol distribution from its suffix's, is at least
        ``min_divergence``. Every context is tested unless an upper bound shows it cannot pass.

        N-grams that account for at least ``broadcast_share`` of positions in a sample have their
        counts broadcast, so their positions need not be shuffled to a single task. This does not
        affect the results.

        If ``encode`` is given, the column holds the encoder's input, both here and in ``score``.
        """
        sc = sequences.sparkSession.sparkContext
        is_training = lit(True) if held_out is None else ~coalesce(held_out, lit(False))
        sequences = sequences.withColumn(LEARNT, is_training)
        train_count = col("times")
        with own_scratch(sequences.sparkSession):
            unigrams, metrics = materialize_with_metrics(
                _count_symbols(sequences, encode),
                seen=zeroifnull(F.sum("seen")),
                positions=zeroifnull(F.sum(train_count)),
                symbols=count_if(train_count > 0),
            )
            num_positions = metrics["positions"]
            num_symbols = metrics["symbols"]
            root_total = _root_total(num_positions, num_symbols)
            min_gain = min_divergence * num_positions
            min_total = max(2, math.ceil(min_gain / _gain_upper_bound(1, root_total)))
            alphabet = sc.broadcast(_alphabet(unigrams.where(train_count >= min_total)))
        index = PositionIndex.of(
            sequences,
            encode,
            metrics["seen"],
            max_depth,
            alphabet,
            broadcast_share,
            with_repeats=True,
        )

        evaluated, opened = [], []
        for depth in range(1, max_depth + 1):
            compute_stats = partial(
                _compute_context_stats, list(opened), root_total, min_total
            )
            evaluate = partial(
                _evaluate_contexts, alphabet if depth == 1 else None, min_gain
            )
            contexts = index.regrouped(
                compute_stats, _CONTEXT_STATS_DTYPE, evaluate, _CONTEXT_DTYPE
            ).toArrow()
            contexts = contexts.sort_by("context")
            evaluated.append(
                _records(
                    _CONTEXT_DTYPE, *(column.to_numpy() for column in contexts.columns)
                )
            )
            if depth == max_depth or not evaluated[-1]["open"].any():
                break
            opened.append(sc.broadcast(evaluated[-1][evaluated[-1]["open"]]))
        levels = [
            sc.broadcast(contexts) for contexts in _select_retained_contexts(evaluated)
        ]
        training_df = sequences.where(col(LEARNT)).select("symbols", LEARNT)
        return cls(training_df, encode, index, levels, num_positions, num_symbols)

    @property
    def depth(self) -> int:
        return len(self.levels)

    @property
    def root_total(self) -> int:
        return _root_total(self.positions, self.symbols)

    @property
    def weights(self) -> DataFrame:
        """The log10 factor per ``key``: an n-gram hash or a context hash's bitwise complement.

        A unigram's factor is its count + 1, which must still be divided by ``root_total``.
        """
        weights = self.dealt.table(
            partial(_compute_weights, self.levels, self.root_total), _WEIGHT_DTYPE
        )
        return weights.dropDuplicates(["key"])

    def score(
        self, sequences: DataFrame | None = None, broadcast_share: float = 1e-6
    ) -> DataFrame:
        """Return rows with ``length``, ``known``, ``log_counts`` and ``score`` for ``symbols``.

        ``score`` is the sequence's log10 probability, and ``log_counts`` is its sum of
        log10(count + 1). By default, this scores the rows passed to ``grow``, including held-out
        rows, which are already co-located with their counts. Other rows are shuffled together with
        the training rows, as described in ``grow``.
        """
        index, rows = self.dealt, self.dealt.rows
        if sequences is not None:
            symbols = col("symbols")
            if self.encode:
                symbols = apply_in_chunks(self.encode, symbols, "array<long>")
            num_positions = self.positions + (
                sequences.agg(F.sum(size(symbols))).first()[0] or 0
            )
            combined_df = sequences.withColumn(LEARNT, lit(False))
            combined_df = combined_df.unionByName(
                self.training, allowMissingColumns=True
            )
            alphabet = index.alphabet
            index = PositionIndex.of(
                combined_df,
                self.encode,
                num_positions,
                self.depth,
                alphabet,
                broadcast_share,
            )
            rows = index.rows.where(~col(LEARNT))

        row_sums = index.summed(
            partial(_compute_row_sums, self.levels, self.root_total), _ROW_SUMS_DTYPE
        )
        rows = rows.join(row_sums, ROW, "left").drop(ROW, LEARNT)
        return rows.withColumns(
            {name: zeroifnull(name) for name in _ROW_SUMS_DTYPE.names[1:]}
        )


def _root_total(num_positions: int, num_symbols: int) -> int:
    """Return the sum of count + 1 over the known symbols, the end symbol and one unknown symbol."""
    return num_positions + max(num_symbols, 1) + 1


def _gain_upper_bound(
    occurrences: int | np.ndarray, divisor: int | np.ndarray
) -> np.ndarray:
    """Return an upper bound on a context's gain.

    Assumes the suffix gives each next symbol a probability of at least times / ``divisor``. A
    smoothed probability lies between the relative frequency and the probability under the suffix,
    so the root total, or any context's total + strength, is a valid divisor for all descendants.
    """
    return occurrences * np.log1p(divisor / _SMOOTHING_STRENGTHS[0])


def _count_symbols(sequences: DataFrame, encode: Encoder) -> DataFrame:
    """Count each symbol's occurrences in all rows (``seen``) and in training rows (``times``)."""
    shuffle_partitions = int(
        sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, _MIN_VOCABULARY_PARTITIONS)

    def count_partition(batches: Batches) -> Batches:
        for block in blocks(batches, encode):
            symbol_lists = RaggedArray.of_lists(block["symbols"])
            symbols, inverse = distinct(symbol_lists.values)
            is_training = (
                block[LEARNT].to_numpy(zero_copy_only=False).repeat(symbol_lists.sizes)
            )
            train_counts = np.bincount(inverse[is_training], minlength=len(symbols))
            yield batch_by_partition(
                _records(_UNIGRAM_DTYPE, symbols, train_counts, np.bincount(inverse)),
                num_partitions,
            )

    partial_counts = map_batches(
        sequences.select("symbols", LEARNT), count_partition, "part int, records binary"
    )
    return reduce_partitions(partial_counts, _UNIGRAM_DTYPE, add_up, _UNIGRAM_DTYPE)


def _alphabet(unigrams: DataFrame) -> NGramCounts:
    counts = (
        unigrams.select("symbol", "times").toArrow().sort_by([("times", "descending")])
    )
    return NGramCounts(
        np.append(END_SYMBOL, counts["symbol"]), np.append(0, counts["times"])
    )


def _records(dtype: np.dtype, *columns: np.ndarray | float) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _compute_smoothed_probabilities(
    bucket: Bucket | RepeatedNGrams,
    ngrams: NGrams,
    suffix_probs: np.ndarray,
    contexts: np.ndarray,
    mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's index into ``contexts`` and its smoothed probability.

    N-grams excluded by ``mask`` or without a matching context get -1 and their suffix probability.
    """
    context_indices = np.full(len(mask), -1)
    probs = suffix_probs.copy()
    hashes = bucket.hashes(ngrams.examples[mask], ngrams.depth, 1)
    context_indices[mask] = find_hashes(hashes, contexts["context"])
    matched = np.flatnonzero(context_indices >= 0)
    total, strength = (
        contexts[name][context_indices[matched]] for name in ("total", "strength")
    )
    probs[matched] = (ngrams.times[matched] + strength * suffix_probs[matched]) / (
        total + strength
    )
    return context_indices, probs


def _compute_context_stats(
    opened: list[Broadcast], root_total: int, min_total: int, bucket: RepeatedNGrams
) -> np.ndarray:
    """Compute a bucket's partial statistics for contexts one symbol longer than ``opened`` ones."""
    ngrams = bucket.singles()
    probs = (ngrams.times + 1) / root_total
    is_open = ngrams.times > 1
    for contexts in opened:
        ngrams = bucket.longer(ngrams)
        mask = is_open[ngrams.parents] & (ngrams.times > 1)
        suffix_probs = probs[ngrams.parents]
        context_indices, probs = _compute_smoothed_probabilities(
            bucket, ngrams, suffix_probs, contexts.value, mask
        )
        is_open = context_indices >= 0

    extensions = bucket.longer(ngrams)
    repeated = np.flatnonzero(is_open[extensions.parents] & (extensions.times > 1))
    hashes = bucket.hashes(extensions.examples[repeated], extensions.depth, 1)
    excess = (extensions.times[repeated] - 1) / probs[extensions.parents[repeated]]
    evidence = _records(
        _CONTEXT_STATS_DTYPE, hashes, 0, 0, extensions.times_here[repeated], excess
    )
    if not opened:
        return evidence

    # An n-gram's count is also its total when it is used as a context.
    frequent = np.flatnonzero(ngrams.times >= min_total)
    hashes = bucket.hashes(frequent, ngrams.depth, 0)
    suffixes = bucket.hashes(ngrams.parents[frequent], ngrams.depth - 1, 0)
    totals = _records(
        _CONTEXT_STATS_DTYPE, hashes, suffixes, ngrams.times_here[frequent], 0, 0
    )
    return np.append(
        evidence, totals[find_hashes(suffixes, opened[-1].value["context"]) >= 0]
    )


def _evaluate_contexts(
    alphabet: Broadcast | None, min_gain: float, evidence: np.ndarray
) -> np.ndarray:
    """Return contexts that pass the divergence test or are ``open`` (an extension may pass).

    A context's gain is its count multiplied by its divergence from its suffix. A leave-one-out
    estimate is used, since the plug-in estimate makes every rare context look divergent. A next
    symbol seen only once therefore contributes only to ``total``, which is read from ``alphabet``
    for single-symbol contexts. The smoothing ``strength`` is chosen to maximise the gain.
    """
    contexts, inverse = distinct(evidence["context"])
    suffix, total = np.zeros((2, len(contexts)), np.int64)
    np.maximum.at(suffix, inverse, evidence["suffix"])
    np.add.at(total, inverse, evidence["total"])
    if alphabet:
        symbols, symbol_counts = (values[1:] for values in alphabet.value)
        total = symbol_counts[find(contexts, extend(np.zeros_like(symbols), symbols))]

    counts = evidence["times"].astype(float)
    excess = evidence["excess"].copy()
    best_gain, best_strength = np.full((2, len(contexts)), -np.inf)
    for strength in _SMOOTHING_STRENGTHS:
        sums = np.bincount(inverse, counts * np.log1p(excess / strength))
        gains = sums - total * np.log1p((total - 1) / strength)
        best_strength[gains > best_gain] = strength
        best_gain = np.maximum(best_gain, gains)
    repeated_total = np.bincount(inverse, counts)
    passes = best_gain >= min_gain
    is_open = _gain_upper_bound(repeated_total, total + best_strength) >= min_gain
    evaluated = _records(
        _CONTEXT_DTYPE, contexts, suffix, total, best_strength, passes, is_open
    )
    # No total is emitted for a context that is too rare to pass.
    return evaluated[(passes | is_open) & (total > 0) & (repeated_total > 0)]


def _select_retained_contexts(evaluated: list[np.ndarray]) -> list[np.ndarray]:
    """Return, per non-empty depth, the contexts that pass or are a suffix of a retained context."""
    levels = []
    for contexts in reversed(evaluated):
        suffixes = levels[0]["suffix"] if levels else []
        retained = contexts[contexts["passes"] | np.isin(contexts["context"], suffixes)]
        if len(retained):
            levels.insert(0, retained)
    return levels


def _traverse_levels(
    bucket: Bucket, ngrams: NGrams, levels: list[Broadcast], root_total: int
) -> Iterator[tuple[NGrams, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield n-grams, suffix probabilities, context indices and smoothed probabilities per depth.

    Traversal starts from the unigrams in ``ngrams``, which are not yielded.
    """
    probs = (ngrams.times + 1) / root_total
    is_retained = np.ones(len(ngrams.times), bool)
    for contexts in levels:
        ngrams = bucket.longer(ngrams, is_retained)
        mask = is_retained[ngrams.parents]
        suffix_probs = probs[ngrams.parents]
        context_indices, probs = _compute_smoothed_probabilities(
            bucket, ngrams, suffix_probs, contexts.value, mask
        )
        is_retained = context_indices >= 0
        yield ngrams, suffix_probs, context_indices, probs


def _compute_row_sums(
    levels: list[Broadcast], root_total: int, bucket: Bucket
) -> np.ndarray:
    """Compute a bucket's partial sums of ``known``, ``log_counts`` and ``score`` for each row."""
    unigrams = bucket.singles(only_learnt=False)
    counts = np.empty_like(bucket.rows)
    counts[unigrams.places] = unigrams.times[unigrams.owners] + 1
    position_probs = counts / root_total
    for ngrams, *_, probs in _traverse_levels(bucket, unigrams, levels, root_total):
        position_probs[ngrams.places] = probs[ngrams.owners]
    starts = np.flatnonzero(np.diff(bucket.rows, prepend=-1))
    metrics = counts > 1, np.log10(counts), np.log10(position_probs)
    return _records(
        _ROW_SUMS_DTYPE,
        bucket.rows[starts],
        *(np.add.reduceat(metric, starts) for metric in metrics)
    )


def _compute_weights(
    levels: list[Broadcast], root_total: int, bucket: Bucket
) -> np.ndarray:
    unigrams = bucket.singles(only_learnt=True)
    keys = bucket.hashes(unigrams.examples, 0, 0)
    weights = [
        _records(
            _WEIGHT_DTYPE, keys, unigrams.times, True, np.log10(unigrams.times + 1)
        )
    ]
    for ngrams, suffix_probs, context_indices, _ in _traverse_levels(
        bucket, unigrams, levels, root_total
    ):
        is_retained = context_indices >= 0
        contexts = levels[ngrams.depth - 1].value[context_indices[is_retained]]
        counts = ngrams.times[is_retained]
        total = contexts["total"]
        strength = contexts["strength"]
        keys = bucket.hashes(ngrams.examples[is_retained], ngrams.depth, 0)
        context_weights = np.log10(strength / (total + strength))
        ngram_weights = np.log10(1 + counts / (strength * suffix_probs[is_retained]))
        weights += [
            _records(
                _WEIGHT_DTYPE, ~contexts["context"], total, False, context_weights
            ),
            _records(_WEIGHT_DTYPE, keys, counts, False, ngram_weights),
        ]
    return np.concatenate(weights)
