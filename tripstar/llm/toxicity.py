"""Toxicity scoring with a classifier trained on positive and unlabelled examples.

Training minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017), so no negative labels are needed. Features are *stems*, the
first four to ten bytes of a word, which lets the model generalise across inflections.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, try_divide, when, xxhash64

from tripstar.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    find_in_sorted,
    make_struct_array,
)
from tripstar.llm.documents import with_sample_flag, sample_ids, sanitize_text
from tripstar.llm.workers import Batches, apply_in_chunks, map_batches, pieces
from tripstar.sources.scratch import materialize, materialize_with_metrics

_STEM_LENGTHS = range(4, 11)
_STEM_BITS = 40
_SPACE = ord(" ")
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint8
)
_SCREEN_MASK = 2**18 - 1

# A stem is selected as a feature only if its G-test is significant at the 0.01 level.
_MIN_G_STATISTIC = 6.63
# Term frequencies of longer texts are normalised to this length in bytes.
_TYPICAL_TEXT_LENGTH = 2000

_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight for each of the sorted ``stems``."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        max_examples: int = 20_000,
        collect_cells: int = 2**23,
    ) -> "ToxicityModel":
        """Train on ``docs``, treating those with a ``doc_id`` in ``toxic_ids`` as positives.

        Texts are deduplicated, and ``prior`` is the assumed toxic fraction of distinct texts.
        Training uses two uniform samples of at most ``max_examples`` texts each: one of positives
        and one of all texts. Rows with a null id are excluded from both. With a prior of 1, every
        text scores 1. With a prior of 0, or with no positive examples, every text scores 0.

        Every stem that passes the G-test is a feature. A feature matrix of up to ``collect_cells``
        entries is collected to the driver. A larger one stays on the executors, which aggregate
        the same gradients.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share from 0 to 1")
        examples, sizes = _sample_training_examples(docs, toxic_ids, max_examples)
        if prior in (0, 1) or not all(sizes.values()):
            return cls(
                np.empty(0, np.int64), np.empty(0), np.inf if prior == 1 else -np.inf
            )
        stems = _select_discriminative_stems(examples, sizes)

        schema = "columns array<int>, values array<float>"
        features = apply_in_chunks(
            partial(_extract_feature_lists, stems), col("text"), schema
        )
        rows = examples.withColumn("features", features).select(
            "doc_id", *sizes, "features.*"
        )
        rows, metrics = materialize_with_metrics(rows, cells=F.sum(F.size("columns")))
        if metrics["cells"] > collect_cells:
            compute_terms = partial(_aggregate_risk_terms, rows, sizes, prior)
            return cls(stems, *_run_adam(compute_terms, len(stems), prior))
        (batch,) = rows.toArrow().sort_by("doc_id").combine_chunks().to_batches()
        columns, values, *sample_masks = _to_training_matrix(batch)
        return cls(
            stems, *minimise_risk(columns, values, len(stems), *sample_masks, prior)
        )

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null or empty text is scored as having no features."""
        return apply_in_chunks(self._scores, sanitize_text(text), "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        columns, values = _extract_features(self.stems, texts)
        return pa.array(
            _sigmoid(_compute_margins(columns, values, self.weights, self.bias))
        )


def minimise_risk(
    columns: RaggedArray,
    values: np.ndarray,
    num_features: int,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to a sparse matrix, using Adam on the non-negative logistic risk.

    The negative-class risk is estimated as the risk on unlabelled examples minus ``prior`` times
    the risk on positives. An estimate below zero means the model is overfitting the positives, so
    that step performs gradient ascent on the estimate instead.
    """
    sample_weights = positive / positive.sum(), unlabelled / unlabelled.sum()
    return _run_adam(
        partial(_compute_risk_terms, columns, values, *sample_weights, prior),
        num_features,
        prior,
    )


def _run_adam(
    compute_terms: Callable[[np.ndarray], np.ndarray], num_features: int, prior: float
) -> tuple[np.ndarray, float]:
    parameters, first_moment, second_moment = np.zeros((3, num_features + 1))
    parameters[-1] = np.log(prior / (1 - prior))
    for step in range(1, _STEPS + 1):
        terms = compute_terms(parameters)
        positive_grad, negative_grad = terms[1:].reshape(2, -1)
        gradient = positive_grad + negative_grad if terms[0] >= 0 else -negative_grad
        gradient[:-1] += _WEIGHT_DECAY * parameters[:-1]

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        parameters -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return parameters[:-1], float(parameters[-1])


def _compute_risk_terms(
    columns: RaggedArray,
    values: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    parameters: np.ndarray,
) -> np.ndarray:
    """Return the negative-class risk, followed by the positive- and negative-class risk gradients.

    ``positive`` and ``unlabelled`` are row weights normalised by the size of each sample, so the
    terms are additive across rows.
    """
    positive_weights = prior * positive
    negative_weights = unlabelled - positive_weights
    margins = _compute_margins(columns, values, parameters[:-1], parameters[-1])
    scores = _sigmoid(margins)
    terms = [(negative_weights * np.logaddexp(0, margins)).sum()]
    for margin_grads in positive_weights * (scores - 1), negative_weights * scores:
        entry_grads = np.repeat(margin_grads, columns.sizes) * values
        terms += [
            np.bincount(columns.values, entry_grads, len(parameters) - 1),
            margin_grads.sum(),
        ]
    return np.hstack(terms)


def _aggregate_risk_terms(
    rows: DataFrame, sizes: dict[str, int], prior: float, parameters: np.ndarray
) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Batches:
        terms = np.zeros(2 * len(parameters) + 1)
        for columns, values, positive, unlabelled in map(_to_training_matrix, batches):
            sample_weights = (
                positive / sizes["positive"],
                unlabelled / sizes["unlabelled"],
            )
            terms += _compute_risk_terms(
                columns, values, *sample_weights, prior, parameters
            )
        yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

    partial_sums = map_batches(rows, aggregate_partition, "place long, term double")
    sums = partial_sums.groupBy("place").agg(F.sum("term").alias("term"))
    return sums.toArrow().sort_by("place")["term"].to_numpy()


def _to_training_matrix(
    rows: pa.RecordBatch,
) -> tuple[RaggedArray, np.ndarray, np.ndarray, np.ndarray]:
    sample_masks = (
        rows[sample].to_numpy(zero_copy_only=False)
        for sample in ("positive", "unlabelled")
    )
    return (
        RaggedArray.of_lists(rows["columns"]),
        RaggedArray.of_lists(rows["values"]).values,
        *sample_masks,
    )


def _sample_training_examples(
    docs: DataFrame, toxic_ids: DataFrame, max_examples: int
) -> tuple[DataFrame, dict]:
    """Return the sampled texts and sample sizes, using the text hash as the id to deduplicate."""
    rows = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", sanitize_text().alias("text")
    )
    hashes = materialize(rows.select("doc_id", xxhash64("text").alias("hash")))
    toxic_hashes = hashes.join(toxic_ids.select("doc_id"), "doc_id", "left_semi")
    rows = rows.withColumn("doc_id", xxhash64("text"))
    for sample, population, seed in ("positive", toxic_hashes, 1), (
        "unlabelled",
        hashes,
        2,
    ):
        distinct_ids = population.select(col("hash").alias("doc_id")).distinct()
        rows = with_sample_flag(
            rows, sample_ids(distinct_ids, max_examples, seed), sample
        )
    sampled_df = rows.where(col("positive") | col("unlabelled"))
    deduplicated_df = sampled_df.groupBy("doc_id", "positive", "unlabelled").agg(
        F.max("text").alias("text")
    )
    return materialize_with_metrics(
        deduplicated_df,
        positive=count_if("positive"),
        unlabelled=count_if("unlabelled"),
    )


def _select_discriminative_stems(
    examples: DataFrame, sizes: dict[str, int]
) -> np.ndarray:
    """Return the stems that are significantly more frequent in positive than unlabelled texts."""
    partial_counts = map_batches(
        examples,
        _count_document_frequencies,
        "stem long, positive long, unlabelled long",
    )
    doc_freqs = partial_counts.groupBy("stem").agg(
        *(F.sum(sample).alias(sample) for sample in sizes)
    )
    pooled_rate = (col("positive") + col("unlabelled")) / sum(sizes.values())

    def g_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0)

    g_stat = sum(
        g_term(col(sample), size * pooled_rate)
        + g_term(size - col(sample), size * (1 - pooled_rate))
        for sample, size in sizes.items()
    )
    significant_df = doc_freqs.where(
        (col("positive") > sizes["positive"] * pooled_rate)
        & (g_stat >= _MIN_G_STATISTIC)
    )
    return np.sort(significant_df.select("stem").toArrow()["stem"].to_numpy())


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            rows = batch[chunk]
            pairs, _ = _count_term_frequencies(_hash_stems(rows["text"]))
            sample_masks = rows.select(["positive", "unlabelled"]).take(
                pairs >> _STEM_BITS
            )
            table = pa.table(
                sample_masks.append_column("stem", pa.array(pairs % 2**_STEM_BITS))
            )
            aggregations = [(sample, "sum") for sample in sample_masks.schema.names]
            doc_freqs = table.group_by("stem", use_threads=False).aggregate(
                aggregations
            )
            columns = [
                doc_freqs[name] for name in ("stem", "positive_sum", "unlabelled_sum")
            ]
            int64_columns = [column.cast(pa.int64()) for column in columns]
            yield from pa.table(
                int64_columns, ["stem", "positive", "unlabelled"]
            ).to_batches()


def _hash_stems(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield lower-case word prefix hashes per stem length. A word's delimiter counts as a byte."""
    space = pa.scalar(" ", texts.type)
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(texts))
    )
    text_bytes = _WORD_BYTES[padded.values]
    starts = (
        np.flatnonzero((text_bytes[1:] != _SPACE) & (text_bytes[:-1] == _SPACE)) + 1
    )
    words = RaggedArray(starts, np.searchsorted(starts, padded.bounds))
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, _STEM_LENGTHS.stop):
        last_bytes = text_bytes[words.values + (length - 1)]
        hashes = (hashes + last_bytes) * HASH_MULTIPLIER
        if length in _STEM_LENGTHS:
            yield words.holding((hashes >> (64 - _STEM_BITS)).view(np.int64))
        words = words.where(last_bytes != _SPACE)
        hashes = hashes[last_bytes != _SPACE]


def _extract_features(
    vocabulary: np.ndarray, texts: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Build a sparse feature matrix: each text's indices into ``vocabulary``, and their values."""
    prefilter = np.zeros(_SCREEN_MASK + 1, bool)
    prefilter[vocabulary & _SCREEN_MASK] = True
    candidates = (
        stems.where(prefilter[stems.values & _SCREEN_MASK])
        for stems in _hash_stems(texts)
    )
    pairs, counts = _count_term_frequencies(candidates)
    columns = find_in_sorted(pairs % 2**_STEM_BITS, vocabulary)
    row_indices, columns, counts = np.stack([pairs >> _STEM_BITS, columns, counts])[
        :, columns >= 0
    ]
    length_norms = np.maximum(
        pc.binary_length(texts).to_numpy() / _TYPICAL_TEXT_LENGTH, 1
    )
    return RaggedArray.by_owner(columns, row_indices, len(texts)), np.log1p(
        counts / length_norms[row_indices]
    )


def _count_term_frequencies(
    stem_hashes: Iterable[RaggedArray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, stem) pairs, each packed into a long, and their counts."""
    pairs = [stems.owners() << _STEM_BITS | stems.values for stems in stem_hashes]
    return np.unique_counts(np.hstack(pairs))


def _extract_feature_lists(vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    columns, values = _extract_features(vocabulary, texts)
    return make_struct_array(
        columns=columns.holding(columns.values.astype(np.int32)).to_arrow(),
        values=columns.holding(values.astype(np.float32)).to_arrow(),
    )


def _compute_margins(
    columns: RaggedArray, values: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    return columns.holding(weights[columns.values] * values).sums() + bias


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
