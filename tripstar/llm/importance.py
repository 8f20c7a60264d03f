"""Select documents that resemble a target set using importance resampling (DSIR).

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw text are each modelled as a bag of hashed n-grams. A document's weight is its
likelihood ratio under the two models. Taking the top k by log weight plus Gumbel noise gives a
weighted sample without replacement.

The features are unigrams and bigrams of both the original words and their word shapes, such as
``Aa,``. Word shapes generalize from a small target set to unseen words and languages.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tripstar.llm.arrays import HASH_MULTIPLIER, RaggedArray
from tripstar.llm.documents import with_sample_flag, sample_ids, sanitize_text
from tripstar.llm.words import hash_windows, hash_words, split_words
from tripstar.llm.workers import Batches, apply_in_chunks, map_batches, pieces
from tripstar.operators.sequence import with_row_numbers
from tripstar.sources.scratch import materialize_with_metrics

_UNIFORM_BITS = 52


def _get_byte_shape(byte: int) -> int:
    character = chr(byte)
    if not character.isascii() or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_BYTE_SHAPES = np.array([_get_byte_shape(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability for each n-gram hash bucket."""

    log_ratios: Broadcast
    bucket_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target_ids: DataFrame,
        max_targets: int = 200_000,
        bucket_bits: int = 18,
        prior_count: float = 64,
    ) -> "ImportanceModel":
        """Fit the raw model on all ``docs`` and the target model on those in ``target_ids``.

        Uses a uniform sample of at most ``max_targets`` target ``doc_id`` values. Raw counts are
        scaled to the target's size and both models are smoothed with ``prior_count`` per bucket,
        so rare n-grams favour neither. If there is no target text, all weights are 1.
        """
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        texts = with_sample_flag(
            texts, sample_ids(target_ids, max_targets), "is_target"
        ).drop("doc_id")
        count_buckets = partial(_count_buckets, bucket_bits)
        partial_counts = map_batches(
            texts, count_buckets, "bucket long, raw long, target long"
        )
        bucket_totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()

        raw_counts, target_counts = np.zeros((2, 2**bucket_bits))
        buckets, raw_sums, target_sums = (
            column.to_numpy() for column in bucket_totals.columns
        )
        raw_counts[buckets], target_counts[buckets] = raw_sums, target_sums
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.log(
            (target_counts + prior_count) / (expected_counts + prior_count)
        )
        return cls(docs.sparkSession.sparkContext.broadcast(log_ratios), bucket_bits)

    def log_weight(self, text: Column | str) -> Column:
        """Return the natural log of a text's importance weight; 0 if it is null or has no words."""
        return apply_in_chunks(self._log_weights, sanitize_text(text), "double")

    def _log_weights(self, texts: pa.Array) -> pa.Array:
        log_ratios = self.log_ratios.value
        features = _hash_ngrams_to_buckets(texts, self.bucket_bits)
        return pa.array(
            sum(
                buckets.holding(log_ratios[buckets.values]).sums()
                for buckets in features
            )
        )


def resample(
    docs: DataFrame, model: ImportanceModel, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, ``gumbel_key`` and ``kept`` flag.

    Selects ``size`` rows, or all rows if there are fewer. The size defaults to the number of
    documents that are at least as likely under the target model as under the raw one. The noise
    is derived from a hash of the seed, id and text, so retries draw the same sample. Null ids need
    no special handling. Duplicate rows tie and are kept or rejected together, even if that exceeds
    ``size``.
    """
    scored_docs, cutoff = _draw_gumbel_keys(docs, model, size, seed)
    return scored_docs.withColumn("kept", col("gumbel_key") >= cutoff)


def keep_resampled(
    docs: DataFrame, model: ImportanceModel, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the full rows selected by ``resample``. Recomputes weights to avoid shuffling text."""
    _, cutoff = _draw_gumbel_keys(docs, model, size, seed)
    return docs.where(model.log_weight("text") + _gumbel_noise(seed) >= cutoff)


def _draw_gumbel_keys(
    docs: DataFrame, model: ImportanceModel, size: int | None, seed: int
) -> tuple[DataFrame, float]:
    """Return the Gumbel keys of all rows and the minimum key required for selection."""
    log_weight = model.log_weight("text")
    noise = _gumbel_noise(seed)
    scored_docs = docs.select(
        "doc_id", log_weight.alias("log_weight"), noise.alias("gumbel_key")
    )
    scored_docs = scored_docs.withColumn(
        "gumbel_key", col("log_weight") + col("gumbel_key")
    )
    scored_docs, counts = materialize_with_metrics(
        scored_docs, likely=count_if(col("log_weight") >= 0)
    )

    ranked = with_row_numbers(
        scored_docs.select("gumbel_key"), [desc("gumbel_key")], "rank"
    )
    top_k = ranked.where(col("rank") <= (counts["likely"] if size is None else size))
    cutoff = top_k.agg(F.min("gumbel_key")).first()[0]
    return scored_docs, float("inf") if cutoff is None else cutoff


def _gumbel_noise(seed: int) -> Column:
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _UNIFORM_BITS
    )
    return -log(-log((random_bits + 0.5) / 2**_UNIFORM_BITS))


def _count_buckets(bucket_bits: int, batches: Batches) -> Batches:
    raw_counts, target_counts = np.zeros((2, 2**bucket_bits), np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for row_slice in pieces(batch["text"]):
            for buckets in _hash_ngrams_to_buckets(
                batch["text"][row_slice], bucket_bits
            ):
                target_buckets = buckets.values[
                    np.repeat(is_target[row_slice], buckets.sizes)
                ]
                raw_counts += np.bincount(buckets.values, minlength=len(raw_counts))
                target_counts += np.bincount(target_buckets, minlength=len(raw_counts))
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _hash_ngrams_to_buckets(texts: pa.Array, bucket_bits: int) -> list[RaggedArray]:
    """Return each text's hash buckets for the unigrams and bigrams of words and word shapes."""
    vocab, word_ids = split_words(texts)
    word_hashes = word_ids.holding(hash_words(vocab)[word_ids.values])
    # A word that repeats the previous word gets a distinct shape hash.
    is_repeat = (word_ids.values == np.roll(word_ids.values, 1)) & (
        word_ids.positions() > 0
    )
    shape_hashes = word_ids.holding(
        (_hash_word_shapes(vocab)[word_ids.values] + is_repeat) * HASH_MULTIPLIER
    )
    features = (
        word_hashes,
        hash_windows(word_hashes, 2),
        shape_hashes,
        hash_windows(shape_hashes, 2),
    )
    return [
        hashes.holding((hashes.values >> (64 - bucket_bits)).view(np.int64))
        for hashes in features
    ]


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash word shapes, collapsing each run of lowercase, uppercase or digits to one character."""
    word_bytes = RaggedArray.of_bytes(words)
    byte_shapes = word_bytes.holding(_BYTE_SHAPES[word_bytes.values])
    runs = byte_shapes.where(
        (byte_shapes.values != np.roll(byte_shapes.values, 1))
        | (byte_shapes.positions() == 0)
    )
    shapes = pc.dictionary_encode(runs.to_texts())
    return hash_words(shapes.dictionary)[shapes.indices.to_numpy()]
