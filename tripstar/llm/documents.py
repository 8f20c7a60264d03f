"""Shared helpers for document DataFrames: text sanitization, keys, sampling and exclusion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tripstar.sources.scratch import materialize

DOCUMENT_KEY = "document"

_SAMPLE_HASH_RANGE = 2**53


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes documents even if ids are null or duplicated.

    Identical rows share the same key.
    """
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``DOCUMENT_KEY`` column of ``exclusions``.

    The keys are materialized first so that Spark knows their size and can broadcast a small key
    set instead of shuffling the text.
    """
    keys = materialize(exclusions.select(DOCUMENT_KEY))
    return docs.join(keys, document_key(docs) == keys[DOCUMENT_KEY], "left_anti")


def sample_ids(docs: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of up to ``limit`` distinct, non-null document ids.

    A hash prefilter reduces the ids to about twice the limit before they are shuffled.
    """
    ids = docs.select("doc_id").dropna()
    fraction = min(1, (2 * limit + 100) / max(ids.count(), 1))
    sample_hash = pmod(xxhash64("doc_id", lit(seed)), lit(_SAMPLE_HASH_RANGE))
    candidate_ids = ids.where(sample_hash < fraction * _SAMPLE_HASH_RANGE).distinct()
    return materialize(candidate_ids.orderBy(sample_hash, "doc_id").limit(limit))


def with_sample_flag(docs: DataFrame, sample: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column marking rows in ``sample``, which is bounded and therefore broadcast."""
    flagged = docs.join(
        broadcast(sample.withColumn(flag_column, lit(True))), "doc_id", "left"
    )
    return flagged.withColumn(flag_column, col(flag_column).isNotNull())
