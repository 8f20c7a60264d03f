"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All stages except the last preserve the input columns. Null text is treated as empty, identical
rows are kept or dropped together, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tripstar.llm.bpe import BytePairCodec
from tripstar.llm.decontamination import drop_contaminated
from tripstar.llm.importance import ImportanceModel, keep_resampled
from tripstar.llm.line_dedup import remove_repeated_lines
from tripstar.llm.queries import BPE_FILE, get_tokenizer_path
from tripstar.llm.simhash import drop_near_duplicates
from tripstar.sources.scratch import materialize_result
from tripstar.sources.tables import TableDirectory


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling on positive quality labels. Keep all rows if none exist."""
    positive_labels = TableDirectory(spark, sf_dir)["labels"].where(col("quality") == 1)
    return keep_resampled(docs, ImportanceModel.fit(docs, positive_labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and update ``n_chars`` if present.

    No rows are dropped. Exact duplicates become empty, so the next stage groups them together.
    """
    deduped_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, TableDirectory(spark, sf_dir)["benchmark"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and SHA-256 of the decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(BPE_FILE))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = TableDirectory(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
