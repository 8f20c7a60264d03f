"""Queries that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from tripstar.llm import (
    decontamination,
    importance,
    line_dedup,
    vector_search,
    web_archive,
)
from tripstar.llm.bpe import BytePairCodec
from tripstar.llm.documents import sanitize_text
from tripstar.llm.language_model import score_documents
from tripstar.llm.simhash import find_near_duplicate_groups
from tripstar.llm.token_counts import UnigramCounter
from tripstar.llm.toxicity import ToxicityModel
from tripstar.sources.scratch import new_scratch_path
from tripstar.sources.tables import TableDirectory

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    tables = TableDirectory(spark, sf_dir)
    leaks = decontamination.find_leaks(tables["documents"], tables["benchmark"])
    return decontamination.summarize_contamination(tables["documents"], leaks)


def suffix_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each text's log probability under a suffix tree trained on 6/7 of the documents."""
    return score_documents(
        TableDirectory(spark, sf_dir)["documents"], held_out=_assign_fold(7) == 2
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's BPE token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(BPE_FILE))
    docs = TableDirectory(spark, sf_dir)["documents"]
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2("coded.packed", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(TableDirectory(spark, sf_dir)["documents"])
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read them back."""
    path = new_scratch_path(spark, "archive")
    web_archive.archive_pages(TableDirectory(spark, sf_dir)["pages"], path)
    return web_archive.read_archived_pages(spark, path)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each text the blocks of lines that align with an earlier document."""
    docs = TableDirectory(spark, sf_dir)["documents"]
    docs = docs.select("doc_id", "text", length("text").alias("before"))
    deduped = line_dedup.remove_repeated_lines(docs, count_as="lines_removed")
    chars_removed = zeroifnull(col("before") - length("text"))
    return deduped.select(
        "doc_id", "text", "lines_removed", chars_removed.alias("chars_removed")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 other vectors by quantized inner product."""
    embeddings = TableDirectory(spark, sf_dir)["embeddings"]
    vectors = vector_search.quantize_vectors(embeddings, "embedding", scale=256)
    return vector_search.top_k(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text's toxicity, training on the positive labels in two thirds of the documents.

    Negative labels are only used to estimate the class prior. Duplicate texts count once in that
    estimate too.
    """
    tables = TableDirectory(spark, sf_dir)
    held_out = _assign_fold(3).eqNullSafe(1)
    docs = tables["documents"]
    labels = tables["labels"].where(~held_out)
    is_toxic = col("toxic") == 1
    hashes = docs.select("doc_id", xxhash64(sanitize_text()).alias("hash"))
    text_labels = (
        labels.join(hashes, "doc_id").groupBy("hash").agg(F.max("toxic").alias("toxic"))
    )
    prior = text_labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0
    model = ToxicityModel.fit(docs.where(~held_out), labels.where(is_toxic), prior)
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each text's highest-scoring segmentation."""
    counter = UnigramCounter.from_sentencepiece(get_tokenizer_path(SENTENCEPIECE_FILE))
    docs = TableDirectory(spark, sf_dir)["documents"]
    return docs.select("doc_id", counter.count("text").alias("n_tokens"))


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled.

    Documents labelled as high quality define the target distribution.
    """
    tables = TableDirectory(spark, sf_dir)
    docs = tables["documents"]
    target_labels = tables["labels"].where(col("quality") == 1)
    return importance.resample(
        docs, importance.ImportanceModel.fit(docs, target_labels)
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
