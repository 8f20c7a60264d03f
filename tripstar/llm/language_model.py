"""Score documents with a probabilistic suffix tree trained on the corpus.

Text is ASCII-lowercased, split on ASCII whitespace, and terminated with an end-of-sequence token.
Each distinct word is a separate symbol identified by a 64-bit hash, so any word can be both a
context and a prediction target. The vocabulary and counts grow with the corpus and stay on the
executors.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tripstar.llm.arrays import RaggedArray
from tripstar.llm.documents import sanitize_text
from tripstar.llm.suffix_tree import END_SYMBOL, SuffixTree
from tripstar.llm.words import hash_each_word


def score_documents(
    docs: DataFrame,
    held_out: Column,
    broadcast_share: float = 1e-6,
    **tree_settings: float
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from a unigram model
    with add-one smoothing, and ``score`` from the suffix tree. ``tree_settings`` and
    ``broadcast_share`` are passed to ``SuffixTree.grow``; the latter does not affect the results.

    Null text is treated as empty, so it has one token. A null ``held_out`` is treated as false.
    Null ids are preserved, and duplicate rows are each counted and scored. With no training rows,
    every token is out of vocabulary and the base score is 0.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    # Hashes take more space than the text, so they are recomputed on each pass.
    tree = SuffixTree.grow(
        docs.select("doc_id", held_out, sanitize_text().alias("symbols")),
        held_out=col("held_out"),
        broadcast_share=broadcast_share,
        encode=_encode_symbols,
        **tree_settings,
    )

    log_total = math.log10(tree.positions + tree.symbols + 1)
    return tree.score().select(
        "doc_id",
        "held_out",
        col("length").alias("n_tokens"),
        col("known").alias("n_known"),
        lit(tree.positions).cast("long").alias("train_tokens"),
        (col("log_counts") - col("length") * log_total).alias("base_score"),
        "score",
    )


def _encode_symbols(texts: pa.Array) -> pa.Array:
    word_hashes = hash_each_word(pc.ascii_lower(texts))
    symbols = np.insert(
        word_hashes.values.view(np.int64), word_hashes.bounds[1:], END_SYMBOL
    )
    return RaggedArray(
        symbols, word_hashes.bounds + np.arange(len(word_hashes.bounds))
    ).to_arrow()
