import math
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql
from tests.llm import samples
from tests.llm.samples import create_documents_df
from tripstar.llm import positions, queries
from tripstar.llm.language_model import score_documents
from tripstar.llm.suffix_tree import END_SYMBOL, SuffixTree, extend
from tripstar.llm.words import hash_each_word


def reference_suffix_tree(sequences, min_divergence):
    """Return the retained contexts and their distributions, using dense counts of all contexts."""
    vocab_size = max(map(max, sequences)) + 2
    counts = defaultdict(lambda: np.zeros(vocab_size))
    for symbols in sequences:
        for pos, symbol in enumerate(symbols):
            history = (END_SYMBOL, *symbols[:pos])[-4:]
            for start in range(len(history) + 1):
                counts[history[start:]][symbol] += 1
    num_positions = counts[()].sum()
    strengths = 2.0 ** np.arange(4, 21)[:, None]
    smoothed = {(): (counts[()] + 1) / (num_positions + vocab_size)}
    retained = {()}
    for context in sorted(counts, key=len)[1:]:
        symbol_counts = counts[context]
        backoff_probs = smoothed[context[1:]]
        leave_one_out_probs = (symbol_counts - 1 + strengths * backoff_probs) / (
            symbol_counts.sum() - 1 + strengths
        )
        gains = (
            np.log((leave_one_out_probs / backoff_probs)[:, symbol_counts > 0])
            @ symbol_counts[symbol_counts > 0]
        )
        strength = strengths[gains.argmax()]
        smoothed[context] = (symbol_counts + strength * backoff_probs) / (
            symbol_counts.sum() + strength
        )
        if gains.max() >= min_divergence * num_positions:
            retained.update(context[start:] for start in range(len(context)))
    return {context: smoothed[context] for context in retained}


def collect_scores(spark, tree, sequences, **score_kwargs):
    sequences_df = spark.createDataFrame(
        pa.table({"number": range(len(sequences)), "symbols": sequences})
    )
    return np.array(
        [
            row.score
            for row in sorted(tree.score(sequences_df, **score_kwargs).collect())
        ]
    )


def get_output_row_counts(plan):
    """Yield the output row count of each operator in an executed plan."""
    for name in ("numOutputRows", "pythonNumRowsReceived"):
        if plan.metrics().contains(name):
            yield plan.metrics().apply(name).value()
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from get_output_row_counts(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from get_output_row_counts(plan.plan())
    for i in range(plan.children().size()):
        yield from get_output_row_counts(plan.children().apply(i))


@pytest.fixture(scope="module")
def chain():
    """Generate sequences in which (1, 2) is always followed by 3 and other symbols are random."""
    rng, sequences = random.Random(0), []
    for _ in range(1000):
        symbols = []
        while symbols[-1:] != [END_SYMBOL]:
            random_symbol = rng.choices(range(5), [1, 15, 15, 15, 15])[0]
            symbols.append(3 if symbols[-2:] == [1, 2] else random_symbol)
        sequences.append(symbols)
    return pa.array(sequences)


@pytest.fixture(scope="module")
def tree(spark, chain):
    sequences_df = spark.createDataFrame(pa.table({"symbols": chain}))
    return SuffixTree.grow(sequences_df, min_divergence=1e-3)


def test_retains_second_order_contexts_only_when_predictive(spark, tree, chain):
    contexts = reference_suffix_tree(chain.to_pylist(), 1e-3).keys() - {()}
    keys = {
        (~reduce(extend, np.array([0, *context])[:, None]).item(),)
        for context in contexts
    }
    assert samples.to_row_multiset(tree.weights.where("key < 0"), "key") == Counter(
        keys
    )
    higher_order_contexts = {context for context in contexts if len(context) > 1}
    assert higher_order_contexts == {(1, 2), (2, 2), (3, 2), (4, 2)}

    # Score each prefix alone, then followed by each known symbol and an out-of-vocabulary one.
    prefixes = [(1, 2), (), *(contexts - {(END_SYMBOL,)})]
    sequences = [
        [*prefix, *suffix] for prefix in prefixes for suffix in [(), *zip(range(6))]
    ]
    log_probs = collect_scores(spark, tree, sequences).reshape(len(prefixes), -1)
    next_symbol_probs = 10 ** (log_probs[:, 1:] - log_probs[:, :1])
    assert next_symbol_probs[0, 3] > 0.99
    assert (next_symbol_probs > 0).all() and np.allclose(
        next_symbol_probs.sum(axis=1), 1
    )


@pytest.mark.parametrize(
    ("min_divergence", "broadcast_share"), [(1e-3, 0), (1e-6, 0.01)]
)
def test_scores_each_symbol_with_longest_matching_context(
    spark, chain, min_divergence, broadcast_share
):
    training = chain[25:]
    contexts = reference_suffix_tree(training.to_pylist(), min_divergence)
    expected = []
    prefixes = []
    for symbols in chain[:50].to_pylist():
        total = 0
        for pos, symbol in enumerate(symbols):
            history = (END_SYMBOL, *symbols[:pos])
            longest = next(
                history[start:]
                for start in range(pos + 2)
                if history[start:] in contexts
            )
            total += math.log10(contexts[longest][symbol])
            expected.append(total)
            prefixes.append(symbols[: pos + 1])
    sequences_df = spark.createDataFrame(pa.table({"symbols": training}))
    tree = SuffixTree.grow(sequences_df, min_divergence=min_divergence)
    actual = collect_scores(spark, tree, prefixes, broadcast_share=broadcast_share)
    assert np.allclose(actual, expected, rtol=0)


def test_skewed_ngrams_are_balanced_across_buckets_and_scored_exactly(
    spark, monkeypatch
):
    # One n-gram covers a third of the positions, and most symbols are too rare to be a context.
    rng = random.Random(0)
    phrases = [
        [int(rng.paretovariate(0.4)) % 500 + 1 for _ in range(4)] for _ in range(600)
    ]
    phrases[:2] = [8, 1, 2, 3, 5], [9, 1, 2, 3, 6]
    zipf_weights = [1 / rank for rank in range(1, 601)]
    sequences = [
        [*sum(rng.choices(phrases, zipf_weights, k=10), []), END_SYMBOL]
        for _ in range(300)
    ]
    sequences += [[*[7] * 200, END_SYMBOL]] * 30

    def iter_log_probs(symbols):
        for pos, symbol in enumerate(symbols):
            history = (END_SYMBOL, *symbols[:pos])[-4:]
            longest = next(
                history[start:] for start in range(5) if history[start:] in contexts
            )
            yield math.log10(contexts[longest][symbol])

    # The reference tree expects contiguous symbol IDs and uses the next ID for unseen symbols.
    vocab = sorted(
        {symbol for i, seq in enumerate(sequences) if i % 7 for symbol in seq}
    )
    reindexed = [
        [vocab.index(s) if s in vocab else len(vocab) for s in seq] for seq in sequences
    ]
    contexts = reference_suffix_tree(
        [seq for i, seq in enumerate(reindexed) if i % 7], 2e-3
    )
    assert max(map(len, contexts)) == 4

    monkeypatch.setattr(positions, "_BUCKET_POSITIONS", 2000)
    sequences_df = spark.createDataFrame(
        pa.table({"number": range(len(sequences)), "symbols": sequences})
    )
    held_out = col("number") % 7 == 0
    tree = SuffixTree.grow(
        sequences_df.repartition(3), min_divergence=2e-3, held_out=held_out
    )
    actual = [row.score for row in sorted(tree.score().collect())]
    assert np.allclose(
        actual, [sum(iter_log_probs(symbols)) for symbols in reindexed], rtol=0
    )
    bucket_sizes = (
        tree.dealt.packed.glom()
        .map(lambda parts: sum(p.size or 0 for p in parts))
        .collect()
    )
    assert sum(bucket_sizes) == sum(map(len, sequences)) and max(bucket_sizes) < 3000


def test_more_buckets_preserve_scores_without_row_explosion(
    spark, tree, chain, monkeypatch
):
    monkeypatch.setattr(positions, "_BUCKET_POSITIONS", len(chain.flatten()) // 40)
    sequences_df = spark.createDataFrame(pa.table({"symbols": chain}))
    scored_df = SuffixTree.grow(sequences_df, min_divergence=1e-3).score()
    actual, expected = (
        np.sort(df.collect(), axis=0) for df in (scored_df, tree.score())
    )
    assert np.allclose(actual, expected, rtol=0)
    assert max(
        get_output_row_counts(scored_df._jdf.queryExecution().executedPlan())
    ) == len(chain)


@pytest.mark.parametrize("max_depth", [1, 4])
def test_training_unpacks_positions_once_regardless_of_depth(
    spark, monkeypatch, max_depth
):
    unpacked_count = spark.sparkContext.accumulator(0)

    class CountedBucket(positions.Bucket):
        def __init__(self, *args):
            super().__init__(*args)
            unpacked_count.add(len(self.rows))

    monkeypatch.setattr(positions, "Bucket", CountedBucket)
    sequences = [[8, 1, 2, 3, 5, END_SYMBOL], [9, 1, 2, 3, 6, END_SYMBOL]] * 50
    tree = SuffixTree.grow(
        spark.createDataFrame(pa.table({"symbols": sequences})), max_depth
    )
    assert tree.depth == max_depth
    assert unpacked_count.value == sum(map(len, sequences))


def test_word_hashes_do_not_collide():
    # Synthetic words of each length that differ by one character, or only in length.
    words = [letter * size for letter in "a\0" for size in range(1, 43)]
    edge_chars = "b\0\x08\x0e\x1f!\x85\xa0\u3000"
    words += [
        "a" * i + char + "a" * (n - i)
        for n in range(42)
        for i in range(n)
        for char in edge_chars
    ]
    rng = random.Random(0)
    separators = [*" \t\n\v\f\r", " \r\n"]
    texts = [
        "".join(word + rng.choice(separators) for word in words),
        "",
        *words,
        " \t",
        " a",
        "",
    ]
    expected = [text.encode().split() for text in texts]

    hashes = hash_each_word(pa.array(["left out", *texts])[1:])
    assert hashes.sizes.tolist() == [len(tokens) for tokens in expected]
    pairs = set(
        zip((word for tokens in expected for word in tokens), hashes.values.tolist())
    )
    assert (
        len(pairs) == len(set(words)) == len(set(hashes.values.tolist()) - {END_SYMBOL})
    )
    assert hash_each_word(pa.array(["", " "])).sizes.tolist() == [0, 0]


@pytest.mark.parametrize(
    "among", [[], [0], [2**63 - 1], [5, 6, 7, 2**40, 2**62, 2**63 - 2]]
)
def test_find_hashes_handles_boundary_and_clustered_values(among):
    lookup_keys = [0, 4, 5, 7, 8, 2**40, 2**62 - 1, 2**62, 2**63 - 2, 2**63 - 1]
    indices = positions.find_hashes(np.array(lookup_keys), np.array(among, np.int64))
    assert indices.tolist() == [
        among.index(key) if key in among else -1 for key in lookup_keys
    ]


@pytest.mark.parametrize(
    ("room", "sent"), [(100, 100), (70, 70 + 30 * 20), (0, 100 * 20)]
)
def test_partial_aggregation_emits_buffered_keys_once_and_preserves_overflow(
    room, sent
):
    dtype = np.dtype([("key", int), ("times", int), ("half", float)])
    rng = random.Random(0)
    keys = [key for _ in range(20) for key in rng.sample(range(100), 100)]
    batches = np.split(
        np.array([(key << 33, 1, key / 2) for key in keys], dtype).repeat(2), 100
    )
    records = np.concatenate(list(positions.aggregate_batches(batches, dtype, room)))
    assert len(records) == sent
    expected = [(key << 33, 40, 20.0 * key) for key in range(100)]
    assert sorted(positions.add_up(records).tolist()) == expected


def test_scores_are_unchanged_when_task_buffer_overflows(
    spark, tree, chain, monkeypatch
):
    expected = collect_scores(spark, tree, chain)
    monkeypatch.setattr(positions, "_BUCKET_POSITIONS", len(chain.flatten()) // 20)
    monkeypatch.setattr(positions, "_RUNNING_ROWS", 300)
    assert np.allclose(collect_scores(spark, tree, chain), expected, rtol=0)


def test_rare_word_is_retained_as_distinct_context(spark):
    # The words in both bigrams share a suffix, and each has a frequency below 1 in 10,000 tokens.
    texts = [samples.generate_text(n, 1000, vocabulary=600) for n in range(100)]
    texts += ["sing ring", "king wing"] * 5
    docs = create_documents_df(spark, enumerate([*texts, "sing ring", "sing wing"]))
    scored_df = score_documents(docs, col("doc_id") >= len(texts))
    seen_bigram, unseen_bigram = scored_df.where("held_out").orderBy("doc_id").collect()
    assert seen_bigram.base_score == pytest.approx(unseen_bigram.base_score)
    assert seen_bigram.score > unseen_bigram.score + 3


def test_first_token_probabilities_sum_to_one(spark):
    training = ["the cat sat", "the dog sat the log", "the hat", "the fly"]
    # Every known word, one word representing all out-of-vocabulary words, and an empty text.
    held_out_texts = [*{word for text in training for word in text.split()}, "emu", ""]
    docs = create_documents_df(spark, enumerate(training + held_out_texts))
    scored_df = score_documents(docs, col("doc_id") >= len(training), max_depth=0)
    *word_probs, end_prob = (
        10**row.score for row in scored_df.where("held_out").orderBy("doc_id").collect()
    )
    assert sum(word_probs) / end_prob + end_prob == pytest.approx(1)


def test_counts_and_base_score_match_sql_and_tree_outperforms_unigram(
    spark, medium_folder
):
    scored_df = queries.suffix_tree_scores(spark, medium_folder)
    assert_matches_sql(scored_df.drop("score"), medium_folder, "$unigram_scores")
    tree_score, base_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0.95 * base_score < tree_score < 0


def test_word_order_affects_score(spark):
    texts = ["red fish swim fast", "blue birds fly high"] * 50
    docs = create_documents_df(
        spark, enumerate([*texts, "red fish swim fast", "fast swim fish red"])
    )
    scored_df = score_documents(docs, col("doc_id") >= len(texts))
    ordered_row, reversed_row = scored_df.where("held_out").orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < ordered_row.base_score < ordered_row.score


@pytest.mark.parametrize("broadcast_share", [0, 2])
def test_scores_edge_case_rows_with_broadcast_or_joined_counts(
    spark, as_if_large, broadcast_share
):
    rows = [
        (n, [*(text or "").encode().lower().split(), b""])
        for n, text in samples.make_edge_case_rows()
    ]
    counts = Counter(
        token for doc_id, tokens in rows if doc_id != 7 for token in tokens
    )
    docs = samples.with_conflicting_columns(
        create_documents_df(spark, samples.make_edge_case_rows())
    )
    actual = score_documents(
        docs, col("doc_id") == 7, broadcast_share=broadcast_share
    ).collect()

    def unigram_score(tokens):
        total = counts.total() + len(counts) + 1
        return round(
            sum(math.log10((counts[token] + 1) / total) for token in tokens), 3
        )

    assert all(-math.inf < row.score < 0 for row in actual)
    assert Counter((*row[:5], round(row.base_score, 3)) for row in actual) == Counter(
        (
            n,
            n == 7,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
            unigram_score(tokens),
        )
        for n, tokens in rows
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    (row,) = score_documents(
        create_documents_df(spark, {1: "two words"}), lit(True)
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, pytest.approx(3 * math.log10(0.5)))
