import random
import re
from collections import Counter
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tests.llm.samples import to_row_multiset, create_documents_df, generate_text
from tripstar.llm import decontamination, queries
from tripstar.llm.decontamination import (
    summarize_contamination,
    drop_contaminated,
    find_leaks,
)
from tripstar.llm.tiling import greedy_tiles


def reference_greedy_tiles(pattern, text, min_length):
    """Compute greedy string tiling by brute force, rescanning all position pairs for each tile."""
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(left, right):
        pairs = enumerate(
            zip([*pattern[left:], None], [*text[right : right + len(pattern)], None])
        )
        return next(offset for offset, (a, b) in pairs if a is None or a != b)

    while True:
        starts = product(range(len(pattern)), range(len(text)))
        starts = [
            (left, right) for left, right in starts if pattern[left] == text[right]
        ]
        left, right = max(
            starts, key=lambda start: match_length(*start), default=(0, 0)
        )
        if (length := match_length(left, right)) < min_length:
            return tiles
        tiles.append((left, right, length))
        pattern[left : left + length] = text[right : right + length] = [None] * length


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 1), max_size=50),
    st.lists(st.sampled_from([0, 0, 0, 1, 1, None]), max_size=60),
    st.integers(1, 5),
)
def test_greedy_tiles_match_reference(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == reference_greedy_tiles(
        pattern, text, min_length
    )


def test_leaks_match_all_pairs_tiling(spark, as_if_large):
    items = {i: generate_text(i, 8 + i, vocabulary=4) for i in range(12)}
    texts = {i: generate_text(f"d{i}", 3 * i, vocabulary=4) for i in range(40)}
    expected = Counter()
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            tiles = reference_greedy_tiles(item.split(), text.split(), 4)
            if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5:
                expected[doc_id, item_id, coverage, tuple(tiles)] += 1
    leaks = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    ).collect()
    assert 20 < len(expected) < 400
    assert (
        Counter((*row[1:4], tuple(map(tuple, row.tiles))) for row in leaks) == expected
    )


def test_flags_reordered_and_reformatted_item_but_not_short_excerpts(spark):
    words = generate_text("item", 40).split()
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    random.Random(0).shuffle(chunks)
    texts = {
        1: f"{generate_text(1, 300_000)} " + "; and so,\n".join(chunks).upper(),
        2: " ".join([generate_text(2, 50), *words[:19]]),
        3: " ".join(words[:10] * 8),
        4: " ".join(words[:20]),
    }
    docs = create_documents_df(spark, texts)
    summary_df = summarize_contamination(
        docs, find_leaks(docs, create_benchmark_df(spark, {7: " ".join(words)}))
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        (1, True, 1, 7, 1.0, 8),
        (2, False, 0, None, 0.0, 0),
        (3, False, 0, None, 0.0, 0),
        (4, True, 1, 7, 0.5, 1),
    ]


def test_boilerplate_phrase_produces_no_candidate_pairs(spark, monkeypatch):
    phrase = generate_text("phrase", 12)
    pair_counts = []
    items = {i: f"{phrase} {generate_text(i, 20)}" for i in range(50)}
    texts = {i: f"{generate_text(i, 20)} {phrase}" for i in range(50, 99)} | {
        1: items[7]
    }
    original_shared_seeds = decontamination._shared_seeds

    def shared_seeds_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_shared_seeds(pairs, *args)

    monkeypatch.setattr(decontamination, "_shared_seeds", shared_seeds_spy)
    leaks = find_leaks(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert pair_counts == [1] and to_row_multiset(
        leaks, "doc_id", "item_id", "coverage"
    ) == {(1, 7, 1.0): 1}


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    docs = samples.with_conflicting_columns(
        create_documents_df(spark, samples.make_edge_case_rows())
    )
    duplicate_text, shared_id_text, null_id_text = (
        generate_text(seed, 30) for seed in ("repeated", "second", "nameless")
    )
    items = [
        (2, duplicate_text),
        (1, duplicate_text),
        (None, shared_id_text),
        (3, null_id_text),
        (4, None),
        (5, "one"),
    ]
    items = samples.with_conflicting_columns(create_benchmark_df(spark, items))

    summary_df = summarize_contamination(docs, find_leaks(docs, items))
    assert summary_df.count() == docs.count()
    assert to_row_multiset(
        summary_df.where("contaminated"), "doc_id", "item_id", "n_items"
    ) == Counter([(100, 1, 1), (100, 1, 1), (101, None, 1), (None, 3, 1)])
    clean_df = drop_contaminated(docs, items)
    expected = [
        row
        for row in samples.make_edge_case_rows()
        if row[1] not in (duplicate_text, shared_id_text, null_id_text)
    ]
    assert clean_df.columns == docs.columns and to_row_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(expected)


def test_query_flags_documents_containing_a_benchmark_item(spark, medium_folder):
    def normalize(text):
        return re.sub(r"\W+", " ", text.lower()).strip()

    items = [
        normalize(text)
        for (text,) in samples.read_rows(medium_folder, "benchmark", "text")
    ]
    texts = dict(samples.read_rows(medium_folder, "documents", "doc_id", "text"))
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).count, items))
    }
    flagged = (
        queries.benchmark_contamination(spark, medium_folder)
        .where("contaminated")
        .collect()
    )
    assert expected_ids and expected_ids <= {row.doc_id for row in flagged}
    assert len(flagged) <= 1.25 * len(expected_ids)
