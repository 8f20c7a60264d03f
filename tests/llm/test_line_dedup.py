import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import samples
from tests.llm.samples import to_row_multiset, create_documents_df, generate_text
from tripstar.llm import patience, queries
from tripstar.llm.line_dedup import (
    MAX_RARE_DOC_FREQUENCY,
    remove_repeated_lines,
    find_repeated_blocks,
)

A, B, C, D, E = (generate_text(name, 12) for name in "ABCDE")


def common_blocks(earlier, later):
    return patience.common_blocks(
        patience.IndexedLines(earlier), patience.IndexedLines(later)
    )


def moved_blocks(earlier, later, aligned):
    return patience.moved_blocks(
        patience.IndexedLines(earlier), patience.IndexedLines(later), aligned
    )


def run_line_dedup(spark, lines_by_doc, **options):
    docs_df = create_documents_df(
        spark, {doc_id: "\n".join(lines) for doc_id, lines in lines_by_doc.items()}
    )
    rows = remove_repeated_lines(docs_df, **options).collect()
    return {doc_id: text.split("\n") if text else [] for doc_id, text in rows}


def test_unique_lines_anchor_the_alignment():
    assert common_blocks("a}b}c}", "b}x}c}") == [(2, 0, 2), (4, 4, 2)]
    assert common_blocks("abcxy", "xyabc") == [(0, 2, 3)]
    assert common_blocks("aaaa", "aaa") == [(0, 0, 3)]
    assert common_blocks("", "ab") == common_blocks("ab", "cd") == []


@settings(deadline=None, database=None)
@given(st.text("abcdefgh", max_size=25), st.text("abcdefgh", max_size=25))
def test_common_blocks_match_and_are_ordered_and_maximal(earlier, later):
    assert sum(block.length for block in common_blocks(later, later)) == len(later)
    prev_end = None
    for left, right, length in common_blocks(earlier, later):
        assert earlier[left : left + length] == later[right : right + length]
        assert prev_end is None or (
            left >= prev_end[0] and right >= prev_end[1] and (left, right) != prev_end
        )
        prev_end = left + length, right + length


@settings(deadline=None, database=None)
@given(st.text("abcdefgh", max_size=25), st.text("abcdefgh", max_size=25))
def test_aligned_and_moved_blocks_cover_common_lines_without_overlap(earlier, later):
    aligned = common_blocks(earlier, later)
    blocks = aligned + moved_blocks(earlier, later, aligned)
    for left, right, length in blocks:
        assert earlier[left : left + length] == later[right : right + length]
    positions = patience.get_later_positions(blocks)
    assert len(positions) == sum(block.length for block in blocks)
    assert {later[position] for position in positions} == set(earlier) & set(later)


def test_removes_reordered_and_repeated_blocks(spark):
    verse, chorus = (
        [f"{name}, line {n}" for n in range(4)] for name in ("verse", "chorus")
    )
    unique_lines = [generate_text(i, 12) for i in range(9)]
    lines_by_doc = {
        1: [*verse, *chorus, unique_lines[0], A, unique_lines[1], A, unique_lines[2]],
        2: [*chorus, unique_lines[3], *verse],
        3: [unique_lines[4], A, unique_lines[5]],
        4: [unique_lines[6], A, A, unique_lines[7], A, unique_lines[8], verse[0]],
    }
    expected = {
        1: lines_by_doc[1],
        2: [unique_lines[3]],
        3: unique_lines[4:6],
        4: [*unique_lines[6:], verse[0]],
    }
    assert run_line_dedup(spark, lines_by_doc) == expected


def test_block_count_stays_linear_when_digest_repeats_footer(spark):
    posts = {doc_id: f"{generate_text(doc_id, 12)}\n{A}" for doc_id in range(1500)}
    docs_df = create_documents_df(spark, posts | {1500: "\n".join(posts.values())})
    assert find_repeated_blocks(docs_df).count() < 5 * len(posts)


def test_removes_block_from_later_document_including_short_and_blank_lines(spark):
    lines_by_doc = {
        1: [A, "", "}", B, C],
        2: [D, f"  {A}\r", "", "}", B, E],
        3: [generate_text(3, 12), "", "}", generate_text(4, 12)],
        4: [A, "", "}", B, C],
    }
    assert run_line_dedup(spark, lines_by_doc) == {
        1: lines_by_doc[1],
        2: [D, E],
        3: lines_by_doc[3],
        4: [],
    }


def test_keeps_frequent_line_only_in_first_document(spark, as_if_large):
    lines_by_doc = {doc_id: [generate_text(doc_id, 12), A] for doc_id in range(3000)}
    expected = {doc_id: lines[:1] for doc_id, lines in lines_by_doc.items()} | {
        0: lines_by_doc[0]
    }
    assert run_line_dedup(spark, lines_by_doc) == expected


def test_deduplicates_long_document_overlapping_many_short_documents(spark):
    posts = {
        doc_id: [generate_text(str(doc_id), 12), ""]
        for doc_id in range(-2000, 2000)
        if doc_id
    }
    digest = [line for post in posts.values() for line in post]
    expected_posts = {
        doc_id: lines if doc_id < 0 else [] for doc_id, lines in posts.items()
    }
    assert run_line_dedup(spark, posts | {0: digest}) == expected_posts | {
        0: digest[4000:]
    }


def test_removes_block_whose_lines_first_occur_in_separate_documents(spark):
    menu = [f"menu entry {i}" for i in range(4)]
    footer = [A, "top"]
    lines_by_doc = {
        doc_id: [generate_text(doc_id, 12), line]
        for doc_id, line in enumerate(menu + footer)
    }
    pages = {
        n: [*menu, generate_text(n, 12)] if n % 2 else [generate_text(n, 12), *footer]
        for n in range(10, 40)
    }
    expected = (
        lines_by_doc
        | pages
        | {doc_id: [generate_text(doc_id, 12)] for doc_id in range(12, 40)}
    )
    # On the first page with the footer, only the long line is removed, as an earlier document contains it.
    expected[10] = [generate_text(10, 12), "top"]
    assert run_line_dedup(spark, lines_by_doc | pages) == expected


@pytest.mark.parametrize("rare_holders", [MAX_RARE_DOC_FREQUENCY, 40])
def test_matches_brute_force_pairwise_alignment(spark, as_if_large, rare_holders):
    def filter_long_blocks(later, blocks):
        return [
            b for b in blocks if len("".join(later[b.later_start :][: b.length])) >= 40
        ]

    rng = random.Random(5)
    lines = [generate_text(i, rng.randint(1, 9)) for i in range(25)] + [""]
    lines_by_doc = {
        doc_id: [*rng.choices(lines, k=8), f"end {doc_id}"] for doc_id in range(40)
    }
    expected = {}
    for doc_id, later in lines_by_doc.items():
        removed_positions = set()
        for earlier in map(lines_by_doc.get, range(doc_id)):
            aligned = filter_long_blocks(later, common_blocks(earlier, later))
            moved = filter_long_blocks(later, moved_blocks(earlier, later, aligned))
            removed_positions |= patience.get_later_positions(aligned + moved)
            removed_positions |= {
                i for i, line in enumerate(later) if len(line) >= 40 and line in earlier
            }
        expected[doc_id] = [
            line for i, line in enumerate(later) if i not in removed_positions
        ]
    assert expected != lines_by_doc
    assert run_line_dedup(spark, lines_by_doc, rare_holders=rare_holders) == expected


def test_handles_edge_case_rows(spark):
    many_lines = "\n".join(generate_text(i, 3) for i in range(30_000))
    duplicate_rows = [(200, generate_text("repeated", 30))] * 2 + [
        (201, generate_text("second", 30)),
        (203, many_lines),
    ]
    unchanged_rows = [
        *samples.make_edge_case_rows(),
        (None, generate_text("first", 30)),
        (202, many_lines),
    ]
    docs_df = samples.with_conflicting_columns(
        create_documents_df(spark, unchanged_rows + duplicate_rows)
    )
    result_df = remove_repeated_lines(docs_df, count_as="count")
    assert result_df.columns == docs_df.columns
    assert to_row_multiset(result_df, "doc_id", "text", "count") == Counter(
        [(*row, 0) for row in unchanged_rows]
        + [(200, "", 1)] * 2
        + [(201, "", 1), (203, "", 30_000)]
    )


def test_query_empties_duplicates_and_keeps_long_lines_only_in_first_document(
    spark, medium_folder
):
    original_texts = dict(
        sorted(samples.read_rows(medium_folder, "documents", "doc_id", "text"))
    )
    result_df = queries.deduplicated_lines(spark, medium_folder).select(
        "doc_id", "text"
    )
    deduplicated_texts, seen_texts, seen_lines = dict(result_df.collect()), set(), set()
    for doc_id, text in original_texts.items():
        original_lines = {line.strip() for line in text.split("\n")}
        retained_lines = {
            line.strip() for line in deduplicated_texts[doc_id].split("\n")
        }
        assert original_lines - seen_lines <= retained_lines
        assert all(len(line) < 40 for line in retained_lines & seen_lines)
        assert (
            text not in seen_texts or len(text) < 60 or deduplicated_texts[doc_id] == ""
        )
        seen_texts.add(text)
        seen_lines |= original_lines
