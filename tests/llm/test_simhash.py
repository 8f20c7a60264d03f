import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from tests.llm import samples
from tests.llm.samples import to_row_multiset, create_documents_df, generate_text
from tripstar.llm import queries, simhash
from tripstar.llm.components import connected_components


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [
        words
    ] * bool(words)
    hash_counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def reference_components(fingerprints, radius):
    """Map each fingerprint to its connected component using all-pairs Hamming distance."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_rows(rows):
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components({fp for _, fp in hashed_rows}, 3)
    rows_with_id = [(doc_id, fp) for doc_id, fp in hashed_rows if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in hashed_rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits(radius):
    masks = simhash.build_covering_masks(2**64 - 1, radius)
    assert min(mask.bit_count() for mask in masks) >= 30
    for positions in combinations(range(64), radius):
        differing_bits = sum(1 << position for position in positions)
        assert not all(mask & differing_bits for mask in masks)


def test_query_matches_brute_force_pairwise_comparison(spark, medium_folder):
    rows = expected_rows(
        samples.read_rows(medium_folder, "documents", "doc_id", "text")
    )
    expected = Counter(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in rows
    )
    assert (
        to_row_multiset(queries.simhash_groups(spark, medium_folder), "*") == expected
    )


def test_oversized_buckets_preserve_connectivity(spark, as_if_large):
    rng = random.Random(1)
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(36), 4)) for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    roots_df = connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, radius=3, max_bucket=8)
    )
    expected = {
        fp: min(component)
        for fp, component in reference_components(fingerprints, 3).items()
    }
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_of_long_chain_and_star_centered_on_max_id(
    spark, as_if_large
):
    chain = random.Random(2).sample(range(3000), 3000)
    edges = [*zip(chain, chain[1:]), *((9000, leaf) for leaf in range(5000, 7000))]
    random.Random(3).shuffle(edges)
    edge_table = pa.table(list(map(list, zip(*edges))), ["node", "root"])
    roots = dict(connected_components(spark.createDataFrame(edge_table)).collect())
    star_roots = dict.fromkeys([*range(5001, 7000), 9000], 5000)
    assert roots == dict.fromkeys(range(1, 3000), 0) | star_roots


def test_handles_edge_case_rows(spark):
    docs_df = samples.with_conflicting_columns(
        create_documents_df(spark, samples.make_edge_case_rows())
    )
    result_df = simhash.find_near_duplicate_groups(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    unsigned_rows = Counter(
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in result_df.collect()
    )
    assert unsigned_rows == Counter(expected_rows(samples.make_edge_case_rows()))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (4, text + " more"),
        (None, text),
        (9, generate_text(2, 3000)),
    ]
    docs_df = samples.with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_multiset(deduplicated_df, "doc_id") == Counter([(3,), (9,)])
