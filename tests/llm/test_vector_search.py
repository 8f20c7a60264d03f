import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.compare import assert_matches_sql
from tests.llm.samples import to_row_multiset, with_conflicting_columns
from tripstar.llm import queries
from tripstar.llm.vector_search import build_approximation_file, quantize_vectors, top_k


def table(spark, rows, element_type=pa.int64()):
    ids, vectors = zip(*rows)
    vector_array = pa.array(vectors, pa.list_(element_type))
    columns = {"vec_id": pa.array(ids, pa.int64()), "vector": vector_array}
    return spark.createDataFrame(pa.table(columns))


def reference_top_k(rows, query_rows, k):
    neighbors = Counter()
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            neighbors[query_id, rank, vec_id, -negated_score] += 1
    return neighbors


def test_query_matches_sql(spark, medium_folder):
    result_df = queries.nearest_vectors(spark, medium_folder)
    assert_matches_sql(result_df, medium_folder, "$nearest_vectors")


@pytest.mark.parametrize(("largest", "cell_bits"), [(2, 8), (1000, 1), (2**28, 4)])
def test_matches_brute_force_with_ties_coarse_cells_and_large_values(
    spark, as_if_large, largest, cell_bits
):
    rng = random.Random(largest)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(5)]) for n in range(-50, 350)
    ]
    rows += [(n, [largest] * 5) for n in range(350, 550)] + [(550, [0] * 5)]
    result_df = top_k(
        table(spark, rows), table(spark, rows[::20]), 3, cell_bits, block_rows=40
    )
    assert to_row_multiset(result_df, "*") == reference_top_k(rows, rows[::20], 3)


def test_scans_all_candidates_that_share_the_same_cells(spark):
    rows = [(n, [n]) for n in range(3000)]
    result_df = top_k(table(spark, rows), table(spark, rows[1:2]), k=5, cell_bits=1)
    assert to_row_multiset(result_df, "*") == reference_top_k(rows, rows[1:2], 5)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [-1, 5, 0, 7])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [-2]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows))
    assert to_row_multiset(top_k(vectors_df, vectors_df, 5), "*") == reference_top_k(
        valid_rows, valid_rows, 5
    )


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf], []]
    quantized_df = quantize_vectors(
        table(spark, enumerate(vectors), pa.float32()), "vector", 256
    )
    assert dict(quantized_df.collect()) == {0: [128, -1], 5: []}


def test_cells_are_bit_packed(spark):
    vectors_df = table(spark, [(n, [n] * 16) for n in range(100)]).coalesce(1)
    (block,) = build_approximation_file(
        vectors_df, cell_bits=3, block_rows=1000
    ).collect()
    assert len(block.cells) == 100 * 16 * 3 // 8


def test_raises_when_scores_could_overflow(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**41])])
    with pytest.raises(PythonException, match="may not fit"):
        top_k(vectors_df, vectors_df, 1)
