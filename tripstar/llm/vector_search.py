"""Exact top-k inner product search using a vector approximation file (VA-file).

Based on Weber, Schek and Blott (1998). Each component is quantized to a cell index of a few bits.
Scanning the approximations gives a lower and an upper bound on every score. Exact vectors are then
read by descending upper bound (ascending minimum distance) until no remaining vector can displace
a query's k-th result. Only the approximations are compared against every query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bitwise_not,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from tripstar.llm.arrays import RaggedArray
from tripstar.llm.workers import Batches, rebatch, map_batches
from tripstar.operators.grouping import top_per_group
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize, materialize_with_metrics

_QUERIES_PER_BLOCK = 1024
_SCORES_PER_CHUNK = 2**20
_QUERY_BLOCK_COLUMNS = ["query_ids", "floors", "queries"]
_GROWTH_FACTOR = 8
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_CANDIDATES_SCHEMA = "query_id long, vec_id long, floor long, bound long"


def quantize_vectors(df: DataFrame, vector_col: str, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall(vector_col, lambda x: F.abs(x) < math.inf)
    scaled = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    return df.where(is_finite).select("vec_id", scaled.alias("vector"))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    cell_bits: int = 6,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``, and may be of any size. Ties go to the
    smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all
    are returned. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors, including empty ones, are zero-padded. Fails if a
    score could overflow a long. ``cell_bits`` and ``block_rows`` affect only performance.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive, and a cell takes 1 to 8 bits")
    queries = materialize(_deduplicate_by_id(queries).toDF("query_id", "query"))
    # Only the first k identical vectors can be results. Keep one extra in case of a self-match.
    vectors = top_per_group(
        _deduplicate_by_id(vectors), ["vector"], ["vec_id"], k + 1, "copy"
    )
    vectors = materialize(vectors.drop("copy"))

    candidates = _scan_for_candidates(
        build_approximation_file(vectors, cell_bits, block_rows), queries, k, cell_bits
    )
    return _refine_candidates(candidates, vectors, queries, k)


def build_approximation_file(
    vectors: DataFrame, cell_bits: int, block_rows: int
) -> DataFrame:
    """Return one row per vector block, with its ``ids``, bit-packed ``cells`` and cell ranges.

    Cells are approximately equal-frequency bins, computed per block and dimension.
    """
    quantize_blocks = partial(_quantize_blocks, cell_bits, block_rows)
    schema = "ids array<long>, cells binary, lows array<long>, highs array<long>"
    return map_batches(vectors, quantize_blocks, schema)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_df = df.where(col("vec_id").isNotNull() & forall("vector", isnotnull))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("vector").cast("array<long>").alias("vector"))


def _scan_for_candidates(
    cells: DataFrame, queries: DataFrame, k: int, cell_bits: int
) -> DataFrame:
    """Return the query-vector pairs that the approximations cannot prune, with both score bounds.

    The file is scanned in rounds, each about eight times as large as the last. A query starts a
    round with a threshold (``floor``) that k vectors are already guaranteed to reach, so it gains
    a roughly constant number of candidates per round rather than per block.
    """
    cells, metrics = materialize_with_metrics(cells, blocks=count("*"))
    num_rounds = max(math.ceil(math.log(max(metrics["blocks"], 1), _GROWTH_FACTOR)), 1)
    bucket = pmod(xxhash64(col("ids")[0]), lit(_GROWTH_FACTOR ** (num_rounds - 1)))
    round_queries = queries.withColumn("floor", lit(_EXCLUDED_SCORE))
    candidates = None
    scan_blocks = partial(_scan_blocks, k, cell_bits)
    for round_index in range(num_rounds):
        if candidates is not None:
            top_candidates = top_per_group(
                candidates, ["query_id"], [desc("floor")], k, "rank"
            )
            thresholds = top_candidates.where(col("rank") == k).select(
                "query_id", "floor"
            )
            round_queries = queries.join(thresholds, "query_id", "left")
        blocks = cells.where(
            bucket.between(
                _GROWTH_FACTOR**round_index // _GROWTH_FACTOR,
                _GROWTH_FACTOR**round_index - 1,
            )
        )
        scanned = materialize(
            map_batches(
                _cross_join_blocks(blocks, round_queries),
                scan_blocks,
                _CANDIDATES_SCHEMA,
            )
        )
        candidates = scanned if candidates is None else candidates.union(scanned)
    return candidates.drop("floor")


def _cross_join_blocks(cells: DataFrame, queries: DataFrame) -> DataFrame:
    """Cross join cell blocks with query blocks, partitioned over a square grid of tasks."""

    def pack_queries(batches: Batches) -> Batches:
        for batch in rebatch(batches, _QUERIES_PER_BLOCK):
            ids = batch["query_id"].to_numpy()
            matrix = _as_matrix(batch["query"])
            thresholds = batch["floor"].fill_null(_EXCLUDED_SCORE).to_numpy()
            yield pa.record_batch(
                [[ids], [thresholds], [matrix.ravel()]], _QUERY_BLOCK_COLUMNS
            )

    def add_grid_keys(
        blocks: DataFrame, ids_col: str, hash_col: str, replica_col: str
    ) -> DataFrame:
        blocks = blocks.withColumn(hash_col, pmod(F.hash(ids_col), lit(grid_size)))
        return blocks.withColumn(
            replica_col, explode(sequence(lit(0), lit(grid_size - 1)))
        )

    grid_size = math.isqrt(
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = ", ".join(f"{name} array<long>" for name in _QUERY_BLOCK_COLUMNS)
    # Which rows form a block depends on the task, so materialize blocks before replicating them.
    packed = materialize(map_batches(queries, pack_queries, schema))
    cell_blocks = add_grid_keys(cells, "ids", "x", "y")
    query_blocks = add_grid_keys(packed, "query_ids", "y", "x")
    return cell_blocks.join(query_blocks, ["x", "y"]).drop("x", "y")


def _refine_candidates(
    candidates: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Compute exact scores by descending upper bound and return the top ``k`` per query.

    Each round scores eight times as many candidates as the last. Once that exceeds Spark's window
    group limit threshold, ranking would shuffle all of a query's candidates to one task, so all
    remaining candidates are scored instead.
    """
    lookups = Lookup(vectors, ["vec_id"]), Lookup(queries, ["query_id"])
    top_results, limit = None, 4 * k
    while True:
        selected = candidates
        if limit <= _WINDOW_GROUP_LIMIT_THRESHOLD:
            selected = top_per_group(
                candidates, ["query_id"], [desc("bound"), "vec_id"], limit, "place"
            )
        selected = materialize(selected.select("query_id", "vec_id"))
        scored = join_lookups(selected, *lookups, row_id="query_id")
        scored = scored.select("query_id", "vec_id", _inner_product().alias("score"))
        combined = (
            scored if top_results is None else scored.union(top_results.drop("rank"))
        )
        top_results = top_per_group(
            combined, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        top_results = materialize(top_results)

        kth_result = top_results.where(col("rank") == k).select(
            "query_id", _ranking_key("score").alias("to_beat")
        )
        eligible = candidates.join(kth_result, "query_id").where(
            _ranking_key("bound") > col("to_beat")
        )
        candidates = eligible.drop("to_beat").join(
            selected, ["query_id", "vec_id"], "left_anti"
        )
        candidates, metrics = materialize_with_metrics(candidates, count=count("*"))
        if not metrics["count"]:
            return top_results.select("query_id", "rank", "vec_id", "score")
        limit *= _GROWTH_FACTOR


def _ranking_key(score_col: str) -> Column:
    return array(col(score_col), bitwise_not("vec_id"))


def _inner_product() -> Column:
    products = zip_with("vector", "query", lambda x, y: x * y)
    return aggregate(
        array_compact(products), lit(0).cast("long"), lambda acc, x: acc + x
    )


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    vectors = RaggedArray.of_lists(lists)
    matrix = np.zeros((len(lists), max(vectors.sizes.max(), 1)), np.int64)
    matrix[vectors.owners(), vectors.positions()] = vectors.values
    return matrix


def _quantize_blocks(cell_bits: int, block_rows: int, batches: Batches) -> Batches:
    for batch in rebatch(batches, block_rows):
        batch = batch.sort_by("vec_id")
        matrix = _as_matrix(batch["vector"])
        lows = np.sort(matrix, axis=0)[
            np.arange(2**cell_bits) * len(matrix) >> cell_bits
        ].T
        cells = np.empty(matrix.shape, np.uint8)
        highs = lows.copy()
        for dimension, values in enumerate(matrix.T):
            cells[:, dimension] = (
                np.searchsorted(lows[dimension], values, side="right") - 1
            )
            np.maximum.at(highs[dimension], cells[:, dimension], values)
        bits = np.unpackbits(
            cells.reshape(-1, 1), axis=1, count=cell_bits, bitorder="little"
        )
        ids = batch["vec_id"].to_numpy()
        packed = np.packbits(bits).tobytes()
        yield pa.record_batch(
            {
                "ids": [ids],
                "cells": [packed],
                "lows": [lows.ravel()],
                "highs": [highs.ravel()],
            }
        )


def _scan_blocks(k: int, cell_bits: int, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            ids, lows, highs, query_ids, thresholds, queries = (
                row[name].values.to_numpy()
                for name in ("ids", "lows", "highs", *_QUERY_BLOCK_COLUMNS)
            )
            dimensions = len(lows) >> cell_bits
            packed = np.frombuffer(row["cells"].as_buffer(), np.uint8)
            bits = np.unpackbits(packed, count=len(ids) * dimensions * cell_bits)
            cells = np.packbits(
                bits.reshape(len(ids), dimensions, -1), axis=2, bitorder="little"
            )
            queries = queries.reshape(len(query_ids), -1)[:, :dimensions]
            indices = (cells[:, :, 0] + (np.arange(dimensions) << cell_bits))[
                :, : queries.shape[1]
            ]
            yield from _select_block_candidates(
                k, query_ids, thresholds, queries, ids, lows[indices], highs[indices]
            )


def _select_block_candidates(
    k: int,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> Batches:
    """Yield a block's vectors, in id order, whose bounds do not rule out a query's top ``k``."""
    max_magnitude = max(-float(lows.min()), float(highs.max()))
    max_intermediate = (
        4 * max_magnitude * max(np.abs(queries.astype(float)).sum(axis=1).max(), 1)
    )
    if max_intermediate >= 2**63:
        raise OverflowError("inner products of these vectors may not fit a long")
    # Doubles multiply far faster than longs, and are exact up to 2**53.
    dtype = np.float64 if max_intermediate < 2**53 else np.int64
    doubled_midpoints = (highs + lows).T.astype(dtype)
    widths = (highs - lows).T.astype(dtype)

    step = max(_SCORES_PER_CHUNK // len(ids), 1)
    for start in range(0, len(queries), step):
        chunk_query_ids = query_ids[start : start + step]
        query_chunk = queries[start : start + step].astype(dtype)
        center = (query_chunk @ doubled_midpoints).astype(np.int64)
        margin = (abs(query_chunk) @ widths).astype(np.int64)
        lower = (center - margin) >> 1
        upper = (center + margin) >> 1
        is_self_match = chunk_query_ids[:, None] == ids
        lower[is_self_match] = _EXCLUDED_SCORE

        kth_index = max(len(ids) - k, 0)
        kth_lower = np.partition(lower, kth_index, axis=1)[:, [kth_index]]
        tie_break_rank = np.cumsum(lower >= kth_lower, axis=1) - (lower >= kth_lower)
        is_candidate = (upper > kth_lower) | (
            (upper == kth_lower) & (tie_break_rank < k)
        )
        pairs = np.nonzero(
            is_candidate
            & ~is_self_match
            & (upper >= thresholds[start : start + step, None])
        )
        columns = [chunk_query_ids[pairs[0]], ids[pairs[1]], lower[pairs], upper[pairs]]
        yield pa.record_batch(columns, ["query_id", "vec_id", "floor", "bound"])
