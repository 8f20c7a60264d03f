"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two fingerprints
within the Hamming radius agree on all bits of at least one mask, so no pair is missed.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    size,
)
from xxhash import xxh64_intdigest

from tripstar.llm.arrays import RaggedArray
from tripstar.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tripstar.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    sanitize_text,
    exclude_documents,
)
from tripstar.llm.workers import Batches, apply_in_chunks, map_batches, pieces
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize, materialize_with_metrics

_FINGERPRINT_BITS = 64
_SHINGLE_SEED = 42
_VOTES_PER_CHUNK = 2**16
_MEMBERS_PER_CHUNK = 2**14


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, by bitwise majority vote of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    forms a single shingle. Ties resolve to 0, so null or blank text has a fingerprint of zero.
    """
    return apply_in_chunks(
        partial(_compute_fingerprints, shingle_words), sanitize_text(text), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 512,
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component
    id is the smallest ``doc_id`` in the connected component. All texts without words share a
    component, and duplicate rows get identical results. Rows with a null id are connected as
    usual, but the component id is null only if all its ids are null. ``max_bucket`` limits the
    work per task and does not affect the result.
    """
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select(document_key(docs).alias(DOCUMENT_KEY), "doc_id", fingerprint)
    )
    distinct_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, max_bucket)
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    assignments = join_lookups(
        with_roots, Lookup(component_ids, ["root"]), row_id="fingerprint"
    )
    assignments = materialize(assignments.select("fingerprint", "component_id"))
    return join_lookups(
        hashed_docs, Lookup(assignments, ["fingerprint"]), row_id=DOCUMENT_KEY
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, groups.where(~col("doc_id").eqNullSafe(col("component_id")))
    )


def build_covering_masks(free_bits: int, radius: int) -> list[int]:
    """Build masks over ``free_bits`` so that, for any ``radius`` positions, one excludes them all.

    Each position is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` contains the
    positions whose vector has an odd dot product with ``v``. Any ``radius`` vectors are orthogonal
    to some ``v``.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    positions = [
        position for position in range(_FINGERPRINT_BITS) if free_bits >> position & 1
    ]
    assigned = {
        position: vectors[index % len(vectors)]
        for index, position in enumerate(positions)
    }
    return [
        sum(
            1 << position
            for position, bit_vector in assigned.items()
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return ``EDGE_SCHEMA`` edges with the same connectivity as all pairs within ``radius``.

    Buckets with more than ``max_bucket`` fingerprints are not compared pairwise. They are split
    with new covering masks over the bits their mask leaves free. Each level halves the free bits,
    so buckets become small after a few levels.
    """
    if max_bucket < 2**radius:
        raise ValueError(f"a bucket must hold at least {2**radius} fingerprints")
    members = distinct_fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    )
    masks, edge_dfs = [0], []
    while masks:
        keyed = _refine_buckets(members, masks, radius)
        bucket_sizes = keyed.groupBy("mask", "key").count()
        oversized, metrics = materialize_with_metrics(
            bucket_sizes.where(col("count") > max_bucket), masks=collect_set("mask")
        )
        masks = metrics["masks"]
        if masks:
            flagged = join_lookups(
                keyed, Lookup(oversized, ["mask", "key"]), row_id="fingerprint"
            )
            keyed = flagged.where(col("count").isNull())
            members = flagged.where(col("count").isNotNull()).select(
                "fingerprint", "mask"
            )
            members = materialize(members.distinct())
        buckets = keyed.groupBy("mask", "key").agg(
            collect_list("fingerprint").alias("members")
        )
        candidates = buckets.where(size("members") > 1).select("members")
        edge_dfs.append(
            map_batches(candidates, partial(_link_bucket_members, radius), EDGE_SCHEMA)
        )
    return materialize(reduce(DataFrame.union, edge_dfs))


def _refine_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each member to one bucket per covering mask over its current mask's free bits."""
    map_entries = []
    for mask in masks:
        covering_masks = np.array(build_covering_masks(~mask, radius), np.uint64).view(
            np.int64
        )
        map_entries += [lit(mask).cast("long"), lit(covering_masks | mask)]
    exploded = members.withColumn("mask", explode(create_map(map_entries)[col("mask")]))
    return exploded.withColumn("key", col("mask").bitwiseAND(col("fingerprint")))


def _link_bucket_members(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in pieces(batch["members"], _MEMBERS_PER_CHUNK):
            buckets = RaggedArray.of_lists(batch["members"][chunk])
            remaining, matched_pairs = buckets.remaining(), []
            for offset in range(1, remaining.max() + 1):
                indices = np.flatnonzero(remaining >= offset)
                pairs = buckets.values[np.stack([indices, indices + offset])]
                distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                matched_pairs.append(pairs[:, distances <= radius])
            yield build_star_edges(*np.hstack(matched_pairs))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
        )
        chunks = np.array_split(hashes, len(hashes) // _VOTES_PER_CHUNK + 1)
        bits = (
            np.unpackbits(chunk.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
            for chunk in chunks
        )
        set_bit_counts = sum(chunk.sum(axis=0, dtype=np.uint32) for chunk in bits)
        majority_bits[row] = set_bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))
