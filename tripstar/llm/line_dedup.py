"""Deduplicate blocks of lines across documents using pairwise alignment.

Documents that share a line or a run of lines are aligned with patience diff. Common blocks are
removed from the later document, including moved blocks that the alignment skips. Alignment uses
only line hashes; the text is shuffled once, to delete the duplicate lines.
"""

from functools import partial
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tripstar.llm.arrays import RaggedArray
from tripstar.llm.documents import DOCUMENT_KEY, document_key
from tripstar.llm.patience import (
    Block,
    IndexedLines,
    common_blocks,
    get_later_positions,
    moved_blocks,
)
from tripstar.llm.workers import Batches, map_batches
from tripstar.operators.lookup import Lookup, join_lookups
from tripstar.sources.scratch import materialize

MIN_BLOCK_CHARS = 40
MAX_RARE_DOC_FREQUENCY = 8

_BATCH_LINES = 2**11


def find_repeated_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQUENCY,
) -> DataFrame:
    """Return one row per repeated block: ``DOCUMENT_KEY``, ``earlier_id``, ``start``, ``length``.

    Earlier means a smaller ``doc_id``. ``DOCUMENT_KEY`` identifies the later document, and
    ``start`` is a zero-based line position in it. Lines are split on line feeds and trimmed before
    comparison. A block needs at least ``min_block_chars`` characters, so that short lines that
    match by chance are ignored.

    A line is rare if it occurs in at most ``rare_holders`` documents, in which case all pairs of
    them are aligned. Documents sharing a more frequent line are aligned with the first document
    that contains it, so the pair count is linear in the number of lines and large groups of
    duplicates are still found. The same applies to each minimal run of lines that forms a block,
    since the first documents containing its individual lines may all lack the full run. Blank
    lines alone produce no candidate pairs.

    Rows with a null id or text are ignored. Rows with the same id are not aligned with each other,
    and duplicate rows count once.
    """
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\r\f\v"))
    )
    hashed_docs = docs.where(col("doc_id").isNotNull() & col("text").isNotNull())
    hashed_docs = hashed_docs.select(
        document_key(docs).alias(DOCUMENT_KEY), "doc_id", trimmed_lines.alias("lines")
    )
    hashed_docs = hashed_docs.select(
        DOCUMENT_KEY,
        "doc_id",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: F.length(line)).alias("sizes"),
    )
    hashed_docs = materialize(hashed_docs.distinct())

    def build_lookup(side: str) -> Lookup:
        hashed_doc = struct(DOCUMENT_KEY, "hashes", "sizes")
        return Lookup(
            hashed_docs.select("doc_id", hashed_doc).toDF(f"{side}_id", side),
            [f"{side}_id"],
        )

    # Group pairs by the longer document, so that its lines are indexed only once per batch.
    pairs = _batch_pairs(
        materialize(_find_overlapping_pairs(hashed_docs, min_block_chars, rare_holders))
    )
    shorter_docs = join_lookups(
        pairs, build_lookup("shorter"), row_id="longer_id"
    ).groupBy("longer_id", "batch")
    shorter_docs = materialize(
        shorter_docs.agg(collect_list("shorter").alias("shorter"))
    )
    paired_docs = join_lookups(
        shorter_docs, build_lookup("longer"), row_id="batch"
    ).select("longer", "shorter")
    schema = hashed_docs.select(
        DOCUMENT_KEY, col("doc_id").alias("earlier_id")
    ).schema.toDDL()
    return map_batches(
        paired_docs,
        partial(_align_document_pairs, min_block_chars),
        f"{schema}, start int, length int",
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQUENCY,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the blocks found by ``find_repeated_blocks`` from ``text``.

    All rows and columns of ``docs`` are preserved. A full duplicate is left with empty text, and
    null text stays null. The first document containing a line always keeps it. A line of at least
    ``min_block_chars`` characters is removed everywhere it occurs in later documents. If given,
    ``count_as`` names a column to add or overwrite with the number of deleted lines.
    """
    blocks = find_repeated_blocks(docs, min_block_chars, rare_holders)
    start = col("start")
    positions = blocks.select(
        DOCUMENT_KEY, explode(sequence(start, start + col("length") - 1))
    )
    deletions = materialize(
        positions.groupBy(DOCUMENT_KEY).agg(collect_set("col").alias("deleted"))
    )

    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    rows = docs.select(document_key(docs).alias(DOCUMENT_KEY), struct("*").alias("row"))
    row = col("row")
    lines = col("lines")
    deleted = col("deleted")
    rows = rows.join(deletions, DOCUMENT_KEY, "left")
    rows = rows.withColumn("lines", when(deleted.isNotNull(), split(row["text"], "\n")))
    retained_positions = array_except(sequence(lit(0), array_size(lines) - 1), deleted)
    deduplicated_text = array_join(
        transform(retained_positions, lambda pos: lines[pos]), "\n"
    )

    columns = {name: row[name] for name in docs.columns}
    columns["text"] = coalesce(deduplicated_text, row["text"])
    if count_as:
        columns[count_as] = zeroifnull(array_size(deleted))
    return rows.select([column.alias(name) for name, column in columns.items()])


def _find_overlapping_pairs(
    hashed_docs: DataFrame, min_block_chars: int, rare_holders: int
) -> DataFrame:
    """Return distinct pairs: ``shorter_id``, ``longer_id`` and ``lines`` (shorter line count)."""
    line_hash = explode(array_distinct("hashes")).alias("line")
    postings = hashed_docs.select("doc_id", F.size("hashes").alias("lines"), line_hash)
    postings = postings.where(col("line") != xxhash64(lit("")))
    find_runs = partial(_hash_minimal_blocks, min_block_chars)
    schema = f"doc_id {dict(postings.dtypes)['doc_id']}, lines int, line long"
    runs = map_batches(hashed_docs.drop(DOCUMENT_KEY), find_runs, schema)
    postings = postings.withColumn("is_run", lit(False)).union(
        runs.withColumn("is_run", lit(True))
    )
    line_stats = postings.groupBy("line").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("first_id"),
        min_by("lines", "doc_id").alias("first_lines"),
    )
    line_stats = Lookup(materialize(line_stats.where(col("holders") > 1)), ["line"])
    postings = materialize(
        join_lookups(postings, line_stats, row_id="doc_id").where(col("holders") > 1)
    )

    is_rare = ~col("is_run") & (col("holders") <= rare_holders)
    size_and_id = array("lines", "doc_id")
    rare_pairs = (
        postings.where(is_rare)
        .groupBy("line")
        .agg(collect_set(size_and_id).alias("all"))
    )
    rare_pairs = rare_pairs.select(explode("all").alias("one"), "all").select(
        "one", explode("all")
    )
    frequent_pairs = postings.where(~is_rare).select(
        size_and_id, array("first_lines", "first_id")
    )
    shorter = least("one", "other")
    longer = greatest("one", "other")
    pairs = (
        rare_pairs.union(frequent_pairs)
        .toDF("one", "other")
        .where(shorter[1] != longer[1])
    )
    pairs = pairs.select(shorter[1], longer[1], shorter[0]).toDF(
        "shorter_id", "longer_id", "lines"
    )
    return pairs.distinct()


def _hash_minimal_blocks(min_block_chars: int, batches: Batches) -> Batches:
    """Hash the minimal multi-line blocks that start or end at each line.

    Together with single lines of at least ``min_block_chars`` characters, these cover every line
    of any longer block.
    """
    for batch in batches:
        hashes, sizes = (
            RaggedArray.of_lists(batch[name]) for name in ("hashes", "sizes")
        )
        doc_indices = sizes.owners()
        positions = np.arange(len(sizes.values))
        char_offsets = np.append(0, np.cumsum(sizes.values, dtype=np.int64))
        forward_stops = np.searchsorted(
            char_offsets, char_offsets[:-1] + min_block_chars
        )
        backward_starts = (
            np.searchsorted(char_offsets, char_offsets[1:] - min_block_chars, "right")
            - 1
        )
        is_new = forward_stops[backward_starts.clip(0, positions)] != positions + 1
        backward_runs = np.stack([doc_indices, backward_starts, positions + 1])[
            :, is_new
        ]
        doc_indices, starts, stops = runs = np.hstack(
            [np.stack([doc_indices, positions, forward_stops]), backward_runs]
        )
        in_bounds = (starts >= sizes.bounds[doc_indices]) & (
            stops <= sizes.bounds[doc_indices + 1]
        )
        doc_indices, starts, stops = runs[:, in_bounds & (stops - starts > 1)]
        digests = (
            xxh3_64_intdigest(hashes.values[start:stop])
            for start, stop in zip(starts, stops)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "lines": sizes.sizes[doc_indices].astype(np.int32),
                "line": np.fromiter(digests, np.uint64, len(doc_indices)).view(
                    np.int64
                ),
            }
        )


def _batch_pairs(pairs: DataFrame) -> DataFrame:
    """Split the pairs for each ``longer_id`` into batches of about ``_BATCH_LINES`` lines."""
    batch_counts = pairs.groupBy("longer_id").agg(
        ceil(F.sum("lines") / _BATCH_LINES).alias("batches")
    )
    hot_keys = Lookup(
        materialize(batch_counts.where(col("batches") > 1)), ["longer_id"]
    )
    batch_id = zeroifnull(pmod(xxhash64("shorter_id"), "batches"))
    pairs_with_counts = join_lookups(pairs, hot_keys, row_id="shorter_id")
    return pairs_with_counts.select("shorter_id", "longer_id", batch_id.alias("batch"))


class _HashedDocument(NamedTuple):
    doc_id: int
    document: dict[str, int]
    lines: IndexedLines
    sizes: list[int]
    unmatched_long_lines: set[int]

    @classmethod
    def of(cls, min_block_chars: int, record: pa.StructScalar) -> Self:
        doc_key = record[DOCUMENT_KEY].as_py()
        hashes, sizes = (
            record[name].values.to_numpy().tolist() for name in ("hashes", "sizes")
        )
        long_lines = {
            line for line, size in zip(hashes, sizes) if size >= min_block_chars
        }
        return cls(doc_key["doc_id"], doc_key, IndexedLines(hashes), sizes, long_lines)


def _find_shared_blocks(
    earlier: _HashedDocument, later: _HashedDocument, min_block_chars: int
) -> list[Block]:
    """Return aligned blocks, moved blocks, and any remaining occurrences of shared long lines.

    Updates ``later.unmatched_long_lines`` in place, so each ``_HashedDocument`` reports those
    occurrences for only one pair. Otherwise a digest of many posts would report each of its
    footers once per post.
    """

    def meets_min_length(block: Block) -> bool:
        _, start, length = block
        return sum(later.sizes[start : start + length]) >= min_block_chars

    blocks = list(filter(meets_min_length, common_blocks(earlier.lines, later.lines)))
    blocks += filter(meets_min_length, moved_blocks(earlier.lines, later.lines, blocks))

    covered_positions = get_later_positions(blocks)
    long_lines = earlier.lines.places.keys() & later.unmatched_long_lines
    later.unmatched_long_lines.difference_update(long_lines)
    return blocks + [
        Block(earlier.lines.places[line][0], pos, 1)
        for line in long_lines
        for pos in later.lines.places[line]
        if pos not in covered_positions
    ]


def _align_document_pairs(min_block_chars: int, batches: Batches) -> Batches:
    parse_doc = partial(_HashedDocument.of, min_block_chars)
    by_id = attrgetter("doc_id")
    for batch in batches:
        block_rows = []
        for longer, shorter_docs in zip(
            map(parse_doc, batch["longer"]), batch["shorter"]
        ):
            for shorter in sorted(map(parse_doc, shorter_docs.values), key=by_id):
                earlier, later = sorted([longer, shorter], key=by_id)
                block_rows += [
                    (later.document, earlier.doc_id, start, length)
                    for _, start, length in _find_shared_blocks(
                        earlier, later, min_block_chars
                    )
                ]
        key_type = batch["longer"].type.field(DOCUMENT_KEY).type
        field_types = key_type, key_type.field("doc_id").type, pa.int32(), pa.int32()
        block_type = pa.struct(
            zip((DOCUMENT_KEY, "earlier_id", "start", "length"), field_types)
        )
        yield pa.RecordBatch.from_struct_array(pa.array(block_rows, block_type))
