"""Finding documents that hold a benchmark item, even in pieces and in another order.

A *seed* is the hash of a run of ``min_match`` words. Documents and items are joined on their seeds,
each joined pair is tiled greedily, and a pair is a leak if the tiles cover enough of the item.
Words are compared in lower case, without anything but their letters and digits.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
)

from tripstar.llm.arrays import Ragged, struct_of
from tripstar.llm.documents import DOCUMENT, identity, whole_text, without
from tripstar.llm.tiling import greedy_tiles
from tripstar.llm.words import hash_windows, hash_words, split_words
from tripstar.llm.workers import Batches, apply_in_pieces, map_batches
from tripstar.operators.lookup import Lookup, look_up
from tripstar.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A seed's highest bits choose a word of the Bloom filter, and three lower fields a bit each.
_FILTER_INDEX_BITS = 21
_FILTER_FIELDS = (24, 30, 36)

_TILES = pa.list_(
    pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int32()))
)
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per leak: ``DOCUMENT``, ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` has the columns ``item_id`` and ``text``, and may be of any size. Coverage is the
    share of the item's words that lie in tiles of at least ``min_match`` words. Tiles give places
    and lengths in words. Items with equal words count once, under their smallest id, and so do
    repeated documents. Null ids are carried along. Texts that are null or shorter than
    ``min_match`` words match nothing.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs a word or more, and coverage lies above 0 and up to 1"
        )
    items = _distinct_items(benchmark, min_match)
    hits = _possible_hits(docs, _seed_filter(items), min_match)

    telling = _telling_seeds(items, hits, min_match, min_coverage)
    pairs = materialize(hits.join(telling, "seed").select(DOCUMENT, "item").distinct())

    item_words = Lookup(items.select("item", "item_id", "words"), ["item"])
    shared = look_up(_shared_seeds(pairs, items, hits), item_words, row_id=DOCUMENT)
    carried = shared.select(DOCUMENT, "item_id").schema.toDDL()
    schema = f"{carried}, coverage double, tiles {_TILES_TYPE}"
    tiled = map_batches(shared.drop("item"), partial(_tile_pairs, min_match), schema)
    leaks = tiled.where(col("coverage") >= min_coverage)
    return leaks.select(DOCUMENT, f"{DOCUMENT}.doc_id", "item_id", "coverage", "tiles")


def contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """For each row of ``docs``: whether it is ``contaminated``, and by how many items.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the best-covered one, with ties going to the
    smallest id. They are null, 0 and 0 for a clean document.
    """
    best_first = struct(
        (-col("coverage")).alias("lack"), "item_id", size("tiles").alias("n")
    )
    found = leaks.groupBy(DOCUMENT).agg(
        count("*").alias("n"), F.min(best_first).alias("best")
    )
    rows = docs.select(identity(docs).alias(DOCUMENT), "doc_id").join(
        found, DOCUMENT, "left"
    )
    return rows.select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        "best.item_id",
        zeroifnull(-col("best.lack")).alias("coverage"),
        zeroifnull("best.n").alias("n_tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Keep, with all columns, the rows that leak no item."""
    return without(docs, find_leaks(docs, benchmark, min_match, min_coverage))


def _distinct_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def describe(texts: pa.Array) -> pa.Array:
        words = _word_hashes(texts)
        return struct_of(
            words=_as_longs(words), seeds=_as_longs(hash_windows(words, min_match))
        )

    described = apply_in_pieces(
        describe, whole_text(), "words array<long>, seeds array<long>"
    )
    items = benchmark.select("item_id", described.alias("hashed")).select(
        "item_id", "hashed.*"
    )
    distinct = items.groupBy("words", "seeds").agg(F.min("item_id").alias("item_id"))
    return materialize(distinct.withColumn("item", monotonically_increasing_id()))


def _seed_filter(items: DataFrame) -> Broadcast:
    """A Bloom filter of all seeds, 16 MB for any benchmark. A fuller one only lets more through."""
    seed = col("seed")
    pattern = lit(0).cast("long")
    for field in _FILTER_FIELDS:
        place = shiftrightunsigned(seed, field).bitwiseAND(63).cast("int")
        pattern = pattern.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), place)
        )
    index = shiftrightunsigned(seed, 64 - _FILTER_INDEX_BITS).alias("index")
    seeds = items.select(explode("seeds").alias("seed"))
    filled = seeds.groupBy(index).agg(bit_or(pattern).alias("bits")).toArrow()
    words = np.zeros(2**_FILTER_INDEX_BITS, np.int64)
    words[filled["index"].to_numpy()] = filled["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def _possible_hits(
    docs: DataFrame, seed_filter: Broadcast, min_match: int
) -> DataFrame:
    """The ``seed`` and ``doc_start`` of the runs that pass the filter. Nothing else is shuffled."""

    def scan(texts: pa.Array) -> pa.Array:
        seeds = hash_windows(_word_hashes(texts), min_match)
        words = seed_filter.value[seeds.values >> (64 - _FILTER_INDEX_BITS)]
        passed = np.ones(len(words), bool)
        for field in _FILTER_FIELDS:
            passed &= (words >> (seeds.values >> field & 63) & 1).astype(bool)
        kept = seeds.where(passed)
        found = struct_of(
            seed=kept.values.view(np.int64), doc_start=seeds.positions()[passed]
        )
        return pa.ListArray.from_arrays(kept.bounds, found)

    hits = apply_in_pieces(
        scan, whole_text(), "array<struct<seed: long, doc_start: long>>"
    )
    return materialize(docs.select(identity(docs).alias(DOCUMENT), inline(hits)))


def _telling_seeds(
    items: DataFrame, hits: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """For each item, seeds of which every leak must hold one.

    The seeds that would make the most pairs are left out for as long as together they cover too
    little of the item. A stock phrase thus does not pair all its documents with all its items, and
    an item of which the whole corpus holds too little makes no pair.
    """
    places = items.select(
        "item", size("words").alias("size"), posexplode(arrays_zip("words", "seeds"))
    ).select("item", "size", "pos", col("col.seeds").alias("seed"))
    in_items = items.select(explode("seeds").alias("seed"), lit(True).alias("in_item"))
    uses = in_items.union(hits.select("seed", lit(False))).groupBy("seed")
    uses = uses.agg((count_if("in_item") * count_if(~col("in_item"))).alias("pairs"))
    shared = Lookup(materialize(uses.where(col("pairs") > 0)), ["seed"])
    places = look_up(places, shared, row_id="item")

    item = Window.partitionBy("item")
    commonest_over_word = F.max("pairs").over(
        item.orderBy("pos").rowsBetween(1 - min_match, 0)
    )
    covered = row_number().over(item.orderBy(desc("commonest"))) / col("size")
    needed = F.max(when(col("covered") >= min_coverage, col("commonest"))).over(item)
    return (
        places.withColumn("commonest", commonest_over_word)
        .withColumn("covered", covered)
        .withColumn("needed", needed)
        .where(col("pairs") <= col("needed"))
        .select("item", "seed")
        .distinct()
        .transform(materialize)
    )


def _shared_seeds(pairs: DataFrame, items: DataFrame, hits: DataFrame) -> DataFrame:
    """For each pair, all the places in the document that start a seed of the item."""
    seeds = look_up(
        pairs, Lookup(items.select("item", "seeds"), ["item"]), row_id=DOCUMENT
    )
    seeds = seeds.select(
        DOCUMENT, "item", posexplode("seeds").alias("item_start", "seed")
    )
    firsts = seeds.groupBy(DOCUMENT, "item", "seed").agg(
        F.min("item_start").alias("item_start")
    )
    matched = firsts.join(hits, [DOCUMENT, "seed"]).groupBy(DOCUMENT, "item")
    starts = collect_set(array("doc_start", "item_start")).alias("starts")
    return materialize(matched.agg(starts))


def _tile_pairs(min_match: int, batches: Batches) -> Batches:
    for batch in batches:
        items = Ragged.of_lists(batch["words"])
        tiles = [
            _tile_pair(words.tolist(), starts.as_py(), min_match)
            for words, starts in zip(items.each(), batch["starts"], strict=True)
        ]
        coverage = (
            np.array([sum(length for *_, length in own) for own in tiles]) / items.sizes
        )
        found = batch.select([DOCUMENT, "item_id"]).append_column(
            "coverage", pa.array(coverage)
        )
        yield found.append_column("tiles", pa.array(tiles, _TILES))


def _tile_pair(item: list[int], starts: list[list[int]], min_match: int) -> list[tuple]:
    """Tile the document's words that lie in shared seeds. No other word can be in a tile."""
    known = {
        doc_start + step: item[item_start + step]
        for doc_start, item_start in starts
        for step in range(min_match)
    }
    with_gaps = sorted({*known, *(place + 1 for place in known)})
    tiles = greedy_tiles(item, [known.get(place) for place in with_gaps], min_match)
    return [
        (item_start, with_gaps[start], length) for item_start, start, length in tiles
    ]


def _word_hashes(texts: pa.Array) -> Ragged:
    spellings, words = split_words(texts)
    plain = pc.replace_substring_regex(
        pc.utf8_lower(spellings), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    words = words.where(pc.binary_length(plain).to_numpy()[words.values] > 0)
    return words.holding(hash_words(plain)[words.values])


def _as_longs(hashes: Ragged) -> pa.ListArray:
    return hashes.holding(hashes.values.view(np.int64)).to_arrow()
