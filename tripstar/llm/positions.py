"""The positions of sequences, each with the symbols before it, shuffled into buckets of equal size.

A *gram* is a run of symbols that ends at a position, and its depth is the number of symbols before
the last. A position goes to the bucket of its shortest gram whose count is not broadcast. So every
bucket knows the whole count of each gram in it, and a common gram is spread over many buckets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, monotonically_increasing_id, rand

from tripstar.llm.arrays import HASH_MULTIPLIER, RaggedArray, find_in_sorted
from tripstar.llm.workers import Batches, map_batches, pieces
from tripstar.sources.scratch import materialize

# Turns values of the column ``symbols``, such as texts, into lists of symbols.
type Encoder = Callable[[pa.Array], pa.Array] | None

# Every sequence ends with this symbol. As a context it stands for the start of a sequence.
END_SYMBOL = 0

# Whether a sequence's positions are counted, and the number that they know it by.
LEARNT, ROW = "_learnt", "_row"

_POSITIONS_PER_BLOCK = 3 * 2**19
_BUCKET_POSITIONS = 2**20
_POSITIONS_PER_CHUNK = 2**17
# Buckets share the cost of starting a task, as far as that leaves every core some tasks.
_BUCKETS_PER_TASK = 8
# A task keeps running sums for this many rows, which affects how much is shuffled and never a sum.
_RUNNING_ROWS = 2**22
# Common grams are found in a sample, which affects how even the buckets are and never a count.
_SAMPLED_POSITIONS = 2**16
_MIN_SAMPLED_SHARE = 2**-12
_MIN_SAMPLED_TIMES = 16
_CODEC = pa.Codec("zstd")
_PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "size": pa.int32(), "first_row": pa.int64()}
    | dict.fromkeys(
        ["byte_0", "byte_1", "byte_2", "byte_3", "rare", "steps"], pa.binary()
    )
    | dict.fromkeys(["rows", "common_times"], pa.binary())
)


class NGramCounts(NamedTuple):
    keys: np.ndarray
    times: np.ndarray


class NGrams(NamedTuple):
    """A bucket's distinct grams of one depth. Position ``places[i]`` has gram ``owners[i]``.

    For each gram, ``examples`` has a position, ``parents`` the gram without its first symbol,
    ``times`` its count, and ``times_here`` the part of that count which lies in this bucket.
    ``Repeats`` has no positions, so there each gram is its own example.
    """

    depth: int
    places: np.ndarray | None
    owners: np.ndarray | None
    keys: np.ndarray
    examples: np.ndarray
    parents: np.ndarray | None
    times: np.ndarray
    times_here: np.ndarray


class Bucket:
    """``numbers[d]`` has the place in the alphabet of the symbol ``d`` before each position."""

    def __init__(
        self, parts: list[Row], depth: int, alphabet: NGramCounts, common: NGramCounts
    ):
        self._alphabet, self._common = alphabet, common
        digits = np.zeros((depth + 1, sum(part.size for part in parts), 4), np.uint8)
        for byte in _symbol_byte_range(alphabet):
            own = [
                unpack_records(part[f"byte_{byte}"], np.uint8).reshape(depth + 1, -1)
                for part in parts
            ]
            np.concatenate(own, axis=1, out=digits[:, :, byte])
        self.numbers = digits.view("<i4")[:, :, 0]
        self.symbols = alphabet.keys[self.numbers[0]]
        rare = np.frombuffer(b"".join(part.rare for part in parts), np.int64)
        self.symbols[self.numbers[0] == 0] = rare
        rows = np.concatenate(
            [
                unpack_records(part.steps, np.int32).cumsum() + 2 * part.first_row
                for part in parts
            ]
        )
        self.rows = rows >> 1
        self.learnt = (rows & 1).astype(bool)

    def singles(self, only_learnt: bool) -> NGrams:
        places = (
            np.flatnonzero(self.learnt) if only_learnt else np.arange(len(self.rows))
        )
        codes = self.numbers[0][places].astype(np.int64)
        rare = np.flatnonzero(codes == 0)
        codes[rare] = len(self._alphabet.keys) + distinct(self.symbols[places[rare]])[1]
        # These codes are small, so a table with an entry for each groups them without a sort.
        by_code = np.full(codes.max(initial=0) + 1, -1)
        by_code[codes] = places
        owners = (np.cumsum(by_code >= 0) - 1)[codes]
        examples = by_code[by_code >= 0]
        times_here = np.bincount(owners[self.learnt[places]], minlength=len(examples))
        numbers = self.numbers[0][examples]
        times = np.where(numbers, self._alphabet.times[numbers], times_here)
        return NGrams(
            0, places, owners, self.symbols[examples], examples, None, times, times_here
        )

    def longer(self, grams: NGrams, wanted: np.ndarray) -> NGrams:
        """The grams that have one more symbol of the alphabet before a ``wanted`` one."""
        before = self.numbers[grams.depth + 1][grams.places]
        width = len(self._alphabet.keys)
        going = np.flatnonzero(wanted[grams.owners] & (before > 0))
        codes = grams.owners[going] * width + before[going]
        codes, places, owners, examples, times_here = self._grouped(
            grams.places[going], codes
        )
        parents = codes // width
        keys = extend(grams.keys[parents], codes - parents * width)
        times = _get_global_counts(keys, times_here, self._common)
        return NGrams(
            grams.depth + 1, places, owners, keys, examples, parents, times, times_here
        )

    def hashes(self, places: np.ndarray, first: int, last: int) -> np.ndarray:
        """The hash of the symbols from ``first`` through ``last`` steps before these positions."""
        symbols = (
            (
                self._alphabet.keys[self.numbers[back][places]]
                if back
                else self.symbols[places]
            )
            for back in range(first, last - 1, -1)
        )
        return reduce(extend, symbols, np.zeros(len(places), np.int64))

    def repeats(self) -> list[bytes]:
        """The grams that are learnt more than once, packed for ``Repeats``."""
        grams = self.singles(only_learnt=True)
        levels = []
        rare = b""
        for _ in self.numbers[1:]:
            longer = self.longer(grams, grams.times > 1)
            twice = np.flatnonzero(longer.times > 1)
            if not levels:
                # Single symbols are needed only as the ends of longer grams.
                kept = np.bincount(longer.parents[twice], minlength=len(grams.keys)) > 0
                numbers = self.numbers[0][grams.examples[kept]]
                rare = grams.keys[kept][numbers == 0].tobytes()
                levels.append(_pack_columns(numbers, grams.times_here[kept]))
            steps = np.diff((np.cumsum(kept) - 1)[longer.parents[twice]], prepend=0)
            numbers = self.numbers[longer.depth][longer.examples[twice]]
            levels.append(_pack_columns(numbers, longer.times_here[twice], steps))
            grams, kept = longer, longer.times > 1
        return [rare, *levels]

    def _grouped(self, places: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct codes of grams, with places, owners, examples and times as in ``Grams``."""
        bits = len(self.rows).bit_length()
        if int(codes.max(initial=0)) < 2 ** (63 - bits):
            # Sorting plain numbers is several times faster than sorting by a key.
            both = np.sort(codes << bits | places)
            codes, places = both >> bits, both & 2**bits - 1
        else:
            order = np.argsort(codes)
            codes, places = codes[order], places[order]
        is_first = np.diff(codes, prepend=-1) > 0
        firsts = np.flatnonzero(is_first)
        owners = np.cumsum(is_first) - 1
        times = np.bincount(owners[self.learnt[places]], minlength=len(firsts))
        return codes[firsts], places, owners, places[firsts], times


class RepeatedNGrams:
    """The grams of a bucket that are learnt more than once: far fewer than its positions."""

    def __init__(self, packed: list[bytes], alphabet: NGramCounts, common: NGramCounts):
        self._alphabet, self._common = alphabet, common
        self._rare, singles, *longer = packed
        self._levels = [(*_unpack_columns(singles, 2), None)]
        for level in longer:
            numbers, times_here, steps = _unpack_columns(level, 3)
            self._levels.append((numbers, times_here, steps.cumsum()))

    def singles(self) -> NGrams:
        numbers, times_here, _ = self._levels[0]
        keys = self._alphabet.keys[numbers]
        keys[numbers == 0] = np.frombuffer(self._rare, np.int64)
        times = np.where(numbers, self._alphabet.times[numbers], times_here)
        return NGrams(
            0, None, None, keys, np.arange(len(keys)), None, times, times_here
        )

    def longer(self, grams: NGrams) -> NGrams:
        """The grams that have one more symbol."""
        numbers, times_here, parents = self._levels[grams.depth + 1]
        keys = extend(grams.keys[parents], numbers)
        examples = np.arange(len(numbers))
        times = _get_global_counts(keys, times_here, self._common)
        return NGrams(
            grams.depth + 1, None, None, keys, examples, parents, times, times_here
        )

    def hashes(self, grams: np.ndarray, first: int, last: int) -> np.ndarray:
        """Like ``Bucket.hashes``, for grams of depth ``first`` and symbols of the alphabet."""
        hashes = np.zeros(len(grams), np.int64)
        for numbers, _, parents in reversed(self._levels[last : first + 1]):
            hashes = extend(hashes, self._alphabet.keys[numbers[grams]])
            if parents is not None:
                grams = parents[grams]
        return hashes


@dataclass(frozen=True)
class PositionIndex:
    """``packed`` has a partition per bucket. As an RDD it is shuffled once for all passes over it.

    ``rows`` has the sequences' other columns, with their ``ROW`` and ``length``. ``repeats`` has
    each bucket's packed ``Repeats``, if they were asked for.
    """

    packed: RDD
    rows: DataFrame
    repeats: DataFrame
    depth: int
    alphabet: Broadcast
    common: Broadcast

    @classmethod
    def of(
        cls,
        sequences: DataFrame,
        encode: Encoder,
        size: int,
        depth: int,
        alphabet: Broadcast,
        common_share: float,
        with_repeats: bool = False,
    ) -> Self:
        """Deal the ``size`` positions of ``symbols``, in rows that also have ``LEARNT``.

        ``alphabet`` has the ``Counts`` of the symbols that contexts consist of, commonest first,
        after an entry that stands for all others.
        """
        context = sequences.sparkSession.sparkContext
        keys = _find_frequent_ngrams(
            sequences, encode, size, depth, alphabet, common_share
        )
        deal = partial(
            _partition_block, size // _BUCKET_POSITIONS + 1, depth, alphabet, keys
        )
        sequences = sequences.withColumn(ROW, monotonically_increasing_id())
        schema = "bucket int, size int, first_row long, "
        schema += ", ".join(f"{name} binary" for name in _PACKED_SCHEMA.names[3:])
        packed = map_batches(
            sequences, lambda batches: map(deal, blocks(batches, encode)), schema
        )
        packed = packed.repartitionById(size // _BUCKET_POSITIONS + 1, "bucket").rdd

        # Common grams are not added up yet, so each is taken to repeat.
        read = _make_bucket_reader(
            depth, alphabet, context.broadcast(NGramCounts(keys, np.full(len(keys), 2)))
        )

        def take_notes(parts: Iterable[Row]) -> Iterator[tuple]:
            for _, own in groupby(parts, lambda part: part.bucket):
                own = list(own)
                yield from (
                    (part.rows, part.common_times, None) for part in own if part.rows
                )
                if with_repeats:
                    yield from ((None, None, bucket.repeats()) for bucket in read(own))

        notes = _coalesce_by_bucket_count(packed).mapPartitions(take_notes)
        notes = materialize(
            notes.toDF("rows binary, common_times binary, repeats array<binary>")
        )
        rows, counts, repeats = (notes.select(name).dropna() for name in notes.columns)
        counts = counts.rdd.map(lambda note: unpack_records(note[0], np.int64))
        common = NGramCounts(keys, counts.fold(np.zeros(len(keys), np.int64), np.add))
        others = sequences.drop("symbols", "length").withColumn(
            "length", lit(0).cast("long")
        )
        rows = rows.mapInArrow(_unpack_rows, others.schema)
        return cls(packed, rows, repeats, depth, alphabet, context.broadcast(common))

    def table(self, work: Callable[[Bucket], np.ndarray], kind: np.dtype) -> DataFrame:
        """The records that ``work`` makes of all buckets. A task has those of many to combine."""

        def as_rows(batches: Batches) -> Batches:
            for packed in (packed for batch in batches for packed in batch["records"]):
                records = np.frombuffer(packed.as_py(), kind)
                yield pa.record_batch({name: records[name] for name in kind.names})

        read = _make_bucket_reader(self.depth, self.alphabet, self.common)
        buckets = _coalesce_by_bucket_count(self.packed).mapPartitions(read)
        packed = buckets.map(lambda bucket: (work(bucket).tobytes(),)).toDF(
            "records binary"
        )
        return map_batches(packed, as_rows, _schema(kind))

    def summed(self, work: Callable[[Bucket], np.ndarray], kind: np.dtype) -> DataFrame:
        """For each ``ROW``, the sum of the records beginning with it that ``work`` makes.

        A sequence is spread over more buckets the more there are. So a task takes many buckets in
        turn, and adds up their records before it sends any.
        """
        read = _make_bucket_reader(self.depth, self.alphabet, self.common)
        room = _RUNNING_ROWS
        parts = self.packed.getNumPartitions() // 4 + 1

        def in_task(packed: Iterable[Row]) -> Iterator[tuple[int, bytes]]:
            for sums in aggregate_batches(map(work, read(packed)), kind, room):
                yield from pack_by_partition(sums, parts)

        packed = (
            _coalesce_to_parallelism(self.packed)
            .mapPartitions(in_task)
            .toDF("part int, records binary")
        )
        return reduce_partitions(
            packed.repartitionById(parts, "part"), kind, add_up, kind
        )

    def regrouped(
        self,
        work: Callable[[RepeatedNGrams], np.ndarray],
        kind: np.dtype,
        finish: Callable[[np.ndarray], np.ndarray],
        result: np.dtype,
    ) -> DataFrame:
        """Shuffle the records of ``work`` by the hash they begin with; ``finish`` each part."""
        alphabet, common = self.alphabet, self.common
        parts = self.packed.getNumPartitions() // 4 + 1

        def in_task(batches: Batches) -> Batches:
            for packed in (packed for batch in batches for packed in batch["repeats"]):
                repeats = RepeatedNGrams(packed.as_py(), alphabet.value, common.value)
                yield batch_by_partition(work(repeats), parts)

        packed = map_batches(self.repeats, in_task, "part int, records binary")
        return reduce_partitions(
            packed.repartitionById(parts, "part"), kind, finish, result
        )


def extend(grams: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The hash of each gram with a symbol appended. That of the empty gram is 0."""
    mixed = (grams.view(np.uint64) + 1) * HASH_MULTIPLIER + symbols.view(np.uint64)
    for _ in range(2):
        mixed ^= mixed >> 32
        mixed *= HASH_MULTIPLIER
    mixed >>= 1
    return mixed.view(np.int64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and the place of each value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def find(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each wanted value is in an array of any order, or -1."""
    return pc.index_in(pa.array(wanted), pa.array(among)).fill_null(-1).to_numpy()


def find_hashes(wanted: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """``find`` among sorted hashes from ``extend``, whose first bits tell where to look."""
    bits = len(ordered).bit_length() + 1
    firsts = np.bincount((ordered >> 63 - bits) + 1, minlength=2**bits).cumsum(
        dtype=np.int32
    )
    places = firsts[wanted >> 63 - bits].astype(np.int64)
    ended = np.append(ordered, 2**63 - 1)
    searching = np.flatnonzero(ended[places] < wanted)
    while len(searching):
        places[searching] += 1
        searching = searching[ended[places[searching]] < wanted[searching]]
    ended[-1] = -1
    return np.where(ended[places] == wanted, places, -1)


def add_up(records: np.ndarray) -> np.ndarray:
    """One record for each value of the first field, with the sums of the others."""
    key, *names = records.dtype.names
    keys, owners = distinct(records[key])
    sums = np.empty(len(keys), records.dtype)
    sums[key] = keys
    for name in names:
        sums[name] = np.bincount(owners, records[name])
    return sums


def aggregate_batches(
    batches: Iterable[np.ndarray], kind: np.dtype, room: int
) -> Iterator[np.ndarray]:
    """``add_up`` over all batches for the first ``room`` keys, and batch by batch for others."""
    key, *names = kind.names
    sums = np.empty(0, kind)
    for records in batches:
        places = find_in_sorted(records[key], sums[key])
        held = np.flatnonzero(places >= 0)
        new = records.compress(places < 0)
        for name in names:
            np.add.at(sums[name], places[held], records[name][held])
        taken, others = np.split(add_up(new), [room - len(sums)])
        if len(taken):
            sums = np.append(sums, taken)
            sums = sums.take(np.argsort(sums[key], kind="stable"))
        if len(others):
            yield others
    yield sums


def pack(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + _CODEC.compress(values.tobytes(), asbytes=True)


def unpack_records(packed: bytes, kind: np.dtype | type) -> np.ndarray:
    content = _CODEC.decompress(packed[8:], int.from_bytes(packed[:8]), asbytes=True)
    return np.frombuffer(content, kind)


def pack_by_partition(records: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Deal records by the hash they begin with. Sorted, they compress better."""
    keys = records[records.dtype.names[0]].copy()
    order = np.argsort(keys)
    for part, places in _group_indices_by_partition(keys[order] % parts, parts):
        yield part, pack(records.take(order[places]))


def batch_by_partition(records: np.ndarray, parts: int) -> pa.RecordBatch:
    """``pack_by_part`` as rows for ``finish_parts``."""
    packed = dict(pack_by_partition(records, parts))
    numbers = pa.array([*packed], "int32")
    contents = pa.array([*packed.values()], "binary")
    return pa.record_batch({"part": numbers, "records": contents})


def reduce_partitions(
    packed: DataFrame,
    kind: np.dtype,
    finish: Callable[[np.ndarray], np.ndarray],
    result: np.dtype,
) -> DataFrame:
    """The rows that ``finish`` makes of the packed ``records`` of each ``part``."""

    def finished(part: pa.Table) -> pa.Table:
        content = b"".join(
            unpack_records(own.as_py(), np.uint8) for own in part["records"]
        )
        records = finish(np.frombuffer(content, kind))
        return pa.table({name: records[name] for name in result.names})

    return packed.groupBy("part").applyInArrow(finished, _schema(result))


def blocks(batches: Batches, encode: Encoder) -> Iterator[pa.RecordBatch]:
    """The same rows, encoded, in batches that have about the same number of ``symbols``."""
    waiting, size = [], 0
    for batch in batches:
        values = batch["symbols"]
        others = batch.drop_columns(["symbols"])
        for piece in pieces(values) if encode else pieces(values, _POSITIONS_PER_CHUNK):
            lists = encode(values[piece]) if encode else values[piece]
            waiting.append(others[piece].append_column("symbols", lists))
            size += len(lists) + len(lists.flatten())
            if size >= _POSITIONS_PER_BLOCK:
                block = pa.concat_batches(waiting)
                waiting = []
                size = 0
                pa.default_memory_pool().release_unused()
                yield block
                del block
    if size:
        waiting = [pa.concat_batches(waiting)]
        yield waiting.pop()
    pa.default_memory_pool().release_unused()


def _make_bucket_reader(
    depth: int, alphabet: Broadcast, common: Broadcast
) -> Callable[[Iterable[Row]], Iterator[Bucket]]:
    """A function for tasks, which unpacks partitions of positions one bucket at a time."""

    def read(parts: Iterable[Row]) -> Iterator[Bucket]:
        for _, own in groupby(
            (part for part in parts if part.size), lambda part: part.bucket
        ):
            yield Bucket(list(own), depth, alphabet.value, common.value)
            pa.default_memory_pool().release_unused()

    return read


def _get_global_counts(
    keys: np.ndarray, times_here: np.ndarray, common: NGramCounts
) -> np.ndarray:
    times = times_here.copy()
    found = find(keys, common.keys)
    times[found >= 0] = common.times[found[found >= 0]]
    return times


def _pack_columns(*columns: np.ndarray) -> bytes:
    """Numbers of up to 32 bits, byte by byte, so that their higher bytes compress well."""
    return pack(
        np.concatenate(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T.copy()
    )


def _unpack_columns(packed: bytes, columns: int) -> np.ndarray:
    digits = np.stack(unpack_records(packed, np.uint8).reshape(4, -1), axis=1)
    return digits.view("<u4").reshape(columns, -1).astype(np.int64)


def _encode_positions(
    lists: RaggedArray, depth: int, alphabet: NGramCounts
) -> np.ndarray:
    """Each position's symbol and those before it, back to the first that the alphabet lacks."""
    numbers = np.zeros((depth + 1, len(lists.values)), "<i4")
    symbols, owners = distinct(np.append(lists.values, END_SYMBOL))
    # Searching the alphabet would take a much larger hash table than searching these symbols.
    places = find(alphabet.keys[1:], symbols)
    found = np.zeros(len(symbols), np.int32)
    found[places[places >= 0]] = np.flatnonzero(places >= 0) + 1
    found = found[owners]
    numbers[0], starts = found[:-1], lists.bounds[:-1][lists.sizes > 0]
    for back in range(1, depth + 1):
        numbers[back, 1:] = numbers[back - 1, :-1]
        numbers[back, starts] = found[-1] if back == 1 else 0
        numbers[back] *= numbers[1] > 0
    return numbers


def _symbol_byte_range(alphabet: NGramCounts) -> range:
    return range((len(alphabet.keys).bit_length() + 7) // 8)


def _find_frequent_ngrams(
    sequences: DataFrame,
    encode: Encoder,
    size: int,
    depth: int,
    alphabet: Broadcast,
    share: float,
) -> np.ndarray:
    """The keys of the grams that a sample has often, and at ``share`` of its positions or more."""

    def keys_in_task(batches: Batches) -> Batches:
        for block in blocks(batches, encode):
            lists = RaggedArray.of_lists(block["symbols"])
            keys = lists.values
            for before in _encode_positions(lists, depth, alphabet.value)[1:]:
                keys = extend(keys, before.astype(np.int64))
                yield pa.record_batch({"key": keys})

    fraction = min(1, max(_SAMPLED_POSITIONS / max(size, 1), _MIN_SAMPLED_SHARE))
    sample = sequences.where(rand(0) < fraction).select("symbols", LEARNT)
    counts = map_batches(sample, keys_in_task, "key long").groupBy("key").count()
    common = counts.where(
        col("count") >= max(share * fraction * size, _MIN_SAMPLED_TIMES)
    )
    return common.toArrow()["key"].to_numpy()


def _partition_block(
    buckets: int,
    depth: int,
    alphabet: Broadcast,
    common: np.ndarray,
    block: pa.RecordBatch,
) -> pa.RecordBatch:
    """A block's packed positions by bucket, and a note with its rows and its common grams' counts.

    The rows take the same shuffle, so their numbers fit however the input is ordered or split.
    """
    lists = RaggedArray.of_lists(block["symbols"])
    numbers = _encode_positions(lists, depth, alphabet.value)
    pa.default_memory_pool().release_unused()
    first_row = block[ROW][0].as_py()
    learnt = block[LEARNT].to_numpy(zero_copy_only=False)
    rows = (
        (2 * (block[ROW].to_numpy() - first_row) + learnt)
        .astype(np.int32)
        .repeat(lists.sizes)
    )

    owners = np.empty(len(rows), np.min_scalar_type(buckets))
    times = np.zeros_like(common)
    for start in range(0, len(rows), _POSITIONS_PER_CHUNK):
        piece = slice(start, start + _POSITIONS_PER_CHUNK)
        keys = lists.values[piece].copy()
        spread = np.flatnonzero(numbers[0, piece])
        for before in numbers[1:, piece]:
            keys[spread] = extend(keys[spread], before[spread].astype(np.int64))
            found = find(keys[spread], common)
            spread = spread[found >= 0]
            found = found[found >= 0]
            times += np.bincount(
                found[rows[piece][spread] & 1 == 1], minlength=len(common)
            )
        keys[spread] = start + spread
        owners[piece] = keys % buckets

    stream = pa.BufferOutputStream()
    names = [name for name in block.schema.names if name not in ("symbols", "length")]
    others = block.select(names).append_column("length", pa.array(lists.sizes))
    with pa.ipc.new_stream(stream, others.schema) as writer:
        writer.write(others)
    note = {"rows": stream.getvalue().to_pybytes(), "common_times": pack(times)}
    parts = [{"bucket": hash((first_row,)) % buckets, **note}]
    for bucket, places in _group_indices_by_partition(owners, buckets):
        own = numbers.take(places, axis=1)
        digits = (
            own.view(np.uint8)[:, byte::4].copy()
            for byte in _symbol_byte_range(alphabet.value)
        )
        parts.append(
            {
                "bucket": bucket,
                "size": len(places),
                "first_row": first_row,
                # Most numbers are small, so their higher bytes compress well on their own.
                **{f"byte_{byte}": pack(values) for byte, values in enumerate(digits)},
                "rare": lists.values[places[own[0] == 0]].tobytes(),
                "steps": pack(np.diff(rows[places], prepend=np.int32(0))),
            }
        )
    return pa.RecordBatch.from_pylist(parts, _PACKED_SCHEMA)


def _group_indices_by_partition(
    owners: np.ndarray, parts: int
) -> Iterator[tuple[int, np.ndarray]]:
    owners = owners.astype(np.min_scalar_type(parts))
    order = np.argsort(owners, kind="stable")
    by_part = RaggedArray.by_owner(order, owners[order], parts).each()
    return ((part, places) for part, places in enumerate(by_part) if len(places))


def _coalesce_to_parallelism(packed: RDD, at_least: int = 1) -> RDD:
    return packed.coalesce(max(2 * packed.context.defaultParallelism, at_least))


def _coalesce_by_bucket_count(packed: RDD) -> RDD:
    return _coalesce_to_parallelism(
        packed, at_least=packed.getNumPartitions() // _BUCKETS_PER_TASK
    )


def _unpack_rows(batches: Batches) -> Batches:
    for batch in batches:
        for packed in batch["rows"].to_pylist():
            yield from pa.ipc.open_stream(packed)


def _schema(kind: np.dtype) -> str:
    types = {"i": "long", "f": "double", "b": "boolean"}
    return ", ".join(f"{name} {types[kind[name].kind]}" for name in kind.names)
