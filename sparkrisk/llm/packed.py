"""Rows that carry many values at once as NumPy bytes.

Corpus jobs exchange one or more values for every few bytes of text. One row per value
would cost far more than the value itself, so tasks group values by a bucket and send one
row per bucket, with each field as the raw bytes of an array. Spark still partitions and
shuffles the rows; only the work inside a row is NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkrisk.llm.words import mixed

#: Values of one field in a row stay far below Arrow's 2 GB limit for a column.
ROW_VALUES = 1 << 22


def bucket_count(spark: SparkSession) -> int:
    """Buckets to spread values over: several for each shuffle partition."""
    return max(256, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``values[bounds[i]:bounds[i+1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int64)
    if offsets[-1] < 1 << 31:
        return pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)]
        )
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    ).cast(pa.binary())


def by_bucket(buckets: np.ndarray, **fields: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack fields into one row per bucket; values keep their order within a bucket."""
    for start in range(0, len(buckets), ROW_VALUES):
        part = slice(start, start + ROW_VALUES)
        order = np.argsort(buckets[part], kind="stable")
        ordered = buckets[part][order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        bounds = np.r_[first, len(ordered)]
        columns = [pa.array(ordered[first].astype(np.int32))]
        columns += [binary_rows(values[part][order], bounds) for values in fields.values()]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", *fields])


def values_of(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All values of a packed column, row after row."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    out = []
    for part in parts:
        if not len(part):
            continue
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int32)[part.offset : part.offset + len(part) + 1]
        if offsets[-1] > offsets[0]:
            out.append(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].copy().view(dtype))
    return np.concatenate(out) if out else np.zeros(0, dtype)


def lengths_of(column: pa.Array, dtype: type) -> np.ndarray:
    """Number of values in each row of a packed column."""
    _, offsets, _ = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.diff(offsets) // np.dtype(dtype).itemsize


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []  # the latest run, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


#: Slots of a frequency table. The table takes a quarter of a byte for each, whatever the input.
FREQUENCY_SLOTS = 1 << 26
#: Hashes are told apart by this many values within a bucket.
_HASH_RANGE = 1 << 26
#: A task reports a hash at most this often, enough to tell the classes apart.
_REPEATS = 8
_STEP = np.iinfo(np.uint16).max


class FrequencyTable:
    """How often 64-bit hashes occur in a corpus: in one, 2 to 7, 8 to 63, or more places.

    The table has a fixed size, so it may be sent to every task. Only hashes that occur
    more than once take a slot. If two share one, both get the higher class, so a hash is
    never taken for rarer than it is.
    """

    def __init__(self, classes: np.ndarray) -> None:
        self.packed = classes  # four slots a byte, a row per bucket

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        buckets, width = self.packed.shape
        slot = _within(hashes) % np.uint64(4 * width)
        found = self.packed[bucket_of(hashes, buckets), slot >> np.uint64(2)]
        return (found >> (2 * (slot & np.uint64(3))).astype(np.uint8)) & 3


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _within(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(_HASH_RANGE - 1)


def reported_hashes(hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One task's hashes for ``frequency_table``: a row per bucket, in about two bytes a hash."""
    values, counts = np.unique(
        (bucket_of(hashes, buckets).astype(np.uint64) << np.uint64(32)) | _within(hashes), return_counts=True
    )
    values = np.repeat(values, np.minimum(counts, _REPEATS))
    buckets_here = (values >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, buckets_here[1:] != buckets_here[:-1]][: len(values)])
    steps = np.diff(_within(values).astype(np.int64), prepend=0)
    steps[first] = _within(values[first])
    # A step beyond 16 bits becomes several full ones and a rest.
    full = steps // _STEP
    ends = np.cumsum(full + 1)
    out = np.full(ends[-1] if len(ends) else 0, _STEP, np.uint16)
    out[ends - 1] = steps % _STEP
    bounds = np.r_[(ends - full - 1)[first], len(out)]
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets_here[first].astype(np.int32)), binary_rows(out, bounds)], ["bucket", "hashes"]
    )


def frequency_table(reported: DataFrame, buckets: int) -> FrequencyTable:
    """Count reported hashes (columns ``bucket`` and ``hashes``) over all tasks.

    Each bucket fills its own part of the table, so the driver receives the table once.
    """
    width = max(FREQUENCY_SLOTS // buckets // 4, 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "bucket"):
            own = table["bucket"].to_numpy()
            steps = [values_of(c.slice(i, 1), np.uint16) for c in table["hashes"].chunks for i in range(len(c))]
            for bucket in np.unique(own):
                parts = [steps[i] for i in np.flatnonzero(own == bucket)]
                values = np.sort(np.concatenate([np.cumsum(x, dtype=np.int64)[x < _STEP] for x in parts]))
                first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
                counts = np.diff(np.r_[first, len(values)])
                classes = np.zeros(4 * width, np.uint8)
                for level, least in enumerate((2, 8, 64), 1):  # higher classes overwrite lower ones
                    classes[values[first[counts >= least]] % (4 * width)] = level
                packed = (classes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), pa.array([packed.tobytes()], pa.binary())], ["bucket", "classes"]
                )

    table = np.zeros((buckets, width), np.uint8)
    parts = reported.repartition("bucket").sortWithinPartitions("bucket")
    for row in parts.mapInArrow(count, "bucket int, classes binary").collect():
        table[row.bucket] = np.frombuffer(row.classes, np.uint8)
    return FrequencyTable(table)


#: A fixed-size table is sent in this many rows.
_SLICES = 16


def table_slices(table: np.ndarray) -> pa.RecordBatch:
    """One task's share of a fixed-size table, ready for ``summed_table``."""
    bounds = np.linspace(0, len(table), _SLICES + 1).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(_SLICES, dtype=np.int32)), binary_rows(table, bounds)], ["slice", "counts"]
    )


def summed_table(partials: DataFrame, size: int) -> np.ndarray:
    """Add up the tasks' shares of a table of ``size`` 32-bit counts.

    ``partials`` has the columns ``slice`` and ``counts``. The driver receives ``size``
    counts, however many rows or tasks there were.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in enumerate(batch.column("slice").to_pylist()):
                counts = values_of(batch.column("counts").slice(i, 1), np.uint32)
                if part in sums:
                    np.minimum(sums[part] + counts.astype(np.uint64), top, out=sums[part])
                else:
                    sums[part] = counts.astype(np.uint64)
        for part, counts in sums.items():
            packed = pa.array([counts.astype(np.uint32).tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), packed], ["slice", "counts"])

    top = np.uint64(np.iinfo(np.uint32).max)
    rows = partials.repartition(_SLICES, "slice").mapInArrow(total, "slice int, counts binary").collect()
    if not rows:
        return np.zeros(size, np.uint32)
    return np.concatenate([np.frombuffer(r.counts, np.uint32) for r in sorted(rows, key=lambda r: r.slice)])


#: A hash filter has this many bits for each hash, and at most so many bytes in all.
FILTER_BITS, FILTER_BYTES = 64, 1 << 27


class HashFilter:
    """A Bloom filter of 64-bit hashes, with a part of its own for each bucket."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits  # a row of bytes per bucket

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash that the filter was built from, and for very few others."""
        buckets, width = self.bits.shape
        own, found = bucket_of(hashes, buckets), np.ones(len(hashes), bool)
        for place in _probes(hashes.astype(np.uint32), width):
            found &= (self.bits[own, place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        return found


def _probes(low: np.ndarray, width: int) -> list[np.ndarray]:
    """The two bits of each hash, by its lower half, in a part of ``width`` bytes."""
    spread = mixed(low.astype(np.uint64))
    return [((spread >> np.uint64(shift)) % np.uint64(8 * width)).astype(np.int64) for shift in (0, 32)]


def hash_filter(packed: DataFrame, buckets: int) -> HashFilter:
    """A filter of the hashes in ``packed``: ``bucket`` and ``hashes``, their lower 32 bits.

    Its size follows their number up to ``FILTER_BYTES``, so it may be sent to every task.
    Beyond that it lets more other hashes pass.
    """
    size = packed.selectExpr("sum(octet_length(hashes)) as size").first().size or 0
    width = max(8, min(FILTER_BITS * size // 4 // 8, FILTER_BYTES) // buckets)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "bucket"):
            own = np.repeat(table["bucket"].to_numpy(), np.concatenate([lengths_of(c, np.uint32) for c in table["hashes"].chunks]))
            hashes = values_of(table["hashes"], np.uint32)
            for bucket in np.unique(own):
                marked = np.zeros(8 * width, bool)
                for place in _probes(hashes[own == bucket], width):
                    marked[place] = True
                bits = np.packbits(marked, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([bits])], ["bucket", "bits"])

    bits = np.zeros((buckets, width), np.uint8)
    ordered = packed.select("bucket", "hashes").repartition("bucket").sortWithinPartitions("bucket")
    for row in ordered.mapInArrow(parts, "bucket int, bits binary").collect():
        bits[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return HashFilter(bits)
