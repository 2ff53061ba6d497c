"""Deal documents into shards of nearly equal bytes (histogram sort).

All rows have one global order, and a shard is a range of it. The splitters are found
without sorting or sampling: candidate keys are counted exactly, as bytes and rows below
each in all partitions together, and the intervals that hold a splitter are probed again
until they are narrow enough. Then every row knows its place, and is exchanged once.

Rows are ordered by a hash of their text first, so equal texts lie together and share a
shard, unless keeping them together would upset the sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sparkrisk.config import run_dir
from sparkrisk.llm.packed import runs
from sparkrisk.sources.tables import read_table

SHARDS = 16
#: A splitter may be off by this share of a shard, and by this much to keep equal texts together.
TOLERANCE, GROUP_TOLERANCE = 0.001, 0.02
#: Bytes of documents that one task places; larger shards are placed by several.
PART_BYTES = 1 << 26
#: Probes of the first round, and for each interval of a later one.
FIRST_PROBES, PROBES = 4096, 16

#: Rows of one text differ in the lower bits of their key.
_TEXT_BITS = 24
_KEYS = 1 << 63


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each of the ``documents`` among 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", _size().alias("size"), F.crc32(text).alias("text_crc32"), _sort_key().alias("key")
    )
    return place(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All rows of ``docs`` (``doc_id``, ``text``) with ``row`` (the whole row), ``shard`` and ``slot``.

    A row weighs the UTF-8 bytes of its text and one more; a null text weighs one. Slots
    count from 0 within a shard without gaps. Repeated rows are placed like any others.
    Write the result with ``partitionBy("shard")`` to get the shards as folders.
    """
    rows = docs.select(F.struct("*").alias("row"), _size().alias("size"), _sort_key().alias("key"))
    return place(rows, shards).select("row", "shard", "slot")


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _sort_key() -> Column:
    """A key of 63 bits: the text's hash above that of the doc_id."""
    low = F.lit((1 << _TEXT_BITS) - 1)
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 1)
    return text.bitwiseAND(F.lit(~((1 << _TEXT_BITS) - 1))).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(low))


def place(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (``key`` from 0 to 2^63 - 1, ``size`` and others) with their ``shard`` and ``slot``."""
    spark = rows.sparkSession
    folder, names = run_dir(spark, "sharding"), rows.columns
    rows.select("key", "size").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    total, largest = keys.agg(F.sum("size"), F.max("size")).first()
    edges, below, before, starts = _splitters(keys, shards, total or 0, largest or 0)
    owner = np.searchsorted(starts, edges[:-1], "right") - 1  # the shard of each part
    first = np.array([before[np.searchsorted(edges, start)] for start in starts])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "part"):
            part = table["part"].to_numpy()
            within = np.arange(len(part)) - np.searchsorted(part, part)
            shard = owner[part]
            slot = before[part] - first[shard] + within
            added = [pa.array(shard.astype(np.int32)), pa.array(slot.astype(np.int64))]
            out = pa.table([*table.drop_columns(["part"]).columns, *added], names=[*names, "shard", "slot"])
            yield from out.to_batches()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(edges, batch.column("key").to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], [*names, "part"])

    dealt = rows.mapInArrow(deal, StructType([*rows.schema, StructField("part", IntegerType())]))
    schema = StructType([*rows.schema, StructField("shard", IntegerType()), StructField("slot", LongType())])
    return dealt.repartition("part").sortWithinPartitions("part", "key").mapInArrow(number, schema)


def _splitters(
    keys: DataFrame, shards: int, total: int, largest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges of the parts, the bytes and rows below each, and the first edge of each shard."""
    targets = np.array([total * i // shards for i in range(1, shards)], np.int64)
    tolerance = max(int(TOLERANCE * total / shards), 1)
    edges = np.array([0, _KEYS - 1], np.int64)
    below, before = np.array([0, total]), np.array([0, 0])
    probes = np.linspace(0, _KEYS - 1, FIRST_PROBES, endpoint=False).astype(np.int64)[1:]
    while len(probes):
        counted, rows = _count_below(keys, probes)
        edges, order = np.unique(np.concatenate([edges, probes]), return_index=True)
        below = np.concatenate([below, counted])[order]
        before = np.concatenate([before, rows[:-1]])[order]
        before[-1] = rows[-1]
        inside = np.diff(below)
        holds = np.zeros(len(inside), bool)
        near = np.searchsorted(below, targets, "left") - 1
        near = near[(near >= 0) & (near < len(inside))]
        holds[near] = True
        wide = (np.diff(before) > 1) & (np.diff(edges) > 1) & ((inside > PART_BYTES) | (holds & (inside > tolerance)))
        steps = np.arange(1, PROBES)
        probes = np.unique(
            [e + int(w) * int(s) // PROBES for e, w in zip(edges[:-1][wide].tolist(), np.diff(edges)[wide].tolist(), strict=True) for s in steps]
        ).astype(np.int64)
        probes = np.setdiff1d(probes, edges)

    # Where a splitter falls among equal texts, look at both ends of their range.
    chosen = edges[[int(np.argmin(np.abs(below - target))) for target in targets]] if len(targets) else edges[:0]
    text = 1 << _TEXT_BITS
    ends = np.unique(np.concatenate([chosen // text * text, np.minimum(-(-chosen // text) * text, _KEYS - 1)]))
    extra = np.setdiff1d(ends, edges)
    if len(extra):
        counted, rows = _count_below(keys, extra)
        edges, order = np.unique(np.concatenate([edges, extra]), return_index=True)
        below, before = np.concatenate([below, counted])[order], np.concatenate([before, rows[:-1]])[order]
    allowed = max(GROUP_TOLERANCE * total / shards, largest)
    whole = below[np.searchsorted(edges, ends)]
    starts = [0]
    for target, exact in zip(targets, chosen, strict=True):
        nearest = int(np.argmin(np.abs(whole - target)))
        start = ends[nearest] if abs(int(whole[nearest]) - int(target)) <= allowed else exact
        starts.append(max(int(start), starts[-1]))

    # Neighbouring intervals of a shard form parts of bounded size.
    keep, since = [0], 0
    fixed = set(starts)
    for i in range(1, len(edges) - 1):
        if int(edges[i]) in fixed or below[i + 1] - below[since] > PART_BYTES:
            keep.append(i)
            since = i
    keep.append(len(edges) - 1)
    return edges[keep], below[keep], before[keep], np.array(starts, np.int64)


def _count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe, and at last the number of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column("key").to_numpy(), "right")
            np.add.at(size, at, batch.column("size").to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["at", "size", "rows"])

    counted = keys.mapInArrow(count, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows")).collect()
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for at, s, r in counted:
        size[at], rows[at] = s, r
    return np.cumsum(size)[:-1], np.cumsum(rows)
