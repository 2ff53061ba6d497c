"""Group documents whose sets of word n-grams are nearly equal (Jaccard similarity join).

The join is exact and size-aware. Shingles have one global order, rarest first, so two
similar sets must share some of their first shingles. What a set contributes depends on
its size: a small ("light") set enumerates all fixed-size subsets of its first shingles,
which are few and very selective; a large ("heavy") set is entered in the inverted list of
each of its first shingles, because its subsets would be too many. The boundary is the
size up to which enumerating costs at most ``SCAN_COST`` times as many entries.

Sets that meet in a list become candidates. Lists aren't expanded into pairs: ordered by
size, each set is chained to the next, which keeps together whatever may be similar. The
sets of each chained group are then compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.llm.components import connected_components, local_stars
from sparkrisk.llm.packed import (
    binary_rows,
    bucket_count,
    bucket_of,
    by_bucket,
    frequency_table,
    lengths_of,
    reported_hashes,
    runs,
    summed_table,
    table_slices,
    values_of,
)
from sparkrisk.llm.words import chunks, mixed, shingle_sets
from sparkrisk.sources.tables import read_table

#: Enumerating subsets may cost this many times the entries that inverted lists take.
SCAN_COST = 2
#: Slots of the fixed-size filter of candidate sets. If it fills up, more sets travel than
#: need to; the result stays the same.
FILTER_SLOTS = 1 << 20
#: Sets and shingles compared with one another in one task.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 20

_NO_ID = (1 << 63) - 1
_PAIR = np.uint64(0xA24BAED4963EE407)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` linked by a Jaccard similarity of 0.85 or more of their
    4-word shingles: one row per document."""
    return jaccard_components(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of ``jaccard_components``, the smallest doc_id's.

    Rows without any words are in no component and all stay, but exact repeats of a row's
    doc_id and text go. Rows stay as they are, whatever their other columns.
    """
    linked = _linked_rows(docs, words, percent)
    first = (F.col("first_id").isNull() | F.col("first_id").eqNullSafe(F.struct("id", "text_id"))).alias("first")
    wanted = linked.where(first).select("id", "text_id").distinct()
    keyed = docs.select(F.struct("*").alias("row"), *_row_key())
    return keyed.join(wanted, ["id", "text_id"], "left_semi").dropDuplicates(["id", "text_id"]).select("row.*")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link the rows of ``docs`` (``doc_id``, ``text``) whose shingle sets are similar.

    A row's set holds its distinct lower-cased (A-Z) shingles of ``words`` words; a text of
    fewer words is one shingle, and a null, empty or blank text has an empty set, which is
    linked with nothing. Two rows link if ``100 * intersection >= percent * union``.

    Returns, for every row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable by links, its own included; null only if all of them are)
    and ``n_links`` (other rows it links to directly). Repeated rows and repeated ids link
    by their texts like any others. Other columns are ignored.
    """
    return _linked_rows(docs, words, percent).select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(F.coalesce("first_id.id", "id"), F.lit(_NO_ID)).alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
    )


def _row_key() -> list[Column]:
    """A row's doc_id, nulls last, and a hash of its text."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    return [doc_id.alias("id"), F.xxhash64("text").alias("text_id")]


def _linked_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Key, set size, links and the first row of the component (null for empty sets) of every row."""
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard_join")
    texts = docs.select(*_row_key(), F.col("text").cast("string").alias("text"))

    texts.mapInArrow(
        partial(_measure, words=words), "id long, text_id long, n_shingles long, set_id long"
    ).write.parquet(f"{folder}/measured")
    rows = spark.read.parquet(f"{folder}/measured")

    buckets = bucket_count(spark)
    hashes = texts.select("text").mapInArrow(
        partial(_report, words=words, buckets=buckets), "bucket int, hashes binary"
    )
    frequencies = spark.sparkContext.broadcast(frequency_table(hashes, buckets))
    entries = texts.select("text").mapInArrow(
        partial(_signatures, words=words, percent=percent, frequencies=frequencies, buckets=buckets),
        "bucket int, signature binary, set_id binary, size binary, early binary",
    )
    chains = entries.repartition("bucket").mapInArrow(partial(_chains, percent=percent), "a long, b long")
    candidates = connected_components(chains)

    links = _compare(texts, rows, candidates, words, percent, folder)
    linked = connected_components(links.select("a", "b"))
    classes = (
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(F.struct("id", "text_id")).alias("first_id"), F.count("*").alias("copies"))
        .join(linked, F.col("set_id") == F.col("node"), "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .join(links.groupBy(F.col("b").alias("linked_set")).agg(F.sum("n_links").alias("n_links")),
              F.col("set_id") == F.col("linked_set"), "left")
        .select("set_id", "root", "first_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("first_id"))
    named = classes.drop("first_id").join(lowest, "root").select("set_id", "first_id", "n_links")
    return rows.join(named, "set_id", "left")


def _set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set, the same for equal sets."""
    running = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mixed(grams ^ _PAIR), out=running[1:])
    return mixed(running[bounds[1:]] - running[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _measure(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and set of every row."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            grams, bounds = shingle_sets(chunk, words)
            part = batch.slice(chunk.first_row, len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_id"), pa.array(np.diff(bounds)), pa.array(_set_ids(grams, bounds))],
                ["id", "text_id", "n_shingles", "set_id"],
            )


def _report(batches: Iterator[pa.RecordBatch], words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each distinct set, for the frequency table."""
    seen: set[int] = set()
    for batch in batches:
        found = []
        for chunk in chunks(batch.column("text")):
            grams, bounds = shingle_sets(chunk, words)
            keep = _unseen(_set_ids(grams, bounds), np.diff(bounds), seen)
            found.append(grams[np.repeat(keep, np.diff(bounds))])
        if found:
            yield reported_hashes(np.concatenate(found), buckets)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - (FILTER_SLOTS.bit_length() - 1))).astype(np.int64)


def _unseen(set_ids: np.ndarray, sizes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Non-empty sets that this task hasn't sent yet, so that copies cost one entry a task."""
    keep = np.zeros(len(set_ids), bool)
    for i, (key, size) in enumerate(zip(set_ids.tolist(), sizes.tolist(), strict=True)):
        if size and key not in seen:
            seen.add(key)
            keep[i] = True
    return keep


def _signatures(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, frequencies, buckets: int
) -> Iterator[pa.RecordBatch]:
    """The entries of each distinct set: subsets of its rarest shingles, or the shingles."""
    seen: set[int] = set()
    for batch in batches:
        found = []
        for chunk in chunks(batch.column("text")):
            grams, bounds = shingle_sets(chunk, words)
            sizes = np.diff(bounds)
            set_ids = _set_ids(grams, bounds)
            # Smaller sets are similar to equal ones only, which share their set_id.
            sizes = np.where(_unseen(set_ids, sizes, seen) & (100 * sizes >= percent * (sizes + 1)), sizes, 0)
            owners = np.repeat(np.arange(len(sizes)), np.diff(bounds))
            order = np.argsort(owners * 4 + frequencies.value.classes(grams), kind="stable")
            found.append(_enter(grams[order], bounds[:-1], sizes, set_ids, percent))
        if found:
            keys, set_ids, sizes, early = (np.concatenate(x) for x in zip(*found, strict=True))
            yield from by_bucket(
                bucket_of(keys, buckets),
                signature=keys.astype(np.uint32),
                set_id=set_ids,
                size=sizes.astype(np.uint32),
                early=early.astype(np.uint8),
            )


def _listed(sizes, percent: int):
    """Of a set's shingles in global order, the first so many hold one of any similar set."""
    return sizes + (-percent * sizes // 100) + 1


def light_boundary(percent: int) -> int:
    """Largest size whose two-shingle subsets cost at most ``SCAN_COST`` entries per list entry.

    Of n + 1 shingles there are n (n + 1) / 2 such subsets, in place of n list entries.
    """
    size = 1
    while _listed(size + 1, percent) + 1 <= 2 * SCAN_COST and size < 1000:
        size += 1
    return size


def _enter(
    grams: np.ndarray, first: np.ndarray, sizes: np.ndarray, set_ids: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets whose shingles stand in global order from ``first`` on.

    Similar sets share at least ``percent`` of the larger one. So among the first
    ``size - needed + k`` shingles of each they share at least k: one for the inverted
    lists, two for the subsets. With a set of at least its own size, a set shares more: the
    first shingle that both have comes early in the smaller one.
    """
    listed = np.where(sizes > 0, _listed(sizes, percent), 0)
    boundary = light_boundary(percent)
    light = (sizes > 0) & (sizes <= boundary)
    heavy = 100 * sizes >= percent * (boundary + 1)  # and light sets that may be similar to heavy ones
    owners = np.repeat(np.flatnonzero(heavy), listed[heavy])
    offset = np.arange(len(owners)) - np.repeat(np.cumsum(listed[heavy]) - listed[heavy], listed[heavy])
    least_shared = -(-2 * percent * sizes // (100 + percent))
    keys, sets, early = [mixed(grams[first[owners] + offset])], [owners], [offset <= (sizes - least_shared)[owners]]
    widest = int((listed[light] + 1).max(initial=0))
    for i in range(widest):
        for j in range(i + 1, widest):
            own = np.flatnonzero(light & (j <= listed))
            one, two = grams[first[own] + i], grams[first[own] + j]
            keys.append(mixed((np.minimum(one, two) * _PAIR) ^ np.maximum(one, two)))
            sets.append(own)
            early.append(np.ones(len(own), bool))
    owners = np.concatenate(sets)
    return np.concatenate(keys), set_ids[owners], sizes[owners], np.concatenate(early)


def _chains(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Connect the sets of each list, each to the next smaller early one if their sizes allow it.

    Of two similar sets, the smaller one is early in some list of both; and if their sizes
    allow it, so do the sizes of all sets between them.
    """
    fields = {"signature": np.uint32, "set_id": np.int64, "size": np.uint32, "early": np.uint8}
    found = []
    for batch in batches:
        columns = [values_of(batch.column(name), kind) for name, kind in fields.items()]
        buckets = np.repeat(batch.column("bucket").to_numpy(), lengths_of(batch.column("early"), np.uint8))
        columns[0] = columns[0] | buckets.astype(np.uint64) << np.uint64(32)
        found.append(columns)
    if not found:
        return
    keys, sets, sizes, early = (np.concatenate(x) for x in zip(*found, strict=True))
    sizes, early = sizes.astype(np.int64), early.astype(bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    order = order[np.r_[same, False] | np.r_[False, same]]  # lists of one set are done
    order = order[np.lexsort((~early[order], sizes[order], keys[order]))]
    keys, sets, sizes, early = keys[order], sets[order], sizes[order], early[order]
    before = np.maximum.accumulate(np.where(early, np.arange(len(keys)), 0))[:-1]
    near = (keys[1:] == keys[before]) & (sets[1:] != sets[before]) & (100 * sizes[before] >= percent * sizes[1:])
    a, b = local_stars(sets[before][near & early[before]], sets[1:][near & early[before]])
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _compare(
    texts: DataFrame, rows: DataFrame, candidates: DataFrame, words: int, percent: int, folder: str
) -> DataFrame:
    """Compare the sets of each candidate group exactly: ``a``, ``b`` and ``n_links``.

    Edges join each linked set ``b`` to the smallest set ``a`` that it reaches within its
    block; ``n_links`` counts the rows whose sets ``b`` links to in that block. A group
    beyond one block is split, and each pair of its blocks is a task of its own.
    """
    spark = texts.sparkSession
    sets = rows.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    members = sets.join(candidates, F.col("set_id") == F.col("node")).select("set_id", "root", "n_shingles", "copies")
    blocks = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    members.select("set_id", "root", "copies", "block", "blocks").write.parquet(f"{folder}/candidates")
    members = spark.read.parquet(f"{folder}/candidates")

    wanted = summed_table(members.select("set_id").mapInArrow(_mark, "slice int, counts binary"), FILTER_SLOTS)
    wanted = spark.sparkContext.broadcast(np.packbits(wanted > 0))
    tasks = (
        texts.select("text")
        .mapInArrow(partial(_sets, words=words, wanted=wanted), "set_id long, shingles binary")
        .join(members, "set_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))
        .select("task", "set_id", "copies", (F.col("block") > F.col("other")).alias("second"),
                (F.col("block") == F.col("other")).alias("alone"), "shingles")
    )
    tasks.repartition("task").sortWithinPartitions("task").mapInArrow(
        partial(_link, percent=percent), "a long, b long, n_links long"
    ).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(FILTER_SLOTS, np.uint32)
    for batch in batches:
        table[_slots(batch.column("set_id").to_numpy().view(np.uint64))] = 1
    yield table_slices(table)


def _sets(batches: Iterator[pa.RecordBatch], words: int, wanted) -> Iterator[pa.RecordBatch]:
    """The shingles of the sets in ``wanted``, a fixed-size filter that may let others pass."""
    marked = np.unpackbits(wanted.value).astype(bool)
    seen: set[int] = set()
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            grams, bounds = shingle_sets(chunk, words)
            set_ids = _set_ids(grams, bounds)
            sizes = np.where(marked[_slots(set_ids.view(np.uint64))], np.diff(bounds), 0)
            keep = _unseen(set_ids, sizes, seen)
            if keep.any():
                kept = np.repeat(keep, np.diff(bounds))
                packed = binary_rows(grams[kept], np.r_[0, np.cumsum(np.diff(bounds)[keep])])
                yield pa.RecordBatch.from_arrays([pa.array(set_ids[keep]), packed], ["set_id", "shingles"])


def _link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, "task"):
        task = table["task"].to_numpy()
        sets, copies = table["set_id"].to_numpy(), table["copies"].to_numpy()
        second, alone = table["second"].to_numpy(), table["alone"].to_numpy()
        sizes = np.concatenate([lengths_of(part, np.uint64) for part in table["shingles"].chunks])
        grams = values_of(table["shingles"], np.uint64)
        ends = np.r_[0, np.cumsum(sizes)]
        edges = [np.flatnonzero(np.r_[True, task[1:] != task[:-1]]), [len(task)]]
        out = []
        for start, stop in zip(edges[0], np.concatenate(edges)[1:], strict=True):
            own, first = np.unique(sets[start:stop], return_index=True)  # tasks may have sent copies
            first = first + start
            if len(own) < 2:
                continue
            parts = [grams[ends[i] : ends[i + 1]] for i in first]
            linked = similar(parts, percent)
            if not alone[start]:
                linked &= second[first][:, None] != second[first]
            a, b = np.nonzero(linked)
            if len(a):
                root, member = local_stars(own[a], own[b])
                out.append((root, member, np.zeros(len(root), np.int64)))
                out.append((own, own, linked @ copies[first]))
        if out:
            a, b, n = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n_links"])


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of these sets are similar to one another, as a square boolean matrix."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owners, column = owners[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for start in range(0, int((count > 1).sum()), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owners[part], column[part] - start] = 1
        overlap += holds @ holds.T
    found = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    np.fill_diagonal(found, False)
    return found
