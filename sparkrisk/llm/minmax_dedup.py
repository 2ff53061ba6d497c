"""Find near-duplicate documents by min-max hashing.

A set's signature holds the smallest and the largest of its shingles under each of a number
of random orders. Either one is the same in two sets with a probability equal to their
Jaccard similarity, so each order, which costs one hash of every shingle, gives two values.
Signatures are cut into bands; sets that agree in a band are candidates. Candidates are
then compared on their full sets, so nothing is linked by a guess.

Groups of candidates can be large. Each is cut into blocks, and every block is compared in
itself and with a few pivots of its group. Most copies of one text are linked after that.
Blocks are then formed anew by what is linked, and only those that may still add a link
are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.llm.components import connected_components, local_stars
from sparkrisk.llm.jaccard_join import similar
from sparkrisk.llm.packed import binary_rows, bucket_count, bucket_of, by_bucket, hash_filter, lengths_of, runs, values_of
from sparkrisk.llm.words import chunks, mixed, shingle_sets
from sparkrisk.sources.tables import read_table

#: Sets with a similarity of 0.8 agree in none of 40 bands of 5 values once in 8 million times.
BANDS, BAND_VALUES = 40, 5
#: Sets and shingles in a block, and pivots of a group of several blocks.
BLOCK_SETS, BLOCK_SHINGLES, PIVOTS = 2048, 1 << 20, 32

_NO_ID = (1 << 63) - 1
_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, BANDS * BAND_VALUES // 2, np.uint64) * np.uint64(2) + np.uint64(1)
_MEMBER = np.uint64(0xC2B2AE3D27D4EB4F)


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in ``documents``: 4-word shingles, a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=80)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts are nearly the same.

    A row's set holds its distinct lower-case (A-Z) shingles of ``words`` words; a text of
    fewer words is one shingle, and a null, empty or blank text has an empty set, which is
    linked with nothing. Rows link if ``100 * intersection >= percent * union``.

    Returns, for every row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable by links, its own included) and ``kept`` (whether that is its own). Repeated
    rows and ids link by their texts like any others; rows without a doc_id come last in
    their group. Other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")  # the bands would miss links below
    spark = docs.sparkSession
    folder = run_dir(spark, "minmax_dedup")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.col("text").cast("string"))
    texts.mapInArrow(partial(_sign, words=words), "id long, n_shingles long, set_id long, bands binary").write.parquet(
        f"{folder}/rows"
    )
    rows = spark.read.parquet(f"{folder}/rows")

    buckets = bucket_count(spark)
    signed = rows.where("bands is not null").select("set_id", "bands")
    entries = signed.mapInArrow(partial(_enter, buckets=buckets), "bucket int, band binary, set_id binary")
    meetings = entries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_meet, "a long, b long")
    candidates = connected_components(meetings)

    packed = candidates.select("node").mapInArrow(partial(_pack, buckets=buckets), "bucket int, hashes binary")
    wanted = spark.sparkContext.broadcast(hash_filter(packed, buckets))
    texts.select("text").mapInArrow(partial(_sets, words=words, wanted=wanted), "set_id long, shingles binary").dropDuplicates(
        ["set_id"]
    ).join(candidates.toDF("set_id", "root"), "set_id").write.parquet(f"{folder}/sets")

    links = _links(spark.read.parquet(f"{folder}/sets"), percent, folder)
    linked = connected_components(links)
    sets = (
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("id").alias("first_id"))
        .join(linked.toDF("set_id", "root"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    lowest = sets.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = sets.join(lowest, "root").select("set_id", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.join(named, "set_id", "left").select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(_NO_ID)).alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set, the same for equal sets."""
    running = np.r_[np.uint64(0), np.cumsum(mixed(grams ^ _MEMBER))]
    return mixed(running[bounds[1:]] - running[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band hashes of the non-empty sets that start at ``starts``: a row of ``BANDS`` for each.

    The smallest and the largest value under one order go to different bands, so that the
    values of a band are independent.
    """
    bands = np.zeros((2, BANDS // 2, len(starts)), np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        order = grams * multiplier
        for half, ends in enumerate((np.minimum, np.maximum)):
            band = bands[half, i // BAND_VALUES]
            band[:] = mixed(band ^ ends.reduceat(order, starts))
    return (bands.reshape(BANDS, -1) + np.arange(BANDS, dtype=np.uint64)[:, None]).T


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, set and signature of every row; of equal sets in a chunk, one has the signature."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            grams, bounds = shingle_sets(chunk, words)
            sizes, set_ids = np.diff(bounds), _set_ids(grams, bounds)
            first = np.zeros(len(sizes), bool)
            first[np.unique(set_ids, return_index=True)[1]] = True
            first &= sizes > 0
            own = grams[np.repeat(first, sizes)]
            starts = np.r_[0, np.cumsum(sizes[first])][:-1]
            ends = np.r_[0, np.cumsum(np.where(first, BANDS, 0))]
            bands = binary_rows(mixed(signatures(own, starts)).ravel() if len(own) else own, ends)
            ids = batch.column("id").slice(chunk.first_row, len(sizes))
            signed = pa.array(first)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes), pa.array(set_ids), pa.compute.if_else(signed, bands, None)],
                ["id", "n_shingles", "set_id", "bands"],
            )


def _enter(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct band of a batch, however many sets have it.

    The sets of a batch that share a band are linked here. Such a link travels as a band of
    its own, so a very common band costs little more than its sets.
    """
    for batch in batches:
        sets = np.repeat(batch.column("set_id").to_numpy(), BANDS)
        bands = values_of(batch.column("bands"), np.uint64)
        order = np.lexsort((sets, bands))
        bands, sets = bands[order], sets[order]
        first = np.r_[True, bands[1:] != bands[:-1]][: len(bands)]
        lowest = sets[first][np.cumsum(first) - 1]
        root, member = local_stars(lowest[sets != lowest], sets[sets != lowest])
        own = mixed(member.view(np.uint64) ^ _MEMBER)
        bands = np.concatenate([bands[first], own, own])
        sets = np.concatenate([sets[first], root, member])
        yield from by_bucket(bucket_of(bands, buckets), band=bands.astype(np.uint32), set_id=sets)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets that share a band to the smallest of them."""
    for table in runs(batches, "bucket"):
        buckets = np.repeat(
            table["bucket"].to_numpy(), np.concatenate([lengths_of(part, np.uint32) for part in table["band"].chunks])
        )
        bands = values_of(table["band"], np.uint32) | buckets.astype(np.uint64) << np.uint64(32)
        sets = values_of(table["set_id"], np.int64)
        order = np.lexsort((sets, bands))
        bands, sets = bands[order], sets[order]
        first = np.r_[True, bands[1:] != bands[:-1]][: len(bands)]
        lowest = sets[first][np.cumsum(first) - 1]
        root, member = local_stars(lowest[sets != lowest], sets[sets != lowest])
        yield pa.RecordBatch.from_arrays([pa.array(root), pa.array(member)], ["a", "b"])


def _pack(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column("node").to_numpy().view(np.uint64)
        yield from by_bucket(bucket_of(hashes, buckets), hashes=hashes.astype(np.uint32))


def _sets(batches: Iterator[pa.RecordBatch], words: int, wanted) -> Iterator[pa.RecordBatch]:
    """The shingles of candidate sets, each once a chunk."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            grams, bounds = shingle_sets(chunk, words)
            sizes, set_ids = np.diff(bounds), _set_ids(grams, bounds)
            keep = np.zeros(len(sizes), bool)
            keep[np.unique(set_ids, return_index=True)[1]] = True
            keep &= (sizes > 0) & wanted.value.has(set_ids.view(np.uint64))
            shingles = binary_rows(grams[np.repeat(keep, sizes)], np.r_[0, np.cumsum(sizes[keep])])
            yield pa.RecordBatch.from_arrays([pa.array(set_ids[keep]), shingles], ["set_id", "shingles"])


def _links(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Edges ``a``, ``b`` that connect the similar sets of each candidate group (``root``)."""
    spark = sets.sparkSession
    many = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(F.octet_length("shingles")) / (8 * BLOCK_SHINGLES)))
    groups = sets.groupBy("root").agg(many.alias("blocks"), F.count("*").alias("size"))
    grouped = sets.join(groups, "root")
    own = F.array(F.pmod(F.xxhash64("set_id"), "blocks"))
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("root", "set_id"), F.ceil(F.col("size") / PIVOTS)) == 0)
    blocks = F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own)
    tasks = grouped.withColumn("task", F.explode(blocks)).withColumn("task", F.xxhash64("root", "task"))
    _compared(tasks, percent).write.parquet(f"{folder}/links/step=1")
    links = spark.read.parquet(f"{folder}/links/step=1")

    # What is linked stays together: a large class has blocks of its own, small ones share blocks.
    large = grouped.where("blocks > 1").join(connected_components(links).toDF("set_id", "class"), "set_id", "left")
    large = large.withColumn("class", F.coalesce("class", "set_id"))
    sizes = large.groupBy("root", "class").agg(many.alias("parts"))
    large = large.join(sizes, ["root", "class"]).withColumn("alone", F.when(F.col("parts") > 1, F.col("class")))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("set_id"), "parts")).otherwise(F.pmod(F.xxhash64("class"), "blocks"))
    large = large.withColumn("block", F.xxhash64("root", "alone", part)).drop("class", "parts", "blocks", "size")
    found = large.select("root", "block", "alone").distinct()
    other = found.toDF("root", "other", "other_alone")
    pairs = found.join(other, "root").where("block <= other and not (alone <=> other_alone and alone is not null)")
    pairs = pairs.select(F.xxhash64("block", "other").alias("task"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    _compared(large.join(pairs, "block"), percent).write.parquet(f"{folder}/links/step=2")
    return links.unionByName(spark.read.parquet(f"{folder}/links/step=2"))


def _compared(tasks: DataFrame, percent: int) -> DataFrame:
    ordered = tasks.select("task", "set_id", "shingles").repartition("task").sortWithinPartitions("task")
    return ordered.mapInArrow(partial(_compare, percent=percent), "a long, b long")


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare all sets of a task with one another."""
    for table in runs(batches, "task"):
        task, set_ids = table["task"].to_numpy(), table["set_id"].to_numpy()
        ends = np.r_[0, np.cumsum(np.concatenate([lengths_of(part, np.uint64) for part in table["shingles"].chunks]))]
        grams = values_of(table["shingles"], np.uint64)
        starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
        for start, stop in zip(starts, np.r_[starts[1:], len(task)], strict=True):
            a, b = np.nonzero(np.triu(similar([grams[ends[i] : ends[i + 1]] for i in range(start, stop)], percent)))
            root, member = local_stars(set_ids[start:stop][a], set_ids[start:stop][b])
            yield pa.RecordBatch.from_arrays([pa.array(root), pa.array(member)], ["a", "b"])
