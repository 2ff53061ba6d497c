"""Pack documents into training sequences of fixed length (conflict-constrained best fit).

Documents are placed from the largest to the smallest, each into the open bin that it fills
up best. A bin carries two bitmaps, of the sources and of the duplicate clusters in it, and
takes no second document of either, so that no sequence is one site's or repeats itself.
Bins are ordered by the room they have left; from the first one with enough room, the
search goes on to the next until the bitmaps allow it, which gives the tightest compatible
bin.

Spark deals the documents at random to groups of bounded size, one task packs a group, and
bins never cross groups. A few thousand documents per group leave next to no room unused,
and a common source is spread evenly.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.llm.minmax_dedup import near_duplicates
from sparkrisk.llm.words import chunks, words
from sparkrisk.sources.tables import read_table

#: Tokens of a sequence, and documents packed in one task.
CAPACITY, GROUP_ROWS = 2048, 4096


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2,048 tokens, near copies in different ones.

    Near copies are linked by a similarity of 0.8 or more on five-word shingles.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))  # a doc_id may occur with several texts
    copies = near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    clusters = copies.where("n_shingles > 0").select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("cluster"))
    return pack(docs.join(clusters.distinct(), "row_key", "left"), cluster="cluster")


def pack(docs: DataFrame, capacity: int = CAPACITY, cluster: str | None = None) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``, ``source``) to bins of ``capacity`` tokens.

    A text has one token for each word and one for its end; null and empty texts have the
    latter only. A text longer than a bin is cut into full pieces, which fill bins of their
    own, and a rest. Rows with equal values in the bigint column named by ``cluster`` form a
    duplicate cluster; without it, or where it is null, rows with equal texts do. Null sources
    and null texts conflict with nothing. Other columns are ignored.

    Returns, per piece: ``doc_id``, ``piece`` (from 0), ``first_token`` and ``n_tokens`` of the
    text, ``bin_id``, ``bin_offset`` (where it starts in the bin) and ``source``.
    """
    folder = run_dir(docs.sparkSession, "packing")
    same_text = F.xxhash64("text")
    docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.when(F.length("text") > 0, F.coalesce(cluster, same_text) if cluster else same_text).alias("cluster"),
        F.col("text").cast("string").alias("text"),
    ).mapInArrow(_sizes, "doc_id long, source string, cluster long, size long").withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/sizes")
    sizes = docs.sparkSession.read.parquet(f"{folder}/sizes")
    groups = max(1, math.ceil(sizes.count() / GROUP_ROWS))
    pieces = sizes.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / capacity))))
    pieces = pieces.select(
        F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"),
        "row",
        "doc_id",
        "source",
        "cluster",
        "piece",
        (F.col("piece") * capacity).alias("first_token"),
        F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity).alias("n_tokens"),
    )

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n_tokens", "descending"), ("row", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(*(rows[c].to_pylist() for c in ("n_tokens", "source", "cluster")), capacity)
        bins = np.array(bins, np.int64) + (rows["group"][0].as_py() << 32)
        places = {"bin_id": pa.array(bins), "bin_offset": pa.array(offsets, pa.int64())}
        return pa.table({c: places.get(c, rows[c] if c in rows.column_names else None) for c in names})

    names = ["doc_id", "piece", "first_token", "n_tokens", "bin_id", "bin_offset", "source"]
    types = [f"{name} {'string' if name == 'source' else 'long'}" for name in names]
    return pieces.groupBy("group").applyInArrow(fill, ", ".join(types))


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item, and where it starts there, for items from largest to smallest."""
    source_bits = {key: 1 << i for i, key in enumerate(dict.fromkeys(x for x in sources if x is not None))}
    repeated = [key for key, n in Counter(clusters).items() if n > 1 and key is not None]
    cluster_bits = {key: 1 << i for i, key in enumerate(repeated)}
    room: list[tuple[int, int]] = []  # room left and number of each open bin, in order
    held: list[tuple[int, int]] = []  # bitmaps of each bin's sources and clusters
    bins, offsets = [], []
    least = min(sizes, default=0)
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        own_source, own_cluster = source_bits.get(source, 0), cluster_bits.get(cluster, 0)
        at = bisect_left(room, (size, -1))
        while at < len(room):
            there = held[room[at][1]]
            if not (there[0] & own_source or there[1] & own_cluster):
                break
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
            held[chosen] = held[chosen][0] | own_source, held[chosen][1] | own_cluster
        else:
            left, chosen = capacity, len(held)
            held.append((own_source, own_cluster))
        bins.append(chosen)
        offsets.append(capacity - left)
        if left - size >= least:
            insort(room, (left - size, chosen))
    return bins, offsets


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            counts = np.diff(words(chunk).bounds) + 1
            part = batch.slice(chunk.first_row, len(counts))
            names = ["doc_id", "source", "cluster"]
            yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(counts)], [*names, "size"])
