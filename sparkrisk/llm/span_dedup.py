"""Remove long byte strings that already occur in an earlier document.

Two suffixes that agree on ``length`` bytes must be brought together without sorting all
suffixes of the corpus. As in blockwise suffix sorting with a difference cover, a sparse
sample of positions stands in for all: each window of ``length`` bytes is represented by
the position in it whose short gram has the smallest hash. Equal windows have the same
representative at the same offset, which is what a periodic difference cover guarantees,
with less than a third of the positions.

1. The sample grams of all documents are counted by hash in a table of fixed size. (When it
   fills up at very large inputs, more windows travel than need to; the result is the same.)
2. Windows whose representative occurs more than once go to that gram's suffix bucket. Neighbouring
   windows share it, so they travel as one string.
3. Buckets are sorted one at a time. Within a run of equal windows, all but those of the
   smallest document are covered.
4. The covered spans are merged per document and joined to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.llm.packed import (
    FrequencyTable,
    binary_rows,
    bucket_count,
    bucket_of,
    by_bucket,
    frequency_table,
    reported_hashes,
    runs,
    values_of,
)
from sparkrisk.llm.words import CHUNK_BYTES, Chunk, chunks, mixed, prefix_hashes, span_hashes
from sparkrisk.sources.tables import read_table

#: Bytes of the grams that represent windows.
GRAM = 17
#: Text worked on at a time. Arrays of several times this size are held at once.
PIECE_BYTES = 1 << 22

_LOWEST = -(1 << 63)


def repeated_spans_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing 50-byte strings of earlier documents leaves of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_spans(docs, 50).mapInArrow(
        _report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with every byte taken out of ``text`` that a ``length``-byte string covers
    which also starts in a row with a smaller ``doc_id``.

    Matches are judged on the input texts, never cross rows, and may overlap. A character
    of several bytes goes only if all of them are covered. All rows and columns are kept,
    ``n_chars``, if present, follows the text, and a text may end up empty. A null text stays
    null. A null doc_id counts as the smallest; rows that repeat a doc_id don't cover each other.
    """
    names = [c for c in docs.columns if c != "text"]
    prefixed = docs.select(F.struct(*names).alias("others"), F.col("doc_id").cast("long"), "text")
    cut = with_spans(prefixed, length).select("others", "text", "spans")
    kept = cut.mapInArrow(_cut, cut.select("others", "text").schema)
    columns = {c: F.col("others").getField(c) for c in names} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(columns[c].alias(c) for c in docs.columns))


def with_spans(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with ``spans``: packed 64-bit start and end of each covered run of bytes."""
    spark = docs.sparkSession
    folder = run_dir(spark, "span_dedup")
    buckets, targets = bucket_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)).alias("doc"), F.hash("text").alias("copy")]
    texts = docs.select(*keys, F.col("text").cast("string").alias("text"))

    grams = texts.select("text").mapInArrow(
        partial(_sample, length=length, buckets=buckets), "bucket int, hashes binary"
    )
    frequencies = spark.sparkContext.broadcast(frequency_table(grams, buckets))
    strings = texts.mapInArrow(
        partial(_strings, length=length, buckets=buckets, frequencies=frequencies),
        "bucket int, doc binary, copy binary, start binary, windows binary, covered binary, size binary, bytes binary",
    )
    covered = strings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        partial(_sort_buckets, length=length, targets=targets), "bucket int, doc binary, copy binary, start binary, end binary"
    )
    covered.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _merge, "doc long, copy int, spans binary"
    ).write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    return docs.withColumns({"_doc": keys[0], "_copy": keys[1]}).join(
        spans.select(F.col("doc").alias("_doc"), F.col("copy").alias("_copy"), "spans"), ["_doc", "_copy"], "left"
    ).drop("_doc", "_copy")


def representatives(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one representative gram.

    Returns each run's text, first position in the chunk, number of windows and gram hash.
    """
    size = len(chunk.data)
    gram = min(GRAM, length)
    if size < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    prefix = prefix_hashes(chunk.data, lower=False)
    at = np.arange(size - gram + 1)
    lowest = span_hashes(prefix, at, at + gram)
    width, reach = length - gram + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    text_sizes = np.diff(chunk.offsets)
    windows = np.maximum(text_sizes - length + 1, 0)
    inside = np.zeros(size + 1, np.int8)
    own = windows > 0
    np.add.at(inside, chunk.offsets[:-1][own], 1)
    np.add.at(inside, (chunk.offsets[:-1] + windows)[own], -1)
    inside = np.cumsum(inside[: len(lowest)], dtype=np.int8).astype(bool)
    change = np.ones(len(lowest), bool)
    change[1:] = (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])
    change[chunk.offsets[:-1][own]] = True
    starts = np.flatnonzero(change)
    counts = np.diff(np.r_[starts, len(lowest)])
    keep = inside[starts]
    starts, counts = starts[keep], counts[keep]
    return np.searchsorted(chunk.offsets, starts, "right") - 1, starts, counts, lowest[starts]


def _sample(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in _several(chunks(batch.column("text"))):
            yield reported_hashes(np.concatenate([representatives(chunk, length)[3] for chunk in some]), buckets)


def _several(parts: Iterator[Chunk]) -> Iterator[list[Chunk]]:
    """Chunks to be worked on together: about ``PIECE_BYTES`` of text, however much a batch holds."""
    held: list[Chunk] = []
    for chunk in parts:
        held.append(chunk)
        if sum(len(x.data) for x in held) >= PIECE_BYTES:
            yield held
            held = []
    if held:
        yield held


def _strings(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int, frequencies
) -> Iterator[pa.RecordBatch]:
    """Runs of windows with a marked gram, as one string each.

    If several documents of a piece have the same string, only the smallest document's
    goes out; the others' are covered. So a passage found in very many documents costs a
    few strings for each task.
    """
    for batch in batches:
        docs, copies = batch.column("doc").to_numpy(), batch.column("copy").to_numpy()
        for some in _several(chunks(batch.column("text"))):
            yield from _strings_of(some, docs, copies, length, buckets, frequencies.value)


def _strings_of(
    some: list[Chunk], docs: np.ndarray, copies: np.ndarray, length: int, buckets: int, frequencies: FrequencyTable
) -> Iterator[pa.RecordBatch]:
    found = []
    for chunk in some:
        rows, starts, windows, grams = representatives(chunk, length)
        keep = np.flatnonzero(frequencies.classes(grams))
        rows, starts, windows, bucket = rows[keep], starts[keep], windows[keep], bucket_of(grams[keep], buckets)
        sizes = windows + length - 1
        whole = span_hashes(prefix_hashes(chunk.data, lower=False), starts, starts + sizes)
        found.append((rows + chunk.first_row, starts - chunk.offsets[rows], windows, bucket, whole,
                      gathered(chunk.data, starts, sizes)))
    rows, starts, windows, bucket, whole, data = (np.concatenate(x) for x in zip(*found, strict=True))
    doc = docs[rows]
    order = np.lexsort((doc, whole))
    first = np.flatnonzero(np.r_[True, whole[order][1:] != whole[order][:-1]][: len(order)])
    smallest = np.repeat(doc[order[first]], np.diff(np.r_[first, len(order)]))
    covered = np.zeros(len(doc), bool)
    covered[order] = doc[order] > smallest
    sizes = np.where(covered, 0, windows + length - 1)
    data = data[np.repeat(~covered, windows + length - 1)]
    yield from _by_bucket_with_bytes(bucket, data, sizes, doc=doc, copy=copies[rows], start=starts,
                                     windows=windows.astype(np.uint32), covered=covered.astype(np.uint8))


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several spans, one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def _by_bucket_with_bytes(
    buckets: np.ndarray, data: np.ndarray, sizes: np.ndarray, **fields: np.ndarray
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(buckets, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    data = gathered(data, starts, sizes[order])
    ordered = buckets[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    bounds = np.r_[first, len(ordered)]
    columns = [pa.array(ordered[first].astype(np.int32))]
    columns += [binary_rows(values[order], bounds) for values in fields.values()]
    columns += [binary_rows(sizes[order].astype(np.uint32), bounds)]
    columns += [binary_rows(data, np.r_[0, np.cumsum(sizes[order])][bounds])]
    yield pa.RecordBatch.from_arrays(columns, ["bucket", *fields, "size", "bytes"])


def _sort_buckets(batches: Iterator[pa.RecordBatch], length: int, targets: int) -> Iterator[pa.RecordBatch]:
    """Sort one bucket's windows at a time, then send on the spans of the covered ones."""
    spans = []
    for table in runs(batches, "bucket"):
        own = table["bucket"].to_numpy()
        edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        for start, stop in zip(edges, np.r_[edges[1:], len(own)], strict=True):
            spans += _covered_spans(table.slice(int(start), int(stop - start)), length)
    if spans:
        doc, copy, start, end = (np.concatenate(x) for x in zip(*spans, strict=True))
        to = (mixed(doc.view(np.uint64)) % np.uint64(targets)).astype(np.int64)
        yield from by_bucket(to, doc=doc, copy=copy, start=start, end=end)


def _covered_spans(rows: pa.Table, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    doc, copy = values_of(rows["doc"], np.int64), values_of(rows["copy"], np.int32)
    begin, windows = values_of(rows["start"], np.int64), values_of(rows["windows"], np.uint32).astype(np.int64)
    sizes = values_of(rows["size"], np.uint32).astype(np.int64)
    known = np.flatnonzero(values_of(rows["covered"], np.uint8))
    yield doc[known], copy[known], begin[known], begin[known] + windows[known] + length - 1
    sent = np.flatnonzero(sizes)
    if len(sent):
        covered = _covered_windows(values_of(rows["bytes"], np.uint8), sizes[sent], doc[sent], length)
        owner = np.repeat(sent, windows[sent])
        first = np.cumsum(windows[sent]) - windows[sent]
        at = np.arange(len(covered)) - np.repeat(first, windows[sent]) + begin[owner]
        new = np.ones(len(owner) + 1, bool)
        new[1:-1] = owner[1:] != owner[:-1]
        opens = np.flatnonzero(covered & (new[:-1] | ~np.r_[False, covered[:-1]]))
        closes = np.flatnonzero(covered & (new[1:] | ~np.r_[covered[1:], False]))
        yield doc[owner[opens]], copy[owner[opens]], at[opens], at[closes] + length


def _covered_windows(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each window of the strings, in order: does a smaller document have an equal one?"""
    ends = np.r_[0, np.cumsum(sizes)]
    hashes, first = [], 0
    while first < len(sizes):
        last = max(int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1, first + 1)
        part = data[ends[first] : ends[last]]
        counts = sizes[first:last] - length + 1
        offset = ends[first:last] - ends[first] - (np.cumsum(counts) - counts)
        at = np.arange(int(counts.sum())) + np.repeat(offset, counts)
        hashes.append(span_hashes(prefix_hashes(part, lower=False), at, at + length))
        first = last
    hashes = np.concatenate(hashes)
    doc = np.repeat(docs, sizes - length + 1)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    smallest = np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.r_[first, len(order)]))
    covered = np.empty(len(order), bool)
    covered[order] = doc[order] > smallest
    return covered


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the covered spans of each row where they overlap or touch."""
    for rows in runs(batches, "bucket"):
        doc, copy = values_of(rows["doc"], np.int64), values_of(rows["copy"], np.int32)
        start, end = values_of(rows["start"], np.int64), values_of(rows["end"], np.int64)
        order = np.lexsort((start, copy, doc))
        doc, copy, start, end = doc[order], copy[order], start[order], end[order]
        new = np.r_[True, (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1])]
        shift = (np.cumsum(new) - 1) * (int(end.max()) + 1)
        furthest = np.maximum.accumulate(end + shift)
        opens = np.flatnonzero(new | np.r_[True, (start + shift)[1:] > furthest[:-1]])
        closes = furthest[np.r_[opens[1:], len(end)] - 1] - shift[opens]
        first = np.flatnonzero(new[opens])
        pairs = np.stack([start[opens], closes], 1).ravel()
        spans = binary_rows(pairs, 2 * np.r_[first, len(opens)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[opens][first]), pa.array(copy[opens][first]), spans], ["doc", "copy", "spans"]
        )


def _kept(text: bytes, spans: bytes | None, characters: bool) -> tuple[bytes, int, int]:
    """What is left of ``text``, the bytes removed, and the number of removed runs."""
    pairs = np.frombuffer(spans or b"", np.int64).reshape(-1, 2).tolist()
    parts, at, removed = [], 0, 0
    for start, end in pairs:
        if characters:  # move both ends inwards to where characters start
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
        parts.append(text[at:start])
        at = end
        removed += end - start
    parts.append(text[at:])
    return b"".join(parts), removed, len(pairs)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        sizes, removed, runs_removed, digests = [], [], [], []
        for text, spans in zip(texts, batch.column("spans"), strict=True):
            text = text.as_py() or b""
            kept, n, k = _kept(text, spans.as_py(), characters=False)
            sizes.append(len(text))
            removed.append(n)
            runs_removed.append(k)
            digests.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *map(pa.array, (sizes, removed, runs_removed)), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        if batch.column("spans").null_count < len(texts):
            rows = zip(texts.cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True)
            kept = [t if s is None else _kept(t, s, characters=True)[0] for t, s in rows]
            texts = pa.array(kept, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("others"), texts], ["others", "text"])
