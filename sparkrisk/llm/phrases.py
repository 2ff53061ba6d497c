"""Find phrases whose words occur together more often than chance would have it.

Nearly all word sequences of a corpus are rare, and a table of all of them would be larger
than the corpus. So a first pass only finds out which may be frequent. Tasks summarise
their sequences per hash partition, and each partition merges its summaries by the method
of Misra and Gries: of all counters beyond a capacity, the excess is subtracted from every
counter. With more counters than the partition's mass divided by the threshold, less than
the threshold is subtracted in all, so every frequent sequence survives. Sequences of three
and more words are summarised only where each pair of neighbours has survived. A second
pass counts the survivors exactly, by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.llm.packed import binary_rows, bucket_count, bucket_of, by_bucket, hash_filter, values_of
from sparkrisk.llm.words import Chunk, Words, chunks, mixed, ngram_hashes, texts_at, word_hashes, words
from sparkrisk.sources.tables import read_table

#: Phrases don't go across these: full stop, comma, semicolon, colon, marks, line ends.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Text summarised at a time. Larger pieces repeat themselves more and so send less.
PIECE_BYTES = 1 << 22
#: A task sends its exact counts whenever it holds more than so many.
HELD_SEQUENCES = 1 << 20


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))


def collocations(
    docs: DataFrame, min_count: int = 100, top: int = 2000, longest: int = 5, covered_percent: int = 100
) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang``, ``text``).

    A phrase is 2 to ``longest`` words in a row, in lower case (A-Z), that occur at least
    ``min_count`` times. Cut in two, its parts occur ``l`` and ``r`` times; its score is
    ``1000 * a * n / (l * r)``, rounded down, at the cut that makes it lowest (ties: the
    first), where ``a`` counts the phrase and ``n`` all words of the language. A phrase is
    left out if one that contains it is at least ``covered_percent`` as frequent.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ordered within
    a language by score, ``a`` (both descending) and phrase. A null language counts as
    ``und``, a null text as empty; repeated rows count again; other columns are ignored.
    """
    if longest < 2 or min_count < 2:
        raise ValueError("longest and min_count must be 2 or more")
    counts = frequent_sequences(docs, min_count, longest)
    totals = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    known = counts.where("phrase is not null")
    phrases = known.where("words > 1").withColumnRenamed("count", "a")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cut = cut.withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    exact = "decimal(19,0)"
    scored = (
        cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn(
            "score", F.expr(f"(cast(1000 * a as {exact}) * cast(n as {exact})) div (cast(l as {exact}) * cast(r as {exact}))")
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    # A phrase one word longer is at least as frequent as any longer one around it.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    covers = (
        phrases.where("words > 2")
        .select("lang", F.explode(shorter).alias("phrase"), F.col("a").alias("cover"))
        .groupBy("lang", "phrase")
        .agg(F.max("cover").alias("cover"))
    )
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("cover").isNull() | (100 * F.col("cover") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def frequent_sequences(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Exact counts of all sequences of 1 to ``longest`` words with at least ``min_count`` occurrences.

    Returns ``lang``, ``phrase``, ``words`` (its length) and ``count``, and for each language a row
    with a null phrase that counts all its words.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )
    buckets = bucket_count(spark)
    filters = []
    for lengths in ([1, 2], list(range(3, longest + 1))):
        if lengths:
            summaries = texts.mapInArrow(
                partial(_summarise, lengths=lengths, pairs=filters[0] if filters else None, buckets=buckets, most=min_count),
                "bucket int, mass long, sequences binary, counts binary",
            )
            ordered = summaries.repartition("bucket").sortWithinPartitions("bucket", F.desc_nulls_last("mass"))
            path = f"{folder}/survivors_{lengths[0]}"
            ordered.mapInArrow(partial(_merge, threshold=min_count), "bucket int, hashes binary").write.parquet(path)
            filters.append(spark.sparkContext.broadcast(hash_filter(spark.read.parquet(path), buckets)))
    # A task sends each sequence once, so no more tasks than can run at a time.
    texts.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        partial(_count, filters=filters, longest=longest), "lang string, phrase string, words int, count long"
    ).groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(
        F.col("phrase").isNull() | (F.col("count") >= min_count)
    ).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


class Summary:
    """Misra-Gries counters of one hash partition."""

    def __init__(self, threshold: int) -> None:
        self.threshold = threshold
        self.mass = 0  # all that will be added; known before the first counter comes
        self.subtracted = 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    @property
    def capacity(self) -> int:
        return self.mass // self.threshold + 1

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts.astype(np.int64)))
        if sum(len(x) for x, _ in self.waiting) > max(self.capacity, 1 << 16):
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting, strict=True))
        self.waiting = []
        self.keys, place = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            excess = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            self.subtracted += int(excess)
            self.counts -= excess
            self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]

    def frequent(self) -> np.ndarray:
        """All keys added at least ``threshold`` times, and some that came close."""
        self.merge()
        return self.keys[self.counts + self.subtracted >= self.threshold]


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[Chunk, Words, np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """Words of a part of a batch with their hashes, their place (equal where no break lies
    between two words) and their language, a number in the list of languages."""
    langs = batch.column("lang").dictionary_encode()
    names = langs.dictionary.to_pylist()
    for chunk in chunks(batch.column("text"), PIECE_BYTES):
        found = words(chunk, BLANKS + BREAKS)
        texts = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(found.bounds))
        breaks = np.cumsum(np.isin(chunk.data, np.frombuffer(BREAKS, np.uint8)))
        place = breaks[found.starts] + texts
        lang = langs.indices.to_numpy()[chunk.first_row + texts]
        yield chunk, found, word_hashes(chunk, found), place, lang, names


def _sequences(hashes: np.ndarray, place: np.ndarray, lang: np.ndarray, names: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each word on, different in each language, and whether no break cuts them."""
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names], np.uint64)
    grams = ngram_hashes(hashes, n)
    return mixed(grams ^ salts[lang[: len(grams)]]), place[: len(grams)] == place[n - 1 :][: len(grams)]


def _summarise(
    batches: Iterator[pa.RecordBatch], lengths: list[int], pairs, buckets: int, most: int
) -> Iterator[pa.RecordBatch]:
    """Each piece's sequences and counts per hash partition, and first how much that adds up to."""
    small = np.min_scalar_type(most)
    for batch in batches:
        for _, _, hashes, place, lang, names in _pieces(batch):
            if pairs is not None:
                grams, whole = _sequences(hashes, place, lang, names, 2)
                paired = np.zeros(len(grams), bool)
                paired[whole] = pairs.value.has(grams[whole])
            found = []
            for n in lengths:
                grams, whole = _sequences(hashes, place, lang, names, n)
                for i in range(n - 1 if pairs is not None else 0):
                    whole &= paired[i : i + len(grams)]
                found.append(grams[whole])
            grams, counts = np.unique(np.concatenate(found), return_counts=True)
            counts = np.minimum(counts, most)  # a count of the threshold decides already
            own = bucket_of(grams, buckets)
            mass = np.bincount(own, counts, buckets).astype(np.int64)
            used = np.flatnonzero(mass)
            empty = pa.nulls(len(used), pa.binary())
            yield _summary_rows(pa.array(used), pa.array(mass[used]), empty, empty)
            for part in by_bucket(own, sequences=grams.astype(np.uint32), counts=counts.astype(small)):
                none = pa.nulls(len(part), pa.int64())
                yield _summary_rows(part.column("bucket"), none, part.column("sequences"), part.column("counts"))


def _summary_rows(bucket: pa.Array, mass: pa.Array, sequences: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [bucket.cast(pa.int32()), mass, sequences, counts], ["bucket", "mass", "sequences", "counts"]
    )


def _merge(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Merge the summaries of each hash partition and return the sequences that survive."""
    small = np.min_scalar_type(threshold)
    current, summary = None, Summary(threshold)

    def ended() -> pa.RecordBatch:
        keys = summary.frequent()
        packed = binary_rows(keys, np.array([0, len(keys)]))
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), packed], ["bucket", "hashes"])

    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
        for start, end in zip(starts, np.r_[starts[1:], len(bucket)], strict=True):
            if bucket[start] != current:
                if current is not None:
                    yield ended()
                current, summary = int(bucket[start]), Summary(threshold)
            part = batch.slice(start, end - start)
            totals = part.column("mass").drop_null()
            summary.mass += int(np.sum(totals.to_numpy()))
            part = part.slice(len(totals))
            if len(part):
                summary.add(values_of(part.column("sequences"), np.uint32), values_of(part.column("counts"), small))
    if current is not None:
        yield ended()


class Counts:
    """Sequences counted in a task, each with its text, so that a task sends each one once."""

    def __init__(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # ordered by key
        self.counts = np.zeros(0, np.int64)  # in order of arrival, as are the texts
        self.texts: list[pa.RecordBatch] = []

    def unknown(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add up ``counts`` of distinct sequences and return which of them are new. ``describe`` must follow."""
        at = np.searchsorted(self.keys, keys)
        old = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        old[inside] = self.keys[at[inside]] == keys[inside]
        self.counts[self.places[at[old]]] += counts[old]
        self.keys = np.concatenate([self.keys, keys[~old]])
        self.places = np.concatenate([self.places, len(self.counts) + np.arange((~old).sum())])
        self.counts = np.concatenate([self.counts, counts[~old]])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.places = self.keys[order], self.places[order]
        return ~old

    def describe(self, lang: pa.Array, phrase: pa.Array, n: int) -> None:
        size = pa.array(np.full(len(phrase), n, np.int32))
        self.texts.append(pa.RecordBatch.from_arrays([lang, phrase, size], ["lang", "phrase", "words"]))

    def rows(self) -> Iterator[pa.RecordBatch]:
        sent = 0
        for part in self.texts:
            yield part.append_column("count", pa.array(self.counts[sent : sent + len(part)]))
            sent += len(part)


def _count(batches: Iterator[pa.RecordBatch], filters: list, longest: int) -> Iterator[pa.RecordBatch]:
    """Count the surviving sequences by their text, and all words of each language."""
    counted, totals = Counts(), Counter()
    for batch in batches:
        for chunk, found, hashes, place, lang, names in _pieces(batch):
            plain = chunk.data.copy()
            plain[(plain >= ord("A")) & (plain <= ord("Z"))] += 32
            # All words with one space after each, so that every sequence is one stretch of bytes.
            sizes = found.ends - found.starts + 1
            starts = np.r_[0, np.cumsum(sizes)]
            spaced = np.full(starts[-1], ord(" "), np.uint8)
            inside = np.ones(starts[-1], bool)
            inside[starts[1:] - 1] = False
            spaced[inside] = plain[np.repeat(found.starts - starts[:-1], sizes - 1) + np.flatnonzero(inside)]
            totals.update(dict(zip(names, np.bincount(lang, minlength=len(names)).tolist(), strict=True)))
            for n in range(1, longest + 1):
                grams, whole = _sequences(hashes, place, lang, names, n)
                own = np.flatnonzero(whole)
                own = own[filters[n > 2].value.has(grams[own])]
                keys, first, counts = np.unique(grams[own], return_index=True, return_counts=True)
                own = own[first][counted.unknown(keys, counts)]
                phrase = texts_at(spaced, starts[own], starts[own + n] - starts[own] - 1)
                counted.describe(pa.array(names, pa.string()).take(pa.array(lang[own])), phrase, n)
            if len(counted.keys) > HELD_SEQUENCES:
                yield from counted.rows()
                counted = Counts()
    yield from counted.rows()
    none = pa.nulls(len(totals), pa.string())
    columns = [pa.array(list(totals), pa.string()), none, pa.array([0] * len(totals), pa.int32()), pa.array(list(totals.values()), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "count"])
