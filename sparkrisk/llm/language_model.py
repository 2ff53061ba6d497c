"""Score texts with an n-gram language model held in log-frequency Bloom filters.

A filter stores no n-grams. An n-gram of quantised count q is entered q times, with the
numbers 1 to q; its count is read back by probing 1, 2, 3 and so on until a probe fails. A
token's probability after the two before it is interpolated from such counts, down to exact
counts of single tokens.

The model holds every n-gram that occurs at least twice, so it grows with the training
texts. *Common* n-grams, those that make up at least one in ``COMMON`` of all training tokens,
are in a filter that is sent to every task. There are at most ``COMMON`` of each length, so
its size is bounded (at most 120 MB). The others are in one filter for each bucket of their
hashes, and no task needs more than one of these at a time: texts are read in units of a few
megabytes, each unit asks the buckets for what the common filter doesn't know, and the
answers return to the unit. Counts are quantised alike in both, so it doesn't matter for a
score which of them holds an n-gram. An n-gram is known by its bucket and 32 bits of its hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir, shuffles_deleted
from sparkrisk.llm.packed import (
    binary_rows,
    bucket_count,
    bucket_of,
    by_bucket,
    frequency_table,
    lengths_of,
    reported_hashes,
    runs,
    values_of,
)
from sparkrisk.llm.words import Chunk, chunks, mixed, ngram_hashes, word_hashes, words
from sparkrisk.sources.tables import read_table

COMMON = 1 << 23
#: An n-gram is held from this count on.
LEAST_COUNT = 2
#: Bits of a filter for each entry, and bits set by each.
ENTRY_BITS, PROBES = 16, 8
#: Share of a token's probability that comes from shorter n-grams, by the length of the n-gram.
SHORTER_SHARE = {2: 0.85, 3: 0.6}
#: Text whose n-grams are reported or looked up together.
UNIT_BYTES = 1 << 22
#: N-grams that a task counts at a time.
COUNTED_GRAMS = 1 << 21

_END = np.uint64(0x5851F42D4C957F2D)
_LEVEL, _HALF = 0x9FB21C651E98DF25, np.uint64(0xFFFFFFFF)
#: The highest bit of a key tells n-grams from single tokens.
_GRAM = np.uint64(1 << 63)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a model of those whose hashed id isn't 2 modulo 7."""
    docs = read_table(spark, tables_dir, "documents")
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_texts(docs.select("doc_id", "text", (remainder == 2).alias("held_out")))


def score_texts(docs: DataFrame, entry_bits: int = ENTRY_BITS) -> DataFrame:
    """Learn a model from the rows of ``docs`` that aren't ``held_out``, and score all rows.

    Tokens are the words of ``text`` with A-Z taken as a-z, and one end per text; a null text
    has the end only. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability under single-token
    counts plus one) and ``score`` (under the model). Without training rows both are equal.
    Repeated rows are scored and counted once for each time they occur. With more
    ``entry_bits`` for each entry of a filter, fewer unknown n-grams are taken for known ones.
    """
    spark = docs.sparkSession
    folder, buckets = run_dir(spark, "language_model"), bucket_count(spark)
    texts = docs.select(
        F.monotonically_increasing_id().alias("unit"), F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string").alias("text")
    )
    training = texts.where(~F.col("held_out")).select("text")

    with shuffles_deleted(spark):
        counted = training.mapInArrow(partial(_count_tokens, buckets=buckets), "bucket int, token binary, count binary")
        counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _add_counts, "bucket int, token binary, total binary, tokens long"
        ).write.parquet(f"{folder}/tokens")
        tokens = spark.read.parquet(f"{folder}/tokens")
        total, distinct = tokens.agg(F.sum("tokens"), F.sum(F.length("token") / 8).cast("long")).first()
        total, distinct = total or 0, distinct or 0

        grams = training.mapInArrow(partial(_report_grams, buckets=buckets), "bucket int, hashes binary")
        frequencies = spark.sparkContext.broadcast(frequency_table(grams, buckets))
        least_token = -(-total // COMMON)
        least_level = 1 if least_token <= LEAST_COUNT else 1 + int(np.searchsorted(level_bounds(), least_token))
        _learn(training, tokens.drop("tokens"), frequencies, least_token, least_level, entry_bits, buckets).write.parquet(f"{folder}/model")
        model = spark.read.parquet(f"{folder}/model")
        common = spark.sparkContext.broadcast(_common_entries(model, buckets, least_token, least_level))

        texts.mapInArrow(
            partial(_ask, frequencies=frequencies, common=common, buckets=buckets),
            "unit long, doc_id long, held_out boolean, text string, part int, bucket int, tokens binary, grams binary",
        ).write.option("compression", "zstd").parquet(f"{folder}/asked")
        asked = spark.read.parquet(f"{folder}/asked")
        # Written, so that the questions' shuffle files are gone before the texts are shuffled.
        asked.where("bucket is not null").select("bucket", "unit", "part", "tokens", "grams").unionByName(
            model.select("bucket", "token", "total", "bits"), allowMissingColumns=True
        ).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _answer, "unit long, part int, totals binary, levels binary"
        ).write.option("compression", "zstd").parquet(f"{folder}/answers")

    answers = spark.read.parquet(f"{folder}/answers")
    return (
        asked.where("bucket is null")
        .select("unit", "part", "doc_id", "held_out", "text")
        .unionByName(answers, allowMissingColumns=True)
        .repartition("unit")
        .sortWithinPartitions("unit", "part")
        .mapInArrow(
            partial(_score, frequencies=frequencies, common=common, outcomes=total + distinct + 1, buckets=buckets),
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
        )
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and where the texts start."""
    found = words(chunk)
    hashes = word_hashes(chunk, found)
    counts = np.diff(found.bounds)
    tokens = np.full(len(hashes) + len(counts), _END, np.uint64)
    tokens[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)] = hashes
    return tokens & ~_GRAM, found.bounds + np.arange(len(found.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_tokens(chunk)[0] for chunk in chunks(batch.column("text"))]
        if found:
            token, count = np.unique(np.concatenate(found), return_counts=True)
            yield from by_bucket(bucket_of(token, buckets), token=token, count=count.astype(np.uint32))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their summed counts, and where each occurs first."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]][: len(keys)])
    sums = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    return keys[order][first], sums, order[first]


def _each(table: pa.Table, key: str) -> Iterator[tuple[int, pa.Table]]:
    own = table[key].to_numpy()
    edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
    for start, stop in zip(edges, np.r_[edges[1:], len(own)], strict=True):
        yield int(own[start]), table.slice(int(start), int(stop - start))


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, "bucket"):
        for bucket, rows in _each(table, "bucket"):
            token, count, _ = _summed(values_of(rows["token"], np.uint64), values_of(rows["count"], np.uint32))
            packed = [pa.array([x.tobytes()], pa.binary()) for x in (token, count)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), *packed, pa.array([int(count.sum())])], ["bucket", "token", "total", "tokens"]
            )


def _position(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each key stands in the ordered array ``known``, -1 for absent ones."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _counts_of(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of known keys, 0 for all others."""
    return np.r_[counts, 0][_position(keys, known)]


def _grams(tokens: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of the n-grams within a text."""
    if n == 1:
        return np.arange(len(tokens)), tokens
    inside = np.ones(max(len(tokens) - n + 1, 0), bool)
    for i in range(1, n):  # no text may start inside an n-gram
        inner = starts[1:-1] - i
        inside[inner[(inner >= 0) & (inner < len(inside))]] = False
    at = np.flatnonzero(inside)
    return at, ngram_hashes(tokens, n)[at] | _GRAM


def _report_grams(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text"), UNIT_BYTES):
            tokens, starts = _tokens(chunk)
            yield reported_hashes(np.concatenate([_grams(tokens, starts, n)[1] for n in (2, 3)]), buckets)


def _learn(
    training: DataFrame, tokens: DataFrame, frequencies, least_token: int, least_level: int, entry_bits: int, buckets: int
) -> DataFrame:
    """The model's part for each bucket: exact token counts and two filters, for common and for other n-grams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                tokens, starts = _tokens(chunk)
                for n in (2, 3):
                    _, grams = _grams(tokens, starts, n)
                    held.append(grams[frequencies.value.classes(grams) > 0])
                    size += len(held[-1])
                if size >= COUNTED_GRAMS:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        return by_bucket(bucket_of(grams, buckets), gram=grams.astype(np.uint32), count=counts.astype(np.uint32))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["token", "total", "bits", "common", "common_total", "common_bits"]
        for table in runs(batches, "bucket"):
            for bucket, rows in _each(table, "bucket"):
                token, total = values_of(rows["token"], np.uint64), values_of(rows["total"], np.int64)
                grams, counts, _ = _summed(values_of(rows["gram"], np.uint32), values_of(rows["count"], np.uint32))
                grams, levels = grams[counts >= LEAST_COUNT], count_levels(counts[counts >= LEAST_COUNT])
                high, often = levels >= least_level, total >= least_token
                packed = [
                    token,
                    total,
                    LogFrequencyFilter.of(grams[~high].astype(np.uint64), levels[~high], entry_bits).bits,
                    token[often],
                    total[often],
                    LogFrequencyFilter.of(grams[high].astype(np.uint64), levels[high] - least_level + 1, entry_bits).bits,
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], ["bucket", *names]
                )

    return (
        training.mapInArrow(count, "bucket int, gram binary, count binary")
        .unionByName(tokens, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            enter, "bucket int, token binary, total binary, bits binary, common binary, common_total binary, common_bits binary"
        )
    )


def level_bounds() -> np.ndarray:
    """The least count of each level: two levels for each doubling, from ``LEAST_COUNT`` on."""
    return np.ceil(LEAST_COUNT * 2.0 ** (np.arange(120) / 2) - 1e-6)


def count_levels(counts: np.ndarray) -> np.ndarray:
    """Quantised counts; ``LEAST_COUNT`` has level 1."""
    return np.searchsorted(level_bounds(), counts, "right")


class LogFrequencyFilter:
    """A Bloom filter of (key, level) pairs, in one or more parts of their own size.

    Keys are told apart by their lower 32 bits within a part.
    """

    def __init__(self, bits: np.ndarray, bounds: np.ndarray | None = None) -> None:
        self.bits = bits
        self.bounds = np.array([0, len(bits)]) if bounds is None else bounds  # where the parts start, and the end

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray, entry_bits: int) -> LogFrequencyFilter:
        """Enter each key with the levels 1 to its own."""
        found = cls(np.zeros(int(levels.sum()) * entry_bits // 8 + 8, np.uint8))
        marked = np.zeros(8 * len(found.bits), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            entered = keys[levels >= level]
            for at in found._places(entered, np.zeros(len(entered), np.int64), level):
                marked[at] = True
        found.bits = np.packbits(marked, bitorder="little")
        return found

    def levels(self, keys: np.ndarray, parts: np.ndarray | None = None) -> np.ndarray:
        """Highest level of each key up to which every level is present; 0 for unknown keys."""
        parts = np.zeros(len(keys), np.int64) if parts is None else parts
        found = np.zeros(len(keys), np.int64)
        left, level = np.arange(len(keys)), 1
        while len(left):
            present = np.arange(len(left))
            for at in self._places(keys[left], parts[left], level):
                at = at[present]
                present = present[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0]
            left = left[present]
            found[left] = level
            level += 1
        return found

    def _places(self, keys: np.ndarray, parts: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """The bits of each key's entry, one after another."""
        hashes = mixed((keys & _HALF) + np.uint64(_LEVEL * level % (1 << 64)))
        low, high = hashes & _HALF, (hashes >> np.uint64(32)) | np.uint64(1)
        first, width = 8 * self.bounds[parts], (8 * np.diff(self.bounds)).astype(np.uint64)[parts]
        for _ in range(PROBES):
            yield first + ((low * width) >> np.uint64(32)).astype(np.int64)
            low = (low + high) & _HALF


class CommonEntries(NamedTuple):
    """What every task knows of the model: common tokens in order, and the filter of common n-grams."""

    tokens: np.ndarray
    totals: np.ndarray
    grams: LogFrequencyFilter
    least_token: int
    least_level: int

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of tokens and levels of n-grams, 0 where unknown, and which keys a bucket may know."""
        found, grams = np.zeros(len(keys), np.int64), keys >= _GRAM
        found[~grams] = _counts_of(keys[~grams], self.tokens, self.totals)
        levels = self.grams.levels(keys[grams], bucket_of(keys[grams], len(self.grams.bounds) - 1))
        found[grams] = np.where(levels > 0, levels + self.least_level - 1, 0)
        elsewhere = np.where(grams, self.least_level > 1, self.least_token > 1)
        return found, (found == 0) & elsewhere


def _common_entries(model: DataFrame, buckets: int, least_token: int, least_level: int) -> CommonEntries:
    rows = sorted(model.select("bucket", "common", "common_total", "common_bits").collect(), key=lambda r: r.bucket)
    tokens, totals = (np.frombuffer(b"".join(r[i] for r in rows), dtype) for i, dtype in ((1, np.uint64), (2, np.int64)))
    order = np.argsort(tokens)
    parts = [bytes(8)] * buckets  # a bucket without n-grams has no row
    for row in rows:
        parts[row.bucket] = row.common_bits
    bits, bounds = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    return CommonEntries(tokens[order], totals[order], LogFrequencyFilter(bits, bounds), least_token, least_level)


def _keys(tokens: np.ndarray, starts: np.ndarray, frequencies, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens and n-grams that may be in the model, bucket by bucket.

    Also returns, for n = 1, 2 and 3, the number of the key that ends at each token, or -1.
    """
    ends, found = [], []
    for n in (1, 2, 3):
        at, grams = _grams(tokens, starts, n)
        if n > 1:
            repeated = frequencies.value.classes(grams) > 0
            at, grams = at[repeated], grams[repeated]
        ends.append(at + n - 1 + (n - 1) * len(tokens))
        found.append(grams)
    keys, inverse = np.unique(np.concatenate(found), return_inverse=True)
    order = np.argsort(bucket_of(keys, buckets), kind="stable")
    number = np.empty(len(keys), np.int64)
    number[order] = np.arange(len(keys))
    ending = np.full(3 * len(tokens), -1)
    ending[np.concatenate(ends)] = number[inverse]
    return keys[order], ending.reshape(3, -1)


def _ask(batches: Iterator[pa.RecordBatch], frequencies, common, buckets: int) -> Iterator[pa.RecordBatch]:
    """Each unit's texts, and the tokens and n-grams that it has to look up."""
    names = ["unit", "doc_id", "held_out", "text", "part", "bucket", "tokens", "grams"]
    kinds = [pa.int64(), pa.bool_(), pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    for batch in batches:
        for chunk in chunks(batch.column("text"), UNIT_BYTES):
            texts = batch.slice(chunk.first_row, len(chunk.offsets) - 1)
            unit = texts.column("unit")[0]

            def rows(size: int, **known: pa.Array) -> pa.RecordBatch:
                columns = [known.get(name, pa.nulls(size, kind)) for name, kind in zip(names[1:], kinds, strict=True)]
                return pa.RecordBatch.from_arrays([pa.repeat(unit, size), *columns], names)

            yield rows(texts.num_rows, **{c: texts.column(c) for c in names[1:4]})
            keys, _ = _keys(*_tokens(chunk), frequencies, buckets)
            keys = keys[common.value.look_up(keys)[1]]
            part = 0
            for name, own in (("tokens", keys[keys < _GRAM]), ("grams", keys[keys >= _GRAM].astype(np.uint32))):
                places = bucket_of(keys[(keys >= _GRAM) == (name == "grams")], buckets)
                for packed in by_bucket(places, **{name: own}):
                    parts = pa.array(np.arange(part, part + packed.num_rows, dtype=np.int32))
                    yield rows(packed.num_rows, part=parts, bucket=packed.column("bucket"), **{name: packed.column(name)})
                    part += packed.num_rows


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the tokens and levels of the n-grams that the units ask for."""
    for table in runs(batches, "bucket"):
        for _, rows in _each(table, "bucket"):
            model = rows.filter(pc.is_valid(rows["bits"]))
            known, totals = values_of(model["token"], np.uint64), values_of(model["total"], np.int64)
            for name, dtype, answer in (("tokens", np.uint64, "totals"), ("grams", np.uint32, "levels")):
                asked = rows.filter(pc.is_valid(rows[name])).combine_chunks()
                if not asked.num_rows:
                    continue
                keys = values_of(asked[name], dtype)
                if name == "tokens":
                    found = _counts_of(keys, known, totals).astype(np.int64)
                elif model.num_rows:
                    found = LogFrequencyFilter(values_of(model["bits"], np.uint8)).levels(keys.astype(np.uint64)).astype(np.uint8)
                else:
                    found = np.zeros(len(keys), np.uint8)
                answers = {answer: binary_rows(found, np.r_[0, np.cumsum(lengths_of(asked[name].chunk(0), dtype))])}
                columns = [answers.get(c, pa.nulls(asked.num_rows, pa.binary())) for c in ("totals", "levels")]
                yield pa.RecordBatch.from_arrays(
                    [*(asked[c].chunk(0) for c in ("unit", "part")), *columns], ["unit", "part", "totals", "levels"]
                )


def token_probabilities(starts: np.ndarray, found: np.ndarray, outcomes: int) -> np.ndarray:
    """log10 probability of each token after the two before it in its text.

    ``found`` has the count of each token, and the levels of the two- and three-token n-grams
    that end at it. An n-gram counts as the least that its level allows and a context as the
    most, so the probabilities of all tokens after a context never add up to more than 1,
    unless a filter takes an unknown n-gram for a known one.
    """
    bounds = np.r_[0, level_bounds()]
    least = [found[0], *bounds[found[1:]]]
    most = [found[0], *np.where(found[1:] > 0, np.r_[bounds[1:], np.inf][found[1:]] - 1, 0)]
    probability = (found[0] + 1) / outcomes
    follows = np.ones(len(probability), bool)
    follows[starts[:-1]] = False
    for n, share in SHORTER_SHARE.items():
        at = np.flatnonzero(follows)
        at = at[most[n - 2][at - 1] > 0]
        context = most[n - 2][at - 1]
        # No n-gram occurs more often than its parts, which exposes most errors of the filters.
        count = np.minimum(least[n - 1][at], np.minimum(context, most[n - 2][at]))
        longer = probability.copy()
        longer[at] = (1 - share) * count / context + share * probability[at]
        probability = longer
    return np.log10(probability)


def _score(batches: Iterator[pa.RecordBatch], frequencies, common, outcomes: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Score each unit's texts with the answers to what it asked, which come in the order of its keys."""
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    for table in runs(batches, "unit"):
        for _, rows in _each(table, "unit"):
            texts, answers = rows.filter(pc.is_null(rows["part"])).combine_chunks(), rows.filter(pc.is_valid(rows["part"]))
            (chunk,) = chunks(texts["text"], 1 << 60)
            tokens, starts = _tokens(chunk)
            keys, ending = _keys(tokens, starts, frequencies, buckets)
            known, asked = common.value.look_up(keys)
            known[asked & (keys < _GRAM)] = values_of(answers["totals"], np.int64)
            known[asked & (keys >= _GRAM)] = values_of(answers["levels"], np.uint8)
            found = np.r_[known, 0][ending]  # the last element is for n-grams without a key
            scores = token_probabilities(starts, found, outcomes)
            base = np.log10((found[0] + 1) / outcomes)
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((found[0] > 0) * 1, base, scores)]
            columns = [*(texts[c].chunk(0) for c in names[:2]), pa.array(np.diff(starts)), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names)
