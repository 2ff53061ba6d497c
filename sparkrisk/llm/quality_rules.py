"""Reject low-quality documents by fixed rules and by robust multivariate outliers.

A fixed threshold for each statistic misses documents that are odd only in combination,
and fits no two languages or sources alike. So, besides two fixed rules, the statistics of
a document form a vector that is compared with the bulk of its own language and source.
The bulk's centre and covariance come from the minimum covariance determinant: of all
subsets with ``SUPPORT`` of the rows, the one with the tightest ellipsoid. Concentration
steps find it: estimate, keep the nearest rows, estimate again.

Each step is two grouped aggregates over one small row per document, so a source with most
of the documents needs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkrisk.config import run_dir
from sparkrisk.llm.words import Chunk, chunks, mixed, ngram_hashes, prefix_hashes, span_hashes, words
from sparkrisk.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

#: The statistics of a text: numerator, denominator and the least spread to assume. Clean
#: texts may all have the same value, where any deviation would otherwise count as infinite.
STATISTICS = [
    ("word_chars", "n_words", 0.1),
    ("n_symbols", "n_words", 0.02),
    ("n_dup_lines", "n_lines", 0.05),
    ("n_repeat_words", "n_words", 0.05),
    ("n_capitals", "word_chars", 0.01),
    ("n_marks", "n_words", 0.02),
]
#: Words at which a text's own statistics weigh as much as those of the median text.
PRIOR_WORDS = 50
#: Share of rows that the tightest ellipsoid holds, and concentration steps to find it.
SUPPORT, STEPS = 0.75, 5
#: Squared Mahalanobis distance beyond which a text is rejected: far out, because clean texts
#: are spread less evenly than a normal distribution.
CUTOFF = 42.0
#: Sources with fewer rows are pooled by language, and small languages with each other.
LEAST_ROWS = 200
#: Estimates go to every task up to this many, about 5 MB; beyond it Spark exchanges the rows.
BROADCAST_GROUPS = 10_000

_SIZE = len(STATISTICS)
_PAIRS = list(combinations_with_replacement(range(_SIZE), 2))

_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?.,;:"


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), "doc_id")
    return judged.select(
        "row.doc_id", *COUNTS[:5], "base_failed", "kept", F.round("distance", 6).alias("distance")
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass ``judge_quality``, unchanged."""
    return judge_quality(docs).where("kept").select("row.*")


def judge_quality(docs: DataFrame, *carried: str) -> DataFrame:
    """Judge the rows of ``docs`` (``text``, ``lang``, ``source``) by the quality rules.

    Returns ``row`` (a struct of the columns ``carried``, by default of all), the counts in ``COUNTS``, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated 3-word windows), ``distance`` (squared
    Mahalanobis distance from the bulk of the row's language and source) and ``kept``. A null
    text has no words, a null language or source is one of its own. If there are too few rows
    to estimate anything from, only the fixed rules apply.
    """
    folder = run_dir(docs.sparkSession, "quality_rules")
    text, lang, source = (F.col(c).cast("string").alias(c) for c in ("text", "lang", "source"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    docs.select(text, lang, source).mapInArrow(_count, f"lang string, source string, {counts}").write.parquet(f"{folder}/counts")
    fit_bulk(docs.sparkSession.read.parquet(f"{folder}/counts"), folder).write.parquet(f"{folder}/fitted")
    fitted = docs.sparkSession.read.parquet(f"{folder}/fitted")
    if fitted.count() <= BROADCAST_GROUPS:
        fitted = F.broadcast(fitted)

    whole = docs.select(F.struct(*carried or "*").alias("row"), text, lang, source)
    schema = StructType([*whole.drop("text").schema, *(StructField(c, LongType()) for c in COUNTS)])
    judged = whole.mapInArrow(_count, schema).join(
        fitted, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.select(
        "row", *COUNTS, failed.alias("base_failed"), _distance(_vector(F.col("prior"))).alias("distance")
    ).withColumn("kept", ~F.col("base_failed") & near)


def fit_bulk(counts: DataFrame, folder: str) -> DataFrame:
    """Centre and inverse covariance of the bulk of each language and source.

    Returns ``of_lang``, ``of_source``, ``prior`` (the median statistics of all texts), ``centre`` and
    ``inverse``, one row per language and source that has an estimate.
    """
    spark = counts.sparkSession
    medians = counts.where("n_words > 0").agg(
        F.array(*(F.percentile_approx(_ratio(i), 0.5, 10_000) for i in range(_SIZE))).alias("prior")
    ).first()
    if medians.prior[0] is None:
        return spark.createDataFrame([], "of_lang string, of_source string, prior array<double>, centre array<double>, inverse array<double>")
    prior = F.array(*(F.lit(float(x or 0)) for x in medians.prior))
    groups = _groups(counts)
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    rows = counts.join(
        groups, counts["lang"].eqNullSafe(groups["of_lang"]) & counts["source"].eqNullSafe(groups["of_source"])
    ).select("group", *(x.alias(f"x{i}") for i, x in enumerate(_vector(prior))))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    vector = [F.col(f"x{i}") for i in range(_SIZE)]
    centres = rows.groupBy("group").agg(*(F.percentile_approx(x, 0.5, 10_000).alias(f"m{i}") for i, x in enumerate(vector)))
    spreads = rows.join(centres, "group").groupBy("group").agg(
        F.array(*(F.first(f"m{i}") for i in range(_SIZE))).alias("centre"),
        F.array(
            *(
                F.pow(1.4826 * F.percentile_approx(F.abs(vector[i] - F.col(f"m{i}")), 0.5, 10_000), 2) if i == j else F.lit(0.0)
                for i, j in _PAIRS
            )
        ).alias("spread"),
    )
    for step in range(STEPS + 1):
        spreads.mapInArrow(_invert, "group string, centre array<double>, inverse array<double>").write.parquet(f"{folder}/{step}")
        bulk = spark.read.parquet(f"{folder}/{step}")
        near = rows.join(bulk, "group").withColumn("distance", _distance(vector))
        edge = near.groupBy("group").agg(F.percentile_approx("distance", SUPPORT, 10_000).alias("edge"))
        spreads = near.join(edge, "group").where("distance <= edge").groupBy("group").agg(
            F.array(*(F.avg(x) for x in vector)).alias("centre"),
            F.array(*(F.covar_pop(vector[i], vector[j]) for i, j in _PAIRS)).alias("spread"),
        )
    return groups.join(bulk, "group").select("of_lang", "of_source", prior.alias("prior"), "centre", "inverse")


def _groups(counts: DataFrame) -> DataFrame:
    """The group that each language and source is judged in; too small a last pool has none."""
    sizes = counts.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(F.count("*").alias("n"))
    own = F.col("n") >= LEAST_ROWS
    pools = sizes.where(~own).groupBy("of_lang").agg(F.sum("n").alias("pooled"))
    pools = pools.select(F.col("of_lang").alias("pool"), "pooled")
    named = sizes.join(pools, F.col("of_lang").eqNullSafe(F.col("pool")), "left")
    group = (
        F.when(own, F.to_json(F.struct("of_lang", "of_source")))
        .when(F.col("pooled") >= LEAST_ROWS, F.to_json(F.struct("of_lang")))
        .otherwise("rest")
    )
    named = named.select("of_lang", "of_source", "n", group.alias("group"))
    enough = named.groupBy("group").agg(F.sum("n").alias("rows")).where(F.col("rows") > 4 * _SIZE)
    return named.join(enough, "group").select("of_lang", "of_source", "group")


def _ratio(i: int) -> Column:
    part, whole, _ = STATISTICS[i]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vector(prior: Column) -> list[Column]:
    """A text's statistics, drawn towards the median text's the shorter it is."""
    weight = F.col("n_words") / (F.col("n_words") + PRIOR_WORDS)
    return [weight * _ratio(i) + (1 - weight) * prior[i] for i in range(_SIZE)]


def _distance(vector: list[Column]) -> Column:
    """Squared Mahalanobis distance from ``centre`` under ``inverse``."""
    away = [x - F.col("centre")[i] for i, x in enumerate(vector)]
    terms = [(1 if i == j else 2) * away[i] * away[j] * F.col("inverse")[k] for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = np.diag([x[2] ** 2 for x in STATISTICS])
    for batch in batches:
        inverses = []
        for spread in batch.column("spread").to_pylist():
            covariance = np.zeros((_SIZE, _SIZE))
            for (i, j), value in zip(_PAIRS, spread, strict=True):
                covariance[i, j] = covariance[j, i] = value
            inverse = np.linalg.inv(covariance + least)
            inverses.append([inverse[i, j] for i, j in _PAIRS])
        yield pa.RecordBatch.from_arrays(
            [batch.column("group"), batch.column("centre"), pa.array(inverses, pa.list_(pa.float64()))],
            ["group", "centre", "inverse"],
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by the counts of each text."""
    for batch in batches:
        others = [name for name in batch.schema.names if name != "text"]
        for chunk in chunks(batch.column("text")):
            counts = [pa.array(x.astype(np.int64)) for x in text_counts(chunk)]
            part = batch.slice(chunk.first_row, len(chunk.offsets) - 1)
            yield pa.RecordBatch.from_arrays([*(part.column(x) for x in others), *counts], [*others, *COUNTS])


def _member(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring bounds."""
    running = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def text_counts(chunk: Chunk) -> list[np.ndarray]:
    """The counts named in ``COUNTS``, for each text of the chunk."""
    data, offsets = chunk.data, chunk.offsets
    found = words(chunk)
    prefix = prefix_hashes(data, lower=False)
    hashes = span_hashes(prefix, found.starts, found.ends)
    n_words = np.diff(found.bounds)
    owner = np.repeat(np.arange(len(n_words)), n_words)

    inside = np.zeros(len(data) + 1, np.int8)
    inside[found.starts] += 1
    np.subtract.at(inside, found.ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    # A line's key also stands for its text, so that texts never share lines.
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    worded = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=worded[1:])
    real = (ends > starts) & (worded[ends] > worded[np.minimum(starts, len(data))])
    starts, ends, line_owner = starts[real], ends[real], line_owner[real]
    lines = mixed(span_hashes(prefix, starts, ends) + line_owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_owner, minlength=len(n_words))
    n_dup_lines = n_lines - np.bincount(line_owner[first], minlength=len(n_words))

    grams = ngram_hashes(hashes, 3)
    whole = owner[: len(grams)] == owner[2:] if len(grams) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    keys = mixed(grams[at] + owner[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
    repeated = np.zeros(len(hashes), bool)
    for i in range(3):
        repeated[again + i] = True

    lead = (data & 0xC0) != 0x80
    flags = [inside & lead, _member(_SYMBOLS)[data]]
    more = [(data >= 65) & (data <= 90), _member(_MARKS)[data]]
    return [
        n_words,
        *(_totals(x, offsets) for x in flags),
        n_dup_lines,
        _totals(repeated, found.bounds),
        n_lines,
        *(_totals(x, offsets) for x in more),
    ]
