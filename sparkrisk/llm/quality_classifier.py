"""Tell good from bad text by a support vector machine on naive Bayes features.

A text is described by indicators: which n-grams of character classes it has, which of them
often, and how much of it repeats earlier word n-grams. Each indicator is scaled by the log
ratio of its counts in good and bad texts, and a linear hinge-loss model is fitted on the
scaled indicators by dual coordinate descent.

The counts cover all labelled rows. Only the coordinate descent, which is sequential, takes
a bounded sample of them, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir
from sparkrisk.llm.packed import binary_rows, lengths_of, summed_table, table_slices, values_of
from sparkrisk.llm.quality_rules import COUNTS, text_counts
from sparkrisk.llm.words import Chunk, chunks
from sparkrisk.sources.tables import read_table

#: Labelled rows that the coordinate descent is fitted on, and its penalty and passes.
FIT_ROWS, PENALTY, PASSES = 20_000, 1.0, 20
#: Texts scoring below this are predicted to be bad.
THRESHOLD = 0.3

_CLASSES = 32
_GRAMS = _CLASSES**3
#: Present n-grams, frequent n-grams (at least 1 % of positions), and ten levels of repetition.
FEATURES = 2 * _GRAMS + 16


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all ``documents``, learned from the labels of those not held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return classify(docs.select("doc_id", "text", (remainder == 0).alias("held_out")), labels)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, ``held_out``) from 0 (bad) to 1 (good).

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); labels of held-out rows and null
    labels aren't used. Null and empty texts have no indicators and get the score of the
    intercept. If the labels have one class only, every score is its smoothed share. Returns
    ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if the score is at least 0.3).
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "quality_classifier")
    docs.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string").alias("text")).mapInArrow(
        _describe, "doc_id long, held_out boolean, features binary"
    ).write.parquet(f"{folder}/features")
    described = spark.read.parquet(f"{folder}/features")

    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    described.where(~F.col("held_out")).join(known, "doc_id").select("doc_id", "quality", "features").write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    sizes = {row.quality: row["count"] for row in labelled.groupBy("quality").count().collect()}
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    weights, slope, offset = np.zeros(FEATURES + 1), 0.0, float(np.log((good + 1) / (bad + 1)))
    if good and bad:
        counts = [
            summed_table(labelled.where(F.col("quality") == label).select("features").mapInArrow(_count, "slice int, counts binary"), FEATURES)
            for label in (0, 1)
        ]
        ratios = np.log((counts[1] + 1.0) / (good + 2)) - np.log((counts[0] + 1.0) / (bad + 2))
        share = min(1.0, FIT_ROWS / (good + bad))
        drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [(values_of(b.column("features").slice(i, 1), np.uint32), q) for b in batches for i, q in enumerate(b.column("quality").to_pylist())]
            fitted, *scale = fit_scaled(rows, ratios)
            yield pa.RecordBatch.from_arrays([pa.array([np.r_[fitted, scale].tobytes()], pa.binary())], ["model"])

        rows = labelled.where(drawn).select("quality", "features").repartition(1).mapInArrow(fit, "model binary")
        *weights, slope, offset = np.frombuffer(rows.first().model, np.float64)
    model = spark.sparkContext.broadcast((np.array(weights), slope, offset))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = model.value
        for batch in batches:
            features, sizes = values_of(batch.column("features"), np.uint32), lengths_of(batch.column("features"), np.uint32)
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=weights[features], minlength=len(sizes))
            scores = 1 / (1 + np.exp(-np.clip(slope * (sums + weights[-1]) + offset, -500, 500)))
            predicted = pa.array((scores >= THRESHOLD).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), predicted], ["doc_id", "held_out", "score", "predicted"]
            )

    return described.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def _class_table() -> np.ndarray:
    """Letters, digits, spaces and non-ASCII bytes are classes; marks keep their identity as far as classes go."""
    table = np.zeros(256, np.int64)
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    for i, byte in enumerate(marks):
        table[byte] = 6 + i % (_CLASSES - 6)
    for i, group in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), (10, 13))):
        table[list(group)] = 1 + i
    return table


_TABLE = _class_table()


def text_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Indicators of each text, and where each text's indicators start."""
    size, length = len(chunk.offsets) - 1, len(chunk.data)
    codes = _TABLE[chunk.data]
    grams = (codes[:-2] * _CLASSES + codes[1:-1]) * _CLASSES + codes[2:] if length > 2 else codes[:0]
    owner = np.repeat(np.arange(size), np.diff(chunk.offsets))
    whole = owner[: len(grams)] == owner[2:] if len(grams) else np.zeros(0, bool)
    keys, counts = np.unique(owner[: len(grams)][whole] * _GRAMS + grams[whole], return_counts=True)
    texts, grams = keys // _GRAMS, keys % _GRAMS
    often = 100 * counts >= np.diff(chunk.offsets)[texts]
    values = dict(zip(COUNTS, text_counts(chunk), strict=True))
    repeated = 10 * values["n_repeat_words"] // np.maximum(values["n_words"], 1)
    some = np.flatnonzero(values["n_repeat_words"])
    texts = np.concatenate([texts, texts[often], some])
    features = np.concatenate([grams, _GRAMS + grams[often], 2 * _GRAMS + repeated[some]])
    order = np.argsort(texts, kind="stable")
    return features[order].astype(np.uint32), np.searchsorted(texts[order], np.arange(size + 1))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            features, bounds = text_features(chunk)
            part = batch.slice(chunk.first_row, len(bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), binary_rows(features, bounds)], ["doc_id", "held_out", "features"]
            )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(FEATURES, np.int64)
    for batch in batches:
        table += np.bincount(values_of(batch.column("features"), np.uint32), minlength=FEATURES)
    yield table_slices(table.astype(np.uint32))


def fit_scaled(rows: list[tuple[np.ndarray, int]], ratios: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights of the indicators (the last one is the intercept), and the scale of their scores.

    Four fifths of the rows fit the hinge-loss model. The rest turn its margins into
    probabilities by a logistic curve.
    """
    order = np.random.default_rng(5).permutation(len(rows))
    cut = len(rows) * 4 // 5 or len(rows)
    weights = coordinate_descent([rows[i] for i in order[:cut]], ratios)
    weights[:-1] *= ratios
    rest = [rows[i] for i in order[cut:]] or rows
    margins = np.array([weights[features].sum() + weights[-1] for features, _ in rest])
    return weights, *logistic_curve(margins, np.array([label for _, label in rest], float))


def coordinate_descent(rows: list[tuple[np.ndarray, int]], ratios: np.ndarray) -> np.ndarray:
    """Minimise |w|^2 / 2 + C * sum of hinge losses over indicators scaled by ``ratios``.

    Each step solves for one row's dual variable exactly and updates the weights; passes go
    over the rows in random order until no variable moves much. The rarer class weighs more.
    """
    weights = np.zeros(len(ratios) + 1)
    scaled = [(features, ratios[features], 1.0 if label else -1.0) for features, label in rows]
    squares = [x @ x + 1 for _, x, _ in scaled]
    positive = sum(label for _, label in rows)
    bound = {1.0: PENALTY * len(rows) / max(2 * positive, 1), -1.0: PENALTY * len(rows) / max(2 * (len(rows) - positive), 1)}
    dual, random = np.zeros(len(rows)), np.random.default_rng(11)
    for _ in range(PASSES):
        furthest = 0.0
        for i in random.permutation(len(rows)):
            features, x, sign = scaled[i]
            slope = sign * (weights[features] @ x + weights[-1]) - 1
            moved = min(max(dual[i] - slope / squares[i], 0.0), bound[sign])
            change = moved - dual[i]
            if change:
                weights[features] += change * sign * x
                weights[-1] += change * sign
                dual[i] = moved
                furthest = max(furthest, abs(change) * squares[i])
        if furthest < 0.01:
            break
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make margins into probabilities, by Newton steps.

    Labels are drawn in from 0 and 1, so that separable classes have a finite slope.
    """
    good = labels.sum()
    targets = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    solution = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ solution, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (targets - p))
        solution = solution + np.clip(step, -1, 1)
    return max(float(solution[0]), 1e-3), float(solution[1])
