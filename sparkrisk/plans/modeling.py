"""Training, tuning, evaluating and storing the risk classifiers.

All jobs read the labelled training table. The assembled feature rows are
persisted before repeated fits (tuning runs dozens), and each fit is distributed. Splits and folds are the exact stratified ones of
``operators.sampling``.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.config import run_dir, shared_dir
from sparkrisk.operators import classifiers as clf
from sparkrisk.operators import metrics, sampling
from sparkrisk.operators.registry import ModelStore
from sparkrisk.schema import LABEL_COLUMN, RECORD_COLUMNS
from sparkrisk.sources.tables import read_table

SEED = 42
LOGISTIC_C = (0.01, 0.1, 1.0, 10.0, 100.0)
LOGISTIC_MAX_ITER = (1000, 2000)
FOREST_TREES = (50, 100, 200)
FOREST_DEPTHS = (None, 5, 10, 20)
SERVING = "serving"


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_rows")


def _assembled(df: DataFrame) -> DataFrame:
    """Training rows with their feature vector, for logistic fits.

    Each optimiser iteration is one pass with a tree aggregation, so the scan's
    own partitioning serves; the forest's level-by-level growth gains from
    spreading rows over every task slot instead (``forest_rows``).
    """
    return clf.assembler().transform(df)


def forest_rows(df: DataFrame) -> DataFrame:
    """Training rows with their feature vector, spread over the task slots for tree growth."""
    return clf.assembler().transform(clf.training_layout(df))


def _features(df: DataFrame) -> DataFrame:
    """Rows with their feature vector, for scoring (no reshuffle)."""
    return clf.assembler().transform(df)


def split_rows(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the seeded stratified 80/20 split."""
    split = sampling.stratified_split(table, seed=SEED)
    return split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop(
        "split"
    )


def default_store(spark: SparkSession, tables_dir: str) -> ModelStore:
    """The model store kept for one training table folder under the shared folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return ModelStore(spark, f"{shared_dir(spark)}/sparkrisk/models/{tag}")


# Convergence tolerance of a single reported fit; tuning fits use MLlib's default 1e-6.
REPORT_TOL = 1e-9


def fit_logistic(train: DataFrame, c: float = 1.0, max_iter: int = 1000, tol: float = REPORT_TOL):
    return clf.PenalizedLogisticRegression(C=c, maxIter=max_iter, tol=tol).fit(_assembled(train))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the C = 1 L2 logistic regression fitted on all training rows."""
    model = fit_logistic(_training(spark, tables_dir))
    return clf.logistic_coefficients(spark, model)


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every training row under the fitted logistic regression."""
    table = _training(spark, tables_dir)
    model = fit_logistic(table)
    return clf.with_predictions(model, _features(table)).select("TransactionId", "prediction")


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of every training row under the fitted logistic regression."""
    table = _training(spark, tables_dir)
    model = fit_logistic(table)
    return clf.with_predictions(model, _features(table)).select("TransactionId", "probability")


def fit_forest(train: DataFrame, trees: int = 100):
    """A forest on rows that are laid out once, since a fit reads them several times."""
    rows = forest_rows(train).persist()
    model = clf.random_forest(trees=trees, seed=SEED).fit(rows)
    rows.unpersist()
    return model


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest fitted on the train rows, scoring the held-out rows."""
    train, test = split_rows(_training(spark, tables_dir))
    model = fit_forest(train)
    scored = clf.with_predictions(model, _features(test))
    return scored.select("TransactionId", LABEL_COLUMN, "prediction", "probability")


def tune_logistic(train: DataFrame, cs=LOGISTIC_C, iters=LOGISTIC_MAX_ITER, folds: int = 5):
    """Mean class-1 F1 per (C, max_iter) over stratified folds, and the refitted best model."""
    spark = train.sparkSession
    data = _assembled(sampling.stratified_folds(train, k=folds, seed=SEED)).persist()
    est = clf.PenalizedLogisticRegression()
    grid = clf.logistic_grid(est, cs, iters)
    means, best, model = clf.tune(est, grid, data, "fold", folds)
    rows = [(g[est.C], g[est.maxIter], m, i == best) for i, (g, m) in enumerate(zip(grid, means))]
    table = spark.createDataFrame(rows, "C double, max_iter int, mean_f1 double, is_best boolean")
    data.unpersist()
    return table, model, {"C": grid[best][est.C], "max_iter": grid[best][est.maxIter]}


def tune_forest(train: DataFrame, trees=FOREST_TREES, depths=FOREST_DEPTHS, folds: int = 3):
    """Mean class-1 F1 per (trees, depth) over stratified folds, and the refitted best model."""
    spark = train.sparkSession
    data = forest_rows(sampling.stratified_folds(train, k=folds, seed=SEED)).persist()
    est = clf.random_forest(seed=SEED)
    grid = clf.forest_grid(est, trees, depths)
    means, best, model = clf.tune_forests(est, grid, data, "fold", folds)

    def shown(depth):
        return None if depth == clf.MAX_TREE_DEPTH and None in depths else depth

    rows = [
        (g[est.numTrees], shown(g[est.maxDepth]), m, i == best) for i, (g, m) in enumerate(zip(grid, means))
    ]
    table = spark.createDataFrame(rows, "trees int, max_depth int, mean_f1 double, is_best boolean")
    data.unpersist()
    return table, model, {"trees": grid[best][est.numTrees], "max_depth": shown(grid[best][est.maxDepth])}


def tune_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search of the logistic penalty and iteration limit by 5-fold class-1 F1."""
    train, _ = split_rows(_training(spark, tables_dir))
    table, _, _ = tune_logistic(train)
    return table


def tune_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search of forest size and depth by 3-fold class-1 F1."""
    train, _ = split_rows(_training(spark, tables_dir))
    table, _, _ = tune_forest(train)
    return table


def evaluate(model: PipelineModel, test: DataFrame, name: str) -> DataFrame:
    """evaluation_summary of a stored-form model on held-out rows."""
    scored = clf.with_predictions(model, test).select(
        F.lit(name).alias("model"),
        F.col(LABEL_COLUMN).alias("label"),
        "prediction",
        "probability",
    )
    return metrics.evaluation_summary(scored)


def model_roundtrip(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Store a fitted forest under a new version, reload it, and score the test rows with both."""
    train, test = split_rows(_training(spark, tables_dir))
    model = clf.scoring_model(fit_forest(train))
    summary = evaluate(model, test, "random_forest").first().asDict()
    store = ModelStore(spark, store_root or f"{run_dir(spark, 'model_roundtrip')}/models")
    params = {"trees": 100, "max_depth": None, "seed": SEED, "features": json.dumps(RECORD_COLUMNS)}
    version = store.save("random_forest", model, params, {k: v for k, v in summary.items() if k != "model"})
    reloaded = store.load("random_forest", version)
    before = clf.with_predictions(model, test).select("TransactionId", "prediction", "probability")
    after = clf.with_predictions(reloaded, test).select(
        "TransactionId",
        F.col("prediction").alias("reloaded_prediction"),
        F.col("probability").alias("reloaded_probability"),
    )
    return before.join(after, "TransactionId")


def train_models(
    table: DataFrame,
    store: ModelStore,
    out_dir: str,
    logistic_cs=LOGISTIC_C,
    logistic_iters=LOGISTIC_MAX_ITER,
    forest_trees=FOREST_TREES,
    forest_depths=FOREST_DEPTHS,
) -> DataFrame:
    """Split, tune both classifiers, evaluate on the test rows, store both, mark the better.

    Test membership is written to ``out_dir``/test_rows. Returns one row per
    model with its chosen parameters, test size and test metrics.
    """
    spark = table.sparkSession
    train, test = split_rows(table)
    test.select("TransactionId").write.mode("overwrite").parquet(f"{out_dir}/test_rows")
    test_rows = spark.read.parquet(f"{out_dir}/test_rows").count()

    _, logistic, logistic_params = tune_logistic(train, logistic_cs, logistic_iters)
    _, forest, forest_params = tune_forest(train, forest_trees, forest_depths)

    results = []
    for name, fitted, params in (
        ("logistic_regression", logistic, logistic_params),
        ("random_forest", forest, forest_params),
    ):
        model = clf.scoring_model(fitted)
        summary = evaluate(model, test, name).first().asDict()
        scores = {k: summary[k] for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}
        stored = dict(params, features=json.dumps(RECORD_COLUMNS), test_rows_path=f"{out_dir}/test_rows")
        version = store.save(name, model, stored, dict(scores, test_rows=test_rows))
        results.append((name, json.dumps(params, sort_keys=True), test_rows, version, scores))
    best = max(results, key=lambda r: (r[4]["f1"] if r[4]["f1"] is not None else -1.0, r[0] == "random_forest"))
    _mark_serving(store, best[0], best[3])
    return spark.createDataFrame(
        [
            (n, p, t, s["accuracy"], s["precision"], s["recall"], s["f1"], s["roc_auc"])
            for n, p, t, _, s in results
        ],
        "model string, params string, test_rows bigint, accuracy double, precision double, "
        "recall double, f1 double, roc_auc double",
    )


SERVING_POINTER = "_serving"


def _mark_serving(store: ModelStore, name: str, version: int) -> None:
    """Record which stored (name, version) scoring jobs should load."""
    store.spark.createDataFrame([(name, version)], "name string, version int").write.mode(
        "overwrite"
    ).parquet(f"{store.root}/{SERVING_POINTER}")
    store.set_alias(name, SERVING, version)


def serving_model(store: ModelStore) -> tuple[str, int, PipelineModel]:
    """The (name, version, model) marked for scoring."""
    row = store.spark.read.parquet(f"{store.root}/{SERVING_POINTER}").first()
    return row["name"], row["version"], store.load(row["name"], row["version"])


def train_risk_model(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Tune, evaluate and store both classifiers trained on the labelled table."""
    store = ModelStore(spark, store_root) if store_root else default_store(spark, tables_dir)
    return train_models(_training(spark, tables_dir), store, run_dir(spark, "train_risk_model"))
