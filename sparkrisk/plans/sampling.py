"""Splits and folds of the labelled training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.operators import sampling
from sparkrisk.sources.tables import read_table

SEED = 42


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_rows")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the training rows keeping class shares."""
    split = sampling.stratified_split(_training(spark, tables_dir), seed=SEED)
    return split.select("TransactionId", "is_high_risk", "split")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Seeded class-stratified fold per training row."""
    folds = sampling.stratified_folds(_training(spark, tables_dir), k=k, seed=SEED)
    return folds.select("TransactionId", "is_high_risk", "fold")


def customer_grouped_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split that keeps every customer's rows on one side."""
    split = sampling.grouped_split(_training(spark, tables_dir), "CustomerId", seed=SEED)
    return split.select("TransactionId", "CustomerId", "split")


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class shares in the train and test parts of the stratified split."""
    split = sampling.stratified_split(_training(spark, tables_dir), seed=SEED)
    return sampling.class_distribution(split)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SPLIT_CLASS_SHARES_SQL = """WITH c AS (SELECT is_high_risk, count(*) AS nc FROM training_rows GROUP BY 1),
t AS (SELECT sum(nc) AS n, CAST(ceil(0.2 * sum(nc) - 1e-9) AS BIGINT) AS t FROM c),
q AS (SELECT c.is_high_risk, c.nc, t.t, t.n, floor(t.t * c.nc / t.n) AS base,
        t.t * c.nc / t.n - floor(t.t * c.nc / t.n) AS frac FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY frac DESC, CAST(is_high_risk AS VARCHAR)) AS rk,
        t - sum(base) OVER () AS spare FROM q),
s AS (SELECT is_high_risk, nc, CAST(base + CASE WHEN rk <= spare THEN 1 ELSE 0 END AS BIGINT) AS test
      FROM r),
rows AS (SELECT 'test' AS split, is_high_risk, test AS row_count FROM s
         UNION ALL SELECT 'train', is_high_risk, nc - test FROM s)
SELECT split, is_high_risk, row_count, row_count / sum(row_count) OVER (PARTITION BY split) AS share
FROM rows WHERE row_count > 0"""
