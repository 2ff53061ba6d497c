"""Invariants of the customer risk labels and the labelled training table on real tables."""

import random

from pyspark.sql import functions as F
from sparkrisk.plans.features import build_feature_table, build_training_table, rfm_risk_labels
from sparkrisk.schema import TRAINING_TABLE_COLUMNS


def test_risk_labels_flag_exactly_the_least_engaged_cluster(spark, small_tables_dir, scratch):
    labels = rfm_risk_labels(spark, small_tables_dir, f"{scratch}/labels").collect()
    assert len({r.CustomerId for r in labels}) == len(labels)
    undated = [r for r in labels if r.Recency is None]
    assert all(r.Cluster is None and r.is_high_risk == 0 for r in undated)
    clustered = [r for r in labels if r.Cluster is not None]
    assert {r.Cluster for r in clustered} == {0, 1, 2}
    means = {}
    for c in (0, 1, 2):
        members = [r for r in clustered if r.Cluster == c]
        means[c] = (sum(r.Frequency for r in members) / len(members), sum(r.Monetary for r in members) / len(members), c)
    flagged = min(means.values())[2]
    assert all(r.is_high_risk == int(r.Cluster == flagged) for r in clustered)


def test_training_table_rows_share_their_customer_label(spark, small_tables_dir, scratch):
    table = build_training_table(spark, small_tables_dir, f"{scratch}/training")
    assert table.columns == TRAINING_TABLE_COLUMNS
    labels = spark.read.parquet(f"{scratch}/training/customer_labels")
    features = build_feature_table(spark, small_tables_dir, f"{scratch}/features")
    assert table.count() == features.count()
    assert table.drop("is_high_risk").exceptAll(features).count() == 0
    per_customer = table.filter(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(
        F.countDistinct("is_high_risk").alias("labels")
    )
    assert per_customer.filter("labels > 1").count() == 0
    mismatched = table.alias("t").join(labels.alias("l"), "CustomerId").filter(
        ~F.col("t.is_high_risk").eqNullSafe(F.col("l.is_high_risk"))
    )
    assert mismatched.count() == 0
    assert table.filter(F.col("CustomerId").isNull() & F.col("is_high_risk").isNotNull()).count() == 0
