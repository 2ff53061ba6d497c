"""Streams over several delivered files, stopped and restarted, end as their batch jobs do."""

from pyspark.sql import functions as F

from conftest import assert_same_rows
from sparkrisk.plans.features import ingest
from sparkrisk.sources.tables import read_transactions
from sparkrisk.streaming import ingest as ingest_stream


def _deliver(spark, tables_dir, landing, parts):
    """Deliver the transactions in ``parts`` files; copies of rows land in later files too."""
    tx = read_transactions(spark, tables_dir).withColumn("__part", F.pmod(F.xxhash64("TransactionId"), F.lit(parts)))
    for p in range(parts):
        tx.filter(F.col("__part") == p).drop("__part").write.parquet(f"{landing}/part{p}")
    return tx.drop("__part")


def test_ingest_stream_restarts_without_loss_or_repeats(spark, small_tables_dir, scratch):
    landing = f"{scratch}/landing"
    tx = _deliver(spark, small_tables_dir, landing, 3)
    out = f"{scratch}/out"
    first = ingest_stream.ingest_stream(spark, f"{landing}/part0", out)
    assert first.count() > 0
    tx.limit(200).write.parquet(f"{landing}/redelivered")
    got = ingest_stream.ingest_stream(spark, f"{landing}/*", out)
    want = ingest(tx, f"{scratch}/batch")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
