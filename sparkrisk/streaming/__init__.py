"""Structured Streaming jobs: incremental cleaning, per-customer aggregates, scoring,
and the batch-by-batch RFM merge.

Sources are file streams of Parquet files arriving in a folder; each job keeps
its progress and state in a checkpoint folder, so a stopped job restarts where
it left off. Sinks write each micro-batch into a folder named by its batch id
(replaced when a batch is replayed after a failure), which makes every sink
exactly-once without reading back what was already written.
"""
