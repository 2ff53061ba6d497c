"""sparkrisk: transaction risk analytics on Spark.

Profiles and cleans payment transaction tables, builds calendar, per-customer,
encoded and scaled features, segments customers by recency, frequency and
monetary value to derive a proxy risk label, trains, tunes and evaluates
classifiers, and scores tables or streams of feature records. All work runs as
Spark DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
