"""A versioned store of fitted models with their parameters and test metrics.

Layout under ``root``::

    <name>/v<version>/model      the saved PipelineModel
    <name>/v<version>/params     Parquet table (name, value) of parameters as text
    <name>/v<version>/metrics    Parquet table (name, value) of test metrics
    _versions                    Parquet index (name, version, path, stored_at), appended
    _aliases                     Parquet (name, alias, version, set_at), appended; latest wins

Scoring jobs load a pinned version (a number or an alias such as 'serving')
once per job. The store assumes one writer at a time per model name.
"""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.sources.tables import read_if_present


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/{table}")

    def versions(self, name: str) -> list[int]:
        index = self._read("_versions")
        if index is None:
            return []
        return sorted(r["version"] for r in index.filter(F.col("name") == name).select("version").collect())

    def save(self, name: str, model: PipelineModel, params: dict, metrics: dict) -> int:
        """Store ``model`` as the next version of ``name``; returns the version number."""
        existing = self.versions(name)
        version = (existing[-1] if existing else 0) + 1
        path = f"{self.root}/{name}/v{version}"
        model.write().overwrite().save(f"{path}/model")
        self.spark.createDataFrame(
            [(k, None if v is None else str(v)) for k, v in params.items()], "name string, value string"
        ).write.mode("overwrite").parquet(f"{path}/params")
        self.spark.createDataFrame(
            [(k, None if v is None else float(v)) for k, v in metrics.items()], "name string, value double"
        ).write.mode("overwrite").parquet(f"{path}/metrics")
        stamp = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame(
            [(name, version, path, stamp)], "name string, version int, path string, stored_at timestamp_ntz"
        ).write.mode("append").parquet(f"{self.root}/_versions")
        return version

    def set_alias(self, name: str, alias: str, version: int) -> None:
        if version not in self.versions(name):
            raise ValueError(f"{name} has no version {version}")
        stamp = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame(
            [(name, alias, version, stamp)], "name string, alias string, version int, set_at timestamp_ntz"
        ).write.mode("append").parquet(f"{self.root}/_aliases")

    def resolve(self, name: str, version: int | str | None = None) -> int:
        """A version number from a number, an alias, or None (the latest version)."""
        if isinstance(version, int):
            return version
        if version is None:
            found = self.versions(name)
            if not found:
                raise LookupError(f"no stored versions of {name}")
            return found[-1]
        aliases = self._read("_aliases")
        rows = (
            []
            if aliases is None
            else aliases.filter((F.col("name") == name) & (F.col("alias") == version))
            .orderBy(F.desc("set_at"))
            .limit(1)
            .collect()
        )
        if not rows:
            raise LookupError(f"{name} has no alias {version!r}")
        return rows[0]["version"]

    def path(self, name: str, version: int | str | None = None) -> str:
        return f"{self.root}/{name}/v{self.resolve(name, version)}"

    def load(self, name: str, version: int | str | None = None) -> PipelineModel:
        return PipelineModel.load(f"{self.path(name, version)}/model")

    def params(self, name: str, version: int | str | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name, version)}/params")

    def metrics(self, name: str, version: int | str | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name, version)}/metrics")
