"""Tables replaced as a whole, one committed version at a time.

A streaming job that keeps a result up to date writes each new state of the
result as a version folder ``<root>/v<version>`` and then records the
version in ``<root>/_commits``. Readers take the newest recorded version, so
they never see a half-written result. Writing a version again (a retried
micro-batch) overwrites the same folder with the same content, which makes
the sink idempotent; no version is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version (below ``before`` when given)."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.agg(F.max("version")).first()[0]

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` and record it."""
        df.write.mode("overwrite").parquet(self._path(version))
        marker = self.spark.createDataFrame([(version,)], "version long")
        marker.write.mode("append").parquet(f"{self.root}/_commits")

    def read(self, version: int | None = None) -> DataFrame | None:
        """A committed version (the newest by default), or None if none."""
        version = self.latest() if version is None else version
        return None if version is None else self.spark.read.parquet(self._path(version))
