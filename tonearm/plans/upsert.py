"""A current catalogue kept up to date from song deliveries.

The catalogue holds one row per present track id: the version with the
greatest ``updated_at``, ties going to the greater source file and then the
greater line number. A late row (older event time in a later delivery)
never replaces a newer one, so merging is order-independent and merging a
delivery twice changes nothing.

Storage: a table keyed by track id (``sinks.tables.merge_keyed``), of which a
merge replaces only the partitions that its tracks fall in. The names of the
merged deliveries are noted under ``<root>/merged`` once their rows are in. A
merge that stopped before that is done again on the next run, and a restart
resumes with the first delivery not yet merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tonearm.functions.values import present
from tonearm.operators.joins import lookup_join
from tonearm.sinks.tables import merge_keyed, read_keyed, settled
from tonearm.sources.typed import TYPED_SONG_COLUMNS

_ORDER = ("updated_at", "source_file", "line_no")


def latest_per_track(typed: DataFrame, columns=TYPED_SONG_COLUMNS) -> DataFrame:
    """The newest version of each present track id among ``typed`` rows.

    An aggregation with a partial phase: each task sorts its rows by track id
    and keeps one candidate per track before the shuffle.
    """
    cols = list(columns)
    best = F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in _ORDER]))
    return (typed.where(present("track_id")).groupBy("track_id")
                 .agg(best.alias("_row")).select(*[F.col("_row")[c].alias(c) for c in cols]))


def _delivery(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_delivery``, the file they came in; rows without one are a delivery too."""
    return rows.withColumn("_delivery", F.coalesce("source_file", F.lit("")))


class CatalogueStore:
    """The stored catalogue at ``root`` and its log of merged deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tracks = f"{self.root}/tracks"

    def _log(self) -> DataFrame:
        """(_delivery, version) of every merged delivery."""
        try:
            return self.spark.read.parquet(f"{self.root}/merged")
        except AnalysisException:
            return self.spark.createDataFrame([], "_delivery string, version long")

    def current_version(self) -> int:
        """The number of merges so far."""
        return self._log().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def merged_deliveries(self) -> DataFrame:
        """``_delivery``, the names of the deliveries already merged."""
        return self._log().select("_delivery").distinct()

    def current(self) -> DataFrame | None:
        return read_keyed(self.spark, self.tracks)

    def merge(self, deliveries: DataFrame, names: DataFrame) -> int:
        """Merge the typed rows of the deliveries in ``names`` (``_delivery``) as one new version."""
        version = self.current_version() + 1
        incoming = lookup_join(_delivery(deliveries), names, "_delivery", "left_semi")
        merge_keyed(latest_per_track(incoming), self.tracks, "track_id",
                    combine=lambda stored, arriving: latest_per_track(stored.unionByName(arriving)))
        names.select("_delivery", F.lit(version).cast("long").alias("version")).write.mode("append").parquet(
            f"{self.root}/merged")
        return version

    def apply(self, deliveries: DataFrame, per_merge: int | None = 1) -> DataFrame:
        """Merge every delivery of ``deliveries`` not merged yet, in order.

        ``per_merge`` deliveries go into each new version (all pending ones
        when None). Each merge reads ``deliveries`` once. Returns the current
        catalogue.
        """
        names = settled(_delivery(deliveries).select("_delivery").distinct(), "delivery-names")
        while True:
            pending = names.join(self.merged_deliveries(), "_delivery", "left_anti")
            if per_merge:
                pending = pending.orderBy("_delivery").limit(per_merge)
            pending = settled(pending, "pending-deliveries")
            if not pending.limit(1).count():
                break
            self.merge(deliveries, pending)
        current = self.current()
        if current is None:
            return deliveries.limit(0).select(*TYPED_SONG_COLUMNS)
        return current
