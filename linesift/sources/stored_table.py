"""A versioned Parquet table with atomic writes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linesift.session import create_small_df
from linesift.sources.folders import Version, VersionedDirectory

# Optional tombstone column: upserting a row with this set to true deletes its key.
DELETED = "_deleted"

_WHOLE = "whole"
_BUNDLE = "bundle"
_CHANGE = "change"


class StoredTable:
    """A directory of Parquet versions, each either a full snapshot or a delta.

    Without ``keys``, deltas are appends. After ``max_changes`` deltas, they are compacted into one
    version, so readers open few directories and no row is written more than twice.

    With ``keys``, deltas are upserts: only changed rows are written and readers take the latest row
    per key. After ``max_changes`` deltas, the table is rewritten as a snapshot sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        max_changes: int = 32,
    ):
        self.spark = spark
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.max_changes = max_changes
        self._stored_schema = f"{schema}, _version bigint, {DELETED} boolean"
        self._versions = VersionedDirectory(spark, path)

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes.

        ``condition`` is pushed down to the scan to skip row groups using their statistics. If it
        matches a row, it must also match all later updates and tombstones for that key.
        """
        versions = self._live_versions()
        df = self._scan(versions).filter(
            F.lit(True) if condition is None else condition
        )
        if self.keys and len(versions) > 1:
            df = self._latest_per_key(df)
        return df.filter(~F.col(DELETED)).select(*self.columns)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        next_version = _next_version_number(batch_id, self._live_versions())
        if next_version is not None:
            self._publish(self._stamp(df, next_version), next_version, _WHOLE)

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, or upsert it if the table has keys.

        Replaying a committed ``batch_id`` leaves the table unchanged, which gives exactly-once
        semantics with ``foreachBatch``.
        """
        versions = self._live_versions()
        next_version = _next_version_number(batch_id, versions)
        if next_version is None:
            # Stateful streaming operators commit their state only if their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        delta_df = self._stamp(df, next_version)
        delta_versions = [version for version in versions if version.kind == _CHANGE]
        if self.keys and len(versions) > self.max_changes:
            merged = self._latest_per_key(self._scan(versions).unionByName(delta_df))
            self._publish(
                merged.filter(~F.col(DELETED)).orderBy(*self.keys), next_version, _WHOLE
            )
        elif not self.keys and len(delta_versions) >= self.max_changes:
            self._publish(
                self._scan(delta_versions).unionByName(delta_df), next_version, _BUNDLE
            )
        else:
            self._publish(delta_df, next_version, _CHANGE)

    def _live_versions(self) -> list[Version]:
        versions = self._versions.complete()
        snapshot = max((v.number for v in versions if v.kind == _WHOLE), default=0)
        compacted = max((v.number for v in versions if v.kind != _CHANGE), default=0)
        return [
            v
            for v in versions
            if v.number >= (compacted if v.kind == _CHANGE else snapshot)
        ]

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self._stored_schema)
        paths = [version.path for version in versions]
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _stamp(self, df: DataFrame, version_number: int) -> DataFrame:
        is_deleted = F.col(DELETED) if DELETED in df.columns else F.lit(False)
        version = F.lit(version_number).cast("bigint")
        return df.select(
            *self.columns, version.alias("_version"), is_deleted.alias(DELETED)
        )

    def _latest_per_key(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(column for column in df.columns if column not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            F.max_by(values, "_version").alias("_latest")
        )
        return latest_df.select(*self.keys, "_latest.*")

    def _publish(self, df: DataFrame, version_number: int, kind: str) -> None:
        self._versions.publish(version_number, kind, df.write.mode("append").parquet)


def _next_version_number(batch_id: int | None, versions: list[Version]) -> int | None:
    """Return the next version number, or None if ``batch_id`` is already committed."""
    next_version = versions[-1].number + 1 if versions else 0
    if batch_id is None:
        return next_version
    return batch_id if batch_id >= next_version else None
