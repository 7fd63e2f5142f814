"""Upserts on plain Parquet."""

from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from salescast.operators.joins import broadcast_if_small, allow_skew_split
from salescast.runtime import get_shuffle_partitions
from salescast.sources.files import (
    literal_path,
    mark,
    list_dirs_with_marker,
    glob_paths,
    delete_dir,
)

COMMITTED_MARKER = "_COMMITTED"
OLDEST_READABLE_MARKER = "_OLDEST_READABLE"
MIN_BUCKETS = 16


class _VersionDir(NamedTuple):
    version: int
    kind: str
    bucket: int
    path: str


class KeyedTable:
    """A versioned merge-on-read table that supports upserts by key.

    Each version stores only its changed keys in ``changes/<version>`` and becomes visible once its commit marker is
    written. An interrupted write leaves the previous version readable, and replaying a committed version is a no-op.
    Reads return each key's rows from the latest version containing that key. Keys must not be null. Concurrent writers
    are not supported.

    Keys are hashed into ``buckets``, by default one per shuffle partition of the session that creates the table. A
    lookup scans only the buckets of its keys. After ``snapshot_every`` changes, a bucket is compacted independently
    into ``snapshots/<version>``. If set, ``keep_versions`` limits how many earlier versions are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        buckets: int | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.keep_versions = keep_versions
        self._buckets = buckets or max(MIN_BUCKETS, get_shuffle_partitions(spark))
        self._schema = None
        self._written_here = set()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._marked("changes", COMMITTED_MARKER), default=-1)

    def upsert(
        self, version: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Insert or replace all rows for the keys in ``df``, and delete the rows for the keys in ``removed``."""
        if version <= self.latest_version():
            return
        changes_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit("changes", version, changes_df)
        dir_counts = Counter(
            entry.bucket for entry in _get_active_dirs(self._folders(), version)
        )
        if to_compact := [
            bucket
            for bucket, count in dir_counts.items()
            if count > self.snapshot_every
        ]:
            self._commit(
                "snapshots",
                version,
                self._merged(version, to_compact).withColumn("_removed", lit(False)),
            )
        self._expire(version)

    def read(
        self, version: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to the keys in ``keys_of``."""
        version = self.latest_version() if version is None else version
        self._require(version)
        if keys_of is None:
            return self._merged(version)
        keys_df = broadcast_if_small(keys_of.select(*self.keys).distinct())
        return self._merged(
            version,
            [row[0] for row in keys_df.select(self._bucket()).distinct().collect()],
            keys_df,
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or replaced by ``version``."""
        self._require(version)
        df = self._scan(
            [
                entry
                for entry in self._folders()
                if (entry.version, entry.kind) == (version, "changes")
            ]
        )
        return df.filter("NOT _removed").drop("_version", "_removed")

    def expired_folders(self) -> list[str]:
        """Return the directories that no retained version needs.

        A run deletes only the directories it wrote. The storage owner must clean up those from earlier runs.
        """
        return [entry.path for entry in self._expired(self.latest_version())]

    def _expired(self, latest_version: int) -> list[_VersionDir]:
        if self.keep_versions is None:
            return []
        dirs = self._folders()
        cutoff = latest_version - self.keep_versions
        return sorted(
            {entry for entry in dirs if entry.version < cutoff}.difference(
                _get_active_dirs(dirs, cutoff)
            )
        )

    def _expire(self, latest_version: int) -> None:
        if to_delete := [
            d
            for d in self._expired(latest_version)
            if (d.version, d.kind) in self._written_here
        ]:
            mark(
                self.spark,
                self._folder("changes", latest_version - self.keep_versions),
                OLDEST_READABLE_MARKER,
            )
            for entry in to_delete:
                delete_dir(self.spark, entry.path)

    def _require(self, version: int) -> None:
        if version < min(
            self._marked("changes", COMMITTED_MARKER), default=version + 1
        ):
            raise ValueError(f"Nothing has been committed to {self.path} yet.")
        if version < max(
            self._marked("changes", OLDEST_READABLE_MARKER), default=version
        ):
            raise ValueError(f"Version {version} of {self.path} has expired.")

    def _merged(
        self,
        version: int,
        buckets: Collection[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        active_dirs = _get_active_dirs(self._folders(buckets), version)
        base_dirs = {entry.bucket: entry for entry in reversed(active_dirs)}
        delta_dirs = [
            entry for entry in active_dirs if entry != base_dirs[entry.bucket]
        ]
        df, delta_df = self._scan(active_dirs), self._scan(delta_dirs)
        columns = [name for name in df.columns if name not in ("_version", "_removed")]
        if keys is not None:
            df, delta_df = (
                stored_df.join(keys, self.keys, "semi") for stored_df in (df, delta_df)
            )
        if delta_dirs:
            latest = allow_skew_split(
                delta_df.groupBy(*self.keys).agg(F.max("_version").alias("_newest")),
                *self.keys,
            )
            df = df.join(latest, self.keys, "left").filter(
                "_version = coalesce(_newest, _version)"
            )
        return df.filter("NOT _removed").select(*columns)

    def _commit(self, kind: str, version: int, df: DataFrame) -> None:
        df = df.withColumn("_version", lit(version).cast("bigint"))
        if not self._marked("layout", "_SUCCESS") and self.latest_version() < 0:
            df.limit(0).write.mode("append").parquet(
                self._folder("layout", self._buckets)
            )
        bucketed = df.withColumn("_bucket", self._bucket()).hint("rebalance", "_bucket")
        writer = bucketed.sortWithinPartitions("_bucket", *self.keys).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._folder(kind, version), mode="overwrite", partitionBy="_bucket"
        )
        mark(self.spark, self._folder(kind, version), COMMITTED_MARKER)
        self._written_here.add((version, kind))

    def _layout(self) -> tuple[StructType, int]:
        """Return the schema and bucket count, read from an empty table whose name is the bucket count."""
        if self._schema is None:
            if not (bucket_counts := self._marked("layout", "_SUCCESS")):
                raise ValueError(
                    f"{self.path} is not laid out in buckets; build it anew in another folder."
                )
            self._buckets = bucket_counts[0]
            self._schema = self.spark.read.parquet(
                self._folder("layout", self._buckets)
            ).schema
        return self._schema, self._buckets

    def _bucket(self) -> Column:
        schema, num_buckets = self._layout()
        return pmod(
            xxhash64(*(col(key).cast(schema[key].dataType) for key in self.keys)),
            lit(num_buckets),
        )

    def _scan(self, dirs: Sequence[_VersionDir]) -> DataFrame:
        return self.spark.read.schema(self._layout()[0]).parquet(
            *(literal_path(entry.path) for entry in dirs)
        )

    def _marked(self, kind: str, marker: str) -> list[int]:
        return [
            int(name)
            for name in list_dirs_with_marker(self.spark, f"{self.path}/{kind}", marker)
        ]

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}/{number:010d}"

    def _folders(self, buckets: Collection[int] | None = None) -> list[_VersionDir]:
        """List the committed directories for ``buckets`` (default: all), oldest first."""
        bucket_filter = None if buckets is None else set(buckets)
        dirs = []
        for kind in ("changes", "snapshots"):
            committed_versions = set(self._marked(kind, COMMITTED_MARKER))
            for path in glob_paths(self.spark, f"{self.path}/{kind}/*/_bucket=*"):
                version, bucket = (
                    int(name.removeprefix("_bucket=")) for name in path.split("/")[-2:]
                )
                if version in committed_versions and (
                    bucket_filter is None or bucket in bucket_filter
                ):
                    dirs.append(_VersionDir(version, kind, bucket, path))
        return sorted(dirs)


def _get_active_dirs(dirs: Sequence[_VersionDir], version: int) -> list[_VersionDir]:
    """Return each bucket's latest snapshot, if any, and its subsequent change directories as of ``version``."""
    visible_dirs = [entry for entry in dirs if entry.version <= version]
    latest_snapshots = {
        entry.bucket: entry for entry in visible_dirs if entry.kind == "snapshots"
    }
    return [
        entry
        for entry in visible_dirs
        if entry >= latest_snapshots.get(entry.bucket, entry)
    ]
