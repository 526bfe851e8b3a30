"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder under `data/` and is committed by adding a manifest that references
it under `versions/`. Readers see either the old or the new version, even if a write is interrupted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.sieve import should_use_bloom_filter, sieved_lookup
from tillbook.storage import files
from tillbook.storage.versions import commit_manifest, get_latest_version, read_manifest
from tillbook.storage.workspace import write_parquet

CommitMetadata = Mapping[str, Any]

# Changes below this size add negligible read overhead, regardless of their share of the table.
_NEGLIGIBLE_BYTES = 64 << 20
_VIEWS_SETTING = "spark.tillbook.views"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    snapshot: str = ""
    changes: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)
    # Estimated size of the change records that do not replace an existing row.
    added_bytes: int = 0


class PublishedTable:
    """A merge-on-read table (snapshot plus change sets) for one writer and multiple readers.

    A change set stores only the rows for affected keys, so write cost scales with the batch size
    rather than the table size. `notes` is metadata committed atomically with the data, which jobs
    use to track progress. This class never deletes files; see `unused_folders`.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = 500) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.max_changes = max_changes

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return get_latest_version(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version() > 0

    def notes(self, version: int | None = None) -> CommitMetadata:
        """Return the commit metadata for the given version, defaulting to the latest."""
        return self._manifest(version).notes

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest. Later writes do not affect the DataFrame."""
        manifest = self._manifest(version)
        if not manifest.version:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        columns = schema.fieldNames()
        snapshot = self._scan(schema, [manifest.snapshot]).select(*columns)
        if not manifest.changes:
            return snapshot
        if not manifest.key:
            return snapshot.unionByName(self._scan(schema, manifest.changes))

        def read_upserts(folders: Sequence[str]) -> DataFrame:
            return self._scan(_add_change_fields(schema), folders).where(
                "_removed IS NOT TRUE"
            )

        *earlier_changes, last_change = manifest.changes
        prior_rows = snapshot.withColumn("_version", F.lit(0))
        if earlier_changes:
            prior_rows = union_by_name([prior_rows, read_upserts(earlier_changes)])
        retained_rows = self._not_replaced(prior_rows, manifest, manifest.changes)
        return retained_rows.select(*columns).union(
            read_upserts([last_change]).select(*columns)
        )

    def expose(self, name: str, without: Sequence[str] = ()) -> None:
        """Register the table as a temporary view, refreshed after every write in this session."""
        views = {
            **self._views(),
            name: [files.qualify_path(self.spark, self.path), list(without)],
        }
        self.spark.conf.set(_VIEWS_SETTING, json.dumps(views))
        self._update_views()

    def publish(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> PublishedTable:
        """Overwrite the table's data and commit metadata."""
        version = self.version() + 1
        snapshot = self._write(df, version, partition_by)
        schema = df.schema.jsonValue()
        return self._commit(
            _Manifest(version, schema, partition_by, (), snapshot, (), notes or {})
        )

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> PublishedTable:
        """Add rows to an append-only table."""
        if not self.exists():
            return self.publish(df, notes=notes)
        return self._change(df, (), notes)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> PublishedTable:
        """Upsert `df`, replacing all existing rows with a matching key. Matching is null-safe.

        Existing rows for the keys in `remove` are also deleted, whether or not `df` replaces them.
        """
        if not self.exists():
            return self.publish(df, notes=notes)
        return self._change(_build_change_records(df, False, key, remove), key, notes)

    def insert(
        self,
        df: DataFrame,
        key: Sequence[str],
        remove: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> PublishedTable:
        """Insert `df`, deleting existing rows only for the keys in `remove`.

        This is cheaper than `upsert` when most keys are new: readers join only on the deleted keys,
        and rows that replace nothing do not count towards the compaction threshold.
        """
        if not self.exists():
            return self.publish(df, notes=notes)
        return self._change(
            _build_change_records(df, None, key, remove), key, notes, adds=True
        )

    def compact(self) -> PublishedTable:
        """Merge all change sets into a new snapshot.

        This runs automatically once replacement rows reach half the size of the remaining data,
        keeping its cost proportional to the volume written. Below that threshold, change sets are
        merged with each other whenever their count reaches `max_changes`.
        """
        manifest = self._manifest()
        if not manifest.changes:
            return self
        df = self.read().hint("rebalance", *manifest.partition_by)
        return self.publish(df, manifest.partition_by, manifest.notes)

    def unused_folders(self) -> list[str]:
        """List folders from old versions and interrupted writes, for a retention policy to expire.

        Folders referenced by the current commit metadata are considered in use.
        """
        manifest = self._manifest()
        referenced = [manifest.snapshot, *manifest.changes, *manifest.notes.values()]
        return [
            f"{self.path}/data/{name}"
            for name in files.list_names(self.spark, f"{self.path}/data")
            if name not in referenced
            and int(name.partition("-")[0]) <= manifest.version
        ]

    def _change(
        self,
        df: DataFrame,
        key: Sequence[str],
        notes: CommitMetadata | None,
        adds: bool = False,
    ) -> PublishedTable:
        manifest = self._manifest()
        self._check_fit(df, key, manifest)
        version = manifest.version + 1
        folder = self._write(df.withColumn("_version", F.lit(version)), version)
        if adds:
            manifest = replace(
                manifest, added_bytes=manifest.added_bytes + self._added_bytes(folder)
            )
        changes = [*manifest.changes, folder]
        notes = {**manifest.notes, **(notes or {})}
        self._commit(
            replace(manifest, version=version, key=key, changes=changes, notes=notes)
        )
        return self._tidy()

    def _added_bytes(self, folder: str) -> int:
        """Estimate the net bytes an insert adds, subtracting one average row per deleted key."""
        markers = self._scan(_add_change_fields(StructType()), [folder])
        added, removed = markers.agg(
            F.count_if(F.isnull("_removed")), F.count("_removed")
        ).first()
        size = files.get_folder_size(self.spark, f"{self.path}/data/{folder}")
        return size * (added - removed) // added if added > removed else 0

    def _tidy(self) -> PublishedTable:
        manifest = self._manifest()
        updated_bytes = (
            sum(manifest.sizes[folder] for folder in manifest.changes)
            - manifest.added_bytes
        )
        base_bytes = manifest.sizes[manifest.snapshot] + manifest.added_bytes
        reached_max_changes = len(manifest.changes) >= self.max_changes
        reached_size_ratio = manifest.key and 2 * updated_bytes >= base_bytes
        if reached_size_ratio and (
            reached_max_changes or updated_bytes > _NEGLIGIBLE_BYTES
        ):
            return self.compact()
        return self._fold_changes(manifest) if reached_max_changes else self

    def _fold_changes(self, manifest: _Manifest) -> PublishedTable:
        """Merge recent change sets, skipping leading ones larger than all later ones combined."""
        sizes = [manifest.sizes[folder] for folder in manifest.changes]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        schema = _add_change_fields(StructType.fromJson(manifest.schema))
        df = self._scan(schema, manifest.changes[start:])
        if manifest.key:
            df = self._not_replaced(df, manifest, manifest.changes[start:])
        version = manifest.version + 1
        changes = [
            *manifest.changes[:start],
            self._write(df.hint("rebalance"), version),
        ]
        return self._commit(replace(manifest, version=version, changes=changes))

    def _not_replaced(
        self, df: DataFrame, manifest: _Manifest, changes: Sequence[str]
    ) -> DataFrame:
        """Filter out rows superseded by a later upsert or delete in `changes`."""
        markers = self._scan(
            _add_change_fields(StructType.fromJson(manifest.schema)), changes
        )
        markers = markers.where(F.isnotnull("_removed"))
        latest_versions = markers.groupBy(*manifest.key).agg(
            F.max("_version").alias("_latest")
        )
        use_bloom_filter = should_use_bloom_filter(
            self.spark, sum(manifest.sizes[folder] for folder in changes)
        )
        join_fn = sieved_lookup if use_bloom_filter else lookup
        joined = join_fn(df, latest_versions, manifest.key, nulls_match=True)
        return joined.where("_latest IS NULL OR _version >= _latest").drop("_latest")

    def _check_fit(
        self, df: DataFrame, key: Sequence[str], manifest: _Manifest
    ) -> None:
        if manifest.changes and list(key) != list(manifest.key):
            raise ValueError(
                f"{self.path} is changed by key {manifest.key}, not {list(key)}"
            )
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(manifest.schema)
        }
        actual_types = {name: dtype for name, dtype in df.dtypes if name != "_removed"}
        if actual_types != expected_types:
            raise ValueError(
                f"{self.path} holds the columns {expected_types}, not {actual_types}"
            )

    def _manifest(self, version: int | None = None) -> _Manifest:
        return _Manifest(**read_manifest(self.spark, self.path, version))

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{version:010d}-{uuid4().hex}"
        write_parquet(df, f"{self.path}/data/{folder}", partition_by)
        return folder

    def _commit(self, manifest: _Manifest) -> PublishedTable:
        sizes = {
            folder: manifest.sizes.get(folder)
            or files.get_folder_size(self.spark, f"{self.path}/data/{folder}")
            for folder in (manifest.snapshot, *manifest.changes)
        }
        manifest_with_sizes = replace(manifest, sizes=sizes)
        commit_manifest(
            self.spark, self.path, manifest.version, asdict(manifest_with_sizes)
        )
        self._update_views()
        return self

    def _views(self) -> dict[str, list]:
        return json.loads(self.spark.conf.get(_VIEWS_SETTING, "{}"))

    def _update_views(self) -> None:
        for name, (path, excluded_columns) in self._views().items():
            if path == files.qualify_path(self.spark, self.path):
                self.read().drop(*excluded_columns).createOrReplaceTempView(name)


def _add_change_fields(schema: StructType) -> StructType:
    return (
        StructType(list(schema)).add("_version", "integer").add("_removed", "boolean")
    )


def _build_change_records(
    df: DataFrame,
    removed_flag: bool | None,
    key: Sequence[str],
    remove: DataFrame | None,
) -> DataFrame:
    """Build a change set. `_removed` is true for deletes, false for upserts, null for inserts."""
    records = df.withColumn("_removed", F.lit(removed_flag).cast("boolean"))
    if remove is None:
        return records
    return union_by_name([records, remove.select(*key, F.lit(True).alias("_removed"))])
