"""Versioned Parquet tables with key-level upserts that write only the keys that changed.

Files are immutable. Each run appends the rows of its changed keys to the next ``version=N`` directory and
writes tombstones for previously stored keys to ``{table}.replaced``. :func:`read_current_snapshot` filters out
rows superseded by a later version. A version is committed once its manifest exists, so an interrupted run has
no effect and the next run rewrites that version. :func:`compact` writes a full snapshot as a new base version.
"""

import json
import logging
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import and_, or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from fundlake.operators.groups import Groups
from fundlake.partitioning import BROADCAST_BYTES
from fundlake.sinks.layouts import UNPARTITIONED, PartitionLayout
from fundlake.sinks.tables import ParquetTable, create_empty_df
from fundlake.storage import HadoopPath, Scratch

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Manifest:
    """Metadata required to read a table as of a given version."""

    version: int
    keys: list[str]
    folders: dict[str, str]
    schema: dict
    replaced_bytes: int
    base: int = 0  # Latest version that contains a full snapshot

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> Self | None:
        matches = (
            re.fullmatch("version=([0-9]+)", name)
            for name in HadoopPath(spark, path).child_names()
        )
        for version in sorted(
            (int(match[1]) for match in matches if match), reverse=True
        ):
            if text := HadoopPath(
                spark, f"{path}/version={version}/_manifest.json"
            ).read_text():
                return cls(**json.loads(text))
        return None

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopPath(spark, f"{path}/version={self.version}/_manifest.json").write_text(
            json.dumps(asdict(self))
        )


def _read_snapshot(
    spark: SparkSession, path: str, manifest: _Manifest, wanted: Column | None = None
) -> DataFrame:
    schema = StructType.fromJson(manifest.schema)
    in_snapshot = F.col("version").between(manifest.base, manifest.version)
    versioned_schema = StructType(list(schema)).add("version", "integer")
    rows = ParquetTable(spark, path, PartitionLayout(manifest.folders)).scan(
        versioned_schema
    )
    rows = rows.filter(in_snapshot if wanted is None else in_snapshot & wanted)
    if manifest.replaced_bytes:
        tombstones = (
            ParquetTable(spark, f"{path}.replaced")
            .scan(versioned_schema)
            .filter(in_snapshot)
        )
        tombstones = tombstones.select(*manifest.keys, "version")
        is_superseded = [rows[key] == tombstones[key] for key in manifest.keys] + [
            rows["version"] < tombstones["version"]
        ]
        join_strategy = (
            "broadcast" if manifest.replaced_bytes <= BROADCAST_BYTES else "merge"
        )
        rows = rows.join(tombstones.hint(join_strategy), is_superseded, "left_anti")
    return rows.select(*schema.names)


def _require_manifest(spark: SparkSession, path: str) -> _Manifest:
    if (manifest := _Manifest.newest(spark, path)) is None:
        raise ValueError(f"there is no keyed table at {path}")
    return manifest


def read_current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the keyed table at ``path``, isolated from later writes."""
    return _read_snapshot(spark, path, _require_manifest(spark, path))


def compact(spark: SparkSession, path: str) -> int:
    """Compact the keyed table at ``path`` into a single version and return its version number.

    After compaction, a read is a plain scan of well-sized files. New readers and writers do not need earlier
    ``version=`` directories, in either the table or ``{table}.replaced``, so the table's owner may delete them once
    existing readers have finished. This is a no-op if the latest version is already a full snapshot.
    """
    manifest = _require_manifest(spark, path)
    if manifest.base == manifest.version:
        return manifest.version
    rows = _read_snapshot(spark, path, manifest)
    version = manifest.version + 1
    PartitionLayout(manifest.folders, gather=True).writer(
        rows, keep_other_folders=False
    ).parquet(f"{path}/version={version}")
    replace(manifest, version=version, base=version, replaced_bytes=0).save(spark, path)
    _log.info("Compacted %s into version %d", path, version)
    return version


def _row_hash(rows: DataFrame) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    values = [
        (
            F.col(field.name)
            if isinstance(field.dataType, AtomicType)
            else F.to_json(field.name)
        )
        for field in rows.schema
    ]
    return F.xxhash64(*values, *map(F.isnull, rows.columns))


class KeyedTable:
    """A single-writer table that allows multiple rows per value of ``keys``.

    Keys must be non-null, and the partition ``layout`` must be derived from them. Every write returns the
    full updated table. Inputs may be evaluated more than once, so stage any that are expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        layout: PartitionLayout = UNPARTITIONED,
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._layout = layout
        self._manifest = _Manifest.newest(spark, path)

    def read(self, template_df: DataFrame) -> DataFrame:
        """Read the current snapshot, or an empty DataFrame with the schema of ``template_df`` if none exists."""
        return (
            self._current()
            if self._manifest
            else create_empty_df(self._spark, template_df.schema)
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, a staged DataFrame with some or all of the key columns."""
        return self.rows_near(keys).join(
            keys, [key for key in self._keys if key in keys.columns], "left_semi"
        )

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Range-scan a superset of :meth:`rows_of`, for callers that match ``keys`` in their own shuffle.

        The scan prunes partitions and row groups outside the min/max range of the keys.
        """
        key_cols = [key for key in self._keys if key in keys.columns]
        keys_with_partitions = self._layout.without(
            set(self._keys) - set(key_cols)
        ).place(keys.select(*key_cols))
        min_max_exprs = [
            F.array(F.min(name), F.max(name)).cast("array<string>")
            for name in keys_with_partitions.columns
        ]
        ranges = keys_with_partitions.agg(*min_max_exprs).first()
        # Include nulls because rows with a malformed period are stored in the null year or month partition.
        range_filters = [
            F.isnull(name)
            | F.col(name).between(*[F.lit(bound).cast(data_type) for bound in bounds])
            for (name, data_type), bounds in zip(keys_with_partitions.dtypes, ranges)
        ]
        return self._current(reduce(and_, range_filters))

    def upsert(self, rows: DataFrame, examined: DataFrame | None = None) -> DataFrame:
        """Replace the stored rows for the ``examined`` keys with ``rows``, deleting keys that have no new rows.

        ``examined`` defaults to the keys of ``rows`` and must include all of them. If it has only a subset
        of the key columns, such as the site, it matches every key with those values.
        """
        with Scratch(self._spark) as staging:
            if examined is None:
                rows = examined = staging.stage(rows) if self._manifest else rows
            return self._update(rows, lambda _, new: new, examined)

    def merge(self, updates: DataFrame, merge_fn: MergeFunction) -> DataFrame:
        """Upsert ``merge_fn(existing rows, updates)`` for the keys in ``updates``.

        ``merge_fn`` must handle each key independently and be idempotent when updates are replayed.
        """
        return self._update(updates, merge_fn, updates)

    def add_missing(self, rows: DataFrame) -> DataFrame:
        """Insert one row for each key not yet in the table, scanning only the stored key columns."""
        if self._manifest is None:
            return self._append(self._one_per_key(rows))
        with Scratch(self._spark) as staging:
            keys = staging.stage(rows.select(*self._keys).distinct())
            new_keys = staging.stage(
                keys.join(self.rows_of(keys), self._keys, "left_anti")
            )
            if new_keys.isEmpty():
                return self._current()
            inserts = (
                self._one_per_key(rows).join(new_keys, self._keys).select(*rows.columns)
            )
            return self._append(inserts, replaced=new_keys.limit(0))

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return Groups(rows, self._keys).apply(
            lambda df, _: df.dropDuplicates(self._keys), rows
        )

    def _current(self, wanted: Column | None = None) -> DataFrame:
        return _read_snapshot(self._spark, self._path, self._manifest, wanted)

    def _update(
        self, updates: DataFrame, merge_fn: MergeFunction, examined: DataFrame
    ) -> DataFrame:
        if self._manifest is None:
            return self._append(
                merge_fn(updates.limit(0), updates).select(*updates.columns)
            )
        with Scratch(self._spark) as staging:
            keys = examined.select(
                *[key for key in self._keys if key in examined.columns]
            ).distinct()
            existing = self.rows_of(staging.stage(keys))
            changed_keys = staging.stage(
                self._changed_keys(existing, merge_fn(existing, updates))
            )
            if changed_keys.isEmpty():
                return self._current()
            rows = merge_fn(
                *[
                    df.join(changed_keys, self._keys, "left_semi")
                    for df in (existing, updates)
                ]
            )
            return self._append(
                rows.select(*updates.columns),
                replaced=changed_keys.filter("was_stored").drop("was_stored"),
            )

    def _changed_keys(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Detect changed keys by comparing sums of row hashes; ``was_stored`` flags keys present in ``old``."""
        digest, sign = F.col("digest"), F.col("sign")
        old_hashes, new_hashes = (
            rows.select(
                *self._keys,
                _row_hash(old).alias("digest"),
                F.lit(sign_value).alias("sign"),
            )
            for rows, sign_value in ((old, -1), (new, 1))
        )
        hash_halves = [
            F.shiftright(digest, 32),
            F.shiftright(F.shiftleft(digest, 32), 32),
        ]
        has_changed = reduce(or_, [F.sum(sign * half) != 0 for half in hash_halves])
        agg_exprs = has_changed.alias("differs"), (F.min(sign) < 0).alias("was_stored")
        keys = old_hashes.union(new_hashes).groupBy(*self._keys).agg(*agg_exprs)
        return keys.filter("differs").drop("differs")

    def _append(self, rows: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
        version, base, replaced_bytes = 0, 0, 0
        if self._manifest:
            version = self._manifest.version + 1
            base = self._manifest.base
            tombstones = ParquetTable(
                self._spark, f"{self._path}.replaced/version={version}"
            ).replace(replaced)
            tombstone_bytes = tombstones.agg(
                F.sum(F.octet_length(F.to_json(F.struct("*"))))
            ).first()[0]
            replaced_bytes = self._manifest.replaced_bytes + (tombstone_bytes or 0)
        version_dir = f"{self._path}/version={version}"
        self._layout.writer(rows, keep_other_folders=False).parquet(version_dir)
        manifest = _Manifest(
            version,
            self._keys,
            self._layout.folders,
            rows.schema.jsonValue(),
            replaced_bytes,
            base,
        )
        manifest.save(self._spark, self._path)
        self._manifest = manifest
        _log.info("Wrote %s", version_dir)
        return self._current()
