"""Versioned Parquet tables with atomic, idempotent writes."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wagebasket.folders import find_paths, escape_glob, remove_folder
from wagebasket.operators.joins import join_null_safe
from wagebasket.operators.sizing import (
    DEFAULT_LIMITS,
    Limits,
    has_oversized_group,
    apply_join_hint,
    estimate_task_count,
)

_FULL = "full"
_FOLDED = "folded"
_APPENDED = "appended"
_UPSERTED = "upserted"
_LABEL_PATTERN = re.compile(r"[\w-]+", re.ASCII)
_VERSION_FOLDER_GLOB = "[0-9]*.*.*.*"
_PART, _SHARE = "part", "_share"

# An upsert stores two extra columns: a tombstone flag and the version number.
_CLEARED, _NUMBER = "_cleared", "_number"


def partition_by_range(
    column: str, width: int = 2**17, partitions: int = 4096
) -> Column:
    """Bucket an integer column into ranges of `width`, modulo `partitions` to bound their number."""
    return pmod(call_function("div", col(column), lit(width)), lit(partitions))


class _Version(NamedTuple):
    """A committed write. Its folder name encodes these fields."""

    number: int
    kind: str
    label: str
    attempt: str

    @classmethod
    def parse(cls, folder: str) -> "_Version":
        number, kind, label, attempt = folder.split(".")
        return cls(int(number), kind, label, attempt)

    @property
    def folder(self) -> str:
        return f"{self.number:09d}.{self.kind}.{self.label}.{self.attempt}"


class _PartitionSegment(NamedTuple):
    """The data one version wrote to one partition. `part` is `None` for an unpartitioned table."""

    version: _Version
    part: int | None

    @property
    def folder(self) -> str:
        return self.version.folder + (
            "" if self.part is None else f"/{_PART}={self.part}"
        )


@dataclass
class _TableSnapshot:
    labels: list[str] = field(default_factory=list)
    in_use: dict[int | None, list[_PartitionSegment]] = field(default_factory=dict)
    next_number: int = 1

    def add(self, version: _Version, partition_ids: Iterable[int | None]) -> None:
        self.labels.append(version.label)
        self.next_number = version.number + 1
        if version.kind == _FULL:
            self.in_use = {}
        for partition_id in partition_ids:
            prior_segments = (
                [] if version.kind == _FOLDED else self.in_use.get(partition_id, [])
            )
            self.in_use[partition_id] = [
                *prior_segments,
                _PartitionSegment(version, partition_id),
            ]

    def pieces(
        self, partition_ids: Iterable[int | None] | None = None
    ) -> list[_PartitionSegment]:
        selected_ids = self.in_use if partition_ids is None else partition_ids
        return [
            segment
            for partition_id in selected_ids
            for segment in self.in_use.get(partition_id, [])
        ]


class StoredTable:
    """A versioned, single-writer Parquet table under `path`.

    Every write goes to a new subfolder and is committed only once Spark creates its `_SUCCESS`
    marker, so an interrupted job leaves the previous version readable. A write may have a label,
    such as a batch id; an append or upsert with an already committed label is a no-op.

    Use `append` for a table without a `key` and `upsert` for a table with one. Given a `schema`,
    a table that was never written reads as empty.

    A large table should set `partition`, an integer expression of its key that never changes,
    which also requires a `schema`. Lookups use partition pruning, and a partition's files are
    compacted once it has had more than `writes_per_fold` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        writes_per_fold: int = 16,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._writes_per_fold = writes_per_fold
        self._partition = partition
        self._written_state: _TableSnapshot | None = None
        self._own_builds: set[str] = set()

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return list(self._state().labels)

    def folders(self) -> list[str]:
        """Return the folders that `read` scans."""
        return [f"{self.path}/{segment.folder}" for segment in self._state().pieces()]

    def superseded(self) -> list[str]:
        """Return the folders of replaced and uncommitted writes, whose data files may be archived."""
        active_folders = {segment.version.folder for segment in self._state().pieces()}
        all_folders = {
            name for (name,) in find_paths(self.spark, self.path, _VERSION_FOLDER_GLOB)
        }
        return [f"{self.path}/{name}" for name in sorted(all_folders - active_folders)]

    def free(self) -> None:
        """Delete only the superseded builds that this instance wrote with `replace`."""
        for folder in self._own_builds.intersection(self.superseded()):
            remove_folder(self.spark, folder)
            self._own_builds.remove(folder)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just after the write labelled `as_of`."""
        snapshot = self._state() if as_of is None else self._listed_state(as_of)
        return self._assemble(snapshot.pieces())

    def lookup(
        self, keys: DataFrame, partition_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Return the rows that match `keys` on all its columns, using a null-safe semi join.

        Materialize `keys` with `pin` first. Only `partition_ids` are scanned, by default the
        partitions that `keys` maps to.
        """
        if partition_ids is None and self._partition is not None:
            partition_ids = keys.agg(collect_set(self._partition)).first()[0]
        hinted_keys = apply_join_hint(keys)
        return self._assemble(
            self._state().pieces(partition_ids),
            lambda df: join_null_safe(df, hinted_keys, keys.columns, "left_semi"),
        )

    def rows_written(self, label: str) -> DataFrame:
        """Return the rows of the latest write, labelled `label`. Tombstones have null non-key columns."""
        return self._scan(
            [s for s in self._state().pieces() if s.version.label == label]
        )

    def gather(self, df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
        """Deduplicate `df` and repartition it by table partition into tasks of bounded size.

        A single shuffle serves both the deduplication and a later write with `gathered=True`.
        """
        keyed = df.withColumn(_PART, self._partition)
        total_rows, max_partition_rows = (
            keyed.groupBy(_PART).count().agg(F.sum("count"), F.max("count")).first()
        )
        # Several salt buckets fit in one task, which evens out task sizes after hash partitioning.
        num_salts = math.ceil(2 * (max_partition_rows or 1) / limits.task_rows)
        salt = (
            pmod(xxhash64(*df.columns), lit(num_salts)) if num_salts > 1 else col(_PART)
        )
        keyed = keyed.withColumn(_SHARE, salt)
        if num_salts > 1 and has_oversized_group(keyed, [_PART, _SHARE], limits):
            keyed = keyed.distinct()
        repartitioned = keyed.repartition(
            estimate_task_count(df, total_rows or 0, limits), _PART, _SHARE
        )
        return repartitioned.distinct().select(df.columns)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self._write(df, _FULL, label)
        return self.read()

    def append(
        self, df: DataFrame, label: str | None = None, gathered: bool = False
    ) -> None:
        """Append `df`. Set `gathered` if it still has the partitioning produced by `gather`."""
        if self.key:
            raise ValueError(f"{self.path} has a key; change it with upsert")
        if label in self._state().labels:
            return
        if self._partition is not None:
            self.fold(self._writes_per_fold)
        self._write(df, _APPENDED, label, gathered)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        cleared: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Upsert `df`, replacing stored rows with the same key. Key matching is null-safe.

        Stored rows for the keys in `cleared` are deleted even if `df` has no replacement. Only the
        changes are written. See `append` for `gathered`.
        """
        committed_labels = self._state().labels
        if label in committed_labels:
            return
        if not committed_labels:
            self._write(df, _FULL, label, gathered)
            return
        self.fold(self._writes_per_fold)
        changes = df.withColumn(_CLEARED, lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.key, lit(True).alias(_CLEARED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned_changes = changes.withColumn(_NUMBER, lit(self._state().next_number))
        self._write(versioned_changes, _UPSERTED, label, gathered)

    def fold(self, max_segments: int = 1) -> None:
        """Compact the partitions that have more than `max_segments` segments, to speed up reads."""
        snapshot = self._state()
        fragmented_ids = [
            partition_id
            for partition_id, segments in snapshot.in_use.items()
            if len(segments) > max_segments
        ]
        if fragmented_ids:
            self._write(self._assemble(snapshot.pieces(fragmented_ids)), _FOLDED, None)

    def _assemble(
        self,
        segments: list[_PartitionSegment],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        base = filter_rows(
            self._scan(
                [segment for segment in segments if segment.version.kind != _UPSERTED]
            )
        )
        upsert_segments = [
            segment for segment in segments if segment.version.kind == _UPSERTED
        ]
        if not upsert_segments:
            return base
        if not self.key:
            raise ValueError(
                f"{self.path} has upserts, so it can be read only with its key"
            )
        schema = (
            StructType(list(base.schema))
            .add(_CLEARED, "boolean")
            .add(_NUMBER, "integer")
        )
        changes = latest = filter_rows(self._scan(upsert_segments, schema))
        if len({segment.version for segment in upsert_segments}) > 1:
            is_latest = col(_NUMBER) == F.max(_NUMBER).over(
                Window.partitionBy(self.key)
            )
            latest = changes.withColumn("_is_newest", is_latest).filter("_is_newest")
        unchanged = join_null_safe(
            base, apply_join_hint(changes.select(self.key)), self.key, "left_anti"
        )
        return unchanged.unionByName(latest.filter(~col(_CLEARED)).select(base.columns))

    def _scan(
        self, segments: list[_PartitionSegment], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self._schema
        if not segments:
            if schema is None:
                raise FileNotFoundError(f"No finished table at {self.path}")
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            *[escape_glob(f"{self.path}/{segment.folder}") for segment in segments]
        )

    def _write(
        self, df: DataFrame, kind: str, label: str | None, gathered: bool = False
    ) -> None:
        label = label or "unlabelled"
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label has only letters, digits, '_' and '-', unlike {label!r}"
            )
        snapshot, self._written_state = self._state(), None
        version = _Version(
            snapshot.next_number, kind, label, attempt=uuid.uuid4().hex[:8]
        )
        folder = f"{self.path}/{version.folder}"
        if kind == _FULL:
            self._own_builds.add(folder)

        writer = df.write
        if self._partition is not None:
            keyed = df.withColumn(_PART, self._partition)
            if not gathered:
                keyed = keyed.hint("rebalance", _PART)
            writer = keyed.sortWithinPartitions(_PART, *self.key).write.partitionBy(
                _PART
            )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)

        snapshot.add(version, self._parts(version.folder).get(version.folder, ()))
        self._written_state = snapshot
        if kind == _FULL:
            self._schema = df.schema

    def _state(self) -> _TableSnapshot:
        """Return the current snapshot. The writer caches it so long streams avoid file listings."""
        return self._written_state or self._listed_state()

    def _listed_state(self, last_label: str | None = None) -> _TableSnapshot:
        markers = find_paths(self.spark, self.path, f"{_VERSION_FOLDER_GLOB}/_SUCCESS")
        versions = sorted(_Version.parse(folder) for folder, _ in markers)
        if last_label is not None:
            versions = versions[
                : [version.label for version in versions].index(last_label) + 1
            ]
        snapshot = _TableSnapshot()
        partitions_by_folder = self._parts(_VERSION_FOLDER_GLOB)
        for version in versions:
            snapshot.add(version, partitions_by_folder.get(version.folder, ()))
        return snapshot

    def _parts(self, folder_glob: str) -> dict[str, list[int | None]]:
        """Map each version folder matching `folder_glob` to the partition ids it contains."""
        partitions_by_folder = {}
        for folder, name in find_paths(
            self.spark, self.path, f"{folder_glob}/{_PART}=*"
        ):
            partitions_by_folder.setdefault(folder, []).append(
                int(name.removeprefix(f"{_PART}="))
            )
        if partitions_by_folder or self._partition is not None:
            return partitions_by_folder
        return {
            folder: [None]
            for (folder,) in find_paths(self.spark, self.path, folder_glob)
        }
