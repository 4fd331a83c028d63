"""Incrementally updated tables. Each change is a single commit, so reruns are idempotent."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from farebox.operators.columns import empty_dataframe, union_all
from farebox.operators.joins import key_range_filter, lookup_join
from farebox.operators.partitioning import cluster_by
from farebox.operators.survivors import first_per_key
from farebox.sinks import filesystem
from farebox.sinks.commits import CommitStore

Partition = tuple[int, ...]

# Number of key ranges in a lookup filter. More ranges improve data skipping but make the scan filter slower.
KEY_RANGES = 48
COMPACT_EVERY = 20


def _read_folders(
    spark: SparkSession, schema: str, folders: Collection[str]
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


class AppendTable:
    """An append-only table written in batches numbered from 0. A batch may add columns to the schema.

    Every ``fan_in`` folders at one level are compacted into one folder at the next, so the number of folders read
    grows logarithmically with the number of batches. Files are sorted by ``lookup_key``, if set, so that
    ``look_up`` can skip most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookup_key: str | None = None,
        fan_in: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.root = root
        self.lookup_key = lookup_key
        self.fan_in = fan_in

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return self._level(0).next_number(first=0)

    def append(self, df: DataFrame, batch_id: int) -> str:
        """Write a batch unless it is already committed, and return its folder."""
        self._merge_full_shelves(batch_id)
        return self._level(0).write_once(
            df.sortWithinPartitions(self.lookup_key) if self.lookup_key else df,
            batch_id,
        )

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all rows using ``schema``, or the merged schema of all batches if omitted."""
        folders = self._folders(self.next_batch())
        return (
            _read_folders(self.spark, schema, folders)
            if schema
            else self.spark.read.parquet(*folders, mergeSchema=True)
        )

    def look_up(self, schema: str, keys_df: DataFrame, before: int) -> DataFrame:
        """Return rows matching the distinct keys in ``keys_df`` from batches earlier than ``before``."""
        if not before or keys_df.isEmpty():
            return empty_dataframe(self.spark, schema)
        pruned_df = _read_folders(self.spark, schema, self._folders(before)).filter(
            key_range_filter(keys_df, KEY_RANGES)
        )
        return lookup_join(pruned_df, keys_df, keys_df.columns, "left_semi")

    def superseded_folders(self) -> list[str]:
        """List folders superseded by compaction, excluding those needed to retry the last batch."""
        levels = range(len(filesystem.glob(self.spark, self.root, "level_*")))
        retained = {
            folder
            for offset in (0, 1)
            for folder in self._folders(self.next_batch() - offset)
        }
        return [
            folder
            for level in levels
            for folder in self._level(level).finished().values()
            if folder not in retained
        ]

    def _level(self, level: int) -> CommitStore:
        return CommitStore(self.spark, f"{self.root}/level_{level}", self.fan_in)

    def _merge_full_shelves(self, num_batches: int) -> None:
        """Compact full commit groups. Runs before each write, so a committed batch implies prior compactions finished."""
        level, count = 1, num_batches
        while count and count % self.fan_in == 0:
            commit_group = self._level(level - 1).on_shelf_of(count - 1)
            count = count // self.fan_in
            if not self._level(level).finished(count - 1):
                df = self.spark.read.parquet(*commit_group.values(), mergeSchema=True)
                balanced_df = (
                    cluster_by(df, [self.lookup_key])
                    if self.lookup_key
                    else df.hint("rebalance")
                )
                self._level(level).write(balanced_df, count - 1)
            level += 1

    def _folders(self, num_batches: int) -> list[str]:
        """List folders for the first ``num_batches`` batches: the last, plus each level's earlier uncompacted commits."""
        level, count = 0, num_batches - 1
        folders = list(self._level(0).finished(count).values()) if count >= 0 else []
        while count > 0:
            folders += [
                folder
                for commit_id, folder in self._level(level).on_shelf_of(count).items()
                if commit_id < count
            ]
            level, count = level + 1, count // self.fan_in
        return folders


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes numbered from 0.

    Each batch writes only its own changes. Every ``compact_every`` batches the table is compacted into a
    full snapshot, sorted by key, which bounds the number of changes a reader must list and apply.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._changes = CommitStore(spark, f"{root}/changes", compact_every)
        self._compacted = CommitStore(spark, f"{root}/compacted", compact_every)

    def merge(
        self, changes_df: DataFrame, batch_id: int, delete_where: Column | None = None
    ) -> None:
        """Idempotently apply a batch of upserts and deletes, which must have at most one row per key."""
        is_deleted = lit(False) if delete_where is None else delete_where
        changelog_df = changes_df.withColumns(
            {"_batch": lit(batch_id).cast("bigint"), "_deleted": is_deleted}
        )
        self._changes.write_once(changelog_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0 and not self._compacted.finished(
            batch_id
        ):
            self._compacted.write(
                cluster_by(self.read(before=batch_id + 1), self.keys), batch_id
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        before = self._changes.next_number(first=0) if before is None else before
        snapshot_folders, change_folders = [], []
        for start in range(
            before - before % self.compact_every, -1, -self.compact_every
        ):
            change_folders += [
                folder
                for batch_id, folder in self._changes.on_shelf_of(start).items()
                if batch_id < before
            ]
            if start and (
                snapshot_folders := list(self._compacted.finished(start - 1).values())
            ):
                break
        base_df = _read_folders(self.spark, self.schema, snapshot_folders)
        changes_df = _read_folders(
            self.spark,
            f"{self.schema}, _batch bigint, _deleted boolean",
            change_folders,
        )
        if len(change_folders) > 1:
            changes_df = first_per_key(changes_df, self.keys, [desc("_batch")])
        unchanged_df = base_df.join(
            changes_df,
            [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").drop("_batch", "_deleted")
        )

    @staticmethod
    def superseded_folders(spark: SparkSession, root: str) -> list[str]:
        """List the folders under ``root`` that are superseded by a compacted snapshot."""
        changes, snapshots = (
            CommitStore(spark, f"{root}/{name}", COMPACT_EVERY).finished()
            for name in ("changes", "compacted")
        )
        # The last batch may still be retried, in which case it reads the table state from before that batch.
        last_batch_id = max(changes, default=-1)
        retained_snapshot_id = max(
            (batch_id for batch_id in snapshots if batch_id < last_batch_id), default=-1
        )
        applied_folders = [
            folder
            for batch_id, folder in changes.items()
            if batch_id <= retained_snapshot_id
        ]
        return applied_folders + [
            folder
            for batch_id, folder in snapshots.items()
            if batch_id < retained_snapshot_id
        ]


class PartitionedTable:
    """A table partitioned by integer columns, where a commit atomically adds or replaces multiple partitions.

    Unlike dynamic partition overwrite, an interrupted write can neither lose a partition nor expose only
    some of the new partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self._commits = CommitStore(spark, root)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` and leave all others untouched."""
        # Rebalancing gives a small partition one file and still splits a large one across tasks.
        self._commits.write(
            df.hint("rebalance", *self.partition_by), partition_by=self.partition_by
        )

    def next_commit(self) -> int:
        """Return the next commit ID, starting at 1."""
        return self._commits.next_number()

    def partitions(self) -> dict[Partition, str]:
        """Map each stored partition to the folder of the latest commit that wrote it."""
        return {
            partition: commit_folder for partition, commit_folder, _ in self._versions()
        }

    def superseded_folders(self) -> list[str]:
        """List the partition folders replaced by a later commit."""
        versions = self._versions()
        latest_folders = {partition: folder for partition, _, folder in versions}
        return [
            folder
            for partition, _, folder in versions
            if folder != latest_folders[partition]
        ]

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate for the given partitions that Spark can use for partition pruning."""
        values = ", ".join(
            f"({', '.join(map(str, partition))})" for partition in partitions
        )
        return expr(
            f"({', '.join(self.partition_by)}) IN ({values})" if partitions else "false"
        )

    def read(self) -> DataFrame:
        """Read the latest version of every partition."""
        partitions_by_commit = defaultdict(list)
        for partition, folder in self.partitions().items():
            partitions_by_commit[folder].append(partition)
        commit_dfs = [
            _read_folders(self.spark, self.schema, [folder]).filter(
                self.is_in(partitions)
            )
            for folder, partitions in partitions_by_commit.items()
        ]
        return union_all([empty_dataframe(self.spark, self.schema), *commit_dfs])

    def _versions(self) -> list[tuple[Partition, str, str]]:
        """List all partition versions as (partition, commit folder, partition folder), oldest first."""
        depth = len(self.partition_by)
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return [
            (
                tuple(
                    int(segment.partition("=")[2])
                    for segment in folder.split("/")[-depth:]
                ),
                commit_folder,
                folder,
            )
            for commit_folder in self._commits.finished().values()
            for folder in filesystem.glob(self.spark, commit_folder, pattern)
        ]
