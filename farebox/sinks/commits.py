"""Numbered output directories that are treated as committed only once Spark finishes writing them."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.sinks import filesystem
from farebox.sinks.scratch import unique_suffix

# Writer options that produce standard CSV and preserve whitespace in values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def make_sortable_name(number: int) -> str:
    """Return a unique file or directory name that sorts by ``number``."""
    return f"{number:010d}-{unique_suffix()}"


def number_of(path: str) -> int:
    """Parse the sequence number from a path whose basename was generated by ``make_sortable_name``."""
    return int(posixpath.basename(path).partition("-")[0])


@dataclass(frozen=True)
class CommitStore:
    """An append-only store of commits under one root. Each commit is a new, immutable directory.

    A write is committed once its directory contains Spark's ``_SUCCESS`` marker. Partial output from an
    interrupted job has no marker and is ignored. If ``shelf_size`` is set, that many consecutive commit IDs are
    bucketed under one parent directory, so finding a commit does not require listing all earlier ones.
    """

    spark: SparkSession
    root: str
    shelf_size: int | None = None

    def finished(self, commit_id: int | None = None) -> dict[int, str]:
        """Return committed directories keyed by ascending commit ID, optionally filtered to ``commit_id``."""
        if commit_id is None:
            return self._finished(self.root, "*/*" if self.shelf_size else "*")
        return self._finished(self._parent(commit_id), f"{commit_id:010d}-*")

    def on_shelf_of(self, commit_id: int) -> dict[int, str]:
        """Like ``finished``, but return all commits in the same bucket as ``commit_id``."""
        return self._finished(self._parent(commit_id), "*")

    def next_number(self, first: int = 1) -> int:
        """Return the latest commit ID plus one, or ``first`` if there are no commits."""
        buckets = (
            filesystem.glob(self.spark, self.root, "*")
            if self.shelf_size
            else [self.root]
        )
        return next(
            (
                max(commits) + 1
                for path in reversed(buckets)
                if (commits := self._finished(path, "*"))
            ),
            first,
        )

    def write(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ) -> str:
        """Write a DataFrame under ``commit_id`` (the next ID by default) and return its directory."""
        commit_id = self.next_number() if commit_id is None else commit_id
        commit_dir = f"{self._parent(commit_id)}/{make_sortable_name(commit_id)}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            commit_dir, file_format, partitionBy=list(partition_by) or None, **options
        )
        return commit_dir

    def write_once(self, df: DataFrame, batch_id: int) -> str:
        """Write a micro-batch idempotently and return its directory."""
        if commit_dir := self.finished(batch_id).get(batch_id):
            # A stateful stream only saves its state when the batch is computed, so evaluate replayed batches too.
            df.write.format("noop").mode("append").save()
        return commit_dir or self.write(df, batch_id)

    def _parent(self, commit_id: int) -> str:
        return (
            f"{self.root}/{commit_id // self.shelf_size:010d}"
            if self.shelf_size
            else self.root
        )

    def _finished(self, parent: str, pattern: str) -> dict[int, str]:
        markers = filesystem.glob(self.spark, parent, f"{pattern}/_SUCCESS")
        return {
            number_of(commit_dir): commit_dir
            for commit_dir in map(posixpath.dirname, markers)
        }
