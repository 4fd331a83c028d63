"""A sink for writing large numbers of text files, one per row."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from farebox.sinks import filesystem


def write_text_files(df: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Write each row's ``value`` and a trailing newline to a new partition folder, ``<root>/<key>=<value>/...``.

    Keys must uniquely identify rows and be valid in folder names. Each file is written atomically, but the write
    as a whole is not, so publish the files to readers only after this returns.

    On a mounted file system, tasks write the files directly. Spark's writer may spawn a process per folder and file
    there to set permissions, and it moves the output into place from a single thread.
    """
    local_root = filesystem.to_local_path(df.sparkSession, root)
    if local_root is None:
        df.select(*keys, "value").write.partitionBy(*keys).mode("append").text(root)
        return

    def write_row(row: Row) -> None:
        folder = Path(local_root, *[f"{key}={row[key]}" for key in keys])
        folder.mkdir(parents=True, exist_ok=True)
        # Readers skip hidden files. The final name is fixed, so task retries are idempotent.
        temp_path = folder / f".draft-{uuid.uuid4().hex}"
        temp_path.write_bytes(row.value + b"\n")
        temp_path.replace(folder / "part-00000.txt")

    df.select(*keys, col("value").cast("binary")).foreach(write_row)
