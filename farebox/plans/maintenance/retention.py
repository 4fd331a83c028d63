"""Find data files that are no longer referenced by any table."""

from __future__ import annotations

import posixpath

from farebox.plans.maintenance.ridership import agency_totals_table, monthly_fact_table
from farebox.sinks import filesystem
from farebox.sinks.database import Database
from farebox.sinks.incremental import AppendTable, KeyedTable


def superseded_folders(database: Database) -> list[str]:
    """List the folders of superseded table versions, month partitions and already compacted streaming batches.

    They are safe to delete once all queries that started before they were superseded have finished.
    """
    folders = database.superseded_folders()
    for table in (monthly_fact_table(database), agency_totals_table(database)):
        folders += table.superseded_folders()
    # Streaming jobs run from the CLI store their tables under <root>/<job>/<table>.
    for compacted_dir in filesystem.glob(
        database.spark, database.root, "stream_*/*/compacted"
    ):
        folders += KeyedTable.superseded_folders(
            database.spark, posixpath.dirname(compacted_dir)
        )
    for level_dir in filesystem.glob(database.spark, database.root, "*/*/level_1"):
        folders += AppendTable(
            database.spark, posixpath.dirname(level_dir)
        ).superseded_folders()
    return folders
