"""Append-only streaming ingestion of feed responses, curated sheets and feed records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, posexplode, when

from farebox.operators.joins import lookup_join
from farebox.operators.layout import lasting_storage_names
from farebox.operators.partitioning import repartition_small_scan
from farebox.plans.sheets.facts import build_monthly_fact, extract_record_months
from farebox.plans.sheets.inspection import validate_sheets
from farebox.plans.sheets.loading import build_master_rows, get_rejected_sheets
from farebox.sinks.incremental import AppendTable
from farebox.sinks.scratch import cached, checkpoint, materialize, run_concurrently
from farebox.sources.json_pages import parse_responses
from farebox.sources.tables import SCHEMAS
from farebox.streaming.base import StreamJob


def _append_all(
    spark: SparkSession, batch_id: int, rows_by_table: dict[AppendTable, DataFrame]
) -> list[str]:
    return run_concurrently(
        spark,
        *[partial(table.append, df, batch_id) for table, df in rows_by_table.items()],
    )


class PageIngest(StreamJob):
    """Parses feed responses into ``records`` and writes failed or malformed responses to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.records = AppendTable(spark, f"{root}/records")
        self.quarantine = AppendTable(spark, f"{root}/quarantine")

    def result(self) -> DataFrame:
        """Return the records from all valid responses, with each record's key-value pairs in the ``fields`` map."""
        return self.records.read(
            "page_id bigint, record_no int, feed_id bigint, download_id bigint, fields map<string,string>"
        )

    def _store(self, responses: DataFrame, batch_id: int) -> None:
        # After parsing, the raw text is only needed for quarantined responses.
        failed_text = when(isnull("records"), col("response_text"))
        with cached(
            parse_responses(repartition_small_scan(responses)).withColumn(
                "response_text", failed_text
            )
        ) as pages:
            records = pages.select(
                "*", posexplode("records").alias("place", "fields")
            ).selectExpr(
                "page_id", "place + 1 AS record_no", "feed_id", "download_id", "fields"
            )
            failed = pages.filter("records IS NULL").drop("records")
            _append_all(
                self.spark, batch_id, {self.records: records, self.quarantine: failed}
            )


class SheetLoader(StreamJob):
    """Appends accepted sheets to ``master`` and ``ridership``, and rejected ones to ``quarantine``.

    Each batch writes the columns of its own sheets, so the master schema evolves as new months appear. Every column
    is a string named only from its own header, so the master table does not depend on how the sheets were batched.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.master = AppendTable(spark, f"{root}/master")
        self.ridership = AppendTable(spark, f"{root}/ridership")
        self.quarantine = AppendTable(spark, f"{root}/quarantine")
        self.ledger = AppendTable(spark, f"{root}/ledger")

    def result(self) -> DataFrame:
        """Return the ledger with each file's load outcome and stored row counts."""
        return self.ledger.read(
            "file_id bigint, outcome string, loaded_rows bigint, fact_rows bigint"
        )

    def _store(self, files: DataFrame, batch_id: int) -> None:
        # Unlike a scratch table, a checkpoint is cleaned up by Spark once the batch no longer needs it.
        sheets = validate_sheets(files, store=checkpoint)
        rows_by_table = {
            self.master: build_master_rows(
                sheets, typed=False, name_others=lasting_storage_names
            ),
            self.ridership: build_monthly_fact(extract_record_months(sheets)),
            self.quarantine: get_rejected_sheets(sheets),
        }
        master_path, fact_path, _ = _append_all(self.spark, batch_id, rows_by_table)
        # Write the ledger last, counting the stored rows, so it never lists a file before its data is written.
        entries = sheets.filter("cut_no = 0").selectExpr(
            "file_id", "if(accepted, 'loaded', 'rejected') AS outcome"
        )
        for path, count_column in (
            (master_path, "loaded_rows"),
            (fact_path, "fact_rows"),
        ):
            stored = self.spark.read.schema("file_id bigint").parquet(path)
            entries = entries.join(
                stored.groupBy("file_id").agg(count("*").alias(count_column)),
                "file_id",
                "left",
            )
        self.ledger.append(entries.fillna(0), batch_id)


class RecordDeduplicator(StreamJob):
    """Deduplicates records by ``record_id``, regardless of how late a duplicate arrives.

    Seen ids are kept in keyed state, so a batch costs one lookup per record and never reads the output table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._records = AppendTable(spark, f"{root}/records")

    def result(self) -> DataFrame:
        """Return the deduplicated records."""
        return self._records.read(SCHEMAS["feed_records"])

    def _transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["record_id"])

    def _store(self, records: DataFrame, batch_id: int) -> None:
        self._records.append(records, batch_id)


class RecordValidator(StreamJob):
    """Validates records against the dimension tables and appends each to ``accepted`` or ``quarantine``."""

    def __init__(
        self, spark: SparkSession, root: str, agencies: DataFrame, org_types: DataFrame
    ):
        super().__init__(spark, root)
        self.accepted = AppendTable(spark, f"{root}/accepted")
        self.quarantine = AppendTable(spark, f"{root}/quarantine")
        # The dimensions are static, so they are joined once and each batch needs only one lookup.
        agency_lookup = lookup_join(agencies, org_types, ["org_type_id"], "left")
        self._agencies = materialize(
            agency_lookup.selectExpr(
                "agency_id AS ntd_id", "agency AS stored_agency", "org_type"
            )
        )

    def result(self) -> DataFrame:
        """Return all accepted and quarantined records with their validation status in ``verdict``."""
        schema = "record_id bigint, ntd_id bigint, riders bigint, stored_agency string, org_type string, verdict string"
        return self.accepted.read(schema).unionByName(self.quarantine.read(schema))

    def _store(self, records: DataFrame, batch_id: int) -> None:
        enriched = lookup_join(
            repartition_small_scan(records), self._agencies, ["ntd_id"], "left"
        )
        status = (
            when(isnull("ntd_id"), "no_agency")
            .when(isnull("stored_agency"), "unknown_agency")
            .when(isnull("report_date"), "no_date")
            .when(col("riders") >= 0, "ok")
            .otherwise("bad_riders")
        )
        validated = enriched.select(
            *records.columns, "stored_agency", "org_type", status.alias("verdict")
        )
        is_valid = col("verdict") == "ok"
        _append_all(
            self.spark,
            batch_id,
            {
                self.accepted: validated.filter(is_valid),
                self.quarantine: validated.filter(~is_valid),
            },
        )
