"""Streaming jobs that incrementally update tables as reports are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    max_by,
    month,
    struct,
    when,
    window,
    year,
)

from farebox.functions.numbers import safe_ratio
from farebox.operators.joins import key_range_filter, lookup_join
from farebox.operators.ordering import with_previous
from farebox.plans.feed.records import VERSION_ORDER
from farebox.plans.warehouse.master import state_label
from farebox.sinks.incremental import KEY_RANGES, AppendTable, KeyedTable
from farebox.sinks.scratch import cached, checkpoint, run_concurrently
from farebox.streaming.base import StreamJob
from farebox.streaming.state import with_earlier_versions

LATE_AFTER_SECONDS = 24 * 60 * 60
REMEMBERED_VERSIONS = 64


class CurrentReports(StreamJob):
    """Maintains the latest version of each report. Each batch upserts only the affected reports."""

    _SCHEMA = (
        "report_id bigint, record_id bigint, ntd_id bigint, mode_code string, tos string, report_date date, "
        "riders bigint, vehicle_miles bigint, vehicle_hours bigint, updated_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._reports = KeyedTable(
            spark, f"{root}/reports", self._SCHEMA, ["report_id"]
        )

    def result(self) -> DataFrame:
        """Return one row per report."""
        return self._reports.read()

    def _transform(self, stream: DataFrame) -> DataFrame:
        latest_record = max_by(struct(*self._reports.columns), struct(*VERSION_ORDER))
        return (
            stream.groupBy("report_id")
            .agg(latest_record.alias("record"))
            .select("record.*")
        )

    def _store(self, reports: DataFrame, batch_id: int) -> None:
        self._reports.merge(reports, batch_id)


class DailyArrivals(StreamJob):
    """Tracks delivery counts and lateness by ``updated_at`` day and mode."""

    _SCHEMA = "event_day date, mode_code string, deliveries bigint, late_deliveries bigint, max_delay_seconds bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._counts = KeyedTable(
            spark, f"{root}/counts", self._SCHEMA, ["event_day", "mode_code"]
        )

    def result(self) -> DataFrame:
        """Return one row per day and mode."""
        return self._counts.read()

    def _transform(self, stream: DataFrame) -> DataFrame:
        delay = floor(
            (col("received_at") - col("updated_at")).cast("decimal(18,6)")
        ).cast("bigint")
        daily_groups = stream.withColumn("delay", delay).groupBy(
            window("updated_at", "1 day"), "mode_code"
        )
        counts = daily_groups.agg(
            count("*").alias("deliveries"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_deliveries"),
            F.max("delay").alias("max_delay_seconds"),
        )
        return counts.withColumn("event_day", col("window.start").cast("date")).drop(
            "window"
        )

    def _store(self, counts: DataFrame, batch_id: int) -> None:
        self._counts.merge(counts, batch_id)


class MonthlyTotals(StreamJob):
    """Maintains rider totals by state, mode and month over the latest version of each report.

    Totals are updated incrementally. A revision retracts the previous version from its group and adds the new
    version to its own group. The previous version comes from keyed state. It is read from the revisions table
    only when a single batch contains enough records for the report to evict it from state.
    """

    _REMEMBERED_RECORDS = 8
    _GROUP = ("state", "mode_code", "year", "month")
    _GROUP_SCHEMA = "state string, mode_code string, year int, month int"
    _REPORT = (*VERSION_ORDER, "riders", "vehicle_hours", *_GROUP)
    # SQL expressions for one report's contribution to each of its group's sums.
    _SHARES = {
        "reports": "1",
        "counted": "int(riders IS NOT NULL)",
        "riders": "coalesce(riders, 0)",
        "timed_riders": "if(riders IS NOT NULL AND vehicle_hours > 0, riders, 0)",
        "hours": "if(riders IS NOT NULL AND vehicle_hours > 0, vehicle_hours, 0)",
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        sums_schema = ", ".join(f"{name} bigint" for name in self._SHARES)
        self._totals = KeyedTable(
            spark, f"{root}/totals", f"{self._GROUP_SCHEMA}, {sums_schema}", self._GROUP
        )
        self._revisions = AppendTable(
            spark, f"{root}/revisions", lookup_key="report_id"
        )

    def result(self) -> DataFrame:
        """Return one row per group with at least one report."""
        return self._totals.read().select(
            *self._GROUP,
            "reports",
            when(col("counted") > 0, col("riders")).alias("riders"),
            safe_ratio("timed_riders", "hours").alias("riders_per_hour"),
        )

    def _transform(self, stream: DataFrame) -> DataFrame:
        group_columns = {
            "state": state_label(),
            "year": year("report_date"),
            "month": month("report_date"),
        }
        records = stream.withColumns(group_columns).select("report_id", *self._REPORT)
        return with_earlier_versions(records, self._REMEMBERED_RECORDS)

    def _store(self, reports: DataFrame, batch_id: int) -> None:
        version_pairs = reports.selectExpr(
            "report_id", "get(new, 0) AS new", "get(earlier, 0) AS old", "is_full"
        )
        batch_path = self._revisions.append(
            version_pairs.filter("old IS NULL OR new > old"), batch_id
        )
        batch_revisions = self.spark.read.schema(version_pairs.schema).parquet(
            batch_path
        )
        evicted_ids = batch_revisions.filter("is_full AND old IS NULL").select(
            "report_id"
        )
        # Read both tables as they were before this batch, so that replaying it produces the same changes.
        stored_revisions = self._revisions.look_up(
            batch_revisions.schema.toDDL(), evicted_ids, before=batch_id
        )
        superseded = stored_revisions.groupBy("report_id").agg(
            F.max("new").alias("old")
        )
        revisions = batch_revisions.unionByName(superseded, allowMissingColumns=True)
        totals = self._revised_totals(revisions, self._totals.read(before=batch_id))
        self._totals.merge(totals, batch_id, delete_where=col("reports") == 0)

    def _revised_totals(self, revisions: DataFrame, totals: DataFrame) -> DataFrame:
        unpivot_expr = "inline(array(struct(1L AS sign, new AS report), struct(-1L AS sign, old AS report)))"
        signed_versions = revisions.selectExpr(unpivot_expr).select("sign", "report.*")
        delta_exprs = [
            f"sign * {contribution} AS {name}"
            for name, contribution in self._SHARES.items()
        ]
        deltas = signed_versions.filter("year IS NOT NULL").selectExpr(
            *self._GROUP, *delta_exprs, "true AS touched"
        )
        groups = deltas.unionByName(totals, allowMissingColumns=True).groupBy(
            *self._GROUP
        )
        revised = groups.agg(
            *[F.sum(name).alias(name) for name in self._SHARES],
            bool_or("touched").alias("touched"),
        )
        return revised.filter("touched").drop("touched")


class RevisionAlerts(StreamJob):
    """Maintains an alert for each version that changes its report's riders by more than 50%.

    A late-arriving version is inserted in order into the report's history, which can also retract the next
    version's alert. Histories are kept in keyed state. The rare history that reaches ``REMEMBERED_VERSIONS`` is read
    from a table instead, so history length is not limited.
    """

    _VERSION = "record_id bigint, report_id bigint, ntd_id bigint, riders bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._history = AppendTable(spark, f"{root}/history", lookup_key="report_id")
        alert_schema = f"{self._VERSION}, prior_record_id bigint, prior_riders bigint"
        self._alerts = KeyedTable(spark, f"{root}/alerts", alert_schema, ["record_id"])

    def result(self) -> DataFrame:
        """Return one row per version that triggers an alert."""
        return self._alerts.read()

    def _transform(self, stream: DataFrame) -> DataFrame:
        versions = stream.select(
            "record_id", "report_id", "ntd_id", "riders", "updated_at"
        )
        with_riders = versions.filter("riders IS NOT NULL")
        return with_riders.unionByName(
            with_earlier_versions(with_riders, REMEMBERED_VERSIONS),
            allowMissingColumns=True,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch contains both the input records, for the history table, and the state rows of their reports.
        # A report's alerts can change only if it has a new version and at least one other to compare it with.
        rows = checkpoint(
            batch_df.filter(
                "is_full IS NOT FALSE OR (size(new) > 0 AND size(new) + size(earlier) > 1)"
            )
        )
        versions = rows.filter("is_full IS NULL").drop("earlier", "new", "is_full")
        state_versions = rows.filter("NOT is_full").selectExpr(
            "*", "explode(concat(earlier, new)) AS version"
        )
        flagged = state_versions.selectExpr(
            "report_id", "version.*", "array_contains(new, version) AS is_new"
        )
        with cached(rows.filter("is_full").select("report_id")) as overflow_reports:
            histories = flagged.unionByName(
                self._whole_histories(overflow_reports, versions, batch_id)
            )
            revisions = with_previous(
                histories,
                ["report_id"],
                VERSION_ORDER,
                ["record_id", "riders", "is_new"],
            )

        revisions = revisions.selectExpr(
            "*",
            "previous.record_id AS prior_record_id",
            "previous.riders AS prior_riders",
        )
        prior_riders = col("prior_riders").cast("decimal(20,0)")
        is_alert = F.abs(col("riders") - prior_riders) * 2 > F.abs(prior_riders)
        changes = revisions.filter(
            when(col("is_new"), is_alert).otherwise(col("previous.is_new"))
        )
        run_concurrently(
            self.spark,
            lambda: self._alerts.merge(
                changes.select(*self._alerts.columns), batch_id, delete_where=~is_alert
            ),
            lambda: self._history.append(versions, batch_id),
        )

    def _whole_histories(
        self, reports: DataFrame, versions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return all distinct versions of the cached ``reports``, flagging those only in ``versions`` as ``is_new``."""
        # Counting populates the cache, whose size statistics determine whether the joins broadcast the reports.
        report_count = reports.count()
        stored = self._history.look_up(
            f"{self._VERSION}, updated_at timestamp_ntz", reports, before=batch_id
        )
        histories = stored.withColumn("is_new", lit(False))
        if not report_count:
            return histories
        # Wrap the id in a struct to make the join null-safe.
        join_key = struct("report_id").alias("report")
        candidates = versions.filter(
            key_range_filter(reports, KEY_RANGES) | isnull("report_id")
        )
        incoming = lookup_join(
            candidates.select("*", join_key),
            reports.select(join_key),
            ["report"],
            "left_semi",
        )
        histories = histories.unionByName(
            incoming.drop("report").withColumn("is_new", lit(True))
        )
        return histories.groupBy(*versions.columns).agg(
            bool_and("is_new").alias("is_new")
        )
