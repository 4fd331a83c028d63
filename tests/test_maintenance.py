"""Tests for the data that the table maintenance jobs write to storage."""

from pathlib import Path

from farebox.plans.maintenance import jobs, ridership
from farebox.plans.maintenance.dimensions import with_new_org_types
from farebox.plans.quality.jobs import quarantine_malformed_numbers
from farebox.plans.warehouse import facts
from farebox.sources.tables import read_table
from tests.brute_force import split_csv
from tests.compare import assert_same_rows
from tests.samples import write_empty_tables, write_table


def assert_same_frames(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_incremental_append_matches_full_rebuild_without_rewriting_files(
    spark, odd_dir, database
):
    master_df = read_table(spark, odd_dir, "curated_master")
    fact_table = ridership.monthly_fact_table(database)
    ridership.append_missing_periods(
        fact_table, master_df.drop("m_12_2024", "m_13_2022"), 1
    )
    initial_files = set(fact_table.read().inputFiles())

    assert ridership.append_missing_periods(fact_table, master_df, 2) == [
        (2022, 13),
        (2024, 12),
    ]
    assert ridership.append_missing_periods(fact_table, master_df, 3) == []
    assert initial_files < set(fact_table.read().inputFiles())
    rebuilt_df = facts.unpivot_ridership(facts.ridership(master_df))
    assert_same_frames(fact_table.read().select(*rebuilt_df.columns), rebuilt_df)


def test_feed_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, odd_dir, database
):
    merged_df = jobs.merge_feed_into_ridership(spark, odd_dir, database).drop("action")
    table = ridership.agency_totals_table(database)
    assert_same_frames(table.read().select(*merged_df.columns), merged_df)
    partitions = table.partitions()
    rewritten = {
        month for month, commit in partitions.items() if commit != partitions[2019, 1]
    }
    assert rewritten == {(2021, 5), (2024, 7), (2025, 1)}

    rerun_df = jobs.merge_feed_into_ridership(spark, odd_dir, database)
    assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}
    assert table.partitions() == partitions


def test_merging_two_masters_accumulates_rows_in_target(spark, tmp_path, database):
    master_rows = [
        {"ntd_id": 1, "agency": "First", "organization_type": "Zed", "m_01_2020": "5"},
        {"ntd_id": 2, "agency": "Second", "organization_type": "Able", "m_2_2020": "7"},
    ]
    for index, master_row in enumerate(master_rows):
        write_empty_tables(tmp_path / str(index))
        data_dir = write_table(tmp_path / str(index), "curated_master", [master_row])
        for job in (
            jobs.insert_new_org_types,
            jobs.upsert_agencies,
            jobs.update_agency_org_types,
        ):
            job(spark, data_dir, database)
        totals_df = jobs.merge_feed_into_ridership(spark, data_dir, database)
    assert_same_rows(database.table("org_types").collect(), [(1, "Zed"), (2, "Able")])
    assert_same_rows(
        database.table("agencies").collect(),
        [(1, "First", None, None, 1), (2, "Second", None, None, 2)],
    )
    assert_same_rows(
        totals_df.collect(), [(1, 2020, 1, 5, "kept"), (2, 2020, 2, 7, "kept")]
    )


def test_alternate_column_name_for_loaded_month_is_appended(spark, database):
    master_df = spark.range(1).selectExpr(
        "id AS ntd_id", "3 AS m_1_2024", "4 AS m_01_2024"
    )
    fact_table = ridership.monthly_fact_table(database)
    for load_no, source_df in enumerate(
        [master_df.drop("m_01_2024"), master_df, master_df], start=1
    ):
        ridership.append_missing_periods(fact_table, source_df, load_no)
    assert ridership.summarize_periods(fact_table).collect() == [(2024, 1, 1, 2, 2, 7)]


def test_org_type_insert_is_idempotent(spark, odd_dir, database):
    jobs.insert_new_org_types(spark, odd_dir, database)
    org_types_df = database.table("org_types")
    assert_same_frames(
        with_new_org_types(org_types_df, read_table(spark, odd_dir, "curated_master")),
        org_types_df,
    )


def test_agency_merges_write_dimension_and_audit_tables(spark, odd_dir, database):
    merged_df = jobs.upsert_agencies(spark, odd_dir, database)
    assert_same_frames(database.table("agencies"), merged_df.drop("action"))
    assert database.table("nameless_agencies").filter("agency_id = 200").count() == 1

    jobs.update_agency_org_types(spark, odd_dir, database)
    orphan_counts_df = (
        database.table("agencies")
        .filter("org_type_id NOT IN (2, 5, 7)")
        .groupBy("org_type_id")
        .count()
    )
    assert_same_rows(
        database.table("orphaned_org_type_ids").collect(), orphan_counts_df.collect()
    )


def test_compaction_preserves_rows_and_computes_column_statistics(
    spark, odd_dir, database, tmp_path
):
    master_df = read_table(spark, odd_dir, "curated_master")
    master_df.repartition(40).write.parquet(str(tmp_path / "curated_master.parquet"))
    jobs.compact_and_analyze_master(spark, str(tmp_path), database)
    assert_same_frames(database.table("curated_master"), master_df)
    assert len(database.table("curated_master").inputFiles()) == 1
    column_stats = dict(
        spark.sql(
            f"DESCRIBE EXTENDED {database.current_version('curated_master')} ntd_id"
        ).collect()
    )
    assert (column_stats["min"], column_stats["max"]) == ("1", "208")


def test_export_preserves_sort_order_across_files(
    spark, odd_dir, database, as_on_a_cluster
):
    row_count = jobs.export_sorted_master(spark, odd_dir, database).count()
    files = [
        split_csv(path.read_text("utf-8"))
        for path in sorted(Path(database.root).glob("sorted_master/*/*.csv"))
    ]
    assert len(files) > 4
    assert all(
        header == [*read_table(spark, odd_dir, "curated_master").columns, "position"]
        for header, *_ in files
    )
    assert [int(record[-1]) for _, *records in files for record in records] == list(
        range(1, row_count + 1)
    )
