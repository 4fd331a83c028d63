"""Tests for the generic operators against reference implementations and on skewed data."""

import random
import statistics
from itertools import combinations, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lag

from farebox.operators import columns, graph, joins, layout, ordering, reshape
from farebox.operators.partitioning import partition_by_range, repartition_small_scan
from farebox.operators.similarity import link_within_two_edits
from farebox.sources.csv_text import parse_csv, to_csv_line
from tests.brute_force import CsvFile, edit_distance, split_csv
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Return a DataFrame with over half its rows on key 0, some null keys, and tied values."""
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice([0, 0, 0, 0, 0, None, 1, rng.randint(2, 60)]),
            rng.randint(0, 40),
        )
        for n in range(800)
    ]
    return spark.createDataFrame(rows, "id int, key int, value int").repartition(
        16, "id"
    )


def max_partition_share(df):
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive_and_ordered(skewed):
    numbered_rows = ordering.with_row_numbers(
        skewed, ordering.nulls_last("key", "value"), "n"
    ).collect()
    assert [row.n for row in numbered_rows] == list(range(1, 801))
    sort_keys = [(row.key is None, row.key or 0, row.value) for row in numbered_rows]
    assert sort_keys == sorted(sort_keys)


def test_running_totals_match_window_sum(skewed):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "id", F.sum("value").over(window.orderBy("id")), F.sum("value").over(window)
    )
    for block in (None, floor(col("id") / 50)):
        totals_df = ordering.with_running_totals(
            skewed, ["key"], ["id"], block, seen=col("value")
        )
        assert_same_rows(
            totals_df.select("id", "seen", "seen_total").collect(), expected.collect()
        )


def test_with_previous_matches_window_lag(skewed):
    expected = skewed.select(
        "id", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    result = ordering.with_previous(skewed, ["key"], ["id"], ["value"])
    assert_same_rows(
        result.select("id", "previous.value").collect(), expected.collect()
    )
    assert max_partition_share(result) < 0.2


def test_exact_median(skewed):
    groups = skewed.groupBy("key").agg(collect_list("value")).collect()
    expected = [(key, float(statistics.median(values))) for key, values in groups]
    assert_same_rows(
        ordering.exact_median(skewed, ["key"], "value", "median").collect(), expected
    )


def test_range_partitioning_splits_hot_key(skewed):
    assert max_partition_share(partition_by_range(skewed, ["key"])) < 0.2


@pytest.mark.parametrize(
    ("rows_per_group", "shuffled"), [(100_000, True), (1000, False)]
)
def test_only_unsplittable_scans_are_repartitioned(
    spark, tmp_path, settings, rows_per_group, shuffled
):
    settings("spark.sql.files.maxPartitionBytes", "64k")
    path = str(tmp_path / "one file.parquet")
    pq.write_table(
        pa.table({"id": range(100_000)}), path, rows_per_group, compression="none"
    )
    scan_df = spark.read.parquet(path)
    assert (repartition_small_scan(scan_df) is not scan_df) == (
        shuffled and spark.sparkContext.defaultParallelism > 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, settings, how):
    settings("spark.sql.shuffle.partitions", "32")
    lookup_df = spark.range(0, 60, 2).selectExpr("int(id) AS key", "id * 10 AS found")
    result = joins.lookup_join(skewed, lookup_df, ["key"], how, rows_per_salt=20)
    assert_same_rows(result.collect(), skewed.join(lookup_df, "key", how).collect())
    assert max_partition_share(result) < 0.25


def test_update_upsert_and_insert(spark):
    target = spark.createDataFrame(
        [(1, "a", 9), (2, None, 9), (3, "c", 9), (4, "d", 9)],
        "id int, v string, own int",
    )
    source = spark.createDataFrame(
        [(1, None), (2, None), (3, "c"), (5, "e")], "id int, v string"
    )
    expected = [
        (1, None, 9, True),
        (2, None, 9, True),
        (3, "c", 9, True),
        (4, "d", 9, False),
    ]
    assert_same_rows(joins.update_from(target, source, ["id"]).collect(), expected)

    merged = joins.upsert(target, source, ["id"])
    assert [row.action for row in sorted(merged.collect())] == [
        "updated",
        "unchanged",
        "unchanged",
        "kept",
        "inserted",
    ]
    remerged = joins.upsert(merged.drop("action"), source, ["id"])
    assert_same_rows(remerged.drop("action").collect(), merged.drop("action").collect())

    batch = source.union(spark.createDataFrame([(5, "b")], source.schema))
    assert joins.find_rows_to_insert(target, batch, ["id"], ["v"]).collect() == [
        (5, "b")
    ]


def test_find_roots_handles_chains_and_cycles(spark, as_on_a_cluster):
    chain = [(n, n + 1) for n in range(150)]
    cycles = [(200, 201), (201, 200), (300, 301), (301, 302), (302, 300), (303, 300)]
    roots_df = graph.find_roots(
        spark.createDataFrame(chain + cycles, "node long, parent long")
    )
    assert_same_rows(
        roots_df.collect(),
        [(n, 150, 150 - n) for n, _ in chain] + [(n, None, None) for n, _ in cycles],
    )


def test_connected_components_of_long_path_and_star_graphs(spark, as_on_a_cluster):
    path = random.Random(4).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *[(999, n) for n in range(500, 600)], (700, 700)]
    result = graph.connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert_same_rows(
        result.collect(),
        [(n, 0) for n in range(1, 300)] + [(n, 500) for n in [*range(501, 600), 999]],
    )


def test_text_pairs_are_linked_iff_within_two_edits(spark):
    texts = [
        "".join(letters) for size in range(5) for letters in product("ab𝔸", repeat=size)
    ]
    pairs = list(combinations(texts, 2))
    rows = [
        (2 * n + side, pair[side], n) for n, pair in enumerate(pairs) for side in (0, 1)
    ]
    links_df = link_within_two_edits(
        spark.createDataFrame(rows, "id int, text string, city int"), ["city"]
    )
    expected = [
        (2 * n + 1, 2 * n) for n, pair in enumerate(pairs) if edit_distance(*pair) <= 2
    ]
    assert_same_rows(links_df.distinct().collect(), expected)


def test_links_connect_all_near_duplicates_in_large_block(spark, as_on_a_cluster):
    rng = random.Random(5)
    stems = {"".join(rng.choices("ab𝔸 ", k=rng.randint(0, 9))) for _ in range(150)}
    texts = sorted(
        {
            pattern.format(stem)
            for stem in stems
            for pattern in ("{}", "{} TRANSIT", "CITY {} BUS")
        }
    )
    df = spark.createDataFrame(
        [(n, text, 1) for n, text in enumerate(texts)], "id int, text string, city int"
    )
    linked = {n: {n} for n in range(len(texts))}
    for left, right in link_within_two_edits(df, ["city"]).distinct().collect():
        assert edit_distance(texts[left], texts[right]) <= 2
        linked[left].add(right)
    assert all(
        linked[a] & linked[b]
        for a, b in combinations(linked, 2)
        if edit_distance(texts[a], texts[b]) <= 2
    )


def test_unpivot_mixed_types_preserves_nulls(spark):
    wide_df = spark.createDataFrame(
        [(7, "1,200", 12345678.0, None, 5)],
        "id int, a string, b double, c long, d long",
    )
    wide_df = wide_df.toDF("id", "1/2022", "11/2022", "13/2022", "1/2022.1")
    expected = [
        (7, "1/2022", "1,200"),
        (7, "11/2022", "12345678"),
        (7, "13/2022", None),
    ]
    assert reshape.unpivot_matching(wide_df, ["id"], r"\d+/\d{4}").collect() == expected
    assert reshape.unpivot_matching(wide_df, ["id"], "none").collect() == []


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, None, 2, None)], "a int, b int, c int, d int")
    sheet_df = df.toDF(" id\t", "Unnamed: 1", "Unnamed: 2", "Spare")
    assert columns.drop_empty_unnamed(columns.trim_headers(sheet_df)).columns == [
        "id",
        "Unnamed: 2",
        "Spare",
    ]
    assert columns.add_column_if_missing(df, "a", "string").dtypes == df.dtypes
    with pytest.raises(ValueError, match="collide"):
        columns.trim_headers(df.toDF("a", "a ", "b", "c"))
    with pytest.raises(columns.MissingColumnsError, match="A, e$"):
        columns.require_columns(df, ["e", "b", "A"])


def test_records_to_table_creates_column_per_key_without_limit(spark):
    records = spark.createDataFrame(
        [({"id": "1", "ID": "2"},), ({f"k{n}": str(n) for n in range(2500)},)],
        ["fields"],
    )
    wide_df = layout.records_to_table(records)
    assert len(wide_df.columns) == 2502
    assert wide_df.select("id", "id_2", "k2499").collect() == [
        ("1", "2", None),
        (None, None, "2499"),
    ]


def test_stable_storage_name_is_independent_of_other_headers():
    headers = ["Subsidy $", "Subsidy %", "subsidy", "file_id"]
    name_map = layout.lasting_storage_names(headers, taken=["file_id"])
    assert all(
        layout.lasting_storage_names([name], taken=["file_id"])
        == {name: name_map[name]}
        for name in headers
    )
    assert (
        name_map["subsidy"] == "subsidy" and len({"file_id", *name_map.values()}) == 5
    )


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text('a ,,""\r\n\n', max_size=25), min_size=100, max_size=100))
def test_parse_csv_matches_reference_parser(spark, texts):
    files_df = spark.createDataFrame(list(enumerate(texts)), "id int, csv_text string")
    for row in (
        parse_csv(files_df)
        .withColumn("written", to_csv_line(col("raw_header")))
        .collect()
    ):
        header, *records = split_csv(texts[row.id]) or [[]]
        assert (row.raw_header, row.header) == (header, CsvFile(texts[row.id]).header)
        assert row.records == [[cell or None for cell in record] for record in records]
        assert split_csv(row.written) == [header or [""]]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [7],
        [3, 400, 990, 991, 992, None],
        [-(2**63), 5, 2**63 - 1],
        [2**62, 2**62 + 1],
    ],
)
def test_key_range_filter_excludes_gaps_between_sparse_keys(spark, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    df = spark.range(1000).union(keys_df).distinct()
    assert {
        row.id
        for row in df.filter(joins.key_range_filter(keys_df, pieces=16)).collect()
    } == set(keys) - {None}
