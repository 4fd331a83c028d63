"""Tests for agency entity resolution, statistical models, and approximation and sampling jobs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from farebox.expected_sql import expand_subqueries
from farebox.plans.models import jobs
from farebox.plans.models.forecast import forecast_year
from farebox.plans.models.org_type import suggest_org_types
from farebox.plans.quality import jobs as quality
from farebox.plans.quality.audits import draw_stratified_sample
from farebox.plans.reports.jobs import approx_ridership_quantiles
from farebox.sources.tables import read_table
from tests.brute_force import edit_distance, read_table_rows
from tests.compare import assert_same_rows, run_sql
from tests.samples import write_table


def query(sql, data_dir):
    return run_sql(expand_subqueries(sql), data_dir)


def agency_months(data_dir):
    rows = query(
        "SELECT agency_id, year, month, riders FROM ${agency_months}", data_dir
    )
    return pd.DataFrame(rows, columns=["agency_id", "year", "month", "riders"])


def test_duplicate_clusters(spark, data_dir):
    candidate_pairs = query(
        """WITH usable AS (SELECT ntd_id, hq_city, hq_state, upper(replace(trim(agency, ' '), 'ß', 'SS')) AS name
                           FROM ${cleaned_master} WHERE hq_city != '' AND hq_state != '' AND name != '')
           SELECT DISTINCT a.ntd_id, b.ntd_id, a.name, b.name
           FROM usable a JOIN usable b USING (hq_city, hq_state) WHERE a.ntd_id < b.ntd_id""",
        data_dir,
    )
    clusters = {
        row["ntd_id"]: {row["ntd_id"]}
        for row in read_table_rows(data_dir, "curated_master")
    }
    for left, right, left_name, right_name in candidate_pairs:
        if edit_distance(left_name, right_name) <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (agency, min(members), len(members))
        for agency, members in clusters.items()
        if agency is not None
    ]
    assert_same_rows(
        jobs.cluster_duplicate_agencies(spark, data_dir).collect(), expected
    )


def test_ridership_index_matches_least_squares_fit(spark, data_dir):
    totals = agency_months(data_dir).query("riders > 0")
    log_riders = np.log(
        totals.pivot(index="agency_id", columns=["year", "month"], values="riders")
    ).sort_index(axis=1)
    month_effects = log_riders.mean()
    for _ in range(200):
        month_effects = log_riders.sub(
            (log_riders - month_effects).mean(axis=1), axis=0
        ).mean()
    index = 100 * np.exp(month_effects - month_effects.iloc[0])
    expected = [
        (*month, int(log_riders[month].count()), float(value))
        for month, value in index.items()
    ]
    assert_same_rows(jobs.fit_ridership_index(spark, data_dir).collect(), expected)


def test_ridership_index_is_null_for_disconnected_months(spark, tmp_path):
    rows = [
        {"ntd_id": 1, "m_2_2019": 10, "m_5_2019": 20},
        {"ntd_id": 2, "m_5_2019": 100, "m_8_2019": 300},
        {"ntd_id": 3, "m_11_2019": 7, "m_2_2019": 0},
    ]
    result = jobs.fit_ridership_index(
        spark, write_table(tmp_path, "curated_master", rows)
    ).collect()
    assert_same_rows(
        result,
        [
            (2019, 2, 1, 100.0),
            (2019, 5, 2, 200.0),
            (2019, 8, 1, 600.0),
            (2019, 11, 1, None),
        ],
    )


def test_forecast_rows(spark, data_dir):
    result = jobs.forecast_agency_ridership(spark, data_dir).collect()
    totals = {tuple(row[:3]): row[3] for row in agency_months(data_dir).values.tolist()}
    months = range(1, 13)
    eligible_ids = {
        agency
        for agency, _, _ in totals
        if all((agency, 2023, month) in totals for month in months)
    }
    expected = [
        (a, m, totals[a, 2023, m], totals.get((a, 2024, m)))
        for a in eligible_ids
        for m in months
    ]
    assert_same_rows(
        [(row.agency_id, row.month, row.baseline, row.actual) for row in result],
        expected,
    )
    assert all(0 <= row.forecast < math.inf for row in result)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    master_df = read_table(spark, sample_dir, "curated_master")
    forecast_df = forecast_year(master_df, 2024)
    scored = forecast_df.where("actual > 0").toPandas()
    errors = (
        scored[["forecast", "baseline"]]
        .sub(scored.actual, axis=0)
        .abs()
        .div(scored.actual, axis=0)
        .median()
    )
    assert errors.forecast < 0.8 * errors.baseline

    no_actuals_df = forecast_year(
        master_df.drop(*[name for name in master_df.columns if name.endswith("_2024")]),
        2024,
    )
    assert_same_rows(
        no_actuals_df.drop("actual").collect(), forecast_df.drop("actual").collect()
    )


def test_cost_model_is_null_when_rank_deficient(spark, tmp_path):
    def make_rows(mode, miles_fn, trips_fn, count=20):
        names = ("mode_code", "operating_expenses_fy", "passenger_miles_fy", "m_7_2023")
        return [
            dict(zip(names, (mode, str(n), str(miles_fn(n)), trips_fn(n))))
            for n in range(1, count + 1)
        ]

    master_rows = [
        *make_rows("collinear", lambda n: 7 * n, lambda n: n),
        *make_rows("constant", lambda n: 7, lambda n: n),
        *make_rows("few", lambda n: n, lambda n: n % 3 + 1, count=19),
    ]
    for part in range(7):
        write_table(tmp_path, "curated_master", master_rows[part::7], f"part-{part}")
    result = jobs.fit_operating_cost_model(spark, str(tmp_path)).collect()
    assert_same_rows(
        result,
        [(mode, 20, None, None, None, None) for mode in ("collinear", "constant")],
    )


def test_seasonal_clusters(spark, data_dir):
    result = (
        jobs.cluster_seasonal_profiles(spark, data_dir)
        .toPandas()
        .set_index("agency_id")
        .sort_index()
    )
    totals = agency_months(data_dir).query("riders > 0")
    agency_years = totals.pivot(
        index=["agency_id", "year"], columns="month", values="riders"
    )
    latest = agency_years.dropna().sort_index().groupby("agency_id").tail(1)
    assert list(zip(result.index, result.profile_year)) == list(latest.index)
    assert list(result.peak_month) == list(latest.idxmax(axis=1))

    log_riders = np.log(latest.to_numpy())
    profiles = pd.DataFrame(log_riders - log_riders.mean(axis=1, keepdims=True))

    def squared_centroid_distances(labels):
        return (
            ((profiles - profiles.groupby(labels.to_numpy()).transform("mean")) ** 2)
            .sum(axis=1)
            .to_numpy()
        )

    centroids = profiles.groupby(result.cluster.to_numpy()).mean().to_numpy()
    min_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(result.cluster) == {0, 1, 2, 3}
    assert result.distance.to_numpy() == pytest.approx(
        squared_centroid_distances(result.cluster)
    )
    assert np.mean(min_distances > result.distance - 1e-9) >= 0.99
    assert (
        result.distance.sum()
        <= squared_centroid_distances((result.peak_month - 1) // 3).sum()
    )


def test_seasonal_clusters_separate_profiles_with_same_peak_quarter(spark, tmp_path):
    def make_agency(ntd_id, dip):
        return {"ntd_id": ntd_id} | {
            f"m_{m}_2019": 900 if m == 1 else 10 if m == dip else 500
            for m in range(1, 13)
        }

    rows = [make_agency(n, dip=3 + n % 4) for n in range(40)]
    spark.createDataFrame(rows).write.parquet(str(tmp_path / "curated_master.parquet"))
    result = jobs.cluster_seasonal_profiles(spark, str(tmp_path)).collect()
    assert len({row.cluster for row in result}) == 4 and all(
        row.distance < 1e-9 for row in result
    )


def test_org_type_train_holdout_split(spark, data_dir):
    expected = query(
        """SELECT agency_id, if(org_type IS NULL, 'unlabelled', if(agency_id % 5 = 0, 'holdout', 'train')), org_type
           FROM ${surviving_agencies} LEFT JOIN ${agency_types} USING (agency_id)""",
        data_dir,
    )
    result = jobs.predict_org_type(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in result], expected)
    assert {row.predicted for row in result} <= {
        row.label for row in result if row.role == "train"
    }


def test_org_type_model_beats_majority_class_baseline_without_leakage(
    spark, sample_dir
):
    master_df = read_table(spark, sample_dir, "curated_master")
    result = suggest_org_types(master_df).collect()
    ((top_label, _),) = Counter(
        row.label for row in result if row.role == "train"
    ).most_common(1)
    holdout = [row for row in result if row.role == "holdout"]
    assert sum(row.predicted == row.label for row in holdout) > 1.5 * sum(
        row.label == top_label for row in holdout
    )

    masked_label = when(col("ntd_id") % 5 == 0, "Other").otherwise(
        col("organization_type")
    )
    masked_result = suggest_org_types(
        master_df.withColumn("organization_type", masked_label).repartition(5)
    ).collect()
    assert {row.agency_id: row.predicted for row in masked_result} == {
        row.agency_id: row.predicted for row in result
    }


def test_column_cardinality(spark, data_dir):
    rows = read_table_rows(data_dir, "curated_master")
    result = quality.approx_column_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in result) == sorted(rows[0])
    for name, non_null_count, estimate in result:
        values = [repr(row[name]) for row in rows if row[name] is not None]
        assert non_null_count == len(values) and abs(
            estimate - len(set(values))
        ) <= 0.05 * len(set(values))


def test_frequent_values(spark, data_dir):
    exact_counts = query(
        """SELECT column_name, val, count(*), sum(count(*)) OVER (PARTITION BY column_name)
           FROM ${text_cells} GROUP BY column_name, val""",
        data_dir,
    )
    estimates = {
        row[:2]: row for row in quality.frequent_cell_values(spark, data_dir).collect()
    }
    for name, value, count, column_total in exact_counts:
        if row := estimates.pop((name, value), None):
            assert row.filled == column_total and count >= 0.005 * column_total >= abs(
                row.count_estimate - count
            )
        else:
            assert count <= 0.01 * column_total
    assert not estimates


def test_ridership_quantiles(spark, data_dir):
    groups = query(
        "SELECT mode_code, year, list(rider ORDER BY rider) FROM ${rider_cells} GROUP BY ALL",
        data_dir,
    )
    result = {
        row[:2]: row for row in approx_ridership_quantiles(spark, data_dir).collect()
    }
    assert len(result) == len(groups)
    for mode, year, values in groups:
        row, count = result[mode, year], len(values)
        assert row.cells == count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            valid = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
            assert estimate in valid


def test_quantiles_are_not_rounded_to_doubles(spark, tmp_path):
    riders = 2**53 + 1
    data_dir = write_table(
        tmp_path, "curated_master", [{"mode_code": "MB", "m_01_2020": str(riders)}]
    )
    assert approx_ridership_quantiles(spark, data_dir).collect() == [
        ("MB", 2020, 1, riders, riders, riders)
    ]


def test_audit_sample(spark, data_dir, as_on_a_cluster):
    sample = quality.sample_services_for_audit(spark, data_dir).collect()
    strata = defaultdict(set)
    for row in read_table_rows(data_dir, "curated_master"):
        if None not in (row["ntd_id"], row["mode_code"], row["tos"]):
            strata[row["mode_code"]].add((row["ntd_id"], row["tos"]))
    for mode, services in strata.items():
        rows, sample_size = [row for row in sample if row.mode_code == mode], math.ceil(
            len(services) / 20
        )
        sampled_keys = {(row.ntd_id, row.tos) for row in rows}
        assert (
            len(rows) == len(sampled_keys) == sample_size and sampled_keys <= services
        )
        assert {(row.stratum_size, row.weight) for row in rows} == {
            (len(services), len(services) / sample_size)
        }
        lower_half_keys = sampled_keys.intersection(
            sorted(services)[: len(services) // 2]
        )
        assert (
            abs(len(lower_half_keys) - sample_size / 2)
            <= 2.5 * math.sqrt(sample_size) + 1
        )
    repartitioned_df = read_table(spark, data_dir, "curated_master").repartition(3)
    assert_same_rows(draw_stratified_sample(repartitioned_df).collect(), sample)
