"""Naive Bayes classification of organization type from agency names, services and financials."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    upper,
    when,
)

from farebox.functions.arrays import constant_array, constant_at
from farebox.functions.numbers import parse_numeric_or_null, safe_ratio
from farebox.plans.warehouse import dimensions
from farebox.plans.warehouse.master import get_agency_rows, with_fiscal_measures
from farebox.sinks.scratch import materialize

# Labelled agencies whose ID is divisible by this value are held out for model evaluation.
HOLDOUT_MODULUS = 5
# Number of feature hashing buckets. Bounds both the features per agency and the model size.
NUM_HASH_FEATURES = 1 << 16
# Minimum document frequency in the training set. Rarer features, such as town names, do not generalize.
MIN_AGENCIES_PER_FEATURE = 3


def _extract_features(master_df: DataFrame) -> DataFrame:
    """Build each agency's hashed feature set from name tokens, modes, service types and log-binned measures."""

    def bin_by_log2(value: Column) -> Column:
        return floor(log2(value))

    sq_miles, population = (
        parse_numeric_or_null(text, "double")
        for text in dimensions.stripped_service_area(master_df)
    )
    categorical_features = {
        "mode": col("mode_code"),
        "service": col("tos"),
        "area": bin_by_log2(sq_miles),
        "population": bin_by_log2(population),
        "expenses": bin_by_log2(col("expenses")),
        "recovery": bin_by_log2(safe_ratio("fares", "expenses")),
    }
    tokens = regexp_extract_all(upper(concat_ws("", "agency")), lit(r"\p{L}+"), 0)
    features = concat(
        tokens,
        array(
            *[
                concat_ws("=", lit(name), value)
                for name, value in categorical_features.items()
            ]
        ),
    )
    features_df = with_fiscal_measures(
        get_agency_rows(master_df), "fares", "expenses"
    ).withColumn("clue", explode(features))
    hashed_df = features_df.select(
        "agency_id", pmod(F.hash("clue"), NUM_HASH_FEATURES).alias("slot")
    ).distinct()
    return hashed_df.groupBy("agency_id").agg(
        collect_set(col("slot").cast("string")).alias("clues")
    )


def suggest_org_types(master_df: DataFrame) -> DataFrame:
    """Train the classifier and return each agency's data split (``role``), ``label`` (if any) and ``predicted`` type."""
    labels_df = dimensions.get_most_frequent_org_types(master_df).selectExpr(
        "agency_id", "org_type AS label"
    )
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("agency_id") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )
    agencies_df = materialize(
        _extract_features(master_df)
        .join(labels_df, "agency_id", "left")
        .withColumn("role", split)
    )
    train_df = agencies_df.filter("role = 'train'")

    # Indexing the labels through the dimension builder also bounds their cardinality.
    org_types_df = dimensions.org_types(
        train_df.selectExpr("label AS organization_type")
    )
    class_names = [row.org_type for row in org_types_df.collect()]
    if not class_names:
        return agencies_df.selectExpr(
            "agency_id", "role", "label", "string(NULL) AS predicted"
        )
    feature_counts_df = (
        train_df.select(explode("clues").alias("clue")).groupBy("clue").count()
    )
    vocabulary = sorted(
        row.clue
        for row in feature_counts_df.filter(
            col("count") >= MIN_AGENCIES_PER_FEATURE
        ).collect()
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or ["none"], "clues", "features"
    )
    indexed_df = train_df.withColumn(
        "class", array_position(constant_array(class_names), col("label")) - 1
    )
    model = NaiveBayes(labelCol="class", smoothing=0.1, probabilityCol="").fit(
        vectorizer.transform(indexed_df)
    )
    predicted_label = constant_at(class_names, col("prediction").cast("int")).alias(
        "predicted"
    )
    return model.transform(vectorizer.transform(agencies_df)).select(
        "agency_id", "role", "label", predicted_label
    )
