"""A mergeable quantile sketch stored as DataFrame rows.

Values are counted in logarithmic buckets (Masson et al., "DDSketch", 2019). Quantiles are accurate to within
``RELATIVE_ERROR``, sketches are merged by summing counts, and the result does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, including zero, are clamped to this. The range up to 2**31 needs fewer than 4,300 buckets.
_MIN_POSITIVE_VALUE = 1e-9


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sketch a non-negative column per group, returning the keys, ``bucket`` and ``n``. Nulls are skipped."""
    bucket = ceil(
        log(greatest(value_col, lit(_MIN_POSITIVE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer groups or combine separate loads."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and named quantiles (the smallest value whose CDF reaches each probability)."""

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            updated = struct(
                entry["bucket"].alias("bucket"), (acc["n"] + entry["n"]).alias("n")
            )
            return when(acc["n"] < probability * col("n"), updated).otherwise(acc)

        target = aggregate(
            "buckets", col("buckets")[0].withField("n", lit(0).cast("long")), accumulate
        )
        return (
            2
            * F.pow(lit(_BUCKET_GROWTH_FACTOR), target["bucket"])
            / (1 + _BUCKET_GROWTH_FACTOR)
        )

    buckets = sort_array(collect_list(struct("bucket", "n")))
    histograms = sketches.groupBy(*keys).agg(
        buckets.alias("buckets"), F.sum("n").alias("n")
    )
    return histograms.select(
        *keys,
        "n",
        *[estimate_quantile(p).alias(name) for name, p in probabilities.items()],
    )
