"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

Every document is measured once. The signals are sketched per language and source, the quartiles of each sketch
give fences, and a document is rejected if a signal lies outside the fences of its group. Unlike a cut at a
fixed percentile, fences reject nothing from a group that is clean throughout.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from farebox.llm import quantiles
from farebox.llm.corpus import (
    document_key,
    doc_id_from_key,
    filter_by_keys,
    split_on_whitespace,
)
from farebox.operators.joins import lookup_join
from farebox.sinks.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``min_spread`` stands in for the quartile range where nearly all values are equal."""

    numerator: str
    denominator: str
    min_spread: float
    low_is_bad: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, low_is_bad=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.12),
}


def evaluate_quality(
    docs: DataFrame, fence: float = 3.0, min_group: int = 100
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept``, ``outliers``.

    A document fails the base rules with under 50 words, or with over half of its words in repeated three-word
    windows. It is kept if it passes them and ``outliers``, the signals outside its group's fences, is empty.
    See ``fit_thresholds`` for the parameters.

    Null and empty texts count zero everywhere and fail the base rules. A null ``lang`` or ``source`` is a group
    like any other. A value on a fence passes. Repeated rows each count in the sketches and get the same verdict.
    """
    measured = materialize(compute_text_stats(docs))
    thresholds = materialize(
        fit_thresholds(materialize(sketch_signals(measured)), fence, min_group)
    )
    outliers = array_compact(
        array(*[when(_is_outlier(name), name) for name in QUALITY_SIGNALS])
    )
    words = col("n_words")
    base_failed = (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * words
    )
    return lookup_join(measured, thresholds, ["group"], "left").select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (size(outliers) == 0)).alias("kept"),
        outliers.alias("outliers"),
    )


def filter_documents(docs: DataFrame, **options: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``rate_documents`` keeps."""
    return filter_by_keys(
        docs,
        evaluate_quality(docs, **options).filter("kept"),
        document_key("lang", "source"),
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Each row's ``key``, ``group``, ``COUNTS`` and ``n_lines``, without a shuffle.

    Each step is a projection of its own, so that an array is computed once and not once per use in a lambda.
    """
    text = coalesce("text", lit(""))
    pieces = docs.select(
        document_key("lang", "source").alias("key"),
        struct("lang", "source").alias("group"),
        length(text).alias("n_chars"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        split_on_whitespace("text").alias("pieces"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias(
            "lines"
        ),
    )
    words = pieces.withColumns(
        {
            "words": array_remove("pieces", ""),
            "word_chars": col("n_chars") - size("pieces") + 1,
        }
    )
    windows = words.withColumns(
        {"n_words": size("words"), "windows": _sorted_trigrams(col("words"))}
    )
    counted = windows.withColumns(
        {
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_repeat_words": _count_repeated_words(col("windows")),
        }
    )
    return counted.select(
        "key",
        "group",
        *[col(name).cast("long") for name in (*COUNT_COLUMNS, "n_lines")],
    )


def sketch_signals(measured: DataFrame) -> DataFrame:
    """A quantile sketch per ``group`` and ``signal``. The union of several loads' sketches is a sketch of all."""
    values = create_map(
        *[
            part
            for name, signal in QUALITY_SIGNALS.items()
            for part in (lit(name), signal.value())
        ]
    )
    long = measured.select("group", explode(values).alias("signal", "value"))
    return quantiles.build_quantile_sketch(long, ["group", "signal"], "value")


def fit_thresholds(sketches: DataFrame, fence: float, min_group: int) -> DataFrame:
    """Per ``group``, the map ``fences`` from each signal to its ``low`` and ``high`` threshold.

    They lie ``fence`` quartile ranges outside the quartiles. A group of under ``min_group`` documents takes
    them from the merged sketches of its language or, if that is as small, of the whole corpus.
    """
    scopes = explode(array(*[_group_at_depth(depth) for depth in range(3)])).alias(
        "scope"
    )
    merged = quantiles.merge(sketches.select("*", scopes), ["scope", "signal"])
    quartiles = quantiles.estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )
    floors = create_map(
        *[
            lit(part)
            for name, signal in QUALITY_SIGNALS.items()
            for part in (name, signal.min_spread)
        ]
    )
    margin = fence * greatest(col("upper") - col("lower"), floors[col("signal")])
    limits = struct(
        (col("lower") - margin).alias("low"), (col("upper") + margin).alias("high")
    )
    per_scope = (
        quartiles.groupBy("scope")
        .agg(
            F.max("n").alias("n"),
            map_from_entries(collect_list(struct("signal", limits))).alias("fences"),
        )
        .filter((col("n") >= min_group) | (col("scope.depth") == 0))
    )
    offered = lookup_join(
        sketches.select("group").distinct().select("group", scopes),
        per_scope,
        ["scope"],
    )
    return offered.groupBy("group").agg(max_by("fences", "scope.depth").alias("fences"))


def _group_at_depth(depth: int) -> Column:
    """The whole corpus at depth 0, a group's language at 1, and the group itself at 2."""
    fields = [
        when(lit(at < depth), col("group")[name]).alias(name)
        for at, name in enumerate(["lang", "source"])
    ]
    return struct(lit(depth).alias("depth"), *fields)


def _is_outlier(name: str) -> Column:
    signal = QUALITY_SIGNALS[name]
    limits = col("fences")[name]
    return (signal.value() > limits["high"]) | (
        lit(signal.low_is_bad) & (signal.value() < limits["low"])
    )


def _sorted_trigrams(words: Column) -> Column:
    """All three-word windows with their positions, sorted so that equal ones are neighbours."""
    count = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, at + 1, count).alias(name) for at, name in enumerate("abc")
    ]
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count).alias("at"))
    )


def _count_repeated_words(windows: Column) -> Column:
    """How many words lie in a window that equals its neighbour in the sorted ``windows``."""

    def equals_next(i: Column) -> Column:
        this = get(windows, i)
        following = get(windows, i + 1)
        return (
            (this["c"] == following["c"])
            & (this["b"] == following["b"])
            & (this["a"] == following["a"])
        )

    def covered(i: Column) -> Column:
        return array(
            *[
                get(windows, i + twin)["at"] + word
                for twin in range(2)
                for word in range(3)
            ]
        )

    repeats = F.filter(sequence(lit(0), size(windows)), equals_next)
    return size(array_distinct(flatten(transform(repeats, covered))))
