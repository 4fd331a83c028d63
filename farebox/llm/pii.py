"""Finding and masking personal data by weak supervision. Built-in functions only.

Patterns propose spans, and regex, gazetteer and context labelers vote on each. Expectation-maximisation weighs
the labelers by how well they agree across the corpus, their weighted votes become soft labels, and a logistic
classifier per kind, trained on those, makes the decision. Well-formed email addresses, IP addresses, card
numbers and international phone numbers, the *base* kinds, are reported whatever it says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    desc,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from farebox.llm import pii_labelers
from farebox.llm.corpus import document_key, unique_column_name, join_results
from farebox.llm.pii_labelers import BASE_KINDS, KINDS
from farebox.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    compute_soft_labels,
)
from farebox.sinks.scratch import materialize

_CONTEXT_CHARS = 48
# A soft label closer than this to one half teaches nothing.
_UNDECIDED_MARGIN = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """Per kind, the weights of a constant, of each labeler's yes, of each labeler's no, and of the span's shape."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]

    @classmethod
    def train(cls, candidates: DataFrame) -> SpanClassifier:
        """Fit to all of a result of ``propose_spans``."""
        labelers = list(pii_labelers.labeler_votes())
        traits = len(pii_labelers.shape_features())
        cells = sorted(candidates.groupBy("kind", "votes", "shape").count().collect())
        kinds = np.array([cell["kind"] for cell in cells], str)
        counts = np.array([cell["count"] for cell in cells], float)
        votes = np.array([cell["votes"] for cell in cells], float).reshape(
            -1, len(labelers)
        )
        shapes = np.array([cell["shape"] for cell in cells], float).reshape(-1, traits)

        reliabilities = estimate_reliabilities(votes, counts)
        labels = compute_soft_labels(votes, reliabilities)
        features = np.hstack([np.ones((len(cells), 1)), votes > 0, votes < 0, shapes])
        lessons = {
            kind: (kinds == kind) & (np.abs(labels - 0.5) >= _UNDECIDED_MARGIN)
            for kind in KINDS
        }
        weights = {
            kind: fit_logistic(features[own], labels[own], counts[own]).tolist()
            for kind, own in lessons.items()
        }
        return cls(dict(zip(labelers, reliabilities.tolist())), weights)

    def accepts(self) -> Column:
        """Whether a proposed span is more likely personal data than not."""
        yes = transform("votes", lambda vote: vote > 0)
        no = transform("votes", lambda vote: vote < 0)
        features = concat(array(lit(True)), yes, no, col("shape"))
        weights = create_map(
            *[lit(part) for entry in self.weights.items() for part in entry]
        )[col("kind")]
        terms = zip_with(
            features, weights, lambda present, weight: present.cast("int") * weight
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term) > 0


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``: an array of ``kind``, ``start`` and ``end``, in the order of ``KINDS`` and then by start.

    Positions count code points from 0, and the end is exclusive. Base spans are the leftmost non-overlapping
    matches of each kind that pass its test. Other spans are left out where they would overlap a base span or
    begin inside an earlier span. A null or empty text has no spans, and repeated rows get the same ones.
    """
    order = array_position(lit(list(KINDS)), col("kind")).alias("order")
    found = sort_array(
        collect_list(struct(order, struct("kind", "start", "end").alias("span")))
    )
    marked = join_results(
        docs, _accepted_spans(docs).groupBy("key").agg(found["span"].alias("spans"))
    )
    return marked.withColumn("spans", coalesce("spans", array()))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each span of ``find_personal_data`` in ``text`` by its kind, as in ``<EMAIL>``. Overlaps merge."""
    spans = _accepted_spans(docs).withColumn(
        "covered", coalesce(_max_previous_end(), lit(0))
    )
    name = unique_column_name(docs, "spans")
    in_order = sort_array(collect_list(struct("start", "covered", "end", "kind")))
    listed = spans.groupBy("key").agg(in_order.alias(name))

    def up_to_the_end_of(span: Column) -> Column:
        gap = substring("text", span["covered"] + 1, span["start"] - span["covered"])
        return when(
            span["start"] >= span["covered"],
            concat(gap, lit("<"), upper(span["kind"]), lit(">")),
        )

    tail = substr("text", array_max(col(name)["end"]) + 1)
    masked = concat(array_join(transform(name, up_to_the_end_of), ""), tail)
    return (
        join_results(docs, listed)
        .withColumn("text", coalesce(masked, "text"))
        .drop(name)
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """One row per proposed span: the document's ``key``, ``kind``, ``start``, ``end``, ``votes`` and ``shape``.

    Splitting a text at a pattern gives the gaps between its matches, and a running sum of both lengths gives
    their positions. Matches of a base kind that fail its test are dropped once they have been counted in.
    """
    hints = sorted({kind.hint for kind in KINDS.values()})
    hinted = docs.select(
        document_key().alias("key"),
        "text",
        array(*map(col("text").rlike, hints)).alias("hints"),
    )

    def search(name: str) -> Column:
        pattern = lit(KINDS[name].pattern)
        worth_trying = col("hints")[hints.index(KINDS[name].hint)]
        values = when(worth_trying, regexp_extract_all("text", pattern, 0))
        return struct(
            lit(name).alias("kind"), pattern.alias("pattern"), values.alias("values")
        )

    with_gaps = arrays_zip(
        col("values").alias("value"), split("text", col("pattern")).alias("gap")
    )
    matches = (
        hinted.select("key", "text", inline(array(*map(search, KINDS))))
        .filter(size("values") > 0)
        .select("key", "kind", posexplode(with_gaps).alias("number", "match"))
        .filter(col("match.value").isNotNull())
        .select(
            "key",
            "kind",
            "number",
            "match.value",
            right("match.gap", lit(_CONTEXT_CHARS)).alias("before"),
            (length("match.gap") + length("match.value")).alias("advance"),
        )
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "kind").orderBy("number"))
        .cast("int")
    )
    placed = matches.repartition("key").distinct().withColumn("end", end)
    return placed.filter(
        coalesce(pii_labelers.is_valid_base_value(), lit(True))
    ).select(
        "key",
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        array(*pii_labelers.labeler_votes().values()).alias("votes"),
        array(*pii_labelers.shape_features()).alias("shape"),
    )


def _accepted_spans(docs: DataFrame) -> DataFrame:
    candidates = materialize(find_candidate_spans(docs))
    is_base = col("kind").isin(*BASE_KINDS)
    accepted = candidates.filter(is_base | SpanClassifier.train(candidates).accepts())
    from_here_on = Window.partitionBy("key").orderBy(desc("start"))
    next_base = F.min(when(is_base, col("start"))).over(from_here_on)
    overlaps = coalesce(
        (next_base < col("end")) | (_max_previous_end() > col("start")), lit(False)
    )
    apart = accepted.withColumn("overlaps", overlaps).filter(is_base | ~col("overlaps"))
    return apart.select("key", "kind", "start", "end")


def _max_previous_end() -> Column:
    in_order = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    return F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
