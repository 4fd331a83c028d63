"""Mixing a corpus to target weights when documents belong to domains only in part. Built-in functions only.

Document i has t_i tokens and the posterior p_id for domain d. Used r_i times, it is expected to give the domain
r_i * t_i * p_id tokens. The rates are fitted by least squares, so that each domain's total meets its target,
under the constraint 0 <= r_i <= max_rate. The solver is projected gradient descent with Nesterov's momentum:
a step is one aggregation over narrow rows, of which one number per domain leaves the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from farebox.llm.corpus import (
    doc_id_from_key,
    deterministic_uniform,
    unique_column_name,
    join_results,
)
from farebox.llm.domains import DomainClassifier
from farebox.sinks.scratch import materialize

_STEPS_PER_TABLE = 10


@dataclass(frozen=True)
class DomainMixture:
    """A fitted mixture, with the tokens that each domain should get and is expected to get.

    ``rates`` has one row per document: ``key``, ``doc_id``, ``n_tokens``, the likeliest ``domain``, the
    ``posterior`` in the order of the domains' names, ``rate``, and ``copies``: the rate rounded up or down at
    random, without bias.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def resample(self, docs: DataFrame) -> DataFrame:
        """Every row of the fitted corpus, with all its columns, ``copies`` times."""
        copies = unique_column_name(docs, "copies")
        wanted = self.rates.filter("copies > 0").select(
            "key", col("copies").alias(copies)
        )
        chosen = join_results(docs, wanted, "inner")
        return chosen.withColumn(copies, explode(sequence(lit(1), col(copies)))).drop(
            copies
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    budget: float = 1.0,
    max_rate: float = 8.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 0,
) -> DomainMixture:
    """Fit rates that spend ``budget`` times the corpus's tokens on the domains in proportion to ``weights``.

    A domain missing from ``weights`` gets none. Without ``weights``, each domain is weighted by the square root
    of its tokens, which lifts the small ones. Fitting ends when no domain misses its target by more than
    ``tolerance`` of the budget, or when the targets are out of reach and the error has stopped falling;
    ``expected_tokens`` tells how close it came.

    A text without words gets the rate 0. Repeated rows each count, and share a rate. Equal posteriors give equal
    rates. If the classifier knows no domain, every rate is ``budget``.
    """
    domains = classifier.domains
    members = materialize(classifier.posteriors(docs))
    supply = _sum_domain_tokens(members.withColumn("rate", lit(1.0)), len(domains))
    targets = [
        budget * sum(supply) * share
        for share in _compute_target_shares(domains, supply, weights)
    ]
    start = min(budget, max_rate)
    fitted, expected = _optimize_rates(
        members, supply, targets, start, max_rate, tolerance, max_steps
    )

    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    likeliest = array_position("posterior", array_max("posterior")).cast("int") - 1
    rates = fitted.select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        "n_tokens",
        get(lit(domains).cast("array<string>"), likeliest).alias("domain"),
        "posterior",
        rate.alias("rate"),
        floor(rate + deterministic_uniform(seed, "mixing", "key")).alias("copies"),
    )
    return DomainMixture(
        rates, dict(zip(domains, targets)), dict(zip(domains, expected))
    )


def _compute_target_shares(
    domains: list[str], supply: list[float], weights: Mapping[str, float] | None
) -> list[float]:
    if weights is None:
        weights = dict(zip(domains, map(math.sqrt, supply)))
    elif domains and (unknown := sorted(set(weights) - set(domains))):
        raise ValueError(f"The labelled table has no examples of {unknown}")
    elif min(weights.values(), default=0) < 0 or not any(weights.values()):
        raise ValueError(
            "Weights must not be negative, and at least one must be positive"
        )
    return [
        weights.get(domain, 0.0) / (sum(weights.values()) or 1.0) for domain in domains
    ]


def _sum_domain_tokens(rows: DataFrame, count: int) -> list[float]:
    tokens = col("rate") * col("n_tokens") * col("deliveries")
    totals = [
        coalesce(F.sum(tokens * col("posterior")[number]), lit(0.0))
        for number in range(count)
    ]
    return list(rows.agg(*totals).first()) if totals else []


def _optimize_rates(
    members: DataFrame,
    supply: list[float],
    targets: list[float],
    start: float,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Add the fitted ``rate``, and return the domain totals that it gives.

    Errors are weighted by 1 / supply and rates by their tokens. In that metric the gradient's Lipschitz
    constant is 1, so a full step is always safe, and with hard memberships the first one is exact.
    """

    def loss(totals: list[float]) -> float:
        return sum(
            (total - target) ** 2 / own
            for total, target, own in zip(totals, targets, supply)
            if own
        )

    rows = members.withColumns({"rate": lit(float(start)), "before": lit(float(start))})
    totals = before = [start * own for own in supply]
    streak = 0
    for step in range(1, max_steps + 1):
        if all(
            abs(total - target) <= tolerance * sum(targets)
            for total, target in zip(totals, targets)
        ):
            break
        momentum = streak / (streak + 3)
        # Totals are linear in the rates, so those at the look-ahead point need no pass of their own.
        ahead = [
            total + momentum * (total - last) for total, last in zip(totals, before)
        ]
        errors = [
            (total - target) / own if own else 0.0
            for total, target, own in zip(ahead, targets, supply)
        ]
        gradient = sum(
            col("posterior")[number] * error for number, error in enumerate(errors)
        )
        moved = col("rate") + momentum * (col("rate") - col("before")) - gradient
        projected = least(greatest(moved, lit(0.0)), lit(float(max_rate)))
        rows = rows.withColumns({"rate": projected, "before": col("rate")})
        if step % _STEPS_PER_TABLE == 0:
            rows = materialize(rows)
        before, totals = totals, _sum_domain_tokens(rows, len(supply))
        stalled = loss(totals) > (1 - tolerance) * loss(before)
        if stalled and streak == 0:
            break
        streak = 0 if stalled else streak + 1
    return rows, totals
