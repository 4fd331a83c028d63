"""A naive Bayes classifier that gives every document a posterior over domains. Built-in functions only."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farebox.llm.corpus import document_key, split_on_whitespace
from farebox.sinks.scratch import materialize

# Together these bound the broadcast model at 16 MB.
NUM_BUCKETS = 1 << 15
MAX_DOMAINS = 64
# Each domain's word distribution borrows this share from all domains, so that no word rules a domain out.
_POOLED_SHARE = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """``log_likelihoods`` has one row per hash ``bucket`` of words, with an array ``weights`` along ``domains``."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> DomainClassifier:
        """Fit on a labelled table of ``text`` and ``domain``. Rows without a domain or without words are ignored."""
        words = array_remove(split_on_whitespace("text"), "")
        counts = materialize(
            examples.filter(col("domain").isNotNull())
            .select(col("domain").cast("string"), posexplode(words).alias("at", "word"))
            .groupBy("domain", _hash_bucket("word").alias("bucket"))
            .agg(count("*").alias("n"), count_if(col("at") == 0).alias("texts"))
        )
        sizes = (
            counts.groupBy("domain")
            .sum("n", "texts")
            .orderBy("domain")
            .limit(MAX_DOMAINS + 1)
            .collect()
        )
        if len(sizes) > MAX_DOMAINS:
            raise ValueError(f"The labelled table has more than {MAX_DOMAINS} domains")
        pooled = _POOLED_SHARE * F.sum("n") / sum(total for _, total, _ in sizes)
        weights = [
            log(
                pooled
                + (1 - _POOLED_SHARE)
                * F.sum(col("n") * (col("domain") == domain).cast("int"))
                / total
            )
            for domain, total, _ in sizes
        ]
        table = counts.groupBy("bucket").agg(
            array(*weights).cast("array<double>").alias("weights")
        )
        return cls(
            [domain for domain, _, _ in sizes],
            [math.log(texts) for _, _, texts in sizes],
            table,
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Per document: ``key``, its number of ``deliveries``, ``n_tokens`` (its words) and the array ``posterior``.

        Words are far from independent, so the evidence is divided by the root of their number. Short and mixed
        texts then get the soft memberships that plain naive Bayes would round to certainty.
        """
        words = docs.select(document_key().alias("key"), "text").select("key.*", "text")
        exploded = words.select(
            "id",
            "text_hash",
            posexplode(split_on_whitespace("text")).alias("at", "word"),
        )
        bucketed = exploded.withColumn(
            "bucket", when(col("word") != "", _hash_bucket("word"))
        )
        evidence = [
            coalesce(F.sum(col("weights")[number]), lit(0.0))
            for number in range(len(self.domains))
        ]
        summed = (
            bucketed.join(broadcast(self.log_likelihoods), "bucket", "left")
            .groupBy("id", "text_hash")
            .agg(
                count_if(col("at") == 0).alias("deliveries"),
                expr("count(bucket) DIV count_if(at = 0)").alias("n_tokens"),
                array(*evidence).cast("array<double>").alias("evidence"),
            )
        )
        damping = col("deliveries") * sqrt(greatest("n_tokens", lit(1)))
        priors = lit(self.log_priors).cast("array<double>")
        scored = summed.withColumn(
            "scores",
            zip_with("evidence", priors, lambda own, prior: own / damping + prior),
        )
        odds = scored.withColumn(
            "odds", transform("scores", lambda score: exp(score - array_max("scores")))
        )
        posterior = transform(
            "odds", lambda own: own / aggregate("odds", lit(0.0), lambda a, b: a + b)
        )
        key = struct("id", "text_hash").alias("key")
        return odds.select(key, "deliveries", "n_tokens", posterior.alias("posterior"))


def _hash_bucket(word: str) -> Column:
    return pmod(xxhash64(word), lit(NUM_BUCKETS))
