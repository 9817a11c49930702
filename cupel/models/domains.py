"""Predict the service domain from the free-text use case to impute missing domains and validate recent ones.

The model is complement naive Bayes (Rennie et al., 2003), which trains on counts and is robust to class
imbalance. It is stored as a table with one weight per observed word-domain pair, so there is no limit
on the vocabulary size or the number of domains.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.values import ascii_lower, is_non_empty, words
from cupel.models.training import TRAINING_CUTOFF, is_training_row
from cupel.operators.joins import join_groups
from cupel.operators.ranking import first_per_key
from cupel.plans.silver import read_applications
from cupel.schemas import APPLICATION_KEY
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

WEIGHTS = "domain_weights"
PREDICTIONS = "domain_predictions"

_SMOOTHING = 0.3

# Weights are fixed-point integers in this unit, so their sums do not depend on summation order.
_UNIT = 1e-9

# Appended to every text and mapped to the most frequent domain, which is the fallback when no other word is known.
_BIAS_TOKEN = ""


def train(examples: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Return the ``weights`` for each ``word`` in the ``use_case`` texts, or None if there are no examples.

    ``evidence`` measures how much rarer the word becomes when a domain's texts are excluded. ``handicap`` is
    a per-word penalty that corrects for the domain's size.
    """
    majority_class = (
        examples.groupBy("given_domain")
        .count()
        .orderBy(F.desc("count"), "given_domain")
        .first()
    )
    if not majority_class:
        return None
    tokens = examples.select(
        F.col("given_domain").alias("domain"),
        F.explode(_extract_distinct_words()).alias("word"),
    )
    counts, metrics = scratch.store_measured(
        tokens.groupBy("word", "domain").count(), uses=F.sum("count")
    )

    def complement_log_ratio(total: Column, count_column: str) -> Column:
        return F.round(
            F.log((total + _SMOOTHING) / (total - F.col(count_column) + _SMOOTHING))
            / _UNIT
        ).cast("bigint")

    word_totals, domain_totals = (
        counts.groupBy(key).agg(F.sum("count").alias(f"{key}_uses"))
        for key in ("word", "domain")
    )
    smoothed_total = F.lit((metrics["uses"] or 0) + _SMOOTHING * word_totals.count())
    weights = (
        counts.join(word_totals, "word")
        .join(domain_totals, "domain")
        .select(
            "word",
            "domain",
            complement_log_ratio(F.col("word_uses"), "count").alias("evidence"),
            complement_log_ratio(smoothed_total, "domain_uses").alias("handicap"),
        )
    )
    fallback = scratch.spark.range(1).select(
        F.lit(_BIAS_TOKEN), F.lit(majority_class.given_domain), F.lit(0), F.lit(None)
    )
    weight = F.struct("domain", "evidence", "handicap")
    return (
        weights.union(fallback)
        .groupBy("word")
        .agg(F.collect_list(weight).alias("weights"))
    )


def predict(
    applications: DataFrame, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    """Add ``predicted_domain`` using the stored model, or null if there is none. Each distinct text is scored once."""
    if not warehouse.exists(WEIGHTS):
        return applications.withColumn("predicted_domain", F.lit(None).cast("string"))
    applications = applications.withColumn("wording", F.xxhash64("use_case"))
    distinct_texts = applications.groupBy("wording", "use_case").agg(
        F.count("*").alias("copies")
    )
    word = F.explode(F.array_append(_extract_distinct_words(), _BIAS_TOKEN)).alias(
        "word"
    )
    tokens = scratch.store(distinct_texts.select("wording", "copies", word))
    known_tokens = join_groups(
        tokens,
        tokens.groupBy("word").count().join(warehouse.read(WEIGHTS), "word"),
        ["word"],
        scratch,
    )

    # The remaining steps are all keyed by text, so they share a single shuffle of the tokens.
    known_tokens = known_tokens.withColumn(
        "known_words", F.count("*").over(Window.partitionBy("wording")) - 1
    )
    score = F.sum("evidence") - F.max("handicap") * F.max("known_words")
    scores = (
        known_tokens.select("*", F.inline("weights"))
        .groupBy("wording", "copies", "domain")
        .agg(score.alias("score"))
    )
    predictions = first_per_key(scores, ["wording"], [F.desc("score"), "domain"])
    predictions = predictions.selectExpr(
        "wording", "copies AS count", "domain AS predicted_domain"
    )
    return join_groups(applications, predictions, ["wording"], scratch).drop(
        "wording", "count"
    )


def run_domain_classifier(
    applications: DataFrame, warehouse: Warehouse, before: date = TRAINING_CUTOFF
) -> float | None:
    """Train on labelled applications created before the cutoff date and store predictions for the rest.

    Returns the accuracy on the held-out applications that have a label.
    """
    given_domain = F.nullif(ascii_lower(F.trim("service_domain")), F.lit("")).alias(
        "given_domain"
    )
    is_training = is_training_row("given_domain", before)
    with Scratch(warehouse.spark) as scratch:
        texts = scratch.store(
            applications.filter(is_non_empty("use_case")).select(
                *APPLICATION_KEY, "use_case", "created_on", given_domain
            )
        )
        if (weights := train(texts.filter(is_training), scratch)) is not None:
            warehouse.replace(WEIGHTS, weights)
        scored = predict(texts.filter(~is_training), warehouse, scratch)
        scored = scored.select(*APPLICATION_KEY, "given_domain", "predicted_domain")
        observation = Observation()
        is_correct = (F.col("given_domain") == F.col("predicted_domain")).cast("int")
        warehouse.replace(
            PREDICTIONS,
            scored.observe(observation, F.avg(is_correct).alias("accuracy")),
        )
    log.info(
        "held-out accuracy of the service domain model: %s", observation.get["accuracy"]
    )
    return observation.get["accuracy"]


def service_domain_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the given and predicted domains for landed applications outside the training set."""
    with Warehouse.scratch(spark) as warehouse:
        columns = (*APPLICATION_KEY, "use_case", "service_domain", "created_on")
        run_domain_classifier(read_applications(spark, folder, *columns), warehouse)
        return warehouse.read(PREDICTIONS)


def _extract_distinct_words() -> Column:
    """Return the distinct words of ``use_case``, so that repetition in a long text adds no extra weight."""
    return F.array_distinct(words(F.coalesce("use_case", F.lit(""))))
