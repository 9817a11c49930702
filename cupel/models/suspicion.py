"""Score accounts for scripted or throwaway registrations, which inflate the summaries.

No labelled data is available, so the score uses auditable rules. Each signal is the fraction of an
account's applications that trigger it. Signals are combined as independent probabilities (noisy-OR):
one strong signal is enough, and several weak ones add up.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.times import epoch_micros
from cupel.functions.values import is_non_empty, concat_matching_names
from cupel.plans.gold import TOTAL
from cupel.plans.silver import read_applications
from cupel.schemas import APPLICATION_KEY
from cupel.sinks.scratch import Scratch

# Each weight is the score of a large account whose applications all trigger that signal and no other.
SIGNAL_WEIGHTS = {
    "bursts": 0.8,
    "regular_gaps": 0.8,
    "numbered_names": 0.6,
    "generated_key_names": 0.6,
    "copied_use_cases": 0.4,
    "throwaway_names": 0.6,
    "empty_forms": 0.5,
}
SUSPICION_THRESHOLD = 0.5

_BURST_SECONDS = 5 * 60
# A gap is regular if it matches the previous gap within this relative or absolute tolerance.
_JITTER_SHARE, _JITTER_SECONDS = 0.02, 2
_SIGNAL_SHARE_THRESHOLD = 0.25

# Placeholder values entered just to complete a form.
_PLACEHOLDER_PATTERN = r"(?iU)\A\W*(?:(?:test(?:ing)?|demo|sample|dummy|temp|asdf|n/?a|none|null|nil)[\W\d]*)?\z"
# Deployment environments, each of which may have its own API key for the same application.
_ENVIRONMENT_PATTERN = r"(?i)(?<![a-z])(?:dev(?:elopment)?|local|qa|uat|test(?:ing)?|stag(?:e|ing)|prod(?:uction)?|live)(?![a-z])"
# A run of eight or more hexadecimal characters containing at least one digit.
_GENERATED_NAME_PATTERN = r"(?i)(?<![a-z0-9])(?=[a-f]*+\d)[a-f0-9]{8,}+(?![a-z0-9])"


def score_accounts(applications: DataFrame) -> DataFrame:
    """Return the application count, signal shares, ``score`` (0 to 1) and ``reasons`` for each email.

    Shares are divided by the application count plus one, so a single application is weak evidence. An
    application registered once per environment, such as dev and prod, triggers each signal at most once.
    """
    registrations = (
        applications.filter(is_non_empty("email"))
        .groupBy(
            "email",
            "application_name",
            F.regexp_replace("api_key_name", _ENVIRONMENT_PATTERN, "").alias(
                "key_name"
            ),
        )
        .agg(
            F.count("*").alias("stages"),
            F.min(F.floor(epoch_micros("created_on") / 10**6)).alias("second"),
            F.min(
                _fingerprint(F.when(~_is_placeholder("use_case"), F.col("use_case")))
            ).alias("wording"),
            F.min(
                _is_placeholder("org_name").cast("int")
                + _is_placeholder("use_case").cast("int")
            ).alias("blanks"),
        )
    )
    registrations = Scratch(applications.sparkSession).store(registrations)
    app_name = F.col("application_name")
    base_name_hash = _fingerprint(
        F.when(app_name.rlike(r"\d"), F.regexp_replace(app_name, r"[\d\s_-]+", ""))
    )
    numbered_name_hash = F.when(base_name_hash.isNotNull(), _fingerprint(app_name))
    form_signals = registrations.groupBy("email").agg(
        F.sum("stages").alias(TOTAL),
        (F.count_distinct(numbered_name_hash) - F.count_distinct(base_name_hash)).alias(
            "numbered_names"
        ),
        F.count_if(F.col("key_name").rlike(_GENERATED_NAME_PATTERN)).alias(
            "generated_key_names"
        ),
        (F.count("wording") - F.count_distinct("wording")).alias("copied_use_cases"),
        F.count_if(_is_placeholder("application_name")).alias("throwaway_names"),
        (F.sum("blanks") / 2).alias("empty_forms"),
    )
    signal_shares = [
        (F.zeroifnull(signal) / (F.col(TOTAL) + 1)).alias(signal)
        for signal in SIGNAL_WEIGHTS
    ]
    accounts = form_signals.join(
        _compute_timing_signals(registrations), "email", "left"
    ).select("email", TOTAL, *signal_shares)
    score = 1 - math.prod(
        1 - weight * F.col(signal) for signal, weight in SIGNAL_WEIGHTS.items()
    )
    reasons = concat_matching_names(
        {signal: F.col(signal) >= _SIGNAL_SHARE_THRESHOLD for signal in SIGNAL_WEIGHTS}
    )
    return accounts.withColumns(
        {"score": score, "suspicious": score >= SUSPICION_THRESHOLD, "reasons": reasons}
    )


def suspicious_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account in the landed records with its signals and score."""
    return score_accounts(
        read_applications(
            spark, folder, *APPLICATION_KEY, "org_name", "use_case", "created_on"
        )
    )


def _compute_timing_signals(registrations: DataFrame) -> DataFrame:
    """Count the registrations per email that arrive in bursts and those that arrive at regular intervals.

    Each window partition covers one account and day with at most one row per second, which bounds its size.
    """
    counts_per_second = (
        registrations.filter("second IS NOT NULL").groupBy("email", "second").count()
    )
    daily_window = Window.partitionBy("email", "day").orderBy("second")
    gap = F.col("gap")
    previous_gap = F.col("earlier_gap")
    gaps = (
        counts_per_second.withColumn("day", F.floor(F.col("second") / 86_400))
        .withColumn("gap", F.col("second") - F.lag("second").over(daily_window))
        .withColumn("earlier_gap", F.lag(gap).over(daily_window))
    )
    is_regular = F.abs(gap - previous_gap) <= F.greatest(
        _JITTER_SHARE * previous_gap, F.lit(_JITTER_SECONDS)
    )
    burst_count = F.sum(F.col("count") - 1) + F.count_if(gap < _BURST_SECONDS)
    return gaps.groupBy("email").agg(
        burst_count.alias("bursts"), F.count_if(is_regular).alias("regular_gaps")
    )


def _is_placeholder(column: str) -> Column:
    return F.col(column).isNull() | F.col(column).rlike(_PLACEHOLDER_PATTERN)


def _fingerprint(text: Column) -> Column:
    return F.when(text != "", F.xxhash64(F.lower(text)))
