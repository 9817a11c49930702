"""Extract recurring topics from the free-text use cases and tag each application with them.

A topic is a set of co-occurring terms: a phrase like "low-cost phones", or domain vocabulary like
"seeds, soil, harvest". Terms are grouped by average-linkage clustering on their correlation. All reciprocal
nearest neighbours can be merged at once (Sumengen et al., 2021), so clustering takes only a few passes
over a table of frequent pairs, regardless of the number of terms and topics.

Texts are split into short passages, so cost grows linearly with text length. Passages are deduplicated
before training, so that a template pasted into many forms does not become a topic.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.values import is_non_empty, words
from cupel.operators.joins import join_groups
from cupel.operators.ranking import top_n_per_key
from cupel.plans.silver import read_applications
from cupel.schemas import APPLICATION_KEY
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse

THEMES = "use_case_themes"
TAGS = "use_case_topics"

_PASSAGE_TERMS = 24

# Minimum support: a pair of terms must co-occur in this many distinct passages.
_MIN_PASSAGES = 3

# Terms are clustered only if their correlation is at least this high and this many standard errors above chance.
_MIN_CORRELATION = 0.02
_STANDARD_ERRORS = 3

_TERMS_IN_LABEL = 5


def with_terms(applications: DataFrame) -> DataFrame:
    """Return the key and distinct ``terms``, excluding stop words, for each application with a use case."""
    stop_words = ", ".join(
        f"'{word}'"
        for word in StopWordsRemover.loadDefaultStopWords("english")
        if word.isalpha()
    )
    terms = F.array_distinct(
        F.expr(f"filter(words, word -> word NOT IN ({stop_words}))")
    )
    tokenized = applications.filter(is_non_empty("use_case")).withColumn(
        "words", words("use_case")
    )
    return tokenized.select(*APPLICATION_KEY, terms.alias("terms"))


def find_themes(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``term`` in a multi-term cluster to its ``topic`` (the most frequent term) and ``topic_terms``."""
    starts = F.sequence(F.lit(1), F.size("terms"), F.lit(_PASSAGE_TERMS))
    passages = F.transform(
        starts, lambda start: F.sort_array(F.slice("terms", start, _PASSAGE_TERMS))
    )
    passages = (
        texts.filter(F.size("terms") > 0)
        .select(F.explode(passages).alias("terms"))
        .distinct()
    )
    passages, metrics = scratch.store_measured(passages, count=F.count("*"))
    passage_count = max(metrics["count"], 1)
    terms, pairs = _compute_term_correlations(passages, passage_count, scratch)
    assignments = _cluster_terms(
        terms,
        pairs,
        max(_MIN_CORRELATION, _STANDARD_ERRORS / passage_count**0.5),
        scratch,
    )

    top_terms = top_n_per_key(
        assignments, ["group"], [F.desc("uses"), "term"], _TERMS_IN_LABEL
    )
    label = F.sort_array(F.collect_list(F.struct("place", "term")))["term"].alias(
        "label"
    )
    labels = top_terms.groupBy("group").agg(label)
    labelled_terms = assignments.join(labels.filter(F.size("label") > 1), "group")
    return labelled_terms.select(
        "term",
        F.col("label")[0].alias("topic"),
        F.array_join("label", ", ").alias("topic_terms"),
    )


def assign_topics(texts: DataFrame, topics: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per text and topic that share a term. Unmatched texts get one row with null topic columns."""
    occurrences = texts.select(
        F.struct(*APPLICATION_KEY).alias("key"), F.explode("terms").alias("term")
    )
    matches = join_groups(
        occurrences,
        occurrences.groupBy("term").count().join(topics, "term"),
        ["term"],
        scratch,
    )
    tags = matches.groupBy("key", "topic", "topic_terms").agg(
        F.count("*").cast("int").alias("matched_terms")
    )
    tagged = texts.select(F.struct(*APPLICATION_KEY).alias("key")).join(
        tags, "key", "left"
    )
    return tagged.select("key.*", "topic", "topic_terms", "matched_terms")


def run_topic_model(applications: DataFrame, warehouse: Warehouse) -> None:
    """Store the terms of each topic and the topic assignments for every use case."""
    with Scratch(warehouse.spark) as scratch:
        texts = scratch.store(with_terms(applications))
        warehouse.replace(
            TAGS,
            assign_topics(
                texts, warehouse.store(THEMES, find_themes(texts, scratch)), scratch
            ),
        )


def use_case_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topics of each landed application's use case, with their top terms and matched term counts."""
    with Warehouse.scratch(spark) as warehouse:
        run_topic_model(
            read_applications(spark, folder, *APPLICATION_KEY, "use_case"), warehouse
        )
        return warehouse.read(TAGS)


def _compute_term_correlations(
    passages: DataFrame, passage_count: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent terms and their frequent pairs, with ``a`` and ``b`` as singleton clusters.

    A pair's correlation is ``together - a.chance * b.chance``. Both ``together`` and ``chance`` are additive when
    clusters merge. Passages are normalized to unit length; otherwise long ones would link all rare terms.
    """
    occurrences = passages.selectExpr(
        "posexplode(terms) AS (at, term)", "terms", "1 / size(terms) AS weight"
    )
    mean = F.sum(F.sqrt("weight")) / passage_count
    variance = (F.sum("weight") / passage_count - mean * mean).alias("variance")
    terms = occurrences.groupBy("term").agg(
        F.count("*").alias("uses"), mean.alias("mean"), variance
    )
    terms = scratch.store(
        terms.filter(
            F.col("uses").between(_MIN_PASSAGES, passage_count - 1)
            & (F.col("variance") > 0)
        )
    )

    subsequent_term = F.explode(F.slice("terms", F.col("at") + 2, _PASSAGE_TERMS))
    pairs = (
        occurrences.select(
            F.col("term").alias("a"), subsequent_term.alias("b"), "weight"
        )
        .groupBy("a", "b")
        .agg(
            (F.sum("weight") / passage_count).alias("together"),
            F.count("*").alias("passages"),
        )
        .filter(F.col("passages") >= _MIN_PASSAGES)
    )
    stddev = F.sqrt("variance")
    singleton = F.struct(
        "term",
        F.lit(1).cast("bigint").alias("size"),
        (F.col("mean") / stddev).alias("chance"),
    )
    for side in "ab":
        pairs = pairs.join(terms, F.col(side) == F.col("term"))
        pairs = pairs.withColumns(
            {side: singleton, "together": F.col("together") / stddev}
        ).select("a", "b", "together")
    return terms, pairs


def _cluster_terms(
    terms: DataFrame, pairs: DataFrame, min_correlation: float, scratch: Scratch
) -> DataFrame:
    """Merge clusters whose mean correlation reaches ``min_correlation``; return ``term``, ``uses`` and ``group``."""
    assignments = terms.select("term", "uses", F.col("term").alias("group"))
    # Round away floating-point differences caused by summation order, so that ties are broken by the hash.
    mean_correlation = F.round(
        F.expr("(together - a.chance * b.chance) / (a.size * b.size)"), 9
    )
    while True:
        pairs, metrics = scratch.store_measured(
            pairs, close=F.count_if(mean_correlation >= min_correlation)
        )
        if not metrics["close"]:
            return scratch.store(assignments)
        merged_cluster = F.expr(
            "struct(a.term, a.size + b.size AS size, a.chance + b.chance AS chance)"
        )
        candidate = F.struct(
            mean_correlation, F.xxhash64("a.term", "b.term"), "joined", "b.term"
        ).alias("offer")
        eligible_pairs = pairs.filter(mean_correlation >= min_correlation).withColumn(
            "joined", merged_cluster
        )
        candidates = eligible_pairs.select(
            F.explode(F.array("a.term", "b.term")).alias("old"), candidate
        )
        best_matches = candidates.groupBy("old").agg(F.max("offer").alias("offer"))
        reciprocal_matches = (
            best_matches.groupBy("offer")
            .agg(F.collect_list("old").alias("olds"))
            .filter(F.size("olds") == 2)
        )
        merges = scratch.store(
            reciprocal_matches.select(F.explode("olds").alias("old"), "offer.joined")
        )

        assignments = assignments.join(merges, F.col("group") == F.col("old"), "left")
        assignments = assignments.select(
            "term", "uses", F.coalesce("joined.term", "group").alias("group")
        )
        for side in "ab":
            pairs = pairs.join(merges, F.col(f"{side}.term") == F.col("old"), "left")
            pairs = pairs.withColumn(side, F.coalesce("joined", side)).drop(
                "old", "joined"
            )
        inter_cluster_pairs = pairs.filter("a.term != b.term").groupBy(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        pairs = inter_cluster_pairs.agg(F.sum("together").alias("together"))
