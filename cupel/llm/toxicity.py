"""Score toxicity with a convolutional classifier and flag documents using per-language thresholds.

The model is trained on a bounded sample of the labelled documents. Scoring covers the full text of every
document, and threshold calibration uses all labelled documents.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.llm.convnet import ConvNet, to_buckets, train
from cupel.llm.tables import DOCUMENTS, LABELS, held_out, deduplicate_labels
from cupel.llm.words import map_texts, text_or_empty, iter_text_batches
from cupel.operators.ranking import first_per_key
from cupel.sinks.scratch import Scratch

SAMPLE_DOCUMENTS = 10_000
SAMPLE_BYTES = 2**25
DEFAULT_THRESHOLD = 0.5
MIN_EXAMPLES = 20

_THRESHOLD_STEPS = 1000


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> ConvNet:
    """Train a classifier to predict ``labels.toxic`` from full texts.

    Training data comes from :func:`sample_examples`. If either class is missing, all texts get the same score.
    """
    sample = sample_examples(documents, labels, max_documents, max_bytes)
    encoded_texts = [
        text
        for chunk in sample["text"].chunks
        for batch in iter_text_batches(chunk)
        for text in to_buckets(chunk[batch])
    ]
    return train(encoded_texts, sample["label"].to_numpy())


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample full texts and their ``label`` deterministically by hashing the document ID.

    The sample is capped at ``max_documents`` or ``max_bytes``, whichever is reached first. The cutoff is computed
    from sizes alone, so no task collects more text than the sample holds. Duplicate texts are merged and
    labelled toxic if any copy is. Null labels are ignored.
    """
    labelled = deduplicate_labels(labels, "toxic").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    bucketed = labelled.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id"), F.lit(labelled.count() or 1))
    )
    sampled_labels = (
        bucketed.filter(F.col("lot") < max_documents)
        .orderBy("lot", "doc_id")
        .limit(max_documents)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", text_or_empty())
    )
    examples = examples.filter(F.octet_length("text") <= max_bytes)
    examples = examples.groupBy("text").agg(
        F.max("label").alias("label"), F.min("lot").alias("lot")
    )
    with Scratch(documents.sparkSession) as scratch:
        examples = scratch.store(examples.withColumn("size", F.octet_length("text")))
        cumulative_sizes = examples.select(
            "lot", F.sum("size").over(Window.orderBy("lot")).alias("so_far")
        )
        last_bucket = (
            cumulative_sizes.filter(F.col("so_far") <= max_bytes)
            .agg(F.max("lot"))
            .scalar()
        )
        sample = examples.filter(F.col("lot") <= last_bucket).toArrow()
    return sample.sort_by([("lot", "ascending"), ("text", "ascending")]).select(
        ["text", "label"]
    )


def score_toxicity(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 based only on the text, treating null as an empty string.

    The fixed-size model is broadcast. Scoring needs no shuffle and returns one row per input row.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(ConvNet(**broadcast_weights.value).predict(to_buckets(texts)))

    return documents.withColumn(
        "toxicity", map_texts("text", lambda: score_batch, "double")
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.001, that maximizes F1 on its labelled documents.

    Ties go to the threshold nearest the default. Null languages and languages with fewer than
    ``min_examples`` of either class are omitted.
    """
    examples = scored.select("doc_id", "lang", "toxicity").join(
        deduplicate_labels(labels, "toxic"), "doc_id"
    )
    step = F.floor(F.col("toxicity") * _THRESHOLD_STEPS).alias("step")
    counts = examples.filter("lang IS NOT NULL").groupBy("lang", step)
    counts = counts.agg(F.count("*").alias("examples"), F.sum("label").alias("toxic"))

    lang_window = Window.partitionBy("lang")
    descending_window = lang_window.orderBy(F.desc("step"))
    toxic_count = F.sum("toxic").over(lang_window)
    total_count = F.sum("examples").over(lang_window)
    min_equivalent_step = F.lead("step", default=-1).over(descending_window) + 1
    nearest_step = F.least(
        "step",
        F.greatest(min_equivalent_step, F.lit(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)),
    )
    candidates = counts.select(
        "lang",
        (nearest_step / _THRESHOLD_STEPS).alias("threshold"),
        (
            2
            * F.sum("toxic").over(descending_window)
            / (F.sum("examples").over(descending_window) + toxic_count)
        ).alias("f1"),
        F.least(toxic_count, total_count - toxic_count).alias("rarer"),
    )
    order_by = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    best_thresholds = first_per_key(
        candidates.filter(F.col("rarer") >= min_examples), ["lang"], order_by
    )
    return Scratch(scored.sparkSession).store(
        best_thresholds.select("lang", "threshold")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (or the default) and set ``flagged`` where the score reaches it."""
    joined = (
        scored.drop("threshold")
        .join(thresholds, "lang", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
    )
    return joined.withColumn("flagged", F.col("toxicity") >= F.col("threshold"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the 20% holdout set.

    ``predicted`` uses the default threshold, while ``flagged`` uses the threshold for the document's language.
    """
    documents = DOCUMENTS.read(spark, sf_dir)
    labels = LABELS.read(spark, sf_dir).filter(~held_out())
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    scored = Scratch(spark).store(scored.select("doc_id", "lang", "toxicity"))
    score = F.col("toxicity")
    predicted = (score >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    flagged = flag_toxic(scored, calibrate_thresholds(scored, labels))
    return flagged.select(
        "doc_id", held_out(), score.alias("score"), predicted, "threshold", "flagged"
    )
