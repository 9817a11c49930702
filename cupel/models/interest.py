"""Predict how likely an applicant is to want API integration, even if they left the question unanswered.

The model is a logistic regression over hashed categorical features. Applications are pre-aggregated by
their answers, so training iterates over distinct combinations rather than individual applications.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.models.training import (
    TRAINING_CUTOFF,
    is_training_row,
    load_model,
    save_model,
)
from cupel.plans.silver import read_applications
from cupel.schemas import APPLICATION_KEY
from cupel.sinks.scratch import Scratch
from cupel.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL = "api_interest"
SCORES = "api_interest_scores"

FEATURES = (
    "org_type",
    "industry_type",
    "is_startup",
    "is_dpiit_certified",
    "usage_channel",
)
_LABEL_COLUMN = "is_interested_in_api_integration"
_CATEGORY_BUCKETS = 2**12


def train(weighted_examples: DataFrame) -> PipelineModel | None:
    """Fit a model to predict ``label``, weighting each row by ``count``. Return None if there are no examples."""
    if weighted_examples.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_CATEGORY_BUCKETS
    )
    # Disable standardization so that regularization shrinks rare spellings of a category toward the average.
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, standardization=False, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def predict(applications: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``probability`` using the stored model, or null if there is none. Null and unseen categories are scored too."""
    model = load_model(warehouse, MODEL, PipelineModel)
    if model is None:
        return applications.withColumn("probability", F.lit(None).cast("double"))
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(applications).select(*applications.columns, probability)


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of ``probability`` against ``interested``, or None if no row has both values."""
    labelled = scores.dropna(subset=["interested", "probability"])
    if labelled.isEmpty():
        return None
    weighted_scores = labelled.groupBy(
        "probability", F.col("interested").cast("double").alias("label")
    ).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count"
    ).evaluate(weighted_scores)


def run_interest_model(
    applications: DataFrame, warehouse: Warehouse, before: date = TRAINING_CUTOFF
) -> float | None:
    """Train on labelled applications created before the cutoff date and store scores for the rest.

    Returns the ROC AUC on the held-out applications that have a label.
    """
    is_training = is_training_row("interested", before)
    with Scratch(warehouse.spark) as scratch:
        examples = scratch.store(
            applications.select(
                *APPLICATION_KEY,
                *FEATURES,
                "created_on",
                F.col(_LABEL_COLUMN).alias("interested"),
            )
        )
        weighted_examples = (
            examples.filter(is_training)
            .groupBy(*FEATURES, F.col("interested").cast("double").alias("label"))
            .count()
        )
        if model := train(scratch.store(weighted_examples)):
            save_model(warehouse, MODEL, model)
        scored = predict(examples.filter(~is_training), warehouse).select(
            *APPLICATION_KEY, "interested", "probability"
        )
        auc = area_under_roc(warehouse.store(SCORES, scored))
    log.info("held-out area under the ROC curve of the API interest model: %s", auc)
    return auc


def api_interest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and predicted probability of interest for landed applications outside the training set."""
    with Warehouse.scratch(spark) as warehouse:
        columns = (*APPLICATION_KEY, *FEATURES, _LABEL_COLUMN, "created_on")
        run_interest_model(read_applications(spark, folder, *columns), warehouse)
        return warehouse.read(SCORES)
