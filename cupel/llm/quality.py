"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves one
fixed-size linear system. Each partition computes partial sums of the normal equations, so every labelled
row is used. Calibration uses leave-one-out scores, which avoid leakage just as held-out scores do.
"""

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.tables import DOCUMENTS, LABELS, held_out, deduplicate_labels
from cupel.llm.words import map_texts
from cupel.sinks.scratch import Scratch

NUM_FEATURES = 256
RIDGE = 0.01
# Kernel bandwidth, in standard deviations of each statistic.
BANDWIDTH = 7
QUALITY_THRESHOLD = 0.3

# Character categories, defined by Unicode category prefix. The first match applies.
_CHAR_CATEGORIES = {
    "capitals": "Lu",
    "letters": ("L", "M"),
    "digits": "N",
    "punctuation": "P",
    "symbols": "S",
    "spaces": "",
}
STATISTICS = (
    *_CHAR_CATEGORIES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_lines",
    "finished_lines",
)
_SENTENCE_ENDS = tuple(".!?\"'”。।")
_MIN_SCALE = 0.01
_CALIBRATION_STEP = 0.005


def text_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full text, as ratios and logarithms. Null or empty text yields zeros."""

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        category_cache = np.full(sys.maxunicode + 1, -1, np.int8)
        return lambda texts: pa.array(
            [
                _compute_text_statistics(doc, category_cache)
                for doc in texts.to_pylist()
            ],
            pa.list_(pa.float64()),
        )

    return map_texts(text, make_batch_fn, "array<double>")


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of the statistics, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int = 0
    ) -> "FourierFeatures":
        """Sample features for a kernel with the given bandwidth (standard deviation) for each statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        return math.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[list[float], list[float]]

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of good quality from the output of :func:`text_statistics`."""

        def predict_probabilities(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(self.features(batch) @ self.weights, *self.curve).round(9)
            )

        return F.arrow_udf(predict_probabilities, "double")(statistics)


def fit_quality_model(
    examples: DataFrame, features: int = NUM_FEATURES, ridge: float = RIDGE
) -> QualityModel:
    """Fit a model on all ``(statistics, label)`` rows. Empty input yields a model that always scores 0.5."""
    with Scratch(examples.sparkSession) as scratch:
        stddev_exprs = {
            name: F.stddev_pop(F.col("statistics")[i])
            for i, name in enumerate(STATISTICS)
        }
        examples = examples.select("statistics", "label")
        examples, metrics = scratch.store_measured(
            examples, good=F.avg("label"), **stddev_exprs
        )
        bandwidths = BANDWIDTH * np.array(
            [max(metrics[name] or 0, _MIN_SCALE) for name in STATISTICS]
        )
        feature_map = FourierFeatures.draw(bandwidths, features)
        if metrics["good"] is None:
            return QualityModel(feature_map, np.zeros(features), ([0.0], [0.5]))

        examples = examples.withColumn("target", F.col("label") - metrics["good"])
        equations = _build_normal_equations(examples, feature_map)
        # Invert by eigendecomposition: OpenBLAS can deadlock in a threaded LU once the process has forked to start Spark.
        gram_inverse = np.linalg.pinv(
            equations[:, :-1] + ridge * np.eye(features), hermitian=True
        )
        weights = gram_inverse @ equations[:, -1]
        return QualityModel(
            feature_map,
            weights,
            fit_isotonic_curve(
                _build_score_histogram(examples, feature_map, weights, gram_inverse)
            ),
        )


def score_quality(documents: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Train on ``labels.quality`` and return ``doc_id`` and a ``score`` from 0 to 1 for every row.

    Texts are read once and never shuffled, and a score depends only on the text; null is treated as
    empty. Null labels are ignored, and if all labels are equal every score is that label. Duplicate rows
    are retained for both training and scoring. Other columns are not read.
    """
    stats_df = documents.select("doc_id", text_statistics("text").alias("statistics"))
    stats_df = Scratch(documents.sparkSession).store(stats_df)
    model = fit_quality_model(
        stats_df.join(deduplicate_labels(labels, "quality"), "doc_id"), **fit_kwargs
    )
    return stats_df.select("doc_id", model.score("statistics").alias("score"))


def fit_isotonic_curve(
    bins: Sequence[tuple[float, int, int]],
) -> tuple[list[float], list[float]]:
    """Fit increasing ``(scores, probabilities)`` to ``(score, count, positives)`` bins by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for score, count, positives in sorted(bins):
        pool = np.array([score * count, positives, count])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    return [float(total / count) for total, _, count in pools], [
        float(positives / count) for _, positives, count in pools
    ]


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` of the features, with ``X.T @ target`` appended as the last column."""
    num_features = len(feature_map.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            sums += features.T @ np.column_stack([features, batch["target"].to_numpy()])
        yield pa.record_batch({"row": np.arange(num_features), "sums": list(sums)})

    partial_sums = examples.mapInArrow(sum_partition, "row bigint, sums array<double>")
    rows = dict(
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array([rows[row].toArray() for row in range(num_features)])


def _build_score_histogram(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Bin the leave-one-out scores and return ``(score, count, positives)`` for each bin."""

    def score_leave_one_out(statistics: pa.Array, target: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = ((features @ gram_inverse) * features).sum(axis=1)
        return pa.array(
            np.clip(
                (features @ weights - leverage * target.to_numpy()) / (1 - leverage),
                -2,
                2,
            )
        )

    score = F.arrow_udf(score_leave_one_out, "double")("statistics", "target")
    binned = examples.select(
        (F.round(score / _CALIBRATION_STEP) * _CALIBRATION_STEP).alias("score"), "label"
    )
    return [
        tuple(row)
        for row in binned.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    ]


def _compute_text_statistics(text: str, category_cache: np.ndarray) -> list[float]:
    """Compute ``STATISTICS`` for one text, caching each code point's category in ``category_cache``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    for code_point in set(code_points[category_cache[code_points] < 0].tolist()):
        category = unicodedata.category(chr(code_point))
        category_cache[code_point] = next(
            i
            for i, prefix in enumerate(_CHAR_CATEGORIES.values())
            if category.startswith(prefix)
        )
    category_counts = np.bincount(
        category_cache[code_points], minlength=len(_CHAR_CATEGORIES)
    )

    words = text.split()
    lengths = np.fromiter(map(len, words), int, len(words))
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *(category_counts / max(len(text), 1)).tolist(),
        math.log1p(len(words)),
        math.log1p(lengths.sum() / n_words),
        math.log1p(len(words) / n_lines),
        np.count_nonzero(lengths <= 3) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model trained without the 20% holdout, and flag those meeting the threshold."""
    scores = score_quality(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir).filter(~held_out())
    )
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
