import math

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.quality import (
    RIDGE,
    STATISTICS,
    FourierFeatures,
    document_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
    text_statistics,
)
from cupel.llm.tables import LABELS
from cupel.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import evaluate


def test_held_out_accuracy_and_calibration_on_the_sample(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = (
        document_quality(spark, folder)
        .join(LABELS.read(spark, folder), "doc_id", "left")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.98
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.01


def test_text_statistics_match_hand_computed_values(spark):
    stats, null_stats = evaluate(
        spark, text_statistics, ["Éa 12.\n\nÉa 12.\n$$$$", None]
    )
    char_ratios = [count / 19 for count in (2, 2, 4, 2, 4, 5)]
    log_features = [math.log1p(value) for value in (5, 14 / 5, 5 / 3)]
    assert stats == pytest.approx(
        [*char_ratios, *log_features, 4 / 5, 3 / 5, 2 / 5, 2 / 3, 2 / 3]
    )
    assert null_stats == [0] * len(STATISTICS)


def test_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((6, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000)(pa.array(list(points)))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    points = np.random.default_rng(2).standard_normal((500, len(STATISTICS)))
    labels = (np.abs(points[:, 0]) < 1).astype(int)
    df = create_local_df(
        spark,
        zip(points.tolist(), labels.tolist(), strict=True),
        "statistics array<double>, label int",
    )
    model = fit_quality_model(df.repartition(7), features=64)
    features = model.features(pa.array(list(points)))
    expected = np.linalg.solve(
        features.T @ features + RIDGE * np.eye(64),
        features.T @ (labels - labels.mean()),
    )
    assert model.weights == pytest.approx(expected, abs=1e-6)


def test_isotonic_fit_pools_non_monotonic_bins():
    assert fit_isotonic_curve([(3.0, 2, 2), (0.0, 2, 0), (1.0, 1, 1), (2.0, 3, 0)]) == (
        [0, 1.75, 3],
        [0, 0.25, 1],
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, None), (None, 1)], 0.5), ([(0, 1), (0, 1), (9, 1)], 1)],
)
def test_edge_case_texts_get_constant_score_with_missing_or_single_class_labels(
    spark, labels, score
):
    documents = with_conflicting_columns(
        corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "a")]),
        "statistics",
        "label",
    )
    labels = create_local_df(spark, labels, "doc_id bigint, quality int")
    assert [row.score for row in score_quality(documents, labels).collect()] == [
        score
    ] * 12
    assert score_quality(corpus(spark, []), labels).isEmpty()
