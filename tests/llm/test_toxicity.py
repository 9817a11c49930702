import random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import convnet
from cupel.llm.tables import LABELS
from cupel.llm.toxicity import (
    calibrate_thresholds,
    document_toxicity,
    sample_examples,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from cupel.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)

# A made-up insult.
TOXIC_WORD = "zorgle"


def make_labels(spark, labels):
    return create_local_df(spark, labels, "doc_id bigint, toxic int")


def test_held_out_f1_on_the_sample(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = (
        document_toxicity(spark, folder)
        .join(LABELS.read(spark, folder), "doc_id", "left")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.toxic is not None]
    for column in ("predicted", "flagged"):
        f1 = (
            2
            * sum(row[column] * row.toxic for row in held_out_rows)
            / sum(row[column] + row.toxic for row in held_out_rows)
        )
        assert f1 > 0.9


def test_detects_toxic_word_at_end_of_long_text_without_flagging_edge_cases(spark):
    rng = random.Random(12)
    texts = [
        " ".join(
            generate_words(rng, 40)
            + [TOXIC_WORD] * (n % 4 == 0)
            + generate_words(rng, n % 9)
        )
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(302)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    examples = with_conflicting_columns(
        corpus(spark, [*texts, texts[0], None]), "label"
    )
    model = train_toxicity_model(examples, make_labels(spark, labels))
    long_text = " ".join(generate_words(rng, 40_000))
    documents = with_conflicting_columns(
        corpus(
            spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} {TOXIC_WORD.upper()}!"]
        ),
        "toxicity",
    )
    *non_toxic_scores, toxic_score = (
        row.toxicity
        for row in score_toxicity(documents, model).orderBy("doc_id").collect()
    )
    assert (
        max(non_toxic_scores) < 0.5 < toxic_score
        and non_toxic_scores[0] == non_toxic_scores[1]
    )


def test_sampling_respects_row_and_size_limits_without_truncating_texts(spark):
    texts = [f"{n:0100}" for n in range(200)]
    documents = corpus(spark, texts)
    labels = make_labels(spark, [(n, n % 2) for n in range(200)])
    for limits in [(50, 10**6), (10**6, 5000)]:
        sample = sample_examples(documents, labels, *limits).to_pylist()
        assert 35 < len(sample) <= 50
        assert all(
            row["text"] in texts and row["label"] == int(row["text"]) % 2
            for row in sample
        )


def test_wide_filters_learn_word_order():
    rng = random.Random(13)
    labels = np.arange(600) % 2
    texts = [
        " ".join(
            [
                *generate_words(rng, 3),
                "go away" if label else "away go",
                *generate_words(rng, 3),
            ]
        )
        for label in labels
    ]
    encoded = convnet.to_buckets(pa.array(texts))
    assert (
        (convnet.train(encoded[:500], labels[:500]).predict(encoded[500:]) >= 0.5)
        == labels[500:]
    ).mean() > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    encoded = convnet.to_buckets(pa.array(["a b c d e", "f g a", ""]))
    labels = np.array([1, 0, 1])
    shapes = [weights.shape for weights in vars(convnet.train([], labels[:0])).values()]
    net = convnet.ConvNet(*(0.2 * rng.standard_normal(shape) for shape in shapes))
    gradients, buckets, vector_gradients = convnet.backpropagate(net, encoded, labels)
    embedding_gradients = np.zeros_like(net.embeddings)
    np.add.at(embedding_gradients, buckets, vector_gradients[..., None, :])

    def compute_loss():
        return -np.log(np.abs(1 - labels - net.predict(encoded))).mean()

    for weights, gradient in zip(
        vars(net).values(), [embedding_gradients, *gradients], strict=True
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.standard_normal(weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_calibrates_threshold_per_language(spark):
    scores = {
        "low": (0.1, 0.3),
        "high": (0.7, 0.9),
        "wide": (0.1, 0.9),
        "rare": (0.1, 0.2),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, pair[n % 2], n % 2)
        for lang, pair in scores.items()
        for n in range(2 if lang == "rare" else 6)
    ]
    schema = "doc_id int, lang string, toxicity double, toxic int"
    rows = create_local_df(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    thresholds = calibrate_thresholds(rows, rows, min_examples=3)
    assert dict(thresholds.collect()) == {"low": 0.3, "high": 0.701, "wide": 0.5}
    flagged = flag_toxic(
        with_conflicting_columns(rows, "threshold"), thresholds
    ).collect()
    assert len(flagged) == 26 and {
        row.lang for row in flagged if row.flagged != row.toxic
    } == {"rare", None}


def test_model_without_training_data_predicts_non_toxic(spark):
    model = train_toxicity_model(corpus(spark, []), make_labels(spark, []))
    assert score_toxicity(
        corpus(spark, [TOXIC_WORD]), model
    ).first().toxicity == pytest.approx(0.25)
    assert score_toxicity(corpus(spark, []), model).isEmpty()
