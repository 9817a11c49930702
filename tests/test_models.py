"""Tests for model quality on held-out data and behavior with insufficient training data."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from cupel.models import domains, fares, forecast, interest, segments, suspicion, topics
from cupel.sources.landing import TRIPS
from tests.support import (
    make_applications,
    assert_matches_sql,
    assert_same_rows,
    make_landing_df,
    run_sql,
    tuples,
)


def assert_domains_beat_the_commonest_label(predictions, folder):
    holdout_sql = (
        "SELECT * EXCLUDE trains FROM ({{labelled_use_cases}}) WHERE NOT trains"
    )
    assert_matches_sql(predictions.drop("predicted_domain"), folder, holdout_sql)
    [(majority_label,)] = tuples(
        run_sql(
            folder,
            "SELECT mode(given_domain) FROM ({{labelled_use_cases}}) WHERE trains",
        )
    )
    labelled = predictions.toPandas().dropna(subset="given_domain")
    assert (labelled.given_domain == labelled.predicted_domain).mean() > (
        labelled.given_domain == majority_label
    ).mean() + 0.3


def assert_interest_is_ranked_well(scores, folder):
    assert_matches_sql(scores.drop("probability"), folder, "{{held_out_interest}}")
    rows = scores.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    positives, negatives = (
        np.array([row.probability for row in rows if row.interested is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    assert interest.area_under_roc(scores) == pytest.approx(auc, abs=0.01)


def assert_fares_beat_the_mean(predictions, folder):
    assert_matches_sql(
        predictions.drop("predicted_fare"),
        folder,
        "{{usable_trips}} AND day(pickup_time) % 5 = 0",
    )
    mean_fare = (
        run_sql(folder, "{{usable_trips}} AND day(pickup_time) % 5 != 0")
        .to_pandas()
        .fare_amount.mean()
    )
    trips = predictions.select("fare_amount", "predicted_fare").toPandas()
    assert np.isfinite(trips.predicted_fare).all()
    assert (trips.fare_amount - trips.predicted_fare).abs().sum() <= 0.35 * (
        trips.fare_amount - mean_fare
    ).abs().sum()


def assert_forecast_beats_the_naive_one(predictions, folder, ratio=1.0):
    assert_matches_sql(
        predictions.drop("forecast"),
        folder,
        "SELECT * EXCLUDE naive FROM ({{naive_forecast}})",
    )
    predicted = predictions.toPandas()
    baseline = run_sql(folder, "{{naive_forecast}}").to_pandas()
    assert (predicted.forecast >= 0).all()
    assert (predicted.forecast - predicted.actual).abs().sum() <= ratio * (
        baseline.naive - baseline.actual
    ).abs().sum()


def assert_segments_are_tight_and_ordered(assigned, folder):
    named_orgs_sql = (
        "SELECT * FROM ({{gold_organization_summary}}) WHERE org_name != ''"
    )
    assert_matches_sql(assigned.drop("segment"), folder, named_orgs_sql)
    organizations = assigned.toPandas()
    features = np.log1p(organizations[list(segments.MEASURES)].to_numpy())
    labels = organizations.segment.to_numpy()
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("query", "check"),
    [
        (domains.service_domain_classifier, assert_domains_beat_the_commonest_label),
        (interest.api_interest_model, assert_interest_is_ranked_well),
        (fares.fare_model, assert_fares_beat_the_mean),
        (forecast.daily_application_forecast, assert_forecast_beats_the_naive_one),
        (segments.organization_segments, assert_segments_are_tight_and_ordered),
    ],
)
def test_held_out_quality(spark, data_root, query, check):
    folder = str(data_root / "sf0.01")
    check(query(spark, folder), folder)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            domains.service_domain_classifier,
            "SELECT * EXCLUDE trains FROM ({{labelled_use_cases}}) WHERE NOT trains",
        ),
        (interest.api_interest_model, "{{held_out_interest}}"),
        (fares.fare_model, "{{usable_trips}} AND day(pickup_time) % 5 = 0"),
        (
            forecast.daily_application_forecast,
            "SELECT * EXCLUDE naive FROM ({{naive_forecast}})",
        ),
        (
            segments.organization_segments,
            "SELECT * FROM ({{gold_organization_summary}}) WHERE org_name != ''",
        ),
    ],
    ids=["domains", "interest", "fares", "forecast", "segments"],
)
def test_scores_all_edge_case_rows(spark, awkward, query, statement):
    scored_df = query(spark, awkward)
    score_col = scored_df.columns[-1]
    assert_matches_sql(
        scored_df.dropna(subset=score_col).drop(score_col), awkward, statement
    )


def make_trip(day, miles, minutes, fare):
    start = datetime(2025, 1, day, 12)
    end = start + timedelta(minutes=minutes)
    return {
        "pickup_time": start,
        "dropoff_time": end,
        "trip_distance": miles,
        "fare_amount": fare,
    }


def test_predictions_are_null_without_training_rows(spark, warehouse):
    holdout_df = make_applications(
        spark,
        [
            {
                "created_on": "2025-06-03",
                "use_case": "crops",
                "service_domain": "Farming",
            }
        ],
    )
    assert domains.run_domain_classifier(holdout_df, warehouse) is None
    assert interest.run_interest_model(holdout_df, warehouse) is None
    assert (
        fares.run_fare_model(
            make_landing_df(spark, TRIPS, [make_trip(5, 1.0, 5, 9.0)]), warehouse
        )
        is None
    )
    topics.run_topic_model(holdout_df, warehouse)
    for table in (domains.PREDICTIONS, interest.SCORES, fares.PREDICTIONS, topics.TAGS):
        assert [row[-1] for row in warehouse.read(table).collect()] == [None]
    forecast.run_forecast(holdout_df, warehouse)
    segments.run_segmentation(holdout_df, warehouse)
    assert set(
        warehouse.row_counts(
            [forecast.FORECAST, segments.SEGMENTS, segments.CENTRES]
        ).values()
    ) == {0}


def test_models_train_on_single_row_without_label_leakage(spark, warehouse):
    label_col = "is_interested_in_api_integration"
    train_row = {
        "use_case": "?",
        "service_domain": " Health",
        "org_name": "O",
        label_col: False,
    }
    holdout_row = {
        "use_case": "crops",
        "service_domain": "Farming",
        "org_type": "New",
        label_col: True,
    }
    applications_df = make_applications(
        spark, [train_row, holdout_row | {"created_on": "2025-04-01"}]
    )
    assert domains.run_domain_classifier(applications_df, warehouse) == 0
    assert warehouse.read(domains.PREDICTIONS).first().predicted_domain == "health"
    interest.run_interest_model(applications_df, warehouse)
    assert warehouse.read(interest.SCORES).first().probability == pytest.approx(0)
    trips_df = make_landing_df(
        spark, TRIPS, [make_trip(1, 1.0, 5, 9.0), make_trip(5, 1e300, 5, 100.0)]
    )
    assert fares.run_fare_model(trips_df, warehouse) == pytest.approx(91)
    segments.run_segmentation(applications_df, warehouse)
    assert tuples(warehouse.read(segments.SEGMENTS)) == [("O", 1, 1, 1, 0)]


def test_fare_model_is_robust_to_fare_outliers(spark, warehouse):
    valid_trips = [
        make_trip(day, float(miles), day, 3 + 2 * miles + 0.3 * day)
        for day in range(1, 31)
        for miles in range(1, 9)
    ]
    assert (
        fares.run_fare_model(
            make_landing_df(
                spark, TRIPS, valid_trips + [make_trip(2, 1.0, 2, 150.0)] * 3
            ),
            warehouse,
        )
        < 0.2
    )


def test_fare_model_is_robust_to_extreme_outliers_and_extrapolates_to_long_trips(
    spark, warehouse
):
    valid_trips = [
        make_trip(day, float(miles), day, 3 + 2 * miles + 0.3 * day)
        for day in range(1, 5)
        for miles in range(1, 60)
    ]
    outliers = [
        make_trip(1, 1e300, 5, 9.0),
        make_trip(1, 90_000.0, 5, 9.0),
        make_trip(1, 2.0, 5, 1e300),
    ]
    long_trips = [make_trip(5, miles, 10, 1.0) for miles in (300.0, 900.0, 1.7e308)]
    fares.run_fare_model(
        make_landing_df(spark, TRIPS, valid_trips + outliers + long_trips), warehouse
    )
    *predicted_fares, max_fare = sorted(
        row.predicted_fare for row in warehouse.read(fares.PREDICTIONS).collect()
    )
    assert predicted_fares == pytest.approx([606, 1806], rel=0.05) and np.isfinite(
        max_fare
    )


def test_domain_classifier_handles_300_classes(spark, warehouse):
    rows = [
        {
            "service_domain": f"d{n}",
            "use_case": f"an app about topic{n}",
            "created_on": day,
        }
        for n in range(300)
        for day in [*["2025-01-01"] * (1 + n % 3), "2025-05-01"]
    ]
    assert domains.run_domain_classifier(make_applications(spark, rows), warehouse) == 1


def test_forecast_beats_naive_baseline_by_ten_percent_with_long_history(
    spark, data_root
):
    folder = str(data_root / "sf0.1")
    assert_forecast_beats_the_naive_one(
        forecast.daily_application_forecast(spark, folder), folder, 0.9
    )


def test_forecast_preserves_weekly_seasonality_and_ignores_spike():
    weekly_pattern = [10, 100, 100, 100, 100, 100, 20]
    daily_totals = {day: weekly_pattern[day % 7] for day in range(-200, 0)} | {-3: 5000}
    assert forecast.forecast_week(daily_totals) == pytest.approx(weekly_pattern)


def test_topic_model_recovers_co_occurring_topics(spark, warehouse):
    rng = random.Random(7)
    vocabularies = [
        "crops soil seeds harvest pests",
        "loans savings ledger audit deposits",
        "पाठ छात्र शिक्षक परीक्षा किताब",
    ]
    phrases = ["cheap phones", "rural branches", "night shifts"]
    rows = [{"email": "none", "use_case": "the ???"}]
    expected = [("none", None, None)]
    for i in range(600):
        vocabulary = rng.choice(vocabularies).split()
        phrase = rng.choice(phrases).split()
        sampled_terms = rng.choices(vocabulary, k=4)
        rows.append(
            {
                "email": str(i),
                "use_case": " ".join(
                    ["For the", *sampled_terms, f"n{i}", "on", *phrase]
                ),
            }
        )
        expected += [
            (str(i), sorted(vocabulary), len(set(sampled_terms))),
            (str(i), sorted(phrase), 2),
        ]
    topics.run_topic_model(make_applications(spark, rows), warehouse)
    tags = tuples(
        warehouse.read(topics.TAGS).select("email", "topic_terms", "matched_terms")
    )
    assert_same_rows(
        [
            (email, terms and sorted(terms.split(", ")), count)
            for email, terms, count in tags
        ],
        expected,
    )


def test_topic_model_recovers_hundreds_of_topics_from_large_vocabulary(
    spark, warehouse
):
    rng = random.Random(9)
    expected_topics = {
        frozenset(f"t{topic}x{term}" for term in range(5)) for topic in range(300)
    }
    term_samples = [
        rng.sample(topic, 4) for topic in sorted(map(sorted, expected_topics)) * 20
    ]
    texts = [" ".join(["app", *terms, f"n{i}"]) for i, terms in enumerate(term_samples)]
    topics.run_topic_model(
        make_applications(spark, [{"use_case": text} for text in texts]), warehouse
    )
    actual_topics = (
        warehouse.read(topics.THEMES).toPandas().groupby("topic").term.agg(frozenset)
    )
    assert set(actual_topics) == expected_topics


def test_no_single_topic_dominates(spark, data_root):
    tags = tuples(topics.use_case_topics(spark, str(data_root / "sf0.01")))
    application_keys = {tag[:3] for tag in tags}
    topic_counts = Counter(tag[3] for tag in tags)
    assert topic_counts.pop(None) < 0.1 * len(application_keys)
    assert len(topic_counts) > 10 and max(topic_counts.values()) < 0.5 * len(
        application_keys
    )


def test_flags_bots_and_throwaway_accounts_but_not_legitimate_users(spark):
    org_fields = {"org_name": "Hill School"}
    bot_rows = [
        {
            "email": "script",
            "application_name": f"app-{n}",
            "created_on": f"2025-01-01 10:00:{n:02}",
            **org_fields,
        }
        for n in range(30)
    ]
    throwaway_rows = [
        {
            "email": "throwaway",
            "application_name": name,
            "org_name": "NA",
            "created_on": f"2025-01-0{day}",
        }
        for day, name in enumerate(["test", "Demo 2", ""], start=1)
    ]
    legitimate_rows = [
        {
            "email": "person",
            "application_name": name,
            "use_case": name * 3,
            "created_on": f"2025-0{month}-01",
            **org_fields,
        }
        for month, name in enumerate(["Reader", "Tutor", "पाठक"], start=1)
    ]
    scored_df = suspicion.score_accounts(
        make_applications(
            spark, [*bot_rows, *throwaway_rows, *legitimate_rows, {"email": None}]
        )
    )
    assert tuples(scored_df.select("email", "suspicious", "reasons")) == [
        ("person", False, ""),
        ("script", True, "bursts,regular_gaps,numbered_names,empty_forms"),
        ("throwaway", True, "throwaway_names,empty_forms"),
    ]


def test_flags_slow_fixed_interval_bot_but_not_developer_with_key_per_environment(
    spark,
):
    rng = random.Random(10)

    def make_row(email, name, offset_minutes, key="key"):
        created_on = str(datetime(2025, 1, 1) + timedelta(minutes=offset_minutes))
        fields = {"application_name": name, "use_case": name, "org_name": "Hill School"}
        return {"email": email, "api_key_name": key, "created_on": created_on, **fields}

    names = ["".join(rng.choices("ghijklmnop", k=12)) for _ in range(500)]
    bot_rows = [make_row("script", name, 5 * i) for i, name in enumerate(names)]
    agency_rows = [make_row("agency", name, rng.uniform(0, 100_000)) for name in names]
    developer_rows = [
        make_row("developer", "Reader", i, key)
        for i, key in enumerate(["dev", "qa", "staging", "prod"])
    ]
    scored_df = suspicion.score_accounts(
        make_applications(spark, [*bot_rows, *agency_rows, *developer_rows])
    )
    assert tuples(
        scored_df.select("email", "total_applications", "suspicious", "reasons")
    ) == [
        ("agency", 500, False, ""),
        ("developer", 4, False, ""),
        ("script", 500, True, "regular_gaps"),
    ]
