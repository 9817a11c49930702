"""Tests for reports, using small synthetic datasets whose results can be verified by hand."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from cupel.plans.silver import to_applications
from cupel.reports import (
    audits,
    drift,
    duplicates,
    linkage,
    organizations,
    profile,
    trends,
    usage,
    users,
    zones,
)
from cupel.sources.landing import RECORDS, RESPONSES, TRIPS
from tests.support import (
    make_applications,
    assert_same_rows,
    make_landing_df,
    make_record,
    tuples,
)


def test_active_user_window_is_exactly_30_days(spark):
    days = {
        offset: str(date(2025, 1, 1) + timedelta(offset)) for offset in (0, 29, 30, 90)
    }
    emails = {0: "a", 29: "b", 30: None, 90: "a"}
    rows = [
        {"email": emails[offset], "application_name": day, "created_on": day}
        for offset, day in days.items()
    ]
    assert tuples(trends.extend_daily_trend(make_applications(spark, rows))) == [
        (days[0], 1, 1, 1, 1, 1),
        (days[29], 1, 1, 2, 2, 1),
        (days[30], 1, 2, 3, 1, 0),
        (days[90], 1, 1, 4, 1, 0),
    ]


def test_monthly_growth_uses_local_time_zone_and_is_null_after_gap(spark):
    timestamps = [
        "2025-01-31 18:29:59",
        "2025-01-31 18:30:00",
        "2025-02-02",
        "2025-04-01",
    ]
    assert tuples(
        trends.measure_monthly_growth(
            make_applications(spark, [{"created_on": ts} for ts in timestamps])
        )
    ) == [
        (None, "2025-01", 1, 1, 0, None),
        (None, "2025-02", 2, 2, 1, 1.0),
        (None, "2025-04", 1, 1, 0, None),
    ]


def test_cube_distinguishes_totals_from_null_groups_and_counts_distinct_users(spark):
    rows = [
        {"email": "a", "application_name": str(state), "state": state}
        for state in ("S", None)
    ]
    cube_df = usage.build_cube(make_applications(spark, rows)).filter(
        "rolled_up IN (3, 7)"
    )
    assert tuples(cube_df.drop("service_domain", "usage_channel")) == [
        (3, "S", 1, 1, 0),
        (3, None, 1, 1, 0),
        (7, None, 2, 1, 0),
    ]


def test_cube_counts_distinct_members_in_every_grouping_set(spark):
    rng = random.Random(1)
    rows = [
        {"application_name": str(i)}
        | {
            name: rng.choice([None, "", "a", "A"])
            for name in (*usage.CUBE_DIMENSIONS, "email", "org_name")
        }
        for i in range(120)
    ]
    groups = defaultdict(list)
    for row in rows:
        for grouping_id in range(8):
            cell = [
                None if grouping_id & (4 >> i) else row[name]
                for i, name in enumerate(usage.CUBE_DIMENSIONS)
            ]
            groups[grouping_id, *cell].append(row)
    expected = [
        (
            *key,
            len(group),
            *(
                len({row[name] for row in group} - {None})
                for name in ("email", "org_name")
            ),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(usage.build_cube(make_applications(spark, rows)), expected)


def test_reports_totals_for_empty_input(spark):
    empty_df = make_applications(spark, [])
    assert tuples(organizations.roll_up_geography(empty_df)) == [
        ("all", None, None, 0, 0, 0, 0)
    ]
    assert tuples(profile.profile_columns(empty_df.select("email"))) == [
        ("email", 1, "string", 0, 0, 0, 0, None)
    ]


def test_entity_resolution_merges_misspellings_but_not_short_names_or_across_cities(
    spark,
):
    names = ["Hill School", "Hill School", "Hill Schoo", "HILL SCHO", "Ace", "Axe"]
    rows = [
        *({"org_name": name, "city": "X"} for name in names),
        {"org_name": "Mill School", "city": "Y"},
    ]
    summary_df = linkage.summarize_resolved_organizations(
        make_applications(spark, rows)
    )
    assert tuples(summary_df.select("org_name", "spellings", "total_applications")) == [
        ("Ace", 1, 1),
        ("Axe", 1, 1),
        ("Hill School", 3, 4),
        ("Mill School", 1, 1),
    ]


def test_group_migrations_count_only_applied_updates(spark):
    existing = [
        make_record(seq, email=email, state="S", updated_on="2025-02-01")
        for seq, email in enumerate(["a", None])
    ]
    updates = [
        make_record(1, email="a", state="too old", updated_on="2025-01-01"),
        make_record(2, email=None, state="overtaken", updated_on="2025-02-01"),
        make_record(3, email=None, state=None, updated_on="2025-02-01"),
        make_record(4, email="new", state="T"),
    ]
    migrations_df = drift.count_group_migrations(
        to_applications(make_landing_df(spark, RECORDS, existing)),
        make_landing_df(spark, RECORDS, updates),
    )
    assert_same_rows(migrations_df, [("state", "S", None, 1)])


def test_duplicate_reports_pick_latest_version_and_list_conflicting_fields(spark):
    versions = [
        make_record(1, state="A", updated_on="2025-02-01T05:30:00+05:30"),
        make_record(2, state="", updated_on="2025-02-01"),
        make_record(3, org_name="O", created_on="2025-01-01T00:00:00Z"),
        make_record(4, email="alone"),
    ]
    records_df = make_landing_df(spark, RECORDS, versions)
    latest_df = duplicates.pick_latest_versions(records_df)
    assert tuples(latest_df.select("seq", "state", "copies")) == [
        (2, "", 3),
        (4, None, 1),
    ]
    assert [row[3:] for row in tuples(duplicates.find_conflicts(records_df))] == [
        (3, 1, "org_name,state")
    ]


def test_master_record_uses_latest_non_empty_value_per_field(spark):
    rows = [
        {
            "org_name": "O",
            "state": "Old",
            "city": "C",
            "updated_on": "2025-01-01",
            "created_on": "2024-05-01",
        },
        {
            "org_name": "O",
            "state": "New",
            "city": "",
            "updated_on": "2025-01-02",
            "is_startup": False,
        },
        {
            "org_name": "O",
            "state": "Undated",
            "gst": "NA",
            "is_startup": True,
            "created_on": None,
        },
        {"org_name": ""},
    ]
    assert tuples(
        organizations.build_master_records(make_applications(spark, rows))
    ) == [("O", None, None, "New", "C", None, "NA", False, datetime(2024, 5, 1), 3)]


def test_conversion_requires_later_non_hackathon_application_and_retention_counts_distinct_users(
    spark,
):
    events = [
        ("a", "01-31", True),
        ("a", "03-01", False),
        ("a", "03-02", False),
        ("b", "01-01", False),
    ]
    events += [("b", "01-01", True), ("c", "02-01", False)]
    rows = [
        {"email": email, "application_name": str(i), "created_on": f"2025-{day}"}
        | {"hackathon_details": '{"name": "H"}' if is_hackathon else None}
        for i, (email, day, is_hackathon) in enumerate(events)
    ]
    assert tuples(
        users.measure_hackathon_conversion(make_applications(spark, rows))
    ) == [("H", 2, 2, 1, 0.5)]
    assert tuples(users.measure_retention(make_applications(spark, rows))) == [
        ("2025-01", 0, 2, 2, 1.0),
        ("2025-01", 2, 1, 2, 0.5),
        ("2025-02", 0, 1, 1, 1.0),
    ]


def test_spike_baseline_window_is_exactly_28_days(spark):
    days = (
        ["2025-01-01"] * 28 + ["2025-01-29"] * 3 + ["2025-01-30"] * 2 + ["2025-06-01"]
    )
    assert tuples(
        trends.find_volume_spikes(
            make_applications(spark, [{"created_on": day} for day in days])
        )
    ) == [
        (None, "2025-01-01", 28, 28, 0.0),
        (None, "2025-01-30", 2, 2, 3 / 28),
    ]


def test_duplicate_response_body_is_counted_in_hour_of_redelivery(spark):
    responses = [
        (1, 200, "[{}, {}]"),
        (1, 500, "[{}]"),
        (2, 200, "[{}, {}]"),
        (2, 200, "[{}]"),
        (2, 200, "["),
    ]
    rows = [
        {
            "response_id": response_id,
            "fetched_at": datetime(2025, 7, 1, hour, 30),
            "status_code": status,
            "body": body,
        }
        for response_id, (hour, status, body) in enumerate(responses)
    ]
    assert tuples(audits.audit_deliveries(make_landing_df(spark, RESPONSES, rows))) == [
        (datetime(2025, 7, 1, 1), 2, 1, 0, 1, 2, 0, 0),
        (datetime(2025, 7, 1, 2), 3, 0, 1, 2, 3, 1, 2),
    ]


def test_audits_report_values_dropped_by_silver_and_category_spelling_variants(spark):
    org = '{"pincode": 1, "is_startup": "true", "City": "X", "fax": null, "state": "S"}'
    audit_df = audits.audit_nested_fields(
        make_landing_df(
            spark, RECORDS, [make_record(1, org=org, application_details=None)]
        )
    )
    treatments = {
        "pincode": "as_text",
        "is_startup": "nulled",
        "City": "miscased",
        "fax": "ignored",
        "state": "kept",
    }
    assert dict(tuples(audit_df.select("field_name", "treatment"))) == treatments
    variants_df = make_applications(
        spark, [{"state": state} for state in ("Goa", "Goa", "GOA ", "Kerala", " ", "")]
    )
    assert tuples(audits.find_category_spellings(variants_df)) == [
        ("state", "GOA ", "Goa", 1)
    ]


def test_fare_audit_assigns_one_finding_per_trip_and_flags_duplicates(spark):
    start = datetime(2025, 1, 1)
    valid_trip = {
        "pickup_time": start,
        "dropoff_time": start + timedelta(hours=3),
        "trip_distance": 1.0,
        "fare_amount": 5.0,
    }
    overrides = [
        {},
        {},
        {"fare_amount": -1.0, "trip_distance": 0.0},
        {"dropoff_time": start + timedelta(hours=4)},
    ]
    assert tuples(
        zones.audit_fares(
            make_landing_df(
                spark, TRIPS, [valid_trip | override for override in overrides]
            )
        )
    ) == [
        (None, "meter_left_running", 1, 5.0),
        (None, "repeated", 1, 5.0),
        (None, "sound", 1, 5.0),
        (None, "unpaid", 1, -1.0),
    ]
