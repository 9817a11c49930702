"""Check that estimates stay within their error bounds on inputs large enough to make the sketches approximate."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from cupel.reports import estimates
from tests.support import run_sql, tuples


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def assert_summaries_are_close(approx_df, folder):
    for approx, exact in zip(
        tuples(approx_df),
        tuples(run_sql(folder, "{{exact_gold_summaries}}")),
        strict=True,
    ):
        assert (
            approx[:3] == exact[:3]
            and is_close(approx[3], exact[3])
            and is_close(approx[4], exact[4])
        )


def assert_periods_are_close(approx_df, folder):
    for approx, exact in zip(
        tuples(approx_df),
        tuples(run_sql(folder, "{{exact_period_users}}")),
        strict=True,
    ):
        assert approx[:3] == exact[:3] and is_close(approx[3], exact[3])


def assert_heavy_users_are_listed(heavy_users_df, folder):
    assert tuples(heavy_users_df) == tuples(run_sql(folder, "{{exact_heavy_users}}"))


def assert_ranks_are_close(approx_df, fares_by_zone):
    rows = approx_df.collect()
    assert {row.pickup_zip: row.fares for row in rows} == {
        zone: len(fares) for zone, fares in fares_by_zone.items()
    }
    for row in rows:
        fares = sorted(fares_by_zone[row.pickup_zip])
        for column, quantile in estimates.FARE_QUANTILES.items():
            min_rank = bisect_left(fares, row[column]) + 1
            max_rank = bisect_right(fares, row[column])
            tolerance = 0.01 * len(fares) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(fares)
                <= max_rank + tolerance
            )


def assert_quantiles_are_close(approx_df, folder):
    sql = "SELECT pickup_zip, list(fare_amount) FROM taxi_trips WHERE isfinite(fare_amount) GROUP BY ALL"
    assert_ranks_are_close(approx_df, dict(tuples(run_sql(folder, sql))))


def test_approx_gold_summaries_are_within_tolerance(spark, awkward):
    assert_summaries_are_close(estimates.approx_gold_summaries(spark, awkward), awkward)


def test_approx_period_users_are_within_tolerance(spark, awkward):
    assert_periods_are_close(estimates.approx_period_users(spark, awkward), awkward)


def test_approx_heavy_users_match_exact_result(spark, awkward):
    assert_heavy_users_are_listed(estimates.approx_heavy_users(spark, awkward), awkward)


def test_approx_zone_fare_quantiles_are_within_tolerance(spark, awkward):
    assert_quantiles_are_close(
        estimates.approx_zone_fare_quantiles(spark, awkward), awkward
    )


def test_daily_sketches_stay_small_and_count_returning_users_once(spark):
    applications_df = spark.range(300_000).selectExpr(
        "string(id % 100003) AS email",
        "timestamp_ntz'2025-01-31' + make_dt_interval(id % 3) AS created_on",
    )
    sketches_df = estimates.sketch_days(applications_df)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000
    users_by_period = {
        row.period_label: row.approx_users
        for row in estimates.estimate_period_users(sketches_df).collect()
    }
    assert len(users_by_period) == 7 and all(
        is_close(user_count, 100_000) for user_count in users_by_period.values()
    )


def test_finds_heavy_users_in_long_tail_distribution(spark):
    email_expr = """
        CASE WHEN id % 200 = 0 THEN ' thin' WHEN id >= 99000 THEN 'last' WHEN id % 3 = 0 THEN '' ELSE string(id) END"""
    heavy_users_df = estimates.find_heavy_users(
        spark.range(100_000).selectExpr(f"{email_expr} AS email")
    )
    assert tuples(heavy_users_df) == [("last", 995, 100_000), ("thin", 500, 100_000)]


def test_large_zone_quantiles_are_within_tolerance(spark):
    trips_df = spark.range(60_000).selectExpr(
        "1L AS pickup_zip", "double(id * id % 7919) AS fare_amount"
    )
    assert_ranks_are_close(
        estimates.estimate_fare_quantiles(trips_df),
        {1: [n * n % 7919 for n in range(60_000)]},
    )
