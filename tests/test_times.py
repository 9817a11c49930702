from datetime import UTC, datetime, timedelta

from cupel.functions import times
from tests.support import evaluate

PARSEABLE_TIMESTAMPS = {
    "2024-03-05": datetime(2024, 3, 5),
    "  2024-03-05 10:11:12 ": datetime(2024, 3, 5, 10, 11, 12),
    "2024-03-05T10:11:12.123456789": datetime(2024, 3, 5, 10, 11, 12, 123456),
    "2024-03-05T10:11:12.5Z": datetime(2024, 3, 5, 10, 11, 12, 500000),
    "2024-03-01T02:00:00+05:30": datetime(2024, 2, 29, 20, 30),
    "2024-12-31 23:00:00-01:00": datetime(2025, 1, 1),
    "1970-01-01T00:00:00+05:30": datetime(1969, 12, 31, 18, 30),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "0001-01-01": datetime(1, 1, 1),
}
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    " ",
    "N/A",
    "now",
    "05/03/2024",
    "05-03-2024",
    "1709634672",
    "2024",
    "2024-02-30",
]
UNPARSEABLE_TIMESTAMPS += [
    "2023-02-29",
    "0000-00-00 00:00:00",
    "0000-01-01",
    "2024-03-05 24:00:00",
    "2024-03-05 10:11:12 x",
]


def test_iso_timestamps_are_parsed_to_utc(spark):
    assert evaluate(spark, times.parse_time, PARSEABLE_TIMESTAMPS) == list(
        PARSEABLE_TIMESTAMPS.values()
    )


def test_unparseable_timestamps_return_null(spark):
    assert evaluate(spark, times.parse_time, UNPARSEABLE_TIMESTAMPS) == [None] * len(
        UNPARSEABLE_TIMESTAMPS
    )


def test_month_index_supports_subtraction_and_formatting(spark):
    def format_previous_month(date_col):
        return times.format_month_index(
            times.to_month_index(times.parse_time(date_col)) - 1
        )

    dates = ["2025-01-31", "2024-12-01", "0987-06-05"]
    assert evaluate(spark, format_previous_month, dates) == [
        "2024-12",
        "2024-11",
        "0987-05",
    ]


def test_utc_now_is_current_and_constant_across_tasks(spark):
    [(now,)] = (
        spark.range(100, numPartitions=8).select(times.utc_now()).distinct().collect()
    )
    assert abs(datetime.now(UTC).replace(tzinfo=None) - now) < timedelta(minutes=5)
