import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallywheel.functions import clock, demand, numeric
from tallywheel.operators.frames import create_small_df
from tests.support import settings


@pytest.fixture
def evaluate(spark):
    def run(expression, values, data_type):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(F.col("x"))).collect()]

    return run


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Asia/Kathmandu", "Pacific/Apia"]
)
def test_floor_to_hour_is_independent_of_session_time_zone(spark, evaluate, zone):
    timestamps = [
        datetime(2011, 3, 13, 2, 30),
        datetime(2011, 11, 6, 1, 59, 59, 999_999),
        datetime(2011, 12, 30, 12, 1),
        datetime(1969, 12, 31, 23, 30),
        datetime(1, 1, 1, 0, 5),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        floored = evaluate(clock.floor_to_hour, [*timestamps, None], "timestamp_ntz")
    assert floored == [
        *(ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps),
        None,
    ]


def test_new_years_day_uses_calendar_year_and_iso_week(evaluate):
    def build_calendar_struct(ts):
        return F.struct(*clock.calendar_columns(ts).values())

    assert evaluate(
        build_calendar_struct, [datetime(2012, 1, 1, 5)], "timestamp_ntz"
    ) == [(5, 1, 1, 2012, 52, 6, True)]


def test_time_of_day_uses_four_six_hour_buckets(evaluate):
    timestamps = [datetime(2011, 1, 1, hour) for hour in (0, 5, 6, 11, 12, 17, 18, 23)]
    buckets = evaluate(
        lambda ts: clock.day_part_columns(ts)["time_of_day"],
        timestamps,
        "timestamp_ntz",
    )
    assert buckets == [0, 0, 1, 1, 2, 2, 3, 3]


def test_hour_span_includes_leap_day():
    assert clock.HourSpan.of_years(2011, 2012).hours == 17_544


@pytest.mark.parametrize(
    ("day", "peaks"), [(7, [7, 8, 9, 17, 18, 19]), (8, [12, 13, 14, 15, 16])]
)
def test_peak_hours_differ_between_weekday_and_weekend(evaluate, day, peaks):
    flags = evaluate(
        demand.is_peak_hour,
        [datetime(2011, 1, day, hour) for hour in range(24)],
        "timestamp_ntz",
    )
    assert [hour for hour, flag in enumerate(flags) if flag] == peaks


def test_only_exact_rain_labels_are_merged(evaluate):
    labels = ["light_rain", "heavy_rain", "Light_rain", "clear ", None]
    assert evaluate(demand.merge_rain, labels, "string") == [
        "rain",
        "rain",
        "Light_rain",
        "clear ",
        None,
    ]


def test_counts_are_rounded_half_to_even_and_never_negative(evaluate):
    assert evaluate(
        numeric.whole_count, [-7.0, -0.4, 0.5, 1.5, 2.5, 2.51], "double"
    ) == [0, 0, 0, 2, 2, 3]


def test_sigmoid_is_numerically_stable_for_extreme_margins(evaluate):
    assert evaluate(
        numeric.sigmoid, [-1e308, -800.0, 0.0, 800.0, math.inf], "double"
    ) == [0, 0, 0.5, 1, 1]


def test_cross_entropy_is_finite_for_zero_probability(evaluate):
    losses = evaluate(
        lambda p: numeric.cross_entropy(F.lit(1), p), [0.0, 0.5], "double"
    )
    assert losses == pytest.approx([-math.log(1e-15), math.log(2)])


def test_non_finite_numbers_become_null(evaluate):
    values = [math.nan, math.inf, -math.inf, None, -1e308]
    assert evaluate(numeric.finite_or_null, values, "double") == [
        None,
        None,
        None,
        None,
        -1e308,
    ]
