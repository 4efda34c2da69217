"""Test reports against hand-calculated results on small synthetic tables."""

from datetime import date, datetime
from math import inf, log, nan, sqrt

import pytest
from pytest import approx

from tallywheel.cli import jobs
from tests.awkward_tables import timestamp_at
from tests.support import collect_sorted_rows, write_raw_tables

# Hour offsets from midnight on Tuesday, 1 March 2011.
WEDNESDAY, SATURDAY, A_YEAR = 24, 4 * 24, 366 * 24


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda job, **tables: collect_sorted_rows(
        jobs()[job](spark, write_raw_tables(tmp_path_factory.mktemp("in"), **tables))
    )


def trips(counts_by_hour, location_id=1):
    timestamps = [
        timestamp_at(hour, 30)
        for hour, count in counts_by_hour.items()
        for _ in range(count)
    ]
    return [
        (trip_id, timestamp, 1, location_id)
        for trip_id, timestamp in enumerate(timestamps, 1)
    ]


def weather(conditions, temperatures=None):
    temperature_by_hour = dict.fromkeys(conditions, 1.0) | (temperatures or {})
    return [
        (hour, timestamp_at(hour), condition, temperature_by_hour[hour], 1.0, 1.0, 1.0)
        for hour, condition in conditions.items()
    ]


def make_passenger_row(
    sex=0, age=0.0, family_size=0, fare=0.0, class_flags=(0, 0, 1), survived=0
):
    return sex, age, family_size, fare, *class_flags, survived


def test_demand_histogram_bin_edges(run):
    rows = run("demand_histogram", direct_trips=trips({0: 1, 1: 2, 2: 3, 3: 101}))
    assert len(rows) == 100
    nonempty_bins = [row for row in rows if row[-1]]
    assert nonempty_bins[4:] == [
        ("raw", 1, 1, 3, 2),
        ("raw", 2, 3, 5, 1),
        ("raw", 50, 99, 101, 1),
    ]
    assert [row[1] for row in nonempty_bins[:4]] == [1, 6, 9, 50]
    assert (nonempty_bins[0][2], nonempty_bins[3][3]) == approx((log(2), log(102)))


def test_histogram_centers_constant_demand_in_expanded_range(run):
    [_, raw_bin] = [
        row
        for row in run("demand_histogram", direct_trips=trips({0: 4, 1: 4}))
        if row[-1]
    ]
    assert raw_bin == ("raw", 26, approx(4), approx(4.02), 2)


def test_histogram_by_survival_uses_same_bins_for_both_classes(run):
    age_outcomes = [(-10.0, 0), (-9.0, 1), (10.0, 1), (10.0, 1), (nan, 0), (99.0, 2)]
    rows = run(
        "histogram_by_survival",
        passengers=[
            make_passenger_row(age=age, fare=None, survived=outcome)
            for age, outcome in age_outcomes
        ],
    )
    assert len(rows) == 40
    assert [row for row in rows if any(row[-2:])] == [
        ("age", 1, -10, -9, 1, 0),
        ("age", 2, -9, -8, 0, 1),
        ("age", 20, 9, 10, 0, 2),
        ("family_size", 11, approx(0), approx(0.05), 2, 3),
    ]


def test_demand_correlations_use_pairwise_complete_rows(run):
    readings = weather({0: "clear", 1: "clear"}, {0: 9.0, 1: 5.0})
    rows = run(
        "demand_correlations", direct_trips=trips({0: 1, 1: 3, 2: 2}), weather=readings
    )
    correlations = {
        col_a: stats for col_a, col_b, *stats in rows if col_b == "total_count"
    }
    assert len(rows) == 169
    assert correlations["hour"] == [3, approx(0.5)]
    assert correlations["temperature_c"] == [2, approx(-1)]
    assert correlations["total_count"] == [3, approx(1)]
    assert (correlations["humidity"], correlations["year"]) == ([2, None], [3, None])


def test_passenger_correlations_skip_non_finite_values(run):
    passengers = [
        make_passenger_row(0, 1.0, fare=inf, survived=1),
        make_passenger_row(1, 2.0, fare=nan),
        make_passenger_row(1, 3.0, fare=5.0),
    ]
    correlations = {
        (col_a, col_b): stats
        for col_a, col_b, *stats in run("passenger_correlations", passengers=passengers)
    }
    assert (
        correlations["sex", "survived"]
        == correlations["survived", "sex"]
        == [3, approx(-1)]
    )
    assert correlations["age", "sex"] == [3, approx(sqrt(3) / 2)]
    assert (
        correlations["fare", "age"],
        correlations["family_size", "family_size"],
    ) == ([1, None], [3, None])


def test_condition_summary_groups_by_exact_label_and_breaks_ties_by_name(run):
    conditions = {
        0: "clear",
        1: "clear",
        2: "clear",
        3: "clear",
        4: "Clear",
        5: "light_rain",
        6: None,
    }
    trip_rows = trips({0: 1, 1: 2, 2: 3, 3: 10, 4: 4, 5: 5, 6: 9, 7: 9})
    assert run(
        "condition_summary", direct_trips=trip_rows, weather=weather(conditions)
    ) == [
        ("Clear", 1, 4, 4, 2),
        ("clear", 4, 4, 2.5, 3),
        ("light_rain", 1, 5, 5, 1),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("mean_demand_by_hour", [(8, 4, 4), (9, 1, 7)]),
        ("mean_demand_by_month", [(date(2011, 3, 1), 4, 4), (date(2012, 3, 1), 1, 7)]),
        ("weekend_hour_profile", [(8, 3, 7), (9, 7, None)]),
        ("holiday_hour_profile", [(8, 4, 4), (9, 7, None)]),
    ],
)
def test_means_count_duplicate_holiday_dates_twice_and_exclude_empty_hours(
    run, job, expected
):
    holidays = [
        (1, date(2011, 3, 2), "Bell Day"),
        (2, date(2011, 3, 2), "Boat Day"),
        (3, date(2011, 3, 5), None),
    ]
    trip_rows = trips({8: 1, WEDNESDAY + 8: 4, SATURDAY + 8: 7, A_YEAR + 9: 7})
    assert run(job, direct_trips=trip_rows, holidays=holidays) == expected


def test_data_version_changes_omit_net_zero_changes(run):
    updates = [
        (1, 1, "direct", 1, timestamp_at(1), 1, 1),
        (2, 1, "direct", 2, timestamp_at(0), 1, 1),
        (4, 3, "direct", 3, timestamp_at(5), 1, 1),
        (3, 3, "direct", 3, timestamp_at(9), 1, 1),
        (5, 3, "Direct", 1, None, 1, 1),
        (0, 4, "direct", 3, None, 1, 1),
        (6, 4, "registered", 1, timestamp_at(0), 1, 1),
    ]
    original_trips = trips({0: 1, 1: 1, 2: 1})
    assert run(
        "data_version_changes",
        direct_trips=original_trips + original_trips[2:],
        trip_updates=updates,
    ) == [
        (3, timestamp_at(2), 2, 0),
        (3, timestamp_at(5), 0, 1),
        (4, timestamp_at(0), 1, 2),
        (4, timestamp_at(5), 1, 0),
    ]


def test_missing_hour_shifts_row_based_lags(run):
    # Only two hours have a 24-row lag. The gap shifts both, but only hour 25 gets a different count.
    trip_rows = trips(dict.fromkeys([*range(10), *range(11, 27)], 1) | {0: 2})
    assert run("location_lag_skew", direct_trips=trip_rows) == [
        (1, 1, 25, 1, 1),
        (1, 24, 2, 2, 1),
        (1, 168, 0, 0, 0),
    ]


def test_location_coverage_counts_only_hours_in_range(run):
    invalid_trips = [
        (1, None, 1, 1),
        (2, datetime(2013, 1, 1), 1, 2),
        (3, timestamp_at(0), 1, None),
    ]
    assert run(
        "location_coverage_audit",
        direct_trips=trips({0: 2, 4: 1}),
        registered_trips=invalid_trips,
    ) == [
        (1, 1, 2, 17_542, timestamp_at(0), timestamp_at(4), 3),
        (2, 1, 0, 17_544, None, None, None),
    ]


def test_lookup_fills_missing_hours_with_zero_within_history_and_null_outside(run):
    request_specs = {
        1: (timestamp_at(1, 59), 2.5),
        2: (timestamp_at(2), nan),
        3: (timestamp_at(168), 1.0),
        4: (timestamp_at(0), 1.0),
        5: (None, 1.0),
    }
    requests = [
        (request_id, timestamp_at(0), target_time, "snow", None, lag, lag)
        for request_id, (target_time, lag) in request_specs.items()
    ]
    assert run(
        "request_history_lookup",
        direct_trips=trips({0: 2, 5: 1}),
        prediction_requests=requests * 2,
    ) == [
        (1, timestamp_at(1), 2, None, 0.5, None),
        (2, timestamp_at(2), 0, None, None, None),
        (3, timestamp_at(168), None, 2, None, -1),
        (4, timestamp_at(0), None, None, None, None),
    ]


def test_request_validation_reports_each_invalid_field_once(run):
    requests = [
        (1, timestamp_at(0), timestamp_at(1, 7), "heavy_rain", None, 0.0, 1e300),
        (2, timestamp_at(0), None, "rain", True, -0.5, -inf),
        (3, timestamp_at(0), timestamp_at(1), None, True, nan, None),
    ]
    assert run("request_validation", prediction_requests=requests * 2) == [
        (2, "conditions", "unknown_condition"),
        (2, "lag_168h", "not_finite"),
        (2, "lag_1h", "negative"),
        (2, "target_time", "missing"),
        (3, "conditions", "missing"),
        (3, "lag_168h", "missing"),
        (3, "lag_1h", "not_finite"),
    ]


def test_class_report_scores_zero_for_class_with_no_predictions(run):
    # A 48-year-old woman in third class is exactly at the decision threshold, so all four are predicted to survive.
    passengers = [
        make_passenger_row(age=48.0, survived=outcome) for outcome in (1, 1, 1, 0, None)
    ]
    assert run("survival_class_report", passengers=passengers) == [
        ("died", 0, 0, 0, 1),
        ("macro", 0.375, 0.5, approx(3 / 7), 4),
        ("survived", 0.75, 1, approx(6 / 7), 3),
        ("weighted", 0.5625, 0.75, approx(9 / 14), 4),
    ]


def test_scaling_and_encoding_are_fitted_on_training_rows(run):
    # After the first week, Tuesday's hours 0 to 3 form the training set and hour 4 is the test set.
    conditions = {
        168: "clear",
        169: "heavy_rain",
        170: "light_rain",
        171: "Clear",
        172: "snow",
    }
    trip_rows = trips(dict.fromkeys(range(173), 1) | {171: 6})
    rows = run(
        "scaled_model_matrix", direct_trips=trip_rows, weather=weather(conditions)
    )
    _, split, hour, day_of_week, *_, lag_1h, _, one_hot_conditions = map(
        list, zip(*rows)
    )
    assert split == ["train"] * 4 + ["test"]
    assert hour == approx([(value - 1.5) / sqrt(1.25) for value in range(5)])
    assert (day_of_week, lag_1h) == ([0] * 5, [0, 0, 0, 0, 5])
    assert one_hot_conditions == [[0, 1, 0], [0, 0, 1], [0, 0, 1], [1, 0, 0], [0, 0, 0]]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "binary_column_check",
            [
                ("first_class", [1, 2], 2, False),
                ("second_class", [-1, 0, 1], 1, False),
                ("sex", [0, 1], 0, True),
                ("survived", [], 4, False),
                ("third_class", [0], 0, True),
            ],
        ),
        ("class_flag_check", [(4, 1, 2, 1, False)]),
        (
            "continuous_column_check",
            [
                ("age", 1, 3, 2, None),
                ("family_size", 2, 2, 2, [-1, 3]),
                ("fare", 0, 0, 0, None),
            ],
        ),
    ],
)
def test_passenger_column_checks(run, job, expected):
    passengers = [
        make_passenger_row(0, -0.5, 3, nan, (2, -1, 0), None),
        make_passenger_row(1, -0.0, -1, inf, (1, 1, 0), None),
        make_passenger_row(1, 0.0, -1, None, (None, 0, 0), None),
        make_passenger_row(1, 0.5, None, -inf, (1, 0, 0), None),
    ]
    assert run(job, passengers=passengers) == expected
