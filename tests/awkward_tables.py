"""Small raw tables covering edge cases. All rows, including the malformed lines, are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

START = datetime(2011, 3, 1)
HOURS = 24 * 20
# DST transitions in America/New_York: the first hour does not exist and the second is ambiguous.
DST_SKIPPED_HOUR = datetime(2011, 3, 13, 2)
DST_REPEATED_HOUR = datetime(2011, 11, 6, 1)
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
INT_MAX = 2**31 - 1


def timestamp_at(hour, minute=0):
    return START + timedelta(hours=hour, minutes=minute)


def _trips(seed, count):
    rng = random.Random(seed)
    active_hours = [hour for hour in range(HOURS) if hour % 37 != 5]
    timestamps = sorted(
        timestamp_at(rng.choice(active_hours), rng.randrange(60)) for _ in range(count)
    )
    base_rows = [
        (n, ts, rng.randrange(9), rng.choice([1, 1, 1, 1, 2, 2, 3]))
        for n, ts in enumerate(timestamps, 1)
    ]
    return [
        *base_rows,
        *[base_rows[10]] * 40,
        *[(70_000 * n, *base_rows[20][1:]) for n in range(1, 30)],
        (5001, None, None, None),
        (5002, None, None, None),
        (5003, None, 4, 77),
        (5004, timestamp_at(3), None, None),
        (5005, DST_SKIPPED_HOUR + timedelta(minutes=30), 1, 1),
        (
            5006,
            DST_REPEATED_HOUR + timedelta(minutes=59, seconds=59, microseconds=999_999),
            1,
            4,
        ),
        (5007, datetime(2011, 1, 1), 1, 5),
        (5008, datetime(2012, 12, 31, 23, 59, 59), 1, 5),
        (5009, datetime(2012, 1, 1, 12), 1, -6),
        (5010, datetime(2013, 1, 1), 1, 78),
        (-1, datetime(1969, 12, 31, 23, 30), 1, 78),
        (LONG_MIN, timestamp_at(seed), 1, 1),
        (LONG_MAX, datetime(2010, 12, 31, 23, 59), 1, 1),
    ]


def _updates():
    return [
        (1, 1, "registered", 1, timestamp_at(100, 5), 1, 2),
        (1, 1, "registered", 1, timestamp_at(100, 5), 1, 2),
        (2, 1, "direct", 11, timestamp_at(7), 2, 9),
        (3, 5, "direct", 12, timestamp_at(8), 2, 1),
        (9, 1, "direct", 12, timestamp_at(9), 2, 2),
        (4, 2, "registered", 13, timestamp_at(10), 2, 1),
        (5, 2, "registered", 13, None, 2, 1),
        (6, 5, "registered", 13, timestamp_at(11), None, None),
        (7, 1, "registered", 9000, timestamp_at(5), 3, 3),
        (8, 2, "registered", 9000, timestamp_at(42), 3, 3),
        (10, 2, "registered", 5001, timestamp_at(12), 3, 3),
        (11, 2, "registered", 5006, None, 1, 4),
        (12, 2, "direct", 5006, timestamp_at(13), 1, 1),
        (13, 1, "registered", 5007, datetime(2011, 1, 1, 0, 30), 1, 5),
        (14, 3, "Direct", 2, timestamp_at(1), 1, 1),
        (15, 3, "registered ", 2, timestamp_at(1), 1, 1),
        (16, 5, "workshop", 1, timestamp_at(1), 1, 1),
    ]


def _weather():
    rng = random.Random(3)
    labels = ["clear"] * 6 + ["clouds"] * 3 + ["light_rain", "heavy_rain"]
    base_rows = [
        (
            timestamp_at(hour),
            rng.choice(labels),
            rng.randrange(-50, 200) / 10,
            5.0,
            float(rng.randrange(100)),
            hour % 13 / 2,
        )
        for hour in range(HOURS)
        if hour % 53 != 7
    ]
    edge_case_labels = [
        "Clear",
        " clear ",
        "",
        None,
        "rain",
        'a "gusty", wet\\day',
        "two\nlines",
        "cr\r\nlf",
        "晴れ",
        "#1",
    ]
    rows = [
        *base_rows,
        *[
            (timestamp_at(200 + n), label, 1.0, 5.0, 50.0, 3.0)
            for n, label in enumerate(edge_case_labels)
        ],
        base_rows[250],
        (timestamp_at(260), "heavy_rain", None, 5.0, 50.0, 3.0),
        (timestamp_at(260), "light_rain", -40.0, 5.0, 50.0, 3.0),
        (timestamp_at(260), "heavy_rain", 40.0, 5.0, 50.0, 3.0),
        (timestamp_at(270), "clear", nan, inf, -inf, 1e-7),
        (timestamp_at(HOURS - 2), "snow", -3.0, 5.0, 90.0, 9.0),
        (timestamp_at(7, 30), "clear", 1.0, 5.0, 1.0, 1.0),
        (timestamp_at(7, 30), "clear", 1.0, 5.0, 1.0, 1.0),
        (None, "clear", 1.0, 5.0, 1.0, 1.0),
        (None, "clear", 1.0, 5.0, 1.0, 1.0),
        (datetime(2013, 1, 1), "clear", 1.0, 5.0, 1.0, 1.0),
        (datetime(2013, 1, 1), "clouds", 1.0, 5.0, 1.0, 1.0),
        *base_rows[300:312],
    ]
    return [(n, *row) for n, row in enumerate(rows, 1)]


def _holidays():
    return [
        (1, date(2011, 3, 10), "Lantern Day"),
        (2, date(2011, 3, 12), "Kite Day"),
        (3, date(2011, 3, 12), None),
        (4, date(2011, 3, 14), None),
        (5, None, "Movable Feast"),
        (6, date(2011, 3, 19), ""),
    ]


def _requests():
    rows = [
        *[
            (timestamp_at(96 + hour, 15), "clear", hour % 2 == 0, 3.0, 2.5)
            for hour in range(72)
        ],
        (DST_SKIPPED_HOUR, "heavy_rain", None, 0.0, -0.0),
        (DST_SKIPPED_HOUR + timedelta(hours=1), "light_rain", True, 1e300, 4.0),
        (timestamp_at(6), "clouds", False, 1.0, 1.0),
        (datetime(1970, 1, 1), "clouds", False, 1.0, 1.0),
        (datetime(2013, 1, 1, 2), "clouds", False, 1.0, 1.0),
        (None, None, None, None, None),
        (timestamp_at(200), "rain", False, nan, -inf),
        (timestamp_at(200), "", False, inf, -1.0),
        (timestamp_at(200), "Clear", False, -0.5, 1.0),
        (timestamp_at(200), "clear ", False, 1.0, None),
    ]
    requests = [(n, timestamp_at(n), *row) for n, row in enumerate(rows, 1)]
    return [*requests, requests[0], requests[0], requests[-1]]


def _passengers():
    rng = random.Random(4)
    base_rows = []
    for _ in range(300):
        sex, ticket_class, age = (
            rng.randrange(2),
            rng.randrange(3),
            rng.randrange(1, 160) / 2,
        )
        fare = rng.choice([0.0, 7.25, rng.random() * 90])
        survived = int(rng.random() < 0.75 - 0.45 * sex)
        base_rows.append(
            (
                sex,
                age,
                rng.choice([0, 0, 1, 3, 4]),
                fare,
                *(int(ticket_class == n) for n in range(3)),
                survived,
            )
        )
    return [
        *base_rows,
        *[base_rows[0]] * 150,
        (None,) * 8,
        (None, nan, None, inf, None, None, None, None),
        (0, 48.0, 0, -0.0, 0, 0, 1, 1),
        (0, 48.0, 0, 0.0, 0, 0, 1, 1),
        (1, -0.5, -1, -3.5, 1, 1, 0, 0),
        (2, 0.42, None, 12.0, 2, -1, 0, 1),
        (1, 30.0, 2, -inf, 0, 0, 0, -1),
        (0, 30.0, 2, 9.0, 0, 1, None, None),
        (1, 30.0, 2, 9.0, INT_MAX, INT_MAX, 3, 2),
        (None, 1e12, 2, 1e30, 0, 0, 1, 2),
        (None, 1e25, 2, 2e30, 0, 0, 1, 2),
    ]


TRIP_LINES = {
    "1,2011-03-13 02:30:00,5,6": True,
    "-9223372036854775808,2012-02-29 23:59:59,007,-0": True,
    ",NA,NaN,": True,
    "id,datetime,user_id,location_id": False,
    "2,2011-02-29 10:00:00,5,6": False,
    "2,2011-03-13 24:00:00,5,6": False,
    "2,2011-03-13 23:59:60,5,6": False,
    "2,2011-03-13T02:30:00,5,6": False,
    "2,2011-3-13 02:30:00,5,6": False,
    "9223372036854775808,2011-03-13 02:30:00,5,6": False,
    "+2,2011-03-13 02:30:00,5,6": False,
    "2,2011-03-13 02:30:00,5, 6": False,
    "2,2011-03-13 02:30:00,5,6.0": False,
    "2,2011-03-13 02:30:00,5,٦": False,
    "2,2011-03-13 02:30:00,5,6\u2028": False,
    '"2,2011-03-13 02:30:00,5,6': False,
    "2,2011-03-13 02:30:00,5,na": False,
    "2,2011-03-13 02:30:00,5": False,
    "2,2011-03-13 02:30:00,5,6,": False,
    "2;2011-03-13 02:30:00;5;6": False,
    " ": False,
}


def _raw_files():
    weather = [
        "1,2011-03-13 02:00:00, Clear ,-1.5,0,100,3.25",
        '2,2011-03-13 03:00:00,"odd\rtext,NA,NaN,,-0.0',
        "3,2011-03-13 04:00:00,NA,1.,1,1,1",
        "4,2011-03-13 04:00:00,clear,.5,1,1,1",
        "5,2011-03-13 04:00:00,clear,1e3,1,1,1",
        "6,2011-03-13 04:00:00,clear,Infinity,1,1,1",
    ]
    holidays = [
        '1,2011-03-13,"Bells, Boats and ""Plums"""',
        '"2","2011-03-14", Brüvenlicht ',
        '"","NA","NaN"',
        '3,2011-03-15,""""',
        '4,2011-03-16,"' + 'long, ""name"" ' * 4000 + '"',
        '5,2011-03-17,"never closed',
        '6,2011-03-18,half "quoted"',
        '7,2011-03-19,"spaced" ',
        "8,2011-02-30,Impossible Day",
        "9,2011-03-20,Too,Many",
    ]
    passengers = [
        "1,22.5,0,-7.25,0,0,1,0",
        "2,NA,,0,-1,3,1,NaN",
        "2147483648,1,0,1,0,0,1,0",
        "1.0,1,0,1,0,0,1,0",
    ]
    files = [
        ("trips", "\n".join(["id,datetime,user_id,location_id", *TRIP_LINES, ""])),
        ("trips", "\r\n\r\n".join(["1,2011-01-01 00:00:00,1,1", *TRIP_LINES])),
        (
            "trips",
            "\n3,2011-03-13 02:00:00,1,1\n3,2011-03-13 02:00:00,1,1\n4,2011-03-13 05:00:00,1,1\r",
        ),
        ("trips", None),
        ("trips", ""),
        ("trips", "id,datetime,user_id,location_id"),
        ("Trips", "id\n1,2011-03-13 02:30:00,5,6"),
        ("weather", "\r\n".join(["header", *weather])),
        ("holidays", "\n".join(["id,date,holiday", *holidays])),
        (
            "passengers",
            "\n".join(
                [
                    "sex,age,family_size,fare,1st_class,2nd_class,3rd_class,survived",
                    *passengers,
                ]
            ),
        ),
    ]
    return [(n, *file) for n, file in enumerate(files, 1)]


def build_edge_case_tables():
    return {
        "registered_trips": _trips(1, 1500),
        "direct_trips": _trips(2, 400),
        "trip_updates": _updates(),
        "weather": _weather(),
        "holidays": _holidays(),
        "prediction_requests": _requests(),
        "passengers": _passengers(),
        "raw_files": _raw_files(),
    }
