"""Small tables of edge-case values. All data, including the malformed text, is synthetic.

Each column is sampled from a short list to produce duplicate keys, ties and edge-case combinations.
"""

import hashlib
import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
MAX_INT = 2**31 - 1

# 02:30 on this day falls in New York's DST gap, exposing any dependence on the session time zone.
DAY = date(2024, 3, 10)
MIDNIGHT = datetime(2024, 3, 10)
FIRST_HOUR = (DAY - date(1970, 1, 1)).days * 24

LATITUDES = [
    "9.005",
    "9.01",
    "9.0149",
    " 9.01 ",
    "-0.001",
    "0",
    "114.2",
    "no fix",
    None,
]
LONGITUDES = [
    "38.745",
    "38.75",
    "3.875e1",
    "38.7549",
    "-38.745",
    "0",
    "181",
    "1d",
    None,
]
MILEAGES = [
    "10",
    "0.5",
    ".5",
    "5.",
    "+2",
    "-1.2",
    "1.5e308",
    "1e999",
    "NaN",
    "3,4",
    "",
    None,
]
POSITIONS = {
    "mileage": MILEAGES,
    "initial_latitude": LATITUDES,
    "initial_longitude": LONGITUDES,
    "final_latitude": ["9.1", "9.1", "0", None],
    "final_longitude": ["38.8", "38.8", "0"],
}

RESPONSE_BODIES = [
    '{"weather":[{"main":"Rain","description":"steady rain"}],"main":{"temp":14.2}}',
    ' {"weather":[{"main":"Snow","description":"l\\u00e9g\\u00e8re"},{"main":"Mist"}]}\n',
    '{"weather":[{"main":"","description":"say \\"dry\\""}]}',
    '{"weather":[{"main":"rain ","description":null}],"_seal":7}',
    '{"weather":[{"main":"Haze"},5]}',
    '{"weather":[null]}',
    '{"weather":[]}',
    '{"inner":{"weather":[{"main":"Rain"}]}}',
    "{}",
    '{"weather":[{"main":"Rain"}]} and more',
    '{"weather":[{"main":"Rain"}]},{}',
    '{"weather":[{"main":"Rain"}]}]',
    '{"weather":[{"main":"Rain"}],"dt":',
    "{'weather':[{'main':'Rain'}]}",
    '[{"weather":[{"main":"Rain"}]}]',
    '"text"',
    "null",
    "<html>busy</html>",
    "",
    None,
]

DATED_HEADER = (
    "Date,Beginning Time,End Time,Mileage,"
    "Initial latitude,Initial longitude,Final latitude,Final longitude"
)
UNDATED_HEADER = (
    "DayofWeek,TimeRange,Beginning Time,Mileage,Initial latitude,Initial longitude,"
    "Final latitude,Final longitude,End Time,total_time,Avg_Speed,Month"
)
RAW_CSV_FILES = {
    "plain.csv": [
        DATED_HEADER,
        "3/10/2024,2:30:00,3:30:00,10,9.005,38.745,9.1,38.8",
        "3/10/2024,2:30:00,3:30:00,9,9.005,38.745,9.1,38.8",
        '3/10/2024,17:00:00,18:00:00,"3,4", 9.01 ,38.75,"",',
        "",
        None,
        DATED_HEADER,
        "3/10/2024,2:30:00",
        "   ",
        ",,,,,,,,",
    ],
    "depot 1/a+b 100%/ü [old].csv": [
        "\tMileage ,Remarks,Date,Date,End Time,Beginning Time",
        '5,"slow, ""very"" slow",2024-03-10,ignored,0:10:00,23:50:00',
        "5,,2024-03-10,,3/1/2024 0:10:00,23:50:00",
    ],
    "late_header.csv": [None, "Date,Mileage", "3/10/2024,7"],
    "blank_header.csv": ["", "Date,Mileage", "lonely"],
    "quoted_header.csv": ['"Date","Mileage"', "3/10/2024,7"],
    "final/x=1/unknown.csv": ["a,b", "1,2"],
    "Final export.csv": ["Month,total_time", "4.0,0.5", "13,1", "2,-1"],
    "final_but_dated.csv": [DATED_HEADER],
    "both.csv": [f"Date,{UNDATED_HEADER}", "x,6,7,35,5,9.01,38.75,9.1,38.8,5,0.5,16,4"],
    "empty.csv": [None],
    "SHOUTING.CSV": [DATED_HEADER, "1,2"],
    "plain.csv.bak": [DATED_HEADER, "1,2"],
    "compacted/counts.parquet": [None],
    "live/GTFS_RT alerts.parquet": [None],
    "public_transport.PARQUET": [None],
}


def _generate_random_rows(size: int, **choices: list) -> list[dict]:
    """Generate random rows, plus exact duplicates and copies with one column resampled."""
    rng = random.Random(size)
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(size)
    ]
    for row in rows[: size // 2]:
        name = rng.choice(list(choices))
        rows.append({**row, name: rng.choice(choices[name])})
    rows += rows[: size // 10]
    rng.shuffle(rows)
    return rows


def _timestamps_from_minutes(*minutes: float) -> list[datetime]:
    return [MIDNIGHT + timedelta(minutes=minute) for minute in minutes]


def _gps_dated() -> list[dict]:
    times = [
        "2:30:00",
        "02:30:00 ",
        "2:45:10",
        "17:00:00",
        "23:50:00",
        "3/10/2024 2:10:00",
    ]
    times += [
        "2024-03-10 03:05:00",
        "3/1/2024 7:05:00",
        "2024-03-10 7:05:00",
        "24:00:00",
        None,
    ]
    days = [
        "3/10/2024",
        "03/10/2024 00:00:00",
        " 2024-03-10",
        "2024-03-10 12:00:00",
    ] * 2
    days += ["2/30/2024", "2024-3-10", "2024-03-10\n", "0000-01-01", "3/10/24", None]
    received = _timestamps_from_minutes(200, 2000, 40000)
    return _generate_random_rows(
        400,
        trip_date=days,
        beginning_time=times,
        end_time=times,
        received_at=received,
        **POSITIONS,
    )


def _gps_undated() -> list[dict]:
    return _generate_random_rows(
        150,
        day_of_week=["1", "6.9", "9", "3e9", "Tue", None],
        time_range=["7", None],
        beginning_time=["35", " 35", None],
        end_time=["5", None],
        total_time=[
            "0.5",
            "0.33333",
            "0",
            "-0.25",
            "-0.0001",
            "-30",
            "1e9",
            "1e307",
            "NaN",
            None,
        ],
        avg_speed=["16", "inf", "#DIV/0!", None],
        trip_month=["4", "4.0", "12.9", "0", "13", "Apr", None],
        **POSITIONS,
    )


def _passenger_counts() -> list[dict]:
    days = [
        "2024-03-10",
        "10.03.24 00:00:00",
        "2024-03-10 08:00:00",
        " 2024-04-20 ",
    ] * 3
    days += [
        "31.12.99 00:00:00",
        "10.03.24",
        "2024-02-30",
        "2024-03-10 25:00:00",
        "",
        None,
    ]
    return _generate_random_rows(
        900,
        operating_day=days,
        line_id=[1, 1, 1, 2, 2, -3, 2**62, None],
        stop_id=[1, 2, 3, 4, 5, -6, 2**62, None],
        trip_departure=[9000, 9000, 9000, 61200, 90000, -60, -MAX_INT, None],
        trip_arrival=[9000, 63000, 63000, 91000, MAX_INT, None],
        departure=[
            8990,
            9000,
            9060,
            9060,
            9180,
            9300,
            61320,
            MAX_INT,
            -MAX_INT - 1,
            None,
        ],
        arrival=[8980, 9000, 9050, 9400, None],
        passengers=[0.0, 4.0, 9.0, 17.9, 60.0, -2.5, 3e9, NAN, INF, None],
        vehicle_seats=[40, 40, 9, 0, MAX_INT, None],
        received_at=_timestamps_from_minutes(200, 150 + 24 * 60, 151 + 24 * 60, 40000),
    )


def _stored_trips() -> list[dict]:
    ids = [hashlib.sha256(bytes([number])).hexdigest() for number in range(200)]
    return _generate_random_rows(
        700,
        source=["addis_csv", "passengers_parquet", "passengers_parquet", None],
        trip_id=ids + ["", None] * 5,
        route_id=[
            "101",
            "101",
            "101",
            "0101",
            "101 ",
            "n1",
            "N1",
            "Ö4",
            "😀",
            "",
            None,
            None,
        ],
        operating_day=[DAY - timedelta(days) for days in (0, 0, 1, 6, 7, 7, 14, 21, 60)]
        + [None],
        start_ts=_timestamps_from_minutes(
            -10, 20, 50.01, 135, 150, 150.5, 180, 330, 400, -20000
        )
        + [None],
        end_ts=[MIDNIGHT + timedelta(microseconds=120), MIDNIGHT, None],
        start_lat=[9.005, 9.01, 9.02, 9.03, 9.05, -0.001, 90.0, 114.2, NAN, None],
        start_lon=[38.745, 38.75, 38.76, 180.0, -180.0, 0.0, INF, None],
        end_lat=[9.1, 9.105, NAN, None],
        end_lon=[38.8, 38.8, -0.0, None],
        distance_km=[16.0934, 1e-7, 3.0, 0.0, -1.0, NAN, INF, None],
        duration_min=[30.0, 60.0, 1e7, 0.0, NAN, None],
        avg_speed_kmh=[25.0, -INF, None],
        passenger_count=[0, 4, 17, -2, MAX_INT, None],
        delay_min=[0.0, -0.0, 2.0, 2.5, 21.37584, -1.0, NAN, None] * 8 + [INF],
        delay_reason=["Weather", "Traffic", "weather", None],
        weather_main=["Rain", "rain", "Rain ", "Snow", "Clear", "", None, None],
        weather_description=[
            'a "dry", spell',
            " damp ",
            "sun\\",
            "a\nb",
            "a\r\nb\r",
            "",
            None,
        ],
        hour=[0, 2, 2, 7, 17, 23, 24, -1, None],
        day_of_week=[1, 6, 7, 9, None],
        is_peak_hour=[True, False, None],
    )


def _weather_responses() -> list[dict]:
    rows = _generate_random_rows(
        160,
        w_lat=[9.01, 9.01, 0.0, 114.2],
        w_lon=[38.75, 38.75, -38.75, 0.0],
        w_epoch_hour=[FIRST_HOUR + hour for hour in (2, 2, 2, 3, 17, 23)] + [-7],
        fetched_at=_timestamps_from_minutes(
            70, 89.999, 90, 140, 149.995, 150.005, 160, 210, 210.001, 1000, 5000
        ),
        status=[200] * 5 + [500, None],
        body=RESPONSE_BODIES,
    )
    body_cases = [
        {**rows[0], "w_epoch_hour": hour, "status": 200, "body": body}
        for hour, body in enumerate(RESPONSE_BODIES)
    ]
    return [
        {**row, "response_id": number}
        for number, row in enumerate(rows + body_cases, -3)
    ]


def _weather_cache() -> list[dict]:
    entries = [
        (9.01, 38.75, 2, "Rain", "steady rain"),
        (9.01, 38.75, 0, "Snow", "薄い霧"),
        (9.02, 38.75, -1, "rain", ""),
        (0.0, 38.75, 2, "Clear", "clear sky"),
        (9.01, -38.75, 17, "Drizzle", "fine drizzle"),
    ]
    columns = ("w_lat", "w_lon", "w_epoch_hour", "weather_main", "weather_description")
    return [
        dict(zip(columns, (lat, lon, FIRST_HOUR + hour, *condition)))
        for lat, lon, hour, *condition in entries
    ]


def tables() -> dict[str, list[dict]]:
    """Return the rows of all eight input tables, keyed by table name."""
    routes = [
        ("101", "Ring"),
        ("101", "Airport"),
        ("101", None),
        ("N1", None),
        ("", "Blank"),
    ]
    routes += [("unused", 'Old "town", line\n2'), (None, "Lost"), (None, None)]
    return {
        "gps_dated": _gps_dated(),
        "gps_undated": _gps_undated(),
        "passenger_counts": _passenger_counts(),
        "stored_trips": _stored_trips(),
        "stored_routes": [
            {"route_id": route, "route_name": name} for route, name in routes
        ],
        "weather_responses": _weather_responses(),
        "weather_cache": _weather_cache(),
        "landing_lines": [
            {"file_path": path, "line_no": line_no, "line_text": text}
            for path, lines in RAW_CSV_FILES.items()
            for line_no, text in enumerate(lines, 1)
        ],
    }
