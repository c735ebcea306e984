"""Edge-case tests for row-level column functions. The malformed input is synthetic."""

import json
import math
import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df
from tripyard.functions import clock, geo, parsing, weather
from tripyard.functions.values import finite


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function to values of the given SQL type."""

    def apply(column_fn, dtype, values):
        df = make_df(spark, {"value": dtype}, [{"value": value} for value in values])
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return apply


def single_edit_mutations(valid_text, extras):
    """Return every truncation, single-character deletion and insertion of one of `extras`."""
    positions = range(len(valid_text) + 1)
    mutations = [valid_text[:pos] for pos in positions]
    mutations += [valid_text[:pos] + valid_text[pos + 1 :] for pos in positions]
    return mutations + [
        valid_text[:pos] + char + valid_text[pos:]
        for pos in positions
        for char in extras
    ]


def parse_datetime_strict(text, *formats):
    """Parse with the first matching format, or return None. `%d` needs zero padding; `%-d` does not."""
    for fmt in formats:
        pattern = re.sub(
            "%-[mdH]", "[0-9]{1,2}", fmt.replace("%Y", "%y%y").replace(".", "[.]")
        )
        if re.fullmatch(re.sub("%.", "[0-9]{2}", pattern), text.strip(" ")):
            with suppress(ValueError):
                return datetime.strptime(text.strip(" "), fmt.replace("%-", "%"))
    return None


MUTATED_TIMESTAMPS = [
    text
    for valid_text in (
        "2/29/2024 7:05:09",
        "12/1/2023 23:59:59",
        "2024-02-29 02:30:00",
        "2:05:59",
    )
    for text in single_edit_mutations(valid_text, extras="039 -/:.T\n")
]
MUTATED_TIMESTAMPS += single_edit_mutations("29.02.24 00:00:00", extras="039 .")


@pytest.mark.parametrize(
    ("rule", "layouts"),
    [
        (
            parsing.gps_day,
            ["%-m/%-d/%Y", "%-m/%-d/%Y %H:%M:%S", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S"],
        ),
        (parsing.service_day, ["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%d.%m.%y %H:%M:%S"]),
    ],
)
def test_date_parsing_accepts_only_supported_formats(evaluate, rule, layouts):
    timestamps = [parse_datetime_strict(text, *layouts) for text in MUTATED_TIMESTAMPS]
    assert evaluate(rule, "string", MUTATED_TIMESTAMPS) == [
        ts and ts.date() for ts in timestamps
    ]


def test_gps_time_parsing_accepts_only_supported_formats(evaluate):
    formats = "%-H:%M:%S", "%-m/%-d/%Y %-H:%M:%S", "%Y-%m-%d %H:%M:%S"
    day = F.lit(date(1900, 1, 1))
    actual = evaluate(
        lambda text: parsing.parse_gps_time(text, day), "string", MUTATED_TIMESTAMPS
    )
    assert actual == [
        parse_datetime_strict(text, *formats) for text in MUTATED_TIMESTAMPS
    ]


def test_fallback_weather_hour_ranges_are_inclusive(evaluate):
    hours = [6, 7, 9, 10, 15, 16, 20, 21, None]
    conditions = evaluate(
        lambda hour: weather.fallback_condition(hour)["weather_main"], "int", hours
    )
    assert conditions == "Clear Clouds Clouds Clear Clear Rain Rain Clear Clear".split()


def test_grid_cells_use_decimal_half_up_rounding_without_negative_zero(evaluate):
    cells = evaluate(geo.cell, "double", [38.745, -38.745, 1.005, 38.7449999, -0.001])
    assert list(map(repr, cells)) == ["38.75", "-38.75", "1.01", "38.74", "0.0"]


def test_epoch_hour_floors_to_hour_boundary(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59),
        datetime(1970, 1, 1, 0, 59),
        datetime(1970, 1, 2),
    ]
    assert evaluate(clock.epoch_hour, "timestamp_ntz", timestamps) == [-1, 0, 24]


def test_finite_preserves_finite_values_and_nulls_others(evaluate):
    finite_values = [-0.0, 5e-324, 0.1, -1.7976931348623157e308]
    results = evaluate(
        finite, "double", [*finite_values, math.inf, -math.inf, math.nan, None]
    )
    assert list(map(repr, results)) == [*map(repr, finite_values), *["None"] * 4]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(" +-.019eEdfx", max_size=6), min_size=200))
def test_number_parsing_matches_python_float(evaluate, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert evaluate(lambda _: parsing.number("value"), "string", texts) == list(
        map(parse_finite_float, texts)
    )


def test_json_object_validation_matches_python_json(evaluate):
    valid_body = (
        '{"weather": [{"main": "Ra\\"in"}], "main": {"temp": -1.5, "ok": [true, null]}}'
    )
    bodies = single_edit_mutations(valid_body, extras='{}[],"0x\n')

    def is_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    results = evaluate(weather.is_json_object, "string", bodies)
    assert [
        body for body, accepted in zip(bodies, results) if accepted != is_object(body)
    ] == []
