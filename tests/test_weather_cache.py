"""Tests for the weather cache and API client, using fake API keys and responses."""

import io
import json
from dataclasses import replace
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.support import make_df, collect_sorted_rows, write_files, write_parquet
from tripyard import schemas
from tripyard.jobs import weather_cache
from tripyard.jobs.weather_cache import CACHE, RESPONSE_LOG
from tripyard.sources import weather_service
from tripyard.sources.weather_service import WeatherService

SNOW = '{"weather":[{"main":"Snow","description":"wet snow"}]}'
MIST = {"weather_main": "Mist", "weather_description": "valley mist"}


def bucket(hour):
    return {"w_lat": 9.01, "w_lon": 38.75, "w_epoch_hour": hour}


def make_buckets_df(spark, *hours):
    rows = [bucket(hour) | {"trips": hour} for hour in hours]
    return make_df(spark, {**schemas.WEATHER_BUCKET, "trips": "bigint"}, rows)


def read_cache_entries(cache):
    return collect_sorted_rows(
        cache.read(CACHE.name), "w_epoch_hour", "weather_main", "origin"
    )


def make_weather_service(http_get):
    return WeatherService(
        "https://weather.invalid/v1/", "made-up", backoff_sec=0, get=http_get
    )


def test_lookup_precedence_is_cache_then_response_then_fallback_rule(spark, tmp_path):
    seed_path = write_parquet(
        tmp_path / "seed.parquet", schemas.WEATHER, [bucket(1) | MIST]
    )
    response_rows = [
        bucket(hour) | {"response_id": hour, "status": status, "body": SNOW}
        for hour, status in {1: 200, 2: 200, 17: 500, 99: 200}.items()
    ]
    responses_df = make_df(spark, schemas.WEATHER_RESPONSES, response_rows)
    versions = set()
    for _ in range(2):
        cache = weather_cache.open_cache(spark, str(tmp_path / "cache"), seed_path)
        weather_cache.extend(cache, make_buckets_df(spark, 1, 2, 17), responses_df)
        versions.add(cache.version())
    assert read_cache_entries(cache) == [
        (1, "Mist", "cache"),
        (2, "Snow", "response"),
        (17, "Rain", "rule"),
    ]
    assert len(versions) == 1


def test_cache_miss_raises_when_fallback_is_disabled(spark, tmp_path):
    cache = weather_cache.open_cache(spark, str(tmp_path))
    with pytest.raises(LookupError):
        weather_cache.extend(cache, make_buckets_df(spark, 8), allow_stand_in=False)
    assert read_cache_entries(cache) == []


@pytest.mark.parametrize("name", ["missing.parquet", "damaged.parquet", "damaged.json"])
def test_unreadable_seed_is_treated_as_empty(spark, tmp_path, name):
    write_files(
        tmp_path, {"damaged.parquet": "this is no Parquet file", "damaged.json": '{"9|'}
    )
    cache = weather_cache.open_cache(
        spark, str(tmp_path / "cache"), str(tmp_path / name)
    )
    assert read_cache_entries(cache) == []


def test_fully_corrupt_cache_reopens_empty(spark, tmp_path):
    weather_cache.extend(
        weather_cache.open_cache(spark, str(tmp_path)), make_buckets_df(spark, 8)
    )
    for data_file in tmp_path.glob("data/weather_cache/**/*.parquet"):
        data_file.write_text("this is no Parquet file")
    assert read_cache_entries(weather_cache.open_cache(spark, str(tmp_path))) == []


def test_cache_can_be_seeded_from_json(spark, tmp_path):
    write_files(tmp_path, {"old.json": json.dumps({"9.01|38.75|5": MIST}, indent=2)})
    cache = weather_cache.open_cache(
        spark, str(tmp_path / "cache"), str(tmp_path / "old.json")
    )
    assert collect_sorted_rows(cache.read(CACHE.name), *schemas.WEATHER) == [
        (9.01, 38.75, 5, *MIST.values())
    ]


@pytest.mark.parametrize(
    ("outcomes", "logged"),
    [
        ([200], [200]),
        ([401], [401]),
        ([TimeoutError(), 429, 200], [None, 429, 200]),
        ([503] * 9, [503] * 4),
    ],
)
def test_only_transient_errors_are_retried(outcomes, logged):
    remaining_outcomes = iter(outcomes)

    def fake_get(url, timeout_sec):
        parsed_url = urlsplit(url)
        assert (parsed_url.path, timeout_sec) == ("/v1/weather", 10)
        assert parse_qs(parsed_url.query)["lat"] == ["9.01"]
        assert parse_qs(parsed_url.query)["dt"] == ["7200"]
        if isinstance(outcome := next(remaining_outcomes), Exception):
            raise outcome
        return outcome, SNOW

    assert [
        attempt["status"]
        for attempt in make_weather_service(fake_get).attempts(9.01, 38.75, 2)
    ] == logged


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(weather_service, "urlopen", raise_rate_limit_error)
    assert weather_service.http_get("https://weather.invalid", 1) == (429, "slow down")


def test_repr_omits_api_key():
    assert "made-up" not in repr(make_weather_service(print))


def test_request_budget_prioritizes_uncached_buckets_by_trip_count(spark, tmp_path):
    cache = weather_cache.open_cache(spark, str(tmp_path))
    buckets_df = make_buckets_df(spark, 1, 2, 3)
    service = make_weather_service(lambda url, timeout_sec: (200, SNOW))
    for expected_hours in ([(2,), (3,)], [(1,)]):
        responses_df = weather_cache.fetch_missing(cache, buckets_df, service, budget=2)
        assert collect_sorted_rows(responses_df, "w_epoch_hour") == expected_hours
        weather_cache.extend(cache, responses_df.select(*schemas.WEATHER_BUCKET))
    assert read_cache_entries(cache) == [
        (hour, "Snow", "response") for hour in (1, 2, 3)
    ]
    assert cache.read(RESPONSE_LOG.name).select("response_id").distinct().count() == 3


def test_invalid_api_key_fails_run_and_caches_nothing(spark, tmp_path):
    service = make_weather_service(lambda *_: (401, ""))
    lookups = weather_cache.WeatherLookups(str(tmp_path), service=service)
    with pytest.raises(Exception, match="refuses the key: 401"):
        lookups.weather_for(make_buckets_df(spark, 1, 2))
    assert read_cache_entries(weather_cache.open_cache(spark, str(tmp_path))) == []


def test_response_for_wrong_hour_is_not_cached(spark, tmp_path):
    current_weather_body = json.dumps({"dt": 5 * 3600 + 59, **json.loads(SNOW)})
    service = make_weather_service(lambda *_: (200, current_weather_body))
    weather_df = weather_cache.WeatherLookups(
        str(tmp_path), service=service
    ).weather_for(make_buckets_df(spark, 1, 5))
    assert collect_sorted_rows(weather_df, "w_epoch_hour", "origin") == [
        (1, "rule"),
        (5, "response"),
    ]


def test_fetch_skips_completed_requests_and_unsupported_historical_lookups(
    spark, tmp_path
):
    cache = weather_cache.open_cache(spark, str(tmp_path))
    buckets_df = make_buckets_df(spark, 1, 2, 3)
    echo_service = make_weather_service(lambda url, _: (200, json.dumps({"url": url})))
    assert weather_cache.fetch_missing(
        cache, buckets_df, replace(echo_service, has_history=False)
    ).isEmpty()
    response_bodies = collect_sorted_rows(
        weather_cache.fetch_missing(cache, buckets_df, echo_service), "body"
    )
    assert len(response_bodies) == len(set(response_bodies)) == 3
    assert weather_cache.fetch_missing(cache, buckets_df, echo_service).isEmpty()


def test_cache_survives_transient_read_errors_and_drops_only_corrupt_files(
    spark, tmp_path, monkeypatch
):
    cache = weather_cache.open_cache(spark, str(tmp_path))
    weather_cache.extend(cache, make_buckets_df(spark, 1))
    [data_file] = tmp_path.glob("data/weather_cache/**/*.parquet")
    weather_cache.extend(cache, make_buckets_df(spark, 2, 9_000))
    original_bytes = data_file.read_bytes()

    def corrupt_file_and_read_hours():
        data_file.write_text("this is no Parquet file")
        return [
            hour
            for hour, *_ in read_cache_entries(
                weather_cache.open_cache(spark, str(tmp_path))
            )
        ]

    def restore_file_during_backoff(delay_sec):
        if delay_sec:
            data_file.write_bytes(original_bytes)

    with monkeypatch.context() as patch:
        patch.setattr(
            weather_cache, "time", SimpleNamespace(sleep=restore_file_during_backoff)
        )
        assert corrupt_file_and_read_hours() == [1, 2, 9_000]
    assert corrupt_file_and_read_hours() == [2, 9_000]
