"""End-to-end tests that run the CLI subcommands in sequence, as an operator would."""

import pytest

from tests.small_raw_folder import make_raw_folder
from tests.support import collect_sorted_rows, write_parquet
from tripyard import cli, schemas
from tripyard.sources.warehouse import Warehouse


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def test_pipeline_runs_from_raw_files_to_reports(spark, run, tmp_path, capsys):
    raw_dir = make_raw_folder(tmp_path / "raw")
    warehouse_dir = tmp_path / "wh"
    cache_dir = tmp_path / "cache"
    for args in (
        ("init", warehouse_dir, "--partition-by", "day"),
        ("load", raw_dir, warehouse_dir, "--cache", cache_dir),
        ("backfill", warehouse_dir, cache_dir),
        ("upsert", raw_dir, warehouse_dir),
        ("summarize", warehouse_dir),
        ("deliver", f"{raw_dir}/public_transport.parquet", warehouse_dir),
        ("marts", warehouse_dir, warehouse_dir),
        ("test", warehouse_dir, "--marts", warehouse_dir),
        ("export", warehouse_dir, tmp_path / "export", "--all-trips"),
        ("bundle", warehouse_dir, tmp_path / "bundles"),
        ("quarantine", raw_dir, tmp_path / "rejected"),
        ("compact", warehouse_dir),
        ("query", "top_routes", warehouse_dir, "--out", tmp_path / "top"),
        ("sql", warehouse_dir, "SELECT concat(count(*), ' facts') FROM fact_trips"),
    ):
        assert run(*args) == 0, args
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "top"))) == [
        ("7", 3, 1.0)
    ]
    assert (tmp_path / "export/trips").is_dir()
    stdout = capsys.readouterr().out
    assert "1 malformed lines" in stdout and "5 facts" in stdout


def test_failed_checks_return_exit_code_one(run, tmp_path, awkward_dir):
    raw_dir = make_raw_folder(tmp_path / "raw")
    warehouse_dir = tmp_path / "warehouse"
    assert (
        run("daily", raw_dir, warehouse_dir, tmp_path / "export", "--retry-delay", 0)
        == 1
    )
    assert run("append", f"{awkward_dir}/stored_trips.parquet", warehouse_dir) == 0
    assert run("test", warehouse_dir) == 1


def test_streaming_commands_succeed(spark, run, tmp_path, awkward_dir):
    raw_dir = make_raw_folder(tmp_path / "raw")
    warehouse_dir = tmp_path / "wh"
    empty_dir = tmp_path / "quiet"
    empty_dir.mkdir()
    write_parquet(
        tmp_path / "counts/1.parquet", schemas.PASSENGER_COUNTS, [{"line_id": 7}]
    )
    assert (
        run(
            "stream",
            "passengers",
            tmp_path / "counts",
            warehouse_dir,
            "--period",
            "day",
        )
        == 0
    )
    assert run("stream-files", raw_dir, warehouse_dir) == 0
    assert run("stream-cache", empty_dir, tmp_path / "cache") == 0
    assert run("stream-weather", empty_dir, tmp_path / "cache", warehouse_dir) == 0
    assert run("stream-matches", empty_dir, empty_dir, warehouse_dir) == 0
    warehouse = Warehouse(spark, str(warehouse_dir))
    assert [
        warehouse.read(name).count() for name in ("ingested_trips", "landed_trips")
    ] == [1, 2]


def test_lists_queries_without_spark_session(capsys):
    assert cli.main(["list"]) == 0
    assert "top_routes" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["query", "nothing", "x"], "No query"),
        (["load", "x", "y", "--responses", "z"], "--cache"),
        (
            [
                "load",
                "x",
                "y",
                "--cache",
                "z",
                "--weather-url",
                "https://weather.invalid",
            ],
            "key",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(run, monkeypatch, words, complaint):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=complaint):
        run(*words)
