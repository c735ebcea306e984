"""Test that every query with reference SQL returns the same columns, types and rows as that SQL."""

from datetime import datetime, timezone

import pytest

from tests.support import assert_matches_sql, for_each_folder, collect_sorted_rows
from tripyard.plans import catalog, reports

WITH_SQL = {name: query for name, query in catalog().items() if query.sql}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    query = WITH_SQL[name]
    for_each_folder(
        lambda folder: assert_matches_sql(query.run(spark, folder), folder, query.sql),
        [sample_dir, awkward_dir, empty_dir],
    )


def test_hourly_summary_matches_sql_excluding_created_at(spark, data_dir):
    summary_df = reports.analytics_summary(spark, data_dir).drop("created_at")
    expected_sql = f"SELECT * EXCLUDE (weather_delay_trip_count) FROM ({reports.HOURLY_FIGURES_SQL})"
    assert_matches_sql(summary_df, data_dir, expected_sql)


def test_hourly_summary_has_single_utc_timestamp(spark, awkward_dir):
    started_at = datetime.now(timezone.utc)
    [(created_at,)] = collect_sorted_rows(
        reports.analytics_summary(spark, awkward_dir)[["created_at"]].distinct()
    )
    assert (
        started_at
        <= created_at.replace(tzinfo=timezone.utc)
        <= datetime.now(timezone.utc)
    )
