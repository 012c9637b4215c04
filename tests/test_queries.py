"""Test that queries with a reference SQL implementation return the same result as that SQL."""

import pyarrow as pa
import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import land
from tests.comparing import assert_matches_sql, assert_same_rows
from trackpulse.plans.expected import has_expected_sql
from trackpulse.plans.listing import discover_queries
from trackpulse.schemas import TABLE_SCHEMAS

QUERIES = discover_queries()
QUERIES_WITH_EXPECTED_SQL = sorted(filter(has_expected_sql, QUERIES))


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return land(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return land(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, []))


@pytest.mark.parametrize(
    "name", ["compare_artists", "popularity_history", "sort_plays"]
)
def test_groups_spanning_range_partitions_match_sql(
    spark, awkward_dir, many_partitions, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_dates_are_utc_regardless_of_session_time_zone(spark, awkward_dir, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    name = "listening_mood_rollup"
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "other", [[1.0, 2.001], [1.0], [1.0, 2.0, 2.0], [1.0, None], [1, 2]]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [2.0, 1.0]}), pa.table({"x": other}))
