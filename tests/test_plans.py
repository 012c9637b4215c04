"""Test the physical plan properties needed to handle large and skewed data."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from trackpulse.operators.joins import lookup_join
from trackpulse.operators.ranking import dedupe_by_key
from trackpulse.plans.listing import discover_queries
from trackpulse.session import (
    compute_and_materialize,
    materialize_table,
    scratch_location,
    shared_folder,
)


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def plan(spark, data_root, capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    settings({"spark.sql.debug.maxToStringFields": "999"})
    return lambda name: get_explain_output(
        discover_queries()[name](spark, str(data_root / "sf0.001")), capsys
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_energy_posts",
        "match_catalog_tfidf",
        "data_table_page",
        "daily_track_chart",
        "poll_gaps",
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan(name))


@pytest.mark.parametrize(
    "name, costly_step, times",
    [
        ("join_search_hits", r"from_json\(", 2),
        ("join_search_hits", r"array_sort\(", 1),
        ("top_energy_posts", r"regexp_extract_all\(", 1),
        ("suspect_matches", r"regexp_extract_all\(", 3),
        ("union_batches", r"regexp_extract_all\(", 1),
    ],
)
def test_expensive_expressions_are_not_duplicated_in_filters(
    plan, name, costly_step, times
):
    assert len(re.findall(costly_step, plan(name))) == times


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    chart_plan = plan("chart_latest_plays")
    assert "struct<id_tweet:bigint,name:string,popularity:int>" in chart_plan
    assert "TakeOrderedAndProject" in chart_plan
    recent_posts_plan = plan("recent_posts")
    assert "GreaterThan(id_tweet" in recent_posts_plan
    assert "entities:struct<hashtags:array<struct<tag:string>>>" in recent_posts_plan


def test_duplicate_keys_are_dropped_before_shuffle(plan):
    limit_below_shuffle = r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial"
    assert re.search(limit_below_shuffle, plan("clean_posts"))


def test_lookup_join_splits_skewed_partition(spark, settings, capsys):
    settings(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    lookup_df = dedupe_by_key(skewed_df.toDF("newest", "key"), "key", "newest")
    joined_df = lookup_join(skewed_df, lookup_df, "key", "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_explain_output(joined_df, capsys)


def test_scratch_location_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_location(spark, "anything")


def test_compute_and_materialize_cleans_up_intermediate_tables(spark):
    shared_dir = Path(urlsplit(shared_folder(spark)).path)
    paths_before = set(shared_dir.iterdir())
    result = compute_and_materialize(
        spark, lambda: materialize_table(spark.range(3)).where("id > 0")
    )
    assert result.count() == 2 and len(set(shared_dir.iterdir()) - paths_before) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
