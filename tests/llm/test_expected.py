"""Tests that queries with a SQL equivalent match the reference results from DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose
from trackpulse.llm import expected, queries

# The benchmark items and URLs are synthetic.
EDGE_CASE_ITEMS = [
    (10, generate_prose(20)),
    (10, generate_prose(20)),
    (9, generate_prose(3)),
    (None, "same row"),
    (2, None),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "x://",
    "HTTP://A.Example.ORG/en/12?x=/es/#y",
]
EDGE_CASE_URLS += [
    "x://org",
    "x://org/",
    "x://notexample.org/es/",
    "x://a.com:80/de/",
    "x://É.com/fr/\n",
]
EDGE_CASE_URLS += ["x://a.com/DE/", "x://a.com/de/?next=y://b.org/"]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    ids = [None, 3, 3, *range(4, len(EDGE_CASE_TEXTS) + 1)]
    tables = {
        "documents": pa.table({"doc_id": ids, "text": EDGE_CASE_TEXTS}),
        "benchmark": pa.table(
            list(map(list, zip(*EDGE_CASE_ITEMS))), names=["item_id", "text"]
        ),
        "pages": pa.table(
            {"page_id": ids, "url": EDGE_CASE_URLS, "html": EDGE_CASE_TEXTS}
        ),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name, table in tables.items():
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
    return str(edge_case_dir)


def assert_matches(df, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected_table = connection.sql(sql).to_arrow_table()
    assert_same_rows(df.select(*expected_table.column_names).toArrow(), expected_table)


def test_benchmark_overlap(spark, data_dir):
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches(overlap_df, expected.BENCHMARK_OVERLAP_SQL, data_dir)


def test_archived_captures(spark, data_dir):
    captures_df = queries.archived_captures(spark, data_dir)
    assert_matches(captures_df, expected.CAPTURE_SUMMARIES_SQL, data_dir)


def test_rule_based_url_verdicts(spark, data_dir):
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    verdicts_df = queries.url_verdicts(spark, data_dir).withColumn(
        "verdict", rule_verdict
    )
    assert_matches(verdicts_df, expected.RULE_VERDICTS_SQL, data_dir)
