"""Tests that the CLI writes a query's complete result."""

import pytest

from tests.llm.samples import read_sample_rows
from trackpulse.llm.__main__ import main


@pytest.mark.parametrize(
    "query, column, table, source",
    [
        ("formatted_conversations", "conv_id", "conversations", "conv_id"),
        ("document_fingerprints", "fingerprint", "documents", "text"),
    ],
)
def test_output_preserves_distinct_count(
    spark, data_root, tmp_path, query, column, table, source
):
    main([query, str(data_root / "sf0.01"), str(tmp_path / "result")])
    distinct_df = spark.read.parquet(str(tmp_path / "result")).select(column).distinct()
    assert distinct_df.count() == len(
        {row[source] for row in read_sample_rows(data_root, table)}
    )
