"""Test raw API response parsing and the CSV readers and writer."""

import csv
import io
import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    at,
    create_table_df,
    play,
    post,
    post_page,
    collect_sorted_rows,
)
from trackpulse.schemas import PLAY_COLUMNS
from trackpulse.sources import batch_csv, responses
from trackpulse.sources.csv_records import join_multiline_records, read_csv_lines

EDGE_CASE_TEXTS = [
    " a ",
    " ",
    "a,b",
    '"',
    '""',
    '"a"',
    "a\\",
    '\\"',
    "\\N",
    "#",
    "\x00",
    "é🎵",
]
EDGE_CASE_TEXTS += ["a\nb", "a\r\nb", "\r", ',"\n"', '"x' * 20_000]


def test_valid_response_requires_single_complete_json_object(spark):
    full_body = post_page(0, post(1, "a"))["body"]
    valid_bodies = [
        full_body,
        f" {full_body}\n",
        "{}",
        '{"data": null, "whole": false, "broken": "x"}',
    ]
    # These bodies are intentionally malformed.
    invalid_bodies = [full_body[:length] for length in range(len(full_body))]
    invalid_bodies += [
        full_body * 2,
        f"{full_body},{full_body}",
        f"{full_body} x",
        f"{full_body}]",
        f"[{full_body}]",
        "null",
    ]
    invalid_bodies += [
        "{'data': []}",
        '{"data": [{"id": one}]}',
        '{"meta": NaN}',
        "7",
        "<html>",
        None,
    ]
    pages = [
        post_page(i, body=body) for i, body in enumerate(valid_bodies + invalid_bodies)
    ]
    valid_df = responses.filter_valid_responses(
        create_table_df(spark, "post_pages", pages), responses.POSTS
    )
    assert collect_sorted_rows(valid_df, "page_id") == [
        (i,) for i in range(len(valid_bodies))
    ]


def test_reads_responses_from_json_files(spark, tmp_path):
    first, second, third = (post_page(0, post(i, "a"))["body"] for i in (1, 2, 3))
    (tmp_path / "b.json").write_text(f'{first}\n{{"status_code": 429, {second[1:]}\n')
    (tmp_path / "a.json").write_text(third)
    for name, mtime in (("b.json", at()), ("a.json", at(30))):
        os.utime(tmp_path / name, (mtime.timestamp(),) * 2)
    pages = responses.read_response_files(spark, str(tmp_path), responses.POSTS)
    posts = responses.read_posts(pages)
    assert collect_sorted_rows(posts, "page_id", "fetched_at", "id_tweet") == [
        (1, at(), 1),
        (3, at(30), 3),
    ]


@pytest.fixture
def tricky_plays(spark):
    rows = [
        play(
            2**62 + i, text_tweet=text, name=text, created_at=at(ms=7), energy=1.234e-7
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return create_table_df(spark, "plays", [*rows, {"id_tweet": 1}])


def test_csv_round_trips_through_both_readers(spark, tmp_path, tricky_plays):
    batch_csv.write_batch_csv(tricky_plays, str(tmp_path))
    assert collect_sorted_rows(
        batch_csv.read_batch_csv(spark, str(tmp_path))
    ) == collect_sorted_rows(tricky_plays)
    parsed = batch_csv.parse_batch_lines(read_csv_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(parsed, *PLAY_COLUMNS) == collect_sorted_rows(
        tricky_plays
    )


def test_export_is_standard_csv_and_overwrites_only_previous_export(
    tmp_path, tricky_plays
):
    (tmp_path / "notes.txt").write_text("keep me")
    batch_csv.write_batch_csv(tricky_plays, str(tmp_path))
    batch_csv.write_batch_csv(tricky_plays.coalesce(1), str(tmp_path))
    (export_path,) = tmp_path.rglob("*.csv")
    with export_path.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file, strict=True)
    assert header == ["id_tweet", "text", *PLAY_COLUMNS[2:]]
    assert [record[1] for record in records] == [*EDGE_CASE_TEXTS, ""]
    assert records[0][2] == "2023-01-09 00:00:00.007"
    assert (tmp_path / "notes.txt").exists()


def record(**fields: str) -> str:
    return ",".join({"id_tweet": "1", **fields}.get(name, "") for name in PLAY_COLUMNS)


def test_invalid_records_report_rejection_reason(spark):
    # The invalid records are intentionally malformed.
    cases = {
        record(key="7.0", energy="7.3e-05", name='5" disc'): None,
        record()[:-1]: None,
        record()[:-2]: "field_count",
        record() + ",": "field_count",
        record(mode='"1'): "field_count",
        "": "field_count",
        record(id_tweet="", key="x"): "bad_id",
        record(id_tweet="1.5e18"): "bad_id",
        record(key="7.5"): "bad_value",
        record(key="2147483648"): "bad_value",
        record(key=" 7"): "bad_value",
        record(energy="NaN"): "bad_value",
        record(energy="1e39"): "bad_value",
        record(created_at="2023-01-08"): "bad_value",
    }
    lines = [
        {"line_no": line_no, "csv_text": text}
        for line_no, text in enumerate(["header", *cases], 1)
    ]
    parsed = batch_csv.parse_batch_lines(create_table_df(spark, "batch_lines", lines))
    assert dict(collect_sorted_rows(parsed, "csv_text", "problem")) == cases


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    lines = [
        "header",
        '1,"never closed',
        record(name='"a,\r\nb"'),
        "",
        record(name='5" disc'),
    ]
    (tmp_path / "batch.csv").write_bytes("\r\n".join(lines).encode())
    actual = collect_sorted_rows(read_csv_lines(spark, str(tmp_path)))
    assert actual == [
        ("batch.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_multiline_records_are_reassembled_across_file_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records = [f'{i},"a\n""b"",\n\nc",x"y,"\n"' for i in range(1_000)]
    (tmp_path / "batch.csv").write_text("\n".join(records) + "\n")
    actual = collect_sorted_rows(
        read_csv_lines(spark, str(tmp_path)), "line_no", "csv_text"
    )
    assert actual == list(enumerate(records, 1))


def test_single_file_is_parsed_across_multiple_partitions(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "batch.csv").write_text(
        "".join(f'{i},"a\nb",c\n' for i in range(1_000))
    )
    partition_counts_df = (
        read_csv_lines(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 1_000 and max(counts) < 250


def test_file_splits_do_not_affect_unbalanced_quotes_or_long_fields(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # These files are synthetic, and the last two are intentionally malformed.
    files = {
        "long.csv": '1,"' + 'a""\r\n' * 200 + '",x\r\n2',
        "noise.csv": "".join(random.Random(0).choices('a,""\n\n\r', k=4_000)),
        "open.csv": '1,"' + "a\n" * 500 + '5" disc\n2,"\n3',
    }
    expected = []
    for name, text in files.items():
        (tmp_path / name).write_bytes(f"{text}\n".encode())
        expected += [
            (name, *numbered_record)
            for numbered_record in enumerate(
                join_multiline_records(text.split("\n")), 1
            )
        ]
    assert collect_sorted_rows(read_csv_lines(spark, str(tmp_path))) == expected


@given(st.lists(st.lists(st.text('a,"\n ', max_size=4), min_size=2, max_size=4)))
def test_join_multiline_records_round_trips_csv_writer_output(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    records = list(join_multiline_records(buffer.getvalue().split("\n")[:-1]))
    assert [next(csv.reader([record])) for record in records] == rows
