"""Test lossless WARC round trips and capture index ordering. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.builders import at, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from trackpulse.llm import queries
from trackpulse.llm.capture_index import (
    summarize_capture_histories,
    index_captures,
    merge_runs,
    url_key,
)
from trackpulse.llm.warc import (
    list_archive_files,
    read_warc,
    replay_captures,
    write_warc,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def round_trip(pages, location, **options):
    write_warc(pages, str(location), **options)
    return read_warc(list_archive_files(pages.sparkSession, str(location)))


def expected_summary(bodies: dict, min_revisit_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(bodies.items()):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = first_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip(
    spark, tmp_path, many_partitions, min_revisit_bytes
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        *["hot"] * 50,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "payload", "content", "original"
    )
    records = round_trip(pages, tmp_path / "a b", min_revisit_bytes=min_revisit_bytes)
    expected = expected_summary(dict(enumerate(bodies)), min_revisit_bytes)
    assert collect_sorted_rows(records, *SUMMARY_COLUMNS) == expected

    record_rows = records.orderBy("page_id").collect()
    payloads = {row.record_id: row.payload for row in record_rows}
    restored = [
        payloads[row.refers_to_record or row.record_id].decode() for row in record_rows
    ]
    assert restored == [html or "" for html in bodies]


def test_handles_nulls_duplicates_and_header_injection(spark, tmp_path):
    malicious_url = "http://é.example/\r\nPage-ID: 9"
    rows = [
        (None, None, "a"),
        (2, malicious_url, "a"),
        (2, malicious_url, "a"),
        (None, "", "b"),
    ]
    records = round_trip(table(spark, PAGES_SCHEMA, rows), tmp_path)
    assert collect_sorted_rows(
        records, "page_id", "record_type", "refers_to", "url"
    ) == [
        (None, "response", None, "about:blank"),
        (None, "revisit", 2, "about:blank"),
        *[(2, "response", None, "http://é.example/%0D%0APage-ID:%209")] * 2,
    ]
    assert index_captures(records).count() == 4


def test_files_roll_over_records_are_seekable_and_orphan_files_are_ignored(
    spark, tmp_path
):
    rows = [
        (page_id, "http://a.example/", f"<p>{page_id}</p>") for page_id in range(12)
    ]
    write_warc(
        table(spark, PAGES_SCHEMA, rows).coalesce(1), str(tmp_path), file_bytes=1_500
    )
    files = list(tmp_path.glob("warc/*.warc.gz"))
    # Simulate a lost executor by leaving a truncated file that is not listed in any manifest.
    orphan_file = tmp_path / "warc" / "stray.warc.gz"
    orphan_file.write_bytes(files[0].read_bytes()[:-9])

    records = read_warc(list_archive_files(spark, str(tmp_path))).collect()
    assert len(files) > 2 and sorted(row.page_id for row in records) == list(range(12))
    for row in records:
        record = gzip.decompress(
            Path(row.file).read_bytes()[row.offset :][: row.length]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(b"\r\n\r\n<p>%d</p>\r\n\r\n" % row.page_id)
    with pytest.raises(PythonException, match="ends inside the record"):
        read_warc(table(spark, "file string", [(str(orphan_file),)])).collect()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merge_is_stable(runs):
    tagged_runs = [
        [(key, run_index) for key in run] for run_index, run in enumerate(runs)
    ]
    assert list(merge_runs(tagged_runs)) == sorted(
        entry for run in tagged_runs for entry in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.Blog.Example.org:443/A?y=2&x=1#top": "org,example,blog)/a?x=1&y=2",
        "http://example.org:8080": "org,example:8080)/",
        "Mailto:X": "mailto:x",
        None: "",
    }
    urls = table(spark, "url string", [(url,) for url in expected])
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected


def test_index_is_globally_sorted_and_hot_url_spans_parts(spark, tmp_path):
    rng = random.Random(0)
    hosts = rng.choices(["hot", "é", "z", "a"], [12, 1, 1, 1], k=600)
    rows = [
        (page_id, f"http://{host}.example/", str(page_id % 400), at(rng.randrange(90)))
        for page_id, host in enumerate(hosts)
    ]
    pages = table(spark, f"{PAGES_SCHEMA}, seen timestamp", rows)
    records = round_trip(pages, tmp_path, captured_at="seen")
    index = index_captures(records, run_size=37, part_size=100).cache()

    lines = collect_sorted_rows(
        index, "index_part", "index_line", "url_key", "timestamp", "page_id"
    )
    expected = [
        (f"example,{host})/", f"{row[3]:%Y%m%d%H%M%S}")
        for host, row in zip(hosts, rows)
    ]
    assert [line[2:4] for line in lines] == sorted(expected)
    assert sorted(line[4] for line in lines) == list(range(600))
    assert len({line[0] for line in lines if "hot" in line[2]}) >= 3
    for history in summarize_capture_histories(index).collect():
        url_lines = [line for line in lines if line[2] == history.url_key]
        assert (tuple(history.starts_at), history.n_captures) == (
            url_lines[0][:2],
            len(url_lines),
        )


def test_replay_restores_full_payloads_including_revisits(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, *["hot"] * 20]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    index = index_captures(
        round_trip(table(spark, PAGES_SCHEMA, rows), tmp_path)
    ).cache()
    replayed_df = replay_captures(
        with_conflicting_columns(index.union(index), "payload", "place"), index
    )
    expected = [(page_id, (html or "").encode()) for page_id, html in enumerate(bodies)]
    assert collect_sorted_rows(replayed_df, "page_id", "payload") == sorted(
        expected * 2
    )

    revisits = index.filter("record_type = 'revisit'")
    assert (
        collect_sorted_rows(replay_captures(revisits, revisits), "payload")
        == [(None,)] * 22
    )
    corrupted_index = index.withColumn("payload_digest", F.reverse("payload_digest"))
    with pytest.raises(PythonException, match="is not the indexed one"):
        replay_captures(corrupted_index, corrupted_index).collect()


def test_empty_table(spark, tmp_path):
    index = index_captures(round_trip(table(spark, PAGES_SCHEMA, []), tmp_path))
    assert index.collect() == replay_captures(index, index).collect() == []


def test_sample_pages_match_expected_summary(spark, data_root):
    bodies = {
        row["page_id"]: row["html"] for row in read_sample_rows(data_root, "pages")
    }
    captures = queries.archived_captures(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(captures, *SUMMARY_COLUMNS) == expected_summary(bodies)
