"""Tests for fetching and landing API responses. Services are stubbed; no network is used."""

import io
import json
import urllib.error
from itertools import pairwise
from unittest.mock import patch
from urllib.parse import parse_qs, urlsplit

import pytest

from tests import builders
from tests.builders import (
    land,
    post,
    post_page,
    collect_sorted_rows,
    search_page,
    track,
)
from tests.elsewhere import run_in_subprocess
from trackpulse.jobs import fetch, ingest
from trackpulse.sources.responses import read_posts
from trackpulse.sources.service import NO_RESPONSE, Client, HttpGet, Reply, fetch_all
from trackpulse.sources.tables import read_table


def test_fetch_lands_all_ingest_inputs_without_duplicate_requests(spark, tmp_path):
    texts = {
        1: "#NowPlaying Red Sky",
        2: "#NowPlaying Red Sky",
        3: "lunch",
        4: "#NowPlaying",
    }
    bodies = {
        "#NowPlaying": post_page(0, *[post(*item) for item in texts.items()])["body"],
        "4": post_page(0)["body"],
        "Red Sky": search_page(0, "Red Sky", track("T2", "Red Sky"))["body"],
        "lunch": search_page(0, "lunch")["body"],
        "T2": builders.feature_page(0, builders.features("T2"))["body"],
    }
    rate_limited_keys = ["Red Sky"]

    def fake_get(url: str) -> Reply:
        params = parse_qs(urlsplit(url).query)
        (request_key,) = params.get("since_id") or params.get("ids") or params["query"]
        if request_key in rate_limited_keys:
            rate_limited_keys.remove(request_key)
            return Reply(429, "{}")
        return Reply(200, bodies[request_key])

    client = Client(
        "https://service.example", fake_get, 1_000, connections=2, first_backoff=0.01
    )
    landing_dir = str(tmp_path / "input")
    for _ in range(2):
        fetch.poll_posts(spark, landing_dir, client)
        fetch.fetch_track_lookups(spark, landing_dir, client)

    assert collect_sorted_rows(
        read_table(spark, landing_dir, "post_pages"), "page_id"
    ) == [(1,), (2,)]
    searches_df = read_table(spark, landing_dir, "search_pages")
    assert collect_sorted_rows(searches_df, "status_code") == [(200,), (200,), (429,)]
    assert read_table(spark, landing_dir, "feature_pages").count() == 1
    batch_df = ingest.extract_batch(spark, landing_dir, str(tmp_path / "staging"))
    assert collect_sorted_rows(batch_df, "id_tweet", "id_track", "energy") == [
        (1, "T2", 0.75),
        (2, "T2", 0.75),
    ]


def test_poll_lands_all_posts_after_failure_between_pages(spark, tmp_path):
    service_state = {"newest": 250, "requests_left": 2}

    def fake_get(url: str) -> Reply:
        service_state["requests_left"] -= 1
        if service_state["requests_left"] < 0:
            return Reply(503, None)
        params = {
            name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        max_id = int(params.get("next_token", service_state["newest"]))
        since_id = int(params.get("since_id", 0))
        ids = range(max_id, since_id, -1)
        meta = {"next_token": str(ids[100])} if len(ids) > 100 else {}
        data = [{"id": str(post_id), "text": "x"} for post_id in ids[:100]]
        return Reply(200, json.dumps({"data": data, "meta": meta}))

    client = Client("https://service.example", fake_get, 1_000, attempts=1)
    with pytest.raises(ConnectionError):
        fetch.poll_posts(spark, str(tmp_path), client)
    service_state.update(newest=370, requests_left=3)
    fetch.poll_posts(spark, str(tmp_path), client, per_landing=1)
    posts_df = read_posts(read_table(spark, str(tmp_path), "post_pages"))
    assert collect_sorted_rows(posts_df, "id_tweet") == [
        (post_id,) for post_id in range(1, 371)
    ]


def test_auth_failure_aborts_run_and_keeps_earlier_responses(spark, tmp_path):
    bodies = {text: search_page(0, text)["body"] for text in "abc"}

    def fake_get(url: str) -> Reply:
        return Reply(200, bodies[url[-1]]) if url[-1] in bodies else Reply(401, None)

    page = post_page(1, *[post(*item) for item in enumerate("abcde")])
    landing_dir = land(tmp_path, post_pages=[page])
    with pytest.raises(PermissionError, match="renew"):
        fetch.fetch_track_lookups(
            spark, landing_dir, Client("", fake_get, 1_000, 1), per_landing=3
        )
    statuses = collect_sorted_rows(
        read_table(spark, landing_dir, "search_pages"), "status_code"
    )
    assert statuses == [(200,), (200,), (200,), (401,)]


def test_rate_limits_requests_and_retries_only_transient_failures(spark):
    def fake_get(url: str) -> Reply:
        return Reply(int(url), None)

    client = Client(
        "", fake_get, requests_per_second=10, connections=1, attempts=3, first_backoff=0
    )
    requests_df = spark.createDataFrame([("503",), ("404",), ("200",)], ["path"])
    responses = collect_sorted_rows(fetch_all(requests_df, client))
    assert sorted(status for _, status, _ in responses) == [200, 404, 503, 503, 503]
    intervals = [
        (later[0] - earlier[0]).total_seconds()
        for earlier, later in pairwise(responses)
    ]
    assert sum(intervals) > 0.35


def test_converts_http_errors_to_replies():
    # Dummy token, not a real credential.
    http_get = HttpGet(lambda: "not-a-real-token")
    rate_limit_error = urllib.error.HTTPError(
        "", 429, "", {"Retry-After": "7"}, io.BytesIO(b"slow down")
    )
    with patch(
        "urllib.request.urlopen", side_effect=[rate_limit_error, TimeoutError()]
    ) as urlopen:
        replies = [http_get("https://service.example") for _ in range(2)]
    assert replies == [Reply(429, "slow down", 7.0), Reply(NO_RESPONSE, None)]
    assert (
        urlopen.call_args.args[0].get_header("Authorization")
        == "Bearer not-a-real-token"
    )


def test_executors_do_not_need_package_installed(tmp_path):
    (tmp_path / "batch.csv").write_text("a\nb\n")
    script = """
        from trackpulse.sources.csv_records import read_csv_lines
        from trackpulse.sources.service import Client, Reply, fetch_all
        paths = read_csv_lines(spark, "batch.csv").selectExpr("csv_text as path")
        assert fetch_all(paths, Client("", lambda url: Reply(200, url))).count() == 2
    """
    run_in_subprocess(script, tmp_path)
