"""Test that indexed catalog matching agrees with brute force while scoring far fewer candidates."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import at, create_table_df, play, collect_sorted_rows, track
from trackpulse.operators import searches
from trackpulse.operators.catalog_index import build_index
from trackpulse.operators.fuzzy_matching import one_edit_pairs
from trackpulse.operators.match_quality import sample_for_review
from trackpulse.operators.matching import match_catalog, score_candidates


def create_cleaned_posts(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "id_tweet bigint, text_tweet string"
    )


@pytest.mark.parametrize("k", [1, 4])
def test_top_k_tracks_match_brute_force(spark, many_partitions, k):
    rng = random.Random(k)

    def random_phrase(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdefghij", range(10, 0, -1), k=rng.randint(0, max_words))
        )

    tracks = [
        track(
            f"T{i}",
            random_phrase(2),
            random_phrase(3),
            popularity=rng.choice([None, 1, 2]),
        )
        for i in range(400)
    ]
    texts = [random_phrase(7) for _ in range(300)]

    expected = []
    for id_tweet, text in enumerate(texts):
        tokens = set(text.split())
        ranked = sorted(
            (
                -len(
                    tokens & {*row["name"].split(), *row["artists"][0]["name"].split()}
                ),
                -(row["popularity"] or 0),
                row["id_track"],
            )
            for row in tracks
            if row["name"] and set(row["name"].split()) <= tokens
        )
        expected += [
            (id_tweet, rank, candidate[2], -candidate[0])
            for rank, candidate in enumerate(ranked[:k], 1)
        ]

    matched = match_catalog(
        create_cleaned_posts(spark, texts), create_table_df(spark, "tracks", tracks), k
    )
    assert (
        collect_sorted_rows(matched, "id_tweet", "match_rank", "id_track", "score")
        == expected
    )


def test_candidates_are_pruned_when_many_tracks_share_a_title(spark):
    same_title_tracks = [
        track(f"T{i}", "Love", f"The Band{i}", popularity=i) for i in range(2_000)
    ]
    posts = create_cleaned_posts(spark, ["love", "the love", "love by the band7"])
    candidates = score_candidates(
        posts, build_index(create_table_df(spark, "tracks", same_title_tracks))
    )
    expected = [(0, "T1999", 1), (1, "T1999", 2), (2, "T1999", 2), (2, "T7", 3)]
    assert collect_sorted_rows(candidates, "id_tweet", "id_track", "score") == expected


def test_matches_title_at_end_of_long_text(spark):
    text = " ".join(f"word{i}" for i in range(3_000)) + " blue moon"
    tracks = create_table_df(spark, "tracks", [track("T", "Blue Moon")])
    matched = match_catalog(create_cleaned_posts(spark, [text]), tracks)
    assert collect_sorted_rows(matched, "id_track", "score") == [("T", 2)]


def test_one_edit_pairs_match_brute_force(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("ab", repeat=length)
    ]

    def generate_single_edits(word: str) -> set[str]:
        return {
            word[:pos] + replacement + word[pos + width :]
            for pos, replacement, width in product(
                range(len(word) + 1), ("", "a", "b"), (0, 1)
            )
        } - {word}

    words_df = spark.createDataFrame([(word,) for word in words])
    pairs = one_edit_pairs(words_df.toDF("title_token"), words_df.toDF("post_token"))
    assert collect_sorted_rows(pairs) == sorted(
        (a, b) for a in words for b in generate_single_edits(a) & set(words)
    )


def test_request_batches_are_filled_with_deduplicated_ids(spark, many_partitions):
    ids = [f"T{i}" for i in range(250)]
    rows = [
        play(i, id_track=id_track) for i, id_track in enumerate([*ids, "T0", "", None])
    ]
    batches = searches.track_id_batches(create_table_df(spark, "plays", rows))
    assert dict(collect_sorted_rows(batches, "id_track", "n_plays")) == dict.fromkeys(
        ids, 1
    ) | {"T0": 2}
    id_lists = [
        ids_csv.split(",")
        for _, ids_csv in collect_sorted_rows(searches.build_request_id_lists(batches))
    ]
    assert [len(id_list) for id_list in id_lists] == [100, 100, 50]
    assert sorted(sum(id_lists, [])) == sorted(ids)


def test_review_sample_is_uniform_and_deterministic(spark):
    rows = [play(i, created_at=None) for i in (-1, -2)]
    rows += [play(i, created_at=at(days=i // 100)) for i in range(4_003)]
    plays = create_table_df(spark, "plays", rows)

    def collect_sample(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            sample_for_review(df, seed=seed), "id_tweet", "sample_no", "n_day_plays"
        )

    sample = collect_sample(plays, 1)
    assert (
        sample
        == collect_sample(plays.orderBy(F.desc("id_tweet")).repartition(3), 1)
        != collect_sample(plays, 2)
    )
    assert [n_day_plays for _, _, n_day_plays in sample] == [100] * 400 + [3] * 3
    positions = [
        (id_tweet % 100 + 0.5) / n_day_plays for id_tweet, _, n_day_plays in sample
    ]
    assert sum(positions) / len(sample) == pytest.approx(
        0.5, abs=1.2 / len(sample) ** 0.5
    )
