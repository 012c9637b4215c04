"""Test the ML models against brute-force results and held-out labels."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    features,
    create_table_df,
    land,
    post,
    collect_sorted_rows,
    track,
)
from tests.comparing import assert_same_rows, run_sql
from trackpulse.learning import (
    match_ranker,
    moods,
    neighbours,
    popularity,
    post_classifier,
    sound,
)
from trackpulse.operators.posts import clean_feed
from trackpulse.plans.expected import expected_sql
from trackpulse.plans.learning import queries
from trackpulse.schemas import TABLE_SCHEMAS, UNIT_MEASURES
from trackpulse.sources.tables import read_table

FEATURE_COLUMNS = list(UNIT_MEASURES)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def awkward(spark):
    return {
        name: create_table_df(spark, name, rows)
        for name, rows in generate_edge_case_tables().items()
    }


def expected(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(expected_sql(name), data_dir).to_pandas()


def load_feature_points(data_dir: str, feature_cols: list[str]) -> pd.DataFrame:
    return (
        expected("latest_features", data_dir)
        .set_index("id_track")[feature_cols]
        .dropna()
    )


def create_features_df(spark, points):
    rows = [
        features(f"T{i:04}", **dict(zip(FEATURE_COLUMNS, point)))
        for i, point in enumerate(points)
    ]
    return create_table_df(spark, "track_features", rows)


@pytest.mark.parametrize(
    "n_points, tracks_per_cell", [(3, 2_000), (900, 16), (900, 100), (3_000, 1_200)]
)
def test_nearest_neighbours_match_brute_force(spark, n_points, tracks_per_cell):
    points = np.random.default_rng(0).random((n_points, 7)).round(1) ** 3
    points[::3] = points[0]
    points[1] = 50
    result = neighbours.find_similar_tracks(
        create_features_df(spark, points), 5, tracks_per_cell
    ).toPandas()

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    result = result.sort_values(["id_track", "neighbour_rank"])
    track_idx, neighbour_idx = (
        result[name].str[1:].astype(int) for name in ("id_track", "neighbour_id")
    )
    assert (track_idx != neighbour_idx).all() and not result.duplicated(
        ["id_track", "neighbour_id"]
    ).any()
    assert result["distance"].to_numpy() == pytest.approx(
        distances[track_idx, neighbour_idx]
    )
    assert result["distance"].to_numpy() == pytest.approx(
        np.sort(distances)[:, 1:6].ravel()
    )


def test_hot_cell_is_searched_in_bounded_batches(spark, monkeypatch):
    nearest_pairs = neighbours._nearest_pairs

    def nearest_pairs_with_limit(query_tracks, *args):
        if len(query_tracks) > 300:
            raise MemoryError(f"{len(query_tracks)} tracks search one cell at once")
        return nearest_pairs(query_tracks, *args)

    monkeypatch.setattr(neighbours, "_nearest_pairs", nearest_pairs_with_limit)
    points = np.random.default_rng(0).random((1_500, 7))
    result = neighbours.find_similar_tracks(
        create_features_df(spark, points), 5, tracks_per_cell=100
    )
    result = result.toPandas().sort_values(["id_track", "neighbour_rank"])
    expected_idx = np.linalg.norm(points[:, None] - points, axis=2).argsort()[:, 1:6]
    assert list(result["neighbour_id"]) == [f"T{i:04}" for i in expected_idx.ravel()]


def test_cell_search_with_infinite_radius_uses_bounded_memory():
    points = np.random.default_rng(0).random((2_048, 7))
    cells = neighbours.Cells.from_points(points, 4)
    tracemalloc.start()
    try:
        sizes = [len(rows) for _, rows in cells.near(points, np.full(2_048, np.inf))]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [2_048] * 512
    assert peak_bytes < 30 * points.nbytes


def test_mood_clusters_are_compact_and_converged(spark, sample):
    result = queries.cluster_track_moods(spark, sample).toPandas().set_index("id_track")
    points = load_feature_points(sample, FEATURE_COLUMNS)
    assert sorted(result.index) == sorted(points.index)
    result = result.loc[points.index]
    centroids = points.groupby(result["mood_id"]).mean()
    assert list(centroids.index) == list(range(8))

    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result["distance"].to_numpy() == pytest.approx(
        distances[range(len(distances)), result["mood_id"]]
    )
    assert (distances.argmin(axis=1) == result["mood_id"]).mean() > 0.99
    assert (result["distance"] ** 2).sum() < 0.2 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("n_distinct", [1, 8])
def test_few_distinct_points_each_get_their_own_cluster(spark, n_distinct):
    points = [[0.0] * 7] * 200 + [[i / 10] * 7 for i in range(n_distinct)]
    actual = collect_sorted_rows(
        moods.cluster_track_moods(create_features_df(spark, points)),
        "mood_id",
        "distance",
    )
    assert sorted(set(actual)) == [(i, 0.0) for i in range(n_distinct)]


def test_small_outlier_group_in_large_table_gets_its_own_cluster(spark):
    dense_exprs = [f"0.01 * rand({i}) + if(id % 7 = {i}, 0.3, 0)" for i in range(7)]
    feature_exprs = [
        f"if(id < 3, 1, {expr}) as {name}"
        for name, expr in zip(FEATURE_COLUMNS, dense_exprs)
    ]
    features_df = spark.range(60_000).selectExpr(
        "string(id) as id_track", *feature_exprs
    )
    clustered_df = moods.cluster_track_moods(
        features_df.to(create_table_df(spark, "track_features", []).schema)
    )
    assert collect_sorted_rows(clustered_df.groupBy("mood_id").count(), "count") == [
        (3,),
        *[(8_571,)] * 7,
    ]


def test_ranker_uses_labels_to_disambiguate_similar_tracks(spark):
    tracks = [track("T1", "Red Sky", "Bo", popularity=90), track("T2", "Red Sky", "Bo")]
    posts = clean_feed(
        create_table_df(spark, "posts", [post(i, "Red Sky Bo") for i in (1, 2, 3)])
    )
    reviews = create_table_df(
        spark, "match_reviews", [{"review_id": 1, "id_tweet": 1, "id_track": "T2"}]
    )
    ranked = match_ranker.learn_match_ranker(
        posts, create_table_df(spark, "tracks", tracks), reviews
    )
    assert collect_sorted_rows(ranked, "id_track") == [("T2",)] * 3


def test_pca_matches_numpy_svd(spark, sample):
    points = load_feature_points(sample, list(sound.PCA_MEASURES)).sort_index()
    standardized = ((points - points.mean()) / points.std()).to_numpy()
    axes = np.linalg.svd(standardized, full_matrices=False).Vh[:2]
    expected_components = np.array(
        [standardized @ axis * np.sign(max(axis, key=abs)) for axis in axes]
    )
    ids, *components = zip(
        *collect_sorted_rows(queries.audio_feature_components(spark, sample))
    )
    assert list(ids) == list(points.index)
    assert np.array(components) == pytest.approx(expected_components, abs=1e-8)


def test_pca_handles_few_tracks_and_constant_features(spark):
    points = [[energy] + [0.1] * 6 for energy in (0.2, 0.4, 0.6)]
    components = collect_sorted_rows(
        sound.audio_feature_components(create_features_df(spark, points)), "pc1", "pc2"
    )
    assert np.array(components) == pytest.approx(np.array([(-1, 0), (0, 0), (1, 0)]))
    two_track_df = sound.audio_feature_components(create_features_df(spark, points[:2]))
    assert collect_sorted_rows(two_track_df, "pc1", "pc2") == [(None, None)] * 2


def test_classifier_separates_held_out_posts(spark, sample):
    scored = queries.classify_track_posts(spark, sample).toPandas()
    assert scored["id_tweet"].is_unique and scored["probability"].between(0, 1).all()
    test = scored.query("split_name == 'test'")
    positive_scores, negative_scores = (
        test["probability"][test["label"] == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.75


def test_classifier_runs_in_session_with_observed_metrics(spark, awkward):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored = post_classifier.classify_track_posts(
        awkward["posts"], awkward["match_reviews"]
    )
    assert len(set(collect_sorted_rows(scored, "probability"))) > 1


def test_popularity_model_beats_mean_baseline_on_held_out_tracks(spark, sample):
    predictions = queries.predict_popularity(spark, sample).toPandas()
    assert predictions["predicted"].between(0, 100).all()
    train, test = (
        predictions[predictions["split_name"] == name] for name in ("train", "test")
    )
    error = np.linalg.norm(test["predicted"] - test["popularity"])
    assert error < 0.65 * np.linalg.norm(
        train["popularity"].mean() - test["popularity"]
    )


def test_held_out_labels_do_not_leak_into_models(awkward):
    posts, tracks, reviews = (
        awkward["posts"],
        awkward["tracks"],
        awkward["match_reviews"],
    )
    altered_reviews = reviews.withColumn(
        "id_track", F.expr("if(id_tweet % 5 = 0, 'T1', id_track)")
    )
    ranked = [
        match_ranker.learn_match_ranker(clean_feed(posts), tracks, df, min_confidence=0)
        for df in (reviews, altered_reviews)
    ]
    classified = [
        post_classifier.classify_track_posts(posts, df)
        for df in (reviews, altered_reviews)
    ]

    suffixed_id = F.expr("if(id_track < 'T5', id_track || 'x', id_track)")
    tracks = tracks.withColumn("id_track", suffixed_id)
    track_features = awkward["track_features"].withColumn("id_track", suffixed_id)
    altered_tracks = tracks.withColumn(
        "popularity", F.expr("popularity + if(id_track < 'T5', 0, 9)")
    )
    predicted = [
        popularity.predict_popularity(df, track_features)
        for df in (tracks, altered_tracks)
    ]

    for results in (ranked, classified, predicted):
        assert_same_rows(
            *[result.drop("label", "popularity").toArrow() for result in results]
        )


def test_models_return_default_scores_without_labels(spark, awkward):
    empty_reviews = create_table_df(spark, "match_reviews", [])
    scored = post_classifier.classify_track_posts(awkward["posts"], empty_reviews)
    assert set(collect_sorted_rows(scored, "split_name", "label", "probability")) == {
        ("unlabelled", None, 0.5)
    }
    predicted = popularity.predict_popularity(
        awkward["tracks"], awkward["track_features"]
    )
    assert set(collect_sorted_rows(predicted, "predicted")) == {(50.0,)}


@pytest.mark.parametrize(
    "query",
    [
        queries.learn_match_ranker,
        queries.classify_track_posts,
        queries.predict_popularity,
        queries.similar_tracks,
        queries.cluster_track_moods,
        queries.audio_feature_components,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert (
        query(spark, land(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))).collect() == []
    )
