"""Test the quality classifier against a direct computation and held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from trackpulse.llm import queries
from trackpulse.llm.corpus import held_out, fit_quality_model
from trackpulse.llm.quality import (
    STATISTICS,
    fit_discriminant,
    with_quality,
    with_statistics,
)


def test_statistics_of_short_text(spark):
    stats_df = with_statistics(
        documents(spark, ["no", "no no no no ÉTÉ,\n12345$", None])
    )
    _, (_, text_stats), (_, null_stats) = collect_sorted_rows(
        stats_df, "doc_id", "statistics"
    )
    ratios = [3 / 43, 5 / 43, 1 / 43, 1 / 43, 5 / 43, 4 / 10, 3 / 10, 3 / 10, 1 / 10]
    log_lengths = [math.log(24), math.log(4)]
    assert text_stats == pytest.approx(
        [*log_lengths, *(math.asin(math.sqrt(ratio)) for ratio in ratios)]
    )
    assert null_stats == [0] * len(STATISTICS)


def test_scores_match_posteriors_of_regularized_gaussians(spark):
    rng = np.random.default_rng(0)
    labels = (np.arange(90) % 3 > 0).astype(int)
    features = rng.normal(size=(90, len(STATISTICS))) * (1 + 0.3 * labels[:, None])
    rows = list(zip(range(90), features.tolist(), labels.tolist()))
    stats_df = table(
        spark, "doc_id bigint, statistics array<double>, quality int", rows
    )
    scored_df = with_quality(
        stats_df, fit_discriminant(stats_df, pooling=0.3, shrinkage=0.2)
    )

    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate([31 / 92, 61 / 92]):
        blended_cov = (
            0.7 * class_covs[label] + 0.3 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        covariance = 0.8 * blended_cov + np.diag(0.2 * features.var(axis=0))
        centered = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    _, scores, predicted = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)
    assert list(predicted) == [int(score >= 0.3) for score in scores]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_root, "labels")
    }
    scored_rows = (
        queries.quality_scores(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in scored_rows
            if labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_held_out_labels_do_not_affect_model(spark):
    stats_df = with_statistics(
        documents(spark, [generate_prose(30, seed) for seed in range(40)])
    )
    labels_df = stats_df.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    flipped_df = labels_df.withColumn(
        "quality", (F.col("quality") + held_out().cast("int")) % 2
    )
    model, flipped_model = (
        fit_quality_model(stats_df, df) for df in (labels_df, flipped_df)
    )
    assert model.good.whitening == pytest.approx(
        flipped_model.good.whitening, rel=1e-6, abs=1e-6
    )


@pytest.mark.parametrize(
    "label, wanted",
    [("null", {0.5}), ("1", {13 / 14}), ("0", {1 / 14}), ("doc_id = 10", None)],
)
def test_edge_case_texts_with_few_or_no_labels(spark, label, wanted):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "statistics", "Score", "predicted", "label"
    )
    stats_df = with_statistics(docs).withColumn("quality", F.expr(f"int({label})"))
    rows = collect_sorted_rows(
        with_quality(stats_df, fit_discriminant(stats_df)), "doc_id", "score"
    )
    scores = [score for _, score in rows]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[6] == scores[7]
    assert wanted is None or sorted(set(scores)) == pytest.approx(sorted(wanted))


def test_empty_table(spark):
    stats_df = with_statistics(documents(spark, [])).withColumn("quality", F.lit(1))
    assert with_quality(stats_df, fit_discriminant(stats_df)).collect() == []
