"""Classify whether posts mention a track, to avoid running searches for those that do not."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.entities import STRIPPED_ENTITY_TYPES, strip_entities
from trackpulse.functions.text import words_of
from trackpulse.learning.labels import with_labels
from trackpulse.operators.posts import dedupe_feed_posts
from trackpulse.session import materialize, scratch_location

# Feature hashing keeps the model at this size regardless of the vocabulary size.
N_FEATURES = 1 << 14


def _extract_terms(text: Column, entities: Column) -> Column:
    """Return a post's words, punctuation and bucketed counts of words, capitalised words and entities."""
    counts = {
        "words": F.regexp_count(text, F.lit(r"\S+")),
        "capitalised": F.regexp_count(text, F.lit(r"\p{Upper}\S*")),
        **{
            entity_type: F.array_size(entities[entity_type])
            for entity_type in (*STRIPPED_ENTITY_TYPES, "annotations")
        },
    }
    count_buckets = [
        F.concat_ws("=", F.lit(name), F.floor(2 * F.log2(count + 1)).cast("string"))
        for name, count in counts.items()
    ]
    punctuation = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{Punct}"), 0))
    return F.concat(words_of(text), punctuation, F.array(*count_buckets))


def classify_track_posts(posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each feed post's split_name, label and probability of mentioning a track.

    Fits a logistic regression over hashed terms on the training split only. Unless that split
    contains both classes, every post gets the Laplace-smoothed positive rate.
    """
    stripped = posts.withColumn("text", strip_entities(posts.text, posts.entities))
    tokenized = stripped.select(
        "id_tweet",
        "fetched_at",
        _extract_terms(F.col("text"), F.col("entities")).alias("terms"),
    )
    label = F.when(
        F.col("split_name") != "unlabelled", F.col("true_track").isNotNull().cast("int")
    )
    labelled = with_labels(dedupe_feed_posts(tokenized), reviews)
    labelled = materialize(
        labelled.select("id_tweet", "split_name", label.alias("label"), "terms")
    )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    examples = hashing_tf.transform(labelled)
    training = examples.filter("split_name = 'train'")
    n_examples, n_positive = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        scored = labelled.withColumn(
            "probability", F.lit((n_positive + 1) / (n_examples + 2))
        )
    else:
        # Without standardization all terms get the same penalty, so rare words get small weights.
        estimator = LogisticRegression(
            regParam=2 / n_examples, standardization=False, maxIter=30
        )
        # Save and reload the model to drop its training summary. The summary references the
        # session, which cannot be serialized to tasks once it has observed metrics.
        model_path = scratch_location(posts.sparkSession, "model")
        estimator.fit(training).save(model_path)
        scored = LogisticRegressionModel.load(model_path).transform(examples)
        scored = scored.withColumn(
            "probability", vector_to_array(scored.probability)[1]
        )
    return scored.select("id_tweet", "split_name", "label", "probability")
