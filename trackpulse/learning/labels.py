"""Split manual review labels into training and test sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.match_quality import latest_review_labels

# Reviewed posts whose id is a multiple of this are held out for testing.
HOLD_OUT_EVERY = 5


def split_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed post's true_track and split_name ('train' or 'test')."""
    split_name = F.when(F.col("id_tweet") % HOLD_OUT_EVERY == 0, "test").otherwise(
        "train"
    )
    return latest_review_labels(reviews).withColumn("split_name", split_name)


def with_labels(posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add true_track and split_name to posts; those without a review are 'unlabelled'."""
    labelled = posts.join(split_labels(reviews), "id_tweet", "left")
    return labelled.fillna("unlabelled", ["split_name"])
