"""Counts of the entities removed by cleaning (tags, mentions, hosts) and hashtag co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.entities import distinct_lowercase, other_hashtags
from trackpulse.functions.text import url_host
from trackpulse.graphs.communities import find_communities
from trackpulse.operators.joins import explode_pairs, lookup_join
from trackpulse.operators.posts import dedupe_feed_posts
from trackpulse.operators.ranking import top_per_group
from trackpulse.session import compute_and_materialize, materialize


def top_entities(posts: DataFrame, n: int = 20) -> DataFrame:
    """Return a feed's top ``n`` hashtags, cashtags, mentions and link hosts by post count."""
    entity_cols = {
        "hashtag": F.col("entities.hashtags.tag"),
        "cashtag": F.col("entities.cashtags.tag"),
        "mention": F.col("entities.mentions.username"),
        "host": F.transform("entities.urls.expanded_url", url_host),
    }
    normalized_cols = [
        distinct_lowercase(column).alias(kind) for kind, column in entity_cols.items()
    ]
    counts = (
        dedupe_feed_posts(posts.select("id_tweet", "fetched_at", *normalized_cols))
        .unpivot([], list(entity_cols), "kind", "texts")
        .select("kind", F.explode("texts").alias("entity_text"))
        .groupBy("kind", "entity_text")
        .agg(F.count("*").alias("n_posts"))
    )
    top = top_per_group(
        counts, ["kind"], [F.desc("n_posts"), "entity_text"], n, "entity_rank"
    )
    return top.select("kind", "entity_rank", "entity_text", "n_posts")


def _count_tag_sets(posts: DataFrame) -> DataFrame:
    """Count the posts for each distinct set of tags, including the empty set."""
    tags = F.sort_array(other_hashtags(F.col("entities"))).alias("tags")
    deduped = dedupe_feed_posts(posts.select("id_tweet", "fetched_at", tags))
    tag_sets = deduped.groupBy("tags").agg(
        F.min("id_tweet").alias("set_id"), F.count("*").alias("n_posts")
    )
    return materialize(tag_sets)


def _tag_counts(tag_sets: DataFrame) -> DataFrame:
    exploded = tag_sets.select(F.explode("tags").alias("tag"), "n_posts")
    return exploded.groupBy("tag").agg(F.sum("n_posts").alias("n_with_tag"))


def _frequent_pairs(tag_sets: DataFrame, min_posts: int) -> DataFrame:
    """Find frequent tag pairs, pruning infrequent tags first and pairing once per distinct set."""
    frequent_tags = _tag_counts(tag_sets).filter(F.col("n_with_tag") >= min_posts)
    set_members = tag_sets.filter(F.size("tags") > 1).select(
        "set_id", "n_posts", F.explode("tags").alias("tag")
    )
    pruned_sets = (
        lookup_join(set_members, frequent_tags, "tag")
        .groupBy("set_id", "n_posts")
        .agg(F.sort_array(F.collect_list(F.struct("tag", "n_with_tag"))).alias("tags"))
    )
    return (
        explode_pairs(pruned_sets, "tags", "a", "b")
        .groupBy(F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"))
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.max("a.n_with_tag").alias("n_a"),
            F.max("b.n_with_tag").alias("n_b"),
        )
        .filter(F.col("n_posts") >= min_posts)
    )


def hashtag_pairs(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_posts`` posts, with their lift."""
    tag_sets = _count_tag_sets(posts)
    n_total = tag_sets.agg(F.sum("n_posts")).scalar()
    lift = (
        F.col("n_posts").cast("double")
        * n_total
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return _frequent_pairs(tag_sets, min_posts).withColumn("lift", lift)


def hashtag_communities(posts: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Group tags into communities that co-occur more often than their frequencies predict.

    Returns tag, community (named after its most frequent tag), the community's n_tags and the
    tag's n_posts. A tag that never co-occurs with another forms a singleton community.
    """
    tag_sets = _count_tag_sets(posts)
    pairs = _frequent_pairs(tag_sets, min_posts=1)
    edges = pairs.selectExpr("tag_a as src", "tag_b as dst", "n_posts as weight")
    labels = compute_and_materialize(
        posts.sparkSession, lambda: find_communities(edges, resolution)
    )
    tags = _tag_counts(tag_sets).join(labels.toDF("tag", "label"), "tag", "left")
    tags = tags.withColumn("label", F.coalesce("label", "tag"))
    communities = tags.groupBy("label").agg(
        F.min_by("tag", F.struct(-F.col("n_with_tag"), "tag")).alias("community"),
        F.count("*").alias("n_tags"),
    )
    return lookup_join(tags, communities, "label").select(
        "tag", "community", "n_tags", F.col("n_with_tag").alias("n_posts")
    )
