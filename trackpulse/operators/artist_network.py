"""Analysis of the artist collaboration graph, in which shared tracks link artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.artists import credited_artist_ids
from trackpulse.graphs.components import connected_components
from trackpulse.graphs.pagerank import pagerank
from trackpulse.operators.joins import explode_pairs, lookup_join
from trackpulse.operators.tracks import with_play_counts
from trackpulse.session import materialize, materialize_table

# Collaborator pairs are enumerated only for lineups up to this size; larger lineups are aggregated.
MAX_SMALL_LINEUP_SIZE = 32


def _explode_artist_credits(tracks: DataFrame) -> DataFrame:
    """Return one row per artist and distinct lineup, with its size, first artist and track count."""
    lineups = (
        tracks.groupBy(credited_artist_ids(tracks.artists).alias("artist_ids"))
        .agg(F.count("*").alias("n_tracks"))
        .withColumn("line_up", F.monotonically_increasing_id())
    )
    credits = lineups.selectExpr(
        "line_up",
        "n_tracks",
        "size(artist_ids) as n_credited",
        "get(artist_ids, 0) as first_id",
        "explode(artist_ids) as artist_id",
    )
    return materialize_table(credits)


def _count_collaborators(credits: DataFrame) -> DataFrame:
    """Count each artist's distinct collaborators.

    Artists with the same set of large lineups (the ``ensembles`` column) have the same
    collaborators in those lineups. These are counted once per set, which avoids enumerating all
    pairs in a large lineup. Small lineups add only collaborators who share no large lineup.
    """
    is_large = F.col("n_credited") > MAX_SMALL_LINEUP_SIZE
    large_lineups = F.sort_array(
        F.collect_set(F.when(is_large, F.col("line_up")))
    ).alias("ensembles")
    artists = materialize_table(credits.groupBy("artist_id").agg(large_lineups))

    lineup_sets = (
        artists.groupBy("ensembles")
        .count()
        .withColumn("line_up", F.explode("ensembles"))
    )
    large_lineup_counts = (
        lineup_sets.select("ensembles", "line_up")
        .join(lineup_sets.withColumnRenamed("ensembles", "theirs"), "line_up")
        .filter("line_up = array_min(array_intersect(ensembles, theirs))")
        .groupBy("ensembles")
        .agg((F.sum("count") - 1).alias("n_in_ensembles"))
    )
    members = lookup_join(
        credits.filter(~is_large & (F.col("n_credited") > 1)), artists, "artist_id"
    )
    small_lineup_counts = (
        members.join(
            members.selectExpr("line_up", "artist_id partner", "ensembles theirs"),
            "line_up",
        )
        .filter("artist_id != partner and not arrays_overlap(ensembles, theirs)")
        .groupBy("artist_id")
        .agg(F.count_distinct("partner").alias("n_elsewhere"))
    )
    artist_counts = lookup_join(artists, large_lineup_counts, "ensembles", "left")
    return artist_counts.join(small_lineup_counts, "artist_id", "left").selectExpr(
        "artist_id",
        "coalesce(n_in_ensembles, 0) + coalesce(n_elsewhere, 0) as n_partners",
    )


def artist_collaborations(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the shared track count, total plays and most played track for each artist pair."""
    track_artists = tracks.select(
        "id_track", credited_artist_ids(tracks.artists).alias("artist_ids")
    )
    shared_tracks = with_play_counts(
        track_artists.filter(F.size("artist_ids") > 1), plays
    )
    lineups = shared_tracks.groupBy("artist_ids").agg(
        F.count("*").alias("n_tracks"),
        F.sum("n_plays").alias("n_plays"),
        F.min(F.struct(-F.col("n_plays"), "id_track")).alias("top"),
    )
    pairs = explode_pairs(lineups, "artist_ids", "artist_a", "artist_b")
    return pairs.groupBy("artist_a", "artist_b").agg(
        F.sum("n_tracks").alias("n_tracks"),
        F.sum("n_plays").alias("n_plays"),
        F.min("top")["id_track"].alias("top_track"),
    )


def artist_components(tracks: DataFrame) -> DataFrame:
    """Return each artist's connected component, its size and the artist's collaborator count.

    A component is identified by its lowest artist id.
    """
    credits = _explode_artist_credits(tracks)
    # Linking each artist to the lineup's first artist gives the same components as all pairs.
    star_edges = credits.selectExpr("first_id as src", "artist_id as dst")
    components = connected_components(star_edges).withColumnRenamed("node", "artist_id")
    artists = materialize(
        _count_collaborators(credits)
        .join(components, "artist_id", "left")
        .withColumn("component", F.coalesce("component", "artist_id"))
    )
    component_stats = artists.groupBy("component").agg(
        F.min("artist_id").alias("component_id"), F.count("*").alias("n_artists")
    )
    return lookup_join(artists, component_stats, "component").select(
        "artist_id", "component_id", "n_artists", "n_partners"
    )


def artist_influence(tracks: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph, normalized to a mean of 1.

    Artists without collaborators are dangling nodes. Redistributing their rank scales all scores
    by the same factor, so they are excluded from the iteration and scores are rescaled afterwards.
    """
    credits = _explode_artist_credits(tracks)
    memberships = credits.filter("n_credited > 1").selectExpr(
        "artist_id as node", "line_up as group_id", "n_tracks as weight"
    )
    scores = pagerank(memberships, damping).withColumnRenamed("node", "artist_id")
    artists = materialize(
        _count_collaborators(credits)
        .join(scores, "artist_id", "left")
        .fillna(1 - damping, ["score"])
    )
    influence = F.col("score") / artists.agg(F.avg("score")).scalar()
    return artists.select("artist_id", "n_partners", influence.alias("influence"))
