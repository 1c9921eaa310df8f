"""Identity resolution: group an artist's multiple ids and attribute logged-out events to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null, user_id_or_null
from playmart.operators.frames import repeat_rows
from playmart.operators.graph import connected_components
from playmart.operators.sequences import Timeline, along_time
from playmart.operators.skew import salted_join
from playmart.session import materialize
from playmart.sources.tables import read_events, read_songs


def artist_identity_groups(songs: DataFrame) -> DataFrame:
    """Group artist ids that are directly or transitively linked by a shared name.

    Returns each id with its group's smallest id, id count and distinct name count.
    """
    artist_names = (
        songs.filter(all_not_null("artist_id"))
        .selectExpr("artist_id", "nullif(artist_name, '') AS name")
        .distinct()
    )
    # Link each id to the smallest id with the same name, connecting them without pairwise edges.
    min_ids = (
        artist_names.filter(all_not_null("name"))
        .groupBy("name")
        .agg(F.min("artist_id").alias("first"))
    )
    edges = salted_join(
        artist_names.filter(all_not_null("name")), min_ids, "name", costly_left=True
    )
    components = connected_components(edges.selectExpr("artist_id AS a", "first AS b"))

    # Each name belongs to exactly one group, so count it once, under its smallest artist id.
    members = materialize(
        artist_names.select("artist_id")
        .unionByName(
            min_ids.selectExpr("first AS artist_id", "name"), allowMissingColumns=True
        )
        .groupBy("artist_id")
        .agg(F.count("name").alias("names"))
        .join(components.toDF("artist_id", "root"), "artist_id", "left")
        .selectExpr("artist_id", "coalesce(root, artist_id) AS group_id", "names"),
        "artist-groups",
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("names").alias("group_names")
    )
    joined = salted_join(members, group_stats, "group_id")
    return joined.select("artist_id", "group_id", "group_size", "group_names")


def attribute_logged_out_events(events: DataFrame) -> DataFrame:
    """Attribute each logged-out event to the session's next signed-in user, or else the previous.

    A signed-in event with the same timestamp counts as next. Ties go to the smallest user id.
    """

    def find_nearest_users(df: DataFrame, timeline: Timeline) -> DataFrame:
        signed_in = F.when(all_not_null("user_id"), F.struct("ts", "user_id"))
        # Bitwise NOT reverses the timestamp order, so the running min picks the latest event.
        latest_first = F.when(
            all_not_null("user_id"), F.expr("(~ts AS age, (ts, user_id) AS who)")
        )
        deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        with_next_user = timeline.backwards().with_running_min(
            deduplicated, "next", signed_in
        )
        return timeline.with_running_min(
            with_next_user, "previous", latest_first
        ).filter("user_id IS NULL")

    session_events = events.filter(all_not_null("sessionid", "ts")).select(
        F.col("sessionid").alias("session_id"),
        "ts",
        user_id_or_null(),
        F.when(user_id_or_null().isNull(), F.col("iteminsession")).alias(
            "item_in_session"
        ),
        F.when(user_id_or_null().isNull(), F.col("page")).alias("page"),
    )
    # Null user ids sort first, before signed-in events with the same timestamp.
    order_by = ["ts", "user_id", "item_in_session", "page"]
    attributed = along_time(
        session_events, ["session_id"], order_by, find_nearest_users
    ).selectExpr(
        "session_id",
        "item_in_session",
        "ts",
        "page",
        "coalesce(next, previous.who).user_id AS user_id",
        """CASE WHEN next IS NOT NULL THEN 'next'
                WHEN previous IS NOT NULL THEN 'previous' ELSE 'none' END AS direction""",
        "abs(coalesce(next, previous.who).ts - ts) AS gap_ms",
        "copies",
    )
    return repeat_rows(attributed, "copies", "copy_no").drop("copy_no")


def run_artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve artists that the catalogue lists under several ids and names into one identity."""
    return artist_identity_groups(read_songs(spark, data_dir))


def run_attribute_logged_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute logged-out events to the nearest signed-in user in the same session."""
    return attribute_logged_out_events(read_events(spark, data_dir))
