"""Listener reports: listening profiles, active users, cohort retention and paid conversion.

Events are pre-aggregated to one row per user and day, week or artist. Subsequent per-user work is
bounded by the date range, however many events a shared account produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.events import (
    has_user,
    all_not_null,
    is_play,
    user_id_or_null,
    song_seconds,
)
from playmart.functions.time import is_valid_timestamp, utc_date, week_start
from playmart.operators.skew import salted_join
from playmart.session import materialize
from playmart.sources.tables import read_events


def user_listening_summary(events: DataFrame) -> DataFrame:
    """Summarise each user's play volume, distinct artists, longest daily streak and top artist."""
    plays = events.filter(is_play() & has_user() & is_valid_timestamp())
    user_days = plays.select(user_id_or_null(), utc_date().alias("day")).distinct()
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    activity_stats = (
        user_days.withColumn("streak", F.date_sub("day", row_number))
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").cast("int").alias("longest_streak"),
        )
    )
    play_stats = (
        plays.groupBy(user_id_or_null(), "artist")
        .agg(F.count("*").alias("heard"), F.sum(song_seconds()).alias("heard_seconds"))
        .groupBy("user_id")
        .agg(
            F.sum("heard").alias("plays"),
            F.count("artist").alias("artists"),
            F.sum("heard_seconds").alias("seconds"),
            F.expr(
                "min_by(artist, (-heard, artist)) FILTER (WHERE artist IS NOT NULL) top_artist"
            ),
        )
    )
    return play_stats.join(activity_stats, "user_id").select(
        "user_id",
        "plays",
        "artists",
        "seconds",
        *activity_stats.columns[1:],
        "top_artist",
    )


def active_users(events: DataFrame) -> DataFrame:
    """Return exact 1, 7 and 30-day active user counts and new users for each date with activity.

    Each active day adds +1 for its user, and -1 when the window expires or the user is next active,
    whichever comes first. Running sums of these deltas give the rolling counts without exploding
    each user-day into 30 rows.
    """
    user_window = Window.partitionBy("userid").orderBy("day")
    activity_counts = (
        events.filter(has_user() & is_valid_timestamp())
        .select("userid", F.unix_date(utc_date()).alias("day"))
        .distinct()
        .filter(all_not_null("day"))
        .select(
            "day",
            F.least(F.lead("day").over(user_window) - F.col("day"), F.lit(30)).alias(
                "gap"
            ),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "gap")
        .agg(F.count("*").alias("n"), F.count_if("is_new").alias("new"))
    )
    deltas = activity_counts.selectExpr(
        """stack(3, day,                 n,  new, n,  n,
                    day + least(gap, 7), 0L, 0L,  -n, 0L,
                    day + gap,           0L, 0L,  0L, -n) AS (day, active, new, in_7d, in_30d)"""
    )
    # An unpartitioned window is safe here: the aggregation leaves one row per calendar day.
    running_window = Window.orderBy("day")
    return (
        deltas.groupBy("day")
        .agg(
            F.sum("active").alias("users_1d"),
            F.sum(F.sum("in_7d")).over(running_window).alias("users_7d"),
            F.sum(F.sum("in_30d")).over(running_window).alias("users_30d"),
            F.sum("new").alias("new_users"),
        )
        .filter("users_1d > 0")
        .selectExpr(
            "date_from_unix_date(day) AS event_date",
            "* EXCEPT (day)",
            "users_1d / users_30d AS stickiness",
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return the share of each weekly cohort active in its sign-up week and each later week."""
    users = (
        events.filter(has_user())
        .groupBy("userid", week_start().alias("week"))
        .agg(F.min("registration").alias("signed_up"))
        .groupBy("userid")
        .agg(
            F.min("signed_up").alias("signed_up"), F.collect_list("week").alias("weeks")
        )
        .filter(all_not_null("signed_up"))
        .select(week_start("signed_up").alias("cohort_week"), "weeks")
    )
    # Append a null week for every user to compute the cohort size in the same pass.
    cohort_counts = (
        users.selectExpr("cohort_week", "explode(array_append(weeks, NULL)) AS week")
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(F.count("*").alias("active_users"))
    )
    return (
        cohort_counts.selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .filter("week_no >= 0")
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Return when each free listener first reached each ordered stage: offer, purchase, paid play.

    The first pass extracts each user's first free play and visits to the two upgrade pages, which
    determine every stage up to the purchase. The second pass scans the plays of converted users.
    """
    user_events = events.filter(has_user() & all_not_null("ts")).withColumnRenamed(
        "userid", "user_id"
    )
    is_free_play, is_paid_play = (
        is_play() & (F.col("level") == level) for level in ("free", "paid")
    )
    on_upgrade_page = F.col("page").isin("Upgrade", "Submit Upgrade")
    funnel_events = materialize(
        user_events.filter(is_free_play | on_upgrade_page)
        .groupBy("user_id", "page", F.when(on_upgrade_page, F.col("ts")).alias("visit"))
        .agg(F.min("ts").alias("ts"))
        .drop("visit"),
        "milestones",
    )

    def get_first_visit_after(
        previous_stage: DataFrame, page: str, output_column: str
    ) -> DataFrame:
        visits = salted_join(
            funnel_events.filter(F.col("page") == page), previous_stage, "user_id"
        )
        later_visits = visits.filter(F.col("ts") > F.col(previous_stage.columns[-1]))
        return later_visits.groupBy("user_id").agg(F.min("ts").alias(output_column))

    first_free_plays = funnel_events.filter(~on_upgrade_page).selectExpr(
        "user_id", "ts AS free_play_ts"
    )
    offer_views = get_first_visit_after(first_free_plays, "Upgrade", "offer_ts")
    conversions = materialize(
        get_first_visit_after(offer_views, "Submit Upgrade", "submit_ts"), "buyers"
    )
    # Every converted user has a free play, so this inner join drops none of them.
    conversion_stats = (
        salted_join(
            user_events.filter(is_free_play | is_paid_play).select(
                "user_id", "ts", "level"
            ),
            conversions,
            "user_id",
        )
        .groupBy("user_id", "submit_ts")
        .agg(
            F.expr(
                "min(ts) FILTER (WHERE level = 'paid' AND ts > submit_ts) AS paid_play_ts"
            ),
            F.expr("count_if(level = 'free' AND ts < submit_ts) AS free_plays_before"),
        )
    )
    stage_columns = ["free_play_ts", "offer_ts", "submit_ts", "paid_play_ts"]
    stage_reached = F.size(F.array_compact(F.array(*stage_columns))).alias(
        "stage_reached"
    )
    return (
        first_free_plays.join(offer_views, "user_id", "left")
        .join(conversion_stats, "user_id", "left")
        .select("user_id", *stage_columns, stage_reached, "free_plays_before")
    )


def run_user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one listening profile per user."""
    return user_listening_summary(read_events(spark, data_dir))


def run_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily, 7-day and 30-day active users and new users."""
    return active_users(read_events(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly sign-up cohorts."""
    return cohort_retention(read_events(spark, data_dir))


def run_upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each free listener through the upgrade funnel: offer, purchase and paid play."""
    return upgrade_funnel(read_events(spark, data_dir))
