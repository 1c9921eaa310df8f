"""Listener segmentation by play volume, listening frequency, subscription plan and time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import has_user, is_play, user_id_or_null
from playmart.functions.time import is_valid_timestamp, utc_date, utc_hour
from playmart.session import materialize
from playmart.sources.tables import read_events

FEATURES = ["log_plays", "log_days", "paid_share", "night_share"]


def listener_features(events: DataFrame) -> DataFrame:
    """Compute each user's log play count, log active days, and paid and night-time play shares."""
    play_count = F.count("*")
    return (
        events.filter(is_play() & has_user() & is_valid_timestamp())
        .groupBy(user_id_or_null())
        .agg(
            F.ln(play_count).alias("log_plays"),
            F.ln(F.count_distinct(utc_date())).alias("log_days"),
            (F.count_if(F.col("level") == "paid") / play_count).alias("paid_share"),
            (F.count_if(utc_hour() < 6) / play_count).alias("night_share"),
        )
    )


def listener_segments(events: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each listener's features and k-means ``segment``, fitted on unit-variance features."""
    users = materialize(listener_features(events), "listener-features")
    stddevs = users.selectExpr(
        *(f"IF(min({f}) < max({f}), stddev_pop({f}), 0)" for f in FEATURES)
    )
    scaled_cols = [
        F.col(name) / stddev
        for name, stddev in zip(FEATURES, stddevs.first())
        if stddev
    ]
    if not scaled_cols:
        return users.withColumn("segment", F.lit(0))
    features_df = users.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(k=segments, predictionCol="segment", seed=seed).fit(features_df)
    return model.transform(features_df).drop("features")


def run_listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listeners into five segments."""
    return listener_segments(read_events(spark, data_dir))
