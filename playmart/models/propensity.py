"""Propensity models for lapsing (churn) and upgrading in the two weeks from a cutoff date.

Both models train on point-in-time user snapshots whose two-week label windows end by the cutoff,
then score the snapshot at the cutoff. Events from the cutoff onwards are used only for the actual
outcome reported alongside each score.

``training_weeks`` is the number of weekly training snapshots, and therefore the maximum number of
labelled rows per user. Each snapshot's features cover the user's full history before that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import has_user, is_error, user_id_or_null
from playmart.functions.time import DAY_MS, midnight_ms, period_index
from playmart.session import materialize
from playmart.sources.tables import read_events
from playmart.sources.warehouse import Warehouse

HORIZON_DAYS = 14
TRAINING_WEEKS = 6
DEFAULT_CUTOFF = dt.date(2025, 1, 13)

# Aggregates over a user's active days before a snapshot; ``ago`` is 1 for the day before it.
_FEATURES = [
    "sum(events) FILTER (WHERE ago > 0)",
    "sum(events) FILTER (WHERE ago BETWEEN 1 AND 14)",
    "count_if(ago > 0)",
    "count_if(ago BETWEEN 1 AND 7)",
    "count_if(ago BETWEEN 1 AND 14)",
    "count_if(ago BETWEEN 1 AND 28)",
    "min(ago) FILTER (WHERE ago > 0)",
    "max(ago)",
    "sum(offers) FILTER (WHERE ago > 0)",
    "sum(offers) FILTER (WHERE ago BETWEEN 1 AND 14)",
    "sum(errors) FILTER (WHERE ago > 0)",
    "count(other_plan_ts) FILTER (WHERE ago > 0)",
]


def user_snapshots(
    events: DataFrame, cutoff: dt.date, training_weeks: int
) -> DataFrame:
    """Build each user's ``features`` and labels at the cutoff and weekly from 14 ``days_back``."""
    cutoff_ms = midnight_ms(cutoff)
    # The maximum level wins timestamp ties, so shift levels that sort below 'free' back by 1 ms.
    other_plan_ts = F.expr(
        "CASE WHEN level > 'free' THEN ts WHEN level < 'free' THEN ts - 1 END"
    )
    daily_activity = (
        events.filter(has_user() & (F.col("ts") < cutoff_ms + HORIZON_DAYS * DAY_MS))
        .groupBy(
            user_id_or_null(),
            (cutoff_ms // DAY_MS - period_index(DAY_MS)).alias("before_cutoff"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_error()).alias("errors"),
            F.expr("count_if(page = 'Upgrade') AS offers"),
            F.expr("count_if(page = 'Submit Upgrade') AS purchases"),
            F.expr("max(IF(level = 'free', ts, NULL)) AS free_plan_ts"),
            F.max(other_plan_ts).alias("other_plan_ts"),
        )
    )
    snapshot_offsets = [0] + [HORIZON_DAYS + 7 * week for week in range(training_weeks)]
    in_label_window = f"ago <= 0 AND ago > -{HORIZON_DAYS}"
    free_ts = "max(free_plan_ts) FILTER (WHERE ago > 0)"
    other_ts = "max(other_plan_ts) FILTER (WHERE ago > 0)"
    features = ", ".join(f"log1p(coalesce({feature}, 0))" for feature in _FEATURES)
    return materialize(
        daily_activity.withColumn("days_back", F.explode(F.lit(snapshot_offsets)))
        .withColumn("ago", F.expr("before_cutoff - days_back"))
        .groupBy("user_id", "days_back")
        .agg(
            F.expr(f"array({features}) AS features"),
            F.expr("sum(events) FILTER (WHERE ago > 0) AS events_before"),
            F.expr("sum(offers) FILTER (WHERE ago > 0) AS offers_seen"),
            F.expr(
                f"coalesce({free_ts} > {other_ts}, {free_ts} IS NOT NULL) AS is_free"
            ),
            F.expr(f"NOT bool_or({in_label_window}) AS lapsed"),
            F.expr(f"bool_or({in_label_window} AND purchases > 0) AS upgraded"),
        )
        .filter("events_before > 0"),
        "user-snapshots",
    )


def predict_lapse(
    events: DataFrame, cutoff: dt.date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict each user's ``probability`` of having no events in the two weeks from ``cutoff``."""
    scores = _train_and_score(user_snapshots(events, cutoff, training_weeks), "lapsed")
    return scores.select("user_id", "events_before", "lapsed", "probability")


def predict_upgrade(
    events: DataFrame, cutoff: dt.date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict each free user's ``probability`` of upgrading in the two weeks from ``cutoff``."""
    scores = _train_and_score(
        user_snapshots(events, cutoff, training_weeks).filter("is_free"), "upgraded"
    )
    return scores.select("user_id", "offers_seen", "upgraded", "probability")


def _train_and_score(snapshots: DataFrame, label_col: str) -> DataFrame:
    """Train on the earlier snapshots to predict ``label_col``, then score those at the cutoff."""
    current = snapshots.filter("days_back = 0")
    training = snapshots.filter("days_back > 0").select(
        array_to_vector("features").alias("features"),
        F.col(label_col).cast("int").alias("label"),
    )
    num_samples, num_positives = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_samples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return current.withColumn(
            "probability", F.lit((num_positives + 1) / (num_samples + 2))
        )
    model = LogisticRegression(regParam=0.01).fit(training)
    # Score with a plain SQL expression, which runs in generated code without building vectors.
    weights = model.coefficients.toArray().tolist()
    terms = [f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights)]
    log_odds = F.expr(" + ".join(terms)) + model.intercept
    return current.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def run_predict_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Write each user's probability of being inactive for the next two weeks."""
    scores = predict_lapse(read_events(spark, data_dir), cutoff, training_weeks)
    return Warehouse.scratch(spark).save("lapse_scores", scores)


def run_predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Write each free user's probability of upgrading to the paid plan within two weeks."""
    scores = predict_upgrade(read_events(spark, data_dir), cutoff, training_weeks)
    return Warehouse.scratch(spark).save("upgrade_scores", scores)
