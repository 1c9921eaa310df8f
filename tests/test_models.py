"""Tests that models beat their baselines on held-out weeks without data leakage."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.functions.time import midnight_ms
from playmart.models import forecast, propensity, scenes, segments
from playmart.plain_sql import load_statement
from playmart.schema import LOG_DATA
from playmart.sources.tables import read_events
from tests.support import (
    assert_equals_sql,
    make_event,
    create_df,
    epoch_ms,
    query,
    write_data_folder,
)

CUTOFF = dt.date(2025, 1, 13)
CUTOFF_MS = midnight_ms(CUTOFF)


def auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positive_count = labels.sum()
    return (ranks[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def played_artists(data_dir, training):
    rows = query(data_dir, load_statement("played_artists")).fetchall()
    return {
        user: set(artists)
        for user, is_training, artists in rows
        if is_training == training
    }


def test_artist_communities_recover_synthetic_genres(spark):
    rng = random.Random(2)
    plays = [make_event(userid="hermit", artist="island")]
    for user in range(300):
        for _ in range(25):
            genre = user % 5 if rng.random() < 0.75 else rng.randrange(5)
            plays.append(
                make_event(
                    userid=str(user), artist=f"{genre}-{int(60 * rng.random() ** 2)}"
                )
            )
    communities_pdf = scenes.artist_communities(
        create_df(spark, LOG_DATA, plays)
    ).toPandas()
    top_genre_counts = communities_pdf.groupby("scene").artist.agg(
        lambda names: names.str[0].value_counts().iloc[0]
    )
    assert communities_pdf.artist.is_unique and set(communities_pdf.artist) == {
        play["artist"] for play in plays
    }
    assert list(top_genre_counts.index) == list(
        range(6)
    ) and top_genre_counts.sum() >= 0.99 * len(communities_pdf)
    assert communities_pdf.set_index("artist").loc[
        "island", ["scene_artists", "loyalty"]
    ].tolist() == [1, 1]


def test_each_disconnected_genre_forms_one_community(spark, no_broadcast):
    rng, plays = random.Random(3), []
    for genre in range(300):
        artist_count = 2 + genre % 23
        for user in range(2 * artist_count):
            artist_ids = {
                user % artist_count,
                (user + 1) % artist_count,
                *rng.choices(range(artist_count), k=4),
            }
            plays += [
                make_event(userid=f"{genre}/{user}", artist=f"{genre}/{artist_id}")
                for artist_id in artist_ids
            ]
    communities_pdf = scenes.artist_communities(
        create_df(spark, LOG_DATA, plays)
    ).toPandas()
    community_genre_pairs = set(
        zip(communities_pdf.scene, communities_pdf.artist.str.split("/").str[0])
    )
    assert sorted(community for community, _ in community_genre_pairs) == list(
        range(300)
    )
    assert communities_pdf.sort_values("scene").scene_artists.is_monotonic_decreasing


@pytest.mark.parametrize(
    "job, facts",
    [
        (propensity.predict_lapse, "lapse_outcomes"),
        (propensity.predict_upgrade, "upgrade_outcomes"),
    ],
    ids=["lapse", "upgrade"],
)
def test_propensity_models_meet_auc_threshold_without_leakage(
    spark, sample_data, awkward_data, job, facts
):
    edge_case_scores_df = job(read_events(spark, awkward_data), CUTOFF)
    assert_equals_sql(
        edge_case_scores_df.drop("probability"), awkward_data, load_statement(facts)
    )
    assert edge_case_scores_df.toPandas().probability.between(0, 1).all()

    events_df = read_events(spark, sample_data("sf0.1"))
    scores_pdf = job(events_df, CUTOFF).toPandas().set_index("user_id")
    assert auc(scores_pdf.iloc[:, 1], scores_pdf.probability) > 0.72
    no_holdout_pdf = (
        job(events_df.where(F.col("ts") < CUTOFF_MS), CUTOFF)
        .toPandas()
        .set_index("user_id")
    )
    assert no_holdout_pdf.probability.to_dict() == pytest.approx(
        scores_pdf.probability.to_dict(), abs=1e-9
    )


def test_segments_form_compact_nonempty_clusters(spark, sample_data):
    data_dir = sample_data("sf0.01")
    result_df = segments.run_listener_segments(spark, data_dir)
    assert_equals_sql(
        result_df.drop("segment"), data_dir, load_statement("listener_features")
    )

    users_pdf = result_df.toPandas()
    scaled_features = users_pdf[segments.FEATURES] / users_pdf[segments.FEATURES].std(
        ddof=0
    )
    centroids = scaled_features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert squared_distances[users_pdf.index, users_pdf.segment].mean() <= 0.4 * len(
        segments.FEATURES
    )


def test_forecast_beats_constant_baseline_without_leakage(spark, sample_data):
    cutoff = dt.date(2025, 1, 20)
    events_df = read_events(spark, sample_data("sf0.1"))
    index_columns = ["event_date", "hour"]
    forecast_pdf = (
        forecast.forecast_hourly_plays(events_df, cutoff)
        .toPandas()
        .set_index(index_columns)
    )
    reference_rows = query(
        sample_data("sf0.1"), load_statement("hourly_plays")
    ).fetchall()
    plays_by_hour = {row[:2]: row[2] for row in reference_rows}
    assert len(forecast_pdf) == 168
    assert list(forecast_pdf.actual_plays) == [
        plays_by_hour.get(hour, 0) for hour in forecast_pdf.index
    ]

    baseline = (
        sum(
            plays_by_hour.get((day - dt.timedelta(7), hour), 0)
            for day, hour in forecast_pdf.index
        )
        / 168
    )
    total_abs_error = (
        (forecast_pdf.forecast_plays - forecast_pdf.actual_plays).abs().sum()
    )
    assert total_abs_error < 0.5 * (baseline - forecast_pdf.actual_plays).abs().sum()

    no_holdout_df = forecast.forecast_hourly_plays(
        events_df.where(F.col("ts") < midnight_ms(cutoff)), cutoff
    )
    no_holdout_forecast = {
        row[:2]: row.forecast_plays for row in no_holdout_df.collect()
    }
    assert no_holdout_forecast == pytest.approx(forecast_pdf.forecast_plays.to_dict())


def test_forecast_downweights_older_weeks(spark):
    plays = [
        make_event(ts=epoch_ms("2025-01-13 09:00")),
        make_event(ts=epoch_ms("2024-10-21 21:00")),
    ]
    forecast_df = forecast.forecast_hourly_plays(
        create_df(spark, LOG_DATA, plays), dt.date(2025, 1, 20)
    )
    forecast_by_hour = {
        row.hour: row.forecast_plays
        for row in forecast_df.where("forecast_plays > 0").collect()
    }
    assert forecast_by_hour == pytest.approx({9: 8 / 9, 21: 1 / 9})


@pytest.mark.parametrize(
    "job, rows_without_events, rows_from_one_play",
    [
        (scenes.run_artist_communities, 0, 1),
        (propensity.run_predict_lapse, 0, 1),
        (propensity.run_predict_upgrade, 0, 1),
        (segments.run_listener_segments, 0, 1),
        (forecast.run_forecast_hourly_plays, 168, 168),
    ],
)
def test_models_handle_empty_and_single_event_input(
    spark, tmp_path, empty_data, job, rows_without_events, rows_from_one_play
):
    single_play_dir = write_data_folder(
        tmp_path, log_data=[make_event(ts=epoch_ms("2024-12-01"))]
    )
    for data_dir, expected_count in [
        (empty_data, rows_without_events),
        (single_play_dir, rows_from_one_play),
    ]:
        result_pdf = job(spark, data_dir).toPandas()
        assert len(result_pdf) == expected_count and result_pdf.notna().all(axis=None)
