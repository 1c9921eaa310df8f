"""Test report parameters and iterative results not covered by the reference SQL comparisons."""

import datetime as dt
import random
from collections import Counter

import pytest

from playmart.analytics import affinity, catalogue, charts, listeners
from playmart.analytics.most_played import most_played_in_staging, most_played_songs
from playmart.matching.songs import match_near_titles
from playmart.plain_sql import load_statement
from playmart.plans.star import dim_artists, dim_songs, fact_songplays
from playmart.quality.staged import hourly_volume_check, session_gap_check
from playmart.schema import LOG_DATA
from playmart.sources.tables import read_staging
from tests.support import (
    assert_equals_sql,
    to_multiset,
    make_event,
    create_df,
    query,
    song,
    write_data_folder,
)


@pytest.mark.parametrize("hot", ["song_id", "artist_id", "both"])
def test_most_played_is_exact_with_skewed_join_keys(spark, tmp_path, hot):
    rng = random.Random(hot)
    songs = []
    for n in range(300):
        use_hot_key = n % 3 == 0
        songs.append(
            song(
                song_id=(
                    "S"
                    if use_hot_key and hot != "artist_id"
                    else f"S{rng.randrange(200)}"
                ),
                artist_id=(
                    "A" if use_hot_key and hot != "song_id" else f"A{rng.randrange(60)}"
                ),
                title=rng.choice([None, *[f"T{rng.randrange(250)}"] * 20]),
                artist_name=rng.choice([None, *[f"N{rng.randrange(250)}"] * 20]),
            )
        )
    events = [
        make_event(song=s["title"], artist=s["artist_name"])
        for s in rng.choices(songs, k=600)
    ]
    data_dir = write_data_folder(tmp_path, log_data=events, song_data=songs)
    events_df, songs_df = read_staging(spark, data_dir)
    star_tables = (
        fact_songplays(events_df, songs_df),
        dim_songs(songs_df),
        dim_artists(songs_df),
    )
    result_df = most_played_songs(*star_tables, max_labels=8)
    assert_equals_sql(result_df, data_dir, load_statement("most_played_songs"))
    assert to_multiset(
        most_played_in_staging(events_df, songs_df, max_labels=8)
    ) == to_multiset(result_df)


@pytest.mark.parametrize(
    "job, needs_songs, settings, default, changed",
    [
        (catalogue.top_artists, True, {"limit": 4}, "<= 100", "<= 4"),
        (catalogue.artist_origin_grid, True, {"degrees": 7}, "/ 5) * 5", "/ 7) * 7"),
        (charts.weekly_song_chart, False, {"size": 2}, "<= 20", "<= 2"),
        (charts.top_songs_by_location, True, {"size": 1}, "<= 3", "<= 1"),
        (affinity.similar_artists, False, {"min_sessions": 25}, ">= 3", ">= 25"),
        (affinity.frequent_artist_sets, False, {"min_support": 0.05}, "0.002", "0.05"),
        (match_near_titles, True, {"max_edits": 1}, "<= 2", "<= 1"),
        (hourly_volume_check, False, {"factor": 1.5}, "3 *", "1.5 *"),
    ],
)
def test_non_default_parameters_match_reference_sql(
    spark, awkward_data, job, needs_songs, settings, default, changed
):
    input_dfs = read_staging(spark, awkward_data)[: 1 + needs_songs]
    sql = load_statement(job.__name__)
    assert default in sql
    assert_equals_sql(
        job(*input_dfs, **settings), awkward_data, sql.replace(default, changed)
    )


def test_detects_session_gaps_at_bitset_boundaries(spark):
    items_by_session = {
        1: range(200),
        2: [*range(62), *range(124, 130)],
        3: [*range(61), 62],
        4: [*range(124), 0],
    }
    rows = [
        make_event(sessionid=session_id, iteminsession=item)
        for session_id, items in items_by_session.items()
        for item in items
    ]
    assert to_multiset(
        session_gap_check(create_df(spark, LOG_DATA, rows))
    ) == to_multiset([(2, 129, 62, 62, 0), (3, 62, 1, 61, 0), (4, 123, 0, None, 1)])


def test_active_users_ignores_nanosecond_timestamps(spark):
    events_df = create_df(
        spark,
        LOG_DATA,
        [make_event(ts=0), make_event(userid="8", ts=make_event()["ts"] * 10**6)],
    )
    assert to_multiset(listeners.active_users(events_df)) == to_multiset(
        [(dt.date(1970, 1, 1), 1, 1, 1, 1, 1.0)]
    )


def flow_rank_by_brute_force(data_dir):
    plays = query(data_dir, load_statement("consecutive_plays")).fetchall()
    nodes = {play[1:3] for play in plays}
    edges = Counter(
        (p[1:3], p[4:6]) for p in plays if p[3] is not None and p[1:3] != p[4:6]
    )
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in edges.items():
        out_weights[source] += weight
        in_weights[target] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores, {node: in_weights[node] for node in nodes}
