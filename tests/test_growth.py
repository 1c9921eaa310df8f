"""Scalability tests that bound shuffle size, broadcasts and per-task data. All rows are synthetic."""

import datetime as dt
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.toxicity import fit_toxicity_model, score_toxicity
from playmart.maintenance import delivery, facts
from playmart.matching.identities import attribute_logged_out_events
from playmart.models import scenes
from playmart.operators.graph import node_embeddings
from playmart.operators.pruning import deduplicate_new_events
from playmart.plans.star import fact_songplays, make_star_reader
from playmart.quality.consistency import star_consistency_check
from playmart.schema import EVENT_LINES, FACT_SONGPLAYS, LOG_DATA, SONG_DATA, SONG_FILES
from playmart.session import materialize
from playmart.streaming import trending
from playmart.streaming.runner import read_parquet_stream
from tests.support import (
    EVENT_PATHS,
    to_multiset,
    make_event,
    create_df,
    session_settings,
    song,
    create_df_from_tuples,
    write_data_folder,
)

ROW_COUNT = 20_000


@pytest.fixture
def shuffled(spark):
    """Provide a function that runs an action and returns (result, bytes of new shuffle files)."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    def measure_shuffle(action):
        files_before = list_shuffle_files()
        result = action()
        return result, sum(map(get_file_size, list_shuffle_files() - files_before))

    return measure_shuffle


def generate_df(spark, spec, row_count, **column_exprs):
    columns = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    df = spark.range(row_count, numPartitions=2).selectExpr(*columns)
    return create_df(spark, spec, []).unionByName(df, allowMissingColumns=True)


def plays(spark, row_count=ROW_COUNT, **overrides):
    """Generate play events in sessions of 50, each session with a distinct long user agent."""
    column_exprs = {
        "page": "'NextSong'",
        "status": "200",
        "song": "string(id % 100)",
        "artist": "'Band'",
        "ts": "id * 1000",
        "sessionid": "id div 50",
        "userid": "string(id div 50)",
        "useragent": "sha2(string(id div 50), 512)",
    }
    return generate_df(spark, LOG_DATA, row_count, **{**column_exprs, **overrides})


def catalogue(spark, row_count):
    column_exprs = {
        "title": "string(id)",
        "artist_name": "'Band'",
        "song_id": "md5(string(id))",
    }
    return materialize(generate_df(spark, SONG_DATA, row_count, **column_exprs))


def get_repartition_counts(df, capsys):
    df.explain()
    return [
        int(n)
        for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    ]


def spy_on_calls(monkeypatch, module, function_name, callback):
    """Patch a module function to record the result of ``callback`` on each call's first argument."""
    results = []
    original = getattr(module, function_name)

    def wrapper(df, *args):
        results.append(callback(df))
        return original(df, *args)

    monkeypatch.setattr(module, function_name, wrapper)
    return results


def test_embeddings_shuffle_each_vector_once_per_block_and_match_dense_product(
    spark, shuffled
):
    node_count, rng = 2000, random.Random(0)
    edges = [
        (src, dst, rng.randint(1, 3))
        for src in range(node_count)
        for dst in (0, rng.randrange(node_count))
    ]
    edges_df = create_df_from_tuples(
        spark, "source bigint, target bigint, weight bigint", edges
    )

    def compute_embeddings(iterations):
        rows = node_embeddings(
            spark.range(node_count), edges_df, F.col("id"), 32, iterations
        ).collect()
        return np.array([row.vector for row in sorted(rows)])

    def l2_normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    weights = np.zeros((node_count, node_count))
    expected = compute_embeddings(0)
    for src, dst, weight in edges:
        weights[src, dst] += weight
        weights[dst, src] += weight
    for _ in range(5):
        expected = l2_normalize(
            0.9 * weights @ expected / weights.sum(axis=1)[:, None] + 0.1 * expected
        )
    actual, shuffle_bytes = shuffled(lambda: compute_embeddings(5))
    assert np.allclose(
        actual, l2_normalize(expected - expected.mean(axis=0)), atol=1e-4
    )
    assert shuffle_bytes < 5 * node_count * 560


def test_slide_intervals_are_shuffled_before_exploding_into_windows(
    spark, warehouse, tmp_path, no_broadcast, monkeypatch, capsys
):
    source_dir = str(tmp_path / "feed")
    plays(spark, 200).write.parquet(source_dir)
    spy_on_calls(
        monkeypatch, trending, "chart_changes", lambda counts_df: counts_df.explain()
    )
    charts_df = trending.stream_trending_songs(
        read_parquet_stream(spark, source_dir, LOG_DATA), warehouse
    ).result()
    assert re.findall("Generate|Exchange", capsys.readouterr().out) == [
        "Generate",
        "Exchange",
    ]
    assert to_multiset(charts_df.select("plays")) == to_multiset([(2,)] * 40)


def test_session_sort_partition_count_scales_with_input(spark, capsys):
    attributed_df = attribute_logged_out_events(plays(spark, 5_000_000))
    assert max(get_repartition_counts(attributed_df, capsys)) == pytest.approx(
        20, abs=1
    )


def test_deduplication_colocates_session_rows_in_shuffle(spark, no_broadcast, shuffled):
    events_df = plays(spark, song="'Tune'", sessionid="id div 8", userid="'7'")
    events_df = materialize(
        events_df.withColumn("useragent", F.expr("sha2(string(sessionid), 512)"))
    )
    new_rows, shuffle_bytes = shuffled(
        lambda: deduplicate_new_events(
            events_df, events_df.filter("ts < 5000")
        ).collect()
    )
    assert to_multiset(new_rows) == to_multiset(events_df.filter("ts >= 5000"))
    assert shuffle_bytes < 50 * ROW_COUNT


def test_deduplication_handles_skew_from_null_session_and_timestamp(
    spark, no_broadcast
):
    skewed_df = plays(spark, 3000, sessionid="NULL", ts="NULL").union(plays(spark, 100))
    existing_df = skewed_df.filter("song = '1'")
    assert to_multiset(
        deduplicate_new_events(skewed_df.union(skewed_df), existing_df)
    ) == to_multiset(skewed_df.subtract(existing_df))


def test_large_catalogue_join_does_not_shuffle_plays_of_popular_songs(spark, shuffled):
    title_expr = "string(IF(id % 10 = 0, id, id % 100))"
    events_df = materialize(
        plays(spark, song=title_expr, useragent="sha2(string(id), 512)")
    )
    songs_df = catalogue(spark, 5000).filter("title <> '3'")
    reissues = [song(title="1")] * 6 + [song(title="2"), song(title=None)]
    songs_df = songs_df.union(create_df(spark, SONG_DATA, reissues))
    expected = to_multiset(fact_songplays(events_df, songs_df))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        actual, shuffle_bytes = shuffled(
            lambda: to_multiset(fact_songplays(events_df, songs_df))
        )
    assert actual == expected
    assert shuffle_bytes < 60 * ROW_COUNT


def test_backfill_shuffles_only_plays_of_late_arriving_songs(
    spark, warehouse, shuffled
):
    events_df = materialize(
        plays(spark, song="string(id)", useragent="sha2(string(id), 512)")
    )
    fact_table = warehouse.create(FACT_SONGPLAYS)
    late_songs_df = catalogue(spark, 2000)
    existing_songs_df = create_df(spark, SONG_DATA, [song(title="0")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        inserted_df, shuffle_bytes = shuffled(
            lambda: facts.backfill_songplays(
                fact_table, events_df, existing_songs_df, late_songs_df
            )
        )
    assert inserted_df.count() == 1999
    assert shuffle_bytes < 60 * ROW_COUNT


def test_community_detection_iterations_do_not_broadcast_artists_or_users(
    spark, monkeypatch, capsys
):
    rows = [
        (f"{genre}{user}", f"{genre}{artist}", 1)
        for genre in "ab"
        for user in "12"
        for artist in "xy"
    ]
    listens_df = materialize(
        create_df_from_tuples(spark, "user_id string, artist string, weight int", rows)
    )
    spy_on_calls(monkeypatch, scenes, "materialize", lambda df: df.explain())
    result_df = scenes.detect_artist_communities(listens_df)
    # Two joins encode names as numeric IDs, and two decode them.
    broadcast_joins = re.findall(
        r"BroadcastHashJoin \[(?:artist|user_id|id)#", capsys.readouterr().out
    )
    assert len(broadcast_joins) <= 4
    assert to_multiset(result_df) == to_multiset(
        [(f"{genre}{artist}", f"{genre}x", 1.0) for genre in "ab" for artist in "xy"]
    )


def test_consistency_check_does_not_shuffle_full_rows(spark, shuffled):
    events_df = materialize(
        plays(spark, useragent="sha2(string(id), 512)", level="'free'")
    )
    songs_df = catalogue(spark, 100)
    # Corrupt two plays: replace a null with an empty string, and move a level into location.
    corrupted_columns = {
        "location": F.expr("CASE ts WHEN 0 THEN '' WHEN 1000 THEN level END"),
        "level": F.expr("IF(ts = 1000, NULL, level)"),
    }
    star_reader = make_star_reader(events_df.withColumns(corrupted_columns), songs_df)
    rows, shuffle_bytes = shuffled(
        star_consistency_check(star_reader, events_df, songs_df).collect
    )
    assert ("fact_songplays", ROW_COUNT, ROW_COUNT, 2, 2, False) in rows
    assert shuffle_bytes < 2 * ROW_COUNT * 70


def test_merge_songplays_shuffles_rows_once(spark, warehouse, shuffled):
    events_df = materialize(plays(spark, useragent="sha2(string(id), 512)"))
    songs_df = catalogue(spark, 100)
    merged_df, shuffle_bytes = shuffled(
        lambda: facts.merge_songplays(warehouse, events_df, songs_df)
    )
    assert merged_df.count() == ROW_COUNT
    assert shuffle_bytes < 250 * ROW_COUNT


def test_skewed_songplay_id_deduplicates_to_smallest_row(spark, warehouse):
    events_df = plays(spark, 3000, ts="5", userid="'7'", song="'1'")
    songs_df = catalogue(spark, 2)
    assert to_multiset(
        facts.merge_songplays(warehouse, events_df, songs_df).select("session_id")
    ) == to_multiset([(0,)])


def test_daily_totals_partition_count_scales_with_input(spark, capsys):
    totals_df = facts.daily_totals(plays(spark, 5_000_000))
    assert get_repartition_counts(totals_df, capsys) == [pytest.approx(20, abs=1)]


def test_delivery_merge_summary_does_not_shuffle_plays(spark, tmp_path, shuffled):
    json_paths = [
        {"path_no": path_no, "json_path": path}
        for path_no, path in enumerate(EVENT_PATHS, start=1)
    ]
    events = [make_event(ts=1000 * second) for second in range(ROW_COUNT)]
    data_dir = write_data_folder(
        tmp_path, log_data=events, song_data=[song()], log_json_paths=json_paths
    )
    for spec in (EVENT_LINES, SONG_FILES):
        create_df(spark, spec, []).write.parquet(
            f"{data_dir}/later_{spec.name}.parquet"
        )
    rows, shuffle_bytes = shuffled(delivery.run_merge_delivery(spark, data_dir).collect)
    assert [row.added_in for row in rows if row.table_name == "songplays"] == [
        0
    ] * ROW_COUNT
    assert shuffle_bytes < ROW_COUNT


def test_toxicity_scoring_shuffles_text_only_for_near_duplicates(spark, no_broadcast):
    rng = random.Random(0)
    texts = [" ".join(rng.randbytes(1000).hex() for _ in range(20)) for _ in range(100)]
    documents_df = create_df_from_tuples(
        spark, "doc_id bigint, text string", enumerate(texts + texts[:10])
    )
    labels_df = documents_df.selectExpr("doc_id", "doc_id % 2 AS toxic")

    executor_metrics = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    shuffle_counter = executor_metrics.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = shuffle_counter.getCount()
    rows = (
        score_toxicity(documents_df, fit_toxicity_model(documents_df, labels_df))
        .drop("text")
        .collect()
    )
    assert [row.evidence[0].doc_id for row in sorted(rows)] == [*range(100), *range(10)]
    assert 0 < shuffle_counter.getCount() - bytes_before < sum(map(len, texts)) / 4
