"""Tests for delivery merges, quality gates, publishing and replay. Invalid lines are synthetic."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.maintenance.delivery import (
    UnfinishedMergeError,
    summarize_keyed_tables,
    merge_delivery,
    run_merge_delivery,
)
from playmart.plain_sql import load_statement
from playmart.plans import gate, nested, publishing, replay
from playmart.plans.compaction import SONGS, Compactor
from playmart.plans.pipeline import Delivery
from playmart.plans.staging import quarantine
from playmart.schema import (
    LOG_DATA,
    LOG_JSON_PATHS,
    MENDED_LINES,
    SONG_DATA,
    SONG_FILES,
)
from playmart.sources.warehouse import Warehouse
from tests.support import (
    EVENT_PATHS,
    MAPPING,
    to_multiset,
    make_event_line,
    create_df,
    create_event_lines_df,
    epoch_ms,
    query,
    song,
    write_data_folder,
    write_tree,
)

EVENT_FILE_NAME = "2025-01-06-events.json"


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir, statement_name):
    result = query(data_dir, load_statement(statement_name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def delivery(spark, output_dir, lines, songs):
    """Build a delivery whose song file modification times follow the order of ``songs``."""
    song_files = [
        {
            "file_path": f"{9 - day}.json",
            "modified_at": dt.datetime(2025, 1, day),
            "body": body,
        }
        for day, body in enumerate(map(json.dumps, songs), start=1)
    ]
    event_lines_df = create_event_lines_df(spark, {EVENT_FILE_NAME: lines})
    return Delivery(
        event_lines_df,
        create_df(spark, SONG_FILES, song_files),
        MAPPING,
        str(output_dir),
    )


def test_merging_two_sample_deliveries_matches_full_rebuild(
    spark, sample_data, tmp_path_factory
):
    def write_tables(**tables):
        json_paths = stored(data_dir, "log_json_paths")
        return write_data_folder(
            tmp_path_factory.mktemp("step"), log_json_paths=json_paths, **tables
        )

    data_dir = sample_data("sf0.01")
    events, songs = stored(data_dir, "log_data"), stored(data_dir, "song_data")
    matched_events, first_seen, latest_songs = set(), {}, {}
    for delivery_no, prefix in enumerate([None, "", "later_"]):
        if prefix is not None:
            raw_dir = write_tables(
                **{
                    t: stored(data_dir, prefix + t)
                    for t in ("event_lines", "song_files")
                }
            )
            events += run_reference_sql(raw_dir, "load_log_data")
            songs += run_reference_sql(raw_dir, "load_song_data")
            song_files = run_reference_sql(raw_dir, "loaded_song_files")
            song_files.sort(key=lambda row: (row["modified_at"], row["file_path"]))
            latest_songs |= {
                row["song_id"]: (row["title"], row["year"]) for row in song_files
            }
        unmatched_events = [
            row for row in events if tuple(row.values()) not in matched_events
        ]
        song_keys = {(row["title"], row["artist_name"]) for row in songs}
        matched_events |= {
            tuple(e.values())
            for e in unmatched_events
            if (e["song"], e["artist"]) in song_keys
        }
        for play in run_reference_sql(
            write_tables(log_data=unmatched_events, song_data=songs), "merge_songplays"
        ):
            first_seen.setdefault(
                play["songplay_id"], (delivery_no, play["level"], play["session_id"])
            )

    rows = run_merge_delivery(spark, data_dir).collect()

    def get_merged_rows(table_name, *columns):
        return {
            r.row_key: tuple(r[c] for c in columns)
            for r in rows
            if r.table_name == table_name
        }

    def get_rebuilt_rows(statement_name, key, *columns):
        return {
            str(row[key]): tuple(row[c] for c in columns)
            for row in run_reference_sql(rebuild_dir, statement_name)
        }

    rebuild_dir = write_tables(log_data=events, song_data=songs)
    assert get_merged_rows("songplays", "added_in", "level", "session_id") == first_seen
    user_columns = "level", "last_ts"
    assert get_merged_rows("users", *user_columns) == get_rebuilt_rows(
        "upsert_users", "user_id", *user_columns
    )
    assert get_merged_rows("artists", "name") == get_rebuilt_rows(
        "unique_artists", "artist_id", "name"
    )
    assert get_merged_rows("days", "plays") == get_rebuilt_rows(
        "refresh_daily_totals", "event_date", "plays"
    )
    assert sum(n for (n,) in get_merged_rows("days", "staged_rows").values()) == sum(
        row["ts"] is not None for row in events
    )
    expected_hours = {
        f"{row['start_time']} {row['hour']:02}"
        for row in run_reference_sql(rebuild_dir, "unique_hours")
    }
    assert set(get_merged_rows("hours")) == expected_hours
    latest_songs.pop(None, None)
    assert latest_songs.items() <= get_merged_rows("songs", "title", "year").items()


def test_interrupted_merge_resumes_and_reissued_song_does_not_duplicate_plays(
    spark, warehouse, tmp_path
):
    def fail_on_users(name, staged_output):
        if name == "users_changes":
            raise InterruptedError

    first = delivery(
        spark,
        tmp_path / "1",
        [make_event_line(), make_event_line(song="Late")],
        [song()],
    )
    songs = [
        song(year=2099),
        song(year=1999),
        song(song_id="S2"),
        song(song_id="S3", title="Late"),
    ]
    second = delivery(
        spark,
        tmp_path / "2",
        [make_event_line(), make_event_line(ts=epoch_ms("2025-01-07"))],
        songs,
    )
    assert merge_delivery(warehouse, first)
    with pytest.raises(InterruptedError):
        merge_delivery(
            Warehouse(spark, warehouse.root.path, audit=fail_on_users), second
        )
    with pytest.raises(UnfinishedMergeError):
        merge_delivery(warehouse, first, "another")
    assert merge_delivery(warehouse, second)

    summary_before = to_multiset(summarize_keyed_tables(warehouse))
    assert not merge_delivery(warehouse, first) and not merge_delivery(
        warehouse, second
    )
    assert (
        to_multiset(summarize_keyed_tables(warehouse)) == summary_before
        and warehouse.read("log_data").count() == 4
    )
    assert warehouse.read("songs").filter("song_id = 'S1'").first().year == 1999
    plays_df = warehouse.read("songplays").selectExpr("day(start_time)", "song_id")
    assert to_multiset(plays_df) == to_multiset(
        [(6, "S1"), (6, "S3"), (7, "S1"), (7, "S2")]
    )


def test_quality_gate_blocks_sample_until_coordinates_are_exempt(spark, sample_data):
    data_dir = sample_data("sf0.001")
    initial_counts = {
        row["table_name"]: row["row_count"]
        for row in run_reference_sql(data_dir, "count_check")
    }
    rows = gate.run_quality_gate(spark, data_dir).collect()
    blocked_run, published_run = (
        {r.table_name: r for r in rows if r.run_no == run_no} for run_no in (1, 2)
    )
    assert {
        name: row.failing_columns for name, row in blocked_run.items() if not row.passed
    } == {
        "song_data": "artist_latitude,artist_longitude",
        "dim_artists": "latitude,longitude",
    }
    assert {
        name: row.live_rows for name, row in blocked_run.items() if not row.published
    } == initial_counts
    assert all(
        r.published and r.live_rows == r.candidate_rows for r in published_run.values()
    )
    assert published_run["log_data"].live_rows == len(
        run_reference_sql(data_dir, "load_log_data")
    )


def test_quality_gate_rejects_empty_tables_and_cleans_up(spark, warehouse, tmp_path):
    with pytest.raises(
        gate.QualityGateError, match=r"failed: fact_songplays \(empty\)$"
    ):
        unmatched_delivery = delivery(
            spark, tmp_path / "out", [make_event_line(song="Other")], [song()]
        )
        gate.gated_refresh(warehouse, unmatched_delivery, max_null_share=1)
    assert warehouse.root.folder_names() == ["_records"] and not warehouse.table_names()
    assert gate.gate_verdicts(warehouse).read().filter("passed").count() == 6


def test_load_requires_fully_published_delivery_and_is_idempotent(
    spark, warehouse, tmp_path
):
    def fail_after_songs(name, directory):
        if name == SONGS:
            raise InterruptedError

    raw_delivery = delivery(
        spark,
        tmp_path / "out",
        [make_event_line(), make_event_line(status="?")],
        [song()],
    )
    raw_delivery.prepare(spark, strict=False)
    json_paths = [
        {"path_no": path_no, "json_path": path}
        for path_no, path in enumerate(EVENT_PATHS, 1)
    ]
    publish_args = Compactor(spark, raw_delivery.compacted), create_df(
        spark, LOG_JSON_PATHS, json_paths
    )
    uri = (tmp_path / "store").as_uri()
    with pytest.raises(InterruptedError):
        publishing.publish_delivery(*publish_args, uri, fail_after_songs)
    with pytest.raises(publishing.UnfinishedDeliveryError):
        publishing.PublishedDelivery(spark, uri)

    for is_new in (True, False):
        assert publishing.publish_delivery(*publish_args, uri) == is_new
        published = publishing.PublishedDelivery(spark, uri)
        published.stage(warehouse)
        assert to_multiset(warehouse.read("log_data").select("userid")) == to_multiset(
            [("7",)]
        )
        assert warehouse.read(SONG_DATA.name).count() == 1

    next(Path(tmp_path / "store" / published.name).glob("songs/part-*")).write_text("")
    with pytest.raises(publishing.UnfinishedDeliveryError, match="songs files"):
        publishing.PublishedDelivery(spark, uri)


def test_every_sample_line_is_staged_or_quarantined(spark, sample_data, tmp_path):
    data_dir = sample_data("sf0.01")
    corrections = sorted(
        stored(data_dir, "mended_lines"), key=lambda row: row["mend_id"]
    )
    corrected_lines = [
        {
            **row,
            "file_path": row["new_file_name"] or row["file_path"],
            "line_no": row["mend_id"],
        }
        for row in corrections
    ]
    json_paths = stored(data_dir, "log_json_paths")
    corrections_dir = write_data_folder(
        tmp_path, event_lines=corrected_lines, log_json_paths=json_paths
    )
    error_reasons = {
        row["line_no"]: row["reason"]
        for row in run_reference_sql(corrections_dir, "load_errors")
    }
    timestamps = {
        row["line_no"]: row["ts"]
        for row in run_reference_sql(corrections_dir, "stream_load_events")
    }

    def get_line_key(row):
        return row["file_path"], row["line_no"]

    loaded = run_reference_sql(data_dir, "stream_load_events")
    errors = run_reference_sql(data_dir, "load_errors")
    expected = {get_line_key(row): ("loaded", None, None, row["ts"]) for row in loaded}
    for row in (row for row in errors if row["source"] == "events"):
        expected[get_line_key(row)] = ("quarantined", None, row["reason"], None)
    for correction in corrections:
        if expected.get(get_line_key(correction), [""])[0] == "quarantined":
            correction_id = correction["mend_id"]
            outcome = "quarantined" if correction_id in error_reasons else "replayed"
            expected[get_line_key(correction)] = (
                outcome,
                correction_id,
                error_reasons.get(correction_id),
                timestamps.get(correction_id),
            )

    result_df = replay.run_replay_quarantine(spark, data_dir)
    assert to_multiset(result_df.select(*result_df.columns[:5], "ts")) == to_multiset(
        k + v for k, v in expected.items()
    )
    assert len(Counter(outcome for outcome, *_ in expected.values())) == 3


def test_repeated_corrections_replay_each_line_once(spark, warehouse):
    def create_corrections_df(*rows):
        fields = ["mend_id", "file_path", "line_no", "line_text", "new_file_name"]
        return create_df(spark, MENDED_LINES, [dict(zip(fields, row)) for row in rows])

    table = warehouse.create(LOG_DATA)
    replay.load_lines_with_lineage(
        table,
        create_event_lines_df(spark, {EVENT_FILE_NAME: ["{"], "x.json": ["{}"]}),
        MAPPING,
    )
    invalid_corrections_df = create_corrections_df(
        (1, EVENT_FILE_NAME, 1, '{"ts":"x"}'), (2, "x.json", 1, "{}")
    )
    replay.replay_quarantine(table, invalid_corrections_df, MAPPING)
    reasons_df = replay.refused_lines(table).select("reason")
    assert to_multiset(reasons_df) == to_multiset([("bad_value",), ("file_name",)])
    table.rewrite()
    for correction_id in (3, 5):
        line = make_event_line(ts=correction_id)
        corrections_df = create_corrections_df(
            (correction_id, EVENT_FILE_NAME, 1, line),
            (correction_id + 1, "x.json", 1, line, "1-2-3.txt"),
        )
        replay.replay_quarantine(table, corrections_df, MAPPING)
    assert to_multiset(table.read().select("ts")) == to_multiset([(3,), (3,)])
    assert replay.refused_lines(table).isEmpty()


def test_nested_json_paths_extract_only_exact_matches(spark, warehouse, tmp_path):
    fields = {
        "arm": ("varchar(4)", "$.e['a.b']"),
        "flag": ("int", "$['e'].f[1]"),
        "deep": ("string", "$.l[0][1].K"),
        "top": ("int", "$[0]"),
    }
    expected_by_line = {
        '{"e": {"a.b": "x", "f": [true, 7.0]}, "l": [[0, {"K": 1.50, "k": 2}]]}': (
            "x",
            7,
            "1.50",
        ),
        '{"e": {"a.b": "x"}, "e": {"a.b": [], "a.b": "true", "f": [1, "8"]}}': (
            "true",
            8,
            None,
        ),
        '{"e": "{\\"a.b\\": \\"x\\"}", "l": {"0": 1}}': (None, None, None),
        '{"e": [{"a.b": "x"}], "l": [[0]]}': (None, None, None),
        '{"e": {"a.b": 1, "a.b": null, "f": {"1": 1}}, "l": [null]}': (
            None,
            None,
            None,
        ),
    }
    invalid_lines = [
        '{"e": {"a.b": "too long"}}',
        '{"e": {"a.b": true}}',
        '{"e": {"f": [0, 0.5]}}',
    ]
    input_dir = write_tree(
        tmp_path / "lines",
        {"part.json": "\n".join([*expected_by_line, *invalid_lines])},
    )
    table = nested.load_nested_fields(warehouse, "own", input_dir, fields)
    assert to_multiset(table.read()) == to_multiset(
        (*values, None) for values in expected_by_line.values()
    )
    assert to_multiset(quarantine(table).select("text")) == to_multiset(
        (line,) for line in invalid_lines
    )

    for unsupported_path in [
        "$",
        "a",
        "$.*",
        "$..a",
        "$.a[*]",
        "$.a[-1]",
        "$['a','b']",
        "$.a[0:2]",
    ]:
        with pytest.raises(ValueError, match="unsupported JSON path"):
            nested.load_nested_fields(
                warehouse, "other", input_dir, {"x": ("int", unsupported_path)}
            )
    assert warehouse.table_names() == ["own"]


def test_sample_experiment_fields_match_python_json_parser(spark, sample_data):
    data_dir = sample_data("sf0.01")
    result_df = nested.run_load_nested_fields(spark, data_dir).filter("arm IS NOT NULL")
    valid_rows = [
        row
        for row in run_reference_sql(data_dir, "raw_documents")
        if row["reason"] is None
    ]
    experiments = filter(
        None, (json.loads(row["text"]).get("experiment") for row in valid_rows)
    )
    expected = [
        (experiment["arm"], experiment["flags"][0]) for experiment in experiments
    ]
    assert expected and to_multiset(
        result_df.select("arm", "first_flag")
    ) == to_multiset(expected)
