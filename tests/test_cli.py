"""Test the CLI commands end to end, in the order an operator would run them."""

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.schema import LOG_DATA, MENDED_LINES
from playmart.sources.warehouse import Warehouse
from tests.support import (
    MAPPING_FILE,
    create_arrow_table,
    to_multiset,
    make_event,
    make_event_line,
    epoch_ms,
    song,
    write_tree,
)


def write_delivery(delivery_dir, lines, songs):
    """Write a delivery and return the CLI options for its events, mapping, songs and output paths."""
    events_dir = write_tree(
        delivery_dir / "events", {"2025-01-06-events.json": "\n".join(lines)}
    )
    songs_dir = write_tree(
        delivery_dir / "songs",
        {f"{n}.json": json.dumps(s) for n, s in enumerate(songs)},
    )
    return [
        f"--events={events_dir}",
        f"--mapping={MAPPING_FILE}",
        f"--songs={songs_dir}",
        f"--compacted={delivery_dir}/compacted",
    ]


@pytest.fixture
def printed(spark, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_pipeline_from_raw_files_to_reports(spark, tmp_path, printed):
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    report_arg = f"--report={tmp_path}/report.md"
    # The second line is intentionally truncated.
    lines = [make_event_line(length=199.5), '{"song": "Tu', make_event_line()]
    events_arg, mapping_arg, songs_arg, compacted_arg = write_delivery(
        tmp_path, lines, [song()]
    )

    def validate(*options):
        return printed("validate", events_arg, mapping_arg, songs_arg, *options)

    assert "|events|2025-01-06-events.json|2|json|NULL|" in validate()
    assert "|events|userId|string|2|1.0|true|" in validate("--check=raw_key_drift")
    with pytest.raises(
        SystemExit, match="bad events input in 2025-01-06-events.json: json"
    ):
        main(["compact", events_arg, songs_arg, compacted_arg, "--strict"])
    main(["compact", events_arg, songs_arg, compacted_arg, "--files=1"])
    main(["create-tables", warehouse_arg])
    with pytest.raises(SystemExit, match="checks failed"):
        main(["quality", warehouse_arg, report_arg, "--enforce"])

    main(
        [
            "load",
            warehouse_arg,
            events_arg,
            mapping_arg,
            songs_arg,
            compacted_arg,
            "--round-decimals",
        ]
    )
    assert "|Tune|Band|2|" in printed(
        "report", "most_played_songs", warehouse_arg, "--set", "limit=1"
    )
    assert "|2|" in printed("sql", warehouse_arg, "SELECT count(*) FROM fact_songplays")
    assert "|400|" in printed("sql", warehouse_arg, "SELECT sum(length) FROM log_data")
    assert "events.json|2|1|1|0|" in validate("--check=delivery_overlap", warehouse_arg)
    assert "|log_data|ts|0.0|0.0|false|" in validate(
        "--check=delivery_null_drift", warehouse_arg, "--rows=28"
    )

    with pytest.raises(SystemExit, match="dim_songs.year") as exc_info:
        main(["quality", warehouse_arg, report_arg, "--enforce"])
    sparse_columns = re.findall(r"\w+\.\w+(?=[,;])", str(exc_info.value))
    main(
        ["quality", warehouse_arg, report_arg, "--enforce", "--exempt", *sparse_columns]
    )
    assert len((tmp_path / "report.md").read_text().splitlines()) == 73
    assert "|dim_users|user_id|2|1|2|0|2|" in printed(
        "distribute", warehouse_arg, "--slices=2"
    )
    assert "|2025|01|06|0|2|" in printed(
        "partition", warehouse_arg, events_arg, mapping_arg
    )
    assert "events.json|3|1|refused|0|" in printed(
        "load-files", warehouse_arg, events_arg, mapping_arg
    )

    output_dir = str(tmp_path / "results")
    main(
        [
            "report",
            "predict_lapse",
            warehouse_arg,
            "--set",
            "cutoff=2025-01-13",
            "--output",
            output_dir,
        ]
    )
    assert Warehouse(spark, output_dir).read("predict_lapse").count() == 1
    with pytest.raises(SystemExit, match="cutoff"):
        main(["report", "predict_lapse", warehouse_arg])


def test_merge_upserts_deliveries_into_keyed_tables(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    later_line = make_event_line(ts=epoch_ms("2025-01-07"), level="paid", song="New")
    new_song = song(song_id="S2", title="New")
    monday_args = write_delivery(
        tmp_path / "monday", [make_event_line(), make_event_line(song="New")], [song()]
    )
    tuesday_args = write_delivery(
        tmp_path / "tuesday", [make_event_line(), later_line], [new_song]
    )
    for delivery_args in (monday_args, tuesday_args, tuesday_args):
        main(["merge", "--warehouse", warehouse_dir, *delivery_args, "--backfill"])

    warehouse = Warehouse(spark, warehouse_dir, database="merged_and_reopened")
    assert to_multiset(
        warehouse.read("users").select("user_id", "level")
    ) == to_multiset([("7", "paid")])
    assert to_multiset(warehouse.read("songplays").select("song_id")) == to_multiset(
        [("S1",), ("S2",), ("S2",)]
    )
    assert to_multiset(
        warehouse.read("daily_totals").select("event_count")
    ) == to_multiset([(2,), (1,)])
    row_counts = {
        name: warehouse.read(name).count() for name in ("songs", "artists", "hours")
    }
    assert row_counts == {"songs": 2, "artists": 1, "hours": 2}


def test_gate_publish_replay_and_erase_commands(spark, tmp_path, printed):
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    store_arg = f"--store={tmp_path}/store"
    # The second line is intentionally truncated.
    events_arg, mapping_arg, songs_arg, compacted_arg = options = write_delivery(
        tmp_path, [make_event_line(), "{"], [song()]
    )
    with pytest.raises(SystemExit, match="live tables stay"):
        main(["gate", warehouse_arg, *options])
    main(["gate", warehouse_arg, *options, "--max-null-share=1"])
    with pytest.raises(SystemExit, match="no finished delivery"):
        main(["load-published", warehouse_arg, store_arg])
    main(["publish", compacted_arg, mapping_arg, store_arg])
    main(["load-published", warehouse_arg, store_arg])

    correction = {
        "mend_id": 1,
        "file_path": "2025-01-06-events.json",
        "line_no": 2,
        "line_text": "{}",
    }
    pq.write_table(create_arrow_table(MENDED_LINES, [correction]), tmp_path / "mends")
    pq.write_table(pa.table({"user_id": ["7"]}), tmp_path / "users")
    (tmp_path / "fields.json").write_text(json.dumps({"title": ["string", "$.song"]}))
    main(["load-lines", warehouse_arg, events_arg, mapping_arg])
    main(["replay", warehouse_arg, mapping_arg, f"--mends={tmp_path}/mends"])
    main(["consolidate", warehouse_arg, "--table=log_data"])
    assert "dim_users/v00000001" in printed(
        "erase", warehouse_arg, f"--users={tmp_path}/users"
    )
    assert "|4|0|" in printed(
        "sql", warehouse_arg, "SELECT count(*), count(userid) FROM log_data"
    )
    assert "log_data/v00000002" in printed("unused", warehouse_arg, "--grace-hours=0")
    main(
        [
            "load-fields",
            warehouse_arg,
            compacted_arg,
            "--table=own",
            f"--fields={tmp_path}/fields.json",
        ]
    )
    assert "|Tune|" in printed("sql", warehouse_arg, "SELECT * FROM own")


def test_runs_streaming_and_standalone_jobs(spark, tmp_path, sample_data, printed):
    landing_dir = write_tree(tmp_path / "inbox", {})
    warehouse_dir = str(tmp_path / "warehouse")
    pq.write_table(
        create_arrow_table(LOG_DATA, [make_event(), make_event()]),
        f"{landing_dir}/events.parquet",
    )
    main(
        [
            "stream",
            "stream_dedupe_events",
            "--warehouse",
            warehouse_dir,
            "--feed",
            landing_dir,
        ]
    )
    assert Warehouse(spark, warehouse_dir).read("unique_log_data").count() == 1

    assert "fact_songplays" in printed(
        "job", "count_check", "--data", sample_data("sf0.001")
    )


def test_streams_ingest_raw_files_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "raw inbox"
    warehouse_dir = str(tmp_path / "warehouse")
    options = [
        f"--warehouse={warehouse_dir}",
        f"--feed={landing_dir}",
        "--raw",
        f"--mapping={MAPPING_FILE}",
    ]
    file_paths = ["a/2025-01-06-events.json", "b/2025-01-07-events.json"]
    for path in file_paths:
        # The second line is intentionally truncated.
        write_tree(landing_dir, {path: make_event_line() + "\n{"})
        main(["stream", "stream_load_events", *options])
    main(["stream", "stream_dedupe_events", *options])

    warehouse = Warehouse(spark, warehouse_dir)
    loaded_df = warehouse.read("traced_log_data").select("file_path", "song")
    assert to_multiset(loaded_df) == to_multiset((path, "Tune") for path in file_paths)
    assert warehouse.read("unique_log_data").count() == 1
