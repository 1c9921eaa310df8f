"""Streams give the batch answer whenever they are stopped and restarted."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.functions.time import DAY_MS, MINUTE_MS
from playmart.operators.pruning import find_duplicate_candidates
from playmart.plain_sql import load_statement
from playmart.plans.compaction import EVENTS, Compactor
from playmart.plans.parsing import parse_events, rejected
from playmart.plans.replay import refused_lines
from playmart.schema import EVENT_LINES, FACT_SONGPLAYS, LOG_DATA, SONG_DATA
from playmart.sources.raw import stream_event_tree
from playmart.sources.tables import read_songs
from playmart.sources.warehouse import Warehouse
from playmart.streaming import errors, ingest, summaries, trending, visits
from playmart.streaming.runner import read_parquet_stream
from tests.support import (
    MAPPING,
    create_arrow_table,
    assert_equals_sql,
    to_multiset,
    make_event,
    make_event_line,
    create_df,
    song,
    write_data_folder,
)

STREAMS = [
    ingest.stream_load_events,
    ingest.stream_songplays,
    ingest.stream_dedupe_events,
    errors.stream_plays_before_errors,
    summaries.stream_current_users,
    summaries.stream_hourly_activity,
    summaries.stream_daily_null_check,
    trending.stream_trending_songs,
    visits.stream_user_visits,
]


def stop_before_commit(name, draft):
    """Stop before the result commits. A stream's own history table has committed by then."""
    if name not in (errors.PLAYS_AND_ERRORS.name, trending.SLIDE_PLAYS.name):
        raise InterruptedError


def remove_last_checkpoint_commit(warehouse):
    """Leave the checkpoint as a crash would between the table's commit and the stream's own."""
    (commits,) = Path(warehouse.root.path.removeprefix("file:")).glob(
        "_streams/*/commits"
    )
    for entry in commits.glob("*0*"):
        entry.unlink()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stops_before_and_after_a_commit_lose_and_double_nothing(
    spark, warehouse, tmp_path, awkward_data, job
):
    spec = EVENT_LINES if job is ingest.stream_load_events else LOG_DATA
    rows = pq.read_table(f"{awkward_data}/{spec.name}.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    static_inputs = {
        ingest.stream_load_events: [MAPPING],
        ingest.stream_songplays: [read_songs(spark, awkward_data)],
    }

    def drain(audit=None):
        target = Warehouse(spark, warehouse.root.path, audit=audit)
        return job(
            read_parquet_stream(spark, str(inbox), spec),
            *static_inputs.get(job, []),
            target,
        ).result()

    pq.write_table(rows[: len(rows) // 2], inbox / "first.parquet")
    drain()
    remove_last_checkpoint_commit(warehouse)
    pq.write_table(rows[len(rows) // 2 :], inbox / "second.parquet")
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        drain(stop_before_commit)
    assert_equals_sql(drain(), awkward_data, load_statement(job.__name__))

    if job is ingest.stream_load_events:
        columns = ["file_path", "line_no", "reason", "column_name"]
        refused = refused_lines(warehouse.table("traced_log_data")).select(*columns)
        listed = load_statement("load_errors")
        sql = f"SELECT {', '.join(columns)} FROM ({listed}) WHERE source = 'events'"
        assert_equals_sql(refused, awkward_data, sql)


@pytest.mark.parametrize(
    "job",
    [
        errors.stream_plays_before_errors,
        ingest.stream_dedupe_events,
        trending.stream_trending_songs,
        visits.stream_user_visits,
    ],
    ids=lambda job: job.__name__,
)
def test_a_batch_finds_the_stored_rows_of_neighbouring_days(
    spark, warehouse, tmp_path, job
):
    def around(day, *songs):
        edges = [day * DAY_MS, (day + 1) * DAY_MS - 1]
        return [
            make_event(ts=ts, song=s, status=n)
            for ts in edges
            for s in songs
            for n in (200, 503)
        ]

    batches = [
        around(0, "A", "B"),
        around(-1, "B"),
        around(1, "B", "C"),
        around(0, "A", "A"),
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for number, events in enumerate(batches):
        pq.write_table(
            create_arrow_table(LOG_DATA, events), inbox / f"{number}.parquet"
        )
    live = job(
        read_parquet_stream(spark, str(inbox), LOG_DATA, files_per_batch=1), warehouse
    )
    data_dir = write_data_folder(tmp_path, log_data=sum(batches, []))
    assert_equals_sql(live.result(), data_dir, load_statement(job.__name__))


def test_late_events_extend_and_join_visits(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def arrive(*minutes):
        events = [make_event(ts=int(minute * MINUTE_MS)) for minute in minutes]
        pq.write_table(
            create_arrow_table(LOG_DATA, events), inbox / f"at{minutes[0]}.parquet"
        )
        live = visits.stream_user_visits(
            read_parquet_stream(spark, str(inbox), LOG_DATA), warehouse
        )
        stored = live.result().collect()
        return to_multiset(
            (v.start_ts / MINUTE_MS, v.end_ts / MINUTE_MS, v.event_count)
            for v in stored
        )

    assert arrive(0, 60, 90.5) == to_multiset([(0, 0, 1), (60, 60, 1), (90.5, 90.5, 1)])
    assert arrive(30) == to_multiset([(0, 60, 3), (90.5, 90.5, 1)])
    assert arrive(-30, 61) == to_multiset([(-30, 90.5, 6)])


def feed(spark, folder, *batches):
    folder.mkdir(exist_ok=True)
    for number, events in enumerate(batches):
        pq.write_table(
            create_arrow_table(LOG_DATA, events), folder / f"{number}.parquet"
        )
    return read_parquet_stream(spark, str(folder), LOG_DATA, files_per_batch=1)


def test_a_batch_opens_only_the_files_of_its_own_days(
    spark, warehouse, tmp_path, no_broadcast
):
    def arrivals(day):
        times = [
            None,
            day,
            (day - 3) * DAY_MS + 99,
            *range(day * DAY_MS, day * DAY_MS + 50),
        ]
        return [make_event(ts=ts, sessionid=day) for ts in times]

    events = feed(spark, tmp_path / "inbox", *map(arrivals, range(100, 106)))
    stored = ingest.stream_dedupe_events(events, warehouse).result()
    nearby = find_duplicate_candidates(
        stored, create_df(spark, LOG_DATA, arrivals(106)), dated=True
    )
    wanted = len(nearby.collect())
    scan = nearby._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    # The null and the stray time of six batches, and the one day on which a late event falls.
    assert scan.apply("numOutputRows").value() == wanted == 6 + 6 + 50
    assert scan.apply("numFiles").value() == 6 + 6 + 1


def test_a_recreated_table_is_filled_again_or_the_stream_is_refused(
    spark, warehouse, tmp_path
):
    events = feed(spark, tmp_path / "inbox", [make_event()])
    songs = create_df(spark, SONG_DATA, [song()])
    for _ in range(2):
        warehouse.create(FACT_SONGPLAYS)
        assert ingest.stream_songplays(events, songs, warehouse).result().count() == 1

    errors.stream_plays_before_errors(events, warehouse).result()
    warehouse.drop(errors.PLAYS_BEFORE_ERRORS.name)
    with pytest.raises(ValueError, match="drop both"):
        errors.stream_plays_before_errors(events, warehouse)


def test_folder_table_and_stream_judge_awkward_files_alike(spark, warehouse, tmp_path):
    # The byte-order mark and the byte that is no UTF-8 are put in for the test.
    good = make_event_line().encode()
    lines = [b"\xef\xbb\xbf" + good, good, good.replace(b"Tune", b"T\xffne")]
    names = [
        f"{place}2025-01-06-events.json" for place in ("", "_late/", "a/_", "10:00/")
    ]
    for name in names:
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(b"\n".join(lines))
    verdict = ["file_path", "line_no", "reason"]
    refused = to_multiset(
        (name, line_no, "json") for name in names for line_no in (1, 3)
    )

    compactor = Compactor(spark, str(tmp_path / "out"))
    compactor.compact_events(str(tmp_path / "raw"))
    assert compactor.read(EVENTS).count() == len(names)
    assert to_multiset(compactor.quarantine(EVENTS).select(*verdict)) == refused

    rows = [
        (name, no, line) for name in names for no, line in enumerate(lines, start=1)
    ]
    table = spark.createDataFrame(rows, "file_path string, line_no bigint, line binary")
    table = table.selectExpr("file_path", "line_no", "string(line) AS line_text")
    assert (
        to_multiset(
            rejected(parse_events(table, MAPPING, verdict[:2])).select(*verdict)
        )
        == refused
    )

    arriving = stream_event_tree(spark, str(tmp_path / "raw"), str(tmp_path / "ledger"))
    live = ingest.stream_load_events(arriving, MAPPING, warehouse, into=LOG_DATA.name)
    assert live.result().count() == warehouse.read(LOG_DATA.name).count() == len(names)
    assert to_multiset(refused_lines(live.table).select(*verdict)) == refused
