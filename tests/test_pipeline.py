"""Test the pipeline from raw files to the star schema. The invalid lines are synthetic test data."""

import datetime as dt
import json
import logging

import pytest

from playmart.analytics.most_played import most_played_songs
from playmart.plain_sql import load_statement
from playmart.plans import layout, pipeline, staging, star
from playmart.plans.compaction import Compactor
from playmart.plans.parsing import (
    FILE_DATE_COLUMNS,
    RejectedInputError,
    select_valid_rows,
    parse_events,
)
from playmart.quality.tables import count_check
from playmart.schema import ID_COLUMNS, LOG_DATA, SONG_DATA, WAREHOUSE_TABLES
from playmart.sources.tables import read_staging
from playmart.sources.warehouse import Warehouse
from tests.support import (
    MAPPING,
    assert_equals_sql,
    to_multiset,
    make_event,
    make_event_line,
    create_df,
    create_event_lines_df,
    epoch_ms,
    query,
    song,
    create_df_from_tuples,
    write_tree,
)

STEPS = [spec.name for spec in WAREHOUSE_TABLES]
SINGLE_LOAD_ROW_COUNTS = dict(zip(STEPS, [3, 2, 4, 2, 2, 2, 3]))


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    lines = [
        make_event_line(),
        make_event_line(),
        make_event_line(page="Home", song=None),
        make_event_line(status="?"),
    ]
    song_files = {
        "A/1.json": json.dumps(song()),
        "B/2.json": json.dumps(song(song_id="S2"), indent=1),
    }
    return pipeline.Delivery(
        write_tree(
            delivery_dir / "events", {"2025-01-06-events.json": "\n".join(lines)}
        ),
        write_tree(delivery_dir / "songs", song_files),
        MAPPING,
        str(delivery_dir / "compacted"),
    )


def row_counts(warehouse):
    return dict(count_check(warehouse).select("table_name", "row_count").collect())


def test_dim_time_handles_calendar_edge_cases(spark):
    expected = {
        -2750: (dt.date(1969, 12, 31), 23, 31, 1, 12, 1969, 3),
        -999: (dt.date(1970, 1, 1), 0, 1, 1, 1, 1970, 4),
        epoch_ms("2021-01-01"): (dt.date(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
        epoch_ms("2024-03-10 02:30"): (dt.date(2024, 3, 10), 2, 10, 10, 3, 2024, 0),
        epoch_ms("2024-12-30 23:59:59.999"): (
            dt.date(2024, 12, 30),
            23,
            30,
            1,
            12,
            2024,
            1,
        ),
        epoch_ms("2100-01-01"): (dt.date(2100, 1, 1), 0, 1, 53, 1, 2100, 5),
        None: (None,) * 7,
        epoch_ms("2025-01-01") * 10**6: (None,) * 7,
    }
    events_df = create_df(spark, LOG_DATA, [make_event(ts=ts) for ts in expected])
    assert to_multiset(star.dim_time(events_df)) == to_multiset(expected.values())


def test_fact_songplays_builds_ids_for_matching_events(spark):
    events = [
        make_event(ts=epoch_ms("2024-03-10 02:30:07.999"), page="Error", status=503),
        make_event(userid=""),
        make_event(userid=None),
        make_event(ts=None),
        make_event(song="tune"),
        make_event(song="Tune "),
        make_event(song=None),
    ]
    songs_df = create_df(spark, SONG_DATA, [song(), song(title=None)])
    ids_df = star.fact_songplays(create_df(spark, LOG_DATA, events), songs_df).select(
        "songplay_id"
    )
    assert to_multiset(ids_df) == to_multiset(
        [("2024-03-10 02:30:07-7-S1",), ("2025-01-06 12:00:00--S1",), (None,), (None,)]
    )


def test_refresh_replaces_and_load_appends(spark, warehouse, delivery, caplog):
    warehouse.save("bystander", create_df_from_tuples(spark, "n int", [(1,)]))
    warehouse.save(
        "dim_users", create_df_from_tuples(spark, "stale string", [("row",)])
    )
    with caplog.at_level(logging.INFO, "playmart"):
        pipeline.full_refresh(warehouse, delivery)
    assert all(f"ing {step}" in caplog.text for step in STEPS)
    assert row_counts(warehouse) == {**SINGLE_LOAD_ROW_COUNTS, "bystander": 1}
    rejected_df = staging.quarantine(warehouse.table("log_data"))
    assert to_multiset(rejected_df) == to_multiset(
        [("bad_value", "status", rejected_df.first().text)]
    )

    pipeline.load_delivery(warehouse, delivery, "again")
    summary_df = pipeline.summarize_load(warehouse, "again").select(
        "table_name", "rows_added"
    )
    assert dict(summary_df.collect()) == dict(zip(STEPS, [3, 2, 16, 4, 4, 4, 6]))

    pipeline.full_refresh(warehouse, delivery)
    assert row_counts(warehouse) == {**SINGLE_LOAD_ROW_COUNTS, "bystander": 1}


def test_load_resumed_at_every_step_matches_uninterrupted_load(
    spark, warehouse, delivery
):
    pipeline.recreate_tables(warehouse)
    for num_completed, failing_step in enumerate(STEPS):

        def inject_failure(name, draft, failing_step=failing_step):
            if name == failing_step:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            failing_warehouse = Warehouse(
                spark, warehouse.root.path, audit=inject_failure
            )
            pipeline.load_delivery(
                failing_warehouse, delivery, "monday", concurrently=False
            )
        assert (
            pipeline.get_completed_steps(warehouse, "monday") == STEPS[:num_completed]
        )
        committed_counts = {
            step: SINGLE_LOAD_ROW_COUNTS[step] for step in STEPS[:num_completed]
        }
        assert row_counts(warehouse) == dict.fromkeys(STEPS, 0) | committed_counts

    assert pipeline.load_delivery(warehouse, delivery, "monday") == STEPS[-1:]
    assert pipeline.load_delivery(warehouse, delivery, "monday") == []
    assert row_counts(warehouse) == SINGLE_LOAD_ROW_COUNTS


def test_unnamed_load_resumes_if_incomplete_and_otherwise_appends(
    spark, warehouse, delivery
):
    def inject_failure(name, draft):
        if name == "dim_songs":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        pipeline.load_delivery(
            Warehouse(spark, warehouse.root.path, audit=inject_failure), delivery
        )
    assert pipeline.load_delivery(warehouse, delivery) == ["dim_songs"]
    assert row_counts(warehouse) == SINGLE_LOAD_ROW_COUNTS
    assert pipeline.load_delivery(warehouse, delivery) == STEPS


def test_failed_strict_load_or_refresh_leaves_tables_unchanged(warehouse, delivery):
    pipeline.full_refresh(warehouse, delivery)
    for job in (pipeline.load_delivery, pipeline.full_refresh):
        with pytest.raises(RejectedInputError, match="log_data.status"):
            job(warehouse, delivery, strict=True)
        assert row_counts(warehouse) == SINGLE_LOAD_ROW_COUNTS


def test_strict_load_rejects_invalid_input_after_lenient_compaction(
    spark, warehouse, tmp_path
):
    lines_df = create_event_lines_df(
        spark, {"2025-01-06-events.json": [make_event_line(), "{"]}
    )
    songs_dir = write_tree(tmp_path / "songs", {})
    compacted_dir = str(tmp_path / "compacted")
    Compactor(spark, compacted_dir).compact(lines_df, songs_dir)
    compacted_delivery = pipeline.Delivery(lines_df, songs_dir, MAPPING, compacted_dir)
    with pytest.raises(RejectedInputError, match="bad events input"):
        pipeline.load_delivery(warehouse, compacted_delivery, strict=True)


def test_corrected_file_loads_without_reloading_other_files(spark, warehouse):
    table = warehouse.create(LOG_DATA)
    valid_path = "a/2025-01-01-events.json"
    corrected_path = "b/2025-01-01-events.json"
    files = {
        valid_path: [make_event_line()] * 2,
        corrected_path: [make_event_line(), "{"],
    }
    staging.load_clean_files(table, create_event_lines_df(spark, files), MAPPING)
    status_df = staging.file_load_status(table)
    assert to_multiset(status_df) == to_multiset(
        [(valid_path, 2, 0, "loaded", 2), (corrected_path, 2, 1, "refused", 0)]
    )

    staging.load_clean_files(
        table,
        create_event_lines_df(spark, {**files, corrected_path: [make_event_line()]}),
        MAPPING,
    )
    status_df = staging.file_load_status(table)
    assert to_multiset(status_df) == to_multiset(
        [(valid_path, 2, 0, "loaded", 2), (corrected_path, 1, 0, "loaded", 1)]
    )
    assert warehouse.read("log_data").count() == 3


def test_only_incoming_partitions_are_overwritten(spark, warehouse):
    def write_partitions(files):
        events_df = select_valid_rows(
            parse_events(
                create_event_lines_df(spark, files), MAPPING, keep=FILE_DATE_COLUMNS
            )
        )
        return layout.write_partitioned_by_file_date(warehouse, events_df)

    write_partitions(
        {
            "2025-01-06-events.json": [make_event_line()] * 3,
            "2025-01-08-events.json": [make_event_line()],
        }
    )
    table = write_partitions({"2025-01-06-events.json": [make_event_line()] * 2})
    assert to_multiset(layout.arrival_delays(table.read())) == to_multiset(
        [("2025", "01", "06", 0, 2), ("2025", "01", "08", 2, 1)]
    )


def test_recreated_tables_match_declared_schemas(spark, sample_data):
    rows = pipeline.run_recreate_tables(spark, sample_data("sf0.001")).collect()
    assert len(rows) == 59 and {row.row_count for row in rows} == {0}
    for name in STEPS:
        sql = (
            load_statement(name) if name.startswith(("fact", "dim")) else f"FROM {name}"
        )
        expected = query(sample_data("sf0.001"), sql)
        column_rows = sorted(
            (row for row in rows if row.table_name == name), key=lambda r: r.column_no
        )
        spark_type_names = {"VARCHAR": "string", "INTEGER": "int"}
        expected_types = [
            spark_type_names.get(str(sql_type), str(sql_type).lower())
            for sql_type in expected.types
        ]
        assert [row.column_name for row in column_rows] == expected.columns
        assert [row.data_type for row in column_rows] == expected_types
    length_limits = {
        (r.data_type == "string", r.column_name == "gender", r.max_length) for r in rows
    }
    assert length_limits == {(True, True, 1), (True, False, 255), (False, False, None)}


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_bucketing_keeps_each_key_in_one_bucket(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = layout.run_distribute_star_tables(spark, data_dir).collect()
    assert {row.table_name: row.key_column for row in rows} == ID_COLUMNS
    for row in rows:
        sql = f"SELECT count(*) FROM ({load_statement(row.table_name)}) GROUP BY {row.key_column}"
        key_counts = [count for (count,) in query(data_dir, sql).fetchall()]
        assert row[2:6] == (
            sum(key_counts),
            len(key_counts),
            max(key_counts, default=0),
            0,
        )
        lower_bound = max(row.largest_key_rows, row.row_count / 16)
        assert lower_bound <= row.largest_slice_rows <= row.row_count


def test_bucketed_tables_join_without_shuffle(spark, warehouse, no_broadcast):
    df = create_df_from_tuples(spark, "id string", [("a",), ("b",)])
    left_df, right_df = (
        layout.distribute(warehouse, name, df, "id", 4).read() for name in "lr"
    )
    joined_df = left_df.join(right_df, "id")
    assert joined_df.count() == 2
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert warehouse.table("l_by_id").spec.distribute_by == "id"


def test_star_schema_bucketing_is_preserved_across_loads(warehouse, delivery):
    pipeline.full_refresh(warehouse, delivery, slices=4)
    assert row_counts(warehouse) == SINGLE_LOAD_ROW_COUNTS
    pipeline.load_delivery(warehouse, delivery)
    bucket_stats = layout.slice_balance(warehouse.table("dim_songs")).first()
    assert (
        bucket_stats.key_column,
        bucket_stats.row_count,
        bucket_stats.split_keys,
    ) == ("song_id", 6, 0)


def test_bucketed_star_schema_returns_same_most_played_songs(
    spark, warehouse, awkward_data
):
    read_table = star.make_star_reader(*read_staging(spark, awkward_data))
    tables = [
        layout.distribute(warehouse, name, read_table(name), ID_COLUMNS[name], 4).read()
        for name in ("fact_songplays", "dim_songs", "dim_artists")
    ]
    assert_equals_sql(
        most_played_songs(*tables), awkward_data, load_statement("most_played_songs")
    )
