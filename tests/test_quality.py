"""Test that each data quality check detects the issue it targets."""

from playmart.plans.star import load_star_schema
from playmart.quality.consistency import star_consistency_check
from playmart.quality.history import delivery_null_drift, delivery_overlap
from playmart.quality.rules import value_rule_check
from playmart.schema import LOG_DATA, SONG_DATA, TableSpec
from tests.support import (
    to_multiset,
    make_event,
    create_df,
    song,
    create_df_from_tuples,
)


def test_star_consistency_check_detects_duplicate_and_missing_rows(spark, warehouse):
    events_table = warehouse.create(
        LOG_DATA, create_df(spark, LOG_DATA, [make_event(), make_event()])
    )
    songs_table = warehouse.create(SONG_DATA, create_df(spark, SONG_DATA, [song()]))

    def run_consistency_check():
        rows = star_consistency_check(
            warehouse.read, events_table.read(), songs_table.read()
        ).collect()
        return {
            row.table_name: (row.missing_rows, row.surplus_rows, row.passed)
            for row in rows
        }

    load_star_schema(warehouse)
    assert set(run_consistency_check().values()) == {(0, 0, True)}

    load_star_schema(warehouse)
    events_table.append(create_df(spark, LOG_DATA, [make_event(level="paid", ts=None)]))
    assert run_consistency_check() == {
        **dict.fromkeys(["fact_songplays", "dim_users", "dim_time"], (1, 2, False)),
        **dict.fromkeys(["dim_songs", "dim_artists"], (0, 1, False)),
    }


def test_overlap_distinguishes_staged_duplicate_and_new_rows(spark):
    staged_event = make_event()
    null_ts_event = make_event(ts=None)
    new_event = make_event(level=None)
    files = {
        "a": [staged_event, new_event, new_event],
        "b": [new_event, null_ts_event, null_ts_event],
    }
    spec = TableSpec("delivered", {"file_path": "string", **LOG_DATA.columns})
    incoming_rows = [
        {**row, "file_path": path} for path, rows in files.items() for row in rows
    ]
    history_df = create_df(spark, LOG_DATA, [staged_event, staged_event, null_ts_event])
    assert to_multiset(
        delivery_overlap(history_df, create_df(spark, spec, incoming_rows))
    ) == to_multiset([("a", 3, 1, 1, 1), ("b", 3, 0, 2, 1)])


def test_null_drift_flags_all_null_incoming_column(spark):
    history_tables = {
        "t": create_df_from_tuples(spark, "kept int, lost int", [(1, 1), (None, 1)])
    }
    incoming_tables = {
        "t": create_df_from_tuples(
            spark, "kept int, lost int", [(None, None), (2, None)]
        )
    }
    assert to_multiset(
        delivery_null_drift(history_tables, incoming_tables)
    ) == to_multiset([("t", "kept", 0.5, 0.5, False), ("t", "lost", 0.0, 1.0, True)])


def test_custom_rules_skip_nulls_and_respect_tolerance(spark):
    tables = {
        "t": create_df_from_tuples(spark, "n int", [(None,), (0,), (1,), (2,), (3,)])
    }
    rules = {"t": {"isn't zero": "n <> 0", "large": "n > 1"}}
    assert to_multiset(value_rule_check(tables, rules, tolerance=0.25)) == to_multiset(
        [("t", "isn't zero", 4, 1, True), ("t", "large", 4, 2, False)]
    )
