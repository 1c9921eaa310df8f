"""Tests that merges are idempotent and change only the rows a delivery affects."""

import datetime as dt

from playmart.maintenance import dimensions, erasure, facts
from playmart.plans.star import fact_songplays, load_star_schema
from playmart.schema import FACT_SONGPLAYS, LOG_DATA, SONG_DATA
from tests.support import to_multiset, make_event, create_df, epoch_ms, song


def test_upsert_users_ignores_late_and_duplicate_events(spark, warehouse):
    existing_events = [make_event(ts=5), make_event(userid="8", ts=5)]
    dimensions.upsert_users(warehouse, create_df(spark, LOG_DATA, existing_events))
    new_events = [
        make_event(ts=4, level="paid"),
        make_event(userid="8", ts=6, level=None),
        make_event(userid=""),
    ]
    first_run_df = dimensions.upsert_users(
        warehouse, create_df(spark, LOG_DATA, new_events)
    ).read_with_change()
    rerun_df = dimensions.upsert_users(
        warehouse, create_df(spark, LOG_DATA, new_events)
    ).read_with_change()
    assert to_multiset(
        first_run_df.select("user_id", "level", "change")
    ) == to_multiset(
        [("7", "free", "unchanged"), ("8", None, "updated"), ("", "free", "inserted")]
    )
    assert to_multiset(rerun_df.drop("change")) == to_multiset(
        first_run_df.drop("change")
    )
    assert {row.change for row in rerun_df.collect()} == {"unchanged"}


def test_upsert_songs_overwrites_existing_values_with_nulls(spark, warehouse):
    sort_order = dimensions.STAGED_SONG_ORDER
    dimensions.upsert_songs(
        warehouse, create_df(spark, SONG_DATA, [song(year=1999)]), sort_order
    )
    for expected_change in ("updated", "unchanged"):
        table = dimensions.upsert_songs(
            warehouse, create_df(spark, SONG_DATA, [song()]), sort_order
        )
        assert to_multiset(table.read_with_change()) == to_multiset(
            [("S1", "Tune", "A1", None, None, expected_change)]
        )


def test_merge_songplays_is_idempotent_for_valid_and_quarantined_rows(spark, warehouse):
    songs_df = create_df(spark, SONG_DATA, [song()])
    plays = [
        make_event(ts=-400, level="paid"),
        make_event(ts=-300),
        make_event(userid=None),
    ]
    events_df = create_df(spark, LOG_DATA, plays)
    assert to_multiset(
        facts.merge_songplays(warehouse, events_df, songs_df).select("level")
    ) == to_multiset([("paid",)])
    assert facts.merge_songplays(warehouse, events_df, songs_df).isEmpty()
    # This event is after midnight but truncates to the same second, so it has the same songplay ID.
    after_midnight_df = create_df(spark, LOG_DATA, [make_event(ts=400)])
    assert facts.merge_songplays(warehouse, after_midnight_df, songs_df).isEmpty()
    table = warehouse.table("songplays")
    assert table.read().count() == facts.read_quarantined_songplays(table).count() == 1


def test_backfill_inserts_previously_unmatched_plays_once(spark, warehouse):
    events_df = create_df(
        spark,
        LOG_DATA,
        [make_event(song=title) for title in ("Tune", "Late", "Late", "No")],
    )
    songs_df = create_df(spark, SONG_DATA, [song()])
    new_songs_df = create_df(
        spark, SONG_DATA, [song(song_id="S9"), song(song_id="S2", title="Late")]
    )
    fact_table = warehouse.create(FACT_SONGPLAYS, fact_songplays(events_df, songs_df))
    assert (
        facts.backfill_songplays(fact_table, events_df, songs_df, new_songs_df).count()
        == 2
    )
    assert (
        facts.backfill_songplays(fact_table, events_df, songs_df, new_songs_df).count()
        == 0
    )
    assert to_multiset(fact_table.read().select("song_id")) == to_multiset(
        [("S1",), ("S2",), ("S2",)]
    )


def test_daily_totals_recompute_only_affected_dates(spark, warehouse):
    monday = make_event(ts=epoch_ms("2025-01-06"))
    tuesday = make_event(ts=epoch_ms("2025-01-07"))
    facts.refresh_daily_totals(warehouse, create_df(spark, LOG_DATA, [monday, tuesday]))
    # The extra Monday event in the history must be ignored because no new events fall on Monday.
    history_df = create_df(
        spark, LOG_DATA, [monday, {**monday, "userid": "9"}, tuesday]
    )
    new_events_df = create_df(
        spark, LOG_DATA, [tuesday, {**tuesday, "userid": "", "page": "Home"}]
    )
    for _ in range(2):
        totals_df = facts.refresh_daily_totals(
            warehouse, new_events_df, history_df
        ).read()
        assert to_multiset(totals_df) == to_multiset(
            [(dt.date(2025, 1, 6), 1, 1, 1), (dt.date(2025, 1, 7), 2, 1, 1)]
        )


def test_out_of_range_timestamps_are_treated_as_null(spark, warehouse):
    events_df = create_df(
        spark,
        LOG_DATA,
        [make_event(), make_event(ts=17 * 10**17), make_event(ts=18 * 10**17)],
    )
    assert to_multiset(
        dimensions.insert_missing_hours(warehouse, events_df).read().select("hour")
    ) == to_multiset([(12,)])
    assert to_multiset(facts.daily_totals(events_df)) == to_multiset(
        [(dt.date(2025, 1, 6), 1, 1, 1)]
    )


def test_erasure_deletes_users_and_anonymizes_their_plays(
    spark, warehouse, no_broadcast
):
    events = [
        make_event(firstname="Ann"),
        make_event(ts=None),
        make_event(userid="07", firstname="Bo"),
    ]
    warehouse.create(LOG_DATA, create_df(spark, LOG_DATA, events), "monday")
    warehouse.create(SONG_DATA, create_df(spark, SONG_DATA, [song()]))
    load_star_schema(warehouse)
    users_df = spark.sql("SELECT explode(array('7', '7', NULL)) AS user_id")
    to_expire = erasure.erase_users(warehouse, users_df)
    assert erasure.erase_users(warehouse, users_df) == to_expire and len(to_expire) == 3

    staged_df = warehouse.read("log_data").select("userid", "firstname", "song")
    assert to_multiset(staged_df) == to_multiset(
        [(None, None, "Tune")] * 2 + [("07", "Bo", "Tune")]
    )
    plays_df = warehouse.read("fact_songplays").selectExpr(
        "user_id", "songplay_id IS NULL"
    )
    assert to_multiset(plays_df) == to_multiset([(None, True)] * 2 + [("07", False)])
    assert to_multiset(warehouse.read("dim_users").select("user_id")) == to_multiset(
        [("07",)]
    )
    assert warehouse.table("log_data").has_batch("monday")
