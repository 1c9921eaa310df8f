"""Test the physical plan properties that affect performance on large tables."""

import re

import pytest

from playmart.analytics import traffic
from playmart.maintenance.dimensions import user_level_history
from playmart.plans import star
from playmart.plans.parsing import read_new_events
from playmart.quality.tables import null_counts
from playmart.sources.tables import read_events, read_staging


@pytest.fixture
def data_dir(sample_data):
    return sample_data("sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall("ReadSchema: (.*)", plan)
    ]


def test_dim_users_filter_is_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(star.dim_users(read_events(spark, data_dir)))
    assert "EqualTo(page,NextSong)" in plan and "EqualTo(status,200)" in plan
    assert steps(plan, "Exchange") == 0


def test_dim_time_scans_only_timestamp_column(spark, data_dir, plan_of):
    assert scanned_columns(plan_of(star.dim_time(read_events(spark, data_dir)))) == [
        {"ts"}
    ]


def test_fact_songplays_broadcasts_songs_only_below_threshold(
    spark, data_dir, plan_of, request
):
    plan = plan_of(star.fact_songplays(*read_staging(spark, data_dir)))
    assert (steps(plan, "BroadcastExchange"), steps(plan, "Exchange")) == (1, 0)
    assert {"song_id", "title", "artist_name", "artist_id"} in scanned_columns(plan)

    request.getfixturevalue("no_broadcast")
    plan = plan_of(star.fact_songplays(*read_staging(spark, data_dir)))
    assert (steps(plan, "BroadcastExchange"), steps(plan, "Exchange")) == (0, 2)


def test_filtering_parsed_lines_avoids_reparsing_and_python_udfs(
    spark, data_dir, plan_of
):
    plan = plan_of(read_new_events(spark, data_dir))
    # One call for the plain parse and one for the tagged fallback, which runs only on ambiguous lines.
    assert plan.count("from_json(") == 2
    assert "Python" not in plan and steps(plan, "Exchange") == 0


def test_null_counts_scans_table_once(spark, data_dir, plan_of):
    assert (
        steps(plan_of(null_counts({"events": read_events(spark, data_dir)})), "Scan")
        == 1
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [(user_level_history, 1), (traffic.peak_concurrent_plays, 3)],
)
def test_timeline_jobs_scan_once_without_redundant_shuffles(
    spark, data_dir, plan_of, job, shuffles
):
    plan = plan_of(job(read_events(spark, data_dir)))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, shuffles)
