"""Tests for compaction of directory trees on disk. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest

from playmart.plans import compaction
from playmart.plans.compaction import EVENTS, SONGS, Compactor
from playmart.plans.parsing import FILE_DATE_COLUMNS, RejectedInputError
from playmart.sources import raw
from playmart.sources.files import Location
from playmart.sources.raw import read_event_tree, read_song_tree
from tests.support import to_multiset, write_tree


@pytest.fixture
def events(tmp_path):
    line = '{"song":"A","x":null}'
    return write_tree(
        tmp_path / "raw events+1%[a]",
        {
            "2018/11/2018-11-01-events.json": f'{line}\r\n\n{line}\n{{"cut',
            "a b+%41/_late/2018-11-02-events.json": '{"song":7,"event_day":0}\n',
            "2018-11-03.json": "{}\n",
            "a b+%41/events.json": "{}\n",
            ".trash/2018-11-04-events.json": "{}\n",
            "2018-11-05-events.json.tmp": "{}\n",
            "2018-11-06-events.json": "",
        },
    )


@pytest.fixture
def songs(tmp_path):
    return write_tree(
        tmp_path / "raw songs",
        {
            "A/B/C/one.json": '{\n  "song_id": "S1",\n  "title": "Café\\n",\n  "tags": [1.50]\n}\n',
            "_two.json": '{"song_id": 2, "title": "old", "title": "new"}',
            "A/empty.json": "",
            "A/double.json": "{}\n{}",
            "A/.drafts/hidden.json": "{}",
            "A/one.json.bak": "{}",
        },
    )


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_adds_file_date_to_events_and_quarantines_invalid_lines(
    spark, tmp_path, events
):
    compactor = Compactor(spark, str(tmp_path / "out"), file_count=1)
    assert compactor.compact_events(events)
    assert to_multiset(
        compactor.inspect(EVENTS, [*FILE_DATE_COLUMNS, "song"]).drop("payload")
    ) == to_multiset(
        [("2018", "11", "01", "A", 5)] * 2
        + [("2018", "11", "02", None, 4), ("2018", "11", "03.json", None, 3)]
    )
    assert to_multiset(compactor.quarantine(EVENTS).drop("line_no")) == to_multiset(
        [
            ("2018/11/2018-11-01-events.json", "json", ""),
            ("2018/11/2018-11-01-events.json", "json", '{"cut'),
            ("a b+%41/events.json", "file_name", "{}"),
        ]
    )
    output_df = spark.read.json(compactor.path(EVENTS))
    assert (output_df.count(), len(output_df.inputFiles())) == (4, 1)


def test_compacts_large_input_to_target_file_size(spark, tmp_path, monkeypatch):
    expected_file_count = spark.sparkContext.defaultParallelism
    text = '{"song":"A"}\n' * 100
    files = {
        f"{i}/2018-11-01-events.json": text for i in range(10 * expected_file_count)
    }
    root = write_tree(tmp_path / "raw", files)
    monkeypatch.setattr(raw, "_PIECE_BYTES", 4096)
    monkeypatch.setattr(compaction, "_SMALLEST_FILE", 5 * len(text))
    monkeypatch.setattr(compaction, "_LARGEST_FILE", 10 * len(text))
    compactor = Compactor(spark, str(tmp_path / "out"))
    compactor.compact_events(root)
    output_df = compactor.read(EVENTS)
    assert (output_df.count(), len(output_df.inputFiles())) == (
        100 * len(files),
        expected_file_count,
    )


def test_converts_songs_to_json_lines_and_quarantines_invalid_files(
    spark, tmp_path, songs
):
    compactor = Compactor(spark, str(tmp_path / "out"))
    compactor.compact_songs(songs)
    rows = {
        row.title: row
        for row in compactor.inspect(SONGS, ["song_id", "title"]).collect()
    }
    assert {title: (row.song_id, row.key_count) for title, row in rows.items()} == {
        "Café\n": ("S1", 3),
        "new": (None, 2),
    }
    assert json.loads(rows["Café\n"].payload) == {
        "song_id": "S1",
        "title": "Café\n",
        "tags": [1.5],
    }
    quarantined_df = compactor.quarantine(SONGS).select("file_path")
    assert to_multiset(quarantined_df) == to_multiset(
        [("A/empty.json",), ("A/double.json",)]
    )


def test_strict_mode_writes_nothing_on_invalid_input(spark, tmp_path, events, songs):
    compactor = Compactor(spark, str(tmp_path / "out"), strict=True)
    with pytest.raises(RejectedInputError):
        compactor.compact_events(events)
    with pytest.raises(RejectedInputError):
        compactor.compact_songs(songs)
    assert snapshot_mtimes(tmp_path / "out") == {}


def test_restart_skips_completed_outputs_and_rewrites_incomplete_ones(
    spark, tmp_path, events, songs
):
    def fail_on_songs(name, staged_output):
        if name == SONGS:
            raise InterruptedError

    output_dir = str(tmp_path / "out")
    with pytest.raises(InterruptedError):
        Compactor(spark, output_dir, audit=fail_on_songs).compact(events, songs)
    mtimes_before = snapshot_mtimes(tmp_path / "out" / EVENTS)
    write_tree(tmp_path / "out", {f"{SONGS}/part-0.txt": '{"half":"written"}\n'})

    compactor = Compactor(spark, output_dir)
    assert compactor.compact(events, songs) == {EVENTS: False, SONGS: True}
    assert compactor.compact("no such folder", "no such folder") == {
        EVENTS: False,
        SONGS: False,
    }
    assert snapshot_mtimes(tmp_path / "out" / EVENTS) == mtimes_before
    assert compactor.read(SONGS).count() == 2


def test_partially_moved_output_is_not_marked_finished(
    spark, tmp_path, events, monkeypatch
):
    original_move_to = Location.move_to

    def simulate_partial_move(source, target):
        original_move_to(source, target)
        if target.path.endswith(f"out/{EVENTS}"):
            for part_file in (tmp_path / "out" / EVENTS).glob("part-*"):
                part_file.unlink()
            raise InterruptedError

    compactor = Compactor(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", simulate_partial_move)
        compactor.compact_events(events)
    assert not compactor.is_finished(EVENTS)
    assert compactor.compact_events(events) and compactor.read(EVENTS).count() == 4


def test_empty_input_completes_with_empty_outputs(spark, tmp_path):
    empty_dir = write_tree(tmp_path / "nothing", {})
    compactor = Compactor(spark, str(tmp_path / "out"), strict=True)
    assert compactor.compact(empty_dir, empty_dir) == {EVENTS: True, SONGS: True}
    assert compactor.read(EVENTS).count() == compactor.quarantine(SONGS).count() == 0


def test_line_numbers_continue_across_file_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw, "_PIECE_BYTES", 4093)
    monkeypatch.setattr(raw, "_READ_BYTES", 1000)
    text = "".join(f"{line_no}\n" for line_no in range(1, 5001))
    file_paths = ["a.json", "b/c.json", "_d.json", "_e=1/f.json", "10:00.json"]
    root = write_tree(tmp_path / "raw", dict.fromkeys(file_paths, text))
    lines = read_event_tree(spark, root, numbered=True).collect()
    assert len(lines) == 5000 * len(file_paths)
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_reads_all_files_in_wide_song_tree(spark, tmp_path):
    files = {
        f"{i}/{depth}/{'deep/' * depth}song.json": f"{i}-{depth}"
        for i in range(40)
        for depth in range(3)
    }
    song_files_df = read_song_tree(spark, write_tree(tmp_path / "raw", files))
    assert to_multiset(song_files_df.select("file_path", "body")) == to_multiset(
        files.items()
    )
