"""Generate small synthetic input tables covering the edge cases the schemas allow.

Values have low cardinality, so ties, duplicates and chains of linked records are common. Events
are heavily skewed towards one session, one user, one song and one duplicated row. The malformed
JSON is intentional.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from tests.support import EVENT_PATHS, MAPPING, epoch_ms

TITLES = [
    "Tune",
    "tune",
    " Tune\t",
    "Tuna",
    "Café",
    "Café",
    "",
    "a",
    "ab",
    "🎵 Song",
    "Ｚ",
    "3:x",
]
ARTIST_NAMES = [
    "Band",
    "BAND",
    "Band ",
    "",
    "Ünit",
    "Duo",
    "Trio",
    "😀",
    "ｚ",
    "Solo",
    "Choir",
    "Crew",
]
PAGES = ["NextSong"] * 9 + [
    "nextsong",
    "Home",
    "Upgrade",
    "Submit Upgrade",
    "Error",
    "",
]
USER_AGENTS = [
    "X/1 (Desk; a)",
    '"X/2 (Phone)"',
    "no brackets",
    "open (end",
    "() (b)",
    "",
    "a) ( b\nc",
]
# The Unix epoch, a New York DST gap, an ISO week-year boundary, the cutoffs, and 2100.
BASE_TIMESTAMPS = [
    0,
    epoch_ms("2024-03-10 02:30"),
    epoch_ms("2024-12-30"),
    epoch_ms("2025-01-13"),
    epoch_ms("2100-01-01"),
]
TIME_OFFSETS_MS = [
    0,
    1,
    999,
    1000,
    30_000,
    600_000,
    1_800_000,
    1_800_001,
    3_600_000,
    86_400_000,
    604_800_000,
]
EVENT_FILES = [
    "feed/2025/01/2025-01-13-events.json",
    "feed/resent/2025-01-13-events.json",
    "2025-02-30-events.json",
    "a b+c%/25-1-1-events.json",
    "feed/2025--07-events.json",
    "feed/_manual/2025-01-30.json",
    "feed/events.json",
    "feed/2025-01-01-extra-events.json",
    "feed/.trash/2025-01-01-events.json",
    "feed/2025-01-02-events.json.tmp",
]
MALFORMED_RECORDS = [
    "",
    " ",
    "[1]",
    "null",
    '{"a": 1',
    '{"a": 1} {"a": 2}',
    '{"a": 1}]',
    "{'a': 1}",
    "words",
]
BAD_VALUES = [True, [1], {"a": 1}, "x" * 256, "", 200.5, "12x", 10**19, "7", 7.0, None]


def tables(seed: int, num_events: int = 4000) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    log_data = [_generate_event(rng) for _ in range(num_events * 3 // 4)]
    log_data += [{**log_data[0], "page": "NextSong", "status": 200}] * (num_events // 5)
    log_data += rng.choices(log_data, k=num_events // 20)
    rng.shuffle(log_data)
    song_data = [_random_song(rng) for _ in range(90)]
    return {
        "log_data": log_data,
        "song_data": song_data + song_data[:8],
        "event_lines": _random_event_lines(rng, log_data),
        "song_files": [_random_song_file(rng, file_index) for file_index in range(80)],
        "log_json_paths": [
            {"path_no": n, "json_path": p} for n, p in enumerate(EVENT_PATHS, 1)
        ],
    }


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {key: None if rng.random() < 0.05 else value for key, value in row.items()}


def _choose_with_skew(rng: random.Random, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _generate_event(rng: random.Random) -> dict:
    session_id = _choose_with_skew(rng, range(-2, 300))
    title, artist = _choose_with_skew(
        rng, [(title, artist) for title in TITLES for artist in ARTIST_NAMES]
    )
    row = {
        "artist": artist,
        "auth": "Logged In",
        "firstname": rng.choice(["Ann", "ann", ""]),
        "gender": rng.choice(["F", "M", ""]),
        "iteminsession": rng.choice(
            [-1, 0, 0, 1, 1, 2, 3, 61, 62, rng.randrange(70), 2**31 - 1]
        ),
        "lastname": rng.choice(["Lee", "Ｌee", "😀"]),
        "length": Decimal(rng.choice([-5, 0, 1, 30, 600, 3600, 200_000])),
        "level": rng.choice(["free", "free", "paid", "paid", "Free", "trial"]),
        "location": rng.choice(["Town, AA", "town, AA", "", " "]),
        "method": "PUT",
        "page": rng.choice(PAGES),
        "registration": rng.choice(BASE_TIMESTAMPS[1:]) - rng.choice(TIME_OFFSETS_MS),
        "sessionid": session_id,
        "song": title,
        "status": rng.choice([200] * 12 + [307, 399, 400, 503]),
        "ts": BASE_TIMESTAMPS[session_id % 5]
        + rng.randint(-4, 4) * rng.choice(TIME_OFFSETS_MS),
        "useragent": rng.choice(USER_AGENTS),
        "userid": _choose_with_skew(
            rng, ["7", *[""] * 12, " ", "07", *map(str, range(8, 60))]
        ),
    }
    return _inject_nulls(rng, row)


def _random_song(rng: random.Random) -> dict:
    coordinates = [
        "-180",
        "-90.00001",
        "-90",
        "-5",
        "-0.1",
        "0",
        "4.99999",
        "90",
        "180",
        "999",
    ]
    row = {
        "song_id": f"S{_choose_with_skew(rng, range(50))}",
        "num_songs": 1,
        "title": rng.choice(TITLES),
        "artist_name": rng.choice(ARTIST_NAMES[:-1]),
        "artist_latitude": Decimal(rng.choice(coordinates)),
        "year": rng.choice([-5, 0, 9, 1999, 2000, 2009]),
        "duration": Decimal(rng.choice(["0", "201.87001", "99999.99999"])),
        "artist_id": f"A{rng.randrange(70)}",
        "artist_longitude": Decimal(rng.choice(coordinates)),
        "artist_location": rng.choice(["", "Here", "There"]),
    }
    return _inject_nulls(rng, row)


def _serialize_json(rng: random.Random, record: dict, indent: int | None = None) -> str:
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_RECORDS)
    record = {key: value for key, value in record.items() if rng.random() > 0.03}
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        record[rng.choice(list(record))] = rng.choice(BAD_VALUES)
    if rng.random() < 0.2:
        record[rng.choice(["Year", "userid", "event_day", "a b"])] = {
            "song": [1.5, None, "}"]
        }
    return json.dumps(
        record, default=float, ensure_ascii=rng.random() < 0.5, indent=indent
    )


def _random_event_lines(rng: random.Random, existing_events: list[dict]) -> list[dict]:
    lines = [
        {
            "file_path": "feed/clean/2025-01-14-events.json",
            "line_no": 1,
            "line_text": " {} ",
        }
    ]
    for path in EVENT_FILES:
        for line_no in range(1, 41):
            row = (
                rng.choice(existing_events)
                if rng.random() < 0.3
                else _generate_event(rng)
            )
            text = _serialize_json(
                rng, {MAPPING[column]: value for column, value in row.items()}
            )
            lines.append({"file_path": path, "line_no": line_no, "line_text": text})
    return lines


def _random_song_file(rng: random.Random, file_index: int) -> dict:
    folder = rng.choice(["", "A/", "A/B/C/", "A/B/C/", "_late/", "A/.drafts/"])
    return {
        "file_path": f"{folder}{file_index}{rng.choice(['.json'] * 9 + ['.json.bak'])}",
        "modified_at": dt.datetime(2025, 2, rng.randint(1, 3)),
        "body": _serialize_json(rng, _random_song(rng), rng.choice([None, 2]))
        + rng.choice(["", "\r\n"]),
    }
