"""Synthetic raw feeds with far more data quality issues than real ones.

Values are sampled from small pools to produce tied record versions, back-to-back sessions, and dates exactly on query
boundaries. Every ID column is skewed, with one hot key accounting for a third of the rows.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from sessionmart.sources.feeds import FEEDS, Feed
from tests.support import make_delivery

ROWS_PER_FEED = {
    "users": 400,
    "studios": 120,
    "recordings": 1200,
    "participants": 1500,
    "subscriptions": 500,
}
IDS_PER_FEED = {
    "users": 120,
    "studios": 40,
    "recordings": 700,
    "participants": 1000,
    "subscriptions": 300,
}

DAYS = (
    "2018-11-04 2019-12-31 2025-03-31 2025-12-31 2026-01-01 2026-02-28 2026-04-01 2026-04-02 2026-04-16 2026-05-31 "
    "2026-06-01 2026-06-30 2026-07-01 2026-07-02 2026-07-31 2026-08-01"
).split()
TIMES = [
    "",
    "T00:00",
    "T00:30:00Z",
    " 10:00:00",
    "T10:00:00.9",
    "T10:00:01.1+02:00",
    "T23:59:59.999999999",
]
UNPARSEABLE_TIMES = [
    "",
    "n/a",
    "2026",
    "2026-02-30",
    "1750000000",
    "06/07/2026",
    "2026-06-01T24:00",
]
EDGE_CASE_TIMES = [None, *UNPARSEABLE_TIMES, " 1969-12-31 23:59 "]
NUMBERS = [
    "1",
    "2",
    "3",
    "59",
    "60",
    "99.99",
    "100",
    "500",
    "599",
    "600",
    "3600",
    "86400",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "-1",
    "-2.5",
    ".05",
    "5.",
    "+7",
    " 12.5 ",
    "1.2E3",
    "501",
    "86401",
    "NaN",
    "1,5",
]
HUGE_NUMBERS = [
    "99999999.99",
    "99999999.995",
    "9223372036854775807",
    "9223372036854775808",
]
LABELS = {
    "plan_type": [
        "free",
        "standard",
        "pro",
        "PRO",
        "business",
        "enterprise",
        " pro",
        "",
        None,
    ],
    "plan_status": ["active", "active", "Active", "trial", "churned", "paused", None],
    "country_code": ["US", " us", "DE", "NA", "", None],
    "recording_type": ["audio", "video", "VIDEO", "screen", "", None],
    "status": ["completed"] * 8 + ["failed", "in_progress", "Completed", None],
    "role": ["host", "HOST", "guest", "producer", "viewer", None],
    "billing_cycle": ["monthly", "annual", "Annual", " annual", None],
}
TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "price",
    " ann-marie o'LEE ",
    'say "hi", \\ ok',
    "élan_жук.βρέ 🎙",
    "a=b`c/d",
]
LOAD_TIMES = [
    "2025-11-30T23:00",
    "2025-12-31T23:00",
    "2026-05-30T23:00",
    "2026-05-31T23:00",
    "2026-07-01T04:00",
]
FOREIGN_KEYS = {
    "user_id": "users",
    "host_user_id": "users",
    "studio_id": "studios",
    "recording_id": "recordings",
}


def generate_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Return raw rows keyed by feed name, plus the lines of files awaiting ingestion under `lines`."""
    rng = random.Random(seed)
    tables = {}
    for feed in FEEDS:
        rows = [
            {**_random_record(rng, feed), **_random_load_metadata(rng)}
            for _ in range(ROWS_PER_FEED[feed.name])
        ]
        conflicting_rows = [
            {**row, feed.columns[2]: _random_value(rng, feed, feed.columns[2])}
            for row in rng.sample(rows, 40)
        ]
        tables[feed.name] = rows + conflicting_rows + rng.sample(rows, 20)
    return {
        **tables,
        "lines": [line for feed in FEEDS for line in _random_deliveries(rng, feed)],
    }


def _random_record(rng: random.Random, feed: Feed) -> dict:
    return {column: _random_value(rng, feed, column) for column in feed.columns}


def _random_load_metadata(rng: random.Random) -> dict:
    delay = timedelta(
        hours=rng.choice([0, 1, 2, 8]), microseconds=rng.choice([0, 0, 1])
    )
    return {
        "_loaded_at": datetime.fromisoformat(rng.choice(LOAD_TIMES)) + delay,
        "_filename": rng.choice("ab"),
    }


def _random_value(rng: random.Random, feed: Feed, column: str) -> str | None:
    if column == "user_id" and feed.name == "participants" and rng.random() < 0.6:
        return None
    if column == "raw_id" or column in FOREIGN_KEYS:
        return _random_id(rng, FOREIGN_KEYS.get(column, feed.name))
    if column.endswith("email"):
        return rng.choice(
            [
                None,
                " ",
                "shared@example.test",
                *[f" P{rng.randrange(60)}@Example.test"] * 4,
            ]
        )
    if column == "end_date" and rng.random() < 0.4:
        return None
    if column in (*feed.time_columns, *feed.date_columns):
        return (
            rng.choice(EDGE_CASE_TIMES)
            if rng.random() < 0.15
            else rng.choice(DAYS) + rng.choice(TIMES)
        )
    if column in ("duration_seconds", "participant_count", "storage_mb", "mrr_usd"):
        return rng.choice(
            rng.choices([NUMBERS, EDGE_CASE_NUMBERS, HUGE_NUMBERS], [14, 5, 1])[0]
        )
    return rng.choice(LABELS.get(column, TEXTS))


def _random_id(rng: random.Random, feed_name: str) -> str | None:
    sample = rng.random()
    if sample < 0.05:
        return rng.choice([None, "", f"{feed_name}-1 ", f"{feed_name.upper()}-1"])
    return (
        f"{feed_name}-0"
        if sample < 0.38
        else f"{feed_name}-{rng.randrange(IDS_PER_FEED[feed_name])}"
    )


def _random_deliveries(rng: random.Random, feed: Feed) -> list[dict]:
    def make_file_lines(num_records: int) -> list[str]:
        header = [",".join(feed.columns).upper()] if feed.file_format == "csv" else []
        return header + [
            _serialize_record(feed, _random_record(rng, feed))
            for _ in range(num_records)
        ]

    malformed_lines = [
        "",
        make_file_lines(1)[-1][:3],
        "export interrupted",
        "null",
        f"[{make_file_lines(1)[-1]}],",
    ]
    delivery = make_delivery(f"{feed.name}/1", make_file_lines(30) + malformed_lines)
    redelivery = make_delivery(
        f"{feed.name}/1", make_file_lines(40), "2026-07-01T11:00"
    )
    return (
        delivery
        + delivery[:5]
        + redelivery
        + make_delivery(f"{feed.name}/2", make_file_lines(0))
        + make_delivery(f"{feed.name.title()}/3", make_file_lines(2))
    )


def _serialize_record(feed: Feed, record: dict) -> str:
    if feed.file_format == "json":
        return json.dumps(record)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(record.values())
    return buffer.getvalue()
