"""Builders for test tables. All names, keys and payloads are synthetic, and many are malformed."""

import json
import random
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gallerypulse.schema import INCOMING_TABLES, KIOSK_MESSAGES, STORED_TABLES, Table
from gallerypulse.settings import EXTRACT_RULES

NOW = EXTRACT_RULES.now
NOON = datetime(2025, 3, 4, 12, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}

# IDs cannot be derived from values, and sites 4 and 5 have no exhibition.
RATING_IDS = {0: 13, 1: 11, 2: 15, 3: 12, 4: 14}
ASSISTANCE_ID, EMERGENCY_ID = 22, 21
DIMENSIONS = {
    "floors": [(101, "Cellar"), (102, "7"), (103, "Belvédère")],
    "departments": [(201, "Maps"), (202, "Sound")],
    "rating_kinds": [
        (kind, score, f"score {score}") for score, kind in RATING_IDS.items()
    ],
    "request_kinds": [(EMERGENCY_ID, 1, "urgent"), (ASSISTANCE_ID, 0, "help")],
    "exhibitions": [
        (0, "Zero", 101, 201, date(2020, 1, 1), None, "X0"),
        (1, "One", 102, 201, date(2020, 1, 1), "text", "X1"),
        (2, "Two", 102, None, date(2020, 1, 1), None, "X2"),
        (3, "Three", 103, 202, date(2020, 1, 1), None, "X3"),
    ],
}


def _make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(ddl, rows))


def make_presses_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    ddl = "fact STRING, time_at TIMESTAMP, exhibition_id BIGINT, kind_id BIGINT"
    return make_df(spark, ddl, rows)


def write_rows(path: Path, table: Table, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table.ddl, rows), path)


def write_feed_file(feed_dir: Path, records: list[tuple]) -> None:
    """Write a file to the feed directory atomically, as a running stream requires."""
    name = f"{uuid.uuid4().hex}.parquet"
    write_rows(feed_dir / f".{name}", KIOSK_MESSAGES, records)
    (feed_dir / f".{name}").rename(feed_dir / name)


def make_data_folder(path: Path, **rows: list[tuple]) -> str:
    """Write the given tables to `path`. Dimensions default to `DIMENSIONS`, others to empty."""
    for table in STORED_TABLES + INCOMING_TABLES:
        table_rows = (DIMENSIONS | rows).get(table.name, [])
        write_rows(path / f"{table.name}.parquet", table, table_rows)
    return str(path)


def payload(at: datetime | str = NOON, site=1, val=3, **extra_fields) -> bytes:
    at = at.isoformat() if isinstance(at, datetime) else at
    return json.dumps({"at": at, "site": site, "val": val, **extra_fields}).encode()


def with_midday_offset(timestamp: datetime) -> datetime:
    """Return the same instant with a UTC offset that puts its local time around noon."""
    return timestamp.astimezone(timezone(timedelta(hours=12 - timestamp.hour)))


def messages(
    *payloads: bytes | None, kiosk: str = "k", first_id: int = 0
) -> list[tuple]:
    return [
        (first_id + n, kiosk, NOON, content, None) for n, content in enumerate(payloads)
    ]


_INVALID_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"\xfe\xfd",
    b"{}",
    b"[1]",
    b'{"at": 1, "site": true, "val": 2.0, "": null}',
    payload() + b" x",
    payload(site=17),
    payload(site="007"),
    payload(site=10**30),
    payload(val=-1, type=2),
    payload(val=-1, type=1.0, tags=[{"val": 9}]),
    payload(at="2025-03-04T07:00:00"),
    payload(at="2025-W10-2T12"),
    payload(at=NOW + timedelta(days=2)),
    payload(at=NOW + timedelta(days=2, hours=5)),
    b'{"val": "x", "\\u0061t": "2025-03-04T12:00:00Z", "site": "2", "val": 4, "b": NaN}',
]

# Intervals exactly at, just below and just above the time thresholds that the jobs use.
_TIME_STEPS = [
    timedelta(0),
    MICROSECOND,
    timedelta(seconds=1),
    timedelta(seconds=2),
] + [
    timedelta(seconds=seconds) + offset * MICROSECOND
    for seconds in (3, 120, 300, 600)
    for offset in (-1, 0, 0, 1)
]
_START_TIMES = [
    datetime(1, 1, 2, 10, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    datetime(2025, 3, 2, 23, 20, tzinfo=UTC),
    datetime(2025, 3, 9, 5, tzinfo=UTC),
    NOON,
    NOON + timedelta(days=2),
    NOW - timedelta(minutes=20),
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables with ties, boundary values, nulls, duplicates, unknown IDs and hot keys."""
    rng = random.Random(seed)
    timestamps = [NOW + timedelta(minutes=5), NOW + timedelta(minutes=5) + MICROSECOND]
    for timestamp in _START_TIMES:
        for _ in range(30):
            timestamps.append(timestamp)
            timestamp += rng.choice(_TIME_STEPS)

    def random_time() -> datetime:
        return NOON if rng.random() < 0.1 else rng.choice(timestamps)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_site() -> int:
        return rng.choice([0, 1, 1, 1, 2, 3, 4, 5])

    def make_message(message_id: int) -> tuple:
        val = rng.choice([-1, -1, -1, 0, 1, 2, 3, 4])
        valid_payload = payload(
            with_midday_offset(random_time()), random_site(), val, type=rng.randrange(2)
        )
        return (
            message_id,
            maybe_null(rng.choice(["hot", "hot", "hot", "Hot", "hot ", "", "k-é"])),
            maybe_null(random_time()),
            (
                rng.choice(_INVALID_PAYLOADS)
                if rng.random() < 0.25 or 200 <= message_id < 300
                else valid_payload
            ),
            "timed out" if rng.random() < 0.02 else None,
        )

    def make_fact_rows(kind_ids: list[int], count: int) -> list[tuple]:
        ids = rng.sample(range(1, 3 * count), count)
        return [
            (n, maybe_null(random_time()), random_site(), rng.choice(kind_ids))
            for n in ids
        ]

    def make_staging_rows(kind_ids: list[int], count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            press = (random_time(), random_site(), rng.choice([*kind_ids, 99]))
            if (batch := rng.choice([-1, 0, 0, 0, 1, 2, 3])) > 1:
                rows.append((batch, *map(maybe_null, press)))
            else:
                rows.append(
                    (batch, min(press[0], NOW), min(press[1], 3), rng.choice(kind_ids))
                )
        return rows

    def make_archive_row() -> tuple:
        at = rng.choice(
            [
                random_time().isoformat(),
                with_midday_offset(random_time()).isoformat(),
                "soon",
            ]
        )
        fields = (at, random_site(), rng.randrange(-2, 6), rng.randrange(3))
        return (rng.choice([0, rng.randrange(-3, 60)]), *map(maybe_null, fields))

    def make_intake_row(entry_id: int) -> tuple:
        fields = (
            rng.choice([7, rng.randrange(150)]),
            rng.choice(
                ["Owls"] * 6 + ["", "  ", "\t", "🦉" * 50, "x" * 51, "x" * 49 + "   "]
            ),
            rng.choice(
                ["Cellar", "7", "Belvédère"] * 3 + ["07", "cellar", "Cellar ", " " * 12]
            ),
            rng.choice(["Maps", "Sound", "maps", "", "d" * 31]),
            rng.choice(
                [date.min, date(2020, 1, 1), date(2025, 5, 4)] * 3 + [date(2025, 5, 5)]
            ),
            rng.choice(["about owls"] * 8 + [" ", "\xa0"]),
            rng.choice(
                [f"P{rng.randrange(150)}"] * 6
                + ["X1", "7", "P" + " " * 9, "P" + " " * 12]
            ),
        )
        return (entry_id, *map(maybe_null, fields))

    feed = [make_message(message_id) for message_id in range(-150, 750)]
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    # Score 2 has no rating kind, score 3 has two, and request kind 23 is neither known type.
    rating_kinds = [row for row in DIMENSIONS["rating_kinds"] if row[1] != 2] + [
        (16, 3, "twin")
    ]
    orphan_exhibition = (5, "One", 999, 999, date(2020, 1, 1), None, "X1")
    rating_ids = [row[0] for row in rating_kinds]
    request_ids = [EMERGENCY_ID, ASSISTANCE_ID, 23]
    return {
        "exhibitions": [*DIMENSIONS["exhibitions"], orphan_exhibition],
        "floors": [*DIMENSIONS["floors"], (104, "Cellar")],
        "rating_kinds": rating_kinds,
        "request_kinds": [*DIMENSIONS["request_kinds"], (23, 2, "other")],
        "kiosk_messages": feed,
        "button_presses": [make_archive_row() for _ in range(500)],
        "exhibition_ratings": make_fact_rows([*rating_ids, 11, 13, 99], 700),
        "exhibition_requests": make_fact_rows([*request_ids, EMERGENCY_ID, 99], 500),
        "rating_staging": make_staging_rows(rating_ids, 300),
        "request_staging": make_staging_rows(request_ids, 150),
        "exhibition_intake": [
            make_intake_row(entry_id) for entry_id in rng.sample(range(-9, 900), 300)
        ],
    }
