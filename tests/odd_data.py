"""Small input tables of edge-case rows. All names, IDs and malformed text are synthetic."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import at
from tunemill import schemas

SCHEMAS = {
    "raw_streams": schemas.PLAYS_SCHEMA,
    "raw_tracks": schemas.TRACKS_SCHEMA,
    "raw_artists": schemas.ARTISTS,
    "artist_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "raw_subscriptions": schemas.SUBSCRIPTIONS_SCHEMA,
    "play_inbox": schemas.INBOX_SCHEMA,
    "track_inbox": schemas.TRACK_INBOX_SCHEMA,
    "artist_inbox": schemas.ARTIST_INBOX_SCHEMA,
    "track_listings": schemas.LISTINGS_SCHEMA,
    "chart_entries": schemas.CHART_SCHEMA,
    "landing_files": schemas.FILES_SCHEMA,
    "artist_roster": schemas.ROSTER_SCHEMA,
}

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(4,3)": pa.decimal128(4, 3),
    "decimal(6,2)": pa.decimal128(6, 2),
}

ONE_MICROSECOND = timedelta(microseconds=1)

USERS = (
    ["bot"] * 8
    + ["", "U1", "u1 ", "ü", "\U0001f3a7", "Ａ"]
    + [f"u{n}" for n in range(14)]
)
ARTISTS = ["", "A1", "a'1", "\U0001f3a4", "Ａ"] + [f"a{n}" for n in range(11)]
TRACKS = ["", "T1", "NA"] + [f"t{n}" for n in range(60)]

# Timestamps at which the result of a business rule changes.
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31T23:59:59",
        "2022-01-01",
        "2023-12-31T23:45",
        "2024-01-31T22:00",
        "2024-02-01",
        "2024-02-01T02:00",
        "2024-02-29",
        "2024-03-01",
        "2024-03-31",
        "2024-03-31T23:00",
        "2024-04-01",
        "2024-04-01T23:00",
        "2024-04-06T13:45",
        "2024-04-16",
        "2024-05-01",
        "2026-01-01",
        "2037-06-09",
    )
]
TIME_OFFSETS = [
    timedelta(),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(days=7),
    timedelta(days=30),
]

ROSTER = ["Vex", "Ola Vexley", "K.O+", "Zoé", "MIST", "mist", "a_b"]
CREDITS = [
    "Vex",
    "vex;Guest",
    " VEX\u00a0",
    "Guest;Ola Vexley;Guest",
    "['K.O+', 'Third']",
    "[ Zoé ]",
    "Zoe",
    "KxO+",
    "The Chemist",
    "Smith, The Band",
    ";Vex",
    "Third;Fourth",
    "Fourth, Fifth;\tSixth",
    "Loner",
    "Isle;Islet",
    "axb",
    " ; ",
    "NA",
    None,
]
TITLES = [
    "Alpha",
    " ALPHA\t",
    "Alphas",
    "Alpah",
    "Bêta",
    "Beta",
    "a|b",
    "ab",
    " ",
    'Say "Hi",\r\nC:\\',
]
NUMERIC_STRINGS = [
    "0.5",
    ".25",
    "1e1",
    " 0.75\t",
    "-3.",
    "+2",
    "1d",
    "inf",
    "NaN",
    "0,5",
    "1e999",
    "٣",
    "",
    None,
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl)
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_csv_bytes(
    rows: list, encoding: str = "utf-8", line_terminator: str = "\r\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode(encoding, errors="replace")


def make_zip_bytes(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _random_timestamp(rng: Random):
    return (
        rng.choice(BOUNDARY_TIMESTAMPS)
        + rng.choice(TIME_OFFSETS)
        + rng.choice([-ONE_MICROSECOND, timedelta(), timedelta(), ONE_MICROSECOND])
    )


def _random_arrival_time(rng: Random, event_time):
    deadline = event_time.replace(
        hour=2, minute=0, second=0, microsecond=0
    ) + timedelta(days=1)
    next_day = event_time + timedelta(days=1)
    late_arrival = event_time + timedelta(days=45)
    return rng.choice(
        [
            None,
            event_time,
            deadline,
            deadline - ONE_MICROSECOND,
            next_day,
            next_day + ONE_MICROSECOND,
            late_arrival,
        ]
    )


def _plays(rng: Random) -> list[tuple]:
    choice, plays = rng.choice, []
    for stream_id in rng.sample(range(-50, 5000), 1500):
        event_time = _random_timestamp(rng)
        plays.append(
            (
                stream_id,
                choice(USERS),
                choice(TRACKS + ["t1"] * 20 + ["unknown"] * 3),
                choice(ARTISTS + ["a1"] * 6),
                event_time,
                choice([None, None, 0, -5, 180_000, 2**31 - 1]),
                choice([True, False, None]),
                choice(["radio", "Radio ", "", None]),
                choice(["GB", "GB", "gb", "NA", None]),
                choice(["mobile", None]),
                _random_arrival_time(rng, event_time),
            )
        )
    return plays


def _generate_subscription_events(rng: Random) -> list[tuple]:
    event_types = ["trial_start", "premium_start"] * 2 + [
        "premium_cancel",
        "downgrade",
        "Premium_Start",
        "",
    ]
    events = []
    for _ in range(350):
        event_time = _random_timestamp(rng)
        plan = rng.choice([None, None, "free", "premium", "family", ""])
        user_id = rng.choice(USERS + [f"silent{n}" for n in range(20)])
        events.append(
            (
                user_id,
                rng.choice(event_types),
                event_time,
                plan,
                _random_arrival_time(rng, event_time),
            )
        )
    return (
        events
        + events[:30]
        + [(*event[:3], "student", None) for event in events[20:50]]
    )


def _generate_artist_attributes(rng: Random) -> tuple:
    name = rng.choice(["Vex", "Vex", "VEX", "Smith, The Band", "Zoé"])
    audience_metrics = rng.choice([None, 5, 5, 2**40]), rng.choice([None, 7, 7, 100])
    return (
        name,
        *audience_metrics,
        rng.choice([None, 9, 9]),
        rng.choice([None, True, True]),
        None,
    )


def _generate_tracks(rng: Random) -> list[tuple]:
    choice = rng.choice
    feature_values = [
        None,
        Decimal("0.000"),
        Decimal("0.500"),
        Decimal("0.500"),
        Decimal("0.875"),
        Decimal("9.999"),
    ]
    return [
        (
            track_id,
            choice(ARTISTS),
            choice(TITLES),
            choice([None, "Album"]),
            choice(
                [
                    None,
                    date(2024, 1, 4),
                    date(2024, 2, 2),
                    date(2024, 2, 23),
                    date(2024, 4, 1),
                ]
            ),
            choice([None, 0, 200_000]),
            choice([None, True, False]),
            *(choice(feature_values) for _ in range(3)),
            choice([Decimal("120.00"), Decimal("120.00"), Decimal("-1.50")]),
            choice([None, at("2024-04-16"), at("2024-04-16") - ONE_MICROSECOND]),
        )
        for track_id in TRACKS
    ]


def _generate_inbox_rows(rng: Random) -> list[tuple]:
    valid_row = [
        "u1",
        "t1",
        "a1",
        "2024-05-01 10:00:00",
        "100",
        "true",
        "radio",
        "GB",
        "mobile",
    ]
    ids = [None, "", "x" * 64, "x" * 65, "\U0001f3a7" * 64]
    date_parts = [
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "2024-5-1",
        "0000-01-01",
        "1969-12-31",
    ]
    time_parts = [
        "T23:59:59",
        " 24:00:00",
        "T10:60:00",
        "T10:00:60",
        "t10:00:00",
        "T10:00",
        "",
    ]
    suffixes = [
        ".1",
        ".123456Z",
        ".1234567",
        ".",
        "+18:00",
        "-18:00",
        "+18:01",
        "-03:30",
        "+0100",
        "z",
        "\n",
    ]
    timestamps = [f"{part} 00:00:00" for part in date_parts] + [
        f"2024-05-01{part}" for part in time_parts
    ]
    timestamps += [None, " 2024-05-01 10:00:00"] + [
        f"2024-04-07T02:30:00{suffix}" for suffix in suffixes
    ]
    durations = [
        None,
        "",
        "+7",
        "-0",
        "007",
        "1.0",
        " 1",
        "1\n",
        "2147483647",
        "2147483648",
        "-2147483648",
        "٣",
    ]
    flags = [None, "", "T", "Yes", "NO", "0", "y", "on", " true"]
    strings = [None, "", "x" * 2, "x" * 3, "x" * 16, "x" * 17, "x" * 32, "x" * 33]
    records = [valid_row, valid_row]
    for position, variants in enumerate(
        [ids, ids, ids, timestamps, durations, flags, strings, strings, strings]
    ):
        records += [
            valid_row[:position] + [variant] + valid_row[position + 1 :]
            for variant in variants
        ]
    return [
        (line_no, *r)
        for line_no, r in zip(rng.sample(range(-9, 900), len(records)), records)
    ]


def _generate_listing(rng: Random) -> tuple:
    choice = rng.choice
    return (
        choice([*TRACKS, *(f"x{n}" for n in range(150)), None, "null", "y" * 65]),
        choice(CREDITS),
        choice([None, "N/A", " Album ", "z" * 513]),
        choice([*TITLES, *TITLES, "None", None]),
        choice(["80", "80", "41.9", "-7.5", "101", "1e30", "oops", None]),
        choice(["180000", "2147483647.5", "-2147483648", "junk", None]),
        choice(["True", "False", " FALSE ", "\tfalse", "0", "no", "NA", None]),
        *(choice(NUMERIC_STRINGS) for _ in range(8)),
        choice(["120", "9999.5", "10000", None]),
        choice(["grime", "Grime", "grime ", "trap", "pop", "pop", "nan", None]),
    )


def _generate_chart_entry(rng: Random) -> tuple:
    count_strings = [
        "1,000",
        "5,000,000,000",
        "−5",
        "-5",
        "1.5K",
        "12 345",
        " 7 ",
        "0.25",
        "NULL",
        None,
    ]
    return (
        rng.choice([*TITLES, "Alph", "Bèta", "Betamax", "b", "NA", None]),
        rng.choice(CREDITS),
        rng.choice(["4/26/2024", "", None]),
        rng.choice(["2024", " +2024 ", "\t2024", "2024.0", "9" * 20, None]),
        *(rng.choice(count_strings) for _ in range(3)),
    )


def _generate_files(rng: Random) -> list[tuple]:
    def make_tracks_csv(header=schemas.LISTING_FIELDS, **options) -> bytes:
        records = [_generate_listing(rng)[: len(header)] for _ in range(25)]
        ragged_rows = [records[0][:2], (*records[1], ""), (), (" ",), ("",)]
        return make_csv_bytes(
            [header, *records[:9], *ragged_rows, *records[9:]], **options
        )

    def make_chart_csv(header: list[str]) -> bytes:
        return make_csv_bytes(
            [header, *(_generate_chart_entry(rng)[: len(header)] for _ in range(25))],
            "latin-1",
        )

    mixed_case_header = ["Track Id", "ARTISTS", "artists", "Track Name", "Popularity"]
    full_chart_header = [
        "Track",
        "Artist(s)",
        "Release Date",
        "Released Year",
        "Platform Streams",
        "Streams",
    ]
    members = {
        "z.csv": make_tracks_csv(),
        "../up/ü.csv": make_tracks_csv(mixed_case_header),
        "empty.csv": b"",
        "A.CSV": make_tracks_csv(),
    }
    return [
        ("b.csv", "tracks", make_tracks_csv()),
        (
            "_a 100%+ü:[1].csv",
            "tracks",
            make_tracks_csv(mixed_case_header, encoding="utf-8-sig"),
        ),
        (
            "c.csv",
            "tracks",
            b"\n"
            + make_tracks_csv()
            + b'n1,Vex \xff\xc3,,12" Mix\nn2,Vex,,"no line end"',
        ),
        (
            "no_id.csv",
            "tracks",
            make_tracks_csv([" track_id", "artists", "track_name"]),
        ),
        ("header_only.csv", "tracks", b"track_id,artists,track_name\n"),
        ("nothing.csv", "tracks", b""),
        ("notes.csv.txt", "tracks", make_tracks_csv()),
        (".a.zip", "tracks", make_zip_bytes(members)),
        ("cut.zip", "tracks", make_zip_bytes(members)[:300]),
        ("upper.ZIP", "tracks", make_zip_bytes(members)),
        ("full.csv", "chart", make_chart_csv(full_chart_header)),
        (
            "song_first.csv",
            "chart",
            make_chart_csv(["Song", "Artist", "track", "Radio Streams", "streams"]),
        ),
        ("no_artist.csv", "chart", make_chart_csv(["track"])),
        ("no_track.csv", "chart", make_chart_csv(["Title", "Artist"])),
        (
            "more.zip",
            "chart",
            make_zip_bytes(
                {"more.csv": make_chart_csv(full_chart_header), "about.txt": b"hello"}
            ),
        ),
        ("a%20b.csv", "chart", b"\r\n\n"),
        ("a b.csv", "chart", b"track\n"),
        ("up/../.csv", "chart", b"track\n"),
        ("void.zip", "chart", b""),
        ("bare.zip", "chart", make_zip_bytes({})),
        ("astray.csv", "..", b"track\nOne\n"),
        (
            "astray.zip",
            "",
            make_zip_bytes({"in.csv": b"track\nOne\n", "in.zip": b"", "folder/": b""}),
        ),
    ]


def _generate_dimension_inboxes(rng: Random) -> dict[str, list[tuple]]:
    first_date, second_date, third_date = delivery_dates = [
        date(2024, 5, day) for day in (2, 9, 16)
    ]
    ids = [None, "x" * 64, "x" * 65, " a1"]
    tracks = [
        (
            rng.choice(delivery_dates),
            rng.choice([*ids, *TRACKS[:9]]),
            rng.choice([*ids, *ARTISTS]),
            *attributes,
        )
        for _, _, *attributes, _ in _generate_tracks(rng)
    ] + [
        (first_date, "unknown", "a1", "Alpha", "\U0001f3b5" * 513),
        (second_date, "unknown", "a1", "\U0001f3b5" * 512),
        (third_date, "unknown", "a1", None),
    ]
    artists = [
        (
            rng.choice(delivery_dates),
            rng.choice([*ids, *ARTISTS[:6]]),
            *_generate_artist_attributes(rng)[:-1],
        )
        for _ in range(40)
    ] + [(first_date, ARTISTS[-2], "é" * 256), (third_date, ARTISTS[-1], "é" * 257)]
    return {
        name: [
            (line_no, *row)
            for line_no, row in zip(rng.sample(range(-9, 99), len(rows)), rows)
        ]
        for name, rows in (("track_inbox", tracks), ("artist_inbox", artists))
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, skewed keys, similar IDs and boundary values."""
    rng = Random(seed)
    snapshot_dates = [
        date(2023, 12, 31),
        date(2024, 2, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 4, 16),
    ]
    return {
        "raw_streams": _plays(rng),
        "raw_tracks": _generate_tracks(rng),
        "raw_artists": [
            (artist, *_generate_artist_attributes(rng))
            for artist in ARTISTS[:-2] + ["unplayed"]
        ],
        "artist_snapshots": [
            (artist, snapshot_date, *_generate_artist_attributes(rng))
            for artist in ARTISTS
            for snapshot_date in snapshot_dates
            if rng.random() < 0.8
        ],
        "raw_subscriptions": _generate_subscription_events(rng),
        "play_inbox": _generate_inbox_rows(rng),
        "track_listings": [
            (line_no, *_generate_listing(rng))
            for line_no in rng.sample(range(-20, 999), 400)
        ],
        "chart_entries": [
            (line_no, *_generate_chart_entry(rng)) for line_no in range(200)
        ],
        "landing_files": _generate_files(rng),
        "artist_roster": [(name,) for name in ROSTER],
        **_generate_dimension_inboxes(rng),
    }
