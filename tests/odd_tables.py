"""Small input tables covering the edge cases that their specifications allow.

All data is synthetic, including the malformed timestamps and CSV lines. It is skewed towards one zone,
one trip and one message; IDs can be negative or exceed 2**53; timestamps fall before 1970 and in
daylight saving gaps and overlaps; and some months have no valid rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from curbcast.sources import schemas
from tests.support import NAN, write_parquet

LARGE_ZONE_ID = 2**62 + 1
ZONE_IDS = (1, 1, 1, 1, 2, 3, 4, 5, 0, -7, LARGE_ZONE_ID, LARGE_ZONE_ID + 1)
LABELS = (
    None,
    "",
    "N/A",
    "n/a",
    "Unknown",
    "Harbour",
    "harbour",
    " Harbour ",
    " ",
    'Old "Mill", West',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#hash|pipe",
    "null",
    "Éole",
    "Ａ",
    "🚕",
)
MALFORMED_TIMESTAMPS = (
    None,
    "",
    "junk",
    "2024-03-10",
    "2024-03-10 02:30",
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 10:00:60",
    "2024-3-10 10:00:00",
    " 2024-03-10 10:00:00",
    "2024-03-10 10:00:00\n",
    "2024-03-10 10:00:00Z",
    "2024-03-10 10:00:00.",
    "2024-03-10 10:00:00.1234567",
    "0000-00-00 00:00:00",
)
DURATIONS_SECONDS = (
    0.5,
    600,
    600,
    900,
    1800,
    3599,
    3600,
    3601,
    14399.999999,
    14400,
    0,
    -60,
    86400,
)
DISTANCES = (1.5, 1.5, 2.0, 0.001, 84000.0, math.inf, 0.0, -1.0, NAN, None)
CSV_LINES = (
    None,
    "",
    " ",
    "LocationID,Borough,Zone,service_zone",
    '"LOCATIONID","Borough',
    "locationid",
    "locationids,a,b,c",
    "1,a,b,c",
    "1,a,b,c",
    '"007","a,b","say ""hi""",""""',
    '2,N/A,"N/A",""',
    "3,,,",
    '4, a ," b ",Unknown',
    '5,"two\nlines",Éole 🚕,back\\',
    "999999999999999999,a,b,c",
    "1999999999999999999,a,b,c",
    "-1,a,b,c",
    " 1,a,b,c",
    "١,a,b,c",
    ",a,b,c",
    "6,a,b",
    "6,a,b,c,",
    '6,a,b,"c',
    '6,a"b,c,d',
    '6,"a"b,c,d',
    '6, "a",b,c',
    '6,a,b,"c"\n',
    '7,"' + 'x""' * 20_000 + '",b,c',
)


def write(data_dir: Path, empty: bool = False) -> str:
    """Write all tables to ``data_dir`` as Parquet files and return its path."""
    rng = Random(5)
    predictions = _generate_predictions(rng)
    tables = {
        "trips": (
            _generate_trips(rng),
            f"{schemas.TRIPS}, passenger_count INT, fare_amount DOUBLE",
        ),
        "trip_feed": (_generate_feed(rng), schemas.TRIP_FEED),
        "zone_lookup": (
            [
                (zone_id, *_generate_labels(rng, 3))
                for zone_id in (-7, LARGE_ZONE_ID, 99, *range(2, 30))
            ],
            schemas.ZONE_LOOKUP,
        ),
        "zone_csv_lines": (
            [(n, "draft.csv", line) for n, line in enumerate(CSV_LINES)],
            schemas.ZONE_CSV_LINES,
        ),
        "zone_revisions": (_generate_revisions(rng), schemas.ZONE_REVISIONS),
        "pickup_history": (_generate_history(rng), schemas.PICKUPS),
        "model_predictions": (predictions, schemas.PREDICTIONS),
        "external_scores": (
            _generate_scores(rng, predictions),
            f"{schemas.EXTERNAL_FORECASTS}, y_true DOUBLE, prediction DOUBLE",
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_parquet(data_dir / f"{name}.parquet", [] if empty else rows, schema)
    return str(data_dir)


def _generate_labels(rng: Random, count: int) -> list[str | None]:
    return rng.choices(LABELS, k=count)


def _generate_trip_times(rng: Random) -> tuple[datetime, datetime]:
    start = rng.choice(
        [datetime(2024, 3, 9)] * 8 + [datetime(2024, 2, 28), datetime(1969, 12, 30)]
    )
    pickup = start + timedelta(
        seconds=rng.randrange(3 * 86_400), microseconds=rng.choice((0, 999_999))
    )
    return pickup, pickup + timedelta(seconds=rng.choice(DURATIONS_SECONDS))


def _generate_trips(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        timestamps = [
            None if rng.random() < 0.03 else timestamp
            for timestamp in _generate_trip_times(rng)
        ]
        zone_id = rng.choice((*ZONE_IDS, None))
        month = rng.choice(("2024-02", "2024-03"))
        rows.append(
            (
                *timestamps,
                zone_id,
                rng.choice(DISTANCES),
                month,
                rng.choice((1, None)),
                rng.choice((9.5, NAN, None)),
            )
        )
    noon = datetime(2024, 5, 1, 12)
    rows += rows[:200] + [(*row[:-1], None) for row in rows[:100]]
    rows.append((noon, noon, 1, 1.0, "2024-04", 1, 5.0))
    rows.append((noon, noon + timedelta(minutes=90), 1, 1.0, "2024-05", 1, 5.0))
    return rows


def _generate_timestamp_string(rng: Random, timestamp: datetime) -> str | None:
    return (
        rng.choice(MALFORMED_TIMESTAMPS)
        if rng.random() < 0.12
        else timestamp.isoformat(rng.choice(" T"))
    )


def _generate_feed(rng: Random) -> list[tuple]:
    rows = []
    for message_id in rng.sample(range(5000), 900):
        trip_times = _generate_trip_times(rng)
        trip_id = 0 if rng.random() < 0.33 else rng.randrange(350)
        received_at = datetime(2024, 3, 9) + timedelta(
            hours=rng.randrange(0, 72, 6) + rng.choice((0, 0, 400))
        )
        raw_timestamps = [
            _generate_timestamp_string(rng, timestamp) for timestamp in trip_times
        ]
        zone_id = rng.choice((*ZONE_IDS, None))
        month = rng.choice(("2024-03", "2024-06"))
        rows.append(
            (
                message_id,
                trip_id,
                received_at,
                *raw_timestamps,
                zone_id,
                rng.choice(DISTANCES),
                month,
            )
        )
    return rows + rows[:100] + rows[:1] * 500


def _generate_revisions(rng: Random) -> list[tuple]:
    zone_ids = (*ZONE_IDS, 50, 51, None)
    return [
        (
            revision_id,
            rng.choice(zone_ids),
            *_generate_labels(rng, 3),
            datetime(2024, 1, rng.randint(1, 3)),
        )
        for revision_id in range(80)
    ]


def _generate_history(rng: Random) -> list[tuple]:
    rows = []
    densities = {
        1: 1,
        2: 0.9,
        3: 0.5,
        0: 0.4,
        -7: 0.1,
        LARGE_ZONE_ID: 0.35,
        LARGE_ZONE_ID + 1: 0.02,
    }
    for month, start, hours in (
        ("2023-11", datetime(2023, 11, 1), 720),
        ("2024-03", datetime(2024, 3, 1), 744),
    ):
        for zone_id, density in densities.items():
            for hour in (-500_000, -1, *range(hours + 1)):
                if rng.random() < density and not 300 <= hour < 315:
                    pickups = round(
                        (zone_id % 5 + 1)
                        * ((hour + zone_id) % 24 + 1)
                        * rng.choice((0, 1, 1, 1, 1, 1.2, 5))
                    )
                    rows.append(
                        (
                            month,
                            zone_id,
                            start + timedelta(hours=hour),
                            pickups,
                            *_generate_labels(rng, 2),
                        )
                    )
        rows += [
            (month, 4, start + timedelta(hours=hour), 3, None, None)
            for hour in range(0, hours, 5)
        ]
        rows += [
            (month, 5, start + timedelta(hours=hour), hour % 7, None, None)
            for hour in range(hours - 60, hours)
        ]
    rows += [
        ("2023-12", 1, datetime(2023, 12, 1) + timedelta(hours=hour), 2, None, None)
        for hour in range(40)
    ]
    return [*rows, ("2024-01", 1, datetime(2024, 1, 1), 1, None, None)]


def _generate_predictions(rng: Random) -> list[tuple]:
    rows = []
    for month, start in (
        ("2023-11", datetime(2023, 11, 3)),
        ("2024-03", datetime(2024, 3, 8)),
        ("2024-04", datetime(1969, 12, 30)),
    ):
        for zone_id in (*dict.fromkeys(ZONE_IDS), *range(10, 30)):
            labels = _generate_labels(rng, 2)
            density = rng.choice((1, 0.3, 0.04))
            bias = rng.choice((-3, 0, 3))
            for hour in range(100):
                if rng.random() < density:
                    pickups = 0 if zone_id in (4, 11) else rng.randrange(40)
                    pred = rng.choice(
                        [pickups + bias + rng.randrange(-16, 17) / 8] * 30
                        + [pickups, None, NAN]
                    )
                    row_labels = _generate_labels(rng, 2) if hour > 95 else labels
                    rows.append(
                        (
                            month,
                            zone_id,
                            *row_labels,
                            start + timedelta(hours=hour),
                            pickups,
                            None if zone_id == 5 else pred,
                        )
                    )
        rows += [
            (month, zone_id, "Twin", "Twin", start, 8, 7.875) for zone_id in (31, 30)
        ]
    return [*rows, ("2023-12", 1, "Quay", "Quay", datetime(2023, 12, 1), 5, NAN)]


def _generate_scores(rng: Random, predictions: list[tuple]) -> list[tuple]:
    rows = []
    for month, zone_id, _, _, hour, pickups, _ in rng.choices(predictions, k=1500):
        raw_timestamp = {
            "2023-11": _generate_timestamp_string(rng, hour),
            "2024-03": hour.isoformat(),
        }.get(month, rng.choice((None, "")))
        forecast = rng.choice(
            [pickups + rng.randrange(-20, 21) / 4] * 10 + [None, NAN, 0.0, -0.0]
        )
        actual = rng.choice([float(pickups)] * 10 + [None, NAN, 0.25])
        rows.append(
            (
                rng.choice([zone_id] * 20 + [None]),
                raw_timestamp,
                forecast,
                month,
                actual,
                1.0,
            )
        )
    return rows + rows[:300]
