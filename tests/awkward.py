"""A small snapshot of edge cases. All data, including the malformed JSON, is synthetic.

Values are drawn from short lists, so ties, duplicates and half-cent rounding cases are common.
About a third of the rows in each trip table are duplicates of a single trip.
"""

import random
from datetime import date, datetime

from tests.rows import (
    to_datetime,
    make_batched_trip,
    booked,
    make_cancellation,
    make_change,
    make_meter_record,
    make_payload,
    run,
    make_weather_file,
)

# A clock reset to the epoch, month and year boundaries, the New York DST gap, and outlier years.
DAYS = [
    "1969-12-31",
    "2024-07-01",
    "2024-12-19",
    "2024-12-20",
    "2024-12-31",
    "2025-01-01",
    "2025-01-07",
    "2025-02-10",
    "2025-02-11",
    "2025-03-09",
    "2025-06-01",
    "2025-07-30",
    "2025-07-31",
    "2031-01-17",
]
TIMES_OF_DAY = [
    "00:00:00",
    "00:00:00.000001",
    "00:04:59",
    "00:30:00",
    "01:00:00.000001",
    "02:30:00.8",
    "06:00:00",
    "18:29:59.999999",
    "18:30:00",
    "21:00:00.2",
    "22:00:00",
    "23:55:00",
    "23:59:59.5",
]
DURATIONS_SECONDS = [
    -60,
    0,
    0.3,
    0.6,
    1,
    299,
    300,
    300,
    301,
    600,
    600,
    1800,
    3600,
    200_000,
]
AMOUNTS = [
    -10.01,
    -0.0,
    0.0,
    0.01,
    0.02,
    1.15,
    4.35,
    8.0,
    8.0,
    10.01,
    10.01,
    10.02,
    99_999.99,
]
ZONES = [1, 1, 1, 2, 2, 3, 4, 5, 0, -7, 2**53 + 1, 2**53 + 2]

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "17",
    "{}",
    "<html>busy</html>",
    '{"date": "2025-01-01", "temperature_f": 4',
    '[{"date": "2025-01-01"}]',
    '{"date": "2025-01-01"} and more',
    '{"date": "2025-01-01"}\n{"date": "2025-01-07"}',
    '{"date": "2025-01-01"}, 0',
    '{"date": "2025-01-01"}]',
    '{"date": "2025-01-01"},1] junk',
    '{"date": "2025-01-01"},0]',
    "{'date': '2025-01-01'}",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all ten tables, keyed by table name."""
    tables = _inputs(random.Random(seed))
    stored = [
        trip
        | {"folder_date": trip["pickup_datetime"] and trip["pickup_datetime"].date()}
        for trip in tables["booked_trips"]
    ]
    mispartitioned = [
        stored[1] | {"folder_date": None},
        stored[2] | {"folder_date": date(1999, 9, 9)},
    ]
    stale = stored[3] | {"tip_amount": 77.77}
    return tables | {"booked_lake": [*mispartitioned, stale, stored[4], *stored[4:]]}


def _inputs(rng: random.Random) -> dict[str, list[dict]]:
    yellow_trips = _generate_meter_records(rng, 600)
    return {
        "yellow_trips": yellow_trips,
        "yellow_arrivals": [
            row | {"zone_fee": rng.choice([None, 0.75, -0.75])}
            for row in (
                *rng.sample(yellow_trips, 40),
                *_generate_meter_records(rng, 30),
                make_meter_record("2025-08-01 08:00", passenger_count=1.5),
            )
        ],
        "booked_trips": [
            *(_generate_booked_trip(rng, trip_id) for trip_id in range(-5, 400)),
            *(
                booked(trip_id, "2025-01-07 06:00", tip_amount=None)
                for trip_id in range(500, 700)
            ),
        ],
        "booking_batches": [
            _generate_booked_trip(rng, 0)
            | {"batch_id": rng.randrange(4), "submitted_at": _random_timestamp(rng)}
            for _ in range(60)
        ]
        + [make_batched_trip(9, "2025-07-31 12:00")] * 3,
        "booked_changes": _generate_change_log(rng),
        "weather_payloads": _generate_payloads(rng),
        "weather_files": _generate_weather_files(),
        "nightly_runs": [
            *(
                run(run_id, _random_timestamp(rng, DAYS[1:-2]))
                for run_id in range(60, 0, -1)
            ),
            run(61, "2025-07-31 22:00"),
            run(62, "2025-07-31 22:00"),
        ],
        "zones": [
            {"location_id": 1, "borough": "North", "zone_name": "Quay, East/West"},
            {"location_id": 2, "borough": "North", "zone_name": "Quay, East/West"},
            {"location_id": 3, "borough": None, "zone_name": "Île"},
            {"location_id": 4, "borough": "unknown", "zone_name": None},
        ],
    }


def _random_timestamp(rng: random.Random, days: list[str] = DAYS) -> datetime:
    return to_datetime(f"{rng.choice(days)} {rng.choice(TIMES_OF_DAY)}")


def _random_trip_fields(rng: random.Random) -> dict:
    return {
        "passenger_count": rng.choice([0, 1, 1, 1, 1, 2, 4, 5, 2**31 - 1]),
        "trip_distance": rng.choice(AMOUNTS[1:]),
        "fare_amount": rng.choice(AMOUNTS),
        "tip_amount": rng.choice(AMOUNTS[:6]),
        "total_amount": rng.choice(AMOUNTS),
        "payment_type": rng.choice([1, 1, 1, 2, 9]),
        "pickup_location_id": rng.choice(ZONES),
        "dropoff_location_id": rng.choice(ZONES),
    }


def _inject_nulls(rng: random.Random, row: dict, *required_columns: str) -> dict:
    return {
        k: None if k not in required_columns and rng.random() < 0.04 else v
        for k, v in row.items()
    }


def _generate_meter_records(rng: random.Random, count: int) -> list[dict]:
    records = [
        _inject_nulls(
            rng,
            make_meter_record(
                _random_timestamp(rng),
                rng.choice(DURATIONS_SECONDS),
                **_random_trip_fields(rng),
            ),
        )
        for _ in range(count)
    ]
    for row in rng.sample(records, count // 5):
        flags = rng.choices(["N", "n", " N", "", None], k=rng.randrange(1, 4))
        records += [row | {"store_and_fwd_flag": flag} for flag in flags]
        refund = row | {"total_amount": -(row["total_amount"] or 1.0)}
        records += [
            refund | {"extra": extra} for extra in rng.choices([0.0, -0.0, 1.0], k=2)
        ]
    records += [make_meter_record("2025-03-09 02:30")] * (len(records) // 2)
    rng.shuffle(records)
    return records


def _generate_booked_trip(rng: random.Random, trip_id: int) -> dict:
    pickup = _random_timestamp(rng)
    duration_seconds = rng.choice(DURATIONS_SECONDS)
    trip = booked(
        trip_id,
        pickup,
        duration_seconds,
        created_at=_random_timestamp(rng),
        **_random_trip_fields(rng),
    )
    return _inject_nulls(rng, trip, "trip_id", "created_at")


def _generate_change_log(rng: random.Random) -> list[dict]:
    trip_ids = [*range(-8, 60), 7, 7, 7, 7, 500, 501, 9_000]
    changes = [
        (
            make_cancellation(change_id, rng.choice(trip_ids))
            if rng.random() < 0.3
            else make_change(
                change_id, _generate_booked_trip(rng, rng.choice(trip_ids))
            )
        )
        for change_id in range(-20, 160)
    ]
    changes += [
        make_change(200, booked(502)) | {"is_deleted": True},
        *rng.sample(changes, 30),
    ]
    rng.shuffle(changes)
    return changes


def _generate_payloads(rng: random.Random) -> list[dict]:
    condition = {"main": "Rain", "description": 'crachin\n"épais" ☔'}
    overrides = [
        {},
        {"temp": 50},
        {"temp": -3.25e-1},
        {"temp": "50.0"},
        {"temp": None},
        {"temp": True},
        {"main": {"temp": 1.5, "feels_like": 2, "humidity": 60.0}},
        {"main": {"temp": 1.5, "feels_like": 2, "humidity": "60"}},
        {"main": []},
        {"wind": {"deg": 90}},
        {"weather": []},
        {"weather": condition},
        {"weather": [None, condition]},
        {"weather": [condition, 5]},
        {"weather": [{"main": 5, "description": "five"}]},
        {"weather": [{"main": "", "description": ""}]},
        {"weather": [condition], "rain": {"1h": 2}, "visibility": 800},
        {"weather": [condition], "rain": {"3h": 2.5}, "snow": {"1h": 0.25}},
        {"rain": 4, "snow": {"1h": "some"}, "visibility": None},
        {"notice": "x" * 50_000},
    ]
    payloads = [
        make_payload(
            n,
            _random_timestamp(rng),
            **({"temp": rng.randrange(900) / 10} | rng.choice(overrides)),
        )
        for n in range(220)
    ]
    malformed_bodies = [
        None,
        *MALFORMED_JSON,
        make_payload(0, "2025-01-01")["body"] + "x",
    ]
    for fetch_id, body in enumerate(malformed_bodies, 300):
        payloads.append(
            {"fetch_id": fetch_id, "fetched_at": _random_timestamp(rng), "body": body}
        )
    payloads += [make_payload(400, "2025-07-31 22:00"), *rng.sample(payloads, 40)]
    rng.shuffle(payloads)
    return payloads


def _generate_weather_files() -> list[dict]:
    malformed_dates = [
        "2025-02-30",
        "2025-1-7",
        " 2025-01-07",
        "2025-01-07\n",
        20250107,
    ]
    invalid_dates = [None, "", "soon", *malformed_dates]
    return [
        make_weather_file("1969-12-31", temperature_f=-0.5, snow_1h_mm=2.5),
        make_weather_file(
            "2024-07-01", weather_condition=" RAIN ", rain_1h_mm=1.5, temperature_f=80
        ),
        make_weather_file(
            "2024-12-19", "b/late.json", temperature_f=19.99, weather_condition="rain"
        ),
        make_weather_file(
            "2024-12-19", "B/early.json", temperature_f=20.0, weather_condition="Rain"
        ),
        make_weather_file(
            "2024-12-20", "_a b+c%20=é/../.x:*[1].json", humidity_pct=50.5
        ),
        make_weather_file("2024-12-20", "\U0001f327.json", visibility_meters=2**31),
        make_weather_file(
            "2024-12-31",
            temperature_f="cold",
            weather_condition=" ",
            wind_speed_mph=[1],
        ),
        make_weather_file(
            "2025-02-10", rain_1h_mm=None, weather_condition=None, remark={"a": [1]}
        ),
        make_weather_file(
            "2025-03-09", "year=2025/month=07/day=31/misfiled.json", humidity_pct="70"
        ),
        make_weather_file(
            "2025-07-31", weather_description='é\n"quoted"', Temperature_F=1.0
        ),
        make_weather_file("2026-01-01"),
        *(
            make_weather_file(day, f"odd-date-{n}.json")
            for n, day in enumerate(invalid_dates)
        ),
        *(
            {"file_path": f"broken-{n}.json", "body": body}
            for n, body in enumerate(MALFORMED_JSON)
        ),
    ]
