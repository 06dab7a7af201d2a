"""Generate a small test dataset with many edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from farelake.sources import schemas
from tests.support import make_trip

NAN, INF = float("nan"), float("inf")
EDGE_CASE_NUMBERS = (
    *(None, NAN, INF, -INF, 1e12, 99999999.99, 99999999.995, 0.0, 0.004, 1.005, 2.675),
    *(-0.004, -0.005, -3.5, 500.0, 500.004, 500.005, 10000.004, 10000.005),
)
# Includes out-of-range timestamps, a year boundary, a leap day, and skipped and repeated DST hours.
PICKUP_HOURS = (
    *(
        "2001-01-01 00",
        "2023-12-31 23",
        "2024-01-01 00",
        "2024-02-29 12",
        "2024-03-10 01",
        "2024-03-10 02",
    ),
    *(
        "2024-11-03 01",
        "2025-03-10 17",
        "2026-03-31 23",
        "2026-04-04 09",
        "2026-04-30 23",
        "2031-06-01 05",
    ),
)


def generate_tables(seed=7):
    rng = random.Random(seed)
    raw_trips = [_generate_trip(rng) for _ in range(500)]
    raw_trips += [
        make_trip("2024-03-10 02:30", tips=99999999.0, base_passenger_fare=0.5)
    ] * 250
    raw_trips += [
        {**row, **rng.choice([{}, {"tips": 4.25}, {"year": 2026, "month": 4}])}
        for row in rng.sample(raw_trips, 40)
    ]
    raw_trips += [{**dict.fromkeys(schemas.TRIP_FILE), "year": 2025, "month": 7}] * 2
    return {
        "trips_raw": raw_trips,
        "trip_deliveries": _generate_deliveries(rng, raw_trips),
        "staged_records": [
            _generate_staged_record(rng, record_id)
            for record_id in rng.sample(range(10**6), 600)
        ],
        "zone_lookup": [
            (1, " North ", "Alpha", "Core"),
            (1, "North", None, "Outer"),
            (2, "Île\t", "é" * 101, "N/A"),
            (3, None, "  ", None),
            (4, "", "Delta ", "Core"),
            (4, "", "Delta ", "Core"),
            (None, "Lost", "Lost", "Lost"),
            (None, None, None, None),
        ],
        "zone_file_lines": rng.sample(list(enumerate(ZONE_LINES)), len(ZONE_LINES)),
        "licensees": [
            ("HV0003", "Amber Cars"),
            ("HV0005", "Blue Rides"),
            ("hv0002", "Nobody"),
        ],
    }


ZONE_LINES = [
    "",
    "  ",
    '"LocationID","Borough","Zone","service_zone"',
    "1,North,Alpha,Outer",
    ' 2 ,"South, East","The ""Loop""",N/A,extra',
    '5,"Back\\slash\\","", padded ',
    "   ",
    "\t \t",
    "6,Short",
    "6,Short",
    ",,,",
    "#7,a,b,c",
    "7.0,a,b,c",
    "2147483648,a,b,c",
    '"-8",a,b,c',
    '"LocationID","Borough","Zone","service_zone"',
]


def _generate_trip(rng):
    pickup = f"{rng.choice(PICKUP_HOURS)}:{rng.choice(['00:00', '10:00', '10:30.5', '59:59.999999'])}"
    row = make_trip(pickup, minutes=rng.choice([1, 10, 10, 75, 3000]))
    row["hvfhs_license_num"] = rng.choice(
        ["HV0003"] * 12 + ["HV0002", "HV0005"] * 4 + ["hv0003", "HV0003 ", None]
    )
    row["on_scene_datetime"] += timedelta(seconds=rng.uniform(-300, 60))
    for column in schemas.ROUTE:
        row[column] = rng.choice([1, 2, 3, 4, 9, -1] * 4 + [None])
    for column in ("trip_miles", *schemas.MONEY_COLUMNS):
        row[column] = rng.choice(
            EDGE_CASE_NUMBERS
            if rng.random() < 0.08
            else [0, rng.randrange(9000) / 1000]
        )
    for column in schemas.FLAG_COLUMNS:
        row[column] = rng.choice(["Y", "Y", "N", "y", "Y ", "", None])
    if rng.random() < 0.15:
        row["trip_time"] = rng.choice([None, 0, -5, 1, 2**31 - 1])
    if rng.random() < 0.15:
        row[rng.choice(schemas.TIME_COLUMNS)] = rng.choice(
            [None, row["pickup_datetime"], row["dropoff_datetime"]]
        )
    if not 2024 <= row["year"] <= 2026 or rng.random() < 0.1:
        row["year"], row["month"] = (
            (2024, 3) if row["year"] == 2001 else rng.choice([(2024, 1), (2026, 4)])
        )
    return row


def _generate_deliveries(rng, raw_trips):
    """Generate redeliveries that drop entire pickup months, a delivery at exactly midnight, and a new month."""
    rows = []
    for year, month, arrival_time in [
        (2024, 3, "2026-07-15 00:00"),
        (2026, 4, "2026-03-08 02:30"),
        (2026, 4, "2026-07-15 00:00:00.000001"),
        (2026, 5, "2026-07-30 04:00"),
    ]:
        sampled_trips = [
            row
            for row in raw_trips
            if (row["year"], row["month"]) == (year, month) and rng.random() < 0.5
        ]
        for row in (
            sampled_trips + sampled_trips[:3] + [_generate_trip(rng) for _ in range(8)]
        ):
            if row["pickup_datetime"] is None or row["pickup_datetime"].year != 2001:
                fee = rng.choice([None, 1.5, NAN, -INF])
                delivered_at = datetime.fromisoformat(arrival_time)
                rows.append(
                    {
                        **row,
                        "year": year,
                        "month": month,
                        "district_fee": fee,
                        "delivered_at": delivered_at,
                    }
                )
    return rng.sample(rows, len(rows))


def _generate_staged_record(rng, record_id):
    folder, schema = rng.choice(
        [
            ("daily_borough", schemas.DAILY_BOROUGH),
            ("daily_zone", schemas.DAILY_ZONE),
            ("daily_service", schemas.DAILY_SERVICE),
            ("daily_zone_old", schemas.DAILY_ZONE),
        ]
    )
    typical_values = {
        "date": ["2022-02-28", "2023-01-05", None],
        "string": ["North"],
        "boolean": [True, False],
    }
    edge_case_values = [
        *(
            None,
            "",
            " 57 ",
            "1,840.50",
            "NaN",
            "n/a",
            "+5",
            "007",
            "1e2",
            "2022-02-30",
            " 2022-03-01 ",
            "2022-3-1",
        ),
        *(
            12.5,
            -18.255,
            99999999.995,
            2**63 - 1,
            2**63,
            True,
            [1, 2],
            {"a": 1},
            "é" * 50,
            "𝒳" * 10,
            "x" * 101,
        ),
    ]
    fields = {}
    for name, data_type in rng.sample(
        list(schema.items()), len(schema) - rng.randrange(2)
    ):
        values = (
            edge_case_values
            if rng.random() < 0.08
            else typical_values.get(data_type, [1, 2])
        )
        fields[name.upper() if rng.random() < 0.1 else name] = rng.choice(values)
    payload = json.dumps({**fields, "note": "extra"}, ensure_ascii=rng.random() < 0.5)
    mutated_payloads = [
        payload[:-5],
        f"[{payload}]",
        f"{payload} x",
        f"{payload},{payload}",
        f" {payload}\n",
    ]
    edge_case_payloads = [None, "", "null", "7", "{}", *mutated_payloads, "{'a':1}"]
    return (
        record_id,
        folder,
        f"export-{rng.randrange(3)}",
        rng.choice(edge_case_payloads) if rng.random() < 0.15 else payload,
    )
