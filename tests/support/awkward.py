"""A small synthetic network for tests, with deliberate data quality issues.

It has nulls, duplicates and ties in every table, IDs and codes that differ only in case or whitespace,
readings around month ends and both daylight saving transitions, points on edges and vertices, and
one hot-key meter that skews every table.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import shapefiles
from tests.support.network import (
    OPEN_END_DATE,
    box,
    features,
    line,
    location,
    make_reading,
    status,
    make_tariff_classes,
    update,
)

GATEWAY_METER_ID = "Z000000001"
METERS = [f"{number:010d}" for number in range(150)] + [
    "z000000001",
    " 000000001",
    "000000001\n",
    "",
    "Ünmetered",
]
NAN, INFINITY = float("nan"), float("inf")

COUNCILS = [
    (
        'Hill, "Upper"',
        [
            [(0, 0), (0, 4), (2, 3), (4, 4), (4, 2), (4, 0), (0, 0)],
            box(1, 1, 2, 2)[::-1],
        ],
    ),
    (
        " Côte ",
        [
            [(4, 0), (4, 2), (4, 4), (8, 4), (8, 4), (7, 0), (4, 0)],
            box(1.25, 1.25, 1.75, 1.75),
        ],
    ),
    ("Other", [box(6, 3, 9, 5)]),
    ("Other", [box(8.5, 3, 10, 5)]),
    (None, [box(0, 5, 2, 6)]),
    ("", [box(3, 5, 4, 6)]),
    ("Afloat", None),
]
POSTCODES = [
    ("0800", [box(0, 0, 3, 3)]),
    ("0801", [[(3, 0), (3, 3), (6, 3), (3, 0)]]),
    ("3000", [[(3, 0), (6, 3), (6, 0), (3, 0)]]),
    ("3001", [box(6, 0, 9, 3)]),
    ("3001", [box(5, 2.5, 10, 6)]),
    (None, [box(0, 3, 3, 6)]),
    ("9999", [box(20, 20, 21, 21)]),
    ("ZZZZ", None),
]
NEW_COUNCILS = [
    ("Ōru", [box(0, 0, 3, 4), box(1, 1, 2, 2)[::-1]]),
    (" Côte", [box(3, 0, 9, 4)]),
    (None, [box(0, 5, 9, 6)]),
    ("Sea", None),
]

TOWN_LOCATIONS = [
    *[(0.5, 0.5)] * 14,
    *[
        (3.5, 1.5),
        (5.5, 1.0),
        (5.5, 1.0),
        (5.5, 2.75),
        (6.5, 3.5),
        (8.75, 4.0),
        (1.5, 1.5),
        (3.5, 5.5),
    ],
]
EDGE_CASE_LOCATIONS = [
    *[
        (4.0, 1.0),
        (4.0, 2.0),
        (1.0, 3.5),
        (1.125, 1.5),
        (0.5, 3.0),
        (1.0, 5.5),
        (4.5, 1.5),
        (3.9990234375, 3.0),
    ],
    *[
        (-0.015625, 1.0),
        (-0.03125, -0.03125),
        (-0.25, 1.0),
        (-0.0, 0.0),
        (181.0, 1.0),
        (1e300, -1e300),
    ],
    *[(None, 1.0), (None, None), (NAN, 1.0), (NAN, NAN), (1.0, INFINITY)],
]
TARIFF_CLASSES = make_tariff_classes(
    *[
        ("HOME", "Residential"),
        ("SHOP", "Commercial"),
        ("MILL", "Industrial"),
        ("home", "residential"),
    ],
    *[
        ("TWICE", "Residential"),
        ("TWICE", "Residential"),
        ("BOTH", "Commercial"),
        ("BOTH", "Industrial"),
    ],
    *[
        ("BOTH", None),
        ("NONE", None),
        ("NONE", None),
        (None, "Unmetered"),
        ("PAD ", "Residential"),
        ("0410", ""),
    ],
)
EDGE_CASE_TARIFF_BLOCKS = [
    *["SHOP-PK", "MILL", "home_PK", "TWICE_PK", "BOTH_PK", "NONE_PK"],
    *["PAD _PK", "0410é", "NEW_PK", "_X", "", None],
]
READ_DAYS = [
    "2022-06-30",
    "2022-07-31",
    "2022-08-01",
    "2022-10-02",
    "2022-12-31",
    "2023-04-02",
    "2023-06-30",
]


def tables(seed):
    random = Random(seed)
    meters = [*METERS, None, *[GATEWAY_METER_ID] * 50]

    def generate_table(generate_rows, meter_ids, *non_null_columns):
        return _corrupt_rows(
            random,
            [row for meter in meter_ids for row in generate_rows(random, meter)],
            non_null_columns,
        )

    return {
        "billing_lines": generate_table(
            _generate_bills, meters, "line_id", "posted_at"
        ),
        "interval_reads": generate_table(_readings, meters[::3], "received_at"),
        "meter_locations": generate_table(_locations, meters),
        "location_updates": generate_table(
            _generate_updates, meters * 2, "update_id", "received_at"
        ),
        "meter_history": generate_table(_generate_status_history, meters),
        "tariff_classes": TARIFF_CLASSES,
        "lga_boundaries": features(*COUNCILS),
        "postcode_boundaries": features(*POSTCODES),
        "boundary_files": shapefiles.files_to_rows(
            shapefiles.shapefile("lga/LGA_2024", "LGA_NAME24", NEW_COUNCILS)
        ),
    }


def _corrupt_rows(random, rows, non_null_columns):
    corrupted = [
        {
            name: (
                None
                if name not in non_null_columns and random.random() < 0.02
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    corrupted += random.choices(corrupted, k=len(corrupted) // 10)
    random.shuffle(corrupted)
    return corrupted


def _sample_with_outliers(random, default, outliers, outlier_rate=0.1):
    return random.choice(outliers) if random.random() < outlier_rate else default


def _random_date(random):
    return date(2022, 5, 31) + timedelta(
        days=random.choice([0, 1, 30, 31, 61, 62, 200, 201, 214, 215, 395, 396, 420])
    )


def _generate_bills(random, meter):
    start = date(2021, 5, 1) + timedelta(
        days=_sample_with_outliers(random, 0, [500, 660])
    )
    end_year = _sample_with_outliers(random, 2024, [2022])
    tariff_block = _sample_with_outliers(
        random, "HOME_PK", EDGE_CASE_TARIFF_BLOCKS, 0.3
    )
    period_days = random.choice([30, 91])
    while start < min(date(2023, 8, 1), date(end_year, 3, 1)):
        end = start + timedelta(
            days=_sample_with_outliers(random, period_days, [-2, 0, 45])
        )
        for _ in range(random.choice([1, 2])):
            row = line(
                meter,
                end,
                Decimal(
                    _sample_with_outliers(
                        random,
                        random.randrange(200_000, 400_000),
                        [0, -250_001, 90_000_007],
                        0.05,
                    )
                )
                / 1000,
                start_date=start,
                category_id=_sample_with_outliers(random, "100", ["0100", "200"], 0.05),
                units=_sample_with_outliers(random, "KWH", ["kWh", "KVA"], 0.05),
                time_block=_sample_with_outliers(
                    random, "PK", ["PFI", "GOP", "GPK", "pfi", "GOP ", ""]
                ),
                tariff_block=_sample_with_outliers(
                    random, tariff_block, EDGE_CASE_TARIFF_BLOCKS
                ),
                posted_at=end
                + timedelta(days=_sample_with_outliers(random, 8, [9, 200], 0.2)),
            )
            if random.random() < 0.05:
                reversal = row | {
                    "line_id": line()["line_id"],
                    "volume": _sample_with_outliers(random, -row["volume"], [1]),
                }
                reversal["reversal_id"] = _sample_with_outliers(
                    random, row["line_id"], [reversal["line_id"], -1], 0.2
                )
                row["reversal_id"] = _sample_with_outliers(
                    random, reversal["line_id"], [None], 0.3
                )
                yield reversal
            yield row
        start = end + timedelta(days=_sample_with_outliers(random, 1, [-5, 0, 2, 20]))


def _readings(random, meter):
    rarely_exports = random.random() < 0.3
    for day in READ_DAYS:
        midnight = datetime.fromisoformat(day)
        is_zero_export_day = rarely_exports and random.random() < 0.8
        seconds = [1800 * slot for slot in range(48) if random.random() < 0.95]
        if meter == GATEWAY_METER_ID or random.random() < 0.2:
            seconds = [
                *random.sample(seconds, 20),
                *random.sample(range(86_400), 20),
                2700,
                86_340,
                86_340.000001,
            ]
        for second in seconds:
            read_at = midnight + timedelta(seconds=second)
            delay = timedelta(
                hours=_sample_with_outliers(
                    random, 12, [-1, 0, 48, 48.5, 168, 168.5, 3000], 0.2
                )
            )
            for _ in range(_sample_with_outliers(random, 1, [2])):
                export_wh = _sample_with_outliers(
                    random,
                    0 if is_zero_export_day else random.randrange(1, 4000),
                    [0, -7],
                )
                yield make_reading(
                    meter,
                    read_at,
                    export_wh,
                    received_at=read_at + delay * random.choice([1, 1, 2]),
                )


def _locations(random, meter):
    for _ in range(_sample_with_outliers(random, 1, [0, 2, 3], 0.15)):
        lon, lat = _sample_with_outliers(
            random, random.choice(TOWN_LOCATIONS), EDGE_CASE_LOCATIONS, 0.3
        )
        flag = _sample_with_outliers(random, "Y", ["y", "N"], 0.05)
        version = {
            "substation_id": random.randrange(6),
            "effective_on": _random_date(random),
            "current_flag": flag,
        }
        yield location(meter, lon, lat, **version)
    if random.random() < 0.5:
        dates = {
            "effective_on": _random_date(random),
            "expires_on": _random_date(random),
        }
        yield location(
            meter,
            *random.choice(TOWN_LOCATIONS),
            **dates,
            current_flag=_sample_with_outliers(random, "N", ["Y"]),
        )


def _generate_updates(random, meter):
    lon, lat = _sample_with_outliers(
        random, random.choice(TOWN_LOCATIONS), EDGE_CASE_LOCATIONS, 0.3
    )
    effective_on = random.choice(
        ["2023-01-05", "2023-08-31", "2023-09-01", "2023-09-02", "2023-10-15"]
    )
    change_type = random.choice(["MOVE", "MOVE", "RETIRE", "move"])
    received_at = random.choice(["2023-09-30", "2023-10-01 02:30", "2023-11-11"])
    yield update(
        meter, effective_on, change_type, lon=lon, lat=lat, received_at=received_at
    )


def _generate_status_history(random, meter):
    for _ in range(random.choice([0, 1, 1, 2, 3])):
        yield status(
            meter,
            _sample_with_outliers(random, "2020-01-01", [_random_date(random)], 0.5),
            _sample_with_outliers(random, OPEN_END_DATE, [_random_date(random)], 0.4),
            supply_connected=_sample_with_outliers(
                random, "TRUE", ["FALSE", "true"], 0.15
            ),
            solar_installed=_sample_with_outliers(
                random, "Yes", ["No", "YES", "Yes "], 0.25
            ),
        )
