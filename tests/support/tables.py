"""Generate landing tables covering the edge cases that the queries must handle.

All names, addresses and log lines are synthetic test data, and many are deliberately malformed.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from rollbook.sources.tables import TABLE_SCHEMAS
from tests.support.frames import make_arrow_table

GUEST_USER_ID = 99_999_999

NAMES = [
    None,
    "",
    "  ",
    "Ada North",
    " ada NORTH\t",
    "Ada Norht",
    "Ada Nörth",
    "Ada N😀rth",
]
NAMES += [
    "North, Ada",
    'Ben "B"\nEast',
    "Бен Ист",
    "A",
    "Ab",
    "x" * 3000,
    "x" * 2999 + "y",
]
GENDERS = [
    None,
    "",
    "M",
    "m\xa0",
    "\tFemale\n",
    "FEMALE",
    "ma le",
    "Ｆ",
    "М",
    "O",
    "1990-03-05",
]
DOBS = [
    None,
    None,
    "",
    "1990-03-05",
    "1990/3/5",
    "1990-03-05T23:59:59",
    "1990-03-05\n",
    "f",
]
DOBS += ["1990-03-05T24:00:00", " 1990-03-05", "1990-03/05", "١٩٩٠-03-05"]
DOBS += ["2001-02-29", "0000-01-01"]
DOBS += [
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2007-02-09",
    "2007-02-10",
    "2007-02-08",
]
DOBS += [
    "2008-02-29",
    "2008-12-31",
    "2009-01-01",
    "2026-02-09",
    "2026-02-10",
    "2006-12-20",
]
DOBS += ["05/03/1990", "13/3/1990", "3/13/1990", "7/7/1990", "31/31/1990", "01/02/0000"]
CITIES = [None, " ", "Avom", "avön", "Avo", "Avons", "Brill", "Bril", "😀"] + [
    "Avon",
    " AVON",
] * 12
EMAILS = [
    None,
    "",
    "@x.example",
    "a@b@x.example",
    "nobody@x.example",
    " NOBODY@x.example",
]
COUNTRIES = [
    None,
    "",
    "NA",
    " na",
    "Vestland",
    "VESTLAND\xa0",
    "Vestlamd",
    "Estland",
    "Far Away",
]
COUNTRY_CODES = [("na", "NA"), ("vestland", "QV"), ("westland", "QW")]

# Timestamps around load boundaries, in a daylight-saving gap, and exactly a day or a week apart.
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 8, 2, 30),
    datetime(2025, 12, 9),
]
TIMES += [
    datetime(2025, 12, 2),
    datetime(2026, 1, 14, 23, 59, 59, 999_999),
    datetime(2026, 1, 15),
]
TIMES += [
    datetime(2026, 1, 8),
    datetime(2026, 1, 9),
    datetime(2026, 2, 2),
    datetime(2026, 2, 9),
]


def write_tables(data_dir, tables):
    """Write every landing table, empty unless `tables` provides rows, and return the directory."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "csv_users": _generate_user_records(rng, 700, city=CITIES),
        "sheet_users": _generate_user_records(
            rng, 300, email=_build_email_pool(), country=COUNTRIES
        ),
        "branch_users": _generate_branch_users(rng),
        "loaded_raw": _generate_loaded_rows(rng, 400),
        "loaded_final": _generate_loaded_rows(rng, 300),
        "run_logs": _generate_logs(rng),
        "country_codes": COUNTRY_CODES,
        "match_labels": [
            (
                pair_id,
                rng.randint(1, 800),
                rng.randint(1, 9),
                rng.choice([True, False, None]),
            )
            for pair_id in range(-20, 150)
        ],
    }


def _random_user_id(rng):
    return rng.choice(
        [GUEST_USER_ID] * 5 + [None, 0, -3, 2**62] + [rng.randint(1, 90)] * 12
    )


def _build_email_pool():
    return EMAILS * 20 + [f"user{number}@x.example" for number in range(400)]


def _generate_user_records(rng, count, **choices):
    choices |= {"name": NAMES, "gender": GENDERS, "dob": DOBS}
    choices |= {"exported_at": TIMES, "received_at": TIMES}
    rows = [
        {
            "delivery_id": rng.choice([1, rng.randint(2, 60), rng.randint(2, 60)]),
            "user_id": _random_user_id(rng),
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for _ in range(count)
    ]
    rows += [
        {**row, "delivery_id": 100} for row in reversed(rows) if row["delivery_id"] == 5
    ]
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows, start=1)]


def _generate_branch_users(rng):
    choices = {
        "email": _build_email_pool(),
        "name": NAMES,
        "dob": [
            None,
            datetime(1, 1, 1),
            datetime(2007, 2, 9, 23, 59, 59, 500_000),
            *TIMES[:2],
        ],
        "age": [
            None,
            float("nan"),
            float("inf"),
            -float("inf"),
            1e30,
            2.0**63,
            2.5,
            -2.5,
            0.49,
        ],
        "phone": [None, "+999 1"],
        "load_timestamp": [
            None,
            "2025-03-09 02:30:00",
            "2025-11-31 04:00:00",
            "2025-3-9 02:30:00",
        ],
    }
    rows = [
        {
            "user_id": _random_user_id(rng),
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for _ in range(80)
    ]
    return rows + rows[:10]


def _generate_loaded_rows(rng, count):
    choices = {
        "name": [None, "Ada North", "ada north"],
        "gender": [None, "M", "F", "O", "m"],
        "dob": [
            None,
            "05-03-1990",
            "29-02-2004",
            "29-02-2001",
            "5-3-1990",
            "01-01-0000",
        ],
        "email": [None, "nobody@x.example"],
        "age": [None, 18, 20, 21, 34, 35],
        "load_timestamp": [
            datetime(2025, 2, 28),
            datetime(2025, 3, 1),
            *TIMES[:2],
            *TIMES[4:6],
        ],
    }
    rows = [
        {
            "user_id": _random_user_id(rng),
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for _ in range(count)
    ]
    null_id_only_load = {"load_timestamp": datetime(2025, 6, 1, microsecond=count)}
    return rows + rows[:40] + [null_id_only_load]


def _generate_logs(rng):
    edge_case_lines = ["", "    near line 3", "{time} | INFO | ", "{time} | INFO |"]
    edge_case_lines += ["{time} | info | setup ok"]
    edge_case_lines += [
        "{time} | INFO | setup ok ",
        "{time} | INFO | raw ok | Rows: " + "1" * 19,
    ]
    edge_case_lines += [
        "2025-02-30 10:00:00,000 | CRITICAL | raw failed: x",
        "{time} | INFO | raw failed:",
    ]
    edge_case_lines += [
        "{time} | CRITICAL | load failed: 'a' | Rows: 7\nmore",
        "{time} | CRITICAL | ",
    ]
    edge_case_lines += [
        "{time} | CRITICAL | setup failed: ",
        "{time} | INFO | note | CRITICAL | none",
    ]
    edge_case_lines += [
        "{time} | INFO | raw ok | Rows: 007",
        "{time} | INFO | close ok\n",
    ]
    rows = []
    for log_id, run_count in ((1, 150), (2, 20), (3, 1), (-4, 12)):
        logged_at, line_no = datetime(2025, 3, 8, 20), 0
        for _ in range(run_count):
            raw_count = rng.choice([0, 49, 50, 100, 100, 100, 200, 201])
            final_count = rng.randint(0, 9)
            messages = ["setup ok", "extract ok", f"raw ok | Rows: {raw_count}"]
            messages += [f"final ok | Rows: {final_count}"]
            messages += [
                "connect ok",
                f"load ok | RAW: {raw_count}, FINAL: {max(final_count, 2)}",
                "close ok",
            ]
            for message in messages:
                logged_at += timedelta(
                    milliseconds=rng.choice([0, 7, 950, -40, 1_800_000, 9_000_001])
                )
                line_no += rng.choice([1, 1, 1, 40])
                valid_line = "{time} | INFO | " + message
                template = (
                    rng.choice(edge_case_lines) if rng.random() < 0.15 else valid_line
                )
                timestamp = logged_at.isoformat(" ", "milliseconds").replace(".", ",")
                rows += [
                    (log_id, line_no, template.format(time=timestamp))
                ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows
