"""Synthetic source tables and survival subjects for the tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from staycurve.functions.times import DAY_US
from staycurve.schemas import FEATURE_TABLE_SCHEMA, SOURCE_SCHEMAS
from staycurve.settings import AS_OF

NAMES = [
    None,
    "",
    "null",
    " Bar ",
    'O "Bom", Bar',
    "Duas\nLinhas",
    "Três\r\nLinhas\r",
    "a\\b\\",
    "#1\t🍕",
    "Café",
    "Cafe\u0301",
    "Longo " * 900,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_sources(folder, part="0", **tables):
    """Write one Parquet file per source table from dict or tuple rows, and return the root path."""
    for name, columns in SOURCE_SCHEMAS.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(columns, r))
            for r in tables.get(name, [])
        ]
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet" / f"{part}.parquet",
        )
    return str(folder)


def record(**fields):
    """Build a CSV line of scoring input. Omitted fields are empty, except for ``restaurant_id``."""
    return ",".join(
        ({"restaurant_id": "7"} | fields).get(name, "") for name in FEATURE_TABLE_SCHEMA
    )


def make_edge_case_tables(seed=1):
    """Build small tables with nulls, ties, boundary values, orphans and one hot restaurant key."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_amount():
        cents = rng.choice(
            [0, -500, 1000, 1000, rng.randrange(10**5), rng.randrange(10**5)]
        )
        return maybe_null(Decimal(cents) / 100)

    restaurants = []
    for index in range(1, 121):
        created = AS_OF - timedelta(
            days=rng.choice([0, 30, 210, -2, *rng.sample(range(400), 6)])
        )
        created -= timedelta(microseconds=rng.choice([0, 0, 1, rng.randrange(DAY_US)]))
        lifetime = timedelta(
            days=rng.choice([0, -1, 30, 30, 30, 240, rng.uniform(0, 350)])
        )
        restaurants.append(
            (
                index,
                rng.choice(NAMES),
                *(maybe_null(rng.random() < 0.5) for _ in range(7)),
                maybe_null(rng.randrange(12)),
                random_amount(),
                maybe_null(created),
                created + lifetime if rng.random() < 0.6 else None,
            )
        )

    # The last timestamp falls in the America/New_York daylight saving gap.
    ends = [
        AS_OF,
        AS_OF + timedelta(2),
        datetime(2024, 2, 29, 5),
        datetime(2024, 3, 10, 2, 30),
    ]
    boundary_days = [0, 7, 14, 21, 30, 60, 90, 365, 366]
    sessions = []
    for index in range(2400):
        restaurant_id = 1 if index % 3 == 0 else int(rng.triangular(2, 135, 2))
        days = rng.choice([*boundary_days, rng.randrange(9), rng.random() * 500])
        offset = timedelta(
            days, hours=rng.choice([0, 3]), microseconds=rng.choice([0, 0, 0, 1])
        )
        opened = ends[max(restaurant_id % 7 - 3, 0)] - offset
        sessions.append(
            (index - 5, maybe_null(restaurant_id), maybe_null(opened), random_amount())
        )
    sessions += [(3000, 119, None, Decimal(5)), (3001, 500, AS_OF, Decimal(0))]
    sessions += [(3002, 1, AS_OF, None)]

    bills = [
        (maybe_null(3002 if index % 3 == 0 else rng.randrange(2500)), random_amount())
        for index in range(1500)
    ]
    users = [
        (maybe_null(rng.choice([1, *rng.sample(range(130), 2)])),) for _ in range(500)
    ]
    lines = [
        ",".join(FEATURE_TABLE_SCHEMA),
        "",
        record(),
        record(),
        record(
            restaurant_id="8.0",
            fantasy_name='"O ""Bom"", Bar"',
            mrr="1234.125",
            has_club="1.0",
        ),
        record(
            restaurant_id='"9"',
            fantasy_name='""',
            mrr="2.675",
            average_table_session="1e21",
        ),
        record(
            restaurant_id="8", sessions_count="3", created_at="2024-02-29 01:02:03.4"
        ),
        record(restaurant_id="8", created_at="2023-02-29 01:02:03"),
        record(restaurant_id=""),
        record(mrr="inf"),
        record(mrr="1e999"),
        record(has_club="2147483648"),
        record(fantasy_name='O "Bom'),
        record(fantasy_name="Bar, Grelha"),
    ]
    return {
        "restaurants": restaurants,
        "restaurant_users": users,
        "table_sessions": sessions,
        "individual_bills": bills,
        "ignored_restaurants": [(5,), (5,), (6,), (125,), (999,)],
        "scoring_lines": [(index, "a.csv", line) for index, line in enumerate(lines)],
    }


def make_synthetic_subjects(n_rows, seed=0, n_noise=2):
    """Generate subjects with hazard ``exp(3 * strong + weak)``, tied times and missing values."""
    rng = np.random.default_rng(seed)
    strong = rng.random(n_rows)
    weak = rng.random(n_rows)
    lifetime = rng.exponential(3000 / np.exp(3 * strong + weak))
    censoring_time = rng.uniform(0, 1500, n_rows)
    is_missing = rng.random((n_noise, n_rows)) < 0.1
    noise = np.where(is_missing, np.nan, rng.integers(0, 9, is_missing.shape))
    return pd.DataFrame(
        {
            "restaurant_id": np.arange(n_rows),
            "time_us": np.minimum(lifetime, censoring_time).astype(np.int64) * DAY_US,
            "event": lifetime <= censoring_time,
            "strong": strong,
            "weak": weak,
            **{f"noise_{index}": values for index, values in enumerate(noise)},
        }
    )
