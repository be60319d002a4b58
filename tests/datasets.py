"""Small raw tables for tests. All values are synthetic, including the malformed CSV lines."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from freightstar.schemas import RAW_SCHEMAS, RAW_FEED_SCHEMAS

RowsByTable = Mapping[str, Sequence[tuple]]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
LARGEST_PRICE = Decimal("9999999999999999.99")

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'a, "b"',
    "two\nlines",
    "back\\slash",
    "é😀",
    "x" * 120,
]
EDGE_CASE_DATES = [
    None,
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]

_REGIONS = [
    "NA",
    "\tapac\xa0",
    "Asia Pacific",
    "asia-pacific",
    "zone 2b",
    "OCÉANIE",
    "亚太x",
    "  ",
]
_FIELD_SAMPLES = {
    "integer": [
        "7",
        "-0",
        "007",
        '"12"',
        "",
        '""',
        "6.0",
        " 3",
        "+3",
        "N/A",
        "٣",
        "2147483648",
    ],
    "id": [
        "1",
        "2",
        "02",
        '"3"',
        "",
        "9223372036854775807",
        "9223372036854775808",
        "-5",
    ],
    "money": ["9.5", "-1.25", "3", "", "1.234", "5.", ".5", "1e3", "9" * 16, "9" * 17],
    "day": [
        "2024-02-29",
        '"2023-01-05"',
        "",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 10:00:00",
    ],
    "moment": [
        "2024-03-10 02:30:00",
        "2024-03-10",
        "",
        "2024-03-10 24:00:00",
        "2024-03-10T01",
    ],
    "text": [
        "Shop",
        '"a, ""b"""',
        "",
        '""',
        " NA ",
        '""""',
        'a"b',
        '"open',
        '"a"b',
        "y" * 20_000,
    ],
}
_FEED_FIELD_TYPES = {
    "orders": ["id", "day", "id", "id", "integer", "money"],
    "inventory": ["id", "id", "integer", "integer", "moment"],
    "customers": ["id", "text", "text", "text"],
}


def write_tables(folder: Path, tables: RowsByTable) -> str:
    """Write all ten raw tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in {**RAW_SCHEMAS, **RAW_FEED_SCHEMAS}.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"raw_{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> RowsByTable:
    """Generate unordered tables with nulls, duplicates, ties, boundary values and skewed keys."""
    rng = _RandomValueGenerator(seed)
    customer_ids = [1, 0, -4, LONG_MAX, *range(10, 24)]
    product_ids = [1, 0, LONG_MIN, *range(30, 38)]
    warehouse_ids = [1, 2, 3, 4, 5, -6]
    order_ids = [1, LONG_MAX, *range(100, 700)]
    shipment_ids = [LONG_MIN, *range(2**20 - 300, 2**20 + 300)]

    def generate_customer() -> tuple:
        return (
            rng.mostly(["Shop", "Chain"], EDGE_CASE_STRINGS),
            rng.mostly(["USA", "Canada", "Japan"], ["usa", "USA ", *EDGE_CASE_STRINGS]),
            rng.mostly(["North America", "APAC"], [*_REGIONS, None], 0.5),
        )

    def generate_shipment() -> tuple:
        ship_date = rng.day()
        delivery_date = ship_date + timedelta(rng.choice([-2, 0, 1, 7, 8, 12, 13, 40]))
        return (
            rng.key(order_ids),
            rng.key(warehouse_ids[:-1]),
            rng.mostly([ship_date], [None, None, *EDGE_CASE_DATES]),
            rng.mostly([delivery_date], [None, None, *EDGE_CASE_DATES]),
            rng.mostly(["Fast", "Slow"], ["fast", "Fast ", *EDGE_CASE_STRINGS]),
        )

    prices = [Decimal(cents) / 100 for cents in (950, 999, 1000, 1001, 1100)]
    edge_case_prices = [
        None,
        None,
        Decimal(0),
        Decimal("-3.10"),
        Decimal(5),
        Decimal(15),
        Decimal(10**7),
    ]
    list_prices = [Decimal(10), None, LARGEST_PRICE, Decimal(0), *prices * 2]
    edge_case_timestamps = [None, datetime(2026, 1, 1), datetime(2023, 2, 1)]
    edge_case_lead_times = [
        None,
        float("nan"),
        float("inf"),
        3e9,
        -2.5,
        0.0,
        12.5,
        0.49,
    ]
    tables = {
        "products": [
            (key, rng.mostly(["Food", "Tools"], EDGE_CASE_STRINGS, 0.3), price)
            for key, price in zip(product_ids, list_prices)
        ],
        "suppliers": [
            (
                key,
                rng.key(product_ids[:-2]),
                rng.mostly(["India"], ["india", None, None, ""], 0.4),
                rng.mostly([5.0, 10.0, 15.0, 30.0], edge_case_lead_times, 0.5),
            )
            for key in range(24)
        ],
        "warehouses": [
            (key, rng.choice(EDGE_CASE_STRINGS), region)
            for key, region in zip(
                warehouse_ids, ["NA", "\tapac\xa0", None, "Europe", "APAC", ""]
            )
        ],
        "orders": [
            (
                key,
                rng.mostly(
                    [rng.day()], [None, date(2018, 12, 31), date(2026, 1, 1)], 0.05
                ),
                rng.key(customer_ids[:-1]),
                rng.key(product_ids[:-1]),
                rng.mostly([1, 2, 5], [None, 0, -3, INT_MAX, INT_MIN]),
                rng.mostly(prices, edge_case_prices),
            )
            for key in order_ids[1:]
        ]
        + [
            (
                order_ids[0],
                date(2024, 6, 30),
                customer_ids[0],
                product_ids[0],
                2,
                prices[0],
            )
        ],
        "shipments": [(key, *generate_shipment()) for key in shipment_ids],
        "inventory": [
            (
                rng.key(warehouse_ids[:-1]),
                rng.key(product_ids[1:]),
                rng.mostly([0, 0, 5, 10, 20, 40], [None, -1, -7, INT_MIN, INT_MAX]),
                rng.mostly([10, 20], [None, None, -1, 0, INT_MIN, INT_MAX]),
                rng.mostly([rng.moment()], edge_case_timestamps, 0.05),
            )
            for _ in range(500)
        ],
        "customer_updates": [
            (
                key,
                rng.key([*customer_ids, 90, 91], 0),
                *generate_customer(),
                rng.moment(),
            )
            for key in range(120)
        ],
        "shipment_updates": [
            (
                key,
                rng.key([*shipment_ids[:30], *range(5)], 0),
                *generate_shipment(),
                rng.moment(),
            )
            for key in range(120)
        ],
    }
    tables = {name: rng.with_copies(rows) for name, rows in tables.items()}
    ids_with_duplicates = [*customer_ids, *rng.choices(customer_ids, k=12)]
    tables["customers"] = [
        (line_no, key, *generate_customer())
        for line_no, key in zip(rng.sample(range(2, 99), 30), ids_with_duplicates)
    ]
    tables["csv_lines"] = [
        (file_id, line_no, feed, rng.csv_line(feed))
        for file_id, feed in enumerate([*_FEED_FIELD_TYPES] * 6)
        for line_no in range(1, rng.choice([2, 3, 4, 60]))
    ]
    return tables


class _RandomValueGenerator(random.Random):
    def mostly(
        self,
        typical_values: Sequence,
        edge_cases: Sequence,
        edge_case_rate: float = 0.15,
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def key(self, valid_ids: Sequence[int], invalid_rate: float = 0.06) -> int | None:
        """Return a random id, skewed toward the first and occasionally null or unknown."""
        return self.mostly(
            valid_ids if self.random() < 0.67 else valid_ids[:1],
            [None, 999],
            invalid_rate,
        )

    def day(self) -> date:
        """Return a random date near a period boundary."""
        period_start = date(
            *self.choice([(2023, 10), (2024, 3), (2024, 7), (2025, 1)]), 1
        )
        return period_start + timedelta(self.mostly(range(-2, 2), range(-95, 20), 0.3))

    def moment(self) -> datetime:
        offsets = [
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(hours=9),
            timedelta(1, -1),
        ]
        return datetime.combine(self.day(), datetime.min.time()) + self.choice(offsets)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = [
            *rows,
            *self.choices(rows, k=len(rows) // 10),
            *rows[-1:] * (len(rows) // 3),
        ]
        self.shuffle(rows)
        return rows

    def csv_line(self, feed: str) -> str:
        field_samples = (
            _FIELD_SAMPLES[field_type] for field_type in _FEED_FIELD_TYPES[feed]
        )
        line = ",".join(
            self.mostly(samples[:3], samples, 0.3) for samples in field_samples
        )
        return self.mostly(
            [line], ["", f"{line},", f"{line}\n", line[:-3], line.replace(",", ";")]
        )
