"""Synthetic marketplace test data with the data quality issues found in real exports.

Includes null, empty and overlong IDs, duplicate rows, conflicting versions, late-arriving rows,
and malformed numbers and timestamps. Keys are skewed: one order, one product and one seller each
account for a third of the items.
"""

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart import datasets
from salesmart.functions.parsing import NULL_MARKERS
from salesmart.plans.gold import STORED_CUSTOMERS
from salesmart.plans.review_files import REVIEW_FILES
from salesmart.plans.star_schema import DIM_CUSTOMER

Exports = Mapping[str, Sequence[tuple]]

SCHEMAS = {
    dataset.name: dataset.schema for dataset in (*datasets.DATASETS, REVIEW_FILES)
}
SCHEMAS[STORED_CUSTOMERS] = DIM_CUSTOMER.schema
EXPORT_DAYS = [date(2023, 12, 4) + timedelta(days=14 * i) for i in range(6)]

# The first ID is at the maximum length in code points, but twice that in UTF-16 code units.
EDGE_CASE_IDS = ["🛒" * 64, "x" * 65, "", " ", None]
EDGE_CASE_NUMBERS = [
    "12.9",
    "1.29e+01",
    " 7 ",
    "-3.005",
    "0",
    "12,90",
    "NaN",
    "1e999",
    "12d",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "2023-09-24T02:30:00",
    " 2024-02-29 ",
    "2023-02-30 10:15:00",
    "0000-00-00 00:00:00",
    "04/05/2023 13:02",
    "NA",
    None,
]
LOCATIONS = (
    [("são félix", "aa")] * 24 + [("north bay", "BB")] * 9 + [("Lakeside", "cc")] * 5
)
EDGE_CASE_LOCATIONS = [
    ("sao  felix ", "AA"),
    ("sa\u0303o fe\u0301lix", "aa"),
    ("são felis", "aa"),
    ("são flix", "aa"),
    ("north bays", "BB"),
    ("north bay", None),
    (None, "cc"),
    ("y" * 129, "aa"),
    ("Lakeside", "ccc"),
]
CATEGORIES = ["casa", "jogos", "livros", "revistas"] * 4 + [
    "Casa ",
    "sem_nome",
    "outros",
    None,
]
TRANSLATIONS = [
    ("casa", "home"),
    ("casa", "home"),
    ("jogos", "toys"),
    ("jogos", "games"),
    ("livros", "reading"),
    ("revistas", "reading"),
    ("sem_nome", None),
    ("nunca", "unused"),
    (None, "nothing"),
]
COMMENTS = {
    "1": ["arrived broken, box crushed", "still waiting\nfor the parcel"],
    "2": ['wrong colour, "blue" is green', "arrived broken"],
    "3": ["fine", ""],
    "4": ["good value \\ fast", None],
    "5": ["perfect 😀", "lovely, thank you", None],
}


def write_exports(output_dir: Path, tables: Exports) -> str:
    """Write every export table as Parquet; tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_export(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_export(path: Path, name: str, rows: Sequence[tuple]) -> None:
    records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])), path)


def write_csv_files(output_dir: Path, tables: Exports) -> dict[str, str]:
    """Write each dataset as Excel-style CSV with a byte order mark, and return the paths."""
    output_dir.mkdir()
    paths = {
        dataset.name: str(output_dir / f"{dataset.name}.csv")
        for dataset in datasets.DATASETS
    }
    for name, path in paths.items():
        with open(path, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file).writerows([SCHEMAS[name].names, *tables[name]])
    return paths


def simulate_csv_round_trip(tables: Exports) -> Exports:
    """Replace null markers with nulls, as a CSV round trip would."""
    return {
        name: [
            tuple(None if value in NULL_MARKERS else value for value in row)
            for row in rows
        ]
        for name, rows in tables.items()
    }


def snapshot_as_of(tables: Exports, as_of_date: date) -> Exports:
    """Return the full snapshot of the tables as of the given date."""
    dated_tables = {dataset.name for dataset in datasets.DATED_DATASETS}
    return {
        name: [row for row in rows if name not in dated_tables or row[-1] <= as_of_date]
        for name, rows in tables.items()
    }


def build_edge_case_exports(seed: int = 1) -> Exports:
    generator = _RecordGenerator(seed)
    return {
        "raw_customers": generator.table(generator.customer, "c", 200),
        "raw_orders": generator.table(generator.order, "o", 220),
        "raw_order_items": generator.table(generator.item, "", 800),
        "raw_order_payments": generator.table(generator.payment, "", 300),
        "raw_order_reviews": generator.table(generator.review, "r", 220),
        "raw_products": generator.table(generator.product, "p", 50),
        "raw_sellers": generator.table(generator.seller, "s", 12),
        "category_translation": TRANSLATIONS,
        STORED_CUSTOMERS: [
            *((3 * i + 1, f"c{i}", f"b{i}", "SÃO FÉLIX", "AA") for i in range(30)),
            (2**33, "c40", None, None, None),
            (100, "unknown to the source", "b1", "NORTH BAY", "BB"),
        ],
    }


class _RecordGenerator(random.Random):
    def table(self, row_factory, prefix: str, count: int) -> list[tuple]:
        ids = [f"{prefix}{i}" for i in range(count)] + EDGE_CASE_IDS
        rows = [
            row_factory(record_id)
            for record_id in ids + self.sample(ids, count // 6) + [None]
        ]
        rows += self.sample(rows, count // 6)
        self.shuffle(rows)
        return [(*row, self.choice(EXPORT_DAYS)) for row in rows]

    def customer(self, customer_id: str | None) -> tuple:
        customer_unique_id = (
            f"b{customer_id[1:]}"
            if customer_id and self.random() < 0.5
            else self.link("b", 80)
        )
        return (
            customer_id,
            customer_unique_id,
            *self.choice(LOCATIONS + EDGE_CASE_LOCATIONS),
        )

    def seller(self, seller_id: str | None) -> tuple:
        return seller_id, *(
            LOCATIONS[0]
            if seller_id == "s0"
            else self.choice(LOCATIONS + EDGE_CASE_LOCATIONS)
        )

    def product(self, product_id: str | None) -> tuple:
        measurements = [
            self.flawed(str(self.randrange(1, 900)), EDGE_CASE_NUMBERS)
            for _ in range(7)
        ]
        return product_id, self.choice(CATEGORIES), *measurements

    def order(self, order_id: str | None) -> tuple:
        purchased_at = self.moment()
        day_offsets = [
            0,
            self.random(),
            self.uniform(1, 4),
            self.uniform(-1, 25),
            self.randrange(5, 20),
        ]
        timestamps = [
            self.time(purchased_at + timedelta(days=days)) for days in day_offsets
        ]
        status = self.choice(
            ["delivered"] * 6 + ["canceled", " CANCELED ", "unavailable", None]
        )
        return order_id, self.link("c", 200), status, *timestamps

    def item(self, order_item_id: str | None) -> tuple:
        foreign_keys = [
            self.link("o", 220, 1 / 3),
            self.link("p", 50, 1 / 3),
            self.link("s", 12, 1 / 3),
        ]
        return (
            foreign_keys[0],
            order_item_id,
            *foreign_keys[1:],
            self.time(self.moment()),
            self.money(),
            self.money(),
        )

    def payment(self, sequence: str | None) -> tuple:
        payment_type = self.choice(["card", "card", " CARD", "wallet", None])
        instalments = self.flawed(str(self.randrange(6)), EDGE_CASE_NUMBERS)
        return self.link("o", 220), sequence, payment_type, instalments, self.money()

    def review(self, review_id: str | None) -> tuple:
        score = self.choice("1123445555")
        raw_score = self.flawed(score, ["4.5", "10", "-1", "tbd", None, None])
        return (
            review_id,
            self.link("o", 220),
            raw_score,
            self.choice(COMMENTS[score]),
            "2024-01-01",
        )

    def link(self, prefix: str, count: int, hot_key_fraction: float = 0) -> str | None:
        index = 0 if self.random() < hot_key_fraction else self.randrange(count)
        return self.flawed(
            f"{prefix}{index}", [*EDGE_CASE_IDS, f"{prefix}1 ", f"{prefix.upper()}1"]
        )

    def moment(self) -> datetime:
        return datetime(2023, 5, 1) + timedelta(seconds=self.randrange(480 * 86_400))

    def time(self, timestamp: datetime) -> str | None:
        return self.flawed(f"{timestamp:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMESTAMPS)

    def money(self) -> str | None:
        return self.flawed(f"{self.uniform(1, 200):.2f}", EDGE_CASE_NUMBERS)

    def flawed(self, valid_value: str, edge_cases: Sequence[str | None]) -> str | None:
        return self.choice(edge_cases) if self.random() < 0.1 else valid_value
