"""Small synthetic input tables covering nulls, ties, duplicates, extreme numbers and edge-case strings."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.functions.numbers import MONEY, QUANTITY
from tallyworks.plans.quality.queries import INPUTS

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "NULL",
        "007",
        " Ёж ",
        "ёж",
        "е\N{COMBINING DIAERESIS}ж",
        "#1",
        "\N{BYTE ORDER MARK}x",
    ),
    *(
        '"',
        '""',
        'a "b", c',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
    ),
]
QUANTITY_STRINGS = [
    *(
        "1",
        "1",
        "2",
        "2",
        "3",
        "0",
        "-1",
        "-7",
        "0.25",
        "2.0005",
        "-1.0005",
        ".5",
        "2.",
        "+3",
        "25E-1",
        "\t4\n",
    ),
    *(
        "999999999.999",
        "-999999999.999",
        "999999999.9995",
        "1e12",
        "1,5",
        "nan",
        "1d",
        "",
        None,
    ),
]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "10000",
    "10000.01",
    "250.50",
    "-99.99",
    "100000",
    "123456789012.34",
]
_QUANTITIES = ["1", "1", "2", "0", "-1", "0.005", "0.333", "1000", "1000.001"]
_DAYS = [
    None,
    *[date(2025, 11, 28)] * 3,
    date(2025, 11, 22),
    date(2025, 11, 1),
    date(2025, 10, 31),
    date(2025, 3, 5),
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    QUANTITY: pa.decimal128(12, 3),
}


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.type]) for field in INPUTS[name].fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to ``folder``. Those missing from ``tables`` are written empty."""
    for name in INPUTS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_rows(num_rows, make_values):
        """Generate shuffled rows with unique ids, including negative, zero, consecutive and sparse values."""
        ids = [*range(-2, num_rows - 4), 1 << 20, 1 << 60]
        rng.shuffle(ids)
        return [(row_id, *make_values()) for row_id in ids]

    def random_id(max_id):
        return rng.randint(-2, max_id)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_text():
        return maybe_null(choice(EDGE_CASE_STRINGS))

    def make_order():
        foreign_keys = maybe_null(random_id(28)), maybe_null(random_id(18))
        status = choice(_DAYS), choice([None, 0, 1, 1, 2]), rng.random() < 0.8
        received_on = choice([date(2025, 6, 30), date(2025, 7, 1), date(2025, 10, 1)])
        return (
            random_id(150),
            *foreign_keys,
            maybe_null(Decimal(choice(_AMOUNTS))),
            *status,
            received_on,
        )

    def make_student():
        foreign_keys = (
            maybe_null(random_id(2)),
            maybe_null(random_id(4)),
            maybe_null(random_id(1)),
        )
        score = choice([None, -1, 0, 59, 60, 74, 75, 89, 90, 100, 100, 740])
        return (
            *foreign_keys,
            random_text(),
            choice([None, "", "Ива"]),
            choice([None, "-"]),
            score,
        )

    def make_product():
        name = choice(
            [*EDGE_CASE_STRINGS, "USB-кабель 2 м", "uSb-кабель", "USB-КАБЕЛЬ"]
        )
        stock = Decimal(choice(["0", "0.5", "3", "23.5", "-2.5", "999999999.999"]))
        return name, Decimal(choice(_AMOUNTS)), choice(EDGE_CASE_STRINGS[:6]), stock

    def make_sale_item():
        return (
            random_id(45),
            random_id(30),
            Decimal(choice(_QUANTITIES)),
            Decimal(choice(_AMOUNTS[:4])),
        )

    def make_request():
        requested_at = datetime(2025, 11, 26) + timedelta(minutes=rng.randrange(6000))
        return (
            requested_at,
            choice([*EDGE_CASE_STRINGS, None, "unlisted"]),
            choice(QUANTITY_STRINGS),
        )

    programs = ["Прикладная Информатика"] * 2 + [
        "ИТ: Информационные",
        "информационные",
        "",
        None,
    ]
    students = make_rows(300, make_student)
    requests = make_rows(400, make_request)
    return {
        "job_positions": make_rows(
            10,
            lambda: (
                random_id(3),
                choice(["Разработчик"] * 3 + ["разработчик", "", None]),
            ),
        ),
        "employees": make_rows(
            35,
            lambda: (
                random_id(16),
                random_text(),
                random_text(),
                random_text(),
                maybe_null(random_id(4)),
            ),
        ),
        "client_orgs": make_rows(
            40,
            lambda: (
                random_id(26),
                random_text(),
                choice([None, "", "000-000", "01", "02", "０３"]),
            ),
        ),
        "client_orders": make_rows(250, make_order),
        "study_levels": list(enumerate(["Первая", "Первая", None, ""], start=-2)),
        "study_programs": list(enumerate(programs, start=-2)),
        "study_modes": list(enumerate(["Очная", None, "Очная"], start=-2)),
        "students": students
        + [(1000 + i, *student[1:]) for i, student in enumerate(students[:20])],
        "products": make_rows(30, make_product),
        "receipts": make_rows(45, lambda: (choice(_DAYS),)),
        "sale_items": make_rows(300, make_sale_item),
        "sale_requests": requests + rng.choices(requests, k=40),
    }
