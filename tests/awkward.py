"""A small edge-case dataset. All data, including the corrupted text, is synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.datasets import DATASETS, PRODUCTS, SALES, STORES, Dataset

EDGE_CASE_NUMBERS = (
    *"n/a NaN Infinity 3,49 €3.49 2.7 -2.7 1.250E+01 .5 5. +3 -0 -0.004 -0.005 1.005".split(),
    *"9999999999999 9999999999.994 9999999999.995 2147483648 1e 0x10 1_0 1d ٣ . - 1.2.3".split(),
    *(None, "", " ", " 2 ", "\t4\n", "3\x00", "\x013", "1 000", "2\u00a0"),
)
EDGE_CASE_DATES = (
    *"2024-02-30 2023-02-29 2024-2-03 05-01-2024 2024/01/05 2024-01-05T00 0000-01-01".split(),
    *(
        None,
        "",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-1-5 x",
        "2024-01-5T",
        "+2024-1-05",
    ),
    "2021-12-31",
)
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "one",
        " two\twords ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "#hash",
    ),
    *("line\nbreak", "cr\r\nlf", "lone\rcr", "É", "\uffee", "😀", "null", "x" * 5000),
)
EDGE_CASE_BOOLEANS = (None, "", "Y", " no ", "0", "1", "maybe", "TRUE", "t", "yes\n")
BOUNDARY_TIMES = (
    datetime(2024, 2, 1, 23, 59, 59, 999999),
    datetime(2024, 2, 2),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 3),
)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    stores = _add_dirty_rows(
        rng, STORES, [_random_store(rng, number) for number in range(1, 13)]
    )
    products = _add_dirty_rows(
        rng, PRODUCTS, [_random_product(rng, n % 40 + 1) for n in range(120)]
    )
    sale_numbers = [
        number for number in range(1, 2600) if number % 300 > 70 or number % 7
    ]
    sales = _add_dirty_rows(
        rng, SALES, [_random_sale(rng, number) for number in sale_numbers]
    )
    sales += [_random_sale(rng, 999_999_999_999) for _ in range(1200)]
    sales += [_make_reversal(rng, sale) for sale in rng.sample(sales, 200)]
    rng.shuffle(sales)
    rows = {STORES: stores, PRODUCTS: products, SALES: sales}
    return {
        **{f"raw_{dataset.name}": rows[dataset] for dataset in DATASETS},
        "csv_files": _make_csv_files(rng, rows),
        "json_files": _make_json_files(rng, sales),
    }


def write_data_dir(data_dir: Path, rows: dict[str, list[dict]]) -> str:
    """Write the tables to a data directory as Parquet; omitted tables are written empty."""
    received_at_field = ("received_at", pa.timestamp("us"))
    file_fields = [
        ("file_id", pa.int64()),
        received_at_field,
        *_string_fields("file_path", "file_text"),
    ]
    schemas = {
        f"raw_{dataset.name}": [*_string_fields(*dataset.columns), received_at_field]
        for dataset in DATASETS
    }
    schemas |= {
        "csv_files": file_fields + _string_fields("dataset"),
        "json_files": file_fields,
    }
    for name, fields in schemas.items():
        table = pa.Table.from_pylist(rows.get(name, []), pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


def _random_store(rng: random.Random, number: int) -> dict:
    city = rng.choice(["Alder", "Port Birch", "Île Cedar"])
    return {
        "store_id": f"ST{number:03}",
        "store_name": f"Shop {city} {number % 3}",
        "city": city,
        "format": rng.choice(["city", "city", "superstore", "kiosk", None]),
        "opening_year": str(rng.randint(1995, 2024)),
        "floor_area_m2": rng.choice(["400", "900", "900", "1200", "0"]),
        "received_at": datetime(2022, 12, 20),
    }


def _random_product(rng: random.Random, number: int) -> dict:
    offset = timedelta(
        days=rng.choice([0, 0, 45, 400]), hours=rng.choice([0, 0, 6, 18])
    )
    return {
        "product_id": f"PR{number:04}",
        "product_name": f"Oat {'ab'[number % 2] * (number % 5)} Milk",
        "category": ["Dairy", "dairy", "Bread, Cake", None][number % 4],
        "price_eur": rng.choice(["2.00", "2.0", "2.50"]),
        "is_private_label": str(number % 3 == 0),
        "weight_gram": "500",
        "received_at": datetime(2023, 1, 1) + offset,
    }


def _random_sale(rng: random.Random, number: int) -> dict:
    start = rng.choice([date(2023, 1, 1), date(2023, 12, 1), date(2024, 11, 1)])
    order_date = rng.choice(
        [start + timedelta(days=rng.randrange(70))] * 20 + [date(2024, 1, 31)]
    )
    quantity = rng.choice([1, 2, 2, 3] * 9 + [0, 60])
    price = rng.choice([2, 2.5, 0])
    discount = rng.choice([0, 0, 0.1, 0.15])
    delay = timedelta(hours=rng.choice([24, 24, 30, 72, 2000, -48]))
    return {
        "transaction_id": f"TX{number:06}",
        "order_date": order_date.isoformat(),
        "store_id": f"ST{max(1, rng.randint(-5, 14)):03}",
        "product_id": f"PR{max(3, rng.randint(-18, 43)):04}",
        "quantity": str(quantity),
        "unit_price_eur": str(price),
        "discount_pct": str(discount),
        "revenue_eur": f"{quantity * price * (1 - discount):.2f}",
        "payment_method": rng.choice(["pin", "pin", "cash", "app", " CASH\t", "PİN"]),
        "received_at": datetime(order_date.year, order_date.month, order_date.day)
        + delay,
    }


def _make_reversal(rng: random.Random, sale: dict) -> dict:
    delay = timedelta(
        hours=rng.choice([-1, 0, 5, 720]), microseconds=rng.choice([0, 1])
    )
    negated_revenue = f"-{sale['revenue_eur']}"
    return sale | {
        "revenue_eur": negated_revenue,
        "received_at": sale["received_at"] + delay,
    }


def _corrupt_row(rng: random.Random, dataset: Dataset, row: dict) -> dict:
    name, data_type = rng.choice(list(dataset.types.items()))
    cases_by_type = {
        "string": EDGE_CASE_STRINGS,
        "date": EDGE_CASE_DATES,
        "boolean": EDGE_CASE_BOOLEANS,
    }
    edge_cases = cases_by_type.get(data_type.typeName(), EDGE_CASE_NUMBERS)
    if name.endswith("_id") and (key := row[name]):
        edge_cases = (
            None,
            "",
            key.lower(),
            f" {key}\n",
            f"{key[:2]}-0{key[2:]}",
            "?",
            "\uffee",
            "😀",
        )
    return row | {name: rng.choice(edge_cases)}


def _add_dirty_rows(
    rng: random.Random, dataset: Dataset, rows: list[dict]
) -> list[dict]:
    """Corrupt some rows, then add exact, redelivered and conflicting duplicates."""
    result = [
        _corrupt_row(rng, dataset, row) if rng.random() < 0.25 else row for row in rows
    ]
    for row in rng.choices(result, k=len(rows) * 2 // 3):
        redelivered_at = row["received_at"] + timedelta(hours=rng.choice([1, 2, 900]))
        received_at = rng.choice(
            [row["received_at"], redelivered_at, rng.choice(BOUNDARY_TIMES)]
        )
        duplicate = _corrupt_row(rng, dataset, row) if rng.random() < 0.6 else row
        result.append(duplicate | {"received_at": received_at})
    return result


def _make_csv_files(rng: random.Random, rows: dict[Dataset, list[dict]]) -> list[dict]:
    def format_field(value: str | None, always_quote: bool) -> str:
        needs_quotes = always_quote or any(char in (value or "") for char in ',"\n')
        return (
            '"' + (value or "").replace('"', '""') + '"'
            if needs_quotes
            else value or ""
        )

    texts = [
        ("sales", ""),
        ("sales", "\n\r\n"),
        ("stores", "\ufeff"),
        ("notes", "a,b\n1,true\n"),
    ]
    texts += [
        ("sales", 'trans"action_id\nTX1\n"\n'),
        ("sales", "transaction_id,,\nTX1,,\r"),
    ]
    for dataset in DATASETS * 14:
        names = rng.sample(dataset.columns, len(dataset.columns))
        names = rng.choice(
            [names, names, names[1:], [*names, "till"], [*names, names[0]]]
        )
        quote_all = rng.random() < 0.3
        lines = [
            ",".join(
                format_field(rng.choice([name, name.upper()]), quote_all)
                for name in names
            )
        ]
        for row in rng.sample(rows[dataset], rng.choice([0, 2, 9])):
            row = rng.choice([row, _corrupt_row(rng, dataset, row)])
            line = ",".join(
                format_field(row.get(name, "3000000000"), quote_all) for name in names
            )
            lines.append(
                rng.choice([line] * 8 + ["", line + ",", line[:-9], f'"{line}'])
            )
        prefix = rng.choice(["", "", "\ufeff", "\n"])
        line_ending = rng.choice(["\n", "\r\n"])
        texts.append(
            (
                dataset.name,
                prefix + line_ending.join(lines) + rng.choice(["", line_ending]),
            )
        )
    texts += [*rng.choices(texts, k=12), ("notes", texts[-1][1])]
    return [
        _make_file_record(rng, n, text) | {"dataset": name}
        for n, (name, text) in enumerate(texts)
    ]


def _make_json_files(rng: random.Random, sales: list[dict]) -> list[dict]:
    edge_case_lines = [
        *"plain [] [{}] null 3 {} {}{} {},{} {}] {'quantity':1} {\"quantity\":NaN}".split(),
        *'{"quantity":01} {"quantity":1,} {"QUANTITY":1} {"quantity":1e1} {"store_id":7}'.split(),
        *(
            "",
            " \t",
            ' {"quantity": "3"} ',
            '{"quantity":1} trailing',
            '{"store_id":true}',
        ),
        '{"store_id":{"no":[1,null]},"revenue_eur":{"amount":3},"till":{"quantity":2}}',
        '{"transaction_id":"TX\\u00e7\\n\\"","revenue_eur":1.005,"quantity":2.9}',
    ]
    texts = ["", "\ufeff" + "\r\n".join(edge_case_lines)]
    for _ in range(10):
        corrupted_sales = [
            _corrupt_row(rng, SALES, sale) for sale in rng.sample(sales, 8)
        ]
        lines = [
            json.dumps({name: sale[name] for name in SALES.columns})
            for sale in corrupted_sales
        ]
        texts.append("\n".join(rng.choice([line] * 6 + [line[:-5]]) for line in lines))
    return [_make_file_record(rng, number, text) for number, text in enumerate(texts)]


def _make_file_record(rng: random.Random, number: int, text: str) -> dict:
    return {
        "file_id": 1000 - number,
        "file_path": f"landing/{number}",
        "received_at": rng.choice(BOUNDARY_TIMES),
        "file_text": text,
    }
