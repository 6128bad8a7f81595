"""Tests for CSV and JSON ingestion and CSV export."""

from __future__ import annotations

import json
import os
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_STRINGS
from tests.rows import RECEIVED_AT, STORES_CSV, collect_sorted_rows
from tillhouse.datasets import SALES, STORES
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.deliveries import scan_csv, scan_json
from tillhouse.sources.folders import LandingZone, read_csv, write_csv
from tillhouse.sources.raw import CSV_FILES_SCHEMA


def delivered(spark, text: str):
    return create_local_dataframe(
        spark, [(1, "landing/1", RECEIVED_AT, text, "sales")], CSV_FILES_SCHEMA
    )


@pytest.mark.parametrize("line_breaks", ["\r\n", ""])
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, line_breaks):
    rng = random.Random(5)
    alphabet = '"",,\\\t #a\x00\ufeff😀' + line_breaks
    # Generate synthetic strings to fuzz the CSV writer and reader.
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(5000)]
    texts += EDGE_CASE_STRINGS if line_breaks else []
    rows = [(text or None, number, text or None) for number, text in enumerate(texts)]
    df = create_local_dataframe(
        spark, rows, "first string, number int, last string"
    ).repartition(3)
    write_csv(df.limit(5), str(tmp_path / "export"))
    write_csv(df, str(tmp_path / "export"))
    assert set(
        collect_sorted_rows(read_csv(spark, str(tmp_path / "export"), df.schema))
    ) == set(rows)


def test_csv_export_uses_standard_formatting(spark, tmp_path):
    row = (date(2024, 1, 5), Decimal("2.5"), None, 'a "b", c')
    df = create_local_dataframe(
        spark, [row], "day date, amount decimal(12,2), nothing string, note string"
    )
    write_csv(df, str(tmp_path / "export"))
    (part_file,) = (tmp_path / "export").glob("*.csv")
    assert (
        part_file.read_text()
        == 'day,amount,nothing,note\n2024-01-05,2.50,,"a ""b"", c"\n'
    )


@pytest.fixture
def stores_folder(tmp_path):
    (tmp_path / "stores").mkdir()
    return tmp_path / "stores"


def test_missing_received_at_falls_back_to_file_mtime(spark, tmp_path, stores_folder):
    text = STORES_CSV.replace("floor_area_m2", "m2")
    (stores_folder / "all.csv").write_text(text, newline="\r\n")
    os.utime(stores_folder / "all.csv", (0, 1_720_000_000))
    df = LandingZone(str(tmp_path), renames={"m2": "floor_area_m2"}).read(spark, STORES)
    assert collect_sorted_rows(df, "floor_area_m2", "received_at")[0] == (
        "3000",
        "2024-07-03 09:46:40",
    )


def test_unparseable_received_at_falls_back_to_file_mtime(
    spark, tmp_path, stores_folder
):
    (stores_folder / "all.CSV").write_text(
        "store_id,received_at\nST001,soon\nST002,2024-01-02\n"
    )
    os.utime(stores_folder / "all.CSV", (0, 1_720_000_000))
    df = LandingZone(str(tmp_path)).read(spark, STORES)
    assert collect_sorted_rows(df, "received_at") == [
        ("2024-01-02",),
        ("2024-07-03 09:46:40",),
    ]


def test_large_landing_file_is_split_when_multiline_file_is_present(
    spark, tmp_path, stores_folder, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    lines = "".join(f'ST{number},"a, ""b"""\n' for number in range(10_000))
    (stores_folder / "large.csv").write_text(f"store_id,city\n{lines}")
    (stores_folder / "two lines.csv").write_text('store_id,city\nST,"Port\nBirch"\n')
    rows = collect_sorted_rows(
        LandingZone(str(tmp_path)).read(spark, STORES), "city", F.spark_partition_id()
    )
    assert [city for city, _ in rows] == ["Port\nBirch", *['a, "b"'] * 10_000]
    assert len({partition_id for _, partition_id in rows}) >= 8


def test_reads_json_landing_files(spark, tmp_path, stores_folder):
    line = '{"store_id": "ST001", "m2": 450, "received_at": "2024-01-02T03:04:05"}'
    (stores_folder / "all.json").write_text(line)
    df = LandingZone(str(tmp_path), "json", renames={"m2": "floor_area_m2"}).read(
        spark, STORES
    )
    received_at = df.received_at.cast("timestamp_ntz")
    assert collect_sorted_rows(
        df, "store_id", "city", "floor_area_m2", received_at
    ) == [("ST001", None, "450", datetime(2024, 1, 2, 3, 4, 5))]


def test_landing_files_with_mismatched_headers_raise(spark, tmp_path, stores_folder):
    (stores_folder / "one.csv").write_text("store_id,city\nST001,Alder\n")
    (stores_folder / "two.csv").write_text("city,store_id\nBirch,ST002\n")
    with pytest.raises(Exception, match="header does not conform"):
        LandingZone(str(tmp_path)).read(spark, STORES).collect()


def test_scan_csv_maps_columns_by_file_header(spark):
    lines = [
        "\ufeff",
        'STORE_ID,till,"transaction_id",store_id',
        'ST1,3,"a ""b"", c",ST2',
        "",
        " ST1 ",
        'ST1,3,a"b,ST2',
        ',,"",,',
    ]
    parsed_df = scan_csv(delivered(spark, "\r\n".join(lines)), SALES)
    assert collect_sorted_rows(
        parsed_df, "line_no", "store_id", "transaction_id", "quantity", "malformed"
    ) == [
        (3, "ST1", 'a "b", c', None, False),
        (5, " ST1 ", None, None, True),
        (6, None, None, None, True),
        (7, None, None, None, True),
    ]


def test_scan_csv_does_not_truncate_long_quoted_field(spark):
    text = 'payment_method\n"' + 'x"",' * 200_000 + '"'
    assert collect_sorted_rows(
        scan_csv(delivered(spark, text), SALES), "payment_method"
    ) == [('x",' * 200_000,)]


def test_scan_csv_partitions_large_file_without_losing_rows(spark):
    keys = [f"TX{number:09}" for number in range(100_000)]
    parsed_df = scan_csv(delivered(spark, "\n".join(["transaction_id", *keys])), SALES)
    rows = collect_sorted_rows(
        parsed_df, "line_no", "transaction_id", F.spark_partition_id()
    )
    assert [row[:2] for row in rows] == list(enumerate(keys, start=2))
    assert len({row[2] for row in rows}) >= 8


def test_scan_json_requires_exactly_one_object_per_line(spark):
    lines = [
        '{"quantity": 3, "till": {"quantity": 4}}',
        " ",
        '{"quantity": 3} 1',
        "[{}]",
        "{},{}",
    ]
    parsed_df = scan_json(delivered(spark, "\n".join(lines)), SALES)
    assert collect_sorted_rows(parsed_df, "line_no", "quantity", "malformed") == [
        (1, "3", False),
        (3, None, True),
        (4, None, True),
        (5, None, True),
    ]


def test_scan_json_matches_python_parser_on_corrupt_lines(spark):
    def corrupt_line(line: str) -> str:
        start = rng.randrange(len(line))
        return (
            line[:start]
            + rng.choice('{}[]",:\\\t 0.e-x')
            + line[start + rng.randrange(4) :]
        )

    def parse_with_python(line: str) -> tuple:
        try:
            return (
                json.loads(line, parse_int=str, parse_float=str).get("quantity")
                or None,
                False,
            )
        except (ValueError, AttributeError):
            return None, True

    # Generate synthetic corrupt input by randomly mutating a valid line.
    rng = random.Random(6)
    valid_line = (
        '{"quantity":-1.50,"till":{"no":[3,"a"]},"product_id":"P\\n","store_id":"S1"}'
    )
    lines = [
        rng.choice([corrupt_line, str])(corrupt_line(valid_line)) for _ in range(20_000)
    ]
    parsed_df = scan_json(delivered(spark, "\n".join(lines)), SALES)
    actual = {
        line: tuple(rest)
        for line, *rest in collect_sorted_rows(
            parsed_df, "line", "quantity", "malformed"
        )
    }
    assert [
        (line, actual[line])
        for line in lines
        if actual[line] != parse_with_python(line)
    ] == []


def test_scan_json_preserves_number_formatting(spark):
    line = '{"store_id": 1.50, "revenue_eur": 2.00499999999999999999, "product_id": {"n": 1.5}}'
    parsed_df = scan_json(delivered(spark, line), SALES)
    assert collect_sorted_rows(parsed_df, "store_id", "revenue_eur", "product_id") == [
        ("1.50", "2.00499999999999999999", '{"n":1.5}')
    ]


def test_scan_json_preserves_nested_values(spark):
    line = '{"product_id":{"quantity":3},"store_id":[{"quantity":4}],"quantity":1.50}'
    parsed_df = scan_json(delivered(spark, line), SALES)
    assert collect_sorted_rows(parsed_df, "product_id", "store_id", "quantity") == [
        ('{"quantity":3}', '[{"quantity":4}]', "1.50")
    ]


def test_scan_json_flags_injected_closing_brackets_as_malformed(spark):
    # These malformed lines are synthetic test data.
    lines = [
        '{}],"items":[{"transaction_id":"TX1","revenue_eur":5}',
        '{}],"items":[{},{}',
        "{}]}",
    ]
    parsed_df = scan_json(delivered(spark, "\n".join(lines)), SALES)
    assert (
        collect_sorted_rows(parsed_df, "transaction_id", "malformed")
        == [(None, True)] * 3
    )
