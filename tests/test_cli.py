"""End-to-end CLI tests, from the initial load to analytics queries."""

from __future__ import annotations

from tests.rows import raw, make_sale
from tests.synthetic import write_synthetic_landing
from tillhouse.cli import main
from tillhouse.datasets import SALES, STORES
from tillhouse.sources import inbox
from tillhouse.sources.deliveries import filter_first_file_parts, scan_json


def test_refresh_merge_stream_query_and_rollback(spark, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    lakehouse = str(tmp_path / "lakehouse")
    assert main(["health", lakehouse]) == 1
    write_synthetic_landing(spark, landing, stores=10, products=30, sales=5000)
    assert main(["refresh", landing, lakehouse, "--loaded-at", "2025-01-01"]) == 0

    sales_inbox = tmp_path / "inbox" / "sales"
    sales_inbox.mkdir(parents=True)
    (sales_inbox / "a.csv").write_text(
        "revenue_eur,transaction_id,order_date\n2,TX9,2025-01-02\n"
    )
    (sales_inbox / "b.json").write_text(
        '{"transaction_id": "TX000001", "revenue_eur": 1}'
    )
    assert main(["merge", str(tmp_path / "inbox"), lakehouse]) == 0

    for number in (8001, 8002):
        raw(spark, SALES, [make_sale(number)]).write.parquet(
            str(tmp_path / "feed" / str(number))
        )
        assert (
            main(["stream", str(tmp_path / "feed"), lakehouse, "--keep-versions", "0"])
            == 0
        )
    assert main(["health", lakehouse]) == 0

    query = "SELECT count(*) || ' months, ' || sum(transactions) FROM analytics.revenue_by_month"
    assert main(["sql", lakehouse, query]) == 0
    assert "14 months, 5003" in capsys.readouterr().out

    assert main(["roll-back", lakehouse, "2024-06-01", "2024-06-02"]) == 0
    assert main(["dashboard", f"{lakehouse}/gold"]) == 0
    assert "5001.0" in capsys.readouterr().out


def test_carry_propagates_extra_columns_to_silver(spark, tmp_path):
    (tmp_path / "landing" / "stores").mkdir(parents=True)
    (tmp_path / "landing" / "stores" / "a.csv").write_text(
        "store_id,Region\nST001,north\n"
    )
    assert (
        main(
            [
                "carry",
                *(str(tmp_path / name) for name in ("landing", "bronze", "silver")),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "silver" / "stores")).first().region
        == "north"
    )


def test_split_reads_of_large_files_preserve_all_lines(
    spark, tmp_path, monkeypatch, configure
):
    # These files, including their malformed lines, are synthetic test data.
    landing = tmp_path / "landing"
    (landing / "stores").mkdir(parents=True)
    lines = "".join(f"ST{n:03},r{n}\r\n" + "\n" * (n % 7 == 0) for n in range(60))
    (landing / "stores" / "a.csv").write_bytes(
        f"\ufeff\r\nstore_id,Region\r\n{lines}cut".encode()
    )
    (landing / "stores" / "b.csv").write_text(
        "\n" * 300 + "Owner,store_id\nchain,ST100"
    )
    (landing / "stores" / "c.csv").write_text("store_id\nST101\n")
    (landing / "stores" / "d.json").write_text('{"store_id": "ST102"}\n\n' * 30)

    def run_carry(run_name: str) -> list:
        bronze, silver = (
            str(tmp_path / run_name / layer) for layer in ("bronze", "silver")
        )
        assert main(["carry", str(landing), bronze, silver]) == 0
        assert spark.read.parquet(f"{silver}/stores").count() == 62
        return spark.read.parquet(f"{bronze}/stores").orderBy("store_id").collect()

    whole_file_rows = run_carry("whole")
    monkeypatch.setattr(inbox, "LARGEST_FILE_BYTES", 20)
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    assert run_carry("split") == whole_file_rows
    json_files = inbox.Inbox(spark, str(landing)).json_files()
    assert sorted(row.line_no for row in scan_json(json_files, STORES).collect()) == [
        *range(1, 60, 2)
    ]
    assert filter_first_file_parts(json_files).count() == 1


def test_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    assert (
        main(["query", "top_products", small_dir, "--output", str(tmp_path / "top")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
