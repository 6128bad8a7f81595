"""CLI entry point for schedulers and ``spark-submit``. The Spark config selects the cluster."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import SALES
from tillhouse.governance.catalog import list_tables, register_catalog, run_query
from tillhouse.marts.serving import serve_dashboard
from tillhouse.plans.extras import load_with_extras
from tillhouse.plans.layers import Lakehouse
from tillhouse.plans.nightly import run_inbox
from tillhouse.plans.refresh import STAGES, refresh
from tillhouse.plans.rollback import roll_back_load
from tillhouse.quality.health import summarise_health, check_table_health
from tillhouse.registry import discover_queries
from tillhouse.sources.folders import LandingZone
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.retention import RetentionPolicy
from tillhouse.sources.tables import Table
from tillhouse.streaming.feeds import run_available_now, read_feed
from tillhouse.streaming.layers import maintain_gold

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillhouse {options.command}").getOrCreate()
    return options.run(spark, options) or 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build bronze, silver and gold from a landing zone."""
    lake = Lakehouse.at(spark, options.lakehouse)
    landing = LandingZone(
        options.landing,
        options.format,
        infer_types=options.infer_types,
        renames=dict(options.rename or []),
    )
    refresh(landing, lake, options.stage or STAGES, options.loaded_at, options.run_id)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load pending CSV and JSON files through all layers; list those that were not loaded."""
    _output_result(run_inbox(options.inbox, Lakehouse.at(spark, options.lakehouse)))


def _load_with_schema_evolution(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    """Build bronze and silver from CSV files, including columns added upstream."""
    lake = Lakehouse(spark, options.bronze, options.silver, gold_dir="")
    load_with_extras(Inbox(spark, options.landing).csv_files(), lake)


def _roll_back(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back the sales received from the start time up to the end time, in UTC."""
    time_range = map(datetime.fromisoformat, (options.start, options.end))
    roll_back_load(Lakehouse.at(spark, options.lakehouse), *time_range)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the raw sales Parquet files added to a feed since the last run."""
    retention = (
        None
        if options.keep_versions is None
        else RetentionPolicy(options.keep_versions)
    )
    lake = Lakehouse.at(spark, options.lakehouse, retention=retention)
    job = maintain_gold(
        read_feed(spark, options.feed, SALES.raw_schema), lake, options.name
    )
    run_available_now(job, f"{options.lakehouse}/_checkpoints/{options.name}")


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute the five dashboard panels from the stored gold marts."""
    _output_result(serve_dashboard(spark, options.gold), options.output)


def _check_health(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check all ten tables; exit with 1 if one is missing or unreadable."""
    checks = check_table_health(spark, Lakehouse.at(spark, options.lakehouse).tables())
    summary = summarise_health(checks)
    _output_result(checks)
    _output_result(summary)
    return 0 if summary.filter("NOT healthy").isEmpty() else 1


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the silver and gold tables in the catalog and list them."""
    register_catalog(Lakehouse.at(spark, options.lakehouse))
    _output_result(list_tables(spark))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against the registered tables."""
    register_catalog(Lakehouse.at(spark, options.lakehouse))
    _output_result(run_query(spark, options.text), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query against a data folder."""
    _output_result(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def _output_result(result: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        Table(result.sparkSession, output_path).overwrite(result)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    rebuild = add_command("refresh", _refresh, "landing", "lakehouse")
    rebuild.add_argument("--format", choices=["csv", "json"], default="csv")
    rebuild.add_argument(
        "--infer-types", action="store_true", help="default: bronze is text"
    )
    rebuild.add_argument(
        "--rename", nargs=2, metavar=("THEIRS", "OURS"), action="append"
    )
    rebuild.add_argument(
        "--stage", choices=STAGES, action="append", help="default: all stages"
    )
    rebuild.add_argument(
        "--loaded-at", type=datetime.fromisoformat, help="default: now"
    )
    rebuild.add_argument(
        "--run-id", help="restart under the same id to skip finished stages"
    )

    add_command("merge", _merge, "inbox", "lakehouse")
    add_command("carry", _load_with_schema_evolution, "landing", "bronze", "silver")
    add_command("roll-back", _roll_back, "lakehouse", "start", "end")
    stream = add_command("stream", _stream, "feed", "lakehouse")
    stream.add_argument(
        "--name", default="sales", help="tells the feeds of one lakehouse apart"
    )
    stream.add_argument(
        "--keep-versions", type=int, help="of what this run replaces; default: all"
    )
    add_command("health", _check_health, "lakehouse")
    add_command("register", _register, "lakehouse")

    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir")
    sql = add_command("sql", _sql, "lakehouse", "text")
    for subparser in (sql, query, add_command("dashboard", _dashboard, "gold")):
        subparser.add_argument(
            "--output", help="store the whole result here instead of showing it"
        )
    return parser
