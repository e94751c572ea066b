"""Command-line interface: ``python -m airstrata <command> <warehouse> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from airstrata.marts.publish import get_mart_definitions, refresh_marts
from airstrata.models.publish import model_marts
from airstrata.plans import build, flights, next_month, station_files, weather_changes
from airstrata.session import create_session
from airstrata.settings import HOME_AIRPORTS, REPORTING_PERIOD, Period
from airstrata.sources.jdbc import Database
from airstrata.sources.scratch import Scratch
from airstrata.warehouse import Table, Warehouse
from airstrata.warehouse.catalog import register_tables

Command = Callable[[Warehouse, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airstrata").setLevel(logging.INFO)
    options.run(Warehouse(create_session(), options.warehouse), options)


def _init_warehouse(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Create any missing warehouse layers."""
    warehouse.create_layers()
    build.summarize_layers(warehouse).show()


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load source files and rebuild the tables that depend on them."""
    if not (options.flights or options.airports or options.weather):
        raise SystemExit("give at least one of --flights, --airports and --weather")
    settings = build.BuildSettings(
        flight_location=options.flights,
        airport_location=options.airports,
        weather_location=options.weather,
        period=Period(options.first_day, options.last_day),
        origins=options.origins,
        time_zone=options.time_zone,
        legacy_minutes=options.legacy_minutes,
        strict=options.strict,
        flight_months=options.flight_months,
        station_files=options.station_files,
        multiline=options.multiline,
    )
    build.summarize_tables(warehouse, build.build_warehouse(warehouse, settings)).show(
        truncate=False
    )


def _resume_build(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Resume the latest build, skipping tables it has already published."""
    print(*build.resume_build(warehouse), sep="\n")


def _reload_month(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reload one month of flights into staging."""
    flights.reload_month(warehouse, options.month.year, options.month.month)


def _append_month(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append one month of flight files to the raw, staging and fact tables."""
    month = f"{options.month:%Y-%m}"
    with Scratch(warehouse.spark) as scratch:
        next_month.append_flight_month(warehouse, options.flights, month, scratch)


def _append_weather(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append new station files to the raw table, with one commit per file."""
    print(f"added {station_files.append_weather(warehouse, options.weather)} files")


def _retract_weather(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Remove weather data loaded in a time range from the raw, staging and history tables."""
    with Scratch(warehouse.spark) as scratch:
        changes = weather_changes.retract_loads(
            warehouse, options.start, options.end, scratch
        )
        print(f"{changes.count()} versions changed")


def _refresh_marts(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Refresh marts in the dm layer. The flight models score the period's last month."""
    period = Period(options.first_day, options.last_day)
    marts = get_mart_definitions(period, options.origins) | model_marts(
        score_from=period.last.replace(day=1)
    )
    print(*refresh_marts(warehouse, marts, options.names or None), sep="\n")


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Export a warehouse table over JDBC, replacing the target table."""
    df = warehouse.read(options.table)
    max_lengths = {table.name: table.max_lengths for table in build.ALL_TABLES}.get(
        options.table, {}
    )
    target = Table(
        options.target or options.table, dict(df.dtypes), max_lengths=max_lengths
    )
    print(
        f"exported {Database(options.url, options.properties).replace_table(target, df)} rows"
    )


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    register_tables(warehouse)
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)


def _list_superseded_folders(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List folders that are no longer referenced by any table."""
    for layer in warehouse.layers():
        for name in warehouse.table_names(layer):
            for location in warehouse.superseded_locations(name):
                print(location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airstrata")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "warehouse", help="the warehouse's root folder, as any Hadoop URI"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_scope_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--first-day", type=date.fromisoformat, default=REPORTING_PERIOD.first
        )
        subparser.add_argument(
            "--last-day", type=date.fromisoformat, default=REPORTING_PERIOD.last
        )
        subparser.add_argument(
            "--origins", nargs="+", default=HOME_AIRPORTS, metavar="IATA"
        )

    def parse_month(text: str) -> date:
        return datetime.strptime(text, "%Y-%m").date()

    def parse_timestamp(text: str) -> datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)

    def read_properties(path: str) -> dict[str, str]:
        lines = Path(path).read_text().splitlines()
        return dict(line.split("=", 1) for line in lines if "=" in line)

    add_command("init", _init_warehouse)

    build_parser = add_command("build", _build)
    build_parser.add_argument(
        "--flights", help="a folder of files named <prefix>-YYYY-MM.csv"
    )
    build_parser.add_argument(
        "--airports", help="the airport list: a file, or a folder of files"
    )
    build_parser.add_argument("--weather", help="a folder of files named <station>.csv")
    build_parser.add_argument(
        "--station-files", type=read_properties, help="a list of station=file lines"
    )
    build_parser.add_argument(
        "--flight-months", nargs="+", help="load only these, like 2024-03"
    )
    build_parser.add_argument(
        "--multiline", action="store_true", help="allow quoted line breaks"
    )
    add_scope_arguments(build_parser)
    build_parser.add_argument(
        "--time-zone", default="UTC", help="the zone of the flights' clocks"
    )
    build_parser.add_argument(
        "--legacy-minutes", action="store_true", help="store minutes 1-9 as 0"
    )
    build_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad file or row"
    )

    add_command("resume", _resume_build)
    add_command("reload-month", _reload_month).add_argument(
        "month", type=parse_month, help="like 2024-03"
    )

    append_parser = add_command("append-month", _append_month)
    append_parser.add_argument(
        "flights", help="a folder of files named <prefix>-YYYY-MM.csv"
    )
    append_parser.add_argument("month", type=parse_month, help="like 2024-06")
    add_command("append-weather", _append_weather).add_argument(
        "weather", help="a folder of files"
    )

    retract_parser = add_command("retract-weather", _retract_weather)
    retract_parser.add_argument(
        "start", type=parse_timestamp, help="the first load time; UTC unless it says"
    )
    retract_parser.add_argument(
        "end", type=parse_timestamp, help="the first load time that stays"
    )

    marts_parser = add_command("marts", _refresh_marts)
    marts_parser.add_argument("names", nargs="*", help="all marts if none is named")
    add_scope_arguments(marts_parser)

    export_parser = add_command("export", _export)
    export_parser.add_argument("table", help="like dds.completed_flights")
    export_parser.add_argument("url", help="a JDBC URL")
    export_parser.add_argument(
        "--target", help="the table's name in the database, if it differs"
    )
    export_parser.add_argument(
        "--properties",
        type=read_properties,
        default={},
        help="a file of key=value lines",
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    add_command("superseded", _list_superseded_folders)
    return parser
