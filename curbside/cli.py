"""Build, keep up and query a lake of cab trips and weather."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from curbside import commands
from curbside.errors import ReconciliationError, SchemaError, StepFailed
from curbside.operators.payloads import DEFAULT_CITY
from curbside.queries import QUERIES
from curbside.session import build_session
from curbside.sources.lake import DEFAULT_DATABASE, Lake

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, which a scheduler can alert on."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:30}{query.__doc__}" for name, query in QUERIES.items()))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    spark = spark or build_session(args.local_cores, dict(args.conf))
    try:
        if args.command == "query":
            result = QUERIES[args.name](spark, args.snapshot)
        else:
            result = args.run(Lake(spark, args.lake, args.database), args)
    except (StepFailed, SchemaError, ReconciliationError) as failure:
        log.error("%s", failure)
        return 1
    _output_result(result, args)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; the help of each is the docstring of its function."""
    parser = argparse.ArgumentParser(prog="curbside", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting that overrides Curbside's own",
    )
    parser.add_argument(
        "--output", help="write the resulting rows to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="else print so many of them"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time of the run, in UTC unless it names a zone (default: now)",
    )
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "--jdbc-url", help="the operational database (default: a lake table)"
    )
    database.add_argument("--jdbc-table", default="taxi_trips")
    database.add_argument("--jdbc-connections", type=int, default=8)
    located = argparse.ArgumentParser(add_help=False)
    located.add_argument(
        "--city", default=DEFAULT_CITY, help="the city of the weather records"
    )

    def on_lake(run: commands.Command, *parents: argparse.ArgumentParser):
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        command.add_argument("lake", help="the root folder of the lake")
        command.add_argument(
            "--database", default=DEFAULT_DATABASE, help="its SQL database"
        )
        command.set_defaults(run=run)
        return command

    on_lake(commands.init).add_argument("snapshot")
    on_lake(commands.nightly, timed, database, located)
    on_lake(commands.status, timed)
    on_lake(commands.append, database)
    on_lake(commands.extract, timed, database)
    on_lake(commands.land_weather).add_argument("folder")
    on_lake(commands.weather, located).add_argument("--day", type=date.fromisoformat)
    on_lake(commands.etl).add_argument(
        "--preview", action="store_true", help="log sample rows"
    )
    on_lake(commands.catalog)
    on_lake(commands.report).add_argument("name", choices=commands.REPORTS)
    on_lake(commands.sql).add_argument("statement")
    on_lake(commands.backfill, database)
    on_lake(commands.extract_new, timed, database)
    on_lake(commands.repair_days, database)
    on_lake(commands.repair_weather)
    on_lake(commands.merge_delivery).add_argument("delivery")
    on_lake(commands.apply_changes, database)
    on_lake(commands.compact)
    stream = on_lake(commands.stream, database)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch this often, as in '1 minute'"
    )

    subparsers.add_parser("list", help="List the queries and what each is for.")
    query = subparsers.add_parser(
        "query", help="Run one of the queries on a snapshot folder."
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("snapshot")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _output_result(result: object, args: argparse.Namespace) -> None:
    if not isinstance(result, DataFrame):
        print(*(result if isinstance(result, list) else [result]), sep="\n")
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
