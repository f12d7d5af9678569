"""Handlers for the CLI commands that operate on a data lake."""

import os
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbside.operators.weather_files import deduplicate_weather_by_day
from curbside.plans import deliveries, reports
from curbside.plans import extract as extracts
from curbside.plans import weather as weather_jobs
from curbside.plans.corrections import TripReplica
from curbside.plans.dashboard import refresh_dashboard
from curbside.plans.etl import EtlReport, run_etl
from curbside.plans.importing import import_snapshot
from curbside.plans.nightly import NightJournal, StepResult, run_nightly_pipeline
from curbside.plans.run_history import IncrementalExtract
from curbside.sources.database import JdbcTripTable
from curbside.sources.lake import Lake
from curbside.sources.operational import TripTable
from curbside.sources.payload_files import read_payload_files
from curbside.streaming import ingest, weather_demand, zone_demand
from curbside.streaming.daily_totals import LiveDailyTotals
from curbside.streaming.runner import read_landing_stream, run_available_now
from curbside.workspace import materialize

Command = Callable[[Lake, Namespace], object]

# Maps environment variables to JDBC connection properties. Reading credentials from the
# environment keeps them out of process listings.
DATABASE_ENV_VARS = {"CURBSIDE_DB_USER": "user", "CURBSIDE_DB_PASSWORD": "password"}

REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "top-days": reports.busiest_days,
    "top-hours": reports.busiest_hours,
    "months": reports.compare_months,
    "dashboard": lambda lake: refresh_dashboard(lake, lake.weather.read_files()),
}

STREAMS: dict[str, Callable[[Lake, TripTable], DataStreamWriter]] = {
    "yellow-hourly": lambda lake, _: ingest.maintain_hourly_table(
        lake, read_landing_stream(lake.landed_records)
    ),
    "booked-to-lake": lambda lake, _: ingest.ingest_booked_trips(
        lake, read_landing_stream(lake.landed_trips)
    ),
    "weather": lambda lake, _: ingest.maintain_current_weather(
        lake, read_landing_stream(lake.landed_payloads)
    ),
    "daily-demand": lambda lake, _: weather_demand.maintain_daily_demand(
        lake,
        read_landing_stream(lake.landed_trips),
        materialize(deduplicate_weather_by_day(lake.weather.read_files())),
    ),
    "hourly-demand": lambda lake, _: weather_demand.maintain_hourly_demand(
        lake,
        read_landing_stream(lake.landed_trips),
        read_landing_stream(lake.landed_payloads),
    ),
    "daily-totals": lambda lake, trip_table: LiveDailyTotals(lake).follow(
        trip_table.read(), read_landing_stream(lake.landed_changes)
    ),
    "sliding-demand": lambda lake, _: zone_demand.maintain_sliding_demand(
        lake, read_landing_stream(lake.landed_trips)
    ),
    "busy-spells": lambda lake, _: zone_demand.ZoneSessions(lake).follow(
        read_landing_stream(lake.landed_trips)
    ),
}


def init(lake: Lake, args: Namespace) -> str:
    """Initialize a new lake from a snapshot directory."""
    import_snapshot(lake, args.snapshot)
    return f"imported {args.snapshot} into {lake.root}"


def nightly(lake: Lake, args: Namespace) -> list[StepResult]:
    """Run append, extract, weather, etl and catalog; reuse the run time to resume a failed run."""
    return list(
        run_nightly_pipeline(
            lake, args.run_time, _get_operational_table(lake, args), args.city
        ).values()
    )


def status(lake: Lake, args: Namespace) -> list[StepResult]:
    """Show each step's status for the latest nightly run started at or before the run time."""
    return list(NightJournal.latest(lake, args.run_time).outcomes().values())


def append(lake: Lake, args: Namespace) -> str:
    """Insert the landed booking batches that are not yet in the operational table."""
    return f"{_get_operational_table(lake, args).append(lake.landed_batches.read())} trips inserted"


def extract(lake: Lake, args: Namespace) -> extracts.ExtractReport:
    """Extract the run's business date from the operational table into its daily partition."""
    return extracts.extract_day(
        lake, _get_operational_table(lake, args).read(), args.run_time
    )


def land_weather(lake: Lake, args: Namespace) -> str:
    """Load saved weather API responses (one JSON file per call), skipping any already landed."""
    lake.landed_payloads.append_missing(
        read_payload_files(lake.spark, args.folder), "fetch_id"
    )
    return f"landed {args.folder} in {lake.landed_payloads.path}"


def weather(lake: Lake, args: Namespace) -> weather_jobs.WeatherReport:
    """Ingest landed weather payloads as one record per business date, optionally for one day."""
    return weather_jobs.ingest_weather(
        lake, lake.landed_payloads.read(), args.day, args.city
    )


def etl(lake: Lake, args: Namespace) -> EtlReport:
    """Rebuild the three summary tables from the raw layer."""
    return run_etl(lake, args.preview)


def catalog(lake: Lake, _: Namespace) -> list[str]:
    """Register every table under processed/ and its partitions in the SQL catalog."""
    return lake.register_tables()


def report(lake: Lake, args: Namespace) -> DataFrame:
    """Run a predefined report against the summary tables."""
    lake.register_tables()
    return REPORTS[args.name](lake)


def sql(lake: Lake, args: Namespace) -> DataFrame:
    """Run a SQL statement against the tables under processed/."""
    lake.register_tables()
    lake.spark.catalog.setCurrentDatabase(lake.catalog.database)
    return lake.spark.sql(args.statement)


def backfill(lake: Lake, args: Namespace) -> DataFrame:
    """Export the full operational table into daily partitions and verify them."""
    return extracts.backfill(lake, _get_operational_table(lake, args).read_whole())


def extract_new(lake: Lake, args: Namespace) -> DataFrame:
    """Append trips created since the last run to their daily partitions, however late they are."""
    return IncrementalExtract(lake).run(
        _get_operational_table(lake, args).read(), args.run_time
    )


def repair_days(lake: Lake, args: Namespace) -> DataFrame:
    """Re-extract only the daily partitions that differ from the operational table."""
    return extracts.repair_days(lake, _get_operational_table(lake, args).read_whole())


def repair_weather(lake: Lake, _: Namespace) -> DataFrame:
    """Backfill weather in the joined table from landed payloads for days with no weather file."""
    return weather_jobs.repair_weather(
        lake, lake.weather.read(), lake.landed_payloads.read()
    )


def merge_delivery(lake: Lake, args: Namespace) -> DataFrame:
    """Merge a Parquet delivery of new, late and resent meter records into both yellow tables."""
    return deliveries.merge_delivery(lake, lake.spark.read.parquet(args.delivery))


def apply_changes(lake: Lake, args: Namespace) -> str:
    """Apply the landed change log to the lake's replica of the operational table."""
    replica = TripReplica(lake)
    if not replica.is_started():
        replica.replace(_get_operational_table(lake, args).read())
    return f"{replica.apply(lake.landed_changes.read())} trips changed in {replica.table.path}"


def compact(lake: Lake, _: Namespace) -> DataFrame:
    """Compact the small daily files of booked trips into monthly partitions."""
    return lake.booked.archive.compact()


def stream(lake: Lake, args: Namespace) -> str:
    """Run a streaming job on the landing directories, until caught up or indefinitely."""
    writer = STREAMS[args.name](lake, _get_operational_table(lake, args))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)
    return f"{args.name} has stopped"


def _get_operational_table(lake: Lake, args: Namespace) -> TripTable:
    if not args.jdbc_url:
        return lake.operational
    properties = {
        property_name: os.environ[env_var]
        for env_var, property_name in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcTripTable(
        lake.spark, args.jdbc_url, args.jdbc_table, properties, args.jdbc_connections
    )
