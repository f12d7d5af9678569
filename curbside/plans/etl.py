"""Main batch ETL job: build the three summary tables from the three raw sources."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.money import exact_sum_of
from curbside.operators import summaries
from curbside.operators.trips import clean_booked_trips, clean_yellow_trips
from curbside.operators.weather_files import (
    DATED_WEATHER_SQL,
    select_dated_weather,
    parse_weather_files,
)
from curbside.plans import datasets
from curbside.plans.importing import build_raw_lake
from curbside.sources.lake import Lake
from curbside.sources.snapshots import load
from curbside.sources.tables import StoredTable
from curbside.workspace import checkpoint_dataframe, run_concurrently

log = logging.getLogger(__name__)

Stages = dict[str, DataFrame]

PREVIEW_ROWS = {
    "booked_raw": 3,
    "booked_daily": 20,
    "weather_raw": 20,
    "weather_clean": 20,
    "joined": 20,
}

# Spark error conditions that indicate an unreadable source. Any other error fails the job.
_READ_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|FAILED_READ_FILE|CONFLICTING_DIRECTORY_STRUCTURES)"
)


@dataclass(frozen=True)
class EtlReport:
    """Result of an ETL run: tables written, row counts per stage and source read errors."""

    written: list[str]
    stage_counts: dict[str, int]
    source_errors: dict[str, str]


def run_etl(lake: Lake, preview: bool = False) -> EtlReport:
    """Rebuild the summary tables without modifying the raw sources.

    Meter records are required. If the booked or weather directory is missing or contains an
    unreadable file, the full error is logged and reported, the joined table is left unchanged,
    and both yellow tables are still written.
    """
    source_errors: dict[str, str] = {}
    yellow_df = lake.yellow.read()

    def rebuild_joined_table() -> dict[str, int]:
        booked_dfs, weather_dfs = run_concurrently(
            lake.spark,
            lambda: _read_optional_source(
                "booked", lambda: booked_stages(lake.booked.read()), source_errors
            ),
            lambda: _read_optional_source(
                "weather",
                lambda: build_weather_stages(lake.weather.read()),
                source_errors,
            ),
        )
        stages = with_joined_stage(booked_dfs | weather_dfs)
        describe_stages(stages, preview)
        if "joined" in stages:
            lake.trips_with_weather.replace(stages["joined"])
        return dict(count_stages({"yellow_raw": yellow_df, **stages}).collect())

    _, stage_counts = run_concurrently(
        lake.spark, lambda: rebuild_yellow_tables(lake, yellow_df), rebuild_joined_table
    )
    written_tables = (lake.daily, lake.hourly) if source_errors else lake.summary_tables
    report = EtlReport(
        [table.name for table in written_tables], stage_counts, source_errors
    )
    log.info("rebuilt %s; rows per stage: %s", report.written, report.stage_counts)
    return report


def rebuild_yellow_tables(lake: Lake, raw_df: DataFrame) -> None:
    """Overwrite the daily and hourly tables, reading and deduplicating the records only once."""
    hourly_totals_df = checkpoint_dataframe(
        summaries.aggregate_hourly_totals(clean_yellow_trips(raw_df))
    )
    run_concurrently(
        lake.spark,
        lambda: lake.daily.replace(summaries.yellow_daily(hourly_totals_df)),
        lambda: lake.hourly.replace(summaries.build_yellow_hourly(hourly_totals_df)),
    )


def booked_stages(trips: DataFrame) -> Stages:
    """Return the stages for raw booked trips and their daily metrics.

    The metrics are computed eagerly so that bad input fails before the table is overwritten.
    """
    daily_df = summaries.aggregate_booked_metrics(
        clean_booked_trips(trips), "pickup_date"
    )
    return {"booked_raw": trips, "booked_daily": checkpoint_dataframe(daily_df)}


def build_weather_stages(weather_df: DataFrame) -> Stages:
    """Eagerly read weather records and return the raw stage and a clean stage of dated records."""
    weather_df = checkpoint_dataframe(weather_df)
    return {
        "weather_raw": weather_df,
        "weather_clean": select_dated_weather(weather_df),
    }


def with_joined_stage(stages: Stages) -> Stages:
    """Return ``stages`` with the joined stage added if both join inputs are present."""
    if "booked_daily" not in stages or "weather_clean" not in stages:
        return stages
    joined_df = summaries.with_weather(stages["booked_daily"], stages["weather_clean"])
    return stages | {"joined": joined_df}


def count_stages(stages: Stages) -> DataFrame:
    """Return the row count ``n`` for each ``stage`` in a single query."""
    count_dfs = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("n"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def describe_stages(stages: Stages, preview: bool) -> None:
    """Log the raw stages' schemas and, if ``preview`` is set, the first rows of each stage."""
    for stage, df in stages.items():
        if stage.endswith("_raw"):
            log.info("schema of %s: %s", stage, df.schema.simpleString())
        if preview:
            rows = df.take(PREVIEW_ROWS[stage])
            log.info("first rows of %s:\n%s", stage, "\n".join(map(str, rows)))


def control_totals(table: StoredTable) -> DataFrame:
    """Return one row with a summary table's row count, partition count, total trips and revenue."""
    return table.read().agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(*table.partition_by).alias("partition_count"),
        F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
        F.coalesce(exact_sum_of("total_revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def lake_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raw lake from a snapshot, run the ETL job, and return the output control totals."""
    lake = build_raw_lake(spark, data_dir)
    run_etl(lake)
    return reduce(DataFrame.unionByName, map(control_totals, lake.summary_tables))


def etl_stage_counts(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Dry-run the job on a snapshot and return row counts per stage without writing any tables."""
    booked_dfs = booked_stages(load(spark, data_dir, "booked_trips"))
    weather_dfs = build_weather_stages(
        parse_weather_files(load(spark, data_dir, "weather_files")).drop("body")
    )
    stages = with_joined_stage(booked_dfs | weather_dfs)
    describe_stages(stages, preview)
    return count_stages({"yellow_raw": load(spark, data_dir, "yellow_trips"), **stages})


def _read_optional_source(
    source: str, read: Callable[[], Stages], source_errors: dict[str, str]
) -> Stages:
    """Return a source's stages, or ``{}`` after recording a read failure in ``source_errors``."""
    try:
        return read()
    except (PySparkException, Py4JJavaError) as error:
        if not _READ_ERROR_PATTERN.search(str(error)):
            raise
        log.exception(
            "cannot read the %s source; the joined table is left as it is", source
        )
        source_errors[source] = str(error)
        return {}


_CONTROL_TOTALS_SQL = """
SELECT '{0}' AS table_name, count(*) AS row_count, count(DISTINCT {1}) AS partition_count,
       coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
       coalesce(sum(round(total_revenue * 100)), 0) / 100 AS total_revenue
FROM ({2})
"""

SUMMARY_CONTROL_TOTALS_SQL = " UNION ALL ".join(
    _CONTROL_TOTALS_SQL.format(*table_spec)
    for table_spec in (
        ("yellow_taxi_daily", "pickup_month", datasets.YELLOW_DAILY_SQL),
        ("yellow_taxi_hourly", "pickup_date", datasets.YELLOW_HOURLY_SQL),
        ("rds_trips_with_weather", "pickup_date", datasets.TRIPS_WITH_WEATHER_SQL),
    )
)

STAGE_COUNTS_SQL = f"""
SELECT 'yellow_raw' AS stage, count(*) AS n FROM yellow_trips
UNION ALL SELECT 'booked_raw', count(*) FROM booked_trips
UNION ALL SELECT 'booked_daily', count(*) FROM ({datasets.BOOKED_DAILY_SQL})
UNION ALL SELECT 'weather_raw', count(*) FROM weather_files
UNION ALL SELECT 'weather_clean', count(*) FROM ({DATED_WEATHER_SQL})
UNION ALL SELECT 'joined', count(*) FROM ({datasets.TRIPS_WITH_WEATHER_SQL})
"""
