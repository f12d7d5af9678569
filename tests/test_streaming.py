"""Tests for streaming jobs: crash recovery, checkpoint restarts and late-arriving data."""

import os
import random
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbside.commands import STREAMS
from curbside.plans.datasets import YELLOW_HOURLY_SQL
from curbside.plans.extract import TRIPS_BY_DAY_FOLDER_SQL
from curbside.schemas import BOOKED_TRIP, METER_RECORD
from curbside.sources.lake import Lake
from curbside.sources.meter_folder import MeterFolder
from curbside.sources.snapshots import load
from curbside.sources.tables import StoredTable
from curbside.streaming import daily_totals, ingest, weather_demand, zone_demand
from curbside.streaming.runner import (
    read_landing_stream,
    run_available_now,
    for_each_batch,
    replay_snapshot_table,
)
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.interruptions import INTERRUPT_MESSAGE, stopping
from tests.rows import (
    to_datetime,
    booked,
    make_cancellation,
    make_change,
    make_df,
    make_meter_record,
    make_payload,
    corrupt_files,
    collect_trip_ids,
    write_file,
)


class StreamOutput(NamedTuple):
    read: Callable[[Lake], DataFrame]
    sql: str


STREAM_OUTPUTS = {
    "yellow-hourly": StreamOutput(lambda lake: lake.hourly.read(), YELLOW_HOURLY_SQL),
    "booked-to-lake": StreamOutput(
        lambda lake: lake.booked.read(), TRIPS_BY_DAY_FOLDER_SQL
    ),
    "weather": StreamOutput(
        lambda lake: ingest.current_weather_table(lake).read(),
        ingest.CURRENT_WEATHER_SQL,
    ),
    "daily-demand": StreamOutput(
        lambda lake: weather_demand.daily_demand_table(lake).read().drop("year"),
        weather_demand.DAILY_DEMAND_SQL,
    ),
    "hourly-demand": StreamOutput(
        lambda lake: weather_demand.hourly_demand_table(lake).read().drop("year"),
        weather_demand.HOURLY_DEMAND_SQL,
    ),
    "daily-totals": StreamOutput(
        lambda lake: daily_totals.LiveDailyTotals(lake).read(),
        daily_totals.CORRECTED_DAILY_TOTALS_SQL,
    ),
    "sliding-demand": StreamOutput(
        lambda lake: zone_demand.sliding_demand_table(lake)
        .read()
        .drop("batch_id", "window_date"),
        zone_demand.SLIDING_DEMAND_SQL,
    ),
    "busy-spells": StreamOutput(
        lambda lake: zone_demand.ZoneSessions(lake).read(),
        zone_demand.ZONE_SESSIONS_SQL,
    ),
}


def write_landing_file(landing_table: StoredTable, rows: list[dict]) -> None:
    path = Path(landing_table.path)
    path.mkdir(parents=True, exist_ok=True)
    write_file(
        path / f"{len(list(path.iterdir()))}.parquet", landing_table.schema, rows
    )


def catch_up(lake: Lake, name: str) -> DataFrame:
    run_available_now(STREAMS[name](lake, lake.operational))
    return STREAM_OUTPUTS[name].read(lake)


def simulate_crash_before_commit(lake: Lake, name: str) -> None:
    """Fail the stream after a micro-batch is fully written but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch, batch_id):
            write_batch(batch, batch_id)
            raise RuntimeError(INTERRUPT_MESSAGE)

        return original_foreach_batch(writer, write_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INTERRUPT_MESSAGE
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        catch_up(lake, name)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_retry_and_out_of_order_rows(
    spark, lake, awkward, name
):
    lake.operational.create(load(spark, awkward, "booked_trips"))
    lake.weather.import_files(load(spark, awkward, "weather_files"))
    tables = generate_edge_case_tables()
    feeds = [
        (lake.landed_records, tables["yellow_trips"]),
        (lake.landed_trips, tables["booked_trips"]),
        (lake.landed_changes, tables["booked_changes"]),
        (lake.landed_payloads, tables["weather_payloads"]),
    ]
    for landing_table, rows in feeds:
        random.Random(3).shuffle(rows)
        write_landing_file(landing_table, rows[0::3])
    catch_up(lake, name)
    for landing_table, rows in feeds:
        write_landing_file(landing_table, rows[1::3])
    simulate_crash_before_commit(lake, name)
    for landing_table, rows in feeds:
        write_landing_file(landing_table, rows[2::3])
    assert_matches_sql(
        catch_up(lake, name), awkward, STREAM_OUTPUTS[name].sql, tolerance=1e-12
    )


def test_replay_emits_each_row_exactly_once_across_batches(spark, lake, awkward):
    batches = []
    trips = replay_snapshot_table(spark, awkward, "booked_trips")
    run_available_now(
        for_each_batch(
            lake,
            "ids",
            trips,
            "append",
            lambda df: batches.append(collect_trip_ids(df)),
        )
    )
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == collect_trip_ids(
        load(spark, awkward, "booked_trips")
    )


def test_trip_stream_merges_into_partitions_written_by_nightly_extract(spark, lake):
    lake.booked.replace_days(make_df(spark, BOOKED_TRIP, [booked(1), booked(2)]))
    write_landing_file(lake.landed_trips, [booked(2), booked(3)])
    assert collect_trip_ids(catch_up(lake, "booked-to-lake")) == [1, 2, 3]


def test_late_file_with_old_mtime_is_ingested(lake):
    write_landing_file(lake.landed_trips, [booked(1)])
    catch_up(lake, "booked-to-lake")
    late_file = Path(lake.landed_trips.path, "late.parquet")
    write_file(late_file, BOOKED_TRIP, [booked(2)])
    os.utime(late_file, (0, to_datetime("2020-01-01").timestamp()))
    assert collect_trip_ids(catch_up(lake, "booked-to-lake")) == [1, 2]


def test_late_trip_merges_sessions_across_month_boundary(lake):
    write_landing_file(
        lake.landed_trips,
        [booked(1, "2025-01-31 23:20"), booked(2, "2025-02-01 00:20")],
    )
    assert catch_up(lake, "busy-spells").count() == 2
    write_landing_file(lake.landed_trips, [booked(3, "2025-01-31 23:50")])
    with stopping(StoredTable, "_publish"):
        catch_up(lake, "busy-spells")
    merged_session = (
        1,
        to_datetime("2025-01-31 23:20"),
        to_datetime("2025-02-01 00:20"),
        3,
        30.0,
    )
    assert_same_rows(catch_up(lake, "busy-spells"), [merged_session])


def test_stale_change_is_ignored_after_last_trip_is_cancelled(spark, lake):
    lake.operational.create(make_df(spark, BOOKED_TRIP, [booked(1)]))
    write_landing_file(lake.landed_changes, [make_cancellation(2, 1)])
    simulate_crash_before_commit(lake, "daily-totals")
    write_landing_file(lake.landed_changes, [make_change(1, booked(1, "2025-01-09"))])
    assert catch_up(lake, "daily-totals").isEmpty()


def test_weather_stream_quarantines_invalid_payload_once_and_continues(lake):
    for payloads in (
        [make_payload(1, "2025-01-05 22:00", "cold")],
        [make_payload(2, "2025-01-05 21:00")],
    ):
        write_landing_file(
            lake.landed_payloads,
            payloads + [make_payload(1, "2025-01-05 22:00", "cold")],
        )
        current_weather = catch_up(lake, "weather")
    assert [row.fetch_id for row in current_weather.collect()] == [2]
    assert [row.fetch_id for row in lake.rejected_payloads.read().collect()] == [1]


def test_dedup_lookup_returns_only_duplicates_for_out_of_order_batches(
    spark, lake, monkeypatch
):
    records = [
        make_meter_record(f"2025-01-0{1 + n % 2} 10:{n // 60:02}:{n % 60:02}")
        for n in range(600)
    ]
    lake.yellow.create(make_df(spark, METER_RECORD, records[:100]))
    incoming_records = random.Random(1).sample(records[95:] + records[300:305], 510)
    match_counts = []
    original_lookup = MeterFolder.read_simultaneous

    def lookup_spy(folder, batch):
        match_counts.append(original_lookup(folder, batch).count())
        return original_lookup(folder, batch)

    monkeypatch.setattr(MeterFolder, "read_simultaneous", lookup_spy)
    for offset in range(6):
        write_landing_file(lake.landed_records, incoming_records[offset::6])
    run_available_now(
        ingest.maintain_hourly_table(
            lake, read_landing_stream(lake.landed_records, files_per_batch=1)
        )
    )
    assert len(match_counts) == 6 and sum(match_counts) <= 10
    assert_same_rows(
        lake.hourly.read().select("total_trips", "total_revenue"), [(300, 3000.0)] * 2
    )


@pytest.mark.parametrize("name", ["hourly-demand", "sliding-demand"])
def test_demand_stream_has_no_stateful_operators(lake, name):
    write_landing_file(lake.landed_trips, [booked(1)])
    write_landing_file(lake.landed_payloads, [make_payload(1, "2025-01-05 10:00")])
    assert not run_available_now(
        STREAMS[name](lake, lake.operational)
    ).lastProgress.stateOperators


def test_corrections_read_only_affected_id_range_partitions(spark, lake):
    live_totals = daily_totals.LiveDailyTotals(lake, ids_per_range=10)
    write_landing_file(
        lake.landed_changes, [make_cancellation(1, 5), make_cancellation(2, 25)]
    )
    snapshot = make_df(spark, BOOKED_TRIP, [booked(5), booked(15), booked(25)])
    job = live_totals.follow(snapshot, read_landing_stream(lake.landed_changes))
    corrupt_files(lake.path("state/booked_trip_shares/id_range=1"))
    run_available_now(job)
    assert live_totals.read().first().total_trips == 1
