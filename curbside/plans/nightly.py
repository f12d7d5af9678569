"""Orchestrate the nightly pipeline: append, extract, weather, etl, catalog."""

import json
import logging
import traceback
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import dropwhile

from curbside.errors import StepFailed, StepIncomplete
from curbside.functions.clock import to_naive_utc, get_business_date
from curbside.operators.payloads import DEFAULT_CITY
from curbside.plans.etl import EtlReport, run_etl
from curbside.plans.extract import extract_day
from curbside.plans.weather import ingest_weather
from curbside.sources import files
from curbside.sources.lake import Lake
from curbside.sources.operational import TripTable

log = logging.getLogger(__name__)

STEPS = ("append", "extract", "weather", "etl", "catalog")
SUCCEEDED = "succeeded"
INCOMPLETE = "incomplete"
FAILED = "failed"
NOT_RUN = "not_run"


@dataclass(frozen=True)
class StepResult:
    """Result of a pipeline step. ``detail`` holds its report, or the traceback on failure."""

    step: str
    status: str = NOT_RUN
    detail: str | None = None
    ended_at: str | None = None

    def __str__(self) -> str:
        return f"{self.step:9}{self.status:11}{self.detail or ''}".rstrip()


class NightJournal:
    """Step results for one nightly run, persisted in the lake as one JSON file per step attempt."""

    def __init__(self, lake: Lake, run_time: datetime):
        self.spark = lake.spark
        self.path = lake.path(f"state/nights/{to_naive_utc(run_time):%Y-%m-%dT%H%M%S}")

    @classmethod
    def latest(cls, lake: Lake, as_of: datetime) -> "NightJournal":
        """Return the journal of the latest run started at or before ``as_of``, or an empty one."""
        run_dirs = files.glob_paths(lake.spark, lake.path("state/nights/*"))
        start_times = [
            datetime.fromisoformat(run_dir.rpartition("/")[2]) for run_dir in run_dirs
        ]
        return cls(
            lake,
            max(
                (start for start in start_times if start <= to_naive_utc(as_of)),
                default=as_of,
            ),
        )

    def outcomes(self) -> dict[str, StepResult]:
        """Return the latest result of each step, in pipeline order.

        Rerunning a step invalidates the results of downstream steps.
        """
        results = {step: StepResult(step) for step in STEPS}
        for entry_path in self._entries():
            result = StepResult(**json.loads(files.read_text(self.spark, entry_path)))
            results |= {
                step: StepResult(step) for step in STEPS[STEPS.index(result.step) :]
            }
            results[result.step] = result
        return results

    def record(self, step: str, status: str, detail: str) -> None:
        result = StepResult(step, status, detail, datetime.now(UTC).isoformat())
        entry_path = f"{self.path}/{len(self._entries()):04}-{step}.json"
        files.write_text(self.spark, entry_path, json.dumps(asdict(result)))

    def _entries(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self.path}/*.json")


def run_nightly_pipeline(
    lake: Lake,
    run_time: datetime,
    operational_table: TripTable | None = None,
    city: str = DEFAULT_CITY,
) -> dict[str, StepResult]:
    """Run the five pipeline steps in order on the data landed in the lake.

    A failed step is recorded with its traceback and raises ``StepFailed``, so no table is built
    on incomplete data. Rerunning with the same ``run_time`` resumes at that step. Every step is
    idempotent, so a crash between running a step and recording its result is recoverable.

    If the ETL job skips the joined table, it is recorded as incomplete. The pipeline continues
    and then raises ``StepIncomplete``; a rerun repeats the etl and catalog steps.

    ``operational_table`` holds the booked trips and defaults to the lake's own Parquet table.
    """
    trip_table = operational_table or lake.operational
    business_date = get_business_date(run_time)
    step_handlers: dict[str, Callable[[], object]] = {
        "append": lambda: f"{trip_table.append(lake.landed_batches.read())} trips inserted",
        "extract": lambda: extract_day(lake, trip_table.read(), run_time),
        "weather": lambda: ingest_weather(
            lake, lake.landed_payloads.read(), business_date, city
        ),
        "etl": lambda: run_etl(lake),
        "catalog": lake.register_tables,
    }
    journal = NightJournal(lake, run_time)
    previous_results = journal.outcomes()
    for step in dropwhile(
        lambda step: previous_results[step].status == SUCCEEDED, STEPS
    ):
        try:
            report = step_handlers[step]()
        except Exception as error:
            log.exception("step %s of %s failed", step, business_date)
            journal.record(step, FAILED, traceback.format_exc())
            raise StepFailed(step, error) from error
        is_incomplete = isinstance(report, EtlReport) and report.source_errors
        journal.record(step, INCOMPLETE if is_incomplete else SUCCEEDED, str(report))
    results = journal.outcomes()
    for result in results.values():
        if result.status == INCOMPLETE:
            raise StepIncomplete(result.step, result.detail)
    return results
