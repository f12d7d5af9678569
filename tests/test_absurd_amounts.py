"""Tests that audits report arbitrarily large erroneous amounts instead of failing on them."""

import pytest

from curbside.analytics import fares
from curbside.plans import corrections
from curbside.quality import booked_trips, coverage, meter_records, repeats
from tests.rows import booked, make_cancellation, make_meter_record, write_snapshot

# Overflows a 64-bit integer when converted to cents.
EXTREME_AMOUNT = 1e17


@pytest.fixture(scope="module")
def mistyped(tmp_path_factory) -> str:
    tables = {
        "yellow_trips": [
            make_meter_record(total_amount=EXTREME_AMOUNT),
            make_meter_record(total_amount=EXTREME_AMOUNT, store_and_fwd_flag="Y"),
            make_meter_record(total_amount=EXTREME_AMOUNT, passenger_count=0),
            make_meter_record(total_amount=-EXTREME_AMOUNT),
        ],
        "yellow_arrivals": [
            make_meter_record(total_amount=EXTREME_AMOUNT, vendor_id=2)
        ],
        "booked_trips": [
            booked(
                1,
                "2025-02-01",
                fare_amount=EXTREME_AMOUNT,
                tip_amount=EXTREME_AMOUNT,
                total_amount=EXTREME_AMOUNT,
            ),
            *(booked(trip_id) for trip_id in range(2, 14)),
        ],
        "booked_changes": [make_cancellation(1, 1)],
        "zones": [{"location_id": 1}, {"location_id": 2}],
    }
    return write_snapshot(tmp_path_factory.mktemp("mistyped"), tables)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (meter_records.yellow_vendor_quality, "dropped_revenue", [EXTREME_AMOUNT]),
        (meter_records.yellow_reversal_netting, "net_revenue", [EXTREME_AMOUNT]),
        (repeats.yellow_near_copies, "surplus_revenue", [EXTREME_AMOUNT]),
        (repeats.yellow_delivery_preview, "new_revenue", [EXTREME_AMOUNT]),
        (coverage.booked_lake_reconciliation, "missed_amount", [120.0, EXTREME_AMOUNT]),
        (corrections.booked_daily_restatement, "old_revenue", [EXTREME_AMOUNT]),
        (booked_trips.booked_rule_violations, "rule", ["total_mismatch"]),
        (booked_trips.booked_fare_outliers, "fare_amount", [EXTREME_AMOUNT]),
        (fares.payment_tip_mix, "tip_rate", [0.1875, 1.0]),
    ],
)
def test_reports_extreme_amounts(spark, mistyped, query, column, expected):
    assert sorted(row[column] for row in query(spark, mistyped).collect()) == expected
