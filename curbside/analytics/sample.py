"""Stratified sampling of booked trips for low-cost exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.sampling import draw_stratified_sample
from curbside.operators.trips import clean_booked_trips
from curbside.sources.snapshots import load


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted sample of valid booked trips covering every pickup zone."""
    trips = clean_booked_trips(load(spark, data_dir, "booked_trips")).select(
        "trip_id", "pickup_location_id", "pickup_datetime", "total_amount"
    )
    return draw_stratified_sample(
        trips, "pickup_location_id", "trip_id", downsample_factor, seed
    )
