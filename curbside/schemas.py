"""Schema definitions for the inputs and the three summary tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def record(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``schemas`` followed by ``columns``; repeated names take the last type."""
    field_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


METER_RECORD = record(
    vendor_id=LONG,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=INT,
    trip_distance=DOUBLE,
    rate_code=INT,
    store_and_fwd_flag=TEXT,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    surcharge_amount=DOUBLE,
    total_amount=DOUBLE,
)

TRIP_VALUES = record(
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_type=INT,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
)
BOOKED_TRIP = record(record(trip_id=LONG), TRIP_VALUES, created_at=TIME)
BOOKING_BATCH = record(record(batch_id=LONG, submitted_at=TIME), TRIP_VALUES)
BOOKED_CHANGE = record(
    record(change_id=LONG, changed_at=TIME, is_deleted=BOOLEAN), BOOKED_TRIP
)
STORED_TRIP = record(BOOKED_TRIP, folder_date=DATE)
DAY_FOLDER = record(year=TEXT, month=TEXT, day=TEXT)

LANDED_PAYLOAD = record(fetch_id=LONG, fetched_at=TIME, body=TEXT)
REJECTED_PAYLOAD = record(LANDED_PAYLOAD, problem=TEXT)
PRECIPITATION = record(**{"1h": DOUBLE})
PAYLOAD_BODY = record(
    main=record(temp=DOUBLE, feels_like=DOUBLE, humidity=INT),
    weather=ArrayType(record(main=TEXT, description=TEXT)),
    wind=record(speed=DOUBLE),
    visibility=DOUBLE,
    rain=PRECIPITATION,
    snow=PRECIPITATION,
)
WEATHER_FILE = record(file_path=TEXT, body=TEXT)
WEATHER_RECORD = record(
    date=TEXT,
    timestamp=TEXT,
    city=TEXT,
    temperature_f=DOUBLE,
    feels_like_f=DOUBLE,
    humidity_pct=INT,
    weather_condition=TEXT,
    weather_description=TEXT,
    wind_speed_mph=DOUBLE,
    visibility_meters=INT,
    rain_1h_mm=DOUBLE,
    snow_1h_mm=DOUBLE,
)
DAY_WEATHER = record(
    temperature_f=DOUBLE,
    feels_like_f=DOUBLE,
    humidity_pct=INT,
    weather_condition=TEXT,
    weather_description=TEXT,
    wind_speed_mph=DOUBLE,
    rain_1h_mm=DOUBLE,
    snow_1h_mm=DOUBLE,
)

NIGHTLY_RUN = record(run_id=LONG, started_at=TIME, started_by=TEXT)
ZONE = record(location_id=LONG, borough=TEXT, zone_name=TEXT, service_area=TEXT)

YELLOW_DAILY = record(
    pickup_date=DATE,
    pickup_month=INT,
    total_trips=LONG,
    avg_distance_miles=DOUBLE,
    avg_fare=DOUBLE,
    total_revenue=DOUBLE,
    avg_duration_mins=DOUBLE,
)
YELLOW_HOURLY = record(
    pickup_date=DATE,
    pickup_hour=INT,
    total_trips=LONG,
    avg_fare=DOUBLE,
    total_revenue=DOUBLE,
)
BOOKED_DAILY = record(
    pickup_date=DATE,
    total_trips=LONG,
    avg_distance_miles=DOUBLE,
    avg_fare=DOUBLE,
    avg_tip=DOUBLE,
    total_revenue=DOUBLE,
    avg_duration_mins=DOUBLE,
)
TRIPS_WITH_WEATHER = record(BOOKED_DAILY, DAY_WEATHER)
