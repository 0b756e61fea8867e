"""Explicit schemas for all data the library reads or writes. Schema inference is never used."""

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

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by the nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RUN = record(run_ts=TIMESTAMP)

# Feed schemas for flights, airports and airlines. Times are epoch seconds.
POSITION = record(
    id=TEXT,
    position_time=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    ground_speed=INT,
    vertical_speed=INT,
    heading=INT,
    on_ground=INT,
    squawk=TEXT,
    icao_24bit=TEXT,
    aircraft_code=TEXT,
    registration=TEXT,
    airline_iata=TEXT,
    flight_number=TEXT,
    callsign=TEXT,
    origin_airport_iata=TEXT,
    destination_airport_iata=TEXT,
)
TIME_DETAILS = record(
    scheduled=record(departure=LONG, arrival=LONG),
    actual=record(departure=LONG, arrival=LONG),
)
DETAIL = record(
    id=TEXT,
    airline_iata=TEXT,
    aircraft_model=TEXT,
    registration=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    origin_airport_iata=TEXT,
    origin_airport_country_code=TEXT,
    origin_airport_country_name=TEXT,
    origin_airport_latitude=DOUBLE,
    origin_airport_longitude=DOUBLE,
    destination_airport_iata=TEXT,
    destination_airport_country_code=TEXT,
    destination_airport_country_name=TEXT,
    destination_airport_latitude=DOUBLE,
    destination_airport_longitude=DOUBLE,
    time_details=TIME_DETAILS,
    trail=ArrayType(record(ts=LONG, lat=DOUBLE, lng=DOUBLE, alt=INT)),
)
AIRPORT = record(
    latitude=TEXT,
    longitude=TEXT,
    altitude=TEXT,
    name=TEXT,
    icao=TEXT,
    iata=TEXT,
    country=TEXT,
)
AIRLINE = record(code=TEXT, name=TEXT, icao=TEXT)

# Cleaned flight schema, used as input by the seven result queries.
ENHANCED = record(
    id=TEXT,
    airline_iata=TEXT,
    origin_airport_country_code=TEXT,
    destination_airport_country_code=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    destination_airport_latitude=DOUBLE,
    destination_airport_longitude=DOUBLE,
    aircraft_manufacturer=TEXT,
    aircraft_model=TEXT,
    registration=TEXT,
    time_details=TIME_DETAILS,
    origin_airport_iata=TEXT,
    destination_airport_iata=TEXT,
    origin_airport_country_name=TEXT,
    destination_airport_country_name=TEXT,
    origin_continent=TEXT,
    destination_continent=TEXT,
    estimated_flight_duration=LONG,
    aircraft_country=TEXT,
)

# Input table schemas, keyed by table name in the input directory.
INPUT_TABLES = {
    "flights": record(POSITION, RUN),
    "flights_detailed": record(DETAIL, RUN),
    "airports": AIRPORT,
    "airlines": AIRLINE,
    "countries": record(country=TEXT, alpha2=TEXT, continent=TEXT),
    "registration_prefixes": record(prefix=TEXT, nation=TEXT),
    "landed_flights": record(line_id=LONG, run_ts=TIMESTAMP, body=TEXT),
    "landed_details": record(
        response_id=LONG,
        flight_id=TEXT,
        run_ts=TIMESTAMP,
        attempt=INT,
        outcome=TEXT,
        body=TEXT,
    ),
    "landed_directories": record(entry_id=LONG, run_ts=TIMESTAMP, feed=TEXT, body=TEXT),
}
