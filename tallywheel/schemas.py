"""Raw table schemas and shared column names."""

from __future__ import annotations

TIME = "datetime"
DEMAND = "total_count"
LOCATION = "location_id"
SOURCE = "trip_source"

# Maps each ``trip_source`` value to its raw table.
TRIP_TABLES = {"registered": "registered_trips", "direct": "direct_trips"}

TRIP_STATE = {TIME: "timestamp_ntz", "user_id": "bigint", LOCATION: "bigint"}
TRIPS = {"id": "bigint", **TRIP_STATE}
TRIP_UPDATES = {
    "update_id": "bigint",
    "data_version": "int",
    SOURCE: "string",
    "trip_id": "bigint",
    **TRIP_STATE,
}

WEATHER_READINGS = (
    "temperature_c",
    "perceived_temperature_c",
    "humidity",
    "windspeed_kmh",
)
WEATHER = {
    "id": "bigint",
    TIME: "timestamp_ntz",
    "conditions": "string",
    **dict.fromkeys(WEATHER_READINGS, "double"),
}
HOLIDAYS = {"id": "bigint", "holiday_date": "date", "holiday": "string"}

PREDICTION_REQUESTS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "target_time": "timestamp_ntz",
    "conditions": "string",
    "is_holiday": "boolean",
    "lag_1h": "double",
    "lag_168h": "double",
}

PASSENGERS = {
    "sex": "int",
    "age": "double",
    "family_size": "int",
    "fare": "double",
    "first_class": "int",
    "second_class": "int",
    "third_class": "int",
    "survived": "int",
}

RAW_FILES = {"file_id": "bigint", "file_kind": "string", "csv_text": "string"}

RAW_TABLES = {
    "registered_trips": TRIPS,
    "direct_trips": TRIPS,
    "trip_updates": TRIP_UPDATES,
    "weather": WEATHER,
    "holidays": HOLIDAYS,
    "prediction_requests": PREDICTION_REQUESTS,
    "passengers": PASSENGERS,
    "raw_files": RAW_FILES,
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
