"""Schemas of the sensor reading, the topic envelope and the serving tables.

Every field of a reading is nullable: devices and producers send partial or
mistyped readings, and decoding keeps whatever fits the declared type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def _floats(*names: str) -> StructType:
    return StructType([StructField(n, FloatType()) for n in names])


ROAD = _strings("street", "district", "city")

ALERT = _strings("type", "description", "severity", "timestamp")

# The 17 top-level fields of a sensor reading, in schema order.
READING_SCHEMA = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField(
            "owner",
            StructType(
                [
                    StructField("name", StringType()),
                    StructField("license_number", StringType()),
                    StructField("contact_info", _strings("phone", "email")),
                ]
            ),
        ),
        StructField("speed_kmph", FloatType()),
        StructField("road", ROAD),
        StructField("timestamp", StringType()),
        StructField("vehicle_size", _floats("length_meters", "width_meters", "height_meters")),
        StructField("vehicle_type", StringType()),
        StructField("vehicle_classification", StringType()),
        StructField("coordinates", _floats("latitude", "longitude")),
        StructField(
            "engine_status",
            StructType(
                [
                    StructField("is_running", BooleanType()),
                    StructField("rpm", IntegerType()),
                    StructField("oil_pressure", StringType()),
                ]
            ),
        ),
        StructField("fuel_level_percentage", IntegerType()),
        StructField("passenger_count", IntegerType()),
        StructField("internal_temperature_celsius", FloatType()),
        StructField(
            "weather_condition",
            StructType(
                [
                    StructField("temperature_celsius", FloatType()),
                    StructField("humidity_percentage", FloatType()),
                    StructField("condition", StringType()),
                ]
            ),
        ),
        StructField(
            "estimated_time_of_arrival",
            StructType([StructField("destination", ROAD), StructField("eta", StringType())]),
        ),
        StructField(
            "traffic_status",
            StructType(
                [
                    StructField("congestion_level", StringType()),
                    StructField("estimated_delay_minutes", IntegerType()),
                ]
            ),
        ),
        StructField("alerts", ArrayType(ALERT)),
    ]
)

READING_FIELDS = [f.name for f in READING_SCHEMA.fields]

# Columns of a topic message as Spark's Kafka source presents them; the file
# topic stores the same columns.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

ENVELOPE_FIELDS = [f.name for f in ENVELOPE_SCHEMA.fields]

DEFAULT_TOPIC = "sensor_data"

# Fields of the stored search documents, by index. Counts are integers and
# averages numbers; `hour` is ISO text and is parsed to an instant on read.
TRAFFIC_DOC = StructType(
    [
        StructField("hour", StringType()),
        StructField("district", StringType()),
        StructField("city", StringType()),
        StructField("vehicle_count", LongType()),
        StructField("avg_speed", DoubleType()),
        StructField("id", LongType()),
    ]
)

ALERT_SUMMARY_DOC = StructType(
    [
        StructField("type", StringType()),
        StructField("severity", StringType()),
        StructField("alert_count", LongType()),
        StructField("descriptions", ArrayType(StringType())),
        StructField("id", LongType()),
    ]
)

METRICS_DOC = StructType(
    [
        StructField("vehicle_type", StringType()),
        StructField("avg_speed", DoubleType()),
        StructField("avg_trip_duration", DoubleType()),
        StructField("total_trips", LongType()),
        StructField("id", LongType()),
    ]
)

# Index names used by the serving store.
METRICS_INDEX = "metrics_index"
TRAFFIC_INDEX = "traffic_df"
ALERTS_INDEX = "alerts_index"

#: The fields that identify a document of each index.
DOCUMENT_KEYS = {
    METRICS_INDEX: ["vehicle_type"],
    TRAFFIC_INDEX: ["hour", "district", "city"],
    ALERTS_INDEX: ["type", "severity"],
}
