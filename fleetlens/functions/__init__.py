"""Column functions: time parsing, key ids and payload decoding."""

from fleetlens.functions.keys import key_id, with_key_id
from fleetlens.functions.payload import is_json_value, parse_readings, payload_problem
from fleetlens.functions.time import (
    readable_time,
    seconds_between,
    strict_time,
    utc_date,
    utc_hour,
    utc_text,
)

__all__ = [
    "is_json_value",
    "key_id",
    "parse_readings",
    "payload_problem",
    "readable_time",
    "seconds_between",
    "strict_time",
    "utc_date",
    "utc_hour",
    "utc_text",
    "with_key_id",
]
