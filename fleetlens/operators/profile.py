"""Which fields and JSON types payloads really carry, to catch schema drift before fields decode to NULL."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.payload import payload_problem, payload_text

# Python workers get this module by value and need no fleetlens of their own.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = {str: "string", int: "integer", float: "decimal", bool: "boolean", dict: "object", list: "list", type(None): "null"}


def fields_of(text: str) -> set[tuple[str, str]]:
    """Each path in a JSON object with each kind of value found there; ``[]`` stands for the elements of a list."""
    found, waiting = set(), [("", json.loads(text, parse_int=lambda _: 0))]
    while waiting:
        path, value = waiting.pop()
        if path:
            found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Messages, first and last arrival per topic, path and kind of each batch."""
    for rows in batches:
        seen: dict[tuple, list[int]] = {}
        for topic, text, arrival in zip(rows["topic"], rows["text"], rows["arrival"]):
            for path, kind in fields_of(text):
                own = seen.setdefault((topic, path.encode("utf-8", "replace").decode(), kind), [0, arrival, arrival])
                own[0] += 1
                own[1], own[2] = min(own[1], arrival), max(own[2], arrival)
        yield pd.DataFrame([(*key, *own) for key, own in seen.items()], columns=["topic", "path", "kind", "messages", "first", "last"])


def payload_fields(messages: DataFrame) -> DataFrame:
    """``topic, path, kind, messages, first_arrival, last_arrival`` over all payloads that are one JSON object.

    ``path`` names fields from the top down, joined by dots. A message counts
    once for a kind at a path, however many list elements show it. ``integer``
    is a number without fraction or exponent.
    """
    objects = messages.where(payload_problem("value").isNull()).select(
        "topic", payload_text("value").alias("text"), F.unix_micros("timestamp").alias("arrival")
    )
    counted = objects.mapInPandas(_count_fields, "topic string, path string, kind string, messages long, first long, last long")
    return counted.groupBy("topic", "path", "kind").agg(
        F.sum("messages").alias("messages"),
        F.timestamp_micros(F.min("first")).alias("first_arrival"),
        F.timestamp_micros(F.max("last")).alias("last_arrival"),
    )
