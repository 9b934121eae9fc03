"""Vehicles on their way: legs between places, fastest routes, and announced arrivals against real ones.

Both jobs look along one vehicle's readings in time. Readings are cut into
time buckets, and those near a border are given to the next bucket as well,
so a vehicle that sends a large share of all readings is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import readable_time, seconds_between
from fleetlens.workspace import ensure_checkpoint_dir

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000  # microseconds


def _timed_places(clean: DataFrame, *more: Column | str) -> DataFrame:
    """Readings with a vehicle and a readable time: ``vehicle_id, timestamp, _us, district, city`` and ``more``."""
    return clean.select(
        "vehicle_id",
        "timestamp",
        F.unix_micros(readable_time("timestamp")).alias("_us"),
        F.col("road.district").alias("district"),
        F.col("road.city").alias("city"),
        *more,
    ).where("vehicle_id IS NOT NULL AND _us IS NOT NULL")


def leg_times(clean: DataFrame, max_gap_minutes: float = 180) -> DataFrame:
    """Mean minutes from one place to the next, as vehicles showed them, per direction.

    A leg lies between two neighbouring readings of a vehicle in different
    places (district and city) at most ``max_gap_minutes`` apart; readings
    without a whole place are passed over. Returns ``from_district,
    from_city, district, city, minutes``.
    """
    gap = int(max_gap_minutes * MINUTE)
    width = max(DAY, gap)
    seen = _timed_places(clean).dropna(subset=["district", "city"]).withColumn("_own", F.floor(F.col("_us") / width))
    reaches_next = (F.col("_own") + 1) * width - F.col("_us") <= gap
    buckets = F.when(reaches_next, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))
    along = Window.partitionBy("vehicle_id", "_bucket").orderBy("_us", "timestamp")
    steps = seen.withColumn("_bucket", F.explode(buckets)).withColumn("_from", F.lag(F.struct("_us", "district", "city")).over(along))
    moved = (F.col("_from.district") != F.col("district")) | (F.col("_from.city") != F.col("city"))
    legs = steps.where((F.col("_bucket") == F.col("_own")) & moved & (F.col("_us") - F.col("_from._us") <= gap))
    return legs.groupBy(
        F.col("_from.district").alias("from_district"), F.col("_from.city").alias("from_city"), "district", "city"
    ).agg(F.avg((F.col("_us") - F.col("_from._us")) / MINUTE).alias("minutes"))


def fastest_routes(legs: DataFrame, start: DataFrame) -> DataFrame:
    """The fastest way from ``start`` (``district, city``) to every place that ``legs`` reach.

    Returns ``district, city, minutes, previous_district, previous_city``; the
    start has 0 minutes and no previous place. In each round the places that
    became nearer pass their time on along their legs, until none does. There
    are as many rounds as the longest fastest route has legs.
    """
    ensure_checkpoint_dir(legs.sparkSession)
    place = ["district", "city"]
    legs = legs.select("from_district", "from_city", *place, F.col("minutes").alias("leg")).checkpoint()
    none = F.lit(None).cast("string")
    best = start.distinct().select(*place, F.lit(0.0).alias("minutes"), none.alias("previous_district"), none.alias("previous_city")).checkpoint()
    nearer = best
    while not nearer.isEmpty():
        passing = nearer.select(F.col("district").alias("from_district"), F.col("city").alias("from_city"), "minutes")
        offers = passing.join(legs, ["from_district", "from_city"]).groupBy(*place).agg(
            F.min(F.struct((F.col("minutes") + F.col("leg")).alias("minutes"), "from_district", "from_city")).alias("offer")
        )
        known = best.select(*place, F.col("minutes").alias("known"))
        nearer = offers.join(known, place, "left").where("known IS NULL OR offer.minutes < known").select(
            *place, "offer.minutes", F.col("offer.from_district").alias("previous_district"), F.col("offer.from_city").alias("previous_city")
        ).checkpoint()
        best = best.join(nearer.select(*place), place, "left_anti").unionByName(nearer).checkpoint()
    return best


def arrival_errors(clean: DataFrame, max_hours: float = 6) -> DataFrame:
    """When each vehicle was next seen in the district it announced, and how far off its ETA was.

    One row per reading with a readable time and ETA and a whole destination.
    ``arrival_time`` is the vehicle's earliest later reading there, at most
    ``max_hours`` later; ``error_seconds`` is positive when it was late. Both
    are NULL without arrival. Announcements and sightings of a vehicle and
    place are put in one order from late to early, in which the last sighting
    passed is the next in time, so no pairs of readings are built.
    """
    limit = int(max_hours * HOUR)
    goal = "estimated_time_of_arrival.destination"
    rows = _timed_places(
        clean,
        F.col(f"{goal}.district").alias("_to_district"),
        F.col(f"{goal}.city").alias("_to_city"),
        readable_time("estimated_time_of_arrival.eta").alias("eta"),
    )
    own = F.floor(F.col("_us") / max(limit, 1))

    def entry(district: str, city: str, bucket: Column, seen: Column) -> Column:
        return F.struct(F.col(district).alias("_district"), F.col(city).alias("_city"), bucket.alias("_bucket"), seen.alias("_seen"))

    # An announcement meets the sightings of its own bucket and the next.
    asked = entry("_to_district", "_to_city", own, F.lit(None).cast("long"))
    seen = [entry("district", "city", own - back, F.col("_us")) for back in (0, 1)]
    entries = rows.select("vehicle_id", "timestamp", "_us", "eta", F.inline(F.array(asked, *seen))).where(
        "_district IS NOT NULL AND _city IS NOT NULL AND (_seen IS NOT NULL OR eta IS NOT NULL)"
    )
    # Announcements come before sightings of the same moment, which are not later ones.
    latest_first = Window.partitionBy("vehicle_id", "_district", "_city", "_bucket").orderBy(F.desc("_us"), F.asc_nulls_first("_seen"))
    passed = F.last("_seen", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0))
    found = entries.withColumn("_next", passed).where("_seen IS NULL")
    arrival = F.when(F.col("_next") - F.col("_us") <= limit, F.timestamp_micros("_next"))
    return found.select(
        "vehicle_id",
        "timestamp",
        F.col("_district").alias("destination_district"),
        F.col("_city").alias("destination_city"),
        "eta",
        arrival.alias("arrival_time"),
    ).withColumn("error_seconds", seconds_between(F.col("eta"), F.col("arrival_time")))
