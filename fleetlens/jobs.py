"""Ready-to-run jobs over a folder of the four source tables.

Each job takes a SparkSession and the folder holding ``sensor_messages``,
``reading_files``, ``index_documents`` and ``consumer_commits`` (one Parquet
file or folder each), and returns a DataFrame. Jobs that write do so under
the session's shared output folder (see :mod:`fleetlens.workspace`) and
return what they wrote, read back. The raw snapshot, the vehicle states, the
serving tables, the traffic index, the merged store and the commit log have
one lasting place per data folder; everything else gets a fresh run folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import readable_time, utc_date
from fleetlens.operators import (
    activity,
    aggregates,
    approx,
    cleaning,
    clustering,
    consumers,
    forecast,
    graph,
    journeys,
    ml,
    profile,
    quality,
    search,
    store_ops,
    traffic,
)
from fleetlens.plans.daily import daily_vehicle_etl as run_daily_batch
from fleetlens.plans.publish import publish_readings
from fleetlens.plans import serving, traffic_days
from fleetlens.schema import ALERTS_INDEX, METRICS_INDEX, TRAFFIC_INDEX
from fleetlens.sources import files as dropped_files
from fleetlens.sources.topic import read_topic, read_topic_stream, snapshot_raw_topic, topic_window
from fleetlens.sources.versions import read_latest, write_version
from fleetlens.streaming import aggregate_streams, clean_streams, topic_streams
from fleetlens.workspace import run_dir, table_dir

MESSAGES = "sensor_messages"
FILES = "reading_files"
STORE = "index_documents"
COMMITS = "consumer_commits"
ARCHIVE = "archived_documents"
BROKER = "topic_messages"

# Reading fields each family of jobs reads; decoding stops at these.
METRICS_FIELDS = ["vehicle_type", "estimated_time_of_arrival"]
STATE_FIELDS = ["fuel_level_percentage", "road", "coordinates"]
FLOW_FIELDS = ["road", "estimated_time_of_arrival"]
MODEL_FIELDS = ["vehicle_type", "road", "weather_condition", "traffic_status"]


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, table))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    asked = spark.conf.get("spark.fleetlens.topicParallelism", None)
    return read_topic(spark, _path(data_dir, MESSAGES), parallelism=int(asked) if asked else None)


def messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # A file stream needs a folder or a glob; the braces make a one-file glob.
    return read_topic_stream(
        spark, f"{data_dir.rstrip('/')}/{{{MESSAGES}.parquet}}", max_files_per_trigger=max_files_per_trigger
    )


def clean(spark: SparkSession, data_dir: str, as_of=None, fields=None) -> DataFrame:
    """The clean table; ``fields`` names the reading fields a job reads (all when None)."""
    return cleaning.clean_readings(messages(spark, data_dir), as_of, fields)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.alert_events(clean(spark, data_dir, fields=["alerts"]))


def _written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- cleaning


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.decode_readings(messages(spark, data_dir))


def clean_and_validate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the clean and violations tables; return the clean table."""
    out = run_dir(spark, "clean_and_validate")
    written = _written(clean(spark, data_dir, as_of), f"{out}/clean")
    _written(cleaning.range_violations(written), f"{out}/violations")
    return written


def range_violations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    out = run_dir(spark, "range_violations")
    return _written(cleaning.range_violations(clean(spark, data_dir, as_of)), f"{out}/violations")


def clean_valid_only(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cleaning.valid_only(clean(spark, data_dir, as_of))


def violation_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.violation_counts(clean(spark, data_dir, fields=["fuel_level_percentage", "passenger_count"]))


def unparseable_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparseable_timestamps(clean(spark, data_dir, fields=["vehicle_type"]))


def vehicle_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vehicle_type_spellings(clean(spark, data_dir, fields=["vehicle_type"]))


# ---------------------------------------------------------------- topic and feed health


def snapshot_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_raw_topic(messages(spark, data_dir), table_dir(spark, "raw", data_dir))


def extract_topic_window(
    spark: SparkSession,
    data_dir: str,
    topics=("sensor_data", "sensor_data_retry"),
    start_time: str | None = "2024-03-10T00:00:00Z",
    end_time: str | None = "2024-03-20T00:00:00Z",
    start_offsets=None,
    end_offsets=None,
) -> DataFrame:
    """Save chosen topics of a broker between two moments or offsets, replacing the previous extract."""
    window = topic_window(_table(spark, data_dir, BROKER), topics, start_time, end_time, start_offsets, end_offsets)
    return snapshot_raw_topic(window, table_dir(spark, "topic_window", data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "quarantine_bad_messages")
    return _written(quality.quarantine_bad_messages(messages(spark, data_dir)), f"{out}/quarantine")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(messages(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and JSON types every topic of both brokers carries."""
    parts = [profile.payload_fields(_table(spark, data_dir, name)).select(F.lit(name).alias("source"), "*") for name in (MESSAGES, BROKER)]
    return parts[0].unionByName(parts[1])


def late_arrivals(spark: SparkSession, data_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    return quality.late_arrivals(messages(spark, data_dir), max_lag_seconds)


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_payloads(messages(spark, data_dir))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.topic_partition_stats(messages(spark, data_dir))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumers.consumer_lag_report(messages(spark, data_dir), _table(spark, data_dir, COMMITS))


def commit_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that went backwards or repeat the one before, to find consumers that read messages again."""
    return consumers.commit_history_anomalies(_table(spark, data_dir, COMMITS))


def resume_consumer_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = "vehicle_consumer", commit_log: str | None = None
) -> DataFrame:
    """Read what the group has not committed, then append its new commits to ``commit_log``.

    Commits already in ``commit_log`` count with the given ones, so a rerun
    on the same log right after reads nothing. By default each data folder
    and group has one lasting log.
    """
    commit_log = commit_log or table_dir(spark, "commits", f"{data_dir}#{group_id}")
    commits = _table(spark, data_dir, COMMITS)
    try:
        commits = commits.unionByName(spark.read.parquet(commit_log))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise  # only a log without commits yet may be missing
    out = run_dir(spark, "resume_consumer_read")
    read = _written(consumers.uncommitted_messages(messages(spark, data_dir), commits, group_id), f"{out}/read")
    consumers.next_commits(read, group_id).write.mode("append").parquet(commit_log)
    return read


# ---------------------------------------------------------------- daily aggregates


def vehicle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.vehicle_metrics(clean(spark, data_dir, fields=METRICS_FIELDS))


def vehicle_metrics_strict_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.vehicle_metrics(clean(spark, data_dir, fields=METRICS_FIELDS), strict_time=True)


def vehicle_metrics_normalized_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle metrics with spellings of a type that differ in case or outer spaces taken together."""
    return aggregates.vehicle_metrics_normalized_type(clean(spark, data_dir, fields=METRICS_FIELDS))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hourly_traffic(clean(spark, data_dir, fields=["road"]))


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.alert_summary(events(spark, data_dir))


def alert_summary_capped(spark: SparkSession, data_dir: str, max_descriptions: int = 100) -> DataFrame:
    return aggregates.alert_summary_capped(events(spark, data_dir), max_descriptions)


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.trip_durations(clean(spark, data_dir, fields=METRICS_FIELDS))


def alert_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.alert_daily_trend(events(spark, data_dir))


def daily_vehicle_etl(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return run_daily_batch(messages(spark, data_dir), run_dir(spark, "daily_vehicle_etl"), as_of)


def load_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three aggregates (and alert events) into the serving store, replacing its contents; return the documents."""
    return _load_store(spark, data_dir, table_dir(spark, "serving", data_dir))


def _load_store(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Fill ``store_dir``; the clean table is written once, so the topic is decoded and de-duplicated a single time."""
    out = run_dir(spark, "load_serving_tables")
    c = _written(clean(spark, data_dir), f"{out}/clean")
    ev = _written(aggregates.alert_events(c), f"{out}/alert_events")
    return serving.load_serving_tables(
        aggregates.vehicle_metrics(c),
        aggregates.hourly_traffic(c),
        aggregates.alert_summary(ev),
        ev,
        store_dir,
    )


def publish_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly traffic partitioned by date, so a search in time reads only the days it asks for."""
    return serving.publish_traffic_index(hourly_traffic(spark, data_dir), table_dir(spark, "traffic_index", data_dir))


def search_traffic_index(
    spark: SparkSession,
    data_dir: str,
    start_time: str = "2024-03-04 00:00:00",
    end_time: str = "2024-03-10 23:00:00",
    limit: int = 10,
) -> DataFrame:
    """Publish the traffic index and find the busiest road hours of a time range in it."""
    return search.search_traffic_index(publish_traffic_index(spark, data_dir), start_time, end_time, limit)


def refresh_traffic_days(spark: SparkSession, data_dir: str, arrival_date=dt.date(2024, 3, 15)) -> DataFrame:
    """Bring the kept traffic table up to date after one day's arrivals; return the dates that changed."""
    landed, traffic = (table_dir(spark, name, data_dir) for name in ("traffic_readings", "traffic_days"))
    return traffic_days.refresh_traffic_days(messages(spark, data_dir), landed, traffic, arrival_date)


def hourly_traffic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly traffic as it stood on every day; readers keep the previous table until the new one is complete."""
    path = table_dir(spark, "traffic_history", data_dir)
    write_version(traffic_days.traffic_history(messages(spark, data_dir)), path)
    return read_latest(spark, path)


# ---------------------------------------------------------------- vehicles


def vehicle_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.vehicle_daily_activity(clean(spark, data_dir, fields=["alerts"]))


def vehicle_last_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    state = activity.vehicle_last_known_state(clean(spark, data_dir, fields=STATE_FIELDS))
    return _written(state, table_dir(spark, "vehicle_state", data_dir))


def low_fuel_vehicles(spark: SparkSession, data_dir: str, threshold: int = 15) -> DataFrame:
    return activity.low_fuel_vehicles(activity.vehicle_last_known_state(clean(spark, data_dir, fields=STATE_FIELDS)), threshold)


def vehicle_trips(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    readings = _written(clean(spark, data_dir, fields=[]), run_dir(spark, "vehicle_trips"))
    return activity.vehicle_trips(readings, gap_minutes)


def alert_incidents(spark: SparkSession, data_dir: str, quiet_minutes: float = 60) -> DataFrame:
    """Repeated alerts of a vehicle taken together as incidents to act on."""
    return activity.alert_incidents(events(spark, data_dir), quiet_minutes)


def share_readings_without_owners(spark: SparkSession, data_dir: str, secret: str = "fleet") -> DataFrame:
    """Write clean readings for partners, without owner data or vehicle ids."""
    return _written(cleaning.without_owners(clean(spark, data_dir), secret), f"{run_dir(spark, 'shared_readings')}/readings")


def eta_arrival_errors(spark: SparkSession, data_dir: str, max_hours: float = 6) -> DataFrame:
    """How far off announced arrival times were, by when vehicles were next seen in their destination district."""
    return journeys.arrival_errors(clean(spark, data_dir, fields=FLOW_FIELDS), max_hours)


def engine_off_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.engine_off_moving(clean(spark, data_dir, fields=["engine_status"]))


def top_speeding_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return activity.top_speeding_vehicles(events(spark, data_dir), k)


def speed_anomaly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "speed_anomaly_readings")
    readings = _written(clean(spark, data_dir, fields=["vehicle_type"]), f"{out}/clean")
    stats = _written(activity.speed_statistics(readings), f"{out}/statistics")
    return activity.speed_anomaly_readings(readings, stats)


def high_priority_alerts(spark: SparkSession, data_dir: str, severity: str = "High", limit: int = 10) -> DataFrame:
    return search.high_priority_alerts(events(spark, data_dir), severity, limit)


# ---------------------------------------------------------------- places and traffic


def weather_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.weather_speed_impact(clean(spark, data_dir, fields=["weather_condition", "vehicle_type"]))


def congestion_delay_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.congestion_delay_by_district(clean(spark, data_dir, fields=["road", "traffic_status"]))


def destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.destination_flows(clean(spark, data_dir, fields=FLOW_FIELDS))


def district_rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.district_rolling_speed(clean(spark, data_dir, fields=["road"]))


def city_hourly_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.city_hourly_traffic_rollup(clean(spark, data_dir, fields=["road"]))


def busiest_district_per_hour(spark: SparkSession, data_dir: str, start_time=None, end_time=None) -> DataFrame:
    return traffic.busiest_district_per_hour(hourly_traffic(spark, data_dir), start_time, end_time)


def congested_road_hours(spark: SparkSession, data_dir: str, max_speed: float = 20, min_vehicle_count: int = 1) -> DataFrame:
    return traffic.congested_road_hours(hourly_traffic(spark, data_dir), max_speed, min_vehicle_count)


def district_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.district_transition_rank(clean(spark, data_dir, fields=FLOW_FIELDS))


def fastest_district_routes(
    spark: SparkSession, data_dir: str, origin=("Market", "Oxdale"), max_gap_minutes: float = 180
) -> DataFrame:
    """The fastest route from one district to every other, from travel times that vehicles showed."""
    readings = _written(clean(spark, data_dir, fields=["road"]), run_dir(spark, "fastest_district_routes"))
    at_origin = (F.col("road.district") == origin[0]) & (F.col("road.city") == origin[1]) & F.col("vehicle_id").isNotNull()
    start = readings.where(at_origin & readable_time("timestamp").isNotNull()).select("road.district", "road.city")
    return journeys.fastest_routes(journeys.leg_times(readings, max_gap_minutes), start)


def forecast_district_speed(spark: SparkSession, data_dir: str, split_date=dt.date(2024, 3, 25)) -> DataFrame:
    """Forecast hourly speeds from ``split_date`` on by what came before; the model and its error are saved."""
    out = run_dir(spark, "forecast_district_speed")
    hours = _written(hourly_traffic(spark, data_dir), f"{out}/traffic").where("hour IS NOT NULL")
    later = utc_date("hour") >= F.lit(split_date)
    model = _written(forecast.fit_speed_model(hours.where(~later)), f"{out}/model")
    forecasts = _written(forecast.predict_speed(hours.where(later), model), f"{out}/forecast")
    _written(forecast.forecast_error(forecasts), f"{out}/error")
    return forecasts.select("hour", "district", "city", F.col("avg_speed").alias("actual_speed"), "predicted_speed")


def vehicle_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return clustering.vehicle_hotspot_clusters(clean(spark, data_dir, fields=["coordinates"]), k)


def congestion_level_classifier(spark: SparkSession, data_dir: str, split_date=dt.date(2024, 3, 25)) -> DataFrame:
    out = run_dir(spark, "congestion_level_classifier")
    c = _written(clean(spark, data_dir, fields=MODEL_FIELDS), f"{out}/clean")
    return ml.congestion_level_classifier(c, f"{out}/model", split_date)


# ---------------------------------------------------------------- approximate answers


def approx_distinct_vehicles_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_vehicles_per_district(clean(spark, data_dir, fields=["road"]))


def approx_speed_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_speed_quantiles_by_type(clean(spark, data_dir, fields=["vehicle_type"]))


def approx_frequent_alert_descriptions(
    spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    return approx.approx_frequent_alert_descriptions(events(spark, data_dir), support, error)


def sample_clean_readings(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_clean_readings(clean(spark, data_dir, fields=["vehicle_type", "road"]), fraction, seed)


# ---------------------------------------------------------------- dropped files


def reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, FILES).select("file_path", "modified_at", "content")


def ingest_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings of complete files' elements and quarantine unreadable files."""
    out = run_dir(spark, "ingest_reading_files")
    files = reading_files(spark, data_dir)
    _written(dropped_files.quarantined_files(files), f"{out}/quarantine")
    return _written(dropped_files.ingest_reading_files(files), f"{out}/readings")


def reading_files_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return dropped_files.reading_files_inventory(reading_files(spark, data_dir))


def publish_readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "publish_readings_to_topic")
    return publish_readings(reading_files(spark, data_dir), messages(spark, data_dir), f"{out}/topic")


def file_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """File readings whose (vehicle_id, timestamp) appears in no decoded message."""
    file_side = dropped_files.ingest_reading_files(reading_files(spark, data_dir)).filter(
        F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    topic_side = cleaning.decode_readings(messages(spark, data_dir), keep=(), fields=cleaning.READING_KEY)
    return file_side.join(topic_side, ["vehicle_id", "timestamp"], "left_anti").select(
        "file_path", "element_index", "vehicle_id", "timestamp"
    )


# ---------------------------------------------------------------- search store


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, STORE)


def alerts_by_severity(spark: SparkSession, data_dir: str, severity: str = "High") -> DataFrame:
    return search.alerts_by_severity(store(spark, data_dir), severity)


def metrics_by_vehicle_type(spark: SparkSession, data_dir: str, vehicle_type: str = "Car") -> DataFrame:
    return search.metrics_by_vehicle_type(store(spark, data_dir), vehicle_type)


def potential_traffic_jams(
    spark: SparkSession, data_dir: str, min_speed: float = 20, min_vehicle_count: int = 1, max_speed=None
) -> DataFrame:
    return search.potential_traffic_jams(store(spark, data_dir), min_speed, min_vehicle_count, max_speed)


def busy_roads(
    spark: SparkSession,
    data_dir: str,
    start_time: str = "2024-03-04 00:00:00",
    end_time: str = "2024-03-10 23:00:00",
    limit: int = 10,
) -> DataFrame:
    return search.busy_roads(store(spark, data_dir), start_time, end_time, limit)


def top_alert_types(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return search.top_alert_types(store(spark, data_dir), k)


def browse_index(spark: SparkSession, data_dir: str, index_name: str = "traffic_df", limit: int = 10) -> DataFrame:
    return search.browse_index(store(spark, data_dir), index_name, limit)


def latest_store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collapsed store (latest copy per key, source included); return the kept copies."""
    out = run_dir(spark, "latest_store_documents")
    docs = store(spark, data_dir)
    latest = _written(store_ops.latest_store_documents(docs), f"{out}/latest")
    collapsed = docs.join(latest.select("index_name", "doc_id"), ["index_name", "doc_id"], "left_semi")
    _written(collapsed, f"{out}/store", partition_by=["index_name"])
    return latest


def upsert_search_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh aggregates into the search store and write it in its own columns, one document per key."""
    fresh = _load_store(spark, data_dir, f"{run_dir(spark, 'upsert_search_store')}/fresh")
    return _written(store_ops.upsert_documents(store(spark, data_dir), fresh), table_dir(spark, "search_store", data_dir))


def merge_aggregates_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged search store; return its keys with their counts and whether they are fresh."""
    out = f"{run_dir(spark, 'merge_aggregates_into_store')}/fresh"
    documents = _load_store(spark, data_dir, out)
    stored = store(spark, data_dir)
    _written(store_ops.upsert_documents(stored, documents), table_dir(spark, "merged_aggregates", data_dir))
    metrics, traffic, summary = (spark.read.parquet(f"{out}/{i}") for i in (METRICS_INDEX, TRAFFIC_INDEX, ALERTS_INDEX))
    return store_ops.merge_aggregates_into_store(stored, store_ops.fresh_keyed(metrics, traffic, summary))


def store_document_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defective documents of the live store and of the archive that waits to be restored."""
    places = {"live": store(spark, data_dir), "archive": _table(spark, data_dir, ARCHIVE)}
    live, archived = (store_ops.document_defects(docs).select(F.lit(name).alias("stored_in"), "*") for name, docs in places.items())
    return live.unionByName(archived)


def traffic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_ops.traffic_store_reconciliation(store(spark, data_dir), hourly_traffic(spark, data_dir))


# ---------------------------------------------------------------- streams


def consume_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "consume_topic_log")
    topic_streams.consume_topic_log(messages_stream(spark, data_dir), f"{out}/log", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/log")


def resume_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "resume_stream_to_table")
    topic_streams.land_messages(messages_stream(spark, data_dir), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return topic_streams.read_landed(spark, f"{out}/table")


def _stream_clean(spark: SparkSession, data_dir: str, out: str) -> str:
    path = f"{out}/clean"
    clean_streams.stream_clean_readings(messages_stream(spark, data_dir), path, f"{out}/checkpoints/clean").awaitTermination()
    return path


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_clean_readings")
    path = _stream_clean(spark, data_dir, out)
    clean_streams.stream_violations(
        clean_streams.read_clean_stream(spark, path), f"{out}/violations", f"{out}/checkpoints/violations"
    ).awaitTermination()
    return spark.read.parquet(path)


def stream_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "stream_alert_events")
    path = _stream_clean(spark, data_dir, out)
    clean_streams.stream_alert_events(
        clean_streams.read_clean_stream(spark, path), f"{out}/alert_events", f"{out}/checkpoints/events"
    ).awaitTermination()
    return spark.read.parquet(f"{out}/alert_events").drop("reading_date")


def _aggregate_stream(spark: SparkSession, data_dir: str, name: str, start, read=read_latest) -> DataFrame:
    out = run_dir(spark, name)
    path = _stream_clean(spark, data_dir, out)
    start(clean_streams.read_clean_stream(spark, path), f"{out}/{name}", f"{out}/checkpoints/{name}").awaitTermination()
    return read(spark, f"{out}/{name}")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_stream(spark, data_dir, "hourly_traffic", aggregate_streams.stream_hourly_traffic)


def stream_vehicle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_stream(spark, data_dir, "vehicle_metrics", aggregate_streams.stream_vehicle_metrics)


def stream_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_stream(spark, data_dir, "alert_summary", aggregate_streams.stream_alert_summary)


def stream_hourly_traffic_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_stream(
        spark,
        data_dir,
        "hourly_traffic_watermarked",
        aggregate_streams.stream_hourly_traffic_watermarked,
        lambda spark, path: spark.read.parquet(path),
    )
