"""The booking request stream and the windowed demand counts kept from it.

Requests carry the client's clock, so rows arrive out of time order; the watermark
allows 48 hours of lateness. Redelivered copies (same seq) are dropped by a stateful
de-duplication that lives in the checkpoint, so they count once across restarts too.
Distinct members per window are counted exactly with two chained aggregations: first
per (window, member), then per window, which Structured Streaming supports in append
mode. A window is written once the watermark has passed it, i.e. once it can no longer
change.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_of_ts, hour_start, instant_day, instant_hour_ntz, wall_clock_instant
from turnstile.model import INTAKE_SCHEMAS

LATENESS = "48 hours"


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read booking requests as a stream from a folder (or glob) of Parquet files.

    Adds `event_time`, the zone-free request time as an instant (its wall clock in UTC),
    which watermarks need; windows are turned back into zone-free days and hours, so the
    session time zone plays no part.
    """
    reader = spark.readStream.schema(INTAKE_SCHEMAS["booking_request"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).withColumn("event_time", wall_clock_instant("requested_at"))


def _distinct_requests(stream: DataFrame) -> DataFrame:
    return stream.withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["seq"])


def daily_requests(stream: DataFrame) -> DataFrame:
    """Per calendar day: distinct requests and distinct members; emitted once final."""
    per_member = (_distinct_requests(stream)
                  .groupBy(F.window("event_time", "1 day").alias("w"), "member_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    per_day = (per_member.groupBy(F.window(F.window_time("w"), "1 day").alias("d"))
               .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("members")))
    return per_day.select(instant_day(F.col("d.start")).alias("day"), "requests", "members")


def hourly_class_demand(stream: DataFrame) -> DataFrame:
    """Per class and hour of request time: distinct requests and members; emitted once final."""
    per_member = (_distinct_requests(stream)
                  .groupBy(F.window("event_time", "1 hour").alias("w"), "class_id", "member_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    per_hour = (per_member.groupBy(F.window(F.window_time("w"), "1 hour").alias("h"), "class_id")
                .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("members")))
    return per_hour.select("class_id", instant_hour_ntz(F.col("h.start")).alias("window_start"),
                           "requests", "members")


# State on the executors' disks with a bounded cache in memory: the heap doesn't grow with the requests of open windows.
# Counting the keys would look each one up once more on every write.
STATE_STORE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {
    STATE_STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    STATE_STORE + "rocksdb.boundedMemoryUsage": "true",
    STATE_STORE + "rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_settings(spark: SparkSession):
    """Start a streaming query with its state on disk and one state partition per core of the cluster.

    Streams do not coalesce shuffle partitions adaptively, and a new query fixes its
    state partition count and its kind of state in its checkpoint, so they are set when the query
    starts. The query keeps its own copy of the settings, so the caller's values are restored at once.
    """
    wanted = STATE_ON_DISK | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_to_table(df: DataFrame, out_path: str, checkpoint: str) -> None:
    """Process everything available, append closed windows to `out_path`, and stop.

    The checkpoint holds the offsets and the de-duplication and aggregation state, so a
    later run with the same checkpoint resumes after the last committed batch.
    """
    with state_settings(df.sparkSession):
        query = (df.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path))
    query.awaitTermination()


def daily_requests_batch(requests: DataFrame) -> DataFrame:
    """The same counts over a bounded set of requests, used for days still open when the
    input ends."""
    rows = requests.dropDuplicates(["seq"])
    return (rows.groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("member_id").alias("members")))


def hourly_class_demand_batch(requests: DataFrame) -> DataFrame:
    rows = requests.dropDuplicates(["seq"])
    return (rows.groupBy("class_id", hour_start("requested_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("member_id").alias("members")))


def _closed_plus_open(spark: SparkSession, closed_path: str, schema: str, time_col: str,
                      requests: DataFrame, batch_fn, width: dt.timedelta) -> DataFrame:
    closed = spark.read.schema(schema).parquet(closed_path)
    last = closed.agg(F.max(time_col)).first()[0]
    if last is None:
        return closed.unionByName(batch_fn(requests))
    # Comparing the stored column itself lets the scan skip closed windows.
    end = dt.datetime.combine(last, last.time() if isinstance(last, dt.datetime) else dt.time()) + width
    pending = requests.where(F.col("requested_at") >= as_of_ts(end))
    return closed.unionByName(batch_fn(pending))


def daily_result(spark: SparkSession, closed_path: str, requests: DataFrame) -> DataFrame:
    """Whole-input result once the input has ended: the days the stream closed, plus the
    days still inside the lateness allowance of the newest row, counted from `requests`
    (the same rows the stream read). A closed day is never recounted."""
    return _closed_plus_open(spark, closed_path, "day date, requests bigint, members bigint", "day", requests,
                             daily_requests_batch, dt.timedelta(days=1))


def hourly_result(spark: SparkSession, closed_path: str, requests: DataFrame) -> DataFrame:
    """Whole-input result of the hourly class demand, as `daily_result` does for days."""
    return _closed_plus_open(spark, closed_path,
                             "class_id bigint, window_start timestamp_ntz, requests bigint, members bigint",
                             "window_start", requests, hourly_class_demand_batch, dt.timedelta(hours=1))


DAILY_ACTIVITY_STREAM_SQL = """
SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT seq) AS requests, count(DISTINCT member_id) AS members
FROM booking_request GROUP BY 1"""
CLASS_DEMAND_STREAM_SQL = """
SELECT class_id, date_trunc('hour', requested_at) AS window_start, count(DISTINCT seq) AS requests,
       count(DISTINCT member_id) AS members
FROM booking_request GROUP BY 1, 2"""
