"""Streaming alert jobs: rate limiting with carried state, and alert-state upserts.

State lives in tables written once per micro-batch under ``batch_id=<id>``; a
batch reads the state of the batch before it, so a batch replayed after a
restart recomputes and overwrites exactly its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attrition.functions import columns as C
from attrition.operators import alerts as AL
from attrition.sources.tables import ALERT_SCHEMA, RESOLUTION_SCHEMA
from attrition.streaming.common import exists, file_stream, overwrite_partitions, read_or_empty, write_batch

KEY = ["alert_type", "source"]
ROW_COLUMNS = ["id", "alert_type", "severity", "title", "message", "timestamp", "source", "metadata"]
BUCKETS = 16


def _latest_state(spark: SparkSession, path: str, before: int) -> int | None:
    if not exists(spark, path):
        return None
    ids = [r[0] for r in spark.read.parquet(path).select("batch_id").distinct().collect() if r[0] < before]
    return max(ids) if ids else None


def _decide(ready: DataFrame, last: DataFrame, limits: dict | None) -> DataFrame:
    """Rate-limit ``ready`` rows continuing from each key's last sent alert."""
    seeds = last.select(F.col("id"), "alert_type", F.lit(None).cast("string").alias("severity"),
                        F.lit(None).cast("string").alias("title"), "message", "timestamp", "source",
                        F.lit(None).cast("map<string,string>").alias("metadata"), F.lit(True).alias("passes"),
                        F.lit(True).alias("_seed"))
    rows = ready.select(*ROW_COLUMNS, "passes", F.lit(False).alias("_seed")).unionByName(seeds)
    return AL.alert_rate_limit(rows, limits)


PENDING = T.StructType(ALERT_SCHEMA.fields + [T.StructField("passes", T.BooleanType())])
DECIDED = T.StructType(PENDING.fields + [T.StructField("sent", T.BooleanType())])
LAST = "id string, alert_type string, message string, timestamp timestamp, source string"


class RateLimitState:
    """Pending alerts (not yet past the watermark), the last sent alert per key, and the
    largest event time seen."""

    def __init__(self, root: str):
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def load(self, spark: SparkSession, before: int):
        prev = _latest_state(spark, self.path("meta"), before)
        if prev is None:
            return spark.createDataFrame([], PENDING), spark.createDataFrame([], LAST), None
        of_batch = lambda name, schema: spark.read.schema(schema).parquet(f"{self.path(name)}/batch_id={prev}") \
            if exists(spark, f"{self.path(name)}/batch_id={prev}") else spark.createDataFrame([], schema)
        max_ts = spark.read.parquet(self.path("meta")).where(F.col("batch_id") == prev).first()["max_ts"]
        return of_batch("pending", PENDING), of_batch("last", LAST), max_ts

    def save(self, pending: DataFrame, last: DataFrame, max_ts, batch_id: int) -> None:
        spark = pending.sparkSession
        write_batch(pending, self.path("pending"), batch_id)
        write_batch(last, self.path("last"), batch_id)
        write_batch(spark.createDataFrame([(max_ts,)], "max_ts timestamp"), self.path("meta"), batch_id)


def rate_limit_step(spark: SparkSession, new: DataFrame, out: str, batch_id: int, delay_hours: float,
                    limits: dict | None = None, flush: bool = False) -> None:
    """One micro-batch: decide every pending alert older than the watermark.

    Arrivals older than the watermark of the batch before come too late for
    this; they are set aside for ``finish_rate_limit``.
    """
    state = RateLimitState(os.path.join(out, "state"))
    pending, last, max_ts = state.load(spark, batch_id)
    cutoff = lambda latest: F.lit(latest).cast("timestamp") - F.make_dt_interval(secs=F.lit(delay_hours * 3600.0))
    rules = AL.alert_rules(new, distinct=True).select(*ROW_COLUMNS, "passes").cache()
    if max_ts is not None:
        write_batch(rules.where(F.col("timestamp") < cutoff(max_ts)), os.path.join(out, "late"), batch_id)
    on_time = rules if max_ts is None else rules.where(F.col("timestamp") >= cutoff(max_ts))
    pending = C.distinct_rows(pending.unionByName(on_time)).cache()
    batch_max = rules.agg(F.max("timestamp")).first()[0]
    max_ts = max([t for t in (max_ts, batch_max) if t is not None], default=None)
    if max_ts is None:
        state.save(pending, last, max_ts, batch_id)
        return
    ready = pending if flush else pending.where(F.col("timestamp") < cutoff(max_ts))
    waiting = pending.where(F.lit(False)) if flush else pending.where(F.col("timestamp") >= cutoff(max_ts))
    decided = _decide(ready, last, limits).cache()
    write_batch(decided.where(~F.col("_seed")).select(*ROW_COLUMNS, "passes", "sent"), os.path.join(out, "decisions"), batch_id)
    sent = decided.where("sent").select("id", "alert_type", "message", "timestamp", "source")
    newest = sent.groupBy(*KEY).agg(F.max(F.struct("timestamp", "id", "message")).alias("_l")) \
        .select("_l.id", "alert_type", "_l.message", "_l.timestamp", "source")
    state.save(waiting, newest.unionByName(last.join(newest.select(*KEY), KEY, "left_anti")), max_ts, batch_id)
    for table in (rules, pending, decided):
        table.unpersist()


def start_rate_limit(spark: SparkSession, source: str, checkpoint: str, out: str, delay_hours: float = 24.0,
                     limits: dict | None = None, max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Rate-limit alerts as they arrive. Those up to ``delay_hours`` out of time order are decided in order;
    later ones are kept and settled by ``finish_rate_limit``."""
    rows = file_stream(spark, source, ALERT_SCHEMA, max_files)

    def step(batch: DataFrame, batch_id: int) -> None:
        rate_limit_step(spark, batch, out, batch_id, delay_hours, limits)

    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def finish_rate_limit(spark: SparkSession, out: str, delay_hours: float = 24.0, limits: dict | None = None) -> DataFrame:
    """At the end of input, decide the alerts still waiting and return one decision for each distinct alert.

    A type and source with alerts that came too late is decided anew over all
    of its alerts, so the result is that of a single pass in time order.
    """
    meta = os.path.join(out, "state", "meta")
    last_id = _latest_state(spark, meta, 1 << 62)
    if last_id is not None:
        empty = spark.createDataFrame([], ALERT_SCHEMA)
        rate_limit_step(spark, empty, out, last_id + 1, delay_hours, limits, flush=True)
    decided = read_or_empty(spark, os.path.join(out, "decisions"), DECIDED).select(DECIDED.names)
    late = read_or_empty(spark, os.path.join(out, "late"), PENDING).select(PENDING.names)
    keys = late.select(*KEY).distinct()
    again = C.distinct_rows(decided.drop("sent").join(keys, KEY, "left_semi").unionByName(late))
    return decided.join(keys, KEY, "left_anti").unionByName(AL.alert_rate_limit(again, limits))


# ------------------------------------------------------------------ alert state upserts

def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def refresh_state(spark: SparkSession, out: str, buckets: list[int]) -> None:
    """Recompute the alert state of the given id buckets and replace those partitions."""
    if not buckets:
        return
    alerts = spark.read.parquet(os.path.join(out, "raw_alerts")).where(F.col("bucket").isin(buckets)) \
        .drop("batch_id") if exists(spark, os.path.join(out, "raw_alerts")) else None
    if alerts is None:
        return
    res_path = os.path.join(out, "raw_resolutions")
    resolutions = spark.read.parquet(res_path).where(F.col("bucket").isin(buckets)).drop("batch_id", "bucket") \
        if exists(spark, res_path) else spark.createDataFrame([], RESOLUTION_SCHEMA)
    state = AL.resolve_alerts(alerts.drop("bucket"), resolutions).withColumn("bucket", _bucket("id"))
    overwrite_partitions(state, os.path.join(out, "state"), ["bucket"])


def start_alert_state(spark: SparkSession, alerts_source: str, checkpoint: str, out: str,
                      max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Arriving alerts are stored by id bucket and their buckets' state is recomputed."""
    rows = file_stream(spark, alerts_source, ALERT_SCHEMA, max_files)

    def step(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("bucket", _bucket("id")).cache()
        write_batch(staged, os.path.join(out, "raw_alerts"), batch_id, ["bucket"])
        refresh_state(spark, out, [r[0] for r in staged.select("bucket").distinct().collect()])
        staged.unpersist()

    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_resolution_state(spark: SparkSession, resolutions_source: str, checkpoint: str, out: str,
                           max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Arriving resolutions are stored by id bucket and their buckets' state is recomputed."""
    rows = file_stream(spark, resolutions_source, RESOLUTION_SCHEMA, max_files)

    def step(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("bucket", _bucket("alert_id")).cache()
        write_batch(staged, os.path.join(out, "raw_resolutions"), batch_id, ["bucket"])
        refresh_state(spark, out, [r[0] for r in staged.select("bucket").distinct().collect()])
        staged.unpersist()

    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alert_state(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "state")).drop("bucket")
