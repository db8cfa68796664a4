"""Jobs over the mobile-app JSON event feed: ingest, daily transfer funnel, daily active accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablelens.functions.columns import elapsed_seconds
from tablelens.operators import aggregate as agg
from tablelens.operators import ordering
from tablelens.sources.app_events import parse_app_events, parse_payloads
from tablelens.sources.files import read_table, scratch_dir, table_path, use_utc, write_table


def app_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed events, one per event_id from its first delivery (lazy; nothing written)."""
    return parse_app_events(read_table(spark, base, "app_events"))[0]


def ingest_app_events_json(spark: SparkSession, base: str, out: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """Parse the feed, write typed events and quarantined payloads as tables; return the events."""
    events, bad = parse_app_events(read_table(spark, base, "app_events"))
    path = out or scratch_dir(spark, "app_events_ingest")
    mode = "overwrite" if overwrite else "errorifexists"
    write_table(events, f"{path}/events", "parquet", mode=mode)
    write_table(bad, f"{path}/quarantine", "parquet", mode=mode)
    return spark.read.schema(events.schema).parquet(f"{path}/events")


def _dated(spark: SparkSession, base: str) -> DataFrame:
    ev = app_events(spark, base).where(F.col("event_ts").isNotNull())
    return ev.withColumn("day", F.to_date("event_ts"))


def app_transfer_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Transfers started and completed, conversion and active accounts for every day."""
    ev = _dated(spark, base)
    counts = {
        "n_start": F.count_if(F.col("event") == "transfer_start"),
        "n_done": F.count_if(F.col("event") == "transfer_done"),
        "n_accounts": F.count_distinct("account_id"),
    }
    out = agg.resample(ev, "event_ts", "day", counts, period="day", zero_fill={k: 0 for k in counts})
    conv = F.when(F.col("n_start") > 0, F.col("n_done") / F.col("n_start"))
    return out.select(F.col("day").cast("date").alias("day"), *[F.col(k).cast("long") for k in counts],
                      conv.alias("conversion"))


def app_session_lengths(spark: SparkSession, base: str, gap_minutes: float = 30.0,
                        partitions: int | None = None) -> DataFrame:
    """App sessions per account and day: count, events and mean length in seconds.

    Events with a time, in (event_ts, event_id) order per account; a session
    starts at an account's first event or after more than ``gap_minutes``
    without events, and belongs to the day it starts. Its length is the time
    from its first to its last event.
    """
    ev = app_events(spark, base).where(F.col("event_ts").isNotNull()).select(
        "account_id", "event_id", "event_ts")
    order = ["event_ts", "event_id"]
    prev = ordering.grouped_running(ev, ["account_id"], order, {}, previous={"__prev": "event_ts"},
                                    partitions=partitions)
    gap = elapsed_seconds("event_ts", "__prev")
    flagged = prev.withColumn("__new", F.when(
        F.col("__prev").isNull() | (gap > F.lit(gap_minutes * 60.0)), F.lit(1)).otherwise(F.lit(0)))
    numbered = ordering.grouped_running(flagged, ["account_id"], order,
                                        {"__session": ("__new", "sum")}, partitions=partitions)
    sessions = numbered.groupBy("account_id", "__session").agg(
        F.min("event_ts").alias("__start"), F.max("event_ts").alias("__end"),
        F.count(F.lit(1)).alias("__n"))
    length = elapsed_seconds("__end", "__start")
    return sessions.groupBy("account_id", F.to_date("__start").alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("__n").alias("n_events"),
        F.avg(length).alias("mean_session_s"))


def daily_active_app_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct active accounts per day and operating system."""
    ev = _dated(spark, base).withColumn("os", F.coalesce(F.col("os"), F.lit("unknown")))
    return ev.groupBy("day", "os").agg(F.count(F.lit(1)).alias("n_events"),
                                       F.count_distinct("account_id").alias("n_accounts"))


def app_last_seen(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """When each account was last seen in the app, with which event and version, from the feed as a stream.

    Takes every file of the feed that is there, then stops; a scheduled run with
    the same folders would go on from there. Redelivered events are told by
    their ``event_id``. There is no watermark, so an event counts however late
    it comes, and the result does not depend on how the feed is cut into
    batches. Each batch writes the accounts that it changed; the last row
    written for an account is its current one.
    """
    path, work = table_path(base, "app_events"), scratch_dir(spark, "app_last_seen")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    use_utc(spark)
    files = f"{path[:-1]}[{path[-1]}]"  # a stream takes one file only by a pattern
    events = parse_payloads(reader.parquet(files)).where("valid AND event_ts IS NOT NULL AND account_id IS NOT NULL")
    latest = F.max(F.struct("event_ts", "event_id", "event", "os", "app_version")).alias("last")
    seen = events.dropDuplicates(["event_id"]).groupBy("account_id").agg(
        F.count("*").alias("n_events"), F.min("event_ts").alias("first_seen"), latest)
    seen = seen.select("account_id", "n_events", "first_seen", F.col("last.event_ts").alias("last_seen"),
                       F.col("last.event").alias("last_event"), "last.os", "last.app_version")

    def keep(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{work}/seen/part={batch}")

    stores = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(stores)
    # Events seen so far outgrow memory; this store keeps them on disk.
    spark.conf.set(stores, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        stream = seen.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{work}/progress")
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(stores, before)
    kept = spark.read.schema(StructType([*seen.schema, StructField("batch", LongType())])).parquet(f"{work}/seen")
    current = kept.groupBy("account_id").agg(F.max_by(F.struct(*seen.columns[1:]), "batch").alias("now"))
    return current.select("account_id", "now.*")


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

APP_EVENTS_SQL = """
WITH v AS (SELECT msg_id, received_at, payload FROM app_events
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
t AS (SELECT msg_id, received_at, payload,
             json_type(payload, '$.event_id') AS eid_type, json_type(payload, '$.ts') AS ts_type,
             json_type(payload, '$.duration_ms') AS dur_type, json_type(payload, '$.account_id') AS acc_type
      FROM v),
e AS (SELECT CAST(payload->>'$.event_id' AS BIGINT) AS event_id,
             CASE WHEN acc_type IN ('UBIGINT', 'BIGINT') THEN CAST(payload->>'$.account_id' AS BIGINT) END AS account_id,
             CASE WHEN ts_type IN ('UBIGINT', 'BIGINT') THEN make_timestamp(CAST(payload->>'$.ts' AS BIGINT) * 1000)
                  WHEN ts_type = 'VARCHAR' THEN try_strptime(payload->>'$.ts',
                       ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%d.%m.%Y %H:%M:%S']) END AS event_ts,
             payload->>'$.event' AS event, payload->>'$.screen' AS screen,
             CASE WHEN dur_type IN ('UBIGINT', 'BIGINT') THEN CAST(payload->>'$.duration_ms' AS BIGINT) END AS duration_ms,
             payload->>'$.props.os' AS os, payload->>'$.props.app_version' AS app_version,
             received_at, msg_id
      FROM t WHERE eid_type IN ('UBIGINT', 'BIGINT'))
SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_id) = 1
"""

INGEST_APP_EVENTS_JSON_SQL = APP_EVENTS_SQL

APP_TRANSFER_FUNNEL_DAILY_SQL = f"""
WITH e AS ({APP_EVENTS_SQL}),
d AS (SELECT CAST(event_ts AS DATE) AS day, event, account_id FROM e WHERE event_ts IS NOT NULL),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT day, count_if(event = 'transfer_start') AS n_start, count_if(event = 'transfer_done') AS n_done,
             count(DISTINCT account_id) AS n_accounts FROM d GROUP BY day)
SELECT g.day, coalesce(n_start, 0) AS n_start, coalesce(n_done, 0) AS n_done, coalesce(n_accounts, 0) AS n_accounts,
       CASE WHEN coalesce(n_start, 0) > 0 THEN n_done / n_start END AS conversion
FROM g LEFT JOIN c ON g.day = c.day
"""

DAILY_ACTIVE_APP_ACCOUNTS_SQL = f"""
WITH e AS ({APP_EVENTS_SQL})
SELECT CAST(event_ts AS DATE) AS day, coalesce(os, 'unknown') AS os, count(*) AS n_events,
       count(DISTINCT account_id) AS n_accounts
FROM e WHERE event_ts IS NOT NULL GROUP BY ALL
"""

APP_SESSION_LENGTHS_SQL = f"""
WITH e AS ({APP_EVENTS_SQL}),
p AS (SELECT account_id, event_id, event_ts,
             lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts, event_id) AS prev
      FROM e WHERE event_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800e6 THEN 1 ELSE 0 END AS new
      FROM p),
n AS (SELECT *, sum(new) OVER (PARTITION BY account_id ORDER BY event_ts, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f),
s AS (SELECT account_id, session, min(event_ts) AS a, max(event_ts) AS b, count(*) AS k FROM n GROUP BY ALL)
SELECT account_id, CAST(a AS DATE) AS day, count(*) AS n_sessions, sum(k)::BIGINT AS n_events,
       avg((epoch_us(b) - epoch_us(a)) / 1e6) AS mean_session_s
FROM s GROUP BY ALL
"""

APP_LAST_SEEN_SQL = f"""
WITH e AS ({APP_EVENTS_SQL})
SELECT account_id, count(*) AS n_events, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       (arg_max({{'v': event}}, (event_ts, event_id))).v AS last_event, (arg_max({{'v': os}}, (event_ts, event_id))).v AS os,
       (arg_max({{'v': app_version}}, (event_ts, event_id))).v AS app_version
FROM e WHERE event_ts IS NOT NULL AND account_id IS NOT NULL GROUP BY 1
"""
