"""Parser for the mobile-app event feed: raw JSON payloads to typed events.

Each feed row is ``(msg_id, received_at, payload)`` with one JSON object in
``payload``. Clients disagree on the time format, so ``ts`` arrives as ISO
text ending in 'Z', as epoch milliseconds, or as 'dd.mm.yyyy HH:MM:SS' text,
all in UTC. The feed redelivers some payloads under a new ``msg_id``.

Payloads are parsed strictly: single quotes, bare ``NaN``, repeated keys or
anything after the object make the payload invalid. Each field is then read by
its path and type, so one client's odd value (``"n/a"`` for a number) only
costs that field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT_TEXT = r"^-?[0-9]+\z"


def _as_bigint(text: Column) -> Column:
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def parse_event_time(ts: Column) -> Column:
    """Event time from its three client formats, as UTC wall-clock timestamp_ntz.

    Epoch milliseconds, ISO-8601 text ending in 'Z', or 'dd.mm.yyyy HH:MM:SS';
    null, absent or any other form gives NULL.
    """
    millis = F.when(ts.rlike(_INT_TEXT), ts.try_cast("bigint"))
    iso = F.when(
        ts.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"),
        (F.regexp_replace(ts, "Z$", "")).try_cast("timestamp_ntz"),
    )
    dmy = F.when(
        ts.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(ts, F.lit("dd.MM.yyyy HH:mm:ss")),
    )
    return F.coalesce(
        F.timestamp_millis(millis).cast("timestamp_ntz"), iso, dmy.cast("timestamp_ntz")
    )


def parse_payloads(feed: DataFrame) -> DataFrame:
    """One row per feed row: typed event fields plus ``valid``.

    ``valid`` is true when the payload is a JSON object whose ``event_id`` is a
    whole number, not a text. Runs as a projection, without a shuffle.
    """
    # The parser stops at the end of the first value. A checksum after the payload
    # is found in its place only if the payload is one value and nothing else.
    mark = F.xxhash64("payload")
    json = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = feed.select("msg_id", "received_at", "payload", mark.alias("mark"), json.alias("json"))

    def text(path: str) -> Column:
        return F.try_variant_get("json", f"$[0].{path}", "string")

    def number(path: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("json", f"$[0].{path}", "variant"))
        return F.when(kind == "BIGINT", F.try_variant_get("json", f"$[0].{path}", "bigint"))

    alone = F.try_variant_get("json", "$[1]", "bigint") == F.col("mark")
    event_id = number("event_id")
    # One struct per row, expanded by ``inline``, so that filters on the
    # parsed fields run after the parser instead of repeating it.
    return parsed.select(F.inline(F.array(F.struct(
        "msg_id",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        "payload",
        (F.coalesce(alone, F.lit(False)) & event_id.isNotNull()).alias("valid"),
        event_id.alias("event_id"),
        _as_bigint(text("account_id")).alias("account_id"),
        parse_event_time(text("ts")).alias("event_ts"),
        text("event").alias("event"),
        text("screen").alias("screen"),
        number("duration_ms").alias("duration_ms"),
        text("props.os").alias("os"),
        text("props.app_version").alias("app_version"),
    ))))


EVENT_COLUMNS = [
    "event_id",
    "account_id",
    "event_ts",
    "event",
    "screen",
    "duration_ms",
    "os",
    "app_version",
    "received_at",
    "msg_id",
]


def first_delivery(events: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``: the delivery with the smallest ``msg_id``.

    ``min(struct(msg_id, ...))`` is a partial aggregate, so each map task
    collapses its own redeliveries before the shuffle; an event delivered
    many times sends at most one row per task.
    """
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "msg_id")]
    best = F.min(F.struct("msg_id", *rest)).alias("b")
    return events.groupBy("event_id").agg(best).select(
        "event_id", *[F.col(f"b.{c}").alias(c) for c in rest], F.col("b.msg_id").alias("msg_id")
    )


def parse_app_events(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (events, quarantine).

    Events: typed, one row per event_id from its first delivery.
    Quarantine: rows whose payload is not a JSON object with a numeric
    event_id, with msg_id, received_at and payload.
    """
    parsed = parse_payloads(feed)
    events = first_delivery(parsed.where("valid").select(*EVENT_COLUMNS))
    quarantine = parsed.where(~F.col("valid")).select("msg_id", "received_at", "payload")
    return events, quarantine
