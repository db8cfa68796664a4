"""Jobs whose result is approximate, written to storage, or parsed from raw text.

Each is checked against a brute-force computation in plain Python, an
exact round trip, or its stated error bound.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablelens.plans import accounts, app, balances, cards, statements, user_functions
from tablelens.sources.app_events import parse_app_events
from tablelens.sources.files import read_table
from tablelens.sources.statements import parse_statement_lines
from tests.conftest import duck_for
from tests.frames import assert_same_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# ---------------------------------------------------------------- approximate


def test_describe_amount_approx_within_rank_error(spark, sf001):
    got = cards.describe_amount_approx(spark, sf001).toPandas().set_index("channel")
    exact = cards.describe_amount_by_channel(spark, sf001).toPandas().set_index("channel")
    vals = (cards.unique_txns(spark, sf001, ["channel", "amount"])
            .select(F.lower(F.trim("channel")).alias("channel"), "amount")
            .where(F.col("amount").isNotNull()).toPandas())
    for ch, part in vals.groupby("channel"):
        s = np.sort(part["amount"].to_numpy())
        n = len(s)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = got.loc[ch, col]
            lo, hi = np.searchsorted(s, v, "left") + 1, np.searchsorted(s, v, "right")
            assert lo <= hi, "quartile must be a value of the channel"
            assert min(abs(r - q * n) for r in range(lo, hi + 1)) <= 0.01 * n
        assert got.loc[ch, "p25"] <= got.loc[ch, "p50"] <= got.loc[ch, "p75"]
        for col in ("count", "mean", "std", "min", "max"):
            assert got.loc[ch, col] == pytest.approx(exact.loc[ch, col])


def test_approx_accounts_per_merchant_error_bound(spark, sf001):
    got = cards.approx_accounts_per_merchant(spark, sf001).toPandas().set_index("merchant_id")
    con = duck_for(sf001)
    exact = con.execute("SELECT merchant_id, count(DISTINCT txn_id) AS exact_txns, count(DISTINCT account_id) AS n "
                        "FROM card_txns WHERE merchant_id IS NOT NULL GROUP BY 1").df().set_index("merchant_id")
    assert len(got) == len(exact)
    joined = got.join(exact)
    assert (joined["n_txns"] == joined["exact_txns"]).all()
    err = (joined["n_accounts_est"] - joined["n"]).abs()
    assert (err <= np.maximum(2, 0.05 * joined["n"])).all()


def test_density_binned_within_bound(spark, sf001):
    exact = cards.amount_density(spark, sf001).toPandas().set_index(["channel", "k"]).sort_index()
    approx = cards.amount_density_binned(spark, sf001).toPandas().set_index(["channel", "k"]).sort_index()
    assert list(exact.index) == list(approx.index)
    assert np.allclose(exact["x"], approx["x"])
    for ch in exact.index.get_level_values(0).unique():
        e, a = exact.loc[ch, "density"], approx.loc[ch, "density"]
        assert (a - e).abs().max() <= 0.005 * e.max()


# ---------------------------------------------------------------- app events


def _brute_events(feed: pd.DataFrame) -> tuple[pd.DataFrame, set]:
    """Parse the feed in plain Python by the stated rules."""
    rows, bad = [], set()
    for msg_id, received_at, payload in feed[["msg_id", "received_at", "payload"]].itertuples(index=False):
        try:
            obj = json.loads(payload)
        except ValueError:
            obj = None
        eid = obj.get("event_id") if isinstance(obj, dict) else None
        if not isinstance(eid, int) or isinstance(eid, bool):
            bad.add(msg_id)
            continue
        ts = obj.get("ts")
        when = None
        if isinstance(ts, int) and not isinstance(ts, bool):
            when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
        elif isinstance(ts, str):
            for fmt in ("%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%SZ", "%d.%m.%Y %H:%M:%S"):
                try:
                    when = dt.datetime.strptime(ts, fmt)
                    break
                except ValueError:
                    pass
        dur = obj.get("duration_ms")
        props = obj.get("props") if isinstance(obj.get("props"), dict) else {}
        rows.append({
            "event_id": eid, "account_id": obj.get("account_id"), "event_ts": when,
            "event": obj.get("event"), "screen": obj.get("screen"),
            "duration_ms": dur if isinstance(dur, int) and not isinstance(dur, bool) else None,
            "os": props.get("os"), "app_version": props.get("app_version"),
            "received_at": received_at, "msg_id": msg_id,
        })
    ev = pd.DataFrame(rows).sort_values("msg_id").drop_duplicates("event_id", keep="first")
    return ev, bad


@pytest.fixture(scope="module")
def brute_events(spark, sf001):
    feed = read_table(spark, sf001, "app_events").toPandas()
    return _brute_events(feed)


def test_ingest_app_events_matches_python_parse(spark, sf001, brute_events):
    expected, bad = brute_events
    out = os.path.join(scratch(), "ingest")
    got = app.ingest_app_events_json(spark, sf001, out=out).toPandas()
    assert_same_rows(got, expected[got.columns.tolist()].astype(object), key=["event_id"])
    quarantine = spark.read.parquet(f"{out}/quarantine").toPandas()
    assert set(quarantine["msg_id"]) == bad
    with pytest.raises(AnalysisException):
        app.ingest_app_events_json(spark, sf001, out=out)
    app.ingest_app_events_json(spark, sf001, out=out, overwrite=True)


def test_app_daily_jobs_match_python(spark, sf001, brute_events):
    ev = brute_events[0].dropna(subset=["event_ts"]).copy()
    ev["day"] = pd.to_datetime(ev["event_ts"]).dt.date
    days = pd.date_range(ev["day"].min(), ev["day"].max(), freq="D").date
    g = ev.groupby("day")
    funnel = pd.DataFrame({"day": days})
    funnel["n_start"] = [int((g.get_group(d)["event"] == "transfer_start").sum()) if d in g.groups else 0 for d in days]
    funnel["n_done"] = [int((g.get_group(d)["event"] == "transfer_done").sum()) if d in g.groups else 0 for d in days]
    funnel["n_accounts"] = [g.get_group(d)["account_id"].nunique() if d in g.groups else 0 for d in days]
    funnel["conversion"] = [d / s if s else None for s, d in zip(funnel["n_start"], funnel["n_done"])]
    assert_same_rows(app.app_transfer_funnel_daily(spark, sf001).toPandas(), funnel.astype(object), key=["day"])
    ev["os"] = ev["os"].fillna("unknown")
    active = ev.groupby(["day", "os"]).agg(n_events=("event_id", "size"),
                                           n_accounts=("account_id", "nunique")).reset_index()
    assert_same_rows(app.daily_active_app_accounts(spark, sf001).toPandas(), active.astype(object),
                     key=["day", "os"])


def test_app_event_parser_cases(spark):
    # Made-up payloads covering each time format and each malformed case.
    feed = [
        (1, dt.datetime(2024, 1, 1), '{"event_id": 1, "ts": "2024-01-01T10:00:00.5Z", "duration_ms": 5}'),
        (2, dt.datetime(2024, 1, 1), '{"event_id": 2, "ts": 1704103200000, "duration_ms": "n/a"}'),
        (3, dt.datetime(2024, 1, 1), '{"event_id": 3, "ts": "01.01.2024 10:00:00", "debug": {"x": 1}}'),
        (4, dt.datetime(2024, 1, 1), '{"event_id": 4, "ts": null}'),
        (5, dt.datetime(2024, 1, 1), '{"event_id": 5}'),
        (6, dt.datetime(2024, 1, 1), '{"event_id": 6, "account_id": 4'),
        (7, dt.datetime(2024, 1, 1), '[1, 2]'),
        (8, dt.datetime(2024, 1, 1), '{"event_id": "x"}'),
        (9, dt.datetime(2024, 1, 1, 0, 5), '{"event_id": 1, "ts": "2024-01-01T10:00:00.5Z", "duration_ms": 5}'),
        (10, dt.datetime(2024, 1, 1), '{"event_id": 10, "ts": "2024/01/01 10:00"}'),
    ]
    df = spark.createDataFrame(feed, "msg_id bigint, received_at timestamp_ntz, payload string")
    events, bad = parse_app_events(df)
    got = {r["event_id"]: r for r in events.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 10]
    assert got[1]["msg_id"] == 1 and got[1]["event_ts"] == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert got[1]["duration_ms"] == 5 and got[2]["duration_ms"] is None
    assert got[2]["event_ts"] == dt.datetime(2024, 1, 1, 10, 0) == got[3]["event_ts"]
    assert got[4]["event_ts"] is None and got[5]["event_ts"] is None and got[10]["event_ts"] is None
    assert sorted(r["msg_id"] for r in bad.collect()) == [6, 7, 8]


# ---------------------------------------------------------------- statements


def test_statement_parser_cases(spark):
    # Made-up export lines: header, quoted fields, thousands separators, and each kind of bad line.
    lines = [
        ("f.csv", 1, "Дата операции;Счёт;Сумма;Валюта;Описание;Категория"),
        ("f.csv", 2, "03.08.2024 01:49;40817000000001090;-443,75;rub ;Возврат;"),
        ("f.csv", 3, '02.10.2024 10:58;40817000000000862;21 921,94;RUB;"Оплата ""Абонемент""";Комиссии\r'),
        ("f.csv", 4, '2024-05-23 17:42:28;40817000000000490;-1 954,04;RUB;"Перевод; по договору";Спорт'),
        ("f.csv", 5, ""),
        ("f.csv", 6, "  \r"),
        ("f.csv", 7, "Итого за период;;1310,99;;;"),
        ("f.csv", 8, "03.08.2024 01:49;40817000000001090;-443,75"),
        ("f.csv", 9, "31.02.2024 01:49;40817000000001090;5,00;RUB;x;y"),
        ("f.csv", 10, "03.08.2024 01:49;40817000000001090;n/a;RUB;x;y"),
        ("f.csv", 11, "03.08.2024 01:49;40817000000001090;1 23,00;RUB;x;y"),
        ("g.csv", 1, "Дата операции;Счёт;Сумма;Валюта;Описание;Категория"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    ops, bad = parse_statement_lines(df)
    got = {r["line_no"]: r for r in ops.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2]["amount"] == -443.75 and got[2]["currency"] == "RUB" and got[2]["category"] is None
    assert got[3]["description"] == 'Оплата "Абонемент"' and got[3]["amount"] == 21921.94
    assert got[3]["category"] == "Комиссии"
    assert got[4]["description"] == "Перевод; по договору" and got[4]["amount"] == -1954.04
    assert got[4]["op_ts"] == dt.datetime(2024, 5, 23, 17, 42, 28)
    assert got[2]["op_ts"] == dt.datetime(2024, 8, 3, 1, 49) and got[2]["account_id"] == 40817000000001090
    assert sorted(r["line_no"] for r in bad.collect()) == [7, 8, 9, 10, 11]


def test_ingest_statement_writes_both_tables(spark, sf001):
    out = os.path.join(scratch(), "stmt")
    ops = statements.ingest_statement_csv(spark, sf001, out=out)
    raw = read_table(spark, sf001, "statement_lines")
    bad = spark.read.parquet(f"{out}/quarantine")
    blank = raw.where((F.col("line_no") != 1) & (F.trim(F.regexp_replace("line", r"\s", " ")) == "")).count()
    headers = raw.where(F.col("line_no") == 1).count()
    assert ops.count() + bad.count() + blank + headers == raw.count()
    with pytest.raises(AnalysisException):
        statements.ingest_statement_csv(spark, sf001, out=out)


def test_repeated_lines_with_many_buckets(spark, sf001):
    few = statements.flag_repeated_statement_lines(spark, sf001).toPandas()
    many = statements.flag_repeated_statement_lines(spark, sf001, partitions=60).toPandas()
    assert_same_rows(many, few, key=["file_name", "line_no"])


# ---------------------------------------------------------------- writers


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_balances_round_trip(spark, sf001, fmt):
    out = os.path.join(scratch(), f"bal_{fmt}")
    back = balances.write_balances_by_month(spark, sf001, out=out, fmt=fmt)
    src = read_table(spark, sf001, "balance_snapshots").withColumn("as_of_month", F.trunc("as_of", "month"))
    nan_free = lambda d: d.withColumn("balance", F.nanvl("balance", F.lit(None).cast("double")))
    assert back.count() == src.count()
    assert nan_free(back).exceptAll(nan_free(src)).count() == 0
    assert nan_free(src).exceptAll(nan_free(back)).count() == 0
    assert sorted(os.listdir(out))[0].startswith("_") or any(n.startswith("as_of_month=") for n in os.listdir(out))
    with pytest.raises(AnalysisException):
        balances.write_balances_by_month(spark, sf001, out=out, fmt=fmt)
    assert balances.write_balances_by_month(spark, sf001, out=out, fmt=fmt, overwrite=True).count() == src.count()


def test_clean_card_txns_partitioned_and_guarded(spark, sf001):
    out = os.path.join(scratch(), "clean")
    got = cards.clean_card_txns(spark, sf001, out=out)
    assert any(n.startswith("txn_month=") for n in os.listdir(out))
    assert got.count() == read_table(spark, sf001, "card_txns").select("txn_id").distinct().count()
    with pytest.raises(AnalysisException):
        cards.clean_card_txns(spark, sf001, out=out)


def test_monthly_segment_share_written(spark, sf001):
    out = os.path.join(scratch(), "seg")
    got = accounts.monthly_segment_spend_share(spark, sf001, out=out)
    sums = got.groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-5 for r in sums)
    with pytest.raises(AnalysisException):
        accounts.monthly_segment_spend_share(spark, sf001, out=out)


# ---------------------------------------------------------------- sampling, user functions


def test_sample_is_nested_and_reproducible(spark, sf001):
    small = cards.sample_card_txns(spark, sf001, fraction=0.01)
    big = cards.sample_card_txns(spark, sf001, fraction=0.05)
    assert small.exceptAll(big).count() == 0
    again = cards.sample_card_txns(spark, sf001, fraction=0.01)
    assert small.exceptAll(again).count() == 0 and small.count() == again.count()


def test_user_function_on_txns_matches_pandas(spark, sf001):
    got = user_functions.user_function_on_txns(spark, sf001).toPandas()
    expected = got[["txn_id", "account_id", "description"]].copy()
    expected["kind"] = user_functions.describe_kind(expected["description"])
    assert_same_rows(got, expected, key=["txn_id"])


def test_user_function_per_account_matches_pandas(spark, sf001):
    got = user_functions.user_function_per_account(spark, sf001).toPandas()
    txns = cards.unique_txns(spark, sf001, ["account_id", "channel", "amount", "txn_ts"]).toPandas()
    expected = pd.concat([user_functions.channel_profile(g) for _, g in txns.groupby("account_id")])
    assert_same_rows(got, expected.reset_index(drop=True), key=["account_id", "channel"])


@pytest.mark.parametrize("name", ["running_spend_per_account", "gap_since_previous_txn",
                                  "rolling_5_purchase_mean"])
def test_per_account_order_with_many_buckets(spark, sf001, name):
    from tablelens.plans.oracles import ORACLE_SQL

    expected = duck_for(sf001).execute(ORACLE_SQL[name]).df()
    got = getattr(cards, name)(spark, sf001, partitions=20).toPandas()
    assert_same_rows(got, expected, key=["txn_id"])


def test_app_sessions_with_many_buckets(spark, sf001):
    from tablelens.plans.oracles import ORACLE_SQL

    expected = duck_for(sf001).execute(ORACLE_SQL["app_session_lengths"]).df()
    got = app.app_session_lengths(spark, sf001, partitions=20).toPandas()
    assert_same_rows(got, expected, key=["account_id", "day"])


def test_event_payloads_are_parsed_strictly(spark):
    # Payloads made up for this test.
    good = {
        '{"event_id": 1, "duration_ms": 5, "props": {"os": "ios"}} ': (1, 5, "ios"),
        '{"event_id": 2, "duration_ms": "5", "props": "x"}': (2, None, None),
        '{"event_id": 3, "duration_ms": null}': (3, None, None),
    }
    bad = ['{"event_id": "11"}', "{'event_id': 12}", '{"event_id": 13} x', '{"event_id": 14},{"event_id": 15}',
           '{"event_id": 16}]', '{"event_id": NaN}', '{"event_id": null}', '[{"event_id": 17}]', "null", "", None]
    rows = [(i, p) for i, p in enumerate([*good, *bad])]
    feed = spark.createDataFrame(rows, "msg_id long, payload string").withColumn("received_at", F.current_timestamp())
    events, quarantine = parse_app_events(feed)
    assert {(e.event_id, e.duration_ms, e.os) for e in events.collect()} == set(good.values())
    assert {q.payload for q in quarantine.collect()} == set(bad)
