"""Jobs about customers and categories against plain Python, on small tables with gaps, ties and repeated rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
import random
import statistics
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablelens.plans import app, categories, customers, loans, statements

TS = pa.timestamp("us")
SCHEMAS = {
    "card_txns": {"txn_id": pa.int64(), "account_id": pa.int64(), "merchant_id": pa.int64(), "txn_ts": TS, "amount": pa.float64(),
                  "currency": pa.string(), "channel": pa.string(), "status": pa.string(), "cashback": pa.float64(),
                  "posted_at": TS},
    "accounts": {"account_id": pa.int64(), "branch_id": pa.int32(), "opened_at": TS, "segment": pa.string(),
                 "gender": pa.string(), "tariff": pa.string()},
    "branches": {"branch_id": pa.int32(), "region_name": pa.string()},
    "merchants": {"merchant_id": pa.int64(), "category": pa.string()},
    "balance_snapshots": {"account_id": pa.int64(), "as_of": pa.date32(), "loaded_at": TS, "balance": pa.float64(),
                          "overdraft_used": pa.float64(), "currency": pa.string()},
    "loan_applications": {"application_id": pa.int64(), "account_id": pa.int64(), "applied_at": TS, "amount_requested": pa.float64(),
                          "decision": pa.string(), "term_months": pa.int32(), "age": pa.int32(), "income_declared": pa.float64(),
                          "employment_years": pa.float64(), "existing_debt": pa.float64(), "rate_pct": pa.float64()},
    "statement_lines": {"file_name": pa.string(), "line_no": pa.int32(), "line": pa.string()},
    "card_statement_lines": {"file_name": pa.string(), "line_no": pa.int32(), "line": pa.string()},
    "app_events": {"msg_id": pa.int64(), "received_at": TS, "payload": pa.string()},
}
START = dt.datetime(2024, 1, 1)
NAN = float("nan")


def made_up_tables(seed: int, busy: bool = False) -> dict[str, list[dict]]:
    """Random rows on few days, amounts and accounts, so that ties and shared keys are common."""
    r = random.Random(seed)
    when = lambda: START + dt.timedelta(days=r.randrange(150), hours=r.randrange(3), minutes=r.randrange(2), seconds=r.randrange(2))
    account = lambda: 1 if busy and r.random() < 0.7 else r.randrange(1, 9)
    txns = [dict(txn_id=i, account_id=account(), merchant_id=r.choice([None, 1, 2, 3, 4, 5, 99]), txn_ts=when(),
                 amount=r.choice([None, NAN, -5.0, 10.0, 217.5, 217.5, 33.33, 0.1]), currency=r.choice(["RUB", " rub", "USD", "RUB", None]),
                 channel=r.choice(["pos", "Online ", "atm", "POS"]), status=r.choice(["approved"] * 4 + ["declined"]), cashback=None)
            for i in range(400)]
    loads = [dict(account_id=account(), as_of=dt.date(2024, 1, 1) + dt.timedelta(days=r.randrange(20)), loaded_at=when(),
                  balance=r.choice([None, NAN, 1.0, -2.0, 3.5, 8.0])) for _ in range(300)]
    loads = list({(x["account_id"], x["as_of"], x["loaded_at"]): x for x in loads}.values())
    seen_at = [x["loaded_at"] for x in loads] + [x["txn_ts"] for x in txns]
    tables = {
        "card_txns": txns + r.sample(txns, 40),
        "accounts": [dict(account_id=a, branch_id=r.choice([1, 2, 3, 999, None]), opened_at=when(),
                          segment=r.choice(["Mass", " premium", "private", "other", None])) for a in range(1, 8)],
        "branches": [dict(branch_id=b, region_name=n) for b, n in ((1, "North"), (2, "South"), (3, "South"), (4, "West"))],
        "merchants": [dict(merchant_id=m, category=c) for m, c in ((1, "Food"), (2, "food "), (3, "Travel"), (4, None), (5, ""))],
        "balance_snapshots": loads + r.sample(loads, 30),
        "loan_applications": [dict(application_id=i, account_id=account(), applied_at=r.choice([when(), r.choice(seen_at)]),
                                   amount_requested=r.choice([None, NAN, 5.0]), decision=r.choice([None, "approved"])) for i in range(80)],
    }
    tables["accounts"] += tables["accounts"][:2]
    return tables


def folder_with(tables: dict[str, list[dict]], files: int = 1) -> str:
    """A new folder with the tables; those left out are empty."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, columns in SCHEMAS.items():
        os.mkdir(f"{folder}/{name}.parquet")
        for k in range(files):
            rows = pa.Table.from_pylist(tables.get(name, [])[k::files], schema=pa.schema(list(columns.items())))
            pq.write_table(rows, f"{folder}/{name}.parquet/part-{k}.parquet")
    return folder


def number(x: float | None) -> float | None:
    return None if x is None or math.isnan(x) else x


def bought(tables: dict) -> list[dict]:
    """The purchases among the transactions, each once."""
    rows = {t["txn_id"]: t for t in tables["card_txns"]}.values()
    return [t for t in rows if t["status"] == "approved" and t["channel"].strip().lower() in ("pos", "online")
            and (t["currency"] or "").strip().upper() == "RUB" and (number(t["amount"]) or 0) > 0]


def same(df, expected: list[tuple], key: int = 1) -> None:
    """The rows of ``df`` are ``expected``; the first ``key`` columns tell rows apart."""
    order = lambda row: tuple((v is not None, v) for v in row[:key])
    got = sorted((tuple(r) for r in df.collect()), key=order)
    expected = sorted(expected, key=order)
    assert [r[:key] for r in got] == [r[:key] for r in expected]
    for a, b in zip(got, expected):
        assert a == tuple(pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v for v in b)


@pytest.fixture(scope="module", params=[(1, False), (2, True)], ids=["even", "busy account"])
def case(request):
    tables = made_up_tables(*request.param)
    return tables, folder_with(tables), 7 if request.param[1] else None


def test_loan_applicant_snapshot(spark, case):
    tables, folder, partitions = case
    expected = []
    for l in tables["loan_applications"]:
        at, mine = l["applied_at"], lambda rows: [x for x in rows if x["account_id"] == l["account_id"]]
        valid = {}
        for s in sorted(mine(tables["balance_snapshots"]), key=lambda s: s["loaded_at"]):
            if s["loaded_at"] <= at:
                valid[s["as_of"]] = number(s["balance"])
        day = max((d for d, b in valid.items() if b is not None), default=None)
        recent = [t["amount"] for t in mine(bought(tables)) if at - dt.timedelta(days=90) <= t["txn_ts"] < at]
        earlier = sum(x["applied_at"] < at for x in mine(tables["loan_applications"]))
        expected.append((l["application_id"], l["account_id"], at, l["decision"], day, valid.get(day), len(recent), float(sum(recent)), earlier))
    same(loans.loan_applicant_snapshot(spark, folder, partitions), expected)


def test_customer_timeline(spark, case):
    tables, folder, partitions = case
    events = [("account", a["account_id"], a["account_id"], a["opened_at"], None, None)
              for a in {a["account_id"]: a for a in tables["accounts"]}.values()]
    events += [("card", t["txn_id"], t["account_id"], t["txn_ts"], number(t["amount"]), t["status"])
               for t in {t["txn_id"]: t for t in tables["card_txns"]}.values()]
    events += [("loan", l["application_id"], l["account_id"], l["applied_at"], number(l["amount_requested"]), l["decision"])
               for l in tables["loan_applications"]]
    times = defaultdict(set)
    for e in events:
        times[e[2]].add(e[3])
    before = lambda e: max((t for t in times[e[2]] if t < e[3]), default=None)
    expected = [(*e, (e[3] - before(e)) / dt.timedelta(days=1) if before(e) else None) for e in events]
    same(customers.customer_timeline(spark, folder, partitions), expected, key=2)


def test_customer_rfm_scores(spark, case):
    tables, folder, partitions = case
    rows = defaultdict(list)
    for t in bought(tables):
        rows[t["account_id"]].append(t)
    last = max(t["txn_ts"].date() for t in bought(tables))
    measures = {a: ((last - max(t["txn_ts"] for t in r).date()).days, len(r), round(sum(t["amount"] for t in r), 2)) for a, r in rows.items()}
    score = lambda worse: 1 + 5 * worse // len(measures)
    expected = [(a, *m, score(sum(o[0] > m[0] for o in measures.values())), score(sum(o[1] < m[1] for o in measures.values())),
                 score(sum(o[2] < m[2] for o in measures.values()))) for a, m in measures.items()]
    same(customers.customer_rfm_scores(spark, folder, partitions), expected)


def test_purchase_cohort_retention(spark, case):
    tables, folder, _ = case
    month = lambda t: t["txn_ts"].date().replace(day=1)
    first, spend, active = {}, Counter(), defaultdict(set)
    for t in bought(tables):
        first[t["account_id"]] = min(first.get(t["account_id"], month(t)), month(t))
    for t in bought(tables):
        spend[first[t["account_id"]], month(t)] += t["amount"]
        active[first[t["account_id"]], month(t)].add(t["account_id"])
    expected = []
    for cohort, size in Counter(first.values()).items():
        for k in range(max(map(month, bought(tables))).month - cohort.month + 1):
            at = cohort, cohort.replace(month=cohort.month + k)
            expected.append((cohort, k, size, len(active[at]), len(active[at]) / size, float(spend[at])))
    same(customers.purchase_cohort_retention(spark, folder), expected, key=2)


def test_active_customers_trend(spark, case):
    tables, folder, _ = case
    days = [(t["txn_ts"].date(), t["account_id"]) for t in bought(tables)]
    expected, day = [], min(days)[0]
    while day <= max(days)[0]:
        within = [len({a for d, a in days if day - dt.timedelta(days=n) < d <= day}) for n in (1, 7, 30)]
        expected.append((day, *within, within[0] / within[2] if within[2] else None))
        day += dt.timedelta(days=1)
    same(customers.active_customers_trend(spark, folder), expected)


def test_spend_concentration_curve(spark, case):
    tables, folder, partitions = case
    spend = Counter()
    for t in bought(tables):
        spend[t["account_id"]] += t["amount"]
    largest = sorted(spend.values(), reverse=True)
    tops = [(pct, largest[: -(-pct * len(largest) // 100)]) for pct in range(101)]
    expected = [(pct, len(top), float(sum(top)), sum(top) / sum(largest), top[-1] if top else None) for pct, top in tops]
    same(customers.spend_concentration_curve(spark, folder, partitions), expected)


def test_region_segment_mean_purchase(spark, case):
    tables, folder, _ = case
    accounts = {a["account_id"]: a for a in tables["accounts"]}
    regions = {b["branch_id"]: b["region_name"] for b in tables["branches"]}
    amounts = defaultdict(list)
    for t in bought(tables):
        a = accounts.get(t["account_id"], {"branch_id": None, "segment": None})
        segment = (a["segment"] or "").strip().lower()
        if a["branch_id"] in regions and segment in customers.SEGMENTS:
            for region, s in itertools.product((regions[a["branch_id"]], None), (segment, "all")):
                amounts[region, s].append(t["amount"])
    mean = lambda rows: statistics.fmean(rows) if rows else None
    expected = [(r, len(amounts.get((r, "all"), ())), *[mean(amounts.get((r, s))) for s in (*customers.SEGMENTS, "all")])
                for r in {r for r, _ in amounts} | {None}]
    same(customers.region_segment_mean_purchase(spark, folder), expected)


def test_category_affinity(spark, case):
    tables, folder, _ = case
    names = {m["merchant_id"]: m["category"].strip().lower() for m in tables["merchants"] if (m["category"] or "").strip()}
    baskets = defaultdict(set)
    for t in bought(tables):
        if t["merchant_id"] in names:
            baskets[t["account_id"], t["txn_ts"].date()].add(names[t["merchant_id"]])
    alone = Counter(c for b in baskets.values() for c in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    expected = [(a, b, alone[a], alone[b], n, n * len(baskets) / (alone[a] * alone[b])) for (a, b), n in pairs.items()]
    same(categories.category_affinity(spark, folder), expected, key=2)


def category_totals(tables: dict, period) -> tuple[Counter, list, list]:
    names = {m["merchant_id"]: (m["category"] or "").strip().lower() or "unknown" for m in tables["merchants"]}
    spend = Counter()
    for t in bought(tables):
        if t["merchant_id"] in names:
            spend[names[t["merchant_id"]], period(t["txn_ts"].date())] += t["amount"]
    low, high = min(p for _, p in spend), max(p for _, p in spend)
    days = [low + dt.timedelta(days=k) for k in range((high - low).days + 1)]
    return spend, sorted({c for c, _ in spend}), sorted(set(map(period, days)))


def test_daily_spend_anomalies(spark, case):
    tables, folder, _ = case
    spend, names, days = category_totals(tables, lambda day: day)
    expected = []
    for name in names:
        for k, day in enumerate(days):
            x, before = float(spend[name, day]), [spend[name, d] for d in days[max(k - 28, 0) : k]]
            m, s = (statistics.fmean(before), statistics.stdev(before)) if k >= 28 else (None, None)
            z = (x - m) / s if s else None
            expected.append((name, day, x, m, s, z, None if z is None else abs(z) > 3))
    same(categories.daily_spend_anomalies(spark, folder), expected, key=2)


def test_monthly_category_stack(spark, case):
    tables, folder, _ = case
    spend, names, months = category_totals(tables, lambda day: day.replace(day=1))
    total = {c: round(100 * sum(spend[c, m] for m in months)) for c in names}
    expected = []
    for month in months:
        top, whole = 0.0, sum(spend[c, month] for c in names)
        for k, name in enumerate(sorted(names, key=lambda c: (-total[c], c))):
            share = spend[name, month] / whole
            expected.append((month, name, k, float(spend[name, month]), share, top, top + share))
            top += share
    same(categories.monthly_category_stack(spark, folder), expected, key=2)


def test_statement_card_overlap(spark, case):
    tables, _, _ = case
    rows, r = [], random.Random(3)
    for k, t in enumerate(r.sample(tables["card_txns"], 150), 2):
        amount = number(t["amount"]) or 1.0
        shift = dt.timedelta(minutes=r.choice([0, 0, 1]))
        rows.append((k, t["txn_ts"] + shift, t["account_id"], r.choice([-1, -1, 1]) * amount))
    text = lambda k, ts, a, x: dict(file_name="f", line_no=k, line=f"{ts:%d.%m.%Y %H:%M};{a};{x:.2f};RUB;d;".replace(".", ",").replace(f"{ts:%d,%m,%Y}", f"{ts:%d.%m.%Y}"))
    lines = [text(*row) for row in rows] + [dict(file_name="f", line_no=1, line="header"), dict(file_name="f", line_no=999, line="")]
    folder = folder_with({**tables, "statement_lines": lines, "card_statement_lines": lines[:50]})
    minute = lambda ts: ts.replace(second=0, microsecond=0)
    txns = {t["txn_id"]: t for t in tables["card_txns"] if number(t["amount"]) is not None}.values()
    expected = [
        (source, "f", k, t["txn_id"], a, minute(ts), t["txn_ts"], x)
        for source, part in (("statement_lines", rows), ("card_statement_lines", rows[:50]))
        for k, ts, a, x in part
        for t in txns
        if t["account_id"] == a and minute(t["txn_ts"]) == minute(ts) and round(t["amount"] * 100) == -round(x * 100)
    ]
    assert len(expected) > 50
    same(statements.statement_card_overlap(spark, folder), expected, key=4)


def test_app_last_seen_in_any_order(spark):
    r = random.Random(4)
    events = [dict(event_id=i, account_id=r.choice([1, 1, 2, 3, None]), event=r.choice(["login", "logout", None]),
                   ts=r.choice([None, f"2024-01-0{r.randrange(1, 5)}T10:00:00Z"]), props=r.choice([{}, {"os": "ios", "app_version": "1"}, {"os": "android"}]))
              for i in range(200)]
    feed = [json.dumps(e) for e in events + r.sample(events, 60)] + ["{", "[]"]
    expected = []
    for account in (1, 2, 3):
        mine = sorted((e for e in events if e["account_id"] == account and e["ts"]), key=lambda e: (e["ts"], e["event_id"]))
        at = lambda e: dt.datetime.fromisoformat(e["ts"]).replace(tzinfo=None)
        last = mine[-1]
        expected.append((account, len(mine), at(mine[0]), at(last), last["event"], last["props"].get("os"), last["props"].get("app_version")))
    for files in (1, 4):
        r.shuffle(feed)
        rows = [dict(msg_id=i, received_at=START, payload=p) for i, p in enumerate(feed)]
        same(app.app_last_seen(spark, folder_with({"app_events": rows}, files), files_per_batch=1), expected)


JOBS = [app.app_last_seen, categories.category_affinity, categories.daily_spend_anomalies, categories.monthly_category_stack,
        customers.active_customers_trend, customers.customer_rfm_scores, customers.customer_timeline, customers.purchase_cohort_retention,
        customers.spend_concentration_curve, loans.loan_applicant_snapshot, statements.statement_card_overlap]


def test_empty_tables_give_no_rows(spark):
    folder = folder_with({})
    for job in JOBS:
        assert job(spark, folder).collect() == [], job.__name__
    assert [tuple(r) for r in customers.region_segment_mean_purchase(spark, folder).collect()] == [(None, 0, None, None, None, None)]
