"""Jobs about cash flow, refunds, overdrafts and group summaries against plain Python, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablelens.plans import accounts, cash, customers, loans
from tests.test_customer_jobs import NAN, bought, folder_with, made_up_tables, number, same

HEADER = "Дата операции;Счёт;Сумма;Валюта;Описание;Категория"


def with_more(seed: int, busy: bool) -> dict[str, list[dict]]:
    """The made-up tables with refunds of several sizes, booking times, both exports, attributes and loan measures."""
    r = random.Random(seed)
    tables = made_up_tables(seed, busy)
    for t in {id(t): t for t in tables["card_txns"]}.values():
        t["amount"] = r.choice([None, NAN, 0.0, 10.0, 217.5, 217.5, 33.33, 64.0, 0.1, -10.0, -217.5, -33.0, -64.01, -0.1, -500.0])
        t["posted_at"] = r.choice([None, t["txn_ts"] + dt.timedelta(minutes=r.randrange(3), seconds=30)])
        t["merchant_id"] = r.choice([None, 1, 1, 1, 2])
    for a in {id(a): a for a in tables["accounts"]}.values():
        a["gender"], a["tariff"] = r.choice(["M", "m ", None, "n/a", ""]), r.choice(["Base", "\tbase"])
    for l in tables["loan_applications"]:
        l |= dict(term_months=r.choice([0, 12, 24, 24]), age=r.choice([None, 30, 31, 150]), income_declared=r.choice([None, NAN, 1.0, 2.0]))
    for name in ("statement_lines", "card_statement_lines"):
        lines = []
        for t in r.sample(tables["card_txns"], 80):
            amount = r.choice([-217.5, -(number(t["amount"]) or 1.0)])
            when = r.choice([t["txn_ts"], t["posted_at"] or t["txn_ts"], t["txn_ts"] + dt.timedelta(days=1)])
            text = f"{amount:.2f}".replace(".", ",")
            lines.append(f"{when:%d.%m.%Y %H:%M};{t['account_id']};{text};{r.choice(['RUB', 'rub', ''])};x;")
        lines += r.sample(lines, 10) + ["", "broken;line"]
        tables[name] = [dict(file_name=f, line_no=n + 1, line=l) for f in "ab" for n, l in enumerate([HEADER, *(lines[:60] if f == "a" else lines[40:])])]
    return tables


@pytest.fixture(scope="module", params=[(3, False), (4, True)], ids=["even", "busy account"])
def case(request):
    tables = with_more(*request.param)
    return tables, folder_with(tables), 7 if request.param[1] else None


def unique(rows: list[dict], key: str) -> list[dict]:
    return list({x[key]: x for x in rows}.values())


def approved(tables: dict) -> list[dict]:
    return [t for t in unique(tables["card_txns"], "txn_id") if t["status"] == "approved" and number(t["amount"]) is not None]


def balances(tables: dict) -> dict[int, dict[dt.date, float]]:
    """Each account's valid balances by day, in order."""
    valid: dict = {}
    for s in sorted(tables["balance_snapshots"], key=lambda s: s["loaded_at"]):
        valid[s["account_id"], s["as_of"]] = number(s["balance"])
    found: dict = defaultdict(dict)
    for (account, day), balance in sorted(valid.items()):
        if balance is not None:
            found[account][day] = balance
    return found


def test_refund_origins(spark, case):
    tables, folder, partitions = case
    rows, expected = approved(tables), []
    shop = lambda t: (t["account_id"], t["merchant_id"], (t["currency"] or "").strip().upper())
    for t in rows:
        if t["amount"] < 0:
            fit = [p for p in rows if shop(p) == shop(t) and t["merchant_id"] and t["currency"] and p["txn_ts"] < t["txn_ts"] and p["amount"] >= -t["amount"]]
            p = min(fit, key=lambda p: (p["amount"] != -t["amount"], -p["txn_ts"].timestamp(), p["txn_id"]), default=None)
            of = (p["txn_id"], p["txn_ts"], p["amount"], (t["txn_ts"] - p["txn_ts"]) / dt.timedelta(days=1), -t["amount"] / p["amount"]) if p else (None,) * 5
            expected.append((t["txn_id"], t["account_id"], t["merchant_id"], t["txn_ts"], -t["amount"], *of))
    assert any(e[5] for e in expected) and any(not e[5] for e in expected)
    same(cash.refund_origins(spark, folder, partitions=partitions), expected)


def test_monthly_cash_flow(spark, case):
    tables, folder, _ = case
    minute = lambda t: t and t.replace(second=0, microsecond=0)
    reported = {(t["account_id"], round(-100 * t["amount"]), minute(at)) for t in tables["card_txns"] if number(t["amount"]) is not None
                for at in (t["txn_ts"], t["posted_at"])}
    flows = [(1, t["account_id"], t["txn_ts"], t["currency"], -t["amount"]) for t in approved(tables)]
    for name in ("statement_lines", "card_statement_lines"):
        seen = set()
        for l in tables[name]:
            fields = l["line"].split(";")
            if l["line_no"] > 1 and len(fields) == 6 and (l["file_name"], l["line"]) not in seen:
                at, amount = dt.datetime.strptime(fields[0], "%d.%m.%Y %H:%M"), float(fields[2].replace(",", "."))
                if (int(fields[1]), round(100 * amount), at) not in reported:
                    flows.append((0, int(fields[1]), at, fields[3], amount))
            seen.add((l["file_name"], l["line"]))
    groups = defaultdict(list)
    for card, account, at, currency, amount in flows:
        groups[account, at.date().replace(day=1), (currency or "").strip().upper() or "UNKNOWN"].append((card, amount))
    expected = [(*k, sum(c for c, _ in v), sum(1 - c for c, _ in v), sum(a for _, a in v if a > 0), -sum(a for _, a in v if a < 0), sum(a for _, a in v))
                for k, v in groups.items()]
    assert any(e[4] for e in expected)
    same(cash.monthly_cash_flow(spark, folder), expected, key=3)


def test_overdraft_episodes(spark, case):
    tables, folder, _ = case
    expected = []
    for account, days in balances(tables).items():
        run: list = []
        for day, balance in [*days.items(), (None, 0.0)]:
            if balance < 0:
                run.append((balance, day))
            elif run:
                start, low = run[0][1], min(run)
                expected.append((account, start, run[-1][1], day, (day - start).days if day else None, *low))
                run = []
    same(cash.overdraft_episodes(spark, folder), expected, key=2)


def test_monthly_balance_bridge(spark, case):
    tables, folder, _ = case
    tables = tables | {"balance_snapshots": [s | {"as_of": s["as_of"] + dt.timedelta(days=s["as_of"].day % 3 * 75)} for s in tables["balance_snapshots"]]}
    by_account = balances(tables)
    days = [d for b in by_account.values() for d in b]
    month, expected, before = min(days).replace(day=1), [], {}
    while month <= max(days):
        after = (month + dt.timedelta(days=32)).replace(day=1)
        now = {a: [v for d, v in b.items() if d < after][-1] for a, b in by_account.items() if min(b) < after}
        new = [v for a, v in now.items() if a not in before]
        moves = [now[a] - v for a, v in before.items()]
        expected.append((month, float(sum(before.values())), len(new), float(sum(new)), float(sum(m for m in moves if m > 0)),
                         float(-sum(m for m in moves if m < 0)), float(sum(now.values()))))
        month, before = after, now
    assert len(expected) > 3
    same(cash.monthly_balance_bridge(spark, folder_with(tables)), expected)


def test_account_attribute_mix(spark, case):
    tables, folder, _ = case
    known = lambda v: {"": "unknown", "n/a": "unknown"}.get((v or "").strip().lower(), (v or "").strip().lower())
    rows = unique(tables["accounts"], "account_id")
    counts = Counter(tuple(known(a[c]) for c in ("segment", "gender", "tariff")) for a in rows)
    same(accounts.account_attribute_mix(spark, folder), [(*k, n, n / len(rows)) for k, n in counts.items()], key=3)


def test_loan_measures_by_decision(spark, case):
    tables, folder, _ = case
    measures = ["amount_requested", "term_months", "age", "income_declared", "employment_years", "existing_debt", "rate_pct"]
    groups: dict = {}
    for l in tables["loan_applications"]:
        for m in measures:
            value = l.get(m)
            groups.setdefault((l["decision"] or "pending", m), []).extend([] if value is None or math.isnan(value) else [float(value)])
    expected = []
    for k, v in groups.items():
        q = [float(x) for x in np.quantile(v, [0.25, 0.5, 0.75, 0.9])] if v else [None] * 4
        mode = min(v, key=lambda x: (-v.count(x), x), default=None)
        expected.append((*k, len(v), statistics.fmean(v) if v else None, statistics.stdev(v) if len(v) > 1 else None,
                         min(v, default=None), *q, max(v, default=None), mode))
    same(loans.loan_measures_by_decision(spark, folder), expected, key=2)


def test_customer_pair_grid_by_segment(spark, case):
    tables, folder, _ = case
    last = {a: list(b.values())[-1] for a, b in balances(tables).items()}
    names = ["n_purchases", "spend", "last_balance"]
    scale = lambda x: None if x is None else round(math.copysign(math.log10(1 + abs(x)), x), 6)
    rows = []
    for a in unique(tables["accounts"], "account_id"):
        mine = [t["amount"] for t in bought(tables) if t["account_id"] == a["account_id"]]
        values = (float(len(mine)), sum(mine), last.get(a["account_id"]))
        rows.append(((a["segment"] or "unknown").strip().lower(), *map(scale, values)))
    counts: Counter = Counter()
    bins = []
    for k, name in enumerate(names, 1):
        present = [r[k] for r in rows if r[k] is not None]
        low, high = min(present), max(present)
        low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
        edges = [low + i * ((high - low) / 10) for i in range(1, 10)]
        bins.append([None if r[k] is None else sum(e <= r[k] for e in edges) for r in rows])
        counts.update({(s, name, name, b, None): 0 for s in {r[0] for r in rows} for b in range(10)})
        counts.update((r[0], name, name, b, None) for r, b in zip(rows, bins[-1]) if b is not None)
    for i, j in ((0, 1), (0, 2), (1, 2)):
        counts.update((r[0], names[i], names[j], x, y) for r, x, y in zip(rows, bins[i], bins[j]) if x is not None and y is not None)
    same(customers.customer_pair_grid_by_segment(spark, folder), [(*k, n) for k, n in counts.items()], key=5)


def test_empty_tables(spark):
    folder = folder_with({})
    for job in (cash.refund_origins, cash.monthly_cash_flow, cash.overdraft_episodes, cash.monthly_balance_bridge, accounts.account_attribute_mix,
                loans.loan_measures_by_decision, customers.customer_pair_grid_by_segment):
        assert job(spark, folder).collect() == [], job.__name__
