"""Analyst-supplied pandas functions run over card transactions.

Two ways to bring pandas code to the whole table: ``describe_kind`` runs on
Arrow batches of a column (a vectorised Pandas UDF), and
``channel_profile`` runs once per account on that account's rows. Both are examples of the pattern; any function with the
same shape can take their place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.udf import apply, apply_groups
from tablelens.plans.inputs import unique_txns

# Keywords (lower case, Russian and English) that mark each kind of description.
KIND_KEYWORDS = {
    "cash": ("наличн", "банкомат", "atm", "cash"),
    "transfer": ("перевод", "transfer"),
    "purchase": ("покупк", "оплата", "purchase", "payment"),
}


def describe_kind(description: pd.Series) -> pd.Series:
    """Kind of operation from its free-text description: cash, transfer, purchase or other."""
    text = description.fillna("").str.lower()
    kind = pd.Series("other", index=description.index, dtype="object")
    for name in reversed(list(KIND_KEYWORDS)):
        hit = pd.Series(False, index=description.index)
        for word in KIND_KEYWORDS[name]:
            hit |= text.str.contains(word, regex=False)
        kind = kind.where(~hit, name)
    kind[description.isna()] = None
    return kind


def user_function_on_txns(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction with the kind of operation its description names, from a pandas function."""
    txns = unique_txns(spark, base, ["account_id", "description"])
    out = apply(txns, describe_kind, ["description"], "string", "kind")
    return out.select("txn_id", "account_id", "description", "kind")


CHANNEL_PROFILE_SCHEMA = (
    "account_id bigint, channel string, n_txns bigint, total double, median_amount double, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz"
)


def channel_profile(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per channel the account used: count, total, median amount, first and last use.

    Works on the group's NumPy arrays (one sort by channel, then slices), and
    cleans each spelling of a channel once, so the cost of an account stays small.
    """
    raw = rows["channel"].to_numpy(dtype=object)
    cleaned = {c: c.strip().lower() if isinstance(c, str) else None for c in set(raw)}
    code = {c: k for k, c in enumerate(sorted({c or "" for c in cleaned.values()}))}
    codes = np.fromiter((code[cleaned[c] or ""] for c in raw), np.int64, len(raw))
    order = np.argsort(codes, kind="stable")
    amount, ts = rows["amount"].to_numpy(dtype="float64")[order], rows["txn_ts"].to_numpy()[order]
    starts = np.searchsorted(codes[order], np.arange(len(code)))
    ends = np.append(starts[1:], len(raw))
    total, median = np.full(len(code), np.nan), np.full(len(code), np.nan)
    for k, (a, b) in enumerate(zip(starts, ends)):
        present = amount[a:b][~np.isnan(amount[a:b])]
        if len(present):
            total[k] = present.sum()
            present.sort()
            median[k] = present[(len(present) - 1) // 2 : len(present) // 2 + 1].mean()
    return pd.DataFrame({
        "account_id": np.repeat(rows["account_id"].to_numpy()[:1], len(code)),
        "channel": np.array([cleaned[raw[k]] for k in order[starts]], dtype=object),
        "n_txns": ends - starts,
        "total": total,
        "median_amount": median,
        "first_ts": np.minimum.reduceat(ts, starts),
        "last_ts": np.maximum.reduceat(ts, starts),
    }, copy=False)


def user_function_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Per-account, per-channel usage profile computed by a pandas function for each account."""
    txns = unique_txns(spark, base, ["account_id", "channel", "amount", "txn_ts"])
    return apply_groups(txns, ["account_id"], channel_profile, CHANNEL_PROFILE_SCHEMA)
