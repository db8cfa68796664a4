"""Shared inputs of the banking jobs: de-duplicated tables and the purchase filter.

The raw tables carry redelivered copies: rows of ``card_txns`` equal in
``txn_id``, of ``accounts`` equal in ``account_id``, and of
``balance_snapshots`` equal in ``(account_id, as_of, loaded_at)``, are
identical. De-duplication groups by all selected columns: a hash aggregate
without a sort, in which copies collapse inside each map task before the shuffle. Filters run before it,
which is valid because copies are identical, and keeps the shuffle small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import lower_code, nan_to_null, strip, upper_code
from tablelens.sources.files import read_table

PURCHASE_CHANNELS = ("pos", "online")


def is_purchase(status: Column, channel: Column, currency: Column, amount: Column) -> Column:
    """Approved rouble card payment (pos or online) with a positive amount.

    Channel and currency are compared stripped and case-folded; NaN amounts
    count as missing.
    """
    return (
        (status == F.lit("approved"))
        & lower_code(channel).isin(*PURCHASE_CHANNELS)
        & (upper_code(currency) == F.lit("RUB"))
        & (nan_to_null(amount) > 0)
    )


def unique_txns(spark: SparkSession, base: str, columns: Sequence[str] | None = None,
                where: Column | None = None) -> DataFrame:
    """``card_txns`` with one row per ``txn_id``; ``amount`` and ``cashback`` NaN as NULL."""
    txns = read_table(spark, base, "card_txns")
    if where is not None:
        txns = txns.where(where)
    cols = list(columns) if columns else txns.columns
    if "txn_id" not in cols:
        cols = ["txn_id", *cols]
    out = txns.select(*cols).distinct()
    for c in ("amount", "cashback"):
        if c in cols:
            out = out.withColumn(c, nan_to_null(c))
    return out


def purchases(spark: SparkSession, base: str, columns: Sequence[str] = ()) -> DataFrame:
    """Purchases, one row per ``txn_id``, with ``channel`` stripped and lower-cased.

    Always has ``txn_id``, ``channel`` and ``amount``, plus ``columns``.
    """
    txns = read_table(spark, base, "card_txns")
    keep = list(dict.fromkeys(["txn_id", "channel", "amount", *columns]))
    cond = is_purchase(F.col("status"), F.col("channel"), F.col("currency"), F.col("amount"))
    out = txns.where(cond).select(*keep).distinct()
    return out.withColumn("channel", lower_code("channel")).withColumn("amount", nan_to_null("amount"))


def unique_accounts(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``accounts`` with one row per ``account_id``."""
    acc = read_table(spark, base, "accounts")
    if columns:
        acc = acc.select(*dict.fromkeys(["account_id", *columns]))
    return acc.distinct()


def latest_balances(spark: SparkSession, base: str, with_loads: bool = False) -> DataFrame:
    """One balance row per ``(account_id, as_of)``: the one loaded last.

    Restatements reload a day with a new balance; the latest ``loaded_at``
    wins. ``max(struct(loaded_at, ...))`` is a partial aggregate. NaN
    balance is NULL. ``with_loads`` adds ``n_loads``, the number of
    distinct load times of that day.
    """
    snaps = read_table(spark, base, "balance_snapshots")
    latest = F.max(F.struct("loaded_at", "balance", "overdraft_used", "currency")).alias("__l")
    aggs = [latest]
    if with_loads:
        aggs.append(F.count_distinct("loaded_at").cast("int").alias("n_loads"))
    out = snaps.groupBy("account_id", "as_of").agg(*aggs)
    cols = [
        "account_id",
        "as_of",
        nan_to_null(F.col("__l.balance")).alias("balance"),
        F.col("__l.overdraft_used").alias("overdraft_used"),
        F.col("__l.currency").alias("currency"),
        F.col("__l.loaded_at").alias("loaded_at"),
    ]
    if with_loads:
        cols.append("n_loads")
    return out.select(*cols)


def merchant_category(category: Column) -> Column:
    """Merchant category stripped and lower-cased; 'unknown' when missing or empty."""
    c = F.lower(strip(category))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


# SQL (DuckDB dialect) of the shared inputs, used inside the jobs' result statements.
UNIQUE_TXNS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
                  CASE WHEN isnan(cashback) THEN NULL ELSE cashback END AS cashback)
FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1
"""

PURCHASES_SQL = f"""
SELECT * REPLACE (lower(trim(channel)) AS channel)
FROM ({UNIQUE_TXNS_SQL}) u
WHERE status = 'approved' AND lower(trim(channel)) IN ('pos', 'online')
  AND upper(trim(currency)) = 'RUB' AND amount > 0
"""

UNIQUE_ACCOUNTS_SQL = """
SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id) = 1
"""

LATEST_BALANCES_SQL = """
SELECT account_id, as_of, CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance,
       overdraft_used, currency, loaded_at,
       count(DISTINCT loaded_at) OVER (PARTITION BY account_id, as_of) AS n_loads
FROM balance_snapshots
QUALIFY row_number() OVER (PARTITION BY account_id, as_of ORDER BY loaded_at DESC) = 1
"""

MERCHANT_CATEGORY_SQL = (
    "CASE WHEN category IS NULL OR trim(category) = '' THEN 'unknown' "
    "ELSE lower(trim(category)) END"
)
