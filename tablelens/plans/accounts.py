"""Jobs over accounts: typed-in values, codes, indicators, profiles, integrity checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import lower_code, nan_to_null, parse_decimal_text, strip
from tablelens.operators import aggregate as agg
from tablelens.operators import charts, joins, profile
from tablelens.operators.clean import choose, recode
from tablelens.plans.inputs import (
    LATEST_BALANCES_SQL,
    PURCHASES_SQL,
    UNIQUE_ACCOUNTS_SQL,
    UNIQUE_TXNS_SQL,
    latest_balances,
    purchases,
    unique_accounts,
    unique_txns,
)
from tablelens.sources.files import read_table, scratch_dir, write_table

# Customer segments as the bank defines them.
SEGMENTS = ("mass", "premium", "private")
# One-letter segment codes used in reports.
SEGMENT_CODES = {"mass": "M", "premium": "P", "private": "V"}


def parse_income_text(spark: SparkSession, base: str) -> DataFrame:
    """Typed-in monthly income as a number; text that is not a number becomes NULL."""
    acc = unique_accounts(spark, base, ["income_text"])
    return acc.select("account_id", "income_text", parse_decimal_text("income_text").alias("income"))


def recode_account_codes(spark: SparkSession, base: str) -> DataFrame:
    """One-letter segment code and a credit-limit tier from the first matching rule."""
    acc = unique_accounts(spark, base, ["segment", "credit_limit"])
    limit = nan_to_null("credit_limit")
    tier = choose([(limit >= 300000, "high"), (limit > 0, "standard")], default="none")
    return acc.select(
        "account_id", "segment", recode(lower_code("segment"), SEGMENT_CODES).alias("segment_code"),
        limit.alias("credit_limit"), tier.alias("limit_tier"),
    )


def segment_indicators(spark: SparkSession, base: str) -> DataFrame:
    """A 0/1 column per customer segment."""
    acc = unique_accounts(spark, base, ["segment"])
    return acc.select("account_id", *agg.get_dummies(lower_code("segment"), SEGMENTS, "seg_"))


PROFILE_ORDER = ["account_id", "branch_id", "opened_at", "segment", "gender", "birth_year",
                 "income", "credit_limit", "tariff"]


def profile_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the typed accounts table: counts, missing share, distinct values, summary, top value."""
    acc = unique_accounts(spark, base).withColumn("income", parse_decimal_text("income_text"))
    acc = acc.select(*PROFILE_ORDER)
    out = profile.profile_columns(
        acc, numeric=["branch_id", "birth_year", "income", "credit_limit"],
        text=["segment", "gender", "tariff"], order=PROFILE_ORDER,
    )
    return out.select("column_name", "n_rows", "non_null", "missing_share", "n_unique", "mean", "std",
                      "min", "p25", "p50", "p75", "max", "top", F.col("freq").cast("long"))


def accounts_without_txns(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with no card transaction of any status."""
    acc = unique_accounts(spark, base, ["branch_id", "opened_at", "segment"])
    txns = read_table(spark, base, "card_txns").select("account_id")
    return joins.isin_table(acc, txns, ["account_id"], negate=True).select(
        "account_id", "branch_id", "opened_at", "segment")


def orphan_txns(spark: SparkSession, base: str) -> DataFrame:
    """Transactions whose account is not in the accounts table."""
    txns = unique_txns(spark, base, ["account_id", "txn_ts", "amount", "status"])
    acc = read_table(spark, base, "accounts").select("account_id")
    return joins.isin_table(txns, acc, ["account_id"], negate=True).select(
        "txn_id", "account_id", "txn_ts", "amount", "status")


def txn_account_match(spark: SparkSession, base: str) -> DataFrame:
    """Full outer match of transactions to accounts with the row's origin.

    Planned as transactions LEFT JOIN accounts, plus accounts whose key is
    not among the transactions' distinct keys. Adaptive execution can split
    a skewed left join (an account with a large share of all transactions)
    but not a skewed full outer join.
    """
    txns = unique_txns(spark, base, ["account_id"])
    acc = unique_accounts(spark, base, ["segment"])
    marked = acc.withColumn("__known", F.lit(True))
    left = txns.join(marked, "account_id", "left").select(
        "txn_id", "account_id", "segment",
        F.when(F.col("__known"), F.lit("both")).otherwise(F.lit("left_only")).alias("origin"))
    only_accounts = joins.isin_table(acc, txns, ["account_id"], negate=True).select(
        F.lit(None).cast("bigint").alias("txn_id"), "account_id", "segment", F.lit("right_only").alias("origin"))
    return left.unionByName(only_accounts)


def account_attribute_mix(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of accounts for every combination of segment, gender and tariff."""
    attributes = ["segment", "gender", "tariff"]
    known = lambda c: F.when(~lower_code(c).isin("", "n/a"), lower_code(c)).otherwise("unknown")
    accounts = unique_accounts(spark, base, attributes).select(*[known(c).alias(c) for c in attributes])
    return profile.value_counts(accounts, attributes)


def account_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per account: segment, purchase count, spend, first and last purchase, merchants, latest balance."""
    acc = unique_accounts(spark, base, ["segment"]).select(
        "account_id", F.lower(strip("segment")).alias("segment"))
    rows = purchases(spark, base, ["account_id", "txn_ts", "merchant_id"])
    activity = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("spend"),
        F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias("last_ts"),
        F.count_distinct("merchant_id").alias("n_merchants"),
    )
    bal = latest_balances(spark, base).where(F.col("balance").isNotNull())
    last = bal.groupBy("account_id").agg(F.max(F.struct("as_of", "balance")).alias("__b")).select(
        "account_id", F.col("__b.as_of").alias("last_balance_date"), F.col("__b.balance").alias("last_balance"))
    out = acc.join(activity, "account_id", "left").join(last, "account_id", "left")
    return out.select(
        "account_id", "segment",
        F.coalesce(F.col("n_purchases"), F.lit(0)).cast("long").alias("n_purchases"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        "first_ts", "last_ts",
        F.coalesce(F.col("n_merchants"), F.lit(0)).cast("long").alias("n_merchants"),
        "last_balance_date", "last_balance",
    )


def _monthly_purchases_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Purchase count and spend per account and month.

    Aggregating before joining accounts shrinks the join input to accounts
    times months, and an account with very many purchases is collapsed by
    the partial aggregate before any shuffle.
    """
    rows = purchases(spark, base, ["account_id", "txn_ts"])
    month = F.trunc(F.col("txn_ts").cast("date"), "month").alias("month")
    return rows.groupBy("account_id", month).agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum("amount").alias("spend"))


def monthly_segment_spend_share_frame(spark: SparkSession, base: str) -> DataFrame:
    """Monthly purchase count and spend per customer segment with its share of the month."""
    per_account = _monthly_purchases_per_account(spark, base)
    acc = unique_accounts(spark, base, ["segment"]).select(
        "account_id", F.lower(strip("segment")).alias("segment")
    ).where(F.col("segment").isNotNull() & (F.col("segment") != ""))
    joined = per_account.join(acc, "account_id")
    monthly = joined.groupBy("segment", "month").agg(
        F.sum("n_txns").alias("n_txns"), F.sum("spend").alias("spend"))
    share = F.round(F.col("spend") / F.sum("spend").over(Window.partitionBy("month")), 6)
    return monthly.withColumn("share", share).select("segment", "month", "n_txns", "spend", "share")


def monthly_segment_spend_share(spark: SparkSession, base: str, out: str | None = None,
                                overwrite: bool = False) -> DataFrame:
    """Write the monthly segment spend table as Parquet (failing if it exists) and read it back."""
    frame = monthly_segment_spend_share_frame(spark, base)
    path = out or scratch_dir(spark, "monthly_segment_spend_share")
    write_table(frame, path, "parquet", mode="overwrite" if overwrite else "errorifexists")
    return spark.read.schema(frame.schema).parquet(path)


def _monthly_purchases_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Per account and month: its branch, purchase count and spend."""
    per_account = _monthly_purchases_per_account(spark, base)
    acc = unique_accounts(spark, base, ["branch_id"]).where(F.col("branch_id").isNotNull())
    return per_account.join(acc, "account_id")


def branch_monthly_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Every branch by every month: purchases, spend and active accounts, zeros for empty months.

    Purchases are first summed per account and month, so the number of
    active accounts of a branch-month is the number of those rows.
    """
    per_account = _monthly_purchases_per_account(spark, base)
    bounds = per_account.agg(F.min("month").alias("a"), F.max("month").alias("b")).collect()[0]
    branches = read_table(spark, base, "branches").select("branch_id", "region_name", "city")
    by_branch = _monthly_purchases_by_branch(spark, base).groupBy("branch_id", "month").agg(
        F.sum("n_txns").alias("n_txns"), F.sum("spend").alias("spend"),
        F.count(F.lit(1)).alias("n_accounts"))
    if bounds["a"] is None:
        return by_branch.join(branches, "branch_id").select(
            "branch_id", "month", "region_name", "city", "n_txns", "spend", "n_accounts")
    months = F.sequence(F.lit(bounds["a"]), F.lit(bounds["b"]), F.expr("interval 1 month"))
    grid = branches.select("branch_id", "region_name", "city", F.explode(months).alias("month"))
    out = grid.join(by_branch, ["branch_id", "month"], "left")
    return out.select(
        "branch_id", "month", "region_name", "city",
        F.coalesce(F.col("n_txns"), F.lit(0)).cast("long").alias("n_txns"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.col("n_accounts"), F.lit(0)).cast("long").alias("n_accounts"),
    )


def branch_spend_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Treemap nodes of purchase spend: all, region, city, branch, with totals and share of parent."""
    spend = _monthly_purchases_by_branch(spark, base).groupBy("branch_id").agg(F.sum("spend").alias("spend"))
    branches = read_table(spark, base, "branches").select("branch_id", "branch_code", "region_name", "city")
    leaves = branches.join(spend, "branch_id", "left").select(
        "region_name", "city", "branch_code", F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"))
    return charts.hierarchy(leaves, ["region_name", "city", "branch_code"], "spend")


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

_A = f"a AS ({UNIQUE_ACCOUNTS_SQL})"
_INCOME_SQL = (
    "CASE WHEN regexp_full_match(replace(replace(replace(income_text, ' ', ''), chr(160), ''), "
    "',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(replace(replace(replace(income_text, ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END"
)

PARSE_INCOME_TEXT_SQL = f"WITH {_A} SELECT account_id, income_text, {_INCOME_SQL} AS income FROM a"

RECODE_ACCOUNT_CODES_SQL = f"""
WITH {_A}, c AS (SELECT account_id, segment, lower(trim(segment)) AS s,
                        CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END AS credit_limit FROM a)
SELECT account_id, segment,
       CASE s WHEN 'mass' THEN 'M' WHEN 'premium' THEN 'P' WHEN 'private' THEN 'V' END AS segment_code,
       credit_limit,
       CASE WHEN credit_limit >= 300000 THEN 'high' WHEN credit_limit > 0 THEN 'standard' ELSE 'none' END AS limit_tier
FROM c
"""

SEGMENT_INDICATORS_SQL = f"""
WITH {_A}
SELECT account_id, coalesce((lower(trim(segment)) = 'mass')::INT, 0) AS seg_mass,
       coalesce((lower(trim(segment)) = 'premium')::INT, 0) AS seg_premium,
       coalesce((lower(trim(segment)) = 'private')::INT, 0) AS seg_private
FROM a
"""

ACCOUNTS_WITHOUT_TXNS_SQL = f"""
WITH {_A}
SELECT account_id, branch_id, opened_at, segment FROM a
WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.account_id = a.account_id)
"""

ORPHAN_TXNS_SQL = f"""
WITH t AS ({UNIQUE_TXNS_SQL})
SELECT txn_id, account_id, txn_ts, amount, status FROM t
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
"""

TXN_ACCOUNT_MATCH_SQL = f"""
WITH t AS ({UNIQUE_TXNS_SQL}), {_A}
SELECT t.txn_id, coalesce(t.account_id, a.account_id) AS account_id, a.segment,
       CASE WHEN t.txn_id IS NOT NULL AND a.account_id IS NOT NULL THEN 'both'
            WHEN t.txn_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS origin
FROM t FULL OUTER JOIN a ON t.account_id = a.account_id
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
WITH {_A}, p AS ({PURCHASES_SQL}), b AS ({LATEST_BALANCES_SQL}),
act AS (SELECT account_id, count(*) AS n, sum(amount) AS spend, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts,
               count(DISTINCT merchant_id) AS n_merchants FROM p GROUP BY account_id),
lb AS (SELECT account_id, as_of AS last_balance_date, balance AS last_balance FROM b WHERE balance IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY as_of DESC) = 1)
SELECT a.account_id, lower(trim(a.segment)) AS segment, coalesce(act.n, 0) AS n_purchases,
       coalesce(act.spend, 0) AS spend, act.first_ts, act.last_ts, coalesce(act.n_merchants, 0) AS n_merchants,
       lb.last_balance_date, lb.last_balance
FROM a LEFT JOIN act ON a.account_id = act.account_id LEFT JOIN lb ON a.account_id = lb.account_id
"""

MONTHLY_SEGMENT_SPEND_SHARE_SQL = f"""
WITH {_A}, p AS ({PURCHASES_SQL}),
j AS (SELECT lower(trim(a.segment)) AS segment, CAST(date_trunc('month', p.txn_ts) AS DATE) AS month, p.amount
      FROM p JOIN a ON p.account_id = a.account_id
      WHERE a.segment IS NOT NULL AND trim(a.segment) <> ''),
m AS (SELECT segment, month, count(*) AS n_txns, sum(amount) AS spend FROM j GROUP BY ALL)
SELECT *, round(spend / sum(spend) OVER (PARTITION BY month), 6) AS share FROM m
"""

BRANCH_MONTHLY_DASHBOARD_SQL = f"""
WITH {_A}, p AS ({PURCHASES_SQL}),
bounds AS (SELECT min(date_trunc('month', txn_ts)) AS lo, max(date_trunc('month', txn_ts)) AS hi FROM p),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
j AS (SELECT a.branch_id, CAST(date_trunc('month', p.txn_ts) AS DATE) AS month, p.account_id, p.amount
      FROM p JOIN a ON p.account_id = a.account_id WHERE a.branch_id IS NOT NULL),
c AS (SELECT branch_id, month, count(*) AS n_txns, sum(amount) AS spend, count(DISTINCT account_id) AS n_accounts
      FROM j GROUP BY ALL)
SELECT br.branch_id, months.month, br.region_name, br.city, coalesce(c.n_txns, 0) AS n_txns,
       coalesce(c.spend, 0) AS spend, coalesce(c.n_accounts, 0) AS n_accounts
FROM branches br CROSS JOIN months LEFT JOIN c ON c.branch_id = br.branch_id AND c.month = months.month
"""

BRANCH_SPEND_HIERARCHY_SQL = f"""
WITH {_A}, p AS ({PURCHASES_SQL}),
s AS (SELECT a.branch_id, sum(p.amount) AS spend FROM p JOIN a ON p.account_id = a.account_id GROUP BY a.branch_id),
l AS (SELECT br.region_name, br.city, br.branch_code, coalesce(s.spend, 0) AS spend
      FROM branches br LEFT JOIN s ON s.branch_id = br.branch_id),
n AS (SELECT 'all' AS id, NULL AS parent, 'all' AS label, 0 AS depth, sum(spend) AS total FROM l
      UNION ALL
      SELECT 'all/' || region_name, 'all', region_name, 1, sum(spend) FROM l GROUP BY region_name
      UNION ALL
      SELECT 'all/' || region_name || '/' || city, 'all/' || region_name, city, 2, sum(spend) FROM l GROUP BY region_name, city
      UNION ALL
      SELECT 'all/' || region_name || '/' || city || '/' || branch_code, 'all/' || region_name || '/' || city,
             branch_code, 3, spend FROM l)
SELECT n.id, n.parent, n.label, n.depth::INT AS depth, n.total,
       CASE WHEN n.depth = 0 THEN 1.0 WHEN q.total = 0 THEN NULL ELSE n.total / q.total END AS share
FROM n LEFT JOIN n q ON n.parent = q.id
"""


def _profile_sql() -> str:
    numeric = {"branch_id", "birth_year", "income", "credit_limit"}
    text = {"segment", "gender", "tariff"}
    parts = []
    for c in PROFILE_ORDER:
        v = f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in ("income", "credit_limit") else c
        stats = (
            f"avg({v}), stddev_samp({v}), min({v}), quantile_cont({v}, 0.25), quantile_cont({v}, 0.5), "
            f"quantile_cont({v}, 0.75), max({v})" if c in numeric else
            "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
        )
        top = (
            f"(SELECT first({c} ORDER BY n DESC, {c}) FROM (SELECT {c}, count(*) AS n FROM x WHERE {c} IS NOT NULL GROUP BY {c})), "
            f"(SELECT max(n) FROM (SELECT {c}, count(*) AS n FROM x WHERE {c} IS NOT NULL GROUP BY {c}))"
            if c in text else "NULL::VARCHAR, NULL::BIGINT"
        )
        parts.append(
            f"SELECT '{c}', count(*), count({v}), 1 - count({v}) / count(*), count(DISTINCT {v}), {stats}, {top} FROM x"
        )
    cols = ("column_name, n_rows, non_null, missing_share, n_unique, mean, std, min, p25, p50, p75, max, top, freq")
    return (f"WITH {_A}, x AS (SELECT a.* EXCLUDE (income_text), {_INCOME_SQL} AS income FROM a) "
            f"SELECT * FROM ({' UNION ALL '.join(parts)}) t({cols})")


PROFILE_ACCOUNTS_SQL = _profile_sql()

ACCOUNT_ATTRIBUTE_MIX_SQL = f"""
WITH a AS (SELECT {", ".join(f"coalesce(nullif(nullif(lower(trim({c})), ''), 'n/a'), 'unknown') AS {c}" for c in ("segment", "gender", "tariff"))}
           FROM ({UNIQUE_ACCOUNTS_SQL}) u)
SELECT segment, gender, tariff, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM a GROUP BY ALL
"""
