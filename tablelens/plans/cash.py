"""Jobs about customers' money: cash flow, refunds, overdrafts and what moves balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import MICROS_PER_DAY, micros, upper_code
from tablelens.operators.ordering import as_of, concat, task_count
from tablelens.plans.inputs import LATEST_BALANCES_SQL, UNIQUE_TXNS_SQL, latest_balances, unique_txns
from tablelens.plans.statements import STATEMENT_OPERATIONS_SQL, kopecks, read_statement_lines
from tablelens.sources.files import read_table, saved
from tablelens.sources.statements import parse_statement_lines


def monthly_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    """Money in and out per account, month and currency, from cards and both statement exports.

    A line that repeats an earlier one of its file is dropped, and so is an
    operation that the card transactions hold too: same account and kopecks
    with the sign turned, used or booked in the same minute.
    """
    lines = concat([read_statement_lines(spark, base, t).groupBy("file_name", "line").agg(F.min("line_no").alias("line_no"))
                    for t in ("statement_lines", "card_statement_lines")])
    ops = parse_statement_lines(lines)[0].select(
        "account_id", F.col("op_ts").alias("ts"), "currency", "amount",
        F.date_trunc("minute", "op_ts").alias("minute"), kopecks("amount").alias("kopecks"))
    times = F.explode(F.array_distinct(F.transform(F.array("txn_ts", "posted_at"), lambda t: F.date_trunc("minute", t)))).alias("minute")
    reported = read_table(spark, base, "card_txns").select("account_id", times, (-kopecks("amount")).alias("kopecks")).distinct()
    exported = ops.join(reported, ["account_id", "minute", "kopecks"], "left_anti").select(
        F.lit(0).alias("card"), "account_id", "ts", "currency", "amount")
    cards = unique_txns(spark, base, ["account_id", "txn_ts", "currency", "amount"], F.col("status") == "approved").select(
        F.lit(1).alias("card"), "account_id", F.col("txn_ts").alias("ts"), "currency", (-F.col("amount")).alias("amount"))
    currency = upper_code("currency")
    flows = concat([exported, cards]).where("amount IS NOT NULL").groupBy(
        "account_id", F.trunc(F.col("ts").cast("date"), "month").alias("month"),
        F.when(currency != "", currency).otherwise("UNKNOWN").alias("currency"),
    ).agg(F.sum("card").alias("n_card"), F.sum(1 - F.col("card")).alias("n_exported"),
          F.sum(F.greatest("amount", F.lit(0.0))).alias("received"), F.sum(F.greatest(-F.col("amount"), F.lit(0.0))).alias("spent"))
    return flows.select(
        "account_id", "month", "currency", "n_card", "n_exported", F.round("received", 2).alias("money_in"),
        F.round("spent", 2).alias("money_out"), F.round(F.col("received") - F.col("spent"), 2).alias("net"))


def refund_origins(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Each refund with the purchase that it most likely returns.

    That is the latest earlier purchase of the same size at the merchant or,
    without one, the latest larger one. Sizes are compared in whole kopecks.

    Of two numbers, one is larger if it has a 1 where they first differ in
    binary. So each purchase is filed under its size and, for every 1, under the
    digits up to it; a refund looks under its own size and, for every 0, under the
    digits before it followed by a 1. One lookup of the latest earlier row per file then
    finds larger purchases without pairing refunds with purchases.
    """
    shop = ["account_id", "merchant_id", "shop_currency"]
    rows = unique_txns(spark, base, ["account_id", "merchant_id", "txn_ts", "currency", "amount"], F.col("status") == "approved")
    rows = saved(rows.where("amount <> 0").select(
        "txn_id", "account_id", "merchant_id", upper_code("currency").alias("shop_currency"), "txn_ts", "amount",
        F.abs(kopecks("amount")).cast("long").alias("size")))
    largest = F.max(F.when(F.col("amount") > 0, F.col("size")))
    shops = rows.groupBy(*shop).agg(
        F.length(F.bin(largest)).alias("digits"), F.min(F.when(F.col("amount") > 0, F.col("txn_ts"))).alias("first_bought"),
        F.max(F.when(F.col("amount") < 0, F.col("txn_ts"))).alias("last_returned")).where("first_bought < last_returned AND digits > 0")
    # Purchases after the last refund and refunds before the first purchase match nothing.
    useful = F.when(F.col("amount") > 0, F.col("txn_ts") < F.col("last_returned")).otherwise(F.col("txn_ts") > F.col("first_bought"))
    digits = "filter(sequence(0, digits - 1), place -> getbit(size, place) = IF(amount > 0, 1, 0))"
    larger = F.expr(f"transform({digits}, place -> struct(place, shiftright(size, place) | 1L AS start))")
    equal = F.array(F.struct(F.lit(-1).alias("place"), F.col("size").alias("start")))
    purchase = F.struct(micros("txn_ts").alias("time"), (-F.col("txn_id")).alias("minus_id"), "txn_ts", "amount")
    filed = rows.join(shops, shop).where(useful).select(
        *shop, F.explode(F.concat(equal, larger)).alias("file"), micros("txn_ts").alias("time"),
        F.when(F.col("amount") > 0, purchase).alias("purchase"), F.when(F.col("amount") < 0, F.col("txn_id")).alias("refund_id"))
    known = as_of(filed, [*shop, "file"], "time", {"found": ("purchase", "max")}, partitions=partitions or task_count(rows))
    best = F.max(F.struct((F.col("file.place") < 0).alias("same_size"), "found")).getField("found").alias("found")
    origins = known.where("refund_id IS NOT NULL AND found IS NOT NULL").groupBy("refund_id").agg(best)
    refunds = rows.where("amount < 0").select("txn_id", "account_id", "merchant_id", "txn_ts", (-F.col("amount")).alias("refunded"))
    found = F.col("found")
    return refunds.join(origins, F.col("txn_id") == F.col("refund_id"), "left").select(
        "txn_id", "account_id", "merchant_id", "txn_ts", "refunded",
        (-found["minus_id"]).alias("purchase_id"), found["txn_ts"].alias("purchase_ts"), found["amount"].alias("purchase_amount"),
        ((micros("txn_ts") - found["time"]) / MICROS_PER_DAY).alias("days_to_refund"),
        (F.col("refunded") / found["amount"]).alias("share_refunded"))


def overdraft_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Every run of an account's negative balances, with its length and lowest balance.

    An account has one balance a day at most, so its window is bounded by the calendar.
    """
    days = Window.partitionBy("account_id").orderBy("as_of")
    balances = latest_balances(spark, base).where("balance IS NOT NULL").select(
        "account_id", "as_of", "balance", F.lead("as_of").over(days).alias("next_day"),
        F.count_if(F.col("balance") >= 0).over(days).alias("recoveries"))
    episodes = balances.where("balance < 0").groupBy("account_id", "recoveries").agg(
        F.min("as_of").alias("started_on"), F.max(F.struct("as_of", "next_day")).alias("last"), F.min(F.struct("balance", "as_of")).alias("lowest"))
    return episodes.select(
        "account_id", "started_on", F.col("last.as_of").alias("last_negative_on"), F.col("last.next_day").alias("recovered_on"),
        F.date_diff("last.next_day", "started_on").alias("days_to_recover"),
        F.col("lowest.balance").alias("lowest_balance"), F.col("lowest.as_of").alias("lowest_on"))


def monthly_balance_bridge(spark: SparkSession, base: str) -> DataFrame:
    """What moved the total of all balances from each month's end to the next: new accounts, rises and falls.

    An account keeps its last balance until it has a new one, so only months
    with a row of the account can change the total. Totals are added up in whole
    kopecks: every month opens exactly where the one before closed.
    """
    month = F.trunc("as_of", "month").alias("month")
    ends = latest_balances(spark, base).where("balance IS NOT NULL").groupBy("account_id", month).agg(
        F.max(F.struct("as_of", kopecks("balance").alias("balance"))).getField("balance").alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("account_id").orderBy("month"))
    change = F.col("balance") - F.col("before")
    moves = saved(ends.withColumn("before", before).groupBy("month").agg(
        F.count_if(F.col("before").isNull()).alias("n_new"), F.sum(F.when(F.col("before").isNull(), F.col("balance"))).alias("new_balances"),
        F.sum(F.when(change > 0, change)).alias("increases"), F.sum(F.when(change < 0, -change)).alias("decreases")))
    span = moves.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    steps = months.join(moves, "month", "left").na.fill(0)
    moved = F.col("new_balances") + F.col("increases") - F.col("decreases")
    closing = F.sum(moved).over(Window.orderBy("month"))  # one row a month
    roubles = lambda c: (c / 100).cast("double")
    return steps.select("*", closing.alias("closing")).select(
        "month", roubles(F.col("closing") - moved).alias("opening"), "n_new",
        *[roubles(F.col(c)).alias(c) for c in ("new_balances", "increases", "decreases", "closing")])


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

_CARD_OPERATIONS_SQL = STATEMENT_OPERATIONS_SQL.replace("FROM statement_lines", "FROM card_statement_lines")
_FIRST_LINES_SQL = "SELECT file_name, min(line_no) AS line_no FROM {} GROUP BY file_name, line"

MONTHLY_CASH_FLOW_SQL = f"""
WITH o AS (SELECT * FROM ({STATEMENT_OPERATIONS_SQL}) a SEMI JOIN ({_FIRST_LINES_SQL.format("statement_lines")}) f USING (file_name, line_no)
           UNION ALL
           SELECT * FROM ({_CARD_OPERATIONS_SQL}) b SEMI JOIN ({_FIRST_LINES_SQL.format("card_statement_lines")}) g USING (file_name, line_no)),
t AS ({UNIQUE_TXNS_SQL}),
c AS (SELECT account_id, round(-100 * amount) AS k, date_trunc('minute', unnest([txn_ts, posted_at])) AS minute FROM t),
e AS (SELECT 0 AS card, account_id, op_ts AS ts, currency, amount FROM o
      WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.account_id = o.account_id AND k = round(100 * o.amount) AND minute = date_trunc('minute', op_ts))
      UNION ALL SELECT 1, account_id, txn_ts, currency, -amount FROM t WHERE status = 'approved' AND amount IS NOT NULL)
SELECT account_id, CAST(date_trunc('month', ts) AS DATE) AS month, coalesce(nullif(upper(trim(currency)), ''), 'UNKNOWN') AS currency,
       sum(card)::BIGINT AS n_card, sum(1 - card)::BIGINT AS n_exported, round(sum(greatest(amount, 0)), 2) AS money_in,
       round(sum(greatest(-amount, 0)), 2) AS money_out, round(sum(amount), 2) AS net
FROM e GROUP BY ALL
"""

REFUND_ORIGINS_SQL = f"""
WITH t AS (SELECT *, upper(trim(currency)) AS cur, round(100 * abs(amount)) AS size FROM ({UNIQUE_TXNS_SQL}) u WHERE status = 'approved'),
m AS (SELECT r.txn_id, p.txn_id AS purchase_id, p.txn_ts AS purchase_ts, p.amount AS purchase_amount
      FROM t r JOIN t p ON r.account_id = p.account_id AND r.merchant_id = p.merchant_id AND r.cur = p.cur
                       AND p.txn_ts < r.txn_ts AND p.size >= r.size AND r.amount < 0 AND p.amount > 0
      QUALIFY row_number() OVER (PARTITION BY r.txn_id ORDER BY p.size > r.size, p.txn_ts DESC, p.txn_id) = 1)
SELECT txn_id, account_id, merchant_id, txn_ts, -amount AS refunded, purchase_id, purchase_ts, purchase_amount,
       (epoch_us(txn_ts) - epoch_us(purchase_ts)) / 86400e6 AS days_to_refund, -amount / purchase_amount AS share_refunded
FROM t LEFT JOIN m USING (txn_id) WHERE amount < 0
"""

OVERDRAFT_EPISODES_SQL = f"""
WITH b AS (SELECT account_id, as_of, balance, lead(as_of) OVER w AS next_day, count(*) FILTER (balance >= 0) OVER w AS k
           FROM ({LATEST_BALANCES_SQL}) l WHERE balance IS NOT NULL WINDOW w AS (PARTITION BY account_id ORDER BY as_of))
SELECT account_id, min(as_of) AS started_on, max(as_of) AS last_negative_on, arg_max_null(next_day, as_of) AS recovered_on,
       (arg_max_null(next_day, as_of) - min(as_of))::INT AS days_to_recover, min(balance) AS lowest_balance,
       first(as_of ORDER BY balance, as_of) AS lowest_on
FROM b WHERE balance < 0 GROUP BY account_id, k
"""

MONTHLY_BALANCE_BRIDGE_SQL = f"""
WITH b AS (SELECT account_id, as_of, balance FROM ({LATEST_BALANCES_SQL}) l WHERE balance IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(as_of)), max(as_of), INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
e AS (SELECT month, account_id, arg_max(balance, as_of) AS now, arg_max(balance, as_of) FILTER (as_of < month) AS before
      FROM m JOIN b ON as_of < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month, round(coalesce(sum(before), 0), 2) AS opening, count(*) FILTER (before IS NULL) AS n_new,
       round(coalesce(sum(now) FILTER (before IS NULL), 0), 2) AS new_balances,
       round(coalesce(sum(now - before) FILTER (now > before), 0), 2) AS increases,
       round(coalesce(sum(before - now) FILTER (now < before), 0), 2) AS decreases, round(sum(now), 2) AS closing
FROM e GROUP BY month
"""
