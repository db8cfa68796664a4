"""Jobs over the legacy statement export: ingest, repeated lines, monthly totals, combined ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators import clean
from tablelens.operators.ordering import concat
from tablelens.plans.inputs import UNIQUE_TXNS_SQL, unique_txns
from tablelens.sources.files import read_parquet, read_table, scratch_dir, table_path, write_table
from tablelens.sources.statements import STATEMENT_LINE_SCHEMA, parse_statement_lines


def read_statement_lines(spark: SparkSession, base: str, table: str = "statement_lines") -> DataFrame:
    """The raw lines of an export, read with their explicit schema."""
    return read_parquet(spark, table_path(base, table), schema=STATEMENT_LINE_SCHEMA)


def statement_operations(spark: SparkSession, base: str) -> DataFrame:
    """Parsed operations of the statement export (lazy; nothing written)."""
    return parse_statement_lines(read_statement_lines(spark, base))[0]


def ingest_statement_csv(spark: SparkSession, base: str, out: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Parse the raw lines, write operations and quarantined lines as tables; return the operations.

    ``<out>/operations`` holds one row per parsed line; ``<out>/quarantine``
    every non-blank, non-header line that does not parse, with file name,
    line number and text.
    """
    ops, bad = parse_statement_lines(read_statement_lines(spark, base))
    path = out or scratch_dir(spark, "statement_ingest")
    mode = "overwrite" if overwrite else "errorifexists"
    write_table(ops, f"{path}/operations", "parquet", mode=mode)
    write_table(bad, f"{path}/quarantine", "parquet", mode=mode)
    return spark.read.schema(ops.schema).parquet(f"{path}/operations")


def flag_repeated_statement_lines(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Flag lines that repeat an earlier line of the same file byte for byte, with the occurrence number."""
    lines = read_statement_lines(spark, base)
    out = clean.duplicated(lines, ["file_name", "line"], ["line_no"], flag="is_repeat", partitions=partitions)
    return out.select("file_name", "line_no", "is_repeat", "occurrence")


def statement_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly operations, debits, credits and net per account and currency."""
    ops = statement_operations(spark, base)
    a = F.col("amount")
    month = F.trunc(F.col("op_ts").cast("date"), "month").alias("month")
    out = ops.groupBy("account_id", month, "currency").agg(
        F.count(F.lit(1)).alias("n_ops"),
        F.coalesce(F.sum(F.when(a < 0, -a)), F.lit(0.0)).alias("debit"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("credit"),
    )
    return out.withColumn("net", F.col("credit") - F.col("debit"))


def combined_account_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Statement operations and card transactions appended by column name, every row kept."""
    ops = statement_operations(spark, base).select(
        F.lit("statement").alias("source"), "op_ts", "account_id", "amount", "currency", "description")
    cards = read_table(spark, base, "card_txns").select(
        F.lit("card").alias("source"), F.col("txn_ts").alias("op_ts"), "account_id",
        nan_to_null("amount").alias("amount"), "currency", "description", "txn_id")
    out = concat([ops, cards])
    return out.select("source", "txn_id", "account_id", "op_ts", "amount", "currency", "description")


def exported_operations(spark: SparkSession, base: str) -> DataFrame:
    """Parsed operations of both statement exports, with the export's name as ``source``."""
    parsed = [parse_statement_lines(read_statement_lines(spark, base, t))[0].select(F.lit(t).alias("source"), "*")
              for t in ("statement_lines", "card_statement_lines")]
    return concat(parsed)


def kopecks(amount: str) -> Column:
    """An amount in whole kopecks, to compare amounts for equality; NULL for NaN."""
    return F.round(nan_to_null(amount) * 100).cast("decimal(38,0)")


def statement_card_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Statement operations that card transactions report too: same account, minute and amount, with the sign turned.

    Both sides are joined on all three, so that only true matches meet.
    Adaptive execution splits a key with very many of them.
    """
    ops = exported_operations(spark, base).select(
        "source", "file_name", "line_no", "account_id", "op_ts", "amount",
        F.date_trunc("minute", "op_ts").alias("minute"), kopecks("amount").alias("kopecks"))
    cards = unique_txns(spark, base, ["account_id", "txn_ts", "amount"]).select(
        "txn_id", "account_id", "txn_ts", F.date_trunc("minute", "txn_ts").alias("minute"), (-kopecks("amount")).alias("kopecks"))
    return ops.join(cards, ["account_id", "minute", "kopecks"]).select(
        "source", "file_name", "line_no", "txn_id", "account_id", "op_ts", "txn_ts", "amount")


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the tables).

_FIELD_RE = '(?:^|;)("(?:[^"]|"")*"|[^;]*)'


def _f(i: int) -> str:
    raw = f"f[{i}]"
    return (f"(CASE WHEN len({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
            f"THEN replace({raw}[2:len({raw}) - 1], '\"\"', '\"') ELSE {raw} END)")


STATEMENT_OPERATIONS_SQL = f"""
WITH s AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM statement_lines WHERE line_no <> 1),
k AS (SELECT file_name, line_no, regexp_extract_all(text, '{_FIELD_RE}', 1) AS f FROM s WHERE trim(text) <> ''),
v AS (SELECT file_name, line_no, len(f) AS nf, {_f(1)} AS f1, {_f(2)} AS f2, {_f(3)} AS f3, {_f(4)} AS f4,
             {_f(5)} AS f5, {_f(6)} AS f6 FROM k),
t AS (SELECT *, coalesce(
        CASE WHEN regexp_full_match(f1, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(f1, '%d.%m.%Y %H:%M') END,
        CASE WHEN regexp_full_match(f1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(f1, '%Y-%m-%d %H:%M:%S') END) AS op_ts FROM v)
SELECT file_name, line_no, op_ts, CAST(f2 AS BIGINT) AS account_id,
       CAST(replace(replace(replace(f3, ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) AS amount,
       upper(trim(f4)) AS currency, f5 AS description, nullif(f6, '') AS category
FROM t
WHERE nf = 6 AND op_ts IS NOT NULL AND regexp_full_match(f2, '[0-9]+')
  AND regexp_full_match(f3, '-?([0-9]{{1,3}}([ \\x{{00a0}}][0-9]{{3}})+|[0-9]+),[0-9]{{2}}')
"""

INGEST_STATEMENT_CSV_SQL = STATEMENT_OPERATIONS_SQL

FLAG_REPEATED_STATEMENT_LINES_SQL = """
SELECT file_name, line_no, row_number() OVER w > 1 AS is_repeat, (row_number() OVER w)::INT AS occurrence
FROM statement_lines WINDOW w AS (PARTITION BY file_name, line ORDER BY line_no)
"""

STATEMENT_MONTHLY_TOTALS_SQL = f"""
WITH o AS ({STATEMENT_OPERATIONS_SQL})
SELECT account_id, CAST(date_trunc('month', op_ts) AS DATE) AS month, currency, count(*) AS n_ops,
       coalesce(sum(-amount) FILTER (amount < 0), 0) AS debit, coalesce(sum(amount) FILTER (amount > 0), 0) AS credit,
       coalesce(sum(amount) FILTER (amount > 0), 0) - coalesce(sum(-amount) FILTER (amount < 0), 0) AS net
FROM o GROUP BY ALL
"""

COMBINED_ACCOUNT_LEDGER_SQL = f"""
WITH o AS ({STATEMENT_OPERATIONS_SQL})
SELECT 'statement' AS source, NULL::BIGINT AS txn_id, account_id, op_ts, amount, currency, description FROM o
UNION ALL
SELECT 'card', txn_id, account_id, txn_ts, CASE WHEN isnan(amount) THEN NULL ELSE amount END, currency, description
FROM card_txns
"""

STATEMENT_CARD_OVERLAP_SQL = f"""
WITH o AS (SELECT 'statement_lines' AS source, * FROM ({STATEMENT_OPERATIONS_SQL}) a
           UNION ALL SELECT 'card_statement_lines', * FROM ({STATEMENT_OPERATIONS_SQL.replace("FROM statement_lines", "FROM card_statement_lines")}) b)
SELECT source, file_name, line_no, txn_id, o.account_id, op_ts, txn_ts, o.amount
FROM o JOIN ({UNIQUE_TXNS_SQL}) t ON t.account_id = o.account_id AND date_trunc('minute', op_ts) = date_trunc('minute', txn_ts)
  AND round(100 * t.amount) = -round(100 * o.amount)
"""
