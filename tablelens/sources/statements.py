"""Parser for the legacy statement export: raw CSV lines to typed operations.

Input rows are ``(file_name, line_no, line)``: one raw text line each, as
exported by the old statement system. The export uses ';' between fields,
double quotes around fields that contain ';' or '"' (with '""' inside),
dates as 'dd.mm.yyyy HH:MM' or 'yyyy-mm-dd HH:MM:SS', and amounts with a
decimal comma and a space or no-break space between thousands.

The parse is a single narrow projection of built-in expressions, so each
line is handled where it is read, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Schema of the raw line table.
STATEMENT_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

# One field: text up to the next ';' outside double quotes. Possessive, so that
# a field of any length is matched without recursion.
_FIELD = r'(?:^|;)((?:[^;"]++|"[^"]*+")*+)'
_DATE_DMY = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}\z"
_DATE_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_AMOUNT = "^-?([0-9]{1,3}([ \u00a0][0-9]{3})+|[0-9]+),[0-9]{2}\\z"


def _field(fields, i: int):
    raw = F.get(fields, i)
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    alone = ~F.replace(inner, F.lit('""'), F.lit("")).contains('"')
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2) & alone
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def split_statement_lines(lines: DataFrame) -> DataFrame:
    """Classify and split every raw line.

    Adds ``kind``: 'header' (line 1 of a file), 'blank' (empty or white space
    after removing a trailing carriage return), 'data' (parses) or 'bad'
    (anything else), and the typed fields of data lines.

    Three projections: the fields are split once, then unquoted once, then
    typed, so each regular expression runs once per line.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    split = lines.select(
        "file_name", "line_no", "line",
        text.alias("__text"),
        F.regexp_extract_all(text, F.lit(_FIELD), 1).alias("__f"),
    )
    fields = split.select(
        "file_name", "line_no", "line", "__text",
        # A quote that is never closed leaves text outside all fields.
        F.when(F.length(F.array_join("__f", ";")) == F.length("__text"), F.size("__f")).alias("__nf"),
        *[_field(F.col("__f"), i).alias(f"__f{i + 1}") for i in range(6)],
    )
    f1, f2, f3 = F.col("__f1"), F.col("__f2"), F.col("__f3")
    ts = F.coalesce(
        F.when(f1.rlike(_DATE_DMY), F.try_to_timestamp(f1, F.lit("dd.MM.yyyy HH:mm"))),
        F.when(f1.rlike(_DATE_ISO), F.try_to_timestamp(f1, F.lit("yyyy-MM-dd HH:mm:ss"))),
    ).cast("timestamp_ntz")
    account = F.when(f2.rlike(r"^[0-9]+\z"), f2.try_cast("bigint"))
    amount = F.when(
        f3.rlike(_AMOUNT),
        F.regexp_replace(F.regexp_replace(f3, "[ \u00a0]", ""), ",", ".").try_cast("double"),
    )
    typed = fields.select(
        "file_name", "line_no", "line", "__text", "__nf",
        ts.alias("op_ts"), account.alias("account_id"), amount.alias("amount"),
        F.upper(F.trim(F.col("__f4"))).alias("currency"),
        F.col("__f5").alias("description"),
        F.when(F.col("__f6") != "", F.col("__f6")).alias("category"),
    )
    parsed = (
        F.coalesce(F.col("__nf") == 6, F.lit(False)) & F.col("op_ts").isNotNull() & F.col("account_id").isNotNull()
        & F.col("amount").isNotNull()
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.trim(F.regexp_replace(F.col("__text"), r"(?U)\s", " ")) == "", F.lit("blank"))
        .when(parsed, F.lit("data"))
        .otherwise(F.lit("bad"))
    )
    out = [kind.alias("kind"), "op_ts", "account_id", "amount", "currency", "description", "category"]
    # One struct per line, expanded by ``inline``: a filter on the result
    # (kind = 'data') then runs after the parse instead of being pushed
    # below it, where Catalyst would inline and repeat every regex per test.
    return typed.select(
        F.inline(F.array(F.struct(F.col("file_name"), F.col("line_no"), F.col("line"),
                                  *[F.col(c) if isinstance(c, str) else c for c in out])))
    )


def parse_statement_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (operations, quarantine).

    Operations: one row per parsed data line, repeated lines included.
    Quarantine: every non-blank, non-header line that does not parse, with
    its file name, line number and raw text. Blank lines and headers go to
    neither.
    """
    split = split_statement_lines(lines)
    ops = split.where(F.col("kind") == "data").select(
        "file_name",
        "line_no",
        "op_ts",
        "account_id",
        "amount",
        "currency",
        "description",
        "category",
    )
    bad = split.where(F.col("kind") == "bad").select("file_name", "line_no", "line")
    return ops, bad
