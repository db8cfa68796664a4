"""Column helpers with explicit rules for missing values, text and numbers.

Every helper builds a Catalyst expression from built-in functions, so it
runs inside whole-stage code generation and never calls back into Python.

Rules used throughout the package:

* NaN is a missing value: ``nan_to_null`` turns it into NULL.
* Division never raises or yields infinity: a zero or missing divisor
  gives NULL (``div``).
* ``ne`` and ``not_in`` keep rows whose value is missing, the way an
  analyst filtering "everything except X" expects.
* Rounding is half to even (``round_even``), like NumPy.
* Text is stripped of Unicode white space, tabs included (``strip``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MICROS_PER_SECOND = 1_000_000.0
MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NULL where a floating-point value is NaN; other values unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def micros(c: ColumnOrName) -> Column:
    """A wall-clock time as whole microseconds."""
    return F.unix_micros(_col(c).cast("timestamp"))


def strip(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def squeeze_spaces(c: ColumnOrName) -> Column:
    """Strip, then replace each inner run of white space by one space."""
    return F.regexp_replace(strip(c), r"(?U)\s+", " ")


def lower_code(c: ColumnOrName) -> Column:
    """Stripped and lower-cased code; NULL stays NULL."""
    return F.lower(strip(c))


def upper_code(c: ColumnOrName) -> Column:
    """Stripped and upper-cased code; NULL stays NULL."""
    return F.upper(strip(c))


def ne(c: ColumnOrName, value) -> Column:
    """``c != value`` that keeps missing values (a missing value is unequal to any value)."""
    return ~_col(c).eqNullSafe(F.lit(value))


def not_in(c: ColumnOrName, values: Iterable) -> Column:
    """``c not in values`` that keeps missing values."""
    col = _col(c)
    return col.isNull() | ~col.isin(list(values))


def div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` as double; NULL when either is missing or ``b`` is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def mod(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Modulo with the sign of the divisor (Python and NumPy semantics)."""
    x, y = _col(a), _col(b)
    return F.try_mod(F.try_mod(x, y) + y, y)


def round_even(c: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals (negative: tens, hundreds, ...)."""
    if digits >= 0:
        scale = F.lit(10.0 ** digits)
        return F.rint(_col(c) * scale) / scale
    step = F.lit(10.0 ** (-digits))
    return F.rint(_col(c) / step) * step


def clip(c: ColumnOrName, lo=None, hi=None) -> Column:
    """Limit ``c`` to ``[lo, hi]``; a missing value stays missing."""
    out = _col(c)
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def contains(c: ColumnOrName, pattern: str) -> Column:
    """Regex test with Unicode character classes; NULL text gives NULL."""
    return _col(c).rlike("(?U)" + pattern)


def extract(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` (its ``group``), NULL when nothing matches.

    Spark's ``regexp_extract`` returns an empty string for no match; this
    returns NULL instead, so "no match" and "matched empty text" differ.
    """
    col = _col(c)
    pat = "(?U)" + pattern
    return F.when(col.rlike(pat), F.regexp_extract(col, pat, group))


def replace(c: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace every match of ``pattern`` (Unicode character classes) by ``replacement``."""
    return F.regexp_replace(_col(c), "(?U)" + pattern, replacement)


def split_part(c: ColumnOrName, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on the literal ``sep``; NULL past the end."""
    return F.get(F.split(_col(c), re.escape(sep)), index)


def to_datetime(c: ColumnOrName, fmt: str | None = None, errors: str = "coerce") -> Column:
    """Parse text to ``timestamp_ntz`` with a Spark datetime pattern.

    With ``errors='coerce'`` text that does not parse gives NULL; with
    ``errors='raise'`` it fails the query (ANSI mode).
    """
    col = _col(c)
    if errors == "coerce":
        parsed = F.try_to_timestamp(col, F.lit(fmt)) if fmt else col.try_cast("timestamp")
    else:
        parsed = F.to_timestamp(col, fmt) if fmt else col.cast("timestamp")
    return parsed.cast("timestamp_ntz")


def parse_decimal_text(c: ColumnOrName) -> Column:
    """Number typed as text: spaces and no-break spaces dropped, ',' read as '.'.

    Accepts an optional sign and digits, with at most one decimal point between
    digits; anything else ('n/a', '', '≈62 тыс.') gives NULL instead of an error.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(_col(c), "[ \u00a0]", ""), ",", "."
    )
    return F.when(
        cleaned.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"),
        cleaned.try_cast("double"),
    )


def hash_fraction_key(key: ColumnOrName, seed: int, hex_digits: int = 8) -> Column:
    """Unsigned integer of the first ``hex_digits`` hex digits of md5('<seed>:<key>').

    The value depends only on the key, so a filter on it samples the same
    rows however the table is split or ordered.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("decimal(20,0)")


def hash_order_key(key: ColumnOrName, seed: int) -> Column:
    """64-bit md5 order key (first 16 hex digits) for reproducible per-group picks."""
    return hash_fraction_key(key, seed, hex_digits=16)


def elapsed_seconds(end: ColumnOrName, start: ColumnOrName) -> Column:
    """``end - start`` in seconds, exact to the microsecond; NULL if either is missing."""
    return (
        F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    ) / F.lit(_MICROS_PER_SECOND)


def date_part(c: ColumnOrName, name: str) -> Column:
    """Calendar part of a timestamp or date as wall-clock time.

    ``weekday`` counts Monday as 0; ``iso_week`` is the ISO-8601 week number.
    """
    col = _col(c)
    parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "iso_week": F.weekofyear,
        "day": F.dayofmonth,
        "weekday": F.weekday,
        "hour": F.hour,
        "minute": F.minute,
    }
    if name not in parts:
        raise ValueError(f"unknown date part {name!r}; choose from {sorted(parts)}")
    return parts[name](col).cast("int")
