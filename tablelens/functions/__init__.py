"""Column-level helpers: each takes and returns a ``Column``."""

from tablelens.functions.columns import (
    clip,
    contains,
    date_part,
    div,
    elapsed_seconds,
    extract,
    hash_fraction_key,
    hash_order_key,
    lower_code,
    mod,
    nan_to_null,
    ne,
    not_in,
    parse_decimal_text,
    replace,
    round_even,
    split_part,
    squeeze_spaces,
    strip,
    to_datetime,
    upper_code,
)

__all__ = [
    "clip",
    "contains",
    "date_part",
    "div",
    "elapsed_seconds",
    "extract",
    "hash_fraction_key",
    "hash_order_key",
    "lower_code",
    "mod",
    "nan_to_null",
    "ne",
    "not_in",
    "parse_decimal_text",
    "replace",
    "round_even",
    "split_part",
    "squeeze_spaces",
    "strip",
    "to_datetime",
    "upper_code",
]
