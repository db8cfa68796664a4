"""Readers, writers and raw-feed parsers."""

from tablelens.sources.files import (
    read_csv,
    read_json,
    read_parquet,
    read_table,
    scratch_dir,
    write_table,
)

__all__ = ["read_csv", "read_json", "read_parquet", "read_table", "scratch_dir", "write_table"]
