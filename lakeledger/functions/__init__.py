"""Column expressions shared by the operators."""

from lakeledger.functions.columns import (
    blank_line,
    cents,
    folder_date,
    folder_part,
    iso_local_timestamp,
    money,
    strict_date,
    utc_date,
)

__all__ = [
    "blank_line",
    "cents",
    "folder_date",
    "folder_part",
    "iso_local_timestamp",
    "money",
    "strict_date",
    "utc_date",
]
