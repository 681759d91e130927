"""Small hand-built inputs with known answers.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from lakeledger.schema import RAW_SALE_SCHEMA

AS_OF = dt.date(2024, 3, 31)
YEAR = 2024


def _row(sale_id, customer, product, qty, price, amount, region, date, folder=None):
    y, m, d = (int(p) for p in (date or folder).split("-"))
    ts = f"{date}T00:00:00" if date else None
    return (sale_id, customer, product, qty, price, amount, region, "Cash", date, ts, y, m, d)


# Edge cases: segment boundaries, the 30-day bound, a leap day, a future
# date, a half-cent profit, a repeated id, a missing date and every way to
# fail validation.
EDGE_ROWS = [
    _row("X01", "C1", "Laptop", 1, 1000.00, 1000.00, "US-East", "2024-01-01"),
    _row("X02", "C1", "Mouse", 1, 999.99, 999.99, "US-East", "2024-03-01"),
    _row("X03", "C1", "Mouse", 2, 250.00, 500.00, "US-East", "2024-03-31"),
    _row("X04", "C2", "Phone", 1, 499.99, 499.99, "US-West", "2024-02-29"),
    _row("X05", "C2", "Tablet", 1, 499.99, 499.99, "US-West", "2024-04-02"),
    _row("X06", "C3", "Mouse", 1, 50.30, 50.30, "US-West", "2024-03-10"),
    _row("X06", "C3", "Mouse", 3, 50.10, 150.31, "US-West", "2024-03-11"),
    _row("X07", "C4", "Speaker", 1, 60.00, 60.00, "US-West", None, folder="2024-03-15"),
    _row(None, "C4", "Phone", 1, 70.00, 70.00, "US-West", "2024-03-12"),
    _row("X08", "C4", "Phone", 1, 70.00, None, "US-West", "2024-03-12"),
    _row("X09", "C4", "Phone", 1, 70.00, 0.00, "US-West", "2024-03-12"),
    _row("X10", "C4", "Phone", 1, 70.00, -70.00, "US-West", "2024-03-12"),
]


def edge_records(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SALE_SCHEMA)
