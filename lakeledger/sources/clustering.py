"""Lay out sales so that a filter on any one of several columns reads only part of the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows sampled to divide the columns' values, and bits of each column in the sort key.
SAMPLE, BITS = 20_000, 4


def _steps(rows: DataFrame, columns: list[str]) -> dict[str, list]:
    """For each column, values that divide its rows into 2 ** ``BITS`` about equal parts.  Only the layout depends on the sample."""
    # Rows of a random share, not the first ones, which may all be of one day.
    share = min(1.0, 2 * SAMPLE / max(rows.count(), 1))
    sample = rows.select(columns).filter(F.rand(1) < share).limit(4 * SAMPLE).toArrow()
    steps = {}
    for name in columns:
        values = sorted(value for value in sample[name].to_pylist() if value is not None)
        steps[name] = [values[len(values) * i // 2**BITS] for i in range(1, 2**BITS)] if values else []
    return steps


def interleaved(rows: DataFrame, columns: list[str]) -> Column:
    """A sort key that takes one bit of each column's place in turn, so that near keys are near in every column."""
    bits = []
    for at, (name, values) in enumerate(_steps(rows, columns).items()):
        place = sum((F.when(F.col(name) >= F.lit(value), 1).otherwise(0) for value in values), F.lit(0))
        for bit in range(BITS):
            bits.append(F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), len(columns) * bit + len(columns) - 1 - at))
    return sum(bits, F.lit(0))


def write_clustered(rows: DataFrame, path: str, columns: list[str], files: int = 64) -> DataFrame:
    """Write ``rows`` into ``files`` Parquet files of about equal size, clustered on ``columns``.

    Rows alike in all of them are spread by a hash, so that a large customer
    can fill several files.  Returns each file's rows and its least and
    greatest value of every column, read from what was written.
    """
    order = [interleaved(rows, columns), F.xxhash64(*[F.col(c) for c in rows.columns if c not in columns])]
    rows.repartitionByRange(files, *order).write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    ends = [end(name).alias(f"{label}_{name}") for name in columns for label, end in (("min", F.min), ("max", F.max))]
    return written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("rows"), *ends)
