"""Command line: run the batch job or write a named report.

Examples::

    python -m lakeledger etl-files s3a://bucket/raw s3a://bucket/sales
    python -m lakeledger etl-lines s3a://bucket/raw_lines.parquet s3a://bucket/sales
    python -m lakeledger report weekly_sales /data/sales --out /data/reports/weekly_sales
    python -m lakeledger report regional_sales /data/sales --show 20

With ``spark-submit``, pass this file as the application and the same
arguments after it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lakeledger.plans import dataset, pipeline
from lakeledger.session import build_session


def report_names() -> list[str]:
    """Every named query of a dataset folder, as ``report`` accepts it."""
    return sorted(
        name
        for name, fn in vars(dataset).items()
        if inspect.isfunction(fn) and fn.__module__ == dataset.__name__ and not name.startswith("_")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    files = sub.add_parser("etl-files", help="batch job over landed JSON files under day folders")
    files.add_argument("raw_root")
    files.add_argument("out_root")
    files.add_argument("--run-ts", default=None, help="processing timestamp, e.g. 2025-12-15T00:00:00Z")
    lines = sub.add_parser("etl-lines", help="batch job over a Parquet table of landing-zone lines")
    lines.add_argument("lines_path")
    lines.add_argument("out_root")
    lines.add_argument("--run-ts", default=None)
    report = sub.add_parser("report", help="a named query over a folder of Parquet tables")
    report.add_argument("name", choices=report_names())
    report.add_argument("data_dir")
    report.add_argument("--out", default=None, help="write the result as Parquet here")
    report.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or build_session(args.master)
    if args.command == "etl-files":
        result = pipeline.run_sales_etl_files(spark, args.raw_root, args.out_root, args.run_ts)
    elif args.command == "etl-lines":
        result = pipeline.run_sales_etl(spark.read.parquet(args.lines_path), args.out_root, args.run_ts)
    else:
        result = getattr(dataset, args.name)(spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            return 0
        result.show(args.show, truncate=False)
        return 0
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
