"""Command line: run load jobs with spark-submit or python -m carelake.

    python -m carelake tables
    python -m carelake load <table> <source> <warehouse-folder> [--database warehouse] [--format csv]
    python -m carelake load-all <extract-folder> <warehouse-folder> [--database warehouse]

``load`` appends one extract to its table (``--replace-tenants`` reloads the tenants it
holds instead); ``load-all`` loads every extract of a folder that is named for a table
(``<table>.parquet``, ``<table>.csv`` or ``<table>.csv.gz``) and can be rerun after a stop. The Spark session comes from the environment (spark-submit).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carelake.operators.warehouse import Warehouse, load_table
from carelake.plans.loads import load_all
from carelake.tables import ALL_TABLES, get_spec


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("tables", help="list the warehouse tables and their column counts")
    one = sub.add_parser("load", help="load one extract into its table")
    one.add_argument("table")
    one.add_argument("source")
    one.add_argument("warehouse")
    one.add_argument("--database", default="warehouse")
    one.add_argument("--format", default=None, help="csv or parquet; by default from the file name")
    one.add_argument("--replace-tenants", action="store_true")
    many = sub.add_parser("load-all", help="load every extract of a folder, restartably")
    many.add_argument("source_dir")
    many.add_argument("warehouse")
    many.add_argument("--database", default="warehouse")
    args = parser.parse_args(argv)

    if args.command == "tables":
        for name, spec in ALL_TABLES.items():
            print(f"{name}\t{len(spec.columns)}\t{spec.partition_by or '-'}")
        return 0
    spark = SparkSession.builder.appName(f"carelake {args.command}").getOrCreate()
    if args.command == "load":
        wh = Warehouse(spark, args.database, args.warehouse)
        mode = "replace_tenants" if args.replace_tenants else "append"
        table = load_table(spark, get_spec(args.table), args.source, wh, fmt=args.format, mode=mode)
        print(f"{args.table}: {table.count()} rows in {wh.qualified(args.table)}")
    else:
        load_all(spark, args.source_dir, args.warehouse, database=args.database, names=None).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
