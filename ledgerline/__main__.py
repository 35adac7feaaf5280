"""Run one named query: ``python -m ledgerline <query> <data_dir>``."""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from ledgerline.plans.catalog import QUERIES
from ledgerline.sources.csv import write_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="write the result as headed CSV to this new folder")
    parser.add_argument("--checkpoint-dir", help="shared folder for job outputs and checkpoints")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
    if args.list or not args.query:
        for name, fn in sorted(QUERIES.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in QUERIES or not args.data_dir:
        parser.error("give a known query name and a data folder")
    builder = SparkSession.builder.appName(f"ledgerline-{args.query}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = QUERIES[args.query](spark, args.data_dir)
    if args.write:
        write_csv(result, args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
