"""Command line: refresh the warehouse from a folder of raw tables.

    python -m strata --raw /data/raw [--root /warehouse] [--land-feeds] [--as-of 2025-01-01]

Prints the row count of every Silver and Gold output, and how many rows of the reconciled
Bronze tables became how many Silver rows.  The session is taken
from the environment (``spark-submit`` settings) or created locally.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from strata.plans.warehouse import build_warehouse, load_counts
from strata.sources.sinks import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("--raw", required=True, help="folder holding <table>.parquet raw tables")
    parser.add_argument("--root", default=None, help="warehouse folder (default: under "
                        "spark.sql.warehouse.dir)")
    parser.add_argument("--land-feeds", action="store_true",
                        help="land the delivered feed lines into Bronze first")
    parser.add_argument("--as-of", default=None, help="run time stamped on Silver rows (default: now)")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName("strata")
             .config("spark.ui.enabled", "false").getOrCreate())
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now()
    counts = build_warehouse(spark, args.raw, root=args.root, as_of=as_of,
                             land_bronze=args.land_feeds)
    for row in counts.orderBy("layer", "table_name").collect():
        print(f"{row.layer}.{row.table_name}\t{row.row_count}")
    for row in load_counts(Warehouse(spark, args.root)).collect():
        print(f"{row.layer} rows of {row.table_name}\t{row.row_count}")


if __name__ == "__main__":
    main()
