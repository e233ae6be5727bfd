"""Run one query over a folder of landed tables and publish its result.

    python -m ledgerflow QUERY DATA_DIR OUT_TABLE [--master local[8]]
    python -m ledgerflow --list

The result is committed as a new version of the table at OUT_TABLE (see
ledgerflow.sources.tables); earlier versions are kept. Jobs and streams
keep their working files under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerflow import catalog, session
from ledgerflow.sources import tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_table", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, for local runs")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    known = catalog.queries()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not (args.query and args.data_dir and args.out_table) or args.query not in known:
        parser.print_usage(sys.stderr)
        return 2
    if args.master:
        spark = session.build_session(args.master)
    else:
        spark = session.prepare(SparkSession.builder.getOrCreate())
    result = known[args.query](spark, args.data_dir)
    tables.publish(result, args.out_table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
