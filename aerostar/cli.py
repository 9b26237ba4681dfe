"""Command line: full refresh of a warehouse from a landing folder.

    python -m aerostar.cli refresh (--input LANDING | --archives FOLDER) --warehouse ROOT \\
        [--first-month 2023-01] [--last-month 2024-12] [--database NAME]

The input is a landing folder of Parquet tables, or a folder of landed ZIP
archives (read on the executors; a redelivered archive supersedes the older
copy). Cleans the landing, builds the star, runs every load check and writes
the warehouse only if all pass. The per-stage counts are logged and printed; the
exit status is 1 when a check failed (the warehouse keeps its previous tables).
"""

from __future__ import annotations

import argparse
import logging
import sys

from aerostar.config import build_session
from aerostar.plans.maintenance import refresh_landing, run_full_refresh
from aerostar.sources.archives import landing_from_archives


def month_start(text: str) -> str:
    return f"{text}-01" if len(text) == 7 else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerostar")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="clean, build, check and load the warehouse")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="landing folder with flight_rows and archive_members")
    source.add_argument("--archives", help="folder of landed monthly ZIP archives")
    refresh.add_argument("--warehouse", required=True, help="warehouse root folder")
    refresh.add_argument("--first-month", default="2023-01")
    refresh.add_argument("--last-month", default="2024-12")
    refresh.add_argument("--database", default=None, help="register the tables in this catalog database")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session("aerostar-refresh")
    first, last = month_start(args.first_month), month_start(args.last_month)
    if args.archives:
        flight_rows, archive_members = landing_from_archives(spark, args.archives)
        report, passed = refresh_landing(flight_rows, archive_members, args.warehouse, first, last, args.database)
    else:
        report, passed = run_full_refresh(spark, args.input, args.warehouse, first, last, args.database)
    for row in report.collect():
        print(f"{row['stage']}\t{row['rows']}")
    if not passed:
        logging.getLogger("aerostar").error("load checks failed; the warehouse keeps its previous tables")
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
