"""Command line: run a job over landed feed tables, or process a delivery into a warehouse.

    python -m pitwall job driver_standings --data /data/feeds --out /data/out/standings
    python -m pitwall process --warehouse /data/wh --raw /data/raw --date 2024-06-24 --source provider
    python -m pitwall backfill --warehouse /data/wh --data /data/feeds --up-to 2024-06-10 --source provider
    python -m pitwall compact --warehouse /data/wh
    python -m pitwall withdraw --warehouse /data/wh --data /data/feeds --date 2024-06-10 --source provider
"""

from __future__ import annotations

import argparse
import sys

from pitwall import jobs
from pitwall.plans import ingest, maintenance, refresh
from pitwall.plans.tables import FeedTables
from pitwall.session import build_session
from pitwall.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("--master", default=None,
                        help="Spark master, e.g. local[*] (default: the one spark-submit sets)")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one job and show or store its result")
    job.add_argument("name")
    job.add_argument("--data", required=True, help="folder of landed feed tables")
    job.add_argument("--out", help="write the result here as Parquet instead of showing it")

    run = sub.add_parser("process", help="load one delivery's files and refresh the presentation layer")
    run.add_argument("--warehouse", required=True)
    run.add_argument("--prefix", default="f1")
    run.add_argument("--raw", required=True, help="root of the delivery folders")
    run.add_argument("--date", required=True)
    run.add_argument("--source", required=True, help="lineage label written to data_source")
    run.add_argument("--start-at", default=None, help="resume a failed load from this feed")

    fill = sub.add_parser("backfill", help="write the state after every delivery up to a date")
    fill.add_argument("--warehouse", required=True)
    fill.add_argument("--prefix", default="f1")
    fill.add_argument("--data", required=True, help="folder of landed feed tables")
    fill.add_argument("--up-to", required=True)
    fill.add_argument("--source", required=True)

    compact = sub.add_parser("compact", help="drop superseded rows and merge small files")
    compact.add_argument("--warehouse", required=True)
    compact.add_argument("--prefix", default="f1")

    withdraw = sub.add_parser("withdraw", help="leave every table as if one delivery had never arrived")
    withdraw.add_argument("--warehouse", required=True)
    withdraw.add_argument("--prefix", default="f1")
    withdraw.add_argument("--data", required=True, help="folder of landed feed tables")
    withdraw.add_argument("--date", required=True)
    withdraw.add_argument("--source", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "job":
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            print(f"unknown job {args.name!r}", file=sys.stderr)
            return 2
        result = fn(spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
        return 0
    wh = Warehouse(spark, args.warehouse, args.prefix)
    wh.create()
    if args.command == "process":
        counts = refresh.process_delivery(wh, ingest.FileSource(spark, args.raw), args.date,
                                          args.source, start_at=args.start_at)
        counts.show(truncate=False)
    elif args.command == "compact":
        maintenance.compact_tables(wh).show(truncate=False)
    elif args.command == "withdraw":
        maintenance.withdraw_delivery(wh, FeedTables(spark, args.data), args.date, args.source)
    else:
        refresh.backfill(wh, FeedTables(spark, args.data), args.up_to, args.source)
    return 0


if __name__ == "__main__":
    sys.exit(main())
