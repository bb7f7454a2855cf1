"""Run one packaged job from the command line.

    python -m meterline <job> <tables_dir> [--out <path>] [--show N]
    spark-submit --py-files meterline.zip -m meterline <job> <tables_dir> --out s3://...

``tables_dir`` holds one Parquet table per input; ``catalog:<schema>`` reads the
tables of a catalog schema instead.  Reports (``--list`` marks them with their
options) take a date range and their own options::

    python -m meterline warehouse_cost <tables_dir> --from 2025-02-01 --to 2025-02-28 \\
        --set grain=Week --set warehouse_ids=wh-1,wh-2

With ``--out`` the result is written as Parquet to a new folder (the write
fails rather than replace an existing one); otherwise the first rows are
printed.  ``python -m meterline --list`` names every job.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys


def main(argv: list[str] | None = None) -> int:
    from meterline.plans import catalog
    from meterline.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="meterline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--from", dest="start", type=dt.date.fromisoformat, help="first usage date")
    parser.add_argument("--to", dest="end", type=dt.date.fromisoformat, help="last usage date")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="stands for today; the day after --to by default")
    parser.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE", help="a report's own option")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name, *(f"[{option}]" for option in catalog.report_options(name)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from meterline.session import build_session
    from meterline.window import ReportWindow

    spark = build_session(master=os.environ.get("METERLINE_MASTER", "local[*]"),
                          shuffle_partitions=int(os.environ.get("METERLINE_SHUFFLE_PARTITIONS", "200")))
    if args.start or args.end or args.as_of or args.set:
        if args.job not in catalog.REPORTS or not (args.start and args.end):
            parser.error("a date range, with --from and --to, and options hold for reports only")
        window = ReportWindow(args.start, args.end, args.as_of or args.end + dt.timedelta(days=1))
        df = catalog.run_report(spark, args.job, args.tables_dir, window, dict(x.split("=", 1) for x in args.set))
    else:
        df = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
