"""Run one report over a folder of landed tables.

    python -m tagstream top_topics /data/landed
    python -m tagstream ingest_posts /data/landed --out /data/reports/posts
    python -m tagstream --list

Without --out the first rows are shown; with it the whole result is written as
Parquet. Writing jobs need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from tagstream.plans import batch, jobs, live
from tagstream.session import build_session


def reports() -> dict:
    """Runnable reports by name: every job that takes only (spark, folder)."""
    found = {}
    for module in (batch, jobs, live):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "folder"]
                        and all(p.default is not p.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv=None) -> None:
    """Parse the command line and run one report."""
    parser = argparse.ArgumentParser(prog="tagstream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return
    if args.report not in available or not args.folder:
        parser.error(f"need a report ({', '.join(sorted(available))}) and a folder")
    spark = build_session()
    result = available[args.report](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
