"""Run one job from the command line.

    python -m scanvault <job> <tables_dir> [--out PATH] [--show N] [--master URL]

``<job>`` is any job of ``scanvault.plans`` or ``scanvault.streaming.jobs`` (for
example ``download_progress``); ``--list`` prints them. The result is written as
Parquet to ``--out`` or, without it, its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scanvault.plans import archives, catalog_sync, downloads, files, nightly, reports, research, validation, versions
from scanvault.streaming import jobs as streams

MODULES = (catalog_sync, reports, downloads, validation, archives, files, nightly, versions, research, streams)


def available_jobs() -> dict:
    """Public job functions taking (spark, tables_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found.setdefault(name, fn)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scanvault", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from scanvault.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
