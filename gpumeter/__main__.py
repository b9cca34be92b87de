"""Run one metering job over a tables folder and write its result.

    python -m gpumeter <job> <tables_dir> <output_path> [--format parquet|csv] [--mode overwrite|append]

``<job>`` is the name of a job function in ``gpumeter.plans`` (for example
``hourly_usage``, ``job_billing`` or ``ingest_batch``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gpumeter.plans import analytics, maintenance, publishing, refresh, storage, streams

MODULES = (analytics, storage, publishing, refresh, streams, maintenance)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gpumeter", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a job from --list, a tables folder and an output path")
    from gpumeter.session import builder

    spark = builder(f"gpumeter-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
