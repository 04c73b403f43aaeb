"""Run one job from the command line and write or show its result.

    python -m placelens place_summary /data/reviews --out /data/out/summary
    python -m placelens nearby_places /data/reviews --show 20
    python -m placelens --list

Jobs are the public functions of the ``placelens.plans`` modules that take
``(spark, data_dir)``.  ``--out`` writes Parquet to a new folder (the write
fails rather than replace an existing one); without it, ``--show`` rows are
printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("lake", "responses", "catalog", "registry", "topics", "text", "streams", "upkeep", "onboarding")


def jobs() -> dict:
    """Every job of the plan modules, by name."""
    found = {}
    for m in PLAN_MODULES:
        module = importlib.import_module(f"placelens.plans.{m}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "data_dir"]
                    and sig.return_annotation in ("DataFrame", "DataFrame | None")):
                found[name] = fn
    return found


def main(argv=None) -> int:
    """Runs the command line; returns the exit status."""
    parser = argparse.ArgumentParser(prog="placelens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from pyspark import SparkConf

    from placelens.session import build_session
    spark = build_session(args.master or SparkConf().get("spark.master", "local[*]"))
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
