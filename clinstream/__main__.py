"""Run one job from the command line and write its result as Parquet.

    python -m clinstream --list
    python -m clinstream visit_reasons --tables /data/clinical --out /data/out/visit_reasons

The Spark master and settings come from the environment (``spark-defaults.conf``,
``PYSPARK_SUBMIT_ARGS``), as for any PySpark program.

Every public function of :mod:`clinstream.plans.messages`, :mod:`~clinstream.plans.bus`
and :mod:`~clinstream.plans.codes` that takes ``(spark, tables_dir)`` is a job.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clinstream.plans import bus, codes, messages
from clinstream.session import get_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Jobs by name: public plan functions whose first two parameters are (spark, tables_dir)."""
    found = {}
    for module in (messages, bus, codes):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinstream", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--out", help="output folder; the result is written as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    spark = get_session(app_name=f"clinstream-{args.job}")
    result = available[args.job](spark, args.tables)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
