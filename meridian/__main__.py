"""Command-line runner: ``python -m meridian QUERY DATA_DIR [--set NAME=VALUE ...] [--out PATH]`` or
``python -m meridian JOB --set NAME=VALUE ...``.

Runs one named query over a folder of Parquet tables and writes the result as Parquet (or shows its first rows).
``--set`` passes the query's own parameters, such as ``--set country=India`` or ``--set lat=40.5 lng=-74 d=0.5``.
A job (``run_...``) takes all its paths and settings that way and writes its own results:
``run_rank_job --set lines_path=links.txt vectors_path=vectors.json run_dir=ranks``.
``python -m meridian --list`` prints the names of queries and jobs with their parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from meridian.catalog import JOBS, QUERIES
from meridian.session import build_session


def settable(function) -> list[str]:
    """The parameters of a query or job beside the session and, for a query, the data folder."""
    return [name for name in inspect.signature(function).parameters
            if name != "spark" and (name != "data_dir" or function.__name__ in JOBS)]


def parameters(function, settings: list[str]) -> dict[str, str | float]:
    """Keyword arguments of a query or job from NAME=VALUE texts; numbers, true and false are read as such.

    Unknown names are an error, and so are missing ones.
    """
    known = settable(function)
    found: dict[str, str | float] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"unknown parameter {name!r}; it takes: {', '.join(known) or 'none'}")
        try:
            found[name] = json.loads(value)
        except ValueError:
            found[name] = value
    missing = [name for name in known if name not in found
               and inspect.signature(function).parameters[name].default is inspect.Parameter.empty]
    if missing:
        raise ValueError(f"missing parameters: {', '.join(missing)}")
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meridian", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--set", nargs="+", default=[], metavar="NAME=VALUE", help="parameters of the query")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the submit settings")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, function in sorted((QUERIES | JOBS).items()):
            print(name, *settable(function))
        return 0
    if args.query not in JOBS and (args.query not in QUERIES or not args.data_dir):
        parser.error("give a job, or a query and a data folder")
    try:
        chosen = parameters((QUERIES | JOBS)[args.query], args.set)
    except ValueError as unknown:
        parser.error(str(unknown))
    spark = build_session(f"meridian-{args.query}", master=args.master)
    if args.query in JOBS:
        JOBS[args.query](spark, **chosen)
        return 0
    result = QUERIES[args.query](spark, args.data_dir, **chosen)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
