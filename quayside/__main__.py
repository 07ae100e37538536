"""Run one job from the command line, for example under ``spark-submit``.

    python -m quayside --list
    python -m quayside shop_top_segments /data/tables --show 20
    python -m quayside order_values /data/tables --output /data/reports/order_values
    python -m quayside incremental_publish /data/tables --set work_dir=/data/state/orders
    python -m quayside csv_to_parquet '/data/raw/orders_*.csv' --set output_dir=/data/orders

A job is any function in ``quayside.plans`` that takes ``spark``, a source and
plain values.  The source is the folder holding ``<table>.parquet`` per table, or
for jobs that start from files their path or glob.  ``--set`` gives the other
parameters; a lasting ``work_dir`` lets incremental runs go on from the last one.  Jobs that publish write their own outputs; ``--output`` also stores
the returned rows as ZSTD Parquet.  Without ``--output`` or ``--show`` the
job runs to completion through Spark's ``noop`` writer.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import quayside.plans
from quayside.session import build_session
from quayside.sinks.files import write_parquet


PLAIN_TYPES = {"str": str, "int": int, "float": float, "bool": lambda text: {"true": True, "false": False}[text.lower()]}


def plain_type(parameter: inspect.Parameter) -> Callable | None:
    """How to read the parameter's value from text; None if it takes no plain value."""
    return PLAIN_TYPES.get(str(parameter.annotation).removesuffix(" | None"))


def discover_jobs() -> dict[str, Callable]:
    """Job name to function, over every module of ``quayside.plans``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(quayside.plans.__path__):
        module = importlib.import_module(f"quayside.plans.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(func).parameters.values())
            if len(params) > 1 and params[0].name == "spark" and params[1].annotation == "str" and all(map(plain_type, params[1:])):
                jobs[name] = func
    return dict(sorted(jobs.items()))


def job_settings(job: Callable, given: list[str]) -> dict:
    """``name=value`` texts as arguments of ``job``; raises ValueError for unknown, missing or unreadable ones."""
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    settings = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in params:
            raise ValueError(f"{text!r} is not one of {', '.join(f'{p}=...' for p in params) or 'no parameters'}")
        try:
            settings[name] = plain_type(params[name])(value)
        except (KeyError, ValueError):
            raise ValueError(f"{value!r} does not fit {name} ({params[name].annotation})") from None
    missing = [n for n, p in params.items() if p.default is p.empty and n not in settings]
    if missing:
        raise ValueError(f"missing --set {' '.join(f'{n}=...' for n in missing)}")
    return settings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside", description="Run a quayside job on a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet per table, or the files to start from")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="also write the job's rows here as ZSTD Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.list:
        for name, func in jobs.items():
            doc = inspect.getdoc(func)
            print(f"{name}: {doc.splitlines()[0]}" if doc else name)
        return 0
    if not args.job or not args.source_dir:
        parser.error("a job name and a source folder are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        settings = job_settings(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.master, args.shuffle_partitions)
    result = jobs[args.job](spark, args.source_dir, **settings)
    if args.output:
        write_parquet(result, args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
