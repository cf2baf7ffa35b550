"""Command line: run one job over a folder of Parquet tables.

    python -m quarry JOB FOLDER [--out PATH] [--show N] [--master local[8]]
    python -m quarry --list

A job is any function ``job(spark, folder)`` of a module in ``quarry.plans``.
With ``--out`` the result is written as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import quarry.plans
from quarry.session import build_session


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
