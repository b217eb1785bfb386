"""Run one job from the command line.

    python -m rowsmith JOB SOURCE_FOLDER [--output PATH] [--master local[8]]

The job's result is written as Parquet to ``--output`` when given, else
shown.  Jobs are the functions of ``rowsmith.plans`` that take a session and
a source folder.
"""

from __future__ import annotations

import argparse
import inspect

from rowsmith.plans import customer, generate, lineage, quality, retail, sales
from rowsmith.session import build_session

MODULES = (customer, sales, retail, quality, lineage, generate)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source_root"] and not name.startswith("_"):
                if all(p.default is not inspect.Parameter.empty
                       for p in list(inspect.signature(fn).parameters.values())[2:]):
                    jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="rowsmith", description="Run a rowsmith job over a folder of source tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_folder")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.source_folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
