"""Run one job from the command line.

    python -m paddock <job> <archive-folder> [<output-folder>]

With an output folder the result is written there as Parquet; without one, its row count is
printed. ``python -m paddock --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from paddock import jobs
from paddock.session import build_session


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
            and not name.startswith("_") and list(inspect.signature(fn).parameters) ==
            ["spark", "folder"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(sorted(table))}")
    spark = build_session()
    result = table[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
