"""Run one amity job from the command line.

    python -m amity <query> <tables_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first ``--show`` rows (default 20) are printed; with
it the whole result is written there as Parquet (the folder must not exist).
``python -m amity --list`` prints the available queries.
"""

from __future__ import annotations

import argparse
import inspect

from amity import building_blocks, jobs, upkeep
from amity.session import build_session


def available() -> dict:
    """Every query job and building-block job, by name."""
    found = {}
    for module in (building_blocks, jobs, upkeep):
        for name, f in vars(module).items():
            if (inspect.isfunction(f) and f.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(f).parameters) == ["spark", "tables_dir"]):
                found[name] = f
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m amity", description="Run an amity query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query or missing tables folder; choose from: {', '.join(sorted(queries))}")
    spark = build_session(master=args.master)
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
