"""Run one zoneflow job from the command line.

    python -m zoneflow <job> <tables_dir> [<out_dir>] [--show N]

Jobs that accept an output folder write their datasets and reports there;
every job's result is also counted and, with ``--show``, a few rows printed.
Submit the same module with ``spark-submit`` to run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from zoneflow.plans import dataset_jobs, demand_jobs, hourly_jobs, model_jobs
from zoneflow.plans import snapshot_analytics, snapshot_jobs
from zoneflow.session import build_session

MODULES = [snapshot_jobs, snapshot_analytics, hourly_jobs, demand_jobs, dataset_jobs, model_jobs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m zoneflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args()
    spark = build_session()
    fn = known[args.job]
    if args.out_dir and "out_dir" in inspect.signature(fn).parameters:
        result = fn(spark, args.tables_dir, out_dir=args.out_dir)
    else:
        result = fn(spark, args.tables_dir)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
