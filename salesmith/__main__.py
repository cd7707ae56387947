"""Command line: run a job against a tables folder and write its result.

    python -m salesmith JOB --tables DIR [--out PATH] [--format parquet|csv|show]

Jobs that publish or stage data write below ``spark.checkpoint.dir``; pass
it with ``--conf spark.checkpoint.dir=...``. ``python -m salesmith --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from salesmith.plans import analytics, checks, customers, dashboard, etl, incremental, models, revisions, seeding, upsert
from salesmith.session import build_session
from salesmith.streaming import jobs as streams

MODULES = (etl, upsert, incremental, dashboard, revisions, checks, customers, analytics, models, seeding, streams)


def job_table() -> dict:
    """Every public job function of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p.name for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    jobs = job_table()
    parser = argparse.ArgumentParser(prog="salesmith", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--tables", help="folder holding the source tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="show", choices=["parquet", "csv", "show"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="KEY=VALUE session setting")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error("give a known job and --tables")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, **conf)
    result = jobs[args.job](spark, args.tables)
    if args.format == "show":
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", "true").csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
