"""Command line: run one job over a folder of tables and show or save its result.

    python -m shelfwise list
    python -m shelfwise run category_decision_run /data/marketplace
    python -m shelfwise run price_band_matrix /data/marketplace --policy toys.json
    python -m shelfwise run catalogue_band_matrix /data/marketplace --save /data/out/matrix --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfwise.jobs import registry
from shelfwise.policy import policy_from_json


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--output-dir", help="where jobs that write put their tables (default: under spark.checkpoint.dir)")
    run.add_argument("--policy", help="JSON file with policy fields, for jobs that take a policy")
    run.add_argument("--fact", help="folder of a fact that fact_table_build wrote, for jobs that can start from it")
    run.add_argument("--save", help="also write the job's result to this path")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    jobs = registry()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m shelfwise list'", file=sys.stderr)
        return 2

    from shelfwise.session import build_session
    from shelfwise.sources.sinks import write_table

    spark = build_session(f"shelfwise-{args.job}")
    fn = jobs[args.job]
    takes = inspect.signature(fn).parameters
    kwargs = {"output_dir": args.output_dir} if args.output_dir and "output_dir" in takes else {}
    if args.fact:
        if "fact_dir" not in takes:
            parser.error(f"{args.job} does not start from a stored fact")
        kwargs["fact_dir"] = args.fact
    if args.policy:
        if "policy" not in takes:
            parser.error(f"{args.job} takes no policy")
        kwargs["policy"] = policy_from_json(spark.read.text(args.policy, wholetext=True).first()[0])
    result = fn(spark, args.tables, **kwargs)
    if args.save:
        write_table(result, args.save, args.format)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
