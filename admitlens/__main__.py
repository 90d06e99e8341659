"""Run one job from the command line.

    python -m admitlens <job> <data_dir> [--out PATH] [--format parquet|csv|json] [--show N]

With ``spark-submit`` the cluster's session is used; otherwise a local one is
started.  ``--out`` writes the job's result there (replacing it); without it
the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from admitlens.plans import ingest, merges, ml_jobs, quality, reports, requests, views

MODULES = (views, ingest, reports, quality, merges, requests, ml_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and returns == "DataFrame":
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="admitlens", description="Run one admitlens job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the landed tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from admitlens.session import configure, local_session

    active = SparkSession.getActiveSession()
    spark = configure(active) if active is not None else local_session()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
