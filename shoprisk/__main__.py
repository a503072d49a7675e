"""Command-line runner, for ``spark-submit`` or ``python -m shoprisk``.

Examples::

    spark-submit -m shoprisk etl --input /data/shop/raw --output /data/shop/curated
    python -m shoprisk query investigation_queue --input /data/shop/raw --output /tmp/queue
    python -m shoprisk query pincode_rto_hotspots --input /data/shop/raw --explain
    python -m shoprisk list
"""

from __future__ import annotations

import argparse
import importlib
import sys

# Modules holding (spark, root) -> DataFrame queries, searched in this order.
QUERY_MODULES = (
    "shoprisk.plans.tables", "shoprisk.plans.reports", "shoprisk.plans.kpis", "shoprisk.plans.controls",
    "shoprisk.plans.quality", "shoprisk.plans.coupons", "shoprisk.plans.rings", "shoprisk.plans.approx",
    "shoprisk.plans.learned", "shoprisk.plans.history", "shoprisk.plans.monitoring",
    "shoprisk.plans.jobs", "shoprisk.streaming.jobs",
)


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}; run 'list' to see them")


def list_queries() -> list[str]:
    import inspect
    names = set()
    for module in QUERY_MODULES:
        mod = importlib.import_module(module)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = "DataFrame" in str(sig.return_annotation)
            if (fn.__module__ == module and [p.name for p in params[:2]] == ["spark", "root"] and optional_rest
                    and returns_frame and not name.startswith("_")):
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoprisk", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="build and publish the fact table, review queue and weekly table")
    etl.add_argument("--input", required=True, help="folder with <table>.parquet raw tables")
    etl.add_argument("--output", required=True, help="folder for the published tables")
    etl.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    etl.add_argument("--input-format", action="append", default=[], metavar="TABLE=FORMAT",
                     help="a raw table stored as <table>.csv (csv_lines if no field has line breaks), .json or .jsonl, "
                          "such as products=json; repeatable")
    q = sub.add_parser("query", help="run one query and write its result")
    q.add_argument("name")
    q.add_argument("--input", required=True)
    q.add_argument("--output", help="folder to write the result to (Parquet); prints it when omitted")
    q.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    sub.add_parser("list", help="list the available queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(list_queries()))
        return 0

    from pyspark.sql import SparkSession

    from .session import ensure_job_conf
    spark = SparkSession.builder.appName(f"shoprisk-{args.command}").getOrCreate()
    ensure_job_conf(spark)
    if args.command == "etl":
        from .plans.jobs import run_order_risk_etl
        formats = dict(item.split("=", 1) for item in args.input_format)
        run_order_risk_etl(spark, args.input, args.output, fmt=args.format, formats=formats).show(truncate=False)
    else:
        df = find_query(args.name)(spark, args.input)
        if args.explain:
            df.explain("formatted")
        elif args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
