"""Command line: build the warehouse, run a named query or the audit.

    spark-submit --py-files strata.zip -m strata build --feeds /data/delivery --warehouse /shared/wh
    python -m strata build --extracts /data/extracts --warehouse /shared/wh --through 3
    python -m strata query fact_market_history --feeds /data/delivery --out /shared/out/fmh
    python -m strata audit --feeds /data/delivery --warehouse /shared/wh --out /shared/out/audit

On a cluster the session comes from spark-submit (set ``spark.checkpoint.dir``
to a shared folder); with ``--local`` a local session with the recommended
settings is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata import queries
from strata.plans import audit
from strata.plans.warehouse import Warehouse
from strata.session import checkpoint_root, code_tag, local_session, path_slug
from strata.sources.extracts import ExtractFeeds
from strata.sources.store import TableStore


def _session(local: bool) -> SparkSession:
    return local_session() if local else SparkSession.builder.getOrCreate()


def _warehouse(spark: SparkSession, args) -> Warehouse:
    """The warehouse of the delivery, in a folder per delivery under ``--warehouse``."""
    if args.warehouse:
        spark.conf.set("spark.strata.warehouseRoot", args.warehouse)
    if args.extracts:
        base = args.warehouse or f"{checkpoint_root(spark)}/strata-warehouse/{code_tag()}"
        return Warehouse(spark, ExtractFeeds(spark, args.extracts),
                         TableStore(spark, f"{base.rstrip('/')}/{path_slug(args.extracts)}"))
    return Warehouse.for_folder(spark, args.feeds)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    p.add_argument("--local", action="store_true", help="start a local session with the recommended settings")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "audit", "query"):
        c = sub.add_parser(name)
        src = c.add_mutually_exclusive_group(required=True)
        src.add_argument("--feeds", help="folder with one parquet table per feed")
        if name != "query":
            src.add_argument("--extracts", help="raw delivery root with one extract folder per batch")
        c.add_argument("--warehouse", help="folder holding one warehouse per delivery (default: under the "
                                           "checkpoint folder)")
        if name == "build":
            c.add_argument("--through", type=int, help="last batch to load (default: all delivered)")
        if name == "query":
            c.add_argument("name", help="query name, as in strata.queries")
        if name in ("audit", "query"):
            c.add_argument("--out", help="write the result as parquet here (default: show it)")
    args = p.parse_args(argv)
    spark = _session(args.local)
    args.extracts = getattr(args, "extracts", None)
    if args.command == "build":
        _warehouse(spark, args).build(args.through)
        return 0
    if args.command == "audit":
        result = audit.audit_report(_warehouse(spark, args).build())
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            p.error(f"unknown query {args.name!r}")
        if args.warehouse:
            spark.conf.set("spark.strata.warehouseRoot", args.warehouse)
        result = fn(spark, args.feeds)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
