"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m``.

    python -m tallyhouse build-datasets --catalog-tables DIR --out ROOT [--rows N]
    python -m tallyhouse publish-reports --sales P --inventory P --expenses P --out ROOT
    python -m tallyhouse serve-report --out ROOT --name monthly_sales_data
    python -m tallyhouse merge-sales --batch P --target ROOT
    python -m tallyhouse stream monthly-sales --source DIR --out ROOT --checkpoint DIR [--continuous]

Inputs given as a ``.parquet`` path are read as tables with their declared
schema; other paths are read as folders of headed CSV parts.  The session
comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are
whatever ``spark-submit`` passes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import generate
from tallyhouse.plans import jobs
from tallyhouse.schemas import TABLES
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import expenses as expense_streams
from tallyhouse.streaming import sales as sales_streams
from tallyhouse.streaming.sources import run_to_end

# Streaming jobs by command-line name.
STREAM_JOBS = {
    "monthly-sales": sales_streams.monthly_sales,
    "expenses-by-category": expense_streams.expenses_by_category,
    "sales-dedupe": sales_streams.dedupe_sales,
    "late-sales": sales_streams.late_sales,
    "daily-sales": sales_streams.daily_sales_windowed,
}

_TABLE_FOR = {"sales": "vehicle_sales", "inventory": "inventory_counts",
              "expenses": "expense_records"}


def _source(spark: SparkSession, path: str, kind: str):
    if path.rstrip("/").endswith(".parquet"):
        return lambda: spark.read.schema(TABLES[_TABLE_FOR[kind]]).parquet(path)
    return path


def _show(df: DataFrame) -> None:
    for row in df.collect():
        print("\t".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs one job and prints its outcome; returns 0."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build-datasets", help="write the three raw CSV datasets")
    b.add_argument("--catalog-tables", required=True,
                   help="folder holding product_catalog.parquet and expense_records.parquet")
    b.add_argument("--out", required=True)
    b.add_argument("--rows", type=int, default=2000)
    b.add_argument("--seed", type=int, default=0)
    b.add_argument("--as-of", default="2025-12-31")

    p = sub.add_parser("publish-reports", help="publish the six reports")
    r = sub.add_parser("republish-reports", help="publish only failed or missing reports")
    for cmd in (p, r):
        cmd.add_argument("--sales", required=True)
        cmd.add_argument("--inventory", required=True)
        cmd.add_argument("--expenses", required=True)
        cmd.add_argument("--out", required=True)
    r.add_argument("--status", required=True, help="Parquet status table of the earlier run")
    p.add_argument("--status-out",
                   help="new folder for this run's status table (Parquet); must not exist")

    s = sub.add_parser("serve-report", help="print one report as column-oriented JSON")
    s.add_argument("--out", required=True)
    s.add_argument("--name", required=True)

    m = sub.add_parser("merge-sales", help="merge a batch into the current-sales table")
    m.add_argument("--batch", required=True)
    m.add_argument("--target", required=True)

    st = sub.add_parser("stream", help="run a streaming job over a folder of Parquet files")
    st.add_argument("job", choices=sorted(STREAM_JOBS), help="which streaming job to run")
    st.add_argument("--source", required=True, help="folder the record files arrive in")
    st.add_argument("--out", required=True, help="folder for the job's output")
    st.add_argument("--checkpoint", required=True, help="the job's checkpoint folder")
    st.add_argument("--continuous", action="store_true",
                    help="keep running instead of stopping once the folder is processed")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyhouse {args.command}").getOrCreate()

    if args.command == "build-datasets":
        catalog = read_table(spark, args.catalog_tables, "product_catalog")
        cats = generate.clean_expense_categories(
            read_table(spark, args.catalog_tables, "expense_records"))
        _show(jobs.build_raw_datasets(spark, catalog, cats, args.out, args.rows, args.seed,
                                      args.as_of))
    elif args.command in ("publish-reports", "republish-reports"):
        sources = [_source(spark, getattr(args, k), k) for k in ("sales", "inventory", "expenses")]
        located = tuple(getattr(args, k) for k in ("sales", "inventory", "expenses"))
        if args.command == "publish-reports":
            status = jobs.publish_reports(spark, *sources, args.out, input_locations=located)
            if args.status_out:
                status.coalesce(1).write.mode("errorifexists").parquet(args.status_out)
        else:
            earlier = spark.read.parquet(args.status)
            status = jobs.republish_failed_reports(spark, *sources, args.out, earlier,
                                                   input_locations=located)
        _show(status)
    elif args.command == "serve-report":
        print(jobs.serve_report_json(spark, args.out, args.name).first()["document"])
    elif args.command == "stream":
        query = STREAM_JOBS[args.job](spark, args.source, args.out, args.checkpoint,
                                      available_now=not args.continuous)
        run_to_end(query)
    elif args.command == "merge-sales":
        batch = _source(spark, args.batch, "sales")
        batch = batch() if callable(batch) else jobs.load_input(spark, batch, "sales")
        current = jobs.merge_sales(spark, args.target, batch)
        print(current.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
