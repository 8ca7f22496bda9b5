"""Command line for the maintenance jobs, for ``spark-submit``.

Examples::

    spark-submit tablewright/cli.py inspect-table --table spark_catalog.crm.people
    spark-submit tablewright/cli.py delete-range --table crm.people --lo 1 --hi 500
    spark-submit tablewright/cli.py apply-changes --table crm.people \\
        --changes s3a://lake/crm/person_changes/ --quarantine crm.change_quarantine

Input data sets are given as Parquet paths; tables by their (up to
three-part) names.  ``--root`` names the folder under which new table
versions are written (by default next to the table's current folder).  Every
job prints what it reports as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tablewright.plans import jobs
from tablewright.plans.commit_log import CommitLog
from tablewright.session import job_session
from tablewright.sources.catalog import TableName, TableStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tablewright", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        j.add_argument("--table", required=True, help="table to maintain (catalog.db.table, db.table or table)")
        j.add_argument("--root", help="folder for new table versions")
        return j

    j = job("seed-table", "create or reset the table with n generated rows")
    j.add_argument("--rows", type=int, default=5000)
    j = job("inspect-table", "row count, column count and a preview")
    j.add_argument("--preview", type=int, default=20)
    j = job("update-range", "self-merge setting name for ids in [lo, hi]")
    j.add_argument("--lo", type=int, required=True)
    j.add_argument("--hi", type=int, required=True)
    j.add_argument("--value", default="Updated_Name")
    j = job("delete-range", "delete ids in [lo, hi] and report the rows left")
    j.add_argument("--lo", type=int, required=True)
    j.add_argument("--hi", type=int, required=True)
    j = job("add-column", "add a nullable column without rewriting data")
    j.add_argument("--column", default="new_column")
    j.add_argument("--type", default="STRING")
    job("lifecycle", "update ids 1..500, delete ids 251..750, add new_column")
    j = job("replace-table", "replace the table, rows and schema, with a Parquet data set")
    j.add_argument("--source", required=True)
    j = job("apply-changes", "apply every change batch (latest valid change per id)")
    j.add_argument("--changes", required=True)
    j.add_argument("--quarantine")
    j = job("resume-changes", "apply the change batches without a committed merge in the log")
    j.add_argument("--changes", required=True)
    j.add_argument("--log", required=True)
    j.add_argument("--label", help="table name recorded in the log (default: --table)")
    j = job("merge-in-order", "one update-only merge per batch, in batch order")
    j.add_argument("--changes", required=True)
    j.add_argument("--log", required=True)
    j.add_argument("--label")
    j = job("daily-maintenance", "per batch: merge its updates, then apply its delete requests")
    j.add_argument("--changes", required=True)
    j.add_argument("--requests", required=True)
    j.add_argument("--log", required=True)
    j.add_argument("--label")
    j = job("delete-requests", "delete the ids of every applicable delete request")
    j.add_argument("--requests", required=True)
    j.add_argument("--ignored")
    j = job("column-requests", "accept or reject column requests and add the accepted columns")
    j.add_argument("--requests", required=True)
    j.add_argument("--label")
    j.add_argument("--decisions")
    j = job("upsert-landing", "upsert the valid landing records")
    j.add_argument("--lines", required=True)
    j.add_argument("--quarantine")
    return p


def _default_root(spark: SparkSession, table: TableName) -> str | None:
    """Without ``--root``, new versions and side tables go next to the table's current folder."""
    probe = TableStore(spark)
    if not probe.exists(table):
        return None
    return probe.location(table).rstrip("/").rsplit("/", 1)[0]


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run one job and return what it reports."""
    table = TableName.parse(args.table)
    store = TableStore(spark, args.root or _default_root(spark, table))
    label = getattr(args, "label", None) or str(table)
    read = spark.read.parquet

    def opt(text: str | None) -> TableName | None:
        return TableName.parse(text) if text else None

    if args.job == "seed-table":
        jobs.seed_table(store, table, args.rows)
        return {"table": str(table), "rows": store.read(table).count()}
    if args.job == "inspect-table":
        report = jobs.inspect_table(store, table, args.preview)
        return {"total": report.total, "column_count": report.column_count}
    if args.job == "update-range":
        jobs.update_range(store, table, args.lo, args.hi, args.value)
        return {"table": str(table)}
    if args.job == "delete-range":
        return {"total": jobs.delete_range(store, table, args.lo, args.hi)}
    if args.job == "add-column":
        return {"column_count": jobs.add_new_column(store, table, args.column, args.type)}
    if args.job == "lifecycle":
        return {"rows": jobs.table_lifecycle(store, table).count()}
    if args.job == "replace-table":
        return {"rows": jobs.replace_table(store, table, read(args.source)).count()}
    if args.job == "apply-changes":
        return {"rows": jobs.apply_change_batches(store, table, read(args.changes), opt(args.quarantine)).count()}
    if args.job in ("resume-changes", "merge-in-order", "daily-maintenance"):
        log = CommitLog(store, TableName.parse(args.log), label)
        if args.job == "resume-changes":
            out = jobs.resume_change_batches(store, table, read(args.changes), log)
        elif args.job == "merge-in-order":
            out = jobs.merge_batches_in_order(store, table, read(args.changes), log)
        else:
            out = jobs.daily_maintenance(store, table, read(args.changes), read(args.requests), log)
        return {"rows": out.count()}
    if args.job == "delete-requests":
        return {"rows": jobs.apply_delete_requests(store, table, read(args.requests), opt(args.ignored)).count()}
    if args.job == "column-requests":
        decisions = jobs.apply_column_requests(store, table, read(args.requests), label, opt(args.decisions))
        return {"accepted": decisions.where("accepted").count(), "rejected": decisions.where("NOT accepted").count()}
    if args.job == "upsert-landing":
        return {"rows": jobs.upsert_landing(store, table, read(args.lines), opt(args.quarantine)).count()}
    raise ValueError(f"unknown job {args.job}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = job_session(f"tablewright-{args.job}")
    print(json.dumps(run(spark, args)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
