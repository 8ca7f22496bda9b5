"""The command-line jobs: the seed, inspect, update, delete, alter, reseed sequence and the change jobs."""

import json
import os

from tablewright import cli
from tablewright.session import unique_name


def _run(spark, *argv):
    return cli.run(spark, cli._parser().parse_args(list(argv)))


def test_submitted_job_sequence(spark, tmp_path):
    table = f"default.{unique_name('seeded')}"
    root = str(tmp_path)
    assert _run(spark, "seed-table", "--table", table, "--root", root) == {"table": f"spark_catalog.{table}", "rows": 5000}
    assert _run(spark, "inspect-table", "--table", table, "--preview", "5") == {"total": 5000, "column_count": 3}
    _run(spark, "update-range", "--table", table, "--lo", "1", "--hi", "500")
    assert spark.table(table).where("name = 'Updated_Name'").count() == 500
    assert _run(spark, "delete-range", "--table", table, "--lo", "1", "--hi", "500") == {"total": 4500}
    assert _run(spark, "add-column", "--table", table) == {"column_count": 4}
    assert _run(spark, "seed-table", "--table", table, "--root", root)["rows"] == 5000
    assert spark.table(table).columns == ["id", "name", "age"]
    json.dumps(_run(spark, "inspect-table", "--table", table))


def test_change_jobs_from_parquet_inputs(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    table = f"default.{unique_name('people')}"
    root = str(tmp_path)
    spark.read.parquet(f"{folder}/people.parquet").write.parquet(f"{root}/seed")
    _run(spark, "replace-table", "--table", table, "--root", root, "--source", f"{root}/seed")
    out = _run(
        spark,
        "apply-changes",
        "--table",
        table,
        "--changes",
        f"{folder}/person_changes.parquet",
        "--quarantine",
        f"default.{unique_name('quarantine')}",
    )
    assert out["rows"] == spark.table(table).count() > 0
    out = _run(
        spark,
        "delete-requests",
        "--table",
        table,
        "--requests",
        f"{folder}/delete_requests.parquet",
    )
    assert out["rows"] == spark.table(table).count()
