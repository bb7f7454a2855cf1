"""The command-line entry point lists jobs and writes a job's result."""

from meterline.__main__ import main
from meterline.session import scratch_path


def test_list_and_run(spark, small_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "warehouse_cost" in listed and "cost_per_query" in listed
    out = scratch_path(spark, "cli-test")
    assert main(["warehouse_snapshot", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_report_options(spark, small_dir, capsys):
    out = scratch_path(spark, "cli-report")
    options = ["--from", "2025-02-01", "--to", "2025-02-14", "--set", "grain=Week"]
    assert main(["warehouse_cost", small_dir, "--out", out, *options]) == 0
    weeks = {str(r.time_key) for r in spark.read.parquet(out).select("time_key").distinct().collect()}
    assert weeks and weeks <= {"2025-01-27", "2025-02-03", "2025-02-10"}
