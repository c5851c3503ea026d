"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from adtally.__main__ import main


def test_list(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "hourly_metrics" in out and "tracking_quality_report" in out


def test_run_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/counts"
    main(["table_row_counts", "--root", os.path.join(data_dir, "sf0.001"), "--out", out])
    rows = {r["table_name"]: r["records"] for r in spark.read.parquet(out).collect()}
    assert rows["tracking"] == spark.read.parquet(os.path.join(data_dir, "sf0.001", "tracking.parquet")).count()


def test_runs_without_any_spark_configuration(data_dir, scratch):
    """A plain Spark has no shared folder set and takes no such setting at run time."""
    os.mkdir(f"{scratch}/conf")
    command = [sys.executable, "-m", "adtally", "hourly_metrics", "--root", os.path.join(data_dir, "sf0.001"), "--show", "3"]
    run = subprocess.run(command, env=os.environ | {"SPARK_CONF_DIR": f"{scratch}/conf"}, cwd=Path(__file__).resolve().parents[1], capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "only showing top 3 rows" in run.stdout
