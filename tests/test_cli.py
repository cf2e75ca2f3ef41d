"""The command-line entry point runs a job in a fresh process."""

import json
import os
import subprocess
import sys
import tempfile

from accesslens.__main__ import build_parser


def test_parser_knows_every_job():
    args = build_parser().parse_args(["reports", "--clean", "c", "--store", "s", "--days", "20240304"])
    assert (args.job, args.days, args.n) == ("reports", ["20240304"], 10)


def test_clean_raw_job_runs_from_the_command_line(sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    cmd = [sys.executable, "-m", "accesslens", "clean-raw", "--base", sf0001, "--out", out, "--master", "local[2]"]
    # The session needs a checkpoint folder; pass one as a Spark setting.
    env["PYSPARK_SUBMIT_ARGS"] = f"--conf spark.checkpoint.dir={ckpt} pyspark-shell"
    res = subprocess.run(cmd, capture_output=True, text=True, timeout=600, env=env)
    assert res.returncode == 0, res.stderr[-2000:]
    summary = json.loads(res.stdout.strip().splitlines()[-1])
    assert summary["rows"] > 0
    assert os.path.isdir(os.path.join(out, "parquet"))
