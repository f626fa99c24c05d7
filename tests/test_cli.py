"""The command line finds every job and runs one."""

import os
import subprocess
import sys
import tempfile

from mateflow.__main__ import available_jobs


def test_every_kind_of_job_is_available():
    jobs = available_jobs()
    for name in ("production_by_lot", "data_quality_summary", "load_incoming_harvests", "run_monthly_production"):
        assert name in jobs
    assert len(jobs) >= 80
    assert "store_for" not in jobs


def test_runs_a_job_to_parquet(small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="mateflow-cli-"), "result")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-m", "mateflow", "worker_tenure", small_dir, "--as-of", "2021-03-01",
                           "--output", out], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq
    table = pq.read_table(out)
    assert table.column_names == ["worker_id", "full_name", "years"] and table.num_rows > 0
