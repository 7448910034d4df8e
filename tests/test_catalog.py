"""The job catalog and the command-line runner."""

import subprocess
import sys


def test_command_line_runs_a_job(sf001, tmp_path):
    out = tmp_path / "peaks"
    proc = subprocess.run(
        [sys.executable, "-m", "stormledger", "peak_risk_by_city", sf001, "--out", str(out)],
        capture_output=True, text=True, timeout=600,
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert any(p.name.endswith(".parquet") for p in out.iterdir())
