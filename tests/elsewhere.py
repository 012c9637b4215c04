"""Run scripts in a Spark session where workers cannot import this library and tasks retry once."""

import os
import subprocess
import sys
from pathlib import Path
from textwrap import dedent

_SCRIPT_PREAMBLE = """
import sys
sys.path.insert(0, {root!r})
from trackpulse import build_session
settings = {{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": {shared!r}}}
spark = build_session(master="local[4,2]", settings=settings)
"""


def run_in_subprocess(script: str, work_dir: Path) -> None:
    """Run the script from ``work_dir`` with ``spark`` predefined, and assert that it succeeds."""
    preamble = _SCRIPT_PREAMBLE.format(
        root=str(Path(__file__).parents[1]), shared=str(work_dir / "shared")
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", preamble + dedent(script)]
    result = subprocess.run(
        command, cwd=work_dir, env=environment, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-3_000:]
