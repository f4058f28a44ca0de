"""The shared-folder helpers on a local session started without
``spark.checkpoint.dir`` (run in a fresh process, since the option is fixed at
start-up)."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from farelens import workspace
assert spark.conf.get("spark.checkpoint.dir", None) is None
folder = workspace.new_folder(spark, "probe")
spark.range(3).write.parquet(folder)
assert spark.read.parquet(folder).count() == 3
assert workspace.materialize(spark.range(5)).count() == 5
print("ok")
"""


def test_local_session_without_checkpoint_setting(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    (conf_dir / "spark-defaults.conf").write_text("spark.ui.enabled false\n", encoding="utf-8")
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT, root], env=env, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert result.stdout.strip().endswith("ok")
