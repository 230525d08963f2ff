import os
import subprocess
import sys

PROGRAM = """
import glob, sys
from pyspark.sql import SparkSession
from snapmart.llm.common import cut, stored
folder = sys.argv[1]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.local.dir", folder + "/local")
    .config("spark.checkpoint.dir", folder + "/shared").getOrCreate()
)
rows = spark.range(1000).repartition(3, "id")
kept = [cut(rows), stored(rows, "rows")]
left = glob.glob(folder + "/local/**/shuffle_*.data", recursive=True)
print("left", len(left), [k.count() for k in kept])
"""


def test_steps_leave_no_shuffle_files(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    found = subprocess.run(
        [sys.executable, "-c", PROGRAM, scratch_dir], capture_output=True, text=True, timeout=120, env=os.environ | {"PYTHONPATH": root}
    )
    assert "left 0 [1000, 1000]" in found.stdout, found.stderr[-2000:]
