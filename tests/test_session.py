"""Jobs that store intermediate results, in a session that was given no folder for them."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from zonewarden import jobs
from zonewarden.session import build_session, checkpoint_root
spark = build_session("local[2]", 4)
assert spark.conf.get("spark.checkpoint.dir", None) is None
rules = jobs.plan_deploy(spark, sys.argv[1], default_comment="requested").where("item = 'rule'").collect()
assert all(r.comment and max(map(len, (r.sources, r.destinations, r.ports))) < 50 for r in rules)
print("rows", len(rules))
assert checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_local_session_without_a_checkpoint_folder(small_dir, tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, small_dir], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split("rows")[1]) > 0


STORED = """
import sys, time
from pathlib import Path
from pyspark.sql import functions as F
from zonewarden.session import build_session, materialize
spark = build_session("local[2]", 4)
shuffled = lambda: [p for p in Path(sys.argv[1]).rglob("shuffle_*") if p.is_file()]
rows = materialize(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
until = time.time() + 20
while shuffled() and time.time() < until:
    time.sleep(0.2)
print("left", len(shuffled()), rows.count())
"""


def test_stored_results_leave_no_shuffle_files(tmp_path):
    env = os.environ | {"SPARK_LOCAL_DIRS": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", STORED, str(tmp_path)], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.split("left")[1].split() == ["0", "100"]
