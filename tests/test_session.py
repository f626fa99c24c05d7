"""The shared folder: taken from spark.checkpoint.dir, with a stable fallback when the setting is absent."""

import os
import subprocess
import sys
import tempfile

from mateflow.session import checkpoint_root, source_tag

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_root_comes_from_the_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_source_tag_is_stable_and_distinct(small_dir, medium_dir):
    assert source_tag(small_dir) == source_tag(small_dir + "/")
    assert source_tag(small_dir) != source_tag(medium_dir)


def test_fallback_without_the_setting(small_dir):
    scratch = tempfile.mkdtemp(prefix="mateflow-session-")
    empty_conf = os.path.join(scratch, "conf")
    os.makedirs(empty_conf)
    code = f"""
import sys
sys.path.insert(0, {ROOT!r})
from mateflow.session import build_session, checkpoint_root
from mateflow.plans import writes
spark = build_session("local[2]", conf={{"spark.sql.warehouse.dir": {os.path.join(scratch, "wh")!r}}})
root = checkpoint_root(spark)
assert root == checkpoint_root(spark)
assert root.endswith("/wh/_mateflow_checkpoints"), root
assert spark.conf.get("spark.checkpoint.dir", None) is None
print(writes.build_yield_facts(spark, {small_dir!r}).count())
"""
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert int(done.stdout.strip().splitlines()[-1]) > 0
