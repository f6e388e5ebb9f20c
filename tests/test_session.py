"""Jobs on a session that names no checkpoint folder."""

import os
import subprocess
import sys

JOB = """
from pyspark.sql import SparkSession
from moodstream.operators.sequence import ordered_index
from moodstream.session import checkpoint_root
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert ordered_index(spark.range(5), ["id"]).where("id = _idx").count() == 5
assert checkpoint_root(spark) and checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_positions_without_a_checkpoint_setting(tmp_path):
    # An empty folder of settings, so that the machine's defaults don't count.
    subprocess.run([sys.executable, "-c", JOB], check=True, timeout=300, env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
