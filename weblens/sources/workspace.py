"""Where jobs put intermediate tables: the cluster's shared checkpoint folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, and jobs that
rewrite a table they also read materialise it first.  Both need a folder every
executor can reach, which the cluster names in ``spark.checkpoint.dir``.  The
helpers read that setting from the session; only a local-mode session without
one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder shared by all executors before running this job")
        configured = tempfile.mkdtemp(prefix="weblens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/weblens-{name}-{uuid.uuid4().hex}"
