"""Session-level helpers: shared scratch folders and input spreading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster that setting must point at storage every executor can reach. Only a local-mode session
    without the setting gets a fresh folder of its own, which is then registered on the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a folder on shared storage for this cluster"
            )
        root = tempfile.mkdtemp(prefix="reviewlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/reviewlens/{job}/{uuid.uuid4().hex}"


def spread(scan: DataFrame) -> DataFrame:
    """Spread a table scan that comes in too few splits over the cluster before heavy per-row text work.

    Large inputs already come in many splits and are returned unchanged. Give it table scans only: asking a shuffled
    frame for its partitions would run the shuffle.
    """
    target = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= target else scan.repartition(target)
