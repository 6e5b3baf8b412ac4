"""A session configured for the jobs: UTC time, adaptive execution, Arrow transfer for pandas UDFs."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "reviewlens", shuffle_partitions: int | None = None,
                  extra: dict | None = None, ship_package: bool = False) -> SparkSession:
    """Create or reuse a session. On a cluster, leave ``master`` unset and let ``spark-submit`` decide.

    ``ship_package`` sends the package's source to the executors, for clusters where it is not installed."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if ship_package:
        package = Path(__file__).parent
        archive = f"{tempfile.mkdtemp(prefix='reviewlens-')}/reviewlens"  # stays, as executors that start later fetch it
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
    return spark
