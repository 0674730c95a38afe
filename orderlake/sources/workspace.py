"""Where jobs put the tables they persist when the caller gives no location.

The base folder is the cluster's checkpoint folder (``spark.checkpoint.dir``
or the one set on the SparkContext), which is shared by all executors. When
neither is set, a local session gets a private temporary folder, and a cluster
raises an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def base_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and sc.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="orderlake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared base folder."""
    return f"{base_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used before a plan reads the same input several times (range-partition
    sampling, then the main pass): upstream work runs once and the lineage is
    cut, so a lost executor recomputes from the checkpoint.
    """
    base_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory())
